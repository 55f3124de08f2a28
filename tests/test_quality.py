"""Checks return their failing rows; the report and the gate act on them."""

from __future__ import annotations

import datetime as dt

from beatbook.operators import quality as q
from beatbook.plans import builds


def test_hand_cases(spark):
    vals = spark.createDataFrame([(v,) for v in ["a", "a", "a", "b", None, None]], "v string")
    assert q.unique_violations(vals, "v").count() == 1
    acc = spark.createDataFrame([(v,) for v in ["a", "b", "b", None]], "v string")
    assert q.accepted_values_violations(acc, "v", ["a"]).count() == 2
    child = spark.createDataFrame([(v,) for v in [1, 2, 2, None]], "fk int")
    parent = spark.createDataFrame([(v,) for v in [1, None]], "pk int")
    assert q.relationship_violations(child, "fk", parent, "pk").count() == 2
    as_of = dt.date(2025, 12, 29)
    dates = spark.createDataFrame([(as_of,), (as_of + dt.timedelta(days=1),)], "d date")
    assert q.not_future_violations(dates, "d", as_of).count() == 1


def test_twenty_checks(spark, sf0001):
    rep = {r["check_name"]: r for r in builds.run_quality_checks(spark, sf0001).collect()}
    assert len(rep) == 20
    assert rep["unique_dim_date_date_key"]["status"] == "pass"
    assert rep["not_null_fct_incidents_incident_count"]["failures"] == 0
    for r in rep.values():
        assert (r["status"] == "fail") == (r["failures"] > 0)


def test_gate_skips_downstream_of_failed_staging(spark, sf0001):
    rows = {r["relation"]: r["status"] for r in builds.warehouse_build(spark, sf0001).collect()}
    assert rows["dim_date"] == "published"
    if rows["stg_incidents"] == "failed":
        assert all(rows[n] == "skipped" for n in rows if n not in ("stg_incidents", "dim_date"))


def test_keys_and_lookup_laws(spark, sf0001):
    look = builds.null_safe_lookup(spark, sf0001)
    assert look.where("lookup_key is null or lookup_key != inline_key").count() == 0
    fact = builds.build_fct_incidents(spark, sf0001)
    assert look.count() == fact.count()
    seq = builds.sequential_key(spark, sf0001)
    n = seq.count()
    assert sorted(r[0] for r in seq.select("offense_seq").collect()) == list(range(1, n + 1))


def test_custom_check_and_warn_severity(spark):
    df = spark.createDataFrame([(1,), (5,), (9,)], "v int")
    checks = [
        q.Check("custom", "t", "v", args={"query": lambda d: d.where("v > 4")}),
        q.Check("not_null", "t", "v", severity="warn"),
        q.Check("accepted_values", "t", "v", severity="warn", args={"values": [1, 5]}),
    ]
    rep = {r["check_name"]: (r["failures"], r["status"]) for r in q.check_report(spark, {"t": df}, checks).collect()}
    assert rep == {"custom_t_v": (2, "fail"), "not_null_t_v": (0, "pass"), "accepted_values_t_v": (1, "warn")}


def test_csv_seed_round_trip(spark):
    from beatbook.operators.dimensional import calendar
    from beatbook.session import scratch_path
    from beatbook.sources.warehouse_io import csv_seed_load

    cal = calendar(spark, "2024-01-01", "2024-03-31")
    path = scratch_path(spark, "seed")
    cal.write.option("header", "true").csv(path)
    back = csv_seed_load(spark, path, cal.schema)
    assert sorted(back.collect()) == sorted(cal.collect())
    assert csv_seed_load(spark, path).count() == 91

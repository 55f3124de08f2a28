"""Published tables: replaced as a whole or not at all, and read by reports instead of the feed."""

from __future__ import annotations

import datetime as dt
import json
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from beatbook.operators import scd
from beatbook.plans import ingest, reports
from beatbook.plans.marts import IncidentWarehouse
from oracle import rows_of_spark


def test_a_write_that_fails_midway_leaves_the_old_table(spark, sf0001, tmp_path):
    wh = IncidentWarehouse(spark, sf0001, str(tmp_path))
    wh.publish("numbers", spark.range(100))
    breaks = spark.range(100).select(F.when(F.col("id") < 99, F.col("id")).otherwise(F.raise_error(F.lit("stopped"))).cast("bigint").alias("id"))
    with pytest.raises(Exception, match="stopped"):
        wh.publish("numbers", breaks.repartition(8))
    assert wh.stored("numbers").count() == 100
    wh.publish("numbers", wh.stored("numbers").where("id < 5"))  # a table may be made from its own contents
    assert wh.stored("numbers").count() == 5


def test_dashboard_totals_add_up_and_reports_read_the_stored_star(spark, sf0001, tmp_path):
    root = str(tmp_path / "root")
    totals = reports.dashboard_totals(spark, sf0001, root).collect()
    rows = reports._star(IncidentWarehouse(spark, sf0001), "dim_date", "dim_location", "dim_offense").select("year", "precinct", "offense_category").collect()
    want = Counter()
    for r in rows:
        for level in range(8):
            total = [bool(level >> i & 1) for i in range(3)]
            want[(*[None if t else v for t, v in zip(total, r)], *total)] += 1
    assert {tuple(r)[:6]: r.incidents for r in totals} == dict(want) and len(totals) == len(want)

    report = reports.incidents_by_year_category(spark, "no such folder", root=root)
    assert rows_of_spark(report) == rows_of_spark(reports.incidents_by_year_category(spark, sf0001))
    plan = report._jdf.queryExecution().toString()
    assert "dynamicpruning" in plan.lower() and "incident_feed" not in plan


def test_files_load_once_and_in_order(spark, sf0001, tmp_path):
    """The records are made up: rows a, b and c in files that correct each other."""
    def line(row, time, address):
        return json.dumps({":id": row, ":updated_at": time, "street_address": address} if time else {":id": row, "street_address": address})

    files = {
        "f1": [line("a", "2024-01-02", "first"), line("a", "2024-01-03", "second"), line("b", None, "untimed"), "{broken", "null", " "],
        "f2": [line("a", "2024-01-03", "no news"), line("b", "2020-01-01", "timed"), line(None, "2024-01-01", "nameless")],
        "f3": ["[]"],
        "f4": [line("a", "2024-02-01", "third"), line("b", None, "late"), line("c", None, "x"), line("c", None, "y")],
    }
    want = {"f1": (3, 2, 2, 0, 0), "f2": (3, 1, 0, 1, 1), "f3": (0, 1, 0, 0, 0), "f4": (4, 0, 1, 1, 1)}
    root = str(tmp_path / "root")
    for turn, names in enumerate((["f1", "f2"], ["f1", "f2", "f3", "f4"], ["f1", "f2", "f3", "f4"])):
        data = tmp_path / str(turn)
        for table in ("incident_feed", "pull_log"):
            spark.read.parquet(f"{sf0001}/{table}.parquet").where("pull_id = 2").write.parquet(str(data / f"{table}.parquet"))
        lines = [(name, number, text) for name in names for number, text in enumerate(files[name], 1)]
        spark.createDataFrame(lines, "file_name string, line_no bigint, line string").write.parquet(str(data / "feed_lines.parquet"))
        log = ingest.load_new_files(spark, str(data), root)
        assert {r[0]: tuple(r)[1:] for r in log.collect()} == {name: want[name] for name in names}
    versions = IncidentWarehouse(spark, str(data), root).versions("files")
    assert versions.log().count() == 2
    raw = spark.read.parquet(f"{versions.last_commit()[1]}/raw_incidents")
    assert {r.sys_id: r.street_address for r in raw.where("sys_id IN ('a', 'b', 'c')").collect()} == {"a": "third", "b": "timed", "c": "y"}
    assert raw.count() == 3 + IncidentWarehouse(spark, str(data)).state().count()


def test_rows_meet_the_version_of_their_time(spark):
    start, pick = dt.datetime(2020, 1, 1), random.Random(4)
    versions = [("k", f"v{i}", start + dt.timedelta(hours=9 * i), start + dt.timedelta(hours=9 * i + 9) if i < 2999 else None) for i in range(3000)]
    versions += [("gap", None, start, start + dt.timedelta(days=1)), ("gap", "late", start + dt.timedelta(days=90), None)]
    rows = [(pick.choice(["k", "gap", "other", None]), start + dt.timedelta(hours=pick.randint(-50, 30000))) for _ in range(500)] + [("k", None), ("k", versions[40][2])]
    history = spark.createDataFrame(versions, "name string, value string, valid_from timestamp_ntz, valid_to timestamp_ntz")
    found = scd.scd2_asof_join(spark.createDataFrame(rows, "name string, at timestamp_ntz"), history, "name", "at", ["value"])
    want = [(n, t, next((v for k, v, a, b in versions if k == n and t and a <= t and (b is None or t < b)), None)) for n, t in rows]
    assert found.columns == ["name", "at", "then_value"] and Counter(map(tuple, found.collect())) == Counter(want)

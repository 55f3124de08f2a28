"""Type-2 histories: the one-pass replay equals applying runs one at a time."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from beatbook.operators import scd
from beatbook.plans import history
from beatbook.plans.marts import IncidentWarehouse
from oracle import rows_of_spark


def _sequential(runs_source, key, cols, n_runs):
    runs = sorted({(r["run_id"], r["run_ts"]) for r in runs_source.select("run_id", "run_ts").collect()})[:n_runs]
    hist = None
    for run_id, run_ts in runs:
        src = runs_source.where(F.col("run_id") == run_id).select(key, *cols)
        try:
            hist = scd.scd2_check_run(hist, src, key, cols, run_ts)
            hist = hist.checkpoint()
        except scd.AmbiguousSnapshotKeyError:
            continue
    return hist


def test_category_history_matches_sequential_runs(spark, sf0001):
    wh = IncidentWarehouse(spark, sf0001)
    src = history.category_runs(wh).where(F.col("run_id") <= 12).checkpoint()
    fast, _ = scd.scd2_check_replay(src, "offense_description", ["offense_category"])
    slow = _sequential(src, "offense_description", ["offense_category"], 12)
    cols = history.HISTORY_COLUMNS
    assert rows_of_spark(fast.select(*cols)) == rows_of_spark(slow.select(*cols))


def _hist(spark, rows):
    schema = "run_id int, run_ts timestamp_ntz, k string, c string"
    return spark.createDataFrame(rows, schema)


def test_a_b_a_gives_three_versions_and_ambiguous_run_fails(spark):
    d = dt.datetime
    rows = [
        (1, d(2023, 6, 1), "shoplifting", "theft"),
        (2, d(2023, 6, 8), "shoplifting", "theft"),
        (3, d(2023, 6, 15), "shoplifting", "property crime"),
        (4, d(2023, 6, 22), "shoplifting", "theft"),
        (6, d(2023, 7, 6), "shoplifting", None),
        (7, d(2023, 7, 13), "shoplifting", "a"),
        (7, d(2023, 7, 13), "shoplifting", "b"),
    ]
    hist, failed = scd.scd2_check_replay(_hist(spark, rows), "k", ["c"])
    got = [(r["c"], r["valid_from"], r["valid_to"]) for r in hist.orderBy("valid_from").collect()]
    assert got == [
        ("theft", d(2023, 6, 1), d(2023, 6, 15)),
        ("property crime", d(2023, 6, 15), d(2023, 6, 22)),
        ("theft", d(2023, 6, 22), d(2023, 7, 6)),
        (None, d(2023, 7, 6), None),
    ]
    assert [r["run_id"] for r in failed.collect()] == [7]
    as_of = scd.scd2_as_of(hist, d(2023, 6, 15)).collect()
    assert [r["c"] for r in as_of] == ["property crime"]
    assert scd.scd2_as_of(hist, d(2023, 5, 31)).count() == 0


def test_history_laws(spark, sf001):
    hist = history.snapshot_offense_categories(spark, sf001)
    open_per_key = hist.where("valid_to is null").groupBy("offense_description").count()
    assert open_per_key.where("count > 1").count() == 0
    keys = hist.select("offense_description").distinct().count()
    assert open_per_key.count() == keys
    a, b = hist.alias("a"), hist.alias("b")
    overlap = a.join(b, (F.col("a.offense_description") == F.col("b.offense_description"))
                     & (F.col("a.valid_from") < F.col("b.valid_from"))
                     & (F.col("a.valid_to").isNull() | (F.col("a.valid_to") > F.col("b.valid_from"))))
    assert overlap.count() == 0


def test_timestamp_history_versions_only_on_advance(spark):
    d = dt.datetime
    rows = spark.createDataFrame(
        [(1, "s1", "x", d(2024, 1, 1)), (2, "s1", "y", d(2024, 1, 1)), (3, "s1", "z", d(2024, 2, 1)),
         (4, "s1", "w", d(2024, 1, 15))],
        "run_id int, sys_id string, v string, updated timestamp_ntz",
    )
    hist = scd.scd2_timestamp_replay(rows, "sys_id", ["v"], "updated")
    got = [(r["v"], r["valid_from"], r["valid_to"]) for r in hist.orderBy("valid_from").collect()]
    assert got == [("x", d(2024, 1, 1), d(2024, 2, 1)), ("z", d(2024, 2, 1), None)]

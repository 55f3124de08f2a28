"""Builds that keep their tables between runs, the calendar file and near-repeat incidents.

The incidents, dates and places below are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import json
import math
import random

from beatbook.plans import builds, ingest, models, reports
from beatbook.sources.feed import STATE_COLUMNS
from beatbook.sources.versioned_table import VersionedTable
from oracle import rows_of_spark

LOADS = [(1, dt.datetime(2024, 1, 1, 6)), (2, dt.datetime(2024, 1, 8, 6))]


def _land(spark, folder, rows):
    """Write a feed of (load, row id, incident number, offense date, description, category)."""
    at = dict(LOADS)
    feed = [(n, d, text, kind, "36.1", "-90.2", "1 elm st", "1", "east", "2", "2024-01-01", s, "2024-01-01T00:00:00.000Z", p, at[p]) for p, s, n, d, text, kind in rows]
    types = {"pull_id": "bigint", "pulled_at": "timestamp_ntz"}
    spark.createDataFrame(feed, ", ".join(f"{c} {types.get(c, 'string')}" for c in STATE_COLUMNS)).write.parquet(f"{folder}/incident_feed.parquet")
    done = [(p, t, "ok") for p, t in LOADS if p in {r[0] for r in rows}]
    spark.createDataFrame(done, "pull_id bigint, pulled_at timestamp_ntz, status string").write.parquet(f"{folder}/pull_log.parquet")
    return str(folder)


def test_clean_data_is_published_and_a_bad_load_changes_nothing(spark, tmp_path):
    clean = [(1, "a", "1", "2023-05-01", "shoplifting", "theft"), (1, "b", "2", "2023-05-02", "arson", "arson")]
    root = str(tmp_path / "warehouse")
    first = builds.warehouse_build(spark, _land(spark, tmp_path / "one", clean), root).collect()
    assert [r.status for r in first] == ["published"] * 6
    names = [r.relation for r in first if r.relation != "dim_date"]
    before = {n: rows_of_spark(VersionedTable(spark, f"{root}/{n}").current()) for n in names}
    assert len(before["fct_incidents"]) == 2 and len(before["snap_offense_categories"]) == 2
    assert VersionedTable(spark, f"{root}/check_report").current().count() == 20

    bad = builds.warehouse_build(spark, _land(spark, tmp_path / "two", [*clean, (2, "c", None, "2023-05-03", "arson", "fire")]), root)
    assert {r.relation: r.status for r in bad.collect()} == dict.fromkeys(names, "skipped") | {"stg_incidents": "failed", "dim_date": "published"}
    assert {n: rows_of_spark(VersionedTable(spark, f"{root}/{n}").current()) for n in names} == before

    moved = builds.warehouse_build(spark, _land(spark, tmp_path / "three", [*clean, (2, "c", "3", "2023-05-03", "arson", "fire")]), root)
    assert {r.status for r in moved.collect()} == {"published"}
    versions = VersionedTable(spark, f"{root}/snap_offense_categories").current().where("offense_description = 'arson'").collect()
    assert {(r.offense_category, r.valid_from, r.valid_to) for r in versions} == {("arson", LOADS[0][1], LOADS[1][1]), ("fire", LOADS[1][1], None)}


def test_rows_that_break_checks_are_set_aside(spark, tmp_path):
    rows = [(1, "a", "1", "2023-05-01", "x", "y"), (1, "b", None, "n/a", "x", "y"), (1, "c", "2", "2014-12-31", "x", "y"),
            (1, "d", "2", "2023-05-01", "x", "y"), (1, "e", "3", "2025-12-30", "only here", "y")]
    root = str(tmp_path / "warehouse")
    fact = builds.build_clean_warehouse(spark, _land(spark, tmp_path / "data", rows), root)
    assert [r.incident_id for r in fact.collect()] == ["1"]
    aside = VersionedTable(spark, f"{root}/quarantined_incidents").current().collect()
    assert sorted((r.incident_id or "", r.reasons) for r in aside) == [
        ("", ["null_id", "null_date"]), ("2", ["repeated_id"]), ("2", ["repeated_id", "before_calendar"]), ("3", ["future_date"])]
    assert VersionedTable(spark, f"{root}/dim_offense").current().count() == 1


def test_calendar_lines(spark):
    header = "date_key,full_date,year,quarter,month_num,month_name,day_of_month,day_of_week,day_name,is_weekend,week_of_year"
    day = "20240106,2024-01-06,2024,1,1,January,6,6,Saturday,true,1"
    lines = ["﻿" + header, day, '20240107,2024-01-07,2024,1,1,"January",7,7,"Sunday, free",TRUE,1\r', day.replace("January", "Jan"), "", " ",
             "20240108,2024-01-08,2024", day.replace("2024-01-06", "2024-02-31"), day + ",9", day.replace("true", "yes"), day.replace("January", "")]
    days, rejects = ingest.calendar_days(spark.createDataFrame(list(enumerate(lines, 1)), "line_no bigint, line string"))
    assert {(r.date_key, r.full_date, r.month_name, r.day_name, r.is_weekend) for r in days.collect()} == {
        (20240106, dt.date(2024, 1, 6), "Jan", "Saturday", True), (20240107, dt.date(2024, 1, 7), "January", "Sunday, free", True)}
    assert sorted(r.line_no for r in rejects.collect()) == [7, 8, 9, 10, 11]


def test_marts_are_described_as_stored(spark, sf0001):
    rows = builds.describe_marts(spark, sf0001).collect()
    assert len(rows) == 27 and all(r.description and r.description.strip() for r in rows)
    assert [r.column_name for r in sorted(rows, key=lambda r: r.ordinal) if r.relation == "fct_incidents"] == models.FACT_COLUMNS


def test_near_repeats_equal_brute_force(spark):
    pick, start = random.Random(4), dt.datetime(2024, 3, 1)
    rows = [(str(i), start + dt.timedelta(hours=pick.randint(0, 1500)), lat + pick.uniform(-0.004, 0.004), lon + pick.uniform(-0.004, 0.004))
            for lat, lon in ((36.1, -90.2), (0.0, 180.0), (-70.0, 12.0)) for i in range(120)]
    rows += [("twin", *rows[0][1:]), ("on time", rows[0][1] + dt.timedelta(days=14), *rows[0][2:])]

    def metres(a, b):
        p, q = math.radians(a[2]), math.radians(b[2])
        h = math.sin((q - p) / 2) ** 2 + math.cos(p) * math.cos(q) * math.sin(math.radians(b[3] - a[3]) / 2) ** 2
        return 2 * 6_371_000 * math.asin(math.sqrt(h))

    want = []
    for a in rows:
        near = [b[1] for b in rows if dt.timedelta(0) < a[1] - b[1] <= dt.timedelta(days=14) and metres(a, b) <= 200]
        want.append((*a, len(near), max(near, default=None)))
    found = reports.near_repeats(spark.createDataFrame(rows, "id string, offense_datetime timestamp_ntz, latitude double, longitude double"))
    assert sorted(map(str, map(tuple, found.collect()))) == sorted(map(str, want)) and sum(r[4] for r in want) > 50


def test_only_downloads_with_every_counted_record_are_used(spark, tmp_path):
    at = dt.datetime(2025, 1, 1)
    record = lambda i, updated, address: {":id": i, ":updated_at": updated, "incident_number": "7", "street_address": address}
    bodies = {1: [record("a", "2024-01-02", "old"), record("b", "2024-01-01", "b")], 2: [record("a", "2024-01-03", "new"), record(None, "2024-01-01", "x")],
              3: [record("a", "2024-01-09", "short")], 4: [record("c", "2024-01-09", "not counted")]}
    pages = [(e, 0, 0, 5, 200, at, json.dumps(body)) for e, body in bodies.items()]
    spark.createDataFrame(pages, "extract_id bigint, page_no int, page_offset bigint, page_limit int, status int, fetched_at timestamp_ntz, body string").write.parquet(str(tmp_path / "api_pages.parquet"))
    counts = [(1, at, 503, None), (1, at + dt.timedelta(1), 200, 2), (2, at, 200, 9), (2, at + dt.timedelta(1), 200, 2), (3, at, 200, 2)]
    spark.createDataFrame(counts, "extract_id bigint, counted_at timestamp_ntz, status int, record_count bigint").write.parquet(str(tmp_path / "api_counts.parquet"))
    fact = ingest.build_from_downloads(spark, str(tmp_path), str(tmp_path / "root"))
    assert {(r.sys_id, r.street_address) for r in fact.collect()} == {("a", "new"), ("b", "b")} and fact.columns == ["sys_id", *models.FACT_COLUMNS]
    audit = VersionedTable(spark, str(tmp_path / "root/download_audit")).current().collect()
    assert {(r.extract_id, r.records, r.expected_records, r.accepted) for r in audit} == {(1, 2, 2, True), (2, 2, 2, True), (3, 1, 2, False), (4, 1, None, False)}

"""Warehouse moves and small jobs: exact round trips and stated laws."""

from __future__ import annotations

from pyspark.sql import functions as F

from beatbook.plans import builds, ingest, reports
from beatbook.plans.marts import IncidentWarehouse
from beatbook.sources.feed import STATE_COLUMNS
from oracle import rows_of_spark


def test_port_and_copy_round_trip_the_source_state(spark, sf0001):
    state = rows_of_spark(IncidentWarehouse(spark, sf0001).state())
    ported = ingest.port_raw_to_warehouse(spark, sf0001)
    assert ported.columns == STATE_COLUMNS
    assert rows_of_spark(ported) == state
    copied = ingest.copy_by_name(spark, sf0001)
    assert rows_of_spark(copied) == state


def test_tolerant_load_keeps_only_convertible_rows(spark, sf0001):
    from beatbook.functions import parse_decimal_text, parse_timestamp_text

    wh = IncidentWarehouse(spark, sf0001)
    kept = ingest.tolerant_load(spark, sf0001)
    state = wh.state()
    assert kept.count() <= state.count()
    raw = state.select("sys_id", "offense_date", "latitude", "longitude")
    joined = kept.select("sys_id", "offense_ts", "latitude", "longitude").join(
        raw.withColumnRenamed("latitude", "lat_text").withColumnRenamed("longitude", "lon_text"), "sys_id")
    bad = joined.where((F.col("offense_date").isNotNull() & F.col("offense_ts").isNull())
                       | (F.col("lat_text").isNotNull() & F.col("latitude").isNull())
                       | (F.col("lon_text").isNotNull() & F.col("longitude").isNull()))
    assert bad.count() == 0
    skipped = state.join(kept.select("sys_id"), "sys_id", "left_anti")
    unconvertible = ((F.col("offense_date").isNotNull() & parse_timestamp_text("offense_date").isNull())
                     | (F.col("latitude").isNotNull() & parse_decimal_text("latitude").isNull())
                     | (F.col("longitude").isNotNull() & parse_decimal_text("longitude").isNull()))
    assert skipped.where(~unconvertible).count() == 0
    assert skipped.count() > 0


def test_describe_preview_and_reconcile(spark, sf0001):
    desc = builds.describe_columns(spark, sf0001).orderBy("ordinal").collect()
    assert [(r["column_name"], r["data_type"]) for r in desc] == [
        ("incident_id", "string"), ("offense_date", "date"), ("offense_datetime", "timestamp_ntz"),
        ("offense_description", "string"), ("offense_category", "string"), ("latitude", "double"),
        ("longitude", "double"), ("street_address", "string"), ("ward", "string"), ("precinct", "string"),
        ("council_district", "string"),
    ]
    fact = builds.build_fct_incidents(spark, sf0001)
    preview = reports.preview_limit(spark, sf0001)
    assert preview.count() == 5
    assert preview.exceptAll(fact).count() == 0
    rec = {r["layer"]: (r["row_count"], r["matches_raw"]) for r in builds.reconcile_counts(spark, sf0001).collect()}
    assert set(rec) == {"raw", "stg_incidents", "fct_incidents", "export"}
    assert all(m for _, m in rec.values())


def test_raw_reload_keeps_old_table_on_empty_input(spark, sf0001):
    from beatbook.sources.feed import raw_full_reload

    wh = IncidentWarehouse(spark, sf0001)
    n = raw_full_reload(wh.feed, wh.pull_log, wh.versions("raw_incidents"))
    assert n == wh.state().count() > 0
    assert raw_full_reload(wh.feed.limit(0), wh.pull_log, wh.versions("raw_incidents")) == 0
    assert wh.stored("raw_incidents").count() == n

"""Type-2 histories of the incident source and the reports built on them.

The offense-category history takes one snapshot run per completed load
(``run_ts`` = the load's ``pulled_at``) over the load's own rows; the
source-row history opens a version whenever a row's update time advances.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from beatbook.functions.casts import parse_utc_text
from beatbook.functions.text import clean_text
from beatbook.operators import scd
from beatbook.plans.marts import IncidentWarehouse
from beatbook.sources.feed import ok_feed, ok_loads
from beatbook.sources.versioned_table import VersionedTable

HISTORY_COLUMNS = ["offense_description", "offense_category", *scd.META]


def category_runs(wh: IncidentWarehouse) -> DataFrame:
    """Per completed load: distinct cleaned (description, category), description set."""
    rows = ok_feed(wh.feed, wh.pull_log).select(
        F.col("pull_id").alias("run_id"),
        F.col("pulled_at").alias("run_ts"),
        clean_text("offense_description").alias("offense_description"),
        clean_text("offense_category").alias("offense_category"),
    )
    return rows.where(F.col("offense_description").isNotNull()).distinct()


def kept_history(wh: IncidentWarehouse, name: str, rows: DataFrame, time: str, replay: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """The history ``name`` below the warehouse's root, brought up to the last completed load.

    rows: every run's source, with ``run_id`` and the column ``time`` that versions
    start from. Only runs after the stored history's last load are replayed; its
    open versions stand for the runs before.
    """
    table = VersionedTable(wh.spark, wh.path(name))
    last = table.last_commit()
    newest = ok_loads(wh.pull_log).agg(F.coalesce(F.max("pull_id"), F.lit(0))).first()[0]
    if last and newest <= last[0]:
        return table.current()
    if last:
        stored = table.current()
        values = [c for c in rows.columns if c not in ("run_id", time)]
        opened = stored.where("valid_to IS NULL").select(F.lit(last[0]).cast("bigint").alias("run_id"), F.col("valid_from").alias(time), *values)
        history = replay(rows.where(F.col("run_id") > last[0]).unionByName(opened)).unionByName(stored.where("valid_to IS NOT NULL"))
    else:
        history = replay(rows)
    table.commit(newest, table.write(newest, history))
    return table.current()


def category_history(wh: IncidentWarehouse) -> DataFrame:
    """The offense-category history after the last load, written as one table."""
    replay = lambda rows: scd.scd2_check_replay(rows, "offense_description", ["offense_category"])[0].select(*HISTORY_COLUMNS)
    return kept_history(wh, "category_history", category_runs(wh), "run_ts", replay)


def snapshot_offense_categories(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Every category version of every offense description after the last load.

    With a ``root``, the history lives there and a call applies only new loads.
    """
    return category_history(IncidentWarehouse(spark, data_dir, root))


def scd2_current(spark: SparkSession, data_dir: str) -> DataFrame:
    """The category in force for each description."""
    hist = category_history(IncidentWarehouse(spark, data_dir))
    return scd.scd2_current(hist).select("offense_description", "offense_category", "valid_from")


def scd2_as_of(spark: SparkSession, data_dir: str, as_of: dt.datetime = dt.datetime(2025, 1, 1)) -> DataFrame:
    """The category each description had at ``as_of`` (snapshot-run time)."""
    hist = category_history(IncidentWarehouse(spark, data_dir))
    return scd.scd2_as_of(hist, as_of).select("offense_description", "offense_category", "valid_from", "valid_to")


def scd2_history(spark: SparkSession, data_dir: str, description: str = "shoplifting") -> DataFrame:
    """All category versions of one description in time order."""
    hist = category_history(IncidentWarehouse(spark, data_dir))
    return scd.scd2_history(hist, "offense_description", description).select(
        "version_no", "offense_category", "valid_from", "valid_to"
    )


def scd2_asof_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each staged incident with the category its description had at the offense time."""
    wh = IncidentWarehouse(spark, data_dir)
    hist = category_history(wh)
    staged = wh.staged.select("incident_id", "offense_description", "offense_datetime",
                              F.col("offense_category").alias("category_now"))
    j = scd.scd2_asof_join(staged, hist, "offense_description", "offense_datetime", ["offense_category"])
    return j.select("incident_id", "offense_description", "offense_datetime",
                    F.col("then_offense_category").alias("category_then"), "category_now")


def scd2_timestamp(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """History of each source row, versioned only when its update time advances.

    With a ``root``, the history lives there and a call applies only new loads.
    """
    wh = IncidentWarehouse(spark, data_dir, root)
    rows = ok_feed(wh.feed, wh.pull_log).select(
        F.col("pull_id").alias("run_id"),
        "sys_id",
        "incident_number",
        clean_text("offense_category").alias("offense_category"),
        clean_text("offense_description").alias("offense_description"),
        parse_utc_text("sys_updated_at").alias("updated"),
    )
    values = ["incident_number", "offense_category", "offense_description"]
    return kept_history(wh, "source_row_history", rows, "updated", lambda runs: scd.scd2_timestamp_replay(runs, "sys_id", values, "updated"))


def reclassification_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """For reclassified descriptions: stored incidents whose category is not the current one."""
    wh = IncidentWarehouse(spark, data_dir)
    hist = category_history(wh)
    per = hist.groupBy("offense_description").agg(
        F.count(F.lit(1)).cast("int").alias("versions"),
        F.max_by("offense_category", F.when(F.col("valid_to").isNull(), 1).otherwise(0)).alias("current_category"),
    ).where(F.col("versions") > 1)
    staged = wh.staged_view().select("offense_description", "offense_category")
    j = staged.join(per, "offense_description")
    counts = j.groupBy("offense_description").agg(
        F.count(F.lit(1)).alias("incidents"),
        F.count_if(~F.col("offense_category").eqNullSafe(F.col("current_category"))).alias("stale_incidents"),
    )
    return per.join(counts, "offense_description", "left").select(
        "offense_description", "versions", "current_category",
        F.coalesce("incidents", F.lit(0)).cast("bigint").alias("incidents"),
        F.coalesce("stale_incidents", F.lit(0)).cast("bigint").alias("stale_incidents"),
    )

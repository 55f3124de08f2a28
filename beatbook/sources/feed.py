"""The landed incident feed and the source state derived from it.

``incident_feed`` holds one row per record per load; ``pull_log`` one row per
load. The *source state* after a load is the latest landed version of every
source row (``sys_id``) among completed loads up to it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, Window
from pyspark.sql import functions as F

from beatbook.session import TASK_ROWS, spread
from beatbook.sources.versioned_table import VersionedTable

# The eleven columns the source sends for every record, in landing order.
SOURCE_COLUMNS = [
    "incident_number",
    "offense_date",
    "offense_description",
    "offense_category",
    "latitude",
    "longitude",
    "street_address",
    "ward",
    "precinct",
    "council_district",
    "reported_date",
]
RECORD_COLUMNS = SOURCE_COLUMNS + ["sys_id", "sys_updated_at"]
STATE_COLUMNS = RECORD_COLUMNS + ["pull_id", "pulled_at"]


def ok_loads(pull_log: DataFrame) -> DataFrame:
    """Completed loads: ``pull_id`` and ``pulled_at`` of rows with status ok."""
    return pull_log.where(F.col("status") == "ok").select("pull_id", "pulled_at")


def ok_feed(feed: DataFrame, pull_log: DataFrame, upto_pull: int | None = None) -> DataFrame:
    """Feed rows landed by completed loads, optionally only up to ``upto_pull``.

    ``pull_log`` has one row per load, so the semi join's build side is
    bounded by the number of loads, never by the feed.
    """
    loads = ok_loads(pull_log).select("pull_id")
    if upto_pull is not None:
        loads = loads.where(F.col("pull_id") <= F.lit(upto_pull))
        feed = feed.where(F.col("pull_id") <= F.lit(upto_pull))
    return feed.join(F.broadcast(loads), "pull_id", "left_semi")


def latest_versions(rows: DataFrame, key: str = "sys_id", order: str = "pull_id") -> DataFrame:
    """One row per ``key``: the row with the greatest ``order`` value.

    A ``row_number`` window: one shuffle by key and one sort inside each
    partition. A key's group holds at most one row per load (plus copies), so
    no group can grow with the data; copies inside one load are identical,
    so a tie on ``order`` cannot change the result.
    """
    w = Window.partitionBy(key).orderBy(F.col(order).desc())
    return rows.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") == 1).drop("_rank")


def source_state(feed: DataFrame, pull_log: DataFrame, upto_pull: int | None = None) -> DataFrame:
    """The source as it stands after the last completed load (or ``upto_pull``).

    One row per ``sys_id`` with the eleven source columns, ``sys_id``,
    ``sys_updated_at``, and the ``pull_id`` / ``pulled_at`` of the kept row.
    Values are copied unchanged.
    """
    rows = ok_feed(feed, pull_log, upto_pull).select(*STATE_COLUMNS)
    # Dealt out first: left to itself, Spark also sorts every file's rows before the shuffle, many at once in large files.
    return latest_versions(spread(rows, -(-feed.count() // TASK_ROWS), "sys_id")).select(*STATE_COLUMNS)


def raw_full_reload(feed: DataFrame, pull_log: DataFrame, table: VersionedTable) -> int:
    """Replace the raw table with the source state after the last completed load.

    Returns the number of rows loaded, counted by the job that writes them. If no completed load
    landed a row, nothing is written and the previous table stays.
    """
    if ok_feed(feed, pull_log).isEmpty():  # before the shuffle by source row
        return 0
    loaded = Observation()
    state = source_state(feed, pull_log).observe(loaded, F.count("*").alias("rows"))
    table.commit(0, table.write(0, state))
    return loaded.get["rows"]

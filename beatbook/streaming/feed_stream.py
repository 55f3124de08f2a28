"""The incident feed as a stream of loads.

The loader writes one small marker file for each load when its rows have landed.
Structured Streaming reads the markers in order; the ``foreachBatch`` handlers read
the rows of the marked loads in parallel from the feed and bring a stored table up
to the newest one. The table's commit log tells which loads it holds, so a
micro-batch that runs again after a restart applies nothing twice.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from beatbook.functions.casts import parse_timestamp_text
from beatbook.plans.marts import IncidentWarehouse
from beatbook.plans.runs import LoadRuns
from beatbook.session import read_if_exists, scratch_path
from beatbook.sources.feed import latest_versions, ok_feed
from beatbook.sources.versioned_table import VersionedTable


def read_loads(spark: SparkSession, landing_dir: str, schema: T.StructType, files_per_batch: int = 1) -> DataFrame:
    """The landed loads as a stream, ``files_per_batch`` files per micro-batch, oldest first."""
    return (
        spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", files_per_batch)
        .option("latestFirst", "false")
        .parquet(f"{landing_dir}/*")
    )


class DailyCountStreamHandler:
    """``foreachBatch`` handler keeping daily counts by each row's latest version.

    A source row moves from the day of its previous version to the day of its new
    one, so corrections and late rows of any age update earlier days. Previous
    versions are looked up in the feed, only for rows that the new loads hold.
    """

    def __init__(self, wh: IncidentWarehouse, root: str):
        self.wh = wh
        self.table = VersionedTable(wh.spark, root)

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        newest = batch.agg(F.max("id")).first()[0]
        last = self.table.last_commit()
        if newest is None or (last and newest <= last[0]):
            return
        # Days instead of the source's texts, as all earlier rows are shuffled.
        rows = ok_feed(self.wh.feed, self.wh.pull_log, newest).select("sys_id", "pull_id", parse_timestamp_text("offense_date").cast("date").alias("offense_date"))
        if last:
            new = latest_versions(rows.where(F.col("pull_id") > last[0]))
            old = latest_versions(rows.where(F.col("pull_id") <= last[0]).join(new.select("sys_id"), "sys_id", "left_semi"))
            changes = self._days(new, 1).unionByName(self._days(old, -1)).unionByName(
                self.table.current().withColumnRenamed("incidents", "n"))
        else:
            changes = self._days(latest_versions(rows), 1)
        counts = changes.where("offense_date IS NOT NULL").groupBy("offense_date").agg(F.sum("n").alias("incidents"))
        self.table.commit(newest, self.table.write(newest, counts.where("incidents > 0")))

    @staticmethod
    def _days(versions: DataFrame, n: int) -> DataFrame:
        return versions.select("offense_date", F.lit(n).cast("bigint").alias("n"))


def run_stream(stream: DataFrame, handler, checkpoint: str, query_name: str) -> int:
    """Run ``handler`` over every landed load until none is left, checkpointing progress.

    Returns the id of the last micro-batch.
    """
    q = (
        stream.writeStream.queryName(query_name)
        .foreachBatch(handler)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()
    if q.exception() is not None:
        raise q.exception()
    progress = q.lastProgress
    return int(progress["batchId"]) if progress else -1


def mark_loads(spark: SparkSession, pull_log: DataFrame, folder: str) -> None:
    """Write a small marker file for each load that has none, oldest first, as the loader does when it is done.

    One task writes all missing markers one after the other, so their times are in the loads' order.
    """
    loads, marked = pull_log.select(F.col("pull_id").cast("bigint").alias("id")), read_if_exists(spark, f"{folder}/*", spark.range(1).schema)
    missing = loads if marked is None else loads.join(marked, "id", "left_anti")
    if not missing.isEmpty():
        missing.coalesce(1).sortWithinPartitions("id").write.option("maxRecordsPerFile", 1).parquet(f"{folder}/loads-{uuid.uuid4().hex[:8]}")


class LoadRunsStreamHandler:
    """``foreachBatch`` handler that applies marked loads to the fact, a run for each.

    A micro-batch holds markers; the loads' rows are read in parallel from the
    landed feed. The runs' commit log decides what is still to do, so a batch that
    comes again after a restart applies nothing twice, and failed loads start no run.
    """

    def __init__(self, job: LoadRuns):
        self.job = job

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        newest = batch.agg(F.max("id")).first()[0]
        if newest is not None:
            self.job.run(upto_pull=newest)


def stream_fct_upsert(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """The incremental fact job driven by the stream of landed loads, a micro-batch and a run for each.

    With a ``root``, the fact and the stream's progress live there, and a restart takes up only new loads.
    """
    root = root or scratch_path(spark, "fact_stream")
    wh = IncidentWarehouse(spark, data_dir)
    mark_loads(spark, wh.pull_log, f"{root}/markers")
    job = LoadRuns(wh, f"{root}/fct_incidents")
    stream = read_loads(spark, f"{root}/markers", spark.range(1).schema)
    run_stream(stream, LoadRunsStreamHandler(job), f"{root}/_checkpoint", "fct_incidents_stream")
    return job.current()


def stream_daily_counts(spark: SparkSession, data_dir: str, loads_per_batch: int = 16, root: str | None = None) -> DataFrame:
    """Daily incident counts kept current as loads stream in, corrections included.

    With a ``root``, the counts and the stream's progress live there, and a restart
    takes up only new loads.
    """
    wh = IncidentWarehouse(spark, data_dir)
    handler = DailyCountStreamHandler(wh, f"{root or scratch_path(spark, 'daily_stream')}/daily_counts")
    markers = f"{scratch_path(spark, 'markers')}" if root is None else f"{root}/markers"
    mark_loads(spark, wh.pull_log, markers)
    stream = read_loads(spark, markers, spark.range(1).schema, loads_per_batch)
    run_stream(stream, handler, f"{handler.table.root}-progress", "daily_counts_stream")
    counts = handler.table.current()
    return spark.createDataFrame([], "offense_date date, incidents bigint") if counts is None else counts

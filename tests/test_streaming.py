"""The streamed fact job and daily counts equal their batch counterparts."""

from __future__ import annotations

from pyspark.sql import functions as F
from beatbook.plans.marts import IncidentWarehouse
from beatbook.streaming import feed_stream as fs
from oracle import rows_of_spark


def test_daily_counts_follow_the_feed_through_a_restart(spark, sf0001, tmp_path):
    wh = IncidentWarehouse(spark, sf0001)
    first = fs.DailyCountStreamHandler(wh, str(tmp_path / "daily_counts"))
    fs.mark_loads(spark, wh.pull_log.where("pull_id <= 30"), str(tmp_path / "markers"))
    fs.run_stream(fs.read_loads(spark, str(tmp_path / "markers"), spark.range(1).schema, 12), first, f"{first.table.root}-progress", "t_daily")

    def counted(upto):
        staged = wh.staged_view(upto).where("offense_date IS NOT NULL")
        return rows_of_spark(staged.groupBy("offense_date").agg(F.count("*").alias("incidents")))

    assert rows_of_spark(first.table.current()) == counted(30)
    got = fs.stream_daily_counts(spark, sf0001, loads_per_batch=40, root=str(tmp_path))
    assert rows_of_spark(got) == counted(None)


def test_loads_are_marked_together_and_in_order(spark, sf0001, tmp_path):
    log, folder = IncidentWarehouse(spark, sf0001).pull_log, tmp_path / "markers"
    spark.sparkContext.setJobGroup("marking", "markers of 40 loads, then of 10 more")
    for upto in (40, 50, 50):
        fs.mark_loads(spark, log.where(f"pull_id <= {upto}"), str(folder))
    jobs = spark.sparkContext.statusTracker().getJobIdsForGroup("marking")
    spark.sparkContext.setJobGroup("", "")
    assert len(jobs) < 40
    files = sorted(folder.glob("*/*.parquet"), key=lambda file: file.stat().st_mtime_ns)
    assert [row["id"] for file in files for row in spark.read.parquet(str(file)).collect()] == list(range(1, 51))

"""Brute-force references: apply loads one at a time with single-step operators."""

from __future__ import annotations

from pyspark.sql import functions as F
from beatbook.plans import models

FACT = models.FACT_COLUMNS


def first_loads(spark, source, folder, upto, failed=()):
    """A copy of the landed tables as they stood after the load numbered ``upto``; the loads in ``failed`` count as stopped."""
    for name in ("incident_feed", "pull_log"):
        table = spark.read.parquet(f"{source}/{name}.parquet").where(F.col("pull_id") <= upto)
        if name == "pull_log":
            table = table.withColumn("status", F.when(F.col("pull_id").isin(*failed), "failed").otherwise(F.col("status")))
        table.write.parquet(f"{folder}/{name}.parquet")
    return str(folder)

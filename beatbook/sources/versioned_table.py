"""A table that jobs extend load by load, whose new versions take effect as a whole."""

from __future__ import annotations

import json
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from beatbook.session import read_if_exists

# The commit log: commits in order, the load that each reaches and where its table is.
COMMIT = "number bigint, pull_id bigint, path string"


class VersionedTable:
    """Versions of a table below ``root``, and a log that names the current one.

    A version is written to a folder of its own and counts once it is logged, so a
    write that stops midway is never read and readers keep the previous version.
    ``details`` are further columns of the log, such as row counts.
    """

    def __init__(self, spark: SparkSession, root: str, details: str = ""):
        self.spark = spark
        self.root = root
        self.schema = T.StructType.fromDDL(f"{COMMIT}, {details}" if details else COMMIT)
        self._number: int | None = None

    def log(self) -> DataFrame:
        log = read_if_exists(self.spark, f"{self.root}/_commits", self.schema)
        return self.spark.createDataFrame([], self.schema) if log is None else log

    def last_commit(self) -> tuple[int, str] | None:
        """(load, path) of the newest commit; a forced refresh commits an earlier load anew."""
        row = self.log().orderBy(F.col("number").desc()).first()
        self._number = row["number"] if row else 0
        return (row["pull_id"], row["path"]) if row else None

    def current(self) -> DataFrame | None:
        last = self.last_commit()
        return self.spark.read.parquet(last[1]) if last else None

    def new_folder(self, pull_id: int) -> str:
        """A folder for a version that no reader sees yet."""
        return f"{self.root}/v-{pull_id:08d}-{uuid.uuid4().hex[:8]}"

    def write(self, pull_id: int, table: DataFrame, partition_by: Sequence[str] = ()) -> str:
        """Write a version that no reader sees yet; returns its folder."""
        path = self.new_folder(pull_id)
        (table.write.partitionBy(*partition_by) if partition_by else table.write).parquet(path)
        return path

    def commit(self, pull_id: int, path: str, **details: int | None) -> None:
        """Make a written version the current one. One job at a time may write to a table."""
        self.commit_all([(pull_id, path, details)])

    def commit_all(self, versions: Sequence[tuple[int, str, dict[str, int | None]]]) -> None:
        """Log several written versions (load, folder, details) in order. One file takes them in, so they count all at once."""
        if self._number is None:
            self.last_commit()
        rows = [{"number": number, "pull_id": pull, "path": path, **details} for number, (pull, path, details) in enumerate(versions, self._number + 1)]
        entries = F.inline(F.from_json(F.lit(json.dumps(rows)), T.ArrayType(self.schema)))
        self.spark.range(0, 1, 1, 1).select(entries).write.mode("append").parquet(f"{self.root}/_commits")
        self._number += len(rows)

"""Building and publishing the incident marts for one landed data folder.

:class:`IncidentWarehouse` reads ``incident_feed`` and ``pull_log`` from a
folder of landed tables. ``table(name)`` gives a relation for queries:
staging is checkpointed once (its lineage holds the source-state shuffle and
every relation reads it), the two derived dimensions are checkpointed (they
are small and joined often), and the fact and calendar stay lazy
projections. ``publish(name, df)`` writes a table under the warehouse root
(by default a fresh folder below the session's checkpoint directory) and
reads it back; the build jobs use it where a table must be replaced.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from beatbook.operators.dimensional import calendar
from beatbook.plans import models
from beatbook.session import read_table, scratch_path
from beatbook.sources.feed import source_state
from beatbook.sources.versioned_table import VersionedTable
from beatbook.sources.warehouse_io import with_comments


class IncidentWarehouse:
    """The incident warehouse over one folder of landed tables."""

    def __init__(self, spark: SparkSession, data_dir: str, root: str | None = None):
        self.spark = spark
        self.data_dir = data_dir
        self.kept = root is not None
        self.root = root or scratch_path(spark, "warehouse")
        self._published: dict[str, DataFrame] = {}

    # ----------------------------------------------------------------- inputs
    @cached_property
    def feed(self) -> DataFrame:
        return read_table(self.spark, self.data_dir, "incident_feed")

    @cached_property
    def pull_log(self) -> DataFrame:
        return read_table(self.spark, self.data_dir, "pull_log")

    def state(self, upto_pull: int | None = None) -> DataFrame:
        """Source state after the last ok load (or after ``upto_pull``), lazily."""
        return source_state(self.feed, self.pull_log, upto_pull)

    def staged_view(self, upto_pull: int | None = None) -> DataFrame:
        """The staging relation as an always-fresh (unstored) relation."""
        return models.stage_incidents(self.state(upto_pull))

    # ------------------------------------------------------------- publishing
    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def versions(self, name: str) -> VersionedTable:
        """Where table ``name`` is published, version by version."""
        return VersionedTable(self.spark, self.path(name))

    def publish(self, name: str, df: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
        """Replace table ``name`` with ``df`` and return it read back.

        Readers keep the previous contents until the new ones are complete, so a write
        that fails midway changes nothing.
        """
        table = self.versions(name)
        path = table.write(0, df, partition_by)
        table.commit(0, path)
        self._published[name] = self.spark.read.parquet(path)
        return self._published[name]

    def stored(self, name: str) -> DataFrame | None:
        """Table ``name`` as last published; None if it never was."""
        return self.versions(name).current()

    def table(self, name: str) -> DataFrame:
        """A relation of the warehouse: as stored below the root that was given, or built on first use."""
        if name not in self._published and self.kept and (found := self.stored(name)) is not None:
            self._published[name] = found
        if name not in self._published:
            builders = {
                "raw_incidents": lambda: self.state(),
                "stg_incidents": lambda: self.store("stg_incidents", models.stage_incidents(self.state())),
                "dim_date": lambda: calendar(self.spark),
                "dim_location": lambda: self.store("dim_location", models.dim_location(self.table("stg_incidents"))),
                "dim_offense": lambda: self.store("dim_offense", models.dim_offense(self.table("stg_incidents"))),
                "fct_incidents": lambda: models.fact_rows(self.table("stg_incidents")),
            }
            self._published[name] = builders[name]()
        return self._published[name]

    def store_star(self) -> None:
        """Store the dimensions and the fact, by offense month, from the source as it stands.

        The calendar carries the month too, so reports that pick years read only those months' files.
        """
        staged = self.store("stg_incidents", self.staged_view())
        self.publish("dim_location", models.dim_location(staged))
        self.publish("dim_offense", models.dim_offense(staged))
        month = F.floor(F.col("date_key") / 100).cast("int").alias("offense_month")
        self.publish("dim_date", calendar(self.spark).select("*", month))
        facts = models.fact_rows(staged).select("*", month)
        # A month's rows meet in few tasks, or every task would write a file for every month.
        self.publish("fct_incidents", facts.hint("rebalance", "offense_month"), ["offense_month"])

    def store(self, name: str, df: DataFrame) -> DataFrame:
        """Write a relation that several steps read, by column, apart from the published tables."""
        path = self.path(f"_shared/{name}-{uuid.uuid4().hex[:8]}")
        df.write.parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)

    def build(self, name: str) -> DataFrame:
        """Rebuild table ``name`` under the warehouse root and return it read back."""
        return self.publish(name, with_comments(self.table(name), models.MART_DESCRIPTIONS.get(name, {})))

    @property
    def raw(self) -> DataFrame:
        return self.table("raw_incidents")

    @property
    def staged(self) -> DataFrame:
        return self.table("stg_incidents")

    @property
    def fact(self) -> DataFrame:
        return self.table("fct_incidents")

    @property
    def dim_date(self) -> DataFrame:
        return self.table("dim_date")

    @property
    def dim_location(self) -> DataFrame:
        return self.table("dim_location")

    @property
    def dim_offense(self) -> DataFrame:
        return self.table("dim_offense")

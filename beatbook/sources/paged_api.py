"""A Spark data source that drains an offset-paged JSON endpoint in parallel.

The driver asks the endpoint for its record count and plans one input
partition per page; executors fetch their pages (with retries) and parse
the records, so no record passes through the driver. Pages are requested in
an explicit order, and the last partition keeps reading until it sees a
short page, so records added after the count are still read. Records a
moving server shifts across a page boundary can be read twice; callers keep
the newest version of each ``sys_id`` (see :func:`latest_by_id`).

The endpoint is reached through a *page source*: an object importable on
the executors, named by ``source`` (``"module:factory"``) and built from the
JSON ``source_args`` option, with ``count()`` and ``fetch(offset, limit,
order)`` returning a page body as JSON text.
"""

from __future__ import annotations

import importlib
import json
import math
import time
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

from beatbook.sources.json_records import RECORD_FIELDS, loads_keep_numbers, record_values

SCHEMA = "page_no int, record_no int, " + ", ".join(f"`{c}` string" for c in RECORD_FIELDS)


class PageFetchError(RuntimeError):
    """A page could not be fetched after all retries."""


def load_source(spec: str, args: dict):
    module, _, name = spec.partition(":")
    return getattr(importlib.import_module(module), name)(**args)


@dataclass
class PagePartition(InputPartition):
    page_no: int
    read_on: bool


class PagedApiReader(DataSourceReader):
    def __init__(self, options: dict):
        self.spec = options["source"]
        self.args = json.loads(options.get("source_args", "{}"))
        self.limit = int(options.get("page_limit", "50000"))
        self.order = options.get("order", ":id")
        self.retries = int(options.get("retries", "3"))
        self.backoff = float(options.get("backoff_seconds", "0.5"))

    def partitions(self):
        total = int(load_source(self.spec, self.args).count())
        pages = max(1, math.ceil(total / self.limit))
        return [PagePartition(i, i == pages - 1) for i in range(pages)]

    def _fetch(self, source, page_no: int) -> list:
        last = None
        for attempt in range(self.retries):
            try:
                body = source.fetch(page_no * self.limit, self.limit, self.order)
                records = loads_keep_numbers(body)
                if not isinstance(records, list):
                    raise PageFetchError(f"page {page_no} is not a JSON array")
                return records
            except Exception as exc:
                last = exc
                time.sleep(self.backoff * attempt)
        raise PageFetchError(f"page {page_no} failed after {self.retries} attempts: {last}")

    def read(self, partition: PagePartition):
        source = load_source(self.spec, self.args)
        page = partition.page_no
        while True:
            records = self._fetch(source, page)
            for i, obj in enumerate(records):
                if isinstance(obj, dict):
                    yield (page, i, *record_values(obj))
            if not partition.read_on or len(records) < self.limit:
                return
            page += 1


class PagedApiDataSource(DataSource):
    """``spark.read.format("paged_api")``: one partition per page of the endpoint."""

    @classmethod
    def name(cls) -> str:
        return "paged_api"

    def schema(self) -> str:
        return SCHEMA

    def reader(self, schema) -> DataSourceReader:
        return PagedApiReader(self.options)


def read_paged_api(spark, source: str, source_args: dict, page_limit: int, order: str = ":id",
                   retries: int = 3) -> DataFrame:
    """Drain one endpoint into raw records (``page_no``, ``record_no`` and the record columns)."""
    spark.dataSource.register(PagedApiDataSource)
    return (
        spark.read.format("paged_api")
        .option("source", source)
        .option("source_args", json.dumps(source_args))
        .option("page_limit", str(page_limit))
        .option("order", order)
        .option("retries", str(retries))
        .load()
    )


def latest_by_id(records: DataFrame) -> DataFrame:
    """One row per ``sys_id``: the newest ``sys_updated_at`` (later page on a tie)."""
    picked = records.groupBy("sys_id").agg(
        F.max_by(F.struct(*[c for c in records.columns if c != "sys_id"]),
                 F.struct("sys_updated_at", "page_no", "record_no")).alias("v")
    )
    return picked.select("sys_id", "v.*").select(*records.columns)

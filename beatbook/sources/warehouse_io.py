"""Moving tables in and out of the warehouse: views, exports, by-name loads.

These cover the edges of the pipeline: publishing a relation as a view with
column descriptions, exporting Parquet with its types, creating an empty
table from staged files' schema, bulk-loading files whose column names differ
in case and order, and loading rows tolerantly (skipping rows whose values
cannot take the target types).
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def with_comments(df: DataFrame, descriptions: dict[str, str]) -> DataFrame:
    """Give columns their descriptions; Parquet files keep them."""
    return df.select(*[
        F.col(c).alias(c, metadata={"comment": descriptions[c]}) if c in descriptions else F.col(c) for c in df.columns
    ])


def publish_view(spark: SparkSession, name: str, df: DataFrame, descriptions: dict[str, str] | None = None) -> DataFrame:
    """Publish ``df`` as an always-fresh temporary view, with column comments."""
    if descriptions:
        df = with_comments(df, descriptions)
    df.createOrReplaceTempView(name)
    return spark.table(name)


def describe_relation(spark: SparkSession, df: DataFrame) -> DataFrame:
    """Columns of ``df`` in order: ordinal, name, Spark SQL type name, description."""
    rows = [
        (i + 1, f.name, f.dataType.simpleString(), f.metadata.get("comment"))
        for i, f in enumerate(df.schema.fields)
    ]
    return spark.createDataFrame(rows, "ordinal int, column_name string, data_type string, description string")


def materialize_table(spark: SparkSession, df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Rebuild a table at ``path`` from ``df`` and return it read back."""
    w = df.write.mode("overwrite")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)
    return spark.read.parquet(path)


def parquet_export(df: DataFrame, path: str) -> DataFrame:
    """Export ``df`` as Parquet files at ``path`` (types kept) and read them back."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def parquet_schema(spark: SparkSession, path: str) -> T.StructType:
    """The column names and types recorded in staged Parquet files (merged)."""
    return spark.read.option("mergeSchema", "true").parquet(path).schema


def create_table_from_files(spark: SparkSession, path: str, table_path: str) -> T.StructType:
    """Create an empty table at ``table_path`` whose schema is that of the files."""
    schema = parquet_schema(spark, path)
    spark.createDataFrame([], schema).write.mode("overwrite").parquet(table_path)
    return schema


def align_by_name(df: DataFrame, target: T.StructType) -> DataFrame:
    """``df``'s columns matched to ``target`` by name, ignoring case and order.

    File columns with no target column are dropped; target columns missing
    from the file are NULL. Values are cast to the target types.
    """
    lower = {c.lower(): c for c in df.columns}
    cols = []
    for f in target.fields:
        src = lower.get(f.name.lower())
        col = F.col(f"`{src}`").cast(f.dataType) if src is not None else F.lit(None).cast(f.dataType)
        cols.append(col.alias(f.name))
    return df.select(*cols)


def copy_by_name(spark: SparkSession, files: list[str], target: T.StructType, table_path: str,
                 mode: str = "overwrite") -> DataFrame:
    """Bulk-load Parquet files into one table, matching columns by name without case.

    Files of one schema are read together, so the plan grows with the number of
    different schemas, not of files; all are written in one job.
    """
    same: dict[str, list[str]] = {}
    for path in files:
        same.setdefault(spark.read.parquet(path).schema.json(), []).append(path)
    parts = [align_by_name(spark.read.parquet(*paths), target) for paths in same.values()]
    reduce(DataFrame.unionByName, parts).write.mode(mode).parquet(table_path)
    return spark.read.parquet(table_path)


def tolerant_cast(df: DataFrame, converters: dict[str, tuple[str, Callable[[Column], Column]]],
                  keep: list[str]) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into rows whose values all convert and rows that do not.

    ``converters`` maps a target column to ``(source column, parse)``; a
    non-NULL source value whose parse gives NULL rejects the whole row.
    Returns ``(kept, rejected)``, computed from one projection.
    """
    bad = F.lit(False)
    out = []
    for target, (src, parse) in converters.items():
        parsed = parse(F.col(src))
        bad = bad | (F.col(src).isNotNull() & parsed.isNull())
        out.append(parsed.alias(target))
    flagged = df.select(*[F.col(c) for c in keep], *out, bad.alias("_rejected"))
    kept = flagged.where(~F.col("_rejected")).drop("_rejected")
    rejected = flagged.where(F.col("_rejected")).drop("_rejected")
    return kept, rejected


def jsonl_write(df: DataFrame, path: str) -> None:
    """Land records as UTF-8 JSON lines (NULL fields are left out, like the feed)."""
    df.write.mode("overwrite").option("ignoreNullFields", "true").json(path)


def csv_seed_load(spark: SparkSession, path: str, schema: T.StructType | str | None = None) -> DataFrame:
    """Load a CSV file with a header as a typed table (explicit schema when given)."""
    reader = spark.read.option("header", "true")
    reader = reader.schema(schema) if schema is not None else reader.option("inferSchema", "true")
    return reader.csv(path)

"""Generic dimensional-model operators: calendars, dimensions, keys, lookups."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from beatbook.functions.keys import date_key, surrogate_key

#: The calendar's columns and their types.
CALENDAR_TYPES = {
    "date_key": "int",
    "full_date": "date",
    "year": "int",
    "quarter": "int",
    "month_num": "int",
    "month_name": "string",
    "day_of_month": "int",
    "day_of_week": "int",
    "day_name": "string",
    "is_weekend": "boolean",
    "week_of_year": "int",
}


def date_spine(spark: SparkSession, start: Column | dt.date | str, end: Column | dt.date | str,
               name: str = "date_day") -> DataFrame:
    """One row per day from ``start`` to ``end`` inclusive, with no gaps.

    Generated with ``spark.range`` so the days are spread over tasks; ``start``
    and ``end`` may be literals or scalar columns of a one-row frame.
    """
    bounds = spark.range(1).select(
        F.to_date(F.lit(start) if not isinstance(start, Column) else start).alias("s"),
        F.to_date(F.lit(end) if not isinstance(end, Column) else end).alias("e"),
    )
    return date_spine_from(bounds, "s", "e", name)


def date_spine_from(bounds: DataFrame, start_col: str, end_col: str, name: str = "date_day") -> DataFrame:
    """Days between two date columns of a one-row frame, inclusive.

    The day numbers are exploded from a single-row sequence; a span is at most
    a few tens of thousands of days, so the row is small whatever the data.
    """
    days = bounds.select(
        F.col(start_col).alias("s"),
        F.explode(F.sequence(F.lit(0), F.datediff(F.col(end_col), F.col(start_col)))).alias("i"),
    )
    return days.select(F.date_add(F.col("s"), F.col("i")).alias(name))


def calendar(spark: SparkSession, start: dt.date | str = "2015-01-01",
             end: dt.date | str = "2030-12-31") -> DataFrame:
    """The calendar dimension over an inclusive range of days.

    Weekdays are ISO (1 = Monday, weekend = 6 and 7), weeks are ISO weeks,
    ``year`` is the calendar year, and names are full English names.
    """
    start_d = dt.date.fromisoformat(str(start))
    end_d = dt.date.fromisoformat(str(end))
    n = (end_d - start_d).days + 1
    d = F.date_add(F.lit(start_d), F.col("id").cast("int"))
    days = spark.range(n).select(d.alias("full_date"))
    dow = F.weekday("full_date") + 1
    return days.select(
        date_key("full_date").alias("date_key"),
        F.col("full_date"),
        F.year("full_date").alias("year"),
        F.quarter("full_date").alias("quarter"),
        F.month("full_date").alias("month_num"),
        F.date_format("full_date", "MMMM").alias("month_name"),
        F.dayofmonth("full_date").alias("day_of_month"),
        dow.alias("day_of_week"),
        F.date_format("full_date", "EEEE").alias("day_name"),
        (dow >= 6).alias("is_weekend"),
        F.weekofyear("full_date").alias("week_of_year"),
    )


def build_dimension(rows: DataFrame, cols: Sequence[str], key_name: str) -> DataFrame:
    """Distinct members of ``cols`` (NULL is a member) with a hashed key first.

    The distinct runs before hashing, so each member is hashed once; the
    aggregate is partial, so a hot member collapses map-side before the
    shuffle.
    """
    members = rows.select(*cols).distinct()
    return members.select(surrogate_key(list(cols)).alias(key_name), *cols)


def sequential_key(dim: DataFrame, order_cols: Sequence[str], name: str, partitions: int | None = None) -> DataFrame:
    """Number rows 1, 2, 3 ... with no gaps in a fixed order (NULLs first).

    Computed without a single-task global window: the rows are range
    partitioned on the sort keys (so partition ids follow the order), each
    partition numbers its own rows, and each partition's offset is the row
    count of all earlier partitions (one small row per partition). A rerun
    after new members arrive may renumber rows, which is why hashed keys are
    preferred.
    """
    order = [F.col(c).asc_nulls_first() for c in order_cols]
    n = partitions or dim.sparkSession.sparkContext.defaultParallelism
    # Materialised once so the counts and the numbering see the same partitions.
    ranged = dim.repartitionByRange(n, *order).withColumn("_part", F.spark_partition_id()).checkpoint(eager=True)
    counts = ranged.groupBy("_part").count().collect()
    offsets, total = [], 0
    for r in sorted(counts, key=lambda r: r["_part"]):
        offsets.append((r["_part"], total))
        total += r["count"]
    offset_df = dim.sparkSession.createDataFrame(offsets or [(0, 0)], "_part int, _offset bigint")
    w = Window.partitionBy("_part").orderBy(*order)
    numbered = ranged.withColumn("_n", F.row_number().over(w)).join(F.broadcast(offset_df), "_part")
    return numbered.select((F.col("_offset") + F.col("_n")).cast("int").alias(name), *dim.columns)


def null_safe_lookup(facts: DataFrame, dim: DataFrame, cols: Sequence[str], key_name: str,
                     out_name: str | None = None) -> DataFrame:
    """Left join ``dim`` on several natural-key columns, NULL matching NULL.

    Returns every fact row once with the dimension key as ``out_name``. The
    dimension must have one row per member (it is built with a distinct), so
    the join cannot add rows.
    """
    out_name = out_name or key_name
    d = dim.select(F.col(key_name).alias(out_name), *[F.col(c).alias("_d_" + c) for c in cols])
    cond = None
    for c in cols:
        term = facts[c].eqNullSafe(d["_d_" + c])
        cond = term if cond is None else cond & term
    joined = facts.join(d, cond, "left")
    return joined.drop(*["_d_" + c for c in cols])


def star_join(fact: DataFrame, dims: Sequence[tuple[DataFrame, str | list[str]]], how: str = "inner") -> DataFrame:
    """Join the fact to each ``(dimension, key)``; orphans drop out when inner.

    The planner picks each join by the dimension's size in bytes, and adaptive
    execution corrects it at run time.
    """
    out = fact
    for dim, key in dims:
        out = out.join(dim, key, how)
    return out

"""Generic analytical operators: counts, averages, top-k, pivots, gapless series."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def row_count(df: DataFrame, name: str = "row_count") -> DataFrame:
    """One row with the number of rows of ``df``."""
    return df.agg(F.count(F.lit(1)).alias(name))


def column_averages(df: DataFrame, cols: Sequence[str], prefix: str = "avg_") -> DataFrame:
    """One ``avg_<col>`` per listed column; NULLs are neither summed nor counted."""
    return df.agg(*[F.avg(F.col(c).cast("double")).alias(prefix + c) for c in cols])


def top_n(df: DataFrame, order: Sequence[Column], n: int, rank_name: str | None = None) -> DataFrame:
    """The first ``n`` rows in ``order``, optionally numbered 1..n.

    ``orderBy().limit()`` plans as ``TakeOrderedAndProject``: each task keeps
    its own top ``n`` and only those reach the final merge, so no full sort
    or shuffle of ``df`` happens. The numbering runs on those ``n`` rows.
    """
    top = df.orderBy(*order).limit(n)
    if rank_name is None:
        return top
    w = Window.orderBy(*order)
    return top.select(F.row_number().over(w).alias(rank_name), *top.columns)


def pivot_counts(df: DataFrame, row_key: str | Sequence[str], pivot_col: str, values: Sequence,
                 measure: Column, names: Sequence[str]) -> DataFrame:
    """Values of ``pivot_col`` as columns (``names``), zero where absent.

    The list of pivot values is given, so Spark skips the extra job that would
    find them and plans one aggregate whose width is fixed.
    """
    keys = [row_key] if isinstance(row_key, str) else list(row_key)
    wide = df.groupBy(*keys).pivot(pivot_col, list(values)).agg(measure)
    return wide.select(
        *keys,
        *[F.coalesce(F.col(str(v)), F.lit(0)).cast("bigint").alias(n) for v, n in zip(values, names)],
    )


def unpivot_columns(df: DataFrame, ids: Sequence[str], cols: Sequence[str], name: str, value: str) -> DataFrame:
    """Columns to rows: one row per id and listed column."""
    return df.unpivot(list(ids), list(cols), name, value)


def rolling_sum_by_day(daily: DataFrame, day: str, measure: str, days: int, out: str) -> DataFrame:
    """Sum of ``measure`` over the ``days`` days ending on each day (inclusive).

    Each daily value is sent to the ``days`` days it counts for and summed per
    day, so the work is spread over tasks instead of one ordered window over
    all days.
    """
    shifted = daily.select(
        F.explode(F.sequence(F.lit(0), F.lit(days - 1))).alias("_k"), F.col(day), F.col(measure)
    ).select(F.date_add(F.col(day), F.col("_k")).alias(day), F.col(measure))
    return shifted.groupBy(day).agg(F.sum(measure).cast("bigint").alias(out))

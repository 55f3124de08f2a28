"""Intermediate tables in the session's shared folder."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from beatbook.session import scratch_path


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write a table to the shared folder and read it back.

    Later steps start from the files, so a lost executor costs only its own
    tasks, and values such as row numbers stay what they were.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


#: The filter below has two to this power bits.
FILTER_BITS = 18


def key_filter(keys: DataFrame) -> Callable[[Column], Column]:
    """A test that is true for every 64-bit hash in the one column of ``keys``, and for few others.

    The filter has a fixed size: at most 4,096 numbers reach the driver. With
    very many keys it lets everything pass, so use it only to spare a join rows
    that it would drop anyway.
    """
    hashed = keys.toDF("key").select((F.col("key").bitwiseAND(F.lit((1 << FILTER_BITS) - 1))).alias("bit"))
    words = hashed.groupBy(F.shiftright("bit", 6).alias("word")).agg(F.bit_or(F.expr("shiftleft(1L, cast(bit & 63 AS int))")).alias("bits")).collect()
    known = dict.fromkeys(range(1 << (FILTER_BITS - 6)), 0) | {r.word: r.bits for r in words}
    table = F.split(F.lit(",".join(map(str, known.values()))), ",").cast("array<bigint>")

    def test(key: Column) -> Column:
        bit = key.bitwiseAND(F.lit((1 << FILTER_BITS) - 1))
        return F.getbit(F.get(table, F.shiftright(bit, 6).cast("int")), bit.bitwiseAND(F.lit(63))) == 1

    return test


def fresh_name(df: DataFrame, name: str) -> str:
    """The name, with underscores before it if the table has such a column."""
    taken = {column.lower() for column in df.columns}
    while name.lower() in taken:
        name = f"_{name}"
    return name

"""Mix sources to target weights by a low-discrepancy schedule of equal blocks.

Each source is one long line of words, its documents in shuffled order, cut into
equal blocks. Slots of the mix are points of the golden-ratio sequence; a
source's share of the unit line decides which points are its own, so at any
moment each source is within a few blocks of its share. A source's n-th slot
takes its n-th block, starting over when the source is used up.
"""

from __future__ import annotations

import json
import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from beatbook.llm.tables import stored
from beatbook.session import read_table

#: Words in a block.
BLOCK = 64
#: Most times that a source is repeated.
MOST_REPEATS = 3
#: Source weights, given to sources in order and repeating.
WEIGHTS = (1, 2, 3)

_GOLDEN = (math.sqrt(5) - 1) / 2
_CELLS = 4096


def targets(sizes: list[int], weights: tuple[int, ...] = WEIGHTS, most: int = MOST_REPEATS) -> list[float]:
    """Share the total of all sizes by weight, none above ``most`` times its own size.

    What a full source can't take is shared again among the others by weight.
    """
    shares = [0.0] * len(sizes)
    rest, open_sources = float(sum(sizes)), list(range(len(sizes)))
    while open_sources:
        unit = rest / sum(weights[i % len(weights)] for i in open_sources)
        full = [i for i in open_sources if unit * weights[i % len(weights)] > most * sizes[i]]
        for i in full or open_sources:
            shares[i] = float(most * sizes[i]) if full else unit * weights[i % len(weights)]
        if not full:
            break
        rest -= sum(shares[i] for i in full)
        open_sources = [i for i in open_sources if i not in set(full)]
    return shares


def _table(spark: SparkSession, rows: list[dict], schema: str) -> DataFrame:
    """A small table from rows on the driver."""
    return spark.range(1).select(F.inline(F.from_json(F.lit(json.dumps(rows)), f"array<struct<{schema}>>")))


def _shuffled(sized: DataFrame) -> DataFrame:
    """Add ``start``, each document's place on its source's line of words.

    Places are summed up within slices of a source and over the slices' totals,
    so a source of any size is spread over many tasks. The order follows ids and texts, so it
    does not depend on how the rows are split; only equal rows may change places.
    """
    sliced = sized.withColumn("slice", F.pmod("place", F.lit(1024)))
    totals = sliced.groupBy("number", "slice").agg(F.sum("size").alias("words"))
    before = totals.select("number", "slice", (F.sum("words").over(Window.partitionBy("number").orderBy("slice")) - F.col("words")).alias("before"))
    order = Window.partitionBy("number", "slice").orderBy("place", "row")
    placed = sliced.withColumn("start", F.sum("size").over(order) - F.col("size"))
    return placed.join(before, ["number", "slice"]).withColumn("start", F.col("start") + F.col("before")).drop("before", "slice", "place")


def _slots(spark: SparkSession, shares: list[float]) -> DataFrame:
    """(slot, number, block): which source's which block each slot of the mix takes."""
    total = sum(shares)
    edges, low = [], 0.0
    for number, share in enumerate(shares):
        high = low + share / total
        edges += [{"number": number, "cell": c, "low": low, "high": high} for c in range(int(low * _CELLS), int(high * _CELLS) + 1) if share]
        low = high
    slots = math.ceil(total / BLOCK)
    half = 1 << 20
    point = (F.floor(F.col("slot") / half) * math.fmod(half * _GOLDEN, 1) + F.pmod("slot", F.lit(half)) * _GOLDEN) % 1
    points = spark.range(slots).withColumnRenamed("id", "slot").withColumn("point", point).withColumn("cell", F.floor(F.col("point") * _CELLS).cast("int"))
    # At most a row for each source and cell.
    owners = F.broadcast(_table(spark, edges, "number int, cell int, low double, high double"))
    owned = points.join(owners, "cell").where("point >= low AND point < high").select("slot", "number", F.shiftright("slot", 15).alias("part"))
    counts = owned.groupBy("number", "part").agg(F.count("*").alias("n"))
    before = counts.select("number", "part", (F.sum("n").over(Window.partitionBy("number").orderBy("part")) - F.col("n")).alias("before"))
    ranked = owned.withColumn("rank", F.row_number().over(Window.partitionBy("number", "part").orderBy("slot")) - 1)
    ranked = ranked.join(before, ["number", "part"]).select("slot", "number", (F.col("rank") + F.col("before")).alias("block"))
    # The sequence leaves a source a few blocks short at most; those follow at the end.
    wanted = _table(spark, [{"number": i, "blocks": math.ceil(round(share) / BLOCK)} for i, share in enumerate(shares)], "number int, blocks bigint")
    short = wanted.join(counts.groupBy("number").agg(F.sum("n").alias("n")), "number", "left").where("blocks > coalesce(n, 0)")
    short = short.select("number", F.expr("explode(sequence(coalesce(n, 0L), blocks - 1))").alias("block"))
    return ranked.unionByName(short.withColumn("slot", slots + F.col("block") * len(shares) + F.col("number")))


def mixed(documents: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Plan the mix of documents (doc_id, text, source).

    Returns the sized documents (row, doc_id, size, source_size, target) and the
    mix (slot, row, doc_id, first_word, words): which words of which documents
    each slot holds. Sources are ordered by code point, null last. Texts without
    words take no part; one number for each source reaches the driver.
    """
    spark = documents.sparkSession
    size = F.coalesce(F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("bigint")
    sized = stored(documents.select(F.monotonically_increasing_id().alias("row"), "doc_id", F.col("source").cast("string").alias("source"), size.alias("size"), F.xxhash64("doc_id", "text").alias("place")), "document-sizes")
    sources = sized.groupBy("source").agg(F.sum("size").alias("size")).orderBy(F.col("source").asc_nulls_last()).collect()
    shares = targets([r["size"] for r in sources])
    rows = [{"number": i, "name": r.source, "source_size": r["size"], "target": share} for i, (r, share) in enumerate(zip(sources, shares))]
    known = _table(spark, rows, "number int, name string, source_size bigint, target double")
    sized = sized.join(F.broadcast(known), F.expr("source <=> name")).drop("name")
    if not sum(shares):
        return sized, sized.selectExpr("row AS slot", "row", "doc_id", "size AS first_word", "size AS words").where("false")

    again = F.expr("explode(sequence(0L, cast(ceil(target / source_size) AS bigint) - 1))")
    passes = _shuffled(sized.where("size > 0")).select("*", again.alias("pass")).withColumn("low", F.expr("start + pass * source_size"))
    passes = passes.withColumn("high", F.least(F.expr("low + size"), F.round("target").cast("bigint"))).where("low < high")
    pieces = passes.select("number", "row", "doc_id", "low", "high", F.expr(f"explode(sequence(low div {BLOCK}, (high - 1) div {BLOCK}))").alias("block"))
    held = pieces.join(_slots(spark, shares), ["number", "block"])
    first = F.greatest("low", F.col("block") * BLOCK)
    words = F.least("high", (F.col("block") + 1) * BLOCK) - first
    return sized, held.select("slot", "row", "doc_id", (first - F.col("low")).alias("first_word"), words.alias("words"))


def mixture(documents: DataFrame) -> DataFrame:
    """How many words of each document the mix takes: a row per document row.

    Returns doc_id, size, source_size, target (its source's) and taken.
    """
    sized, mix = mixed(documents)
    taken = mix.groupBy("row").agg(F.sum("words").alias("taken"))
    return sized.join(taken, "row", "left").select("doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).alias("taken"))


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """The mix of all documents with sources weighted 1, 2, 3 in turn."""
    return mixture(read_table(spark, data_dir, "documents"))

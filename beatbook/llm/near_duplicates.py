"""Near-duplicate documents by b-bit MinHash over runs of words.

Each text's 240 minima form 40 bands of 6. Texts that agree in a band are
candidates; of two texts at the threshold, 5 in a million agree in none. Of each
minimum two bits are kept, and counting equal bits estimates the similarity,
corrected for bits that agree by chance. Candidates whose estimate is not far
below the threshold are compared on their full sets.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from beatbook.llm.groups import bucket_groups
from beatbook.llm.tables import stored
from beatbook.llm.text_arrays import NON_SPACE, find_words, gram_hashes, mix, text_slices
from beatbook.session import read_table

BANDS = 40
BAND_ROWS = 6
MINIMA = BANDS * BAND_ROWS
#: Bits kept of each minimum.
BITS = 2
#: Shared part of two sets' union from which texts are near duplicates, in percent.
PERCENT = 80
#: Candidates estimated below this share no link: five standard errors under the threshold.
LEAST_ESTIMATE = 0.65

_seeds = mix(np.arange(1, 2 * MINIMA + 1, dtype=np.uint64))
_FLIPS = (_seeds[:MINIMA] >> np.uint64(32)).astype(np.uint32)
_FACTORS = (_seeds[MINIMA:] >> np.uint64(32)).astype(np.uint32) | np.uint32(1)


def shingle_sets(column: pa.Array, size: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Per slice of rows: distinct shingle hashes, row by row, and each row's bounds in them.

    A text of fewer words than a shingle is one shingle; without words, none.
    """
    for part in text_slices(column):
        words = find_words(part, NON_SPACE)
        grams, ok = gram_hashes(words, size)
        rows, grams = words.row[: len(grams)][ok], grams[ok]
        counts = np.bincount(words.row, minlength=part.rows)
        first_word = np.cumsum(counts) - counts
        for short in range(1, size):
            whole, _ = gram_hashes(words, short)
            few = np.flatnonzero(counts == short)
            rows, grams = np.append(rows, few), np.append(grams, whole[first_word[few]])
        order = np.lexsort((grams, rows))
        rows, grams = rows[order], grams[order]
        new = np.ones(len(rows), bool)
        new[1:] = (rows[1:] != rows[:-1]) | (grams[1:] != grams[:-1])
        rows, grams = rows[new], grams[new]
        yield grams, np.searchsorted(rows, np.arange(part.rows + 1))


def _signatures(grams: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Minima of each non-empty row under every hash function: a row each."""
    folded = (grams >> np.uint64(32)).astype(np.uint32)
    starts = bounds[:-1][bounds[:-1] < bounds[1:]]
    minima = np.empty((MINIMA, len(starts)), np.uint32)
    for k in range(MINIMA):
        np.minimum.reduceat((folded ^ _FLIPS[k]) * _FACTORS[k], starts, out=minima[k])
    return np.ascontiguousarray(minima.T)


def _packed(minima: np.ndarray) -> np.ndarray:
    """The low bits of the minima as 64-bit numbers, one bit plane after the other."""
    planes = [np.packbits((minima >> np.uint32(bit)) & np.uint32(1), axis=1) for bit in range(BITS)]
    width = -(-MINIMA // 64) * 8
    return np.ascontiguousarray(np.hstack([np.pad(p, ((0, 0), (0, width - p.shape[1]))) for p in planes])).view(np.int64)


def signed(texts: DataFrame, size: int = 2) -> DataFrame:
    """Replace ``text`` by n_shingles, set_key (equal for equal sets), bands and planes."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            done = 0
            for grams, bounds in shingle_sets(batch.column("text"), size):
                sizes = np.diff(bounds)
                full = np.flatnonzero(sizes)
                keys, bands, planes = [None] * len(sizes), [None] * len(sizes), [None] * len(sizes)
                if len(full):
                    minima = _signatures(grams, bounds)
                    mixed = np.zeros((len(full), BANDS), np.uint64) + np.arange(BANDS, dtype=np.uint64)
                    for i in range(BAND_ROWS):
                        mixed = mix(mixed * np.uint64(31) + minima[:, i::BAND_ROWS])
                    packed = _packed(minima)
                    for i, row in enumerate(full.tolist()):
                        keys[row] = hashlib.blake2b(grams[bounds[row] : bounds[row + 1]].tobytes(), digest_size=16).digest()
                        bands[row], planes[row] = mixed[i].view(np.int64), packed[i]
                columns = [batch.column(i).slice(done, len(sizes)) for i, name in enumerate(batch.schema.names) if name != "text"]
                columns += [pa.array(sizes), pa.array(keys, pa.binary()), pa.array(bands, pa.list_(pa.int64())), pa.array(planes, pa.list_(pa.int64()))]
                yield pa.RecordBatch.from_arrays(columns, [*(x for x in batch.schema.names if x != "text"), "n_shingles", "set_key", "bands", "planes"])
                done += len(sizes)

    kept = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in texts.schema if f.name != "text")
    return texts.mapInArrow(sign, f"{kept}, n_shingles bigint, set_key binary, bands array<bigint>, planes array<bigint>")


def with_sets(texts: DataFrame, size: int = 2) -> DataFrame:
    """Replace ``text`` by ``shingles``, the full set of shingle hashes."""

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            done = 0
            for grams, bounds in shingle_sets(batch.column("text"), size):
                rows = len(bounds) - 1
                columns = [batch.column(i).slice(done, rows) for i, name in enumerate(batch.schema.names) if name != "text"]
                columns.append(pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(grams.view(np.int64))))
                yield pa.RecordBatch.from_arrays(columns, [*(x for x in batch.schema.names if x != "text"), "shingles"])
                done += rows

    kept = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in texts.schema if f.name != "text")
    return texts.mapInArrow(sets, f"{kept}, shingles array<bigint>")


def estimated_similarity(a: str, b: str) -> Column:
    """Similarity of two packed signatures, without the minima that agree by chance."""
    width = -(-MINIMA // 64)
    differing = " + ".join(
        "bit_count(" + " | ".join(f"({a}[{bit * width + i}] ^ {b}[{bit * width + i}])" for bit in range(BITS)) + ")" for i in range(width)
    )
    chance = 2.0**-BITS
    return (1 - F.expr(differing) / F.lit(float(MINIMA)) - chance) / (1 - chance)


def near_duplicate_groups(documents: DataFrame, size: int = 2) -> DataFrame:
    """Put every document in the group of its near duplicates.

    documents: doc_id, text. Returns a row per document row: doc_id, text_key
    (hash of the text), n_shingles, component_id (the group's smallest doc_id)
    and kept, true for the document of that id.

    Texts are sets of ``size`` words in a row, A to Z in lower case; two are linked if
    they share at least 80% of their union. Null, empty and blank texts have no words
    and stand alone. Rows that repeat a doc_id share its fate if their texts are
    linked. A null doc_id never names a group that has another. Other columns
    are ignored.
    """
    texts = documents.select("doc_id", "text", F.xxhash64("text").alias("text_key"))
    rows = stored(signed(texts.withColumn("row", F.monotonically_increasing_id()), size), "signatures")
    classes = stored(
        rows.where("n_shingles > 0").groupBy("set_key").agg(F.min("row").alias("node"), F.min("doc_id").alias("first_id")), "equal-sets"
    )
    nodes = rows.join(classes.select(F.col("node").alias("row")), "row", "left_semi").withColumnRenamed("row", "node")

    def near(x: str, y: str) -> Column:
        return estimated_similarity(x, y) >= LEAST_ESTIMATE

    def sets(needed: DataFrame) -> DataFrame:
        named = nodes.select("node", "doc_id", "text_key").join(needed, "node").groupBy(F.col("doc_id").alias("id"), F.col("text_key").alias("key")).agg(F.min("node").alias("node"))
        found = texts.join(named, F.expr("doc_id <=> id AND text_key = key")).select("node", "text").dropDuplicates(["node"])
        return with_sets(found, size).withColumnRenamed("shingles", "detail")

    def linked(x: str, y: str) -> Column:
        # The shared part of the union, without writing the intersection twice.
        return F.expr(f"{100 + PERCENT} * size(array_intersect({x}, {y})) >= {PERCENT} * (size({x}) + size({y}))")

    members = nodes.select(F.explode("bands").alias("bucket"), "node")
    groups = bucket_groups(members, nodes.select("node", F.col("planes").alias("sketch")), near, sets, linked)
    placed = classes.join(groups, "node", "left").withColumn("root", F.coalesce("root", "node"))
    names = placed.groupBy("root").agg(F.min("first_id").alias("component_id"))
    named = placed.join(names, "root").select("set_key", "component_id")
    return (
        rows.select("doc_id", "text_key", "n_shingles", "set_key").join(named, "set_key", "left")
        .select("doc_id", "text_key", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))
        .withColumn("kept", F.expr("doc_id <=> component_id"))
    )


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's group of near duplicates and whether it is the one to keep."""
    return near_duplicate_groups(read_table(spark, data_dir, "documents"), 2).drop("text_key")

"""Find benchmark passages in training documents by winnowed word fingerprints.

Both sides keep, of every six consecutive 5-word hashes, the smallest. Two
texts that share ten words in a row share those six hashes and therefore the
one kept, so no shared window of ten words is missed. Kept hashes are joined
and each hit is extended word by word to the full shared run.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from beatbook.llm.tables import stored
from beatbook.llm.text_arrays import ALPHANUMERIC, SLICE_BYTES, Words, find_words, gram_hashes, text_slices
from beatbook.session import read_table

#: Words that must agree in a row; an item of fewer words must agree whole.
SPAN = 10
#: Words in one fingerprint.
GRAM = 5
#: The filter has two to this power bits, whatever the benchmark's size.
FILTER_BITS = 22

_MARK = "struct<length:int,gram:bigint,at:int,before:array<string>,after:array<string>>"
_MARK_ARROW = pa.list_(pa.struct([
    ("length", pa.int32()), ("gram", pa.int64()), ("at", pa.int32()),
    ("before", pa.list_(pa.string())), ("after", pa.list_(pa.string())),
]))


def winnow(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """First words and hashes of the 5-word grams that are smallest in some window.

    All grams that tie for the smallest are kept.
    """
    grams, _ = gram_hashes(words, GRAM)
    span = SPAN - GRAM + 1
    windows = len(words.hash) - SPAN + 1
    if windows <= 0:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    least = grams[:windows].copy()
    for i in range(1, span):
        np.minimum(least, grams[i : i + windows], out=least)
    least[words.row[:windows] != words.row[SPAN - 1 :]] = 0
    best = np.zeros(len(grams), np.uint64)
    for i in range(span):
        np.maximum(best[i : i + windows], least, out=best[i : i + windows])
    at = np.flatnonzero((best == grams) & (best > 0))
    return at, grams[at]


def _marks(words: Words, text: np.ndarray, first_word: np.ndarray, length: int, at: np.ndarray, grams: np.ndarray, reach: int) -> list[tuple[int, dict]]:
    """(row, mark) of each gram with up to ``reach`` words around it."""
    found = []
    last_word = np.append(first_word[1:], len(words.row))
    word = lambda i: text[words.start[i] : words.end[i]].tobytes().lower().decode()
    for i, gram in zip(at.tolist(), grams.view(np.int64).tolist()):
        row = int(words.row[i])
        low, high = int(first_word[row]), int(last_word[row])
        found.append((row, {
            "length": length, "gram": gram, "at": i - low,
            "before": [word(j) for j in range(i - 1, max(low, i - reach) - 1, -1)],
            "after": [word(j) for j in range(i, min(high, i + length + reach))],
        }))
    return found


def fingerprints(df: DataFrame, short_lengths: list[int], known: np.ndarray | None) -> DataFrame:
    """Add ``n_words`` and ``marks``, the row's fingerprints with their surroundings.

    ``known`` is the filter of fingerprints worth keeping; without it, the rows
    are benchmark items, of which all are kept, those of short items whole.
    """
    keep = None if known is None else df.sparkSession.sparkContext.broadcast(known)

    def wanted(grams: np.ndarray) -> np.ndarray:
        bit = grams >> np.uint64(64 - FILTER_BITS)
        return (keep.value[(bit >> np.uint64(6)).astype(np.int64)] >> (bit & np.uint64(63))) & np.uint64(1) > 0

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n_words, marks = [], []
            for part in text_slices(batch.column("text")):
                words = find_words(part, ALPHANUMERIC)
                counts = np.bincount(words.row, minlength=part.rows)
                first_word = np.cumsum(counts) - counts
                at, grams = winnow(words)
                if keep is not None:
                    chosen = wanted(grams)
                    at, grams = at[chosen], grams[chosen]
                found = _marks(words, part.data, first_word, GRAM, at, grams, SPAN - GRAM)
                for length in short_lengths if keep is not None else range(1, SPAN):
                    grams, ok = gram_hashes(words, length)
                    ok = ok & wanted(grams) if keep is not None else ok & (counts[words.row[: len(grams)]] == length)
                    at = np.flatnonzero(ok)
                    found += _marks(words, part.data, first_word, length, at, grams[at], 0)
                rows = [[] for _ in range(part.rows)]
                for row, mark in found:
                    rows[row].append(mark)
                n_words.append(counts)
                marks += rows
            columns = [batch.column(i) for i, name in enumerate(batch.schema.names) if name != "text"]
            columns += [pa.array(np.concatenate(n_words or [np.zeros(0, np.int64)])), pa.array(marks, _MARK_ARROW)]
            yield pa.RecordBatch.from_arrays(columns, [*(x for x in batch.schema.names if x != "text"), "n_words", "marks"])

    kept = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in df.schema if f.name != "text")
    return df.mapInArrow(scan, f"{kept}, n_words bigint, marks array<{_MARK}>")


def fingerprint_filter(marks: DataFrame) -> np.ndarray:
    """A bit for the leading bits of each hash: at most 65,536 numbers reach the driver."""
    bit = F.shiftrightunsigned("gram", 64 - FILTER_BITS)
    words = (
        marks.select(F.shiftright(bit, 6).alias("word"), bit.bitwiseAND(F.lit(63)).cast("int").alias("bit"))
        .groupBy("word").agg(F.bit_or(F.expr("shiftleft(1L, bit)")).alias("bits")).collect()
    )
    known = np.zeros(1 << (FILTER_BITS - 6), np.int64)
    for row in words:
        known[row.word] = row.bits
    return known.view(np.uint64)


def _agreeing(a: str, b: str) -> str:
    """SQL for the number of leading elements in which two arrays agree."""
    same = f"zip_with({a}, {b}, (x, y) -> coalesce(x = y, false))"
    return f"CASE WHEN array_position({same}, false) = 0 THEN size({same}) ELSE cast(array_position({same}, false) AS int) - 1 END"


def contamination(documents: DataFrame, items: DataFrame) -> DataFrame:
    """Words of each document that lie in passages of benchmark items.

    documents: doc_id, text. items: item_id, text. Words are runs of ASCII
    letters and digits (case ignored) and non-ASCII characters. A passage is ten
    consecutive words of an item, or a whole item of fewer words.

    Returns a row per document row: doc_id, n_words, n_hit (words inside some
    passage), n_items, items (their ids as strings, sorted). Null texts have no
    words; items without an id count in n_hit but can't be named; repeated rows
    have equal results; other columns are ignored.
    """
    benchmark = stored(
        fingerprints(items.select(F.col("item_id").cast("string").alias("item_id"), "text"), [], None)
        .select("item_id", F.least("n_words", F.lit(SPAN)).alias("need"), F.explode("marks").alias("m")).select("item_id", "need", "m.*"),
        "benchmark-marks",
    )
    short = sorted(r.length for r in benchmark.where(f"need < {SPAN}").select("length").distinct().collect())
    texts = documents.select(F.monotonically_increasing_id().alias("row"), "doc_id", "text")
    scanned = stored(fingerprints(texts, short, fingerprint_filter(benchmark)), "document-marks")

    hits = scanned.select("row", F.explode("marks").alias("d")).join(
        benchmark.select("item_id", "need", F.struct("length", "gram", "before", "after").alias("b")),
        F.expr("d.gram = b.gram AND d.length = b.length"),
    )
    runs = (
        hits.select("row", "item_id", "need", "d.at", F.expr(_agreeing("d.before", "b.before")).alias("left"), F.expr(_agreeing("d.after", "b.after")).alias("right"))
        .where("left + right >= need")
        .select("row", "item_id", F.expr("struct(at - left AS low, at + right AS high)").alias("run"))
    )
    found = runs.groupBy("row").agg(F.sort_array(F.collect_set("run")).alias("runs"), F.sort_array(F.collect_set("item_id")).alias("items"))
    covered = F.expr(
        "aggregate(runs, struct(0L AS n, 0 AS upto), (a, r) -> struct("
        "a.n + greatest(0, r.high - greatest(r.low, a.upto)) AS n, greatest(a.upto, r.high) AS upto), a -> a.n)"
    )
    return scanned.drop("marks").join(found, "row", "left").select(
        "doc_id", "n_words",
        F.coalesce(covered, F.lit(0)).cast("bigint").alias("n_hit"),
        F.coalesce(F.size("items"), F.lit(0)).cast("bigint").alias("n_items"),
        F.coalesce("items", F.array().cast("array<string>")).alias("items"),
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each document is benchmark text, and a digest of the items found."""
    found = contamination(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit", "n_items",
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )

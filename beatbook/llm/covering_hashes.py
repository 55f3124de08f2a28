"""Near-duplicate documents by SimHash fingerprints and covering locality-sensitive hashing.

Every bit of a fingerprint has a number from 1 to 31, read as a vector of five bits.
Each of the 31 tables belongs to such a vector too and looks only at fingerprint
bits whose vector has an odd number of ones in common with its own. Four
differing bits span at most four of the five dimensions, so some table's vector is
even with all of them: two fingerprints that differ in up to four bits always agree in
a table, whatever the bits.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from beatbook.llm.groups import connected
from beatbook.llm.tables import stored
from beatbook.session import read_table

SHINGLE = 4
SEED = 42
#: Fingerprints link if they differ in at most this many bits.
RADIUS = 4
#: Fingerprints of one bucket that a task compares with each other; larger buckets meet at midpoints.
CROWD = 1024

_PIECE = 1 << 20
_LOWER = bytes.maketrans(bytes(range(65, 91)), bytes(range(97, 123)))


def covering_masks(radius: int = RADIUS) -> list[int]:
    """Bit masks such that any ``radius`` of 64 bits are all outside at least one mask."""
    vectors = (1 << (radius + 1)) - 1
    return [sum(1 << bit for bit in range(64) if (table & (1 + bit % vectors)).bit_count() % 2) for table in range(1, vectors + 1)]


def _shingle_hashes(text: bytes) -> Iterator[np.ndarray]:
    """Hashes of every run of words, a piece of the text at a time."""
    words, at, first = [], 0, True
    while at < len(text):
        end = at + _PIECE
        while end < len(text) and not text[end : end + 1].isspace():
            end += 1
        words += text[at:end].translate(_LOWER).split()
        at = end
        runs = list(map(b" ".join, zip(*(words[i:] for i in range(SHINGLE)))))
        if at >= len(text) and first and not runs and words:
            runs = [b" ".join(words)]
        if runs:
            first = False
            yield np.frombuffer(b"".join([xxhash.xxh64_digest(run, SEED) for run in runs]), ">u8").astype(np.uint64)
            words = words[-SHINGLE + 1 :]


def simhash(text: str | None) -> int:
    """64 bits, each 1 if more than half of the text's shingle hashes have it; 0 without words."""
    ones, total = np.zeros(64, np.int64), 0
    for hashes in _shingle_hashes((text or "").encode()):
        total += len(hashes)
        for part in range(0, len(hashes), 1 << 14):
            ones += np.unpackbits(hashes[part : part + (1 << 14)].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > total, bitorder="little").view(np.int64)[0])


def fingerprints(documents: DataFrame) -> DataFrame:
    """doc_id and fingerprint, a signed 64-bit number, of every row."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = pa.array([simhash(text.as_py()) for text in batch.column("text")], pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), values], ["doc_id", "fingerprint"])

    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", F.col("text").cast("string").alias("text")).mapInArrow(sign, f"doc_id {kind}, fingerprint bigint")


def _links_in_buckets(buckets: DataFrame) -> DataFrame:
    """(a, b) links that connect what is near within each bucket; members: array of fingerprints."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            links = []
            for members in batch.column("members"):
                nodes = np.sort(np.array(members.as_py(), np.int64))
                near = np.bitwise_count(nodes[:, None] ^ nodes[None, :]) <= RADIUS
                waiting = np.ones(len(nodes), bool)
                while waiting.any():  # a tree of links for each group, from its first member on
                    front = np.flatnonzero(waiting)[:1]
                    waiting[front] = False
                    while len(front):
                        found = np.flatnonzero(near[front].any(0) & waiting)
                        links += zip(nodes[front[near[front][:, found].argmax(0)]].tolist(), nodes[found].tolist())
                        waiting[found] = False
                        front = found
            a, b = zip(*links) if links else ((), ())
            yield pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], ["a", "b"])

    return buckets.select("members").mapInArrow(compare, "a bigint, b bigint")


def _links_at_midpoints(nodes: DataFrame) -> DataFrame:
    """(a, b) links that connect every two nodes within the radius, without comparing them.

    Two fingerprints differ in up to four bits exactly if some number differs
    from each in up to two. A node visits its 2,081 such numbers, where at
    most as many nodes can meet, and links to the smallest node there.
    """
    flips = [0, *(1 << i for i in range(64)), *((1 << i) | (1 << j) for i in range(64) for j in range(i))]
    table = F.split(F.lit(",".join(str(f - (1 << 64) if f >> 63 else f) for f in flips)), ",").cast("array<bigint>")
    visits = nodes.select("node", F.explode(table).alias("flip")).select("node", F.col("node").bitwiseXOR(F.col("flip")).alias("point"))
    met = visits.withColumn("a", F.min("node").over(Window.partitionBy("point")))
    return met.where("a != node").select("a", F.col("node").alias("b")).distinct()


def near_fingerprints(nodes: DataFrame) -> DataFrame:
    """Links (a, b) that connect all fingerprints within the radius; nodes: distinct ``node``.

    Buckets of two are compared as they are counted. Only members of larger ones
    are gathered, at most CROWD in one place.
    """
    masks = F.split(F.lit(",".join(str(m - (1 << 64) if m >> 63 else m) for m in covering_masks())), ",").cast("array<bigint>")
    members = nodes.select("node", F.posexplode(masks).alias("table", "mask")).select("node", "table", F.col("node").bitwiseAND(F.col("mask")).alias("part"))
    counted = members.groupBy("table", "part").agg(F.count("*").alias("n"), F.min("node").alias("a"), F.max("node").alias("b")).where("n > 1")
    counted = stored(counted, "covering-buckets")
    pairs = counted.where((F.col("n") == 2) & (F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= RADIUS)).select("a", "b")
    larger = stored(members.join(counted.where("n > 2").select("table", "part", "n"), ["table", "part"]), "shared-buckets")
    gathered = larger.where(F.col("n") <= CROWD).groupBy("table", "part").agg(F.collect_list("node").alias("members"))
    crowded = larger.where(F.col("n") > CROWD).select("node").distinct()
    links = pairs.unionByName(_links_in_buckets(gathered))
    return links if crowded.isEmpty() else links.unionByName(_links_at_midpoints(crowded))


def fingerprint_groups(documents: DataFrame) -> DataFrame:
    """Group documents whose fingerprints are linked, directly or through others.

    documents: doc_id, text; other columns are ignored. Returns a row per document row: doc_id, fingerprint
    (16 hexadecimal digits) and component_id, the group's smallest doc_id. Null,
    empty and blank texts have the fingerprint zero and are linked like any other.
    A null doc_id never names a group that has another. Repeated rows stay.
    """
    signed = stored(fingerprints(documents), "fingerprints")
    nodes = stored(signed.groupBy(F.col("fingerprint").alias("node")).agg(F.min("doc_id").alias("first_id")), "distinct-fingerprints")
    placed = nodes.join(connected(near_fingerprints(nodes.select("node"))), "node", "left").withColumn("root", F.coalesce("root", "node"))
    placed = stored(placed, "placed-fingerprints")
    names = placed.groupBy("root").agg(F.min("first_id").alias("component_id"))
    named = stored(placed.join(names, "root").select(F.col("node").alias("fingerprint"), "component_id"), "named-fingerprints")
    return signed.join(named, "fingerprint").select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def fingerprinted_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's fingerprint and its group of near duplicates."""
    return fingerprint_groups(read_table(spark, data_dir, "documents"))

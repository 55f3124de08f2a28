"""Text quality by supervised subword embeddings.

Every word, every pair of neighbouring words and every 3- and 4-byte piece of a
word (with its edges) has a learned vector, found by hash. A document is the
mean of its vectors, and a softmax layer over it gives the probability of each
label. Training is plain stochastic gradient descent.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from beatbook.llm.text_arrays import NON_SPACE, TextSlice, byte_grams, find_words, gram_hashes, text_slices
from beatbook.session import read_table

BUCKETS = 1 << 15
DIMENSIONS = 8
#: Most labelled documents that a model is trained on, chosen by a hash of their id.
TRAINING_ROWS = 2000
#: Pieces without meaning that every document has besides its own, so that a few words prove little.
PRIOR_PIECES = 20
#: Documents of a lower score are of poor quality.
THRESHOLD = 0.3


class Classifier(NamedTuple):
    """Vectors of the hashed pieces, and the softmax layer's weights and biases for labels 0 and 1."""

    vectors: np.ndarray
    output: np.ndarray
    bias: np.ndarray

    def margins(self) -> tuple[np.ndarray, float]:
        """Each piece's part in the log odds of label 1, and the odds without any.

        The mean of vectors times the output layer is the mean of these numbers.
        """
        return (self.vectors @ (self.output[:, 1] - self.output[:, 0])).astype(np.float32), float(self.bias[1] - self.bias[0])


def _pieces(part: TextSlice) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(position in the slice, bucket) of words, of word pairs, then of 3- and 4-byte pieces.

    All pairs of a word with itself are one piece.
    """
    words = find_words(part, NON_SPACE)
    yield words.start, (words.hash & np.uint64(BUCKETS - 1)).astype(np.int64)
    pairs, ok = gram_hashes(words, 2)
    pairs[words.hash[: len(pairs)] == words.hash[len(words.hash) - len(pairs) :]] = 0
    yield words.start[: len(pairs)][ok], (pairs[ok] & np.uint64(BUCKETS - 1)).astype(np.int64)
    for n in (3, 4):
        bucket, ok = byte_grams(part.data, part.bounds, n, BUCKETS)
        at = np.flatnonzero(ok)
        yield at, bucket[at]


def piece_shares(texts: DataFrame) -> DataFrame:
    """Replace ``text`` by the buckets of its pieces and each one's share of them."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            buckets, shares = [], []
            for part in text_slices(batch.column("text")):
                found = list(_pieces(part))
                edges = [np.searchsorted(at, part.bounds) for at, _ in found]
                for row in range(part.rows):
                    own = np.concatenate([bucket[e[row] : e[row + 1]] for (_, bucket), e in zip(found, edges)])
                    bucket, n = np.unique(own, return_counts=True)
                    buckets.append(bucket.astype(np.int16))
                    shares.append((n / (PRIOR_PIECES + len(own))).astype(np.float32))
            columns = [batch.column(i) for i, name in enumerate(batch.schema.names) if name != "text"]
            columns += [pa.array(buckets, pa.list_(pa.int16())), pa.array(shares, pa.list_(pa.float32()))]
            yield pa.RecordBatch.from_arrays(columns, [*(x for x in batch.schema.names if x != "text"), "buckets", "shares"])

    kept = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in texts.schema if f.name != "text")
    return texts.mapInArrow(count, f"{kept}, buckets array<smallint>, shares array<float>")


def fit(examples: list[tuple[int, np.ndarray, np.ndarray]], epochs: int = 6, rate: float = 1.0, seed: int = 7) -> Classifier:
    """Train on (label, buckets, shares) examples; without examples every score is a half."""
    random = np.random.default_rng(seed)
    vectors = random.uniform(-1, 1, (BUCKETS, DIMENSIONS)).astype(np.float32) / DIMENSIONS
    output, bias = np.zeros((DIMENSIONS, 2), np.float32), np.zeros(2, np.float32)
    steps, done = epochs * len(examples), 0
    for _ in range(epochs):
        for i in random.permutation(len(examples)):
            label, buckets, shares = examples[i]
            pace = rate * (1 - done / steps)
            done += 1
            own = vectors.take(buckets, axis=0)
            mean = shares @ own
            scores = mean @ output + bias
            wrong = np.exp(scores - scores.max())
            wrong /= wrong.sum()
            wrong[label] -= 1
            back = output @ wrong
            output -= pace * np.outer(mean, wrong)
            bias -= np.float32(0.1 * pace) * wrong
            # Shares are small; dividing by their largest gives frequent pieces a full step.
            vectors[buckets] = own - np.outer(pace * shares / max(shares.max(initial=0), 1e-9), back)
    return Classifier(vectors, output, bias)


def train(documents: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS) -> Classifier:
    """Train on documents (doc_id, text) that labels (doc_id, label) marks 0 or 1.

    At most ``rows`` labels are used, those with the smallest hash of their
    doc_id; what reaches the driver is bounded by rows times buckets.
    """
    chosen = labels.where("label IN (0, 1) AND doc_id IS NOT NULL").distinct().orderBy(F.xxhash64("doc_id"), "doc_id", "label").limit(rows)
    labelled = documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
    examples = []
    for batch in piece_shares(labelled).toArrow().to_batches():
        bounds = batch.column("buckets").offsets.to_numpy()
        buckets, shares = (batch.column(name).values.to_numpy() for name in ("buckets", "shares"))
        ids, marks = batch.column("doc_id").to_pylist(), batch.column("label").to_pylist()
        examples += [(i, label, buckets[a:b], shares[a:b]) for i, label, a, b in zip(ids, marks, bounds, bounds[1:])]
    examples.sort(key=lambda example: (*example[:2], len(example[2])))
    return fit([example[1:] for example in examples])


def scored(documents: DataFrame, model: Classifier, name: str = "score") -> DataFrame:
    """Add the probability of label 1 as a column, which replaces one of the same name.

    Null, empty and blank texts have no pieces and get the score of a text about
    which nothing is known.
    """
    spark = documents.sparkSession
    known = spark.sparkContext.broadcast(model.margins())

    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        margins, base = known.value
        for texts in batches:
            odds = []
            for part in text_slices(texts):
                total, pieces = np.zeros(part.rows), np.zeros(part.rows)
                for at, bucket in _pieces(part):
                    sums = np.append(0.0, np.cumsum(margins[bucket], dtype=np.float64))
                    edges = np.searchsorted(at, part.bounds)
                    total += sums[edges[1:]] - sums[edges[:-1]]
                    pieces += np.diff(edges)
                odds.append(base + total / (PRIOR_PIECES + pieces))
            yield pa.array(1 / (1 + np.exp(-np.concatenate(odds or [np.zeros(0)]))))

    return documents.withColumn(name, F.arrow_udf(score, "double")("text"))


def held_out(column: str, folds: int, fold: int) -> F.Column:
    """Whether the id falls in the fold that training never sees."""
    return F.coalesce(F.crc32(F.col(column).cast("string").cast("binary")) % folds == fold, F.lit(False))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document's quality by a model of the labels outside the held-out fifth."""
    documents = read_table(spark, data_dir, "documents")
    labels = read_table(spark, data_dir, "labels").select("doc_id", F.col("quality").alias("label"))
    model = train(documents, labels.where(~held_out("doc_id", 5, 0)))
    return scored(documents.select("doc_id", held_out("doc_id", 5, 0).alias("held_out"), "text"), model).select(
        "doc_id", "held_out", "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted")
    )

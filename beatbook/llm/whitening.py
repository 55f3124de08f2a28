"""Whiten embeddings by exact principal components.

Entries become whole numbers, so sums over any number of rows are exact and do
not depend on their order. The components come from the exact characteristic
polynomial of the integer scatter matrix (see ``characteristic``).
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from beatbook.llm.characteristic import characteristic_polynomial, largest_roots, null_vectors
from beatbook.llm.tables import stored
from beatbook.session import read_table

COMPONENTS = 16
#: An entry c is rounded to the whole number floor(STEPS * c) + OFFSET.
STEPS = 64
OFFSET = 1_000_000

_LIMB = 1 << 60
_RESULT = "component int, n bigint, deviation bigint, whitened double, explained double, identity_error double"


def whole_vectors(embeddings: DataFrame, vector: str) -> DataFrame:
    """Rows with a usable vector, which becomes ``x``, an array of whole numbers.

    A vector is usable if it has entries and all are finite and fit a long.
    """
    usable = F.forall(F.col(vector), lambda c: F.coalesce(F.abs(c.cast("double")) < 2.0**56, F.lit(False)))
    kept = embeddings.where((F.size(vector) > 0) & usable)
    return kept.withColumn("x", F.transform(F.col(vector), lambda c: F.floor(c.cast("double") * STEPS) + OFFSET))


def _matrix(column: pa.Array) -> np.ndarray:
    """A batch of equally long vectors, less the offset, as a matrix."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1) - OFFSET


def _exact_products(y: np.ndarray) -> np.ndarray:
    """y.T @ y in Python integers; the fastest arithmetic that is exact for these numbers."""
    size = max(int(y.max()), -int(y.min())) ** 2 * len(y)
    if size < 1 << 53:
        floats = y.astype(np.float64)
        return (floats.T @ floats).astype(np.int64).astype(object)
    exact = y if size < 1 << 63 else y.astype(object)
    return (exact.T @ exact).astype(object)


def scatter(vectors: DataFrame, d: int) -> tuple[int, np.ndarray, np.ndarray]:
    """Number of rows, sums per dimension and n times the centred products, all exact.

    vectors: ``x``, without the offset in the sums. Tasks add up their own rows; what they
    send depends only on the number of dimensions.
    """

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((d + 1, d + 1), object)
        for batch in batches:
            if batch.num_rows:
                y = np.hstack([_matrix(batch.column("x")), np.ones((batch.num_rows, 1), np.int64)])
                total += _exact_products(y)
        flat = [int(v) for v in total.ravel()]
        if any(flat):
            high, low = [str(v // _LIMB) for v in flat], [v % _LIMB for v in flat]
            yield pa.RecordBatch.from_arrays([pa.array(range(len(flat)), pa.int32()), pa.array(high), pa.array(low, pa.int64())], ["cell", "high", "low"])

    parts = vectors.select("x").mapInArrow(add, "cell int, high string, low bigint")
    sums = parts.groupBy("cell").agg(F.sum(F.col("high").cast("decimal(28,0)")).alias("high"), F.sum(F.col("low").cast("decimal(28,0)")).alias("low")).collect()
    total = np.zeros((d + 1) ** 2, object)
    for r in sums:
        total[r.cell] = int(r.high) * _LIMB + int(r.low)
    total = total.reshape(d + 1, d + 1)
    n, s = total[d, d], total[d, :d]
    return n, s, n * total[:d, :d] - np.outer(s, s)


def _projected(y: np.ndarray, n: int, s: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """n * y - s, exact, and its product with the components."""
    small = max(int(y.max()), -int(y.min()), 1) * n < 1 << 61 and max(map(abs, s)) < 1 << 61
    centred = (y * n - s.astype(np.int64)) if small else (y.astype(object) * n - s)
    return centred, centred.astype(np.float64) @ weights


def covariance_error(vectors: DataFrame, n: int, s: np.ndarray, weights: np.ndarray) -> float:
    """Largest absolute entry of the whitened rows' covariance minus the identity."""
    k = weights.shape[1]

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((k, k))
        for batch in batches:
            if batch.num_rows:
                z = _projected(_matrix(batch.column("x")), n, s, weights)[1]
                total += z.T @ z
        yield pa.RecordBatch.from_arrays([pa.array(range(k * k), pa.int32()), pa.array(total.ravel())], ["cell", "part"])

    sums = vectors.select("x").mapInArrow(add, "cell int, part double").groupBy("cell").agg(F.sum("part").alias("total")).collect()
    covariance = np.zeros(k * k)
    for r in sums:
        covariance[r.cell] = r.total / n
    return float(np.abs(covariance.reshape(k, k) - np.eye(k)).max())


def whitened(embeddings: DataFrame, key: str = "vec_id", vector: str = "embedding", components: int = COMPONENTS) -> DataFrame:
    """Every usable vector's coordinates on the principal components, scaled to variance one.

    Means and components are those of the distinct rounded vectors, so copies
    don't weigh more. Returns per row and component: the key, component (from 1, by falling
    variance), n (distinct vectors), deviation (squared distance from the mean, times n squared; null
    if it exceeds a long), whitened, explained (the component's share of all variance) and identity_error.

    Rows whose vector is null, empty or has a null, infinite or huge entry are left
    out. If vectors differ in length, those of the commonest length (the longest of
    equally common ones) stay. Components without variance are left out, so equal vectors,
    a single one or none give no rows. Other columns are ignored, and repeated or null keys kept.
    """
    spark = embeddings.sparkSession
    kind = embeddings.schema[key].dataType.simpleString()
    none = spark.createDataFrame([], f"`{key}` {kind}, {_RESULT}")
    rows = stored(whole_vectors(embeddings.select(key, vector), vector).select(F.col(key).alias("key"), "x"), "whole-vectors")
    lengths = rows.groupBy(F.size("x").alias("d")).agg(F.count("*").alias("n")).orderBy(F.desc("n"), F.desc("d")).first()
    if lengths is None:
        return none
    d = lengths.d
    rows = rows.where(F.size("x") == d)
    distinct = stored(rows.select("x").distinct(), "distinct-vectors")
    n, s, matrix = scatter(distinct, d)
    roots, bits = largest_roots(characteristic_polynomial(spark, matrix), components)
    if not roots:
        return none
    axes = np.vstack([null_vectors(matrix, root, bits, times) for root, times in roots])[:components]
    values = [root / (1 << bits) for root, times in roots for _ in range(times)][:components]
    weights = axes.T / np.sqrt(np.array(values))
    shares = [value / float(np.trace(matrix)) for value in values]
    error = covariance_error(distinct, n, s, weights)

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                centred, z = _projected(_matrix(batch.column("x")), n, s, weights)
                exact = centred if float(np.abs(centred).max()) ** 2 * d < 2**62 else centred.astype(object)
                deviations = [int(v) if v < 1 << 63 else None for v in (exact * exact).sum(1)]
                found = pa.FixedSizeListArray.from_arrays(pa.array(z.ravel()), z.shape[1]).cast(pa.list_(pa.float64()))
                yield pa.RecordBatch.from_arrays([batch.column("key"), pa.array(deviations, pa.int64()), found], ["key", "deviation", "whitened"])

    projected = rows.mapInArrow(project, f"key {kind}, deviation bigint, whitened array<double>")
    numbered = projected.select("key", "deviation", F.posexplode("whitened").alias("at", "whitened"))
    explained = F.get(F.array(*map(F.lit, shares)), F.col("at"))
    return numbered.select(
        F.col("key").alias(key), (F.col("at") + 1).alias("component"), F.lit(n).cast("bigint").alias("n"), "deviation", "whitened", explained.alias("explained"), F.lit(error).alias("identity_error")
    )


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """All embeddings on their first 16 principal components, whitened."""
    return whitened(read_table(spark, data_dir, "embeddings"))

"""Which languages a text is written in, and how much of it in each.

Byte trigrams of every language give each word a likelihood per language.
Expectation-maximisation over a document's words estimates the languages'
shares, for sets of one, two and more languages; the set with the best
likelihood after a penalty for its size is the answer.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from beatbook.llm.quality import held_out
from beatbook.llm.text_arrays import NON_SPACE, TextSlice, byte_grams, find_words, text_slices
from beatbook.session import read_table

BUCKETS = 1 << 15
ROUNDS = 8
#: What each further language must gain in log likelihood, times the log of the number of words.
PENALTY = 2.0
UNDETERMINED = "und"


class Languages(NamedTuple):
    """Languages, most frequent first, and the log likelihood of every trigram bucket in each."""

    names: list[str]
    likelihood: np.ndarray


def trigram_counts(texts: DataFrame) -> DataFrame:
    """(lang, bucket, n): trigrams of all texts (lang, text), counted within tasks first."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[str, np.ndarray] = {}
        for batch in batches:
            langs = batch.column("lang").to_pylist()
            for part in text_slices(batch.column("text")):
                bucket, ok = byte_grams(part.data, part.bounds, 3, BUCKETS)
                for row in range(part.rows):
                    low, high = part.bounds[row], max(part.bounds[row], part.bounds[row + 1] - 2)
                    own = bucket[low:high][ok[low:high]]
                    total = counts.setdefault(langs[part.first + row], np.zeros(BUCKETS, np.int64))
                    np.add.at(total, own, 1)
        for lang, total in counts.items():
            found = np.flatnonzero(total)
            yield pa.RecordBatch.from_arrays([pa.array([lang] * len(found), pa.string()), pa.array(found.astype(np.int32)), pa.array(total[found])], ["lang", "bucket", "n"])

    return texts.mapInArrow(count, "lang string, bucket int, n bigint").groupBy("lang", "bucket").agg(F.sum("n").alias("n"))


def learn(texts: DataFrame) -> Languages:
    """Trigram likelihoods from all texts with a language; a language is at most 32,768 numbers."""
    table = trigram_counts(texts.where("lang IS NOT NULL").select("lang", "text")).toArrow()
    lang, bucket, n = (table.column(name) for name in ("lang", "bucket", "n"))
    names = sorted(set(lang.to_pylist()))
    counts = np.zeros((BUCKETS, len(names)))
    if names:
        place = {name: i for i, name in enumerate(names)}
        counts[bucket.to_numpy(), [place[x] for x in lang.to_pylist()]] = n.to_numpy()
    order = np.argsort(-counts.sum(0), kind="stable")
    smooth = counts[:, order] + 0.5
    return Languages([names[i] for i in order], np.log(smooth / smooth.sum(0)).astype(np.float32))


def _word_likelihoods(part: TextSlice, likelihood: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Row of each word, and its likelihood in each language relative to the best one."""
    words = find_words(part, NON_SPACE)
    bucket, ok = byte_grams(part.data, part.bounds, 3, BUCKETS)
    at = np.flatnonzero(ok)
    sums = np.zeros((len(at) + 1, likelihood.shape[1]))
    np.cumsum(likelihood[bucket[at]], axis=0, out=sums[1:])
    scores = sums[np.searchsorted(at, words.end - 1)] - sums[np.searchsorted(at, words.start - 1)]
    return words.row, np.exp(np.maximum(scores - scores.max(1, keepdims=True), -30))


def _shares(rows: np.ndarray, words: np.ndarray, allowed: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Shares of the allowed languages in each row after some rounds, and the log likelihood."""
    shares = allowed / allowed.sum(1, keepdims=True)
    counts = np.maximum(np.bincount(rows, minlength=len(allowed)), 1)
    for _ in range(ROUNDS if allowed.sum(1).max() > 1 else 1):
        parts = words * shares[rows]
        total = parts.sum(1)
        parts /= total[:, None]
        shares = np.stack([np.bincount(rows, column, len(allowed)) for column in parts.T], 1) / counts[:, None]
    return shares, np.bincount(rows, np.log(total), len(allowed))


def mixtures(part: TextSlice, likelihood: np.ndarray) -> np.ndarray:
    """Each row's language shares, of the set of languages that explains it best."""
    rows, words = _word_likelihoods(part, likelihood)
    n_languages = likelihood.shape[1]
    price = PENALTY * np.log(np.maximum(np.bincount(rows, minlength=part.rows), 2))
    single = np.stack([np.bincount(rows, np.log(column), part.rows) for column in words.T], 1)
    full, _ = _shares(rows, words, np.ones((part.rows, n_languages)))
    # The best single language first, then the others by their share.
    full[np.arange(part.rows), single.argmax(1)] += 1
    rank = np.argsort(np.argsort(-full, 1, kind="stable"), 1)
    best, value = (rank == 0).astype(float), single.max(1)
    for size in range(2, n_languages + 1):
        shares, found = _shares(rows, words, (rank < size).astype(float))
        better = found - (size - 1) * price > value
        best[better], value[better] = shares[better], (found - (size - 1) * price)[better]
    return best


def with_languages(documents: DataFrame, model: Languages) -> DataFrame:
    """Add ``languages``, an array of (lang, share), largest share first.

    It is empty for null texts, texts without a letter, and if nothing was
    learned. Whole texts count.
    """
    known = documents.sparkSession.sparkContext.broadcast(model)

    def find(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        names, likelihood = known.value
        letter = np.zeros(256, bool)
        letter[[*range(65, 91), *range(97, 123)]] = True
        for texts in batches:
            found = []
            for part in text_slices(texts):
                shares = mixtures(part, likelihood) if names else np.zeros((part.rows, 0))
                seen = np.append(0, np.cumsum(letter[part.data]))
                for row, own in enumerate(shares):
                    low, high = part.bounds[row], part.bounds[row + 1]
                    if seen[high] == seen[low] and not any(map(str.isalpha, part.data[low:high].tobytes().decode())):
                        found.append([])
                    else:
                        found.append([{"lang": names[i], "share": float(own[i])} for i in np.argsort(-own, kind="stable") if own[i] > 0])
            yield pa.array(found, pa.list_(pa.struct([("lang", pa.string()), ("share", pa.float64())])))

    return documents.withColumn("languages", F.arrow_udf(find, "array<struct<lang:string,share:double>>")("text"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main language of every document, learned outside the held-out quarter."""
    documents = read_table(spark, data_dir, "documents").withColumn("held_out", held_out("doc_id", 4, 2))
    model = learn(documents.where("NOT held_out"))
    main = F.get("languages", F.lit(0))
    return with_languages(documents.select("doc_id", "held_out", "text"), model).select(
        "doc_id", "held_out", F.coalesce(main["lang"], F.lit(UNDETERMINED)).alias("lang_pred"), F.least(F.coalesce(main["share"], F.lit(0.0)), F.lit(1.0)).alias("score")
    )

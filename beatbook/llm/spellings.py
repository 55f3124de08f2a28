"""Group spelling variants of a corpus's words by permuterm rotations.

A word with an end mark can be turned so that any of its letters comes last. Words
that agree in such a rotation but for that last letter differ by one
replaced letter, and a word whose whole rotation equals what is left of another lacks
one letter of it. Sorted by what stands before the skipped letter, near words lie
side by side. One such place holds at most a word for each letter of the alphabet.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from beatbook.llm.tables import stored
from beatbook.session import read_table

RUN = re.compile("[A-Za-zÀ-ÿ]+")
GAP = re.compile("[^A-Za-zÀ-ÿ]")
#: Shorter words have too many neighbours, rarer ones too little evidence.
LEAST_LENGTH = 6
LEAST_COUNT = 5
#: A form occurs at least this many times as often as its variant.
FORM_FACTOR = 5
#: One in so many words of a document loses a letter, so that every corpus holds variants.
TYPO_EVERY = 199

_LOWER = {upper: upper + 32 for upper in range(65, 91)}
_PIECE = 1 << 20
_FLUSH = 1 << 18


def _runs(text: str) -> Iterator[list[str]]:
    """All runs of letters, a piece of the text at a time."""
    at = 0
    while at < len(text):
        gap = GAP.search(text, at + _PIECE)
        end = gap.start() if gap else len(text)
        yield RUN.findall(text, at, end)
        at = end


def _with_typo(doc_id: object, word: str) -> str:
    """The word, or for one word in TYPO_EVERY of a document the word without one letter."""
    code = zlib.crc32(f"{doc_id}:{word}".encode())
    if code % TYPO_EVERY:
        return word
    at = code % len(word)
    return word[:at] + word[at + 1 :]


def word_counts(documents: DataFrame) -> DataFrame:
    """(word, n) for words of enough letters and occurrences in all texts.

    Words are counted inside each task first, so a frequent word costs a row a task.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: Counter[str] = Counter()
        for batch in batches:
            for doc_id, text in zip(batch.column("doc_id"), batch.column("text")):
                own: Counter[str] = Counter()
                for runs in _runs((text.as_py() or "").translate(_LOWER)):
                    own.update(runs)
                name = doc_id.as_py()
                for word, n in own.items():
                    total[_with_typo(name, word)] += n
                if len(total) > _FLUSH:
                    yield _counts(total)
                    total.clear()
        yield _counts(total)

    texts = documents.select(F.col("doc_id").cast("string").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return texts.mapInArrow(count, "word string, n bigint").groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= LEAST_COUNT)


def _counts(total: Counter[str]) -> pa.RecordBatch:
    words = [word for word in total if len(word) >= LEAST_LENGTH]
    return pa.RecordBatch.from_arrays([pa.array(words, pa.string()), pa.array([total[w] for w in words], pa.int64())], ["word", "n"])


def near_words(words: DataFrame) -> DataFrame:
    """For each word with near words: n_near, and ``best``, the most frequent of them as (-n, word).

    words: distinct (word, n). Near words differ by exactly one inserted, deleted or replaced letter.
    """
    marked, size = "concat(word, '$')", "length(word)"
    turned = words.select(
        "word", "n",
        F.expr(
            # Skip letter i: what follows it, the mark, what comes before it. A repeated letter can be dropped once only.
            f"transform(sequence(1, {size}), i -> struct(concat(substring({marked}, i + 1), substring(word, 1, i - 1)) AS rest, false AS whole,"
            " i = 1 OR substring(word, i, 1) != substring(word, i - 1, 1) AS drops))"
        ).alias("skipped"),
        F.expr(f"transform(sequence(0, {size}), i -> struct(concat(substring({marked}, i + 1), substring(word, 1, i)) AS rest, true AS whole, true AS drops))").alias("full"),
    )
    rotations = turned.select("word", "n", F.inline(F.concat("skipped", "full")))
    # At most one word and the alphabet's number of one-letter extensions share a place.
    place = Window.partitionBy("rest").orderBy(F.desc("n"), "word").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    here = rotations.withColumn("here", F.collect_list(F.struct("n", "word", "whole", "drops")).over(place)).where("size(here) > 1")
    near = here.select("word", F.expr("filter(here, o -> o.word != word AND (NOT (o.whole OR whole) OR (o.drops AND drops)))").alias("others"))
    # The first of the others is the most frequent, and of equally frequent words the smallest.
    best = F.expr("struct(-others[0].n AS less, others[0].word AS word)")
    return near.where("size(others) > 0").groupBy("word").agg(F.sum(F.size("others")).cast("bigint").alias("n_near"), F.min(best).alias("best"))


def spelling_variants(documents: DataFrame) -> DataFrame:
    """Frequent words of a corpus with the more usual form of each.

    documents: doc_id, text; other columns are ignored. A word is a run of Latin
    letters, A to Z in lower case; one word in 199 of each document first loses a
    letter. Returns word, form (the most frequent near word if it occurs at least five
    times as often), root (the last form that forms lead to, or the word itself), n, n_near
    and form_n. Null and empty texts have no words; repeated rows count again.
    """
    words = stored(word_counts(documents), "word-counts")
    usual = (F.col("best").isNotNull()) & (-F.col("best.less") >= FORM_FACTOR * F.col("n"))
    found = words.join(near_words(words), "word", "left").select(
        "word", F.when(usual, F.col("best.word")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).cast("bigint").alias("n_near"), F.when(usual, -F.col("best.less")).alias("form_n")
    )
    found = stored(found, "near-words")
    # A form is at least five times as frequent, so paths are short and halve each time.
    paths = stored(found.where("form IS NOT NULL").select("word", F.col("form").alias("root")), "forms")
    while True:
        further = paths.select(F.col("word").alias("root"), F.col("root").alias("next"))
        longer = stored(paths.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "forms")
        paths = longer.select("word", "root")
        if longer.where("moved").isEmpty():
            return found.join(paths, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def spelling_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spelling variants among the words of all documents."""
    return spelling_variants(read_table(spark, data_dir, "documents"))

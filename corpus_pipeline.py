"""From raw documents to a training mix: filter, deduplicate, decontaminate, mix.

Each stage is a function (spark, docs, data_dir) -> DataFrame. ``run`` writes
every stage's result to the session's shared folder and starts the next from it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from beatbook.llm.decontamination import contamination
from beatbook.llm.mixing import mixture
from beatbook.llm.near_duplicates import near_duplicate_groups
from beatbook.llm.quality import THRESHOLD, scored, train
from beatbook.llm.repeated_lines import without_repeated_lines
from beatbook.llm.tables import fresh_name, stored
from beatbook.session import read_table


def _without(docs: DataFrame, gone: DataFrame) -> DataFrame:
    """Documents without those that ``gone`` names by id, which may be null, and by the hash of their text."""
    doc_id, key = fresh_name(docs, "gone_id"), fresh_name(docs, "gone_key")
    same = docs.doc_id.eqNullSafe(F.col(doc_id)) & (F.xxhash64(docs.text) == F.col(key))
    return docs.join(gone.toDF(doc_id, key).distinct(), same, "left_anti")


def good_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep documents that the quality model, trained on the labelled ones, accepts; null and empty texts get the score of an unknown text."""
    labels = read_table(spark, data_dir, "labels").select("doc_id", F.col("quality").alias("label"))
    score = fresh_name(docs, "score")
    return scored(docs, train(docs, labels), score).where(F.col(score) >= THRESHOLD).select(*docs.columns)


def unrepeated_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Take lines out of texts that earlier documents have; n_chars follows the text. Null texts stay null."""
    return without_repeated_lines(docs).withColumn("n_chars", F.length("text").cast("bigint")).select(*docs.columns)


def one_of_each_group(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group that shares most runs of five words. Null and empty texts stay."""
    groups = near_duplicate_groups(docs.select("doc_id", "text"), 5)
    return _without(docs, groups.where("NOT kept").select("doc_id", "text_key"))


def uncontaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold a passage of a benchmark item. Null and empty texts hold none."""
    # Rows may lack an id or share one, so the text's hash tells them apart.
    texts = docs.select(F.struct("doc_id", F.xxhash64("text").alias("text_key")).alias("doc_id"), "text")
    leaks = contamination(texts, read_table(spark, data_dir, "benchmark")).where("n_hit > 0")
    return _without(docs, leaks.select("doc_id.doc_id", "doc_id.text_key"))


def mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """How many words of each remaining document the training mix takes."""
    return mixture(docs)


STAGES = [
    ("quality", good_quality),
    ("repeated lines", unrepeated_lines),
    ("near duplicates", one_of_each_group),
    ("benchmark passages", uncontaminated),
    ("mix", mix),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents below ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), f"corpus-{name.replace(' ', '-')}")
    return docs

"""Merkle trees of texts: equal roots mean equal texts, unequal branches show edits.

A text's leaves are pieces of its lines; a line's hash covers its pieces, a
section's its lines, the root all sections. A section ends after a line whose
hash begins with 0 or 8, so an inserted line changes one section, not all later
ones. The fingerprint is the root and the first digits of every leaf's hash.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from beatbook.session import read_table

#: Most characters in a leaf.
PIECE = 16
#: Hex digits of a leaf's hash in the fingerprint.
LEAF_DIGITS = 5


def tree(text: Column) -> Column:
    """The tree as lines of leaf hashes: array<array<string>>. Null counts as empty."""
    lines = F.split(F.coalesce(text, F.lit("")), "\n")
    return F.transform(lines, lambda line: F.transform(F.regexp_extract_all(line, F.lit(rf"(?s).{{1,{PIECE}}}"), F.lit(0)), lambda piece: F.md5(piece.cast("binary"))))


def sections(leaves: Column) -> Column:
    """Hashes of a tree's sections."""
    lines = F.transform(leaves, lambda line: F.md5(F.array_join(line, "").cast("binary")))
    marked = F.regexp_replace(F.array_join(lines, ","), r"(?<![0-9a-f])([08][0-9a-f]{31}),", "$1;")
    return F.transform(F.split(marked, ";"), lambda section: F.sha2(section.cast("binary"), 256))


def fingerprint(leaves: Column) -> Column:
    """Root, a colon, and the beginnings of the leaves' hashes."""
    root = F.sha2(F.array_join(sections(leaves), "").cast("binary"), 256)
    return F.concat(root, F.lit(":"), F.array_join(F.transform(F.flatten(leaves), lambda leaf: F.left(leaf, F.lit(LEAF_DIGITS))), ""))


def likeness(a: Column, b: Column) -> Column:
    """Part of two fingerprints' leaves that the other also has: 1 for equal roots, else below 1."""
    leaves = lambda x: F.array_distinct(F.regexp_extract_all(F.substring_index(x, ":", -1), F.lit(f".{{{LEAF_DIGITS}}}"), F.lit(0)))
    common, both = F.size(F.array_intersect(leaves(a), leaves(b))), F.size(leaves(a)) + F.size(leaves(b))
    return F.when(a == b, 1.0).when(both == 0, 0.0).otherwise(F.least(2 * common / both, F.lit(0.999999)))


def changed_lines(old: Column, new: Column) -> Column:
    """Numbers, from 0, of lines in the new tree whose branch the old tree lacks."""
    return F.filter(F.transform(new, lambda line, i: F.when(~F.array_contains(old, line), i)), lambda i: i.isNotNull())


def with_next_text(documents: DataFrame) -> DataFrame:
    """Add ``next_text``, the text of the next document by doc_id; after the last comes the first.

    Documents (doc_id, text) are cut into ranges of doc_id. The first document of
    a range also goes to the range before, so every range can be ordered alone.
    Rows of equal doc_id follow each other by text; rows without one come last.
    """
    parts = int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    shares = [i / parts for i in range(parts)]
    cuts = documents.agg(F.percentile_approx("doc_id", shares, 100 * parts)).first()[0] or []
    cuts = sorted(set(cuts))
    starts = F.array(*map(F.lit, cuts)).cast("array<bigint>")
    last = max(len(cuts) - 1, 0)
    place = F.when(F.col("doc_id").isNull(), last).otherwise(F.greatest(F.size(F.filter(starts, lambda x: x <= F.col("doc_id"))) - 1, F.lit(0)))
    placed = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), place.alias("part"))
    is_first = F.get(starts, F.col("part")) == F.col("doc_id") if cuts else F.col("text").isNotNull()
    before = F.when(F.col("part") == 0, last).otherwise(F.col("part") - 1)
    own = F.struct(F.col("part"), F.when(F.col("doc_id").isNull(), 1).otherwise(0).alias("rank"))
    guest = F.struct(before.alias("part"), F.lit(2).alias("rank"))
    both = placed.withColumn("at", F.explode(F.when(F.coalesce(is_first, F.lit(False)), F.array(own, guest)).otherwise(F.array(own))))
    order = Window.partitionBy("at.part").orderBy("at.rank", "doc_id", "text")
    return both.withColumn("next_text", F.lead("text").over(order)).where("at.rank < 2").select("doc_id", "text", "next_text")


def text_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint every text and a copy whose second half is the next document's beginning.

    The likeness to the copy and to the next document shows what the fingerprint
    tells apart.
    """
    texts = with_next_text(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    half = F.floor(F.length("text") / 2).cast("int")
    edited = F.concat(F.left("text", F.length("text") - half), F.left("next_text", half))
    trees = texts.select("doc_id", F.length("text").cast("bigint").alias("n_chars"), F.sha2(edited.cast("binary"), 256).alias("edited_sha256"),
                         fingerprint(tree(F.col("text"))).alias("fingerprint"), fingerprint(tree(edited)).alias("edited_fingerprint"), fingerprint(tree(F.col("next_text"))).alias("next_fingerprint"))
    return trees.select("doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint",
                        likeness(F.col("fingerprint"), F.col("edited_fingerprint")).alias("near_edited"), likeness(F.col("fingerprint"), F.col("next_fingerprint")).alias("near_next"))

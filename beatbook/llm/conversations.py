"""Keep the longest log of each conversation and render it for training.

Chat services often log a conversation again after every turn. A running hash of
its turns identifies every prefix of a conversation; one whose whole is a prefix
of a longer one is a snapshot of it and goes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from beatbook.llm.tables import stored
from beatbook.session import read_table

#: Turns are written between these marks, after the role.
TURN_START, TURN_END = "<|im_start|>", "<|im_end|>"


def prefixes(turns: DataFrame) -> DataFrame:
    """Each turn's place in its conversation and a hash of all turns up to it.

    Turns (conv_id, turn, role, text) that repeat exactly count once; those with
    equal numbers follow each other by role and text, null first. The hash is the
    exclusive-or of hashes that include the place, so order matters.
    """
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    placed = turns.where("conv_id IS NOT NULL").select("conv_id", "turn", "role", "text").distinct().withColumn("place", F.row_number().over(order))
    content = [F.coalesce("role", F.lit("")), F.coalesce("text", F.lit("")), F.col("role").isNull(), F.col("text").isNull()]
    upto = Window.partitionBy("conv_id").orderBy("place").rowsBetween(Window.unboundedPreceding, 0)
    return placed.withColumns({name: F.bit_xor(F.xxhash64(F.lit(name), "place", *content)).over(upto) for name in ("hash1", "hash2")})


def longest_logs(turns: DataFrame) -> DataFrame:
    """(conv_id, turns, snapshots) of conversations that are no prefix of another.

    Of equal conversations the one with the smallest conv_id stays. snapshots
    counts the logs that are a prefix of this one or equal to it, without itself.
    Turns without a conv_id belong to no conversation.
    """
    logged = stored(prefixes(turns).select("conv_id", "place", "hash1", "hash2"), "turn-prefixes")
    key = ["place", "hash1", "hash2"]
    lengths = logged.groupBy("conv_id").agg(F.max("place").alias("turns"))
    wholes = logged.join(lengths, "conv_id").where("place = turns").select("conv_id", *key)
    equal = wholes.groupBy(*key).agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("logs"))
    continued = logged.join(lengths, "conv_id").where("place < turns").select(*key).distinct()
    longest = stored(equal.join(continued, key, "left_anti").select("conv_id", F.col("place").alias("turns"), "logs"), "longest-logs")
    within = logged.join(longest.select("conv_id"), "conv_id").join(equal.select(*key, F.col("logs").alias("same")), key)
    return within.groupBy("conv_id").agg(F.max("place").alias("turns"), (F.sum("same") - 1).alias("snapshots"))


def rendered(turns: DataFrame) -> DataFrame:
    """One chat text for each conversation that no longer log continues.

    Returns conv_id, turns, snapshots and text. Marks inside a turn are broken up
    by a space, so a turn can't forge another. A null role is written as user, a
    null text as nothing.
    """
    longest = longest_logs(turns)
    safe = F.regexp_replace(F.coalesce("text", F.lit("")), r"<\|im_(start|end)\|>", "<| im_$1|>")
    turn = F.concat(F.lit(TURN_START), F.coalesce("role", F.lit("user")), F.lit("\n"), safe, F.lit(TURN_END))
    placed = prefixes(turns.join(longest.select("conv_id"), "conv_id", "left_semi")).select("conv_id", F.struct("place", turn.alias("turn")).alias("turn"))
    texts = placed.groupBy("conv_id").agg(F.array_join(F.transform(F.sort_array(F.collect_list("turn")), lambda x: x["turn"]), "\n").alias("text"))
    return longest.join(texts, "conv_id").select("conv_id", "turns", "snapshots", "text")


def chat_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The conversations to train on, each once and in full."""
    return rendered(read_table(spark, data_dir, "conversations"))

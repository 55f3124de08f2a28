"""Connected groups over shared buckets, without comparing every pair in a bucket."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from beatbook.llm.tables import stored


def connected(links: DataFrame) -> DataFrame:
    """(node, root) for every node of (a, b) links; the root is the group's smallest node.

    Each round points every node at the smallest node it has heard of and links
    that one to its neighbours, so long chains fold up in a logarithmic number of
    rounds. Rounds are stored, not kept in executors.
    """
    links = stored(links.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).where("a < b").distinct(), "links")
    state = None
    while True:
        both = links.select(F.col("a").alias("node"), F.col("b").alias("other")).unionByName(links.select(F.col("b").alias("node"), F.col("a").alias("other")))
        # Stored, so that the join below can split a node of very many links.
        nearest = stored(both.groupBy("node").agg(F.least("node", F.min("other")).alias("root")), "nearest")
        seen = links.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if seen == state:
            return nearest
        state = seen
        moved = both.join(nearest, "node").select(F.col("root").alias("a"), F.col("other").alias("b")).unionByName(nearest.select(F.col("root").alias("a"), F.col("node").alias("b")))
        links = stored(moved.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).where("a < b").distinct(), "links")


#: Larger buckets are searched without listing candidate pairs.
CROWD = 100


def bucket_groups(
    members: DataFrame, sketches: DataFrame, near: Callable[[str, str], Column], details: Callable[[DataFrame], DataFrame], linked: Callable[[str, str], Column]
) -> DataFrame:
    """Groups of nodes that share a bucket and are linked, directly or through others.

    members: (bucket, node), distinct. sketches: (node, sketch), a small summary
    of every node. near tells from the names of two sketches whether their nodes
    may be linked; other pairs never leave the join. details gives (node, detail) for
    the nodes asked for, and linked tells from two details whether the nodes are. Returns
    (node, root) for nodes with a link.

    First, every member of a bucket is compared with the bucket's most central
    member, the one that meets most others over all its buckets; copies of one
    original all link to it. Then only pairs that are still in different groups
    are compared, so that no link between groups is missed. Members of a bucket's
    largest group stand on one side of that join only, so thousands of copies
    are compared with the few strangers among them, not with each other. In a crowded bucket
    even these pairs are too many to list, so its members carry their details into the join and only links leave it.
    """

    def confirmed(pairs: DataFrame) -> DataFrame:
        likely = stored(pairs, "likely-pairs")
        known = stored(details(likely.select(F.explode(F.array("a", "b")).alias("node")).distinct()), "details")
        return likely.join(known.toDF("a", "x"), "a").join(known.toDF("b", "y"), "b").where(linked("x", "y")).select("a", "b")

    members = members.repartition("bucket")  # one shuffle serves the count and the join
    sizes = members.groupBy("bucket").agg(F.count("*").alias("n")).where("n > 1")
    shared = stored(members.join(sizes, "bucket"), "bucket-members")
    centrality = shared.groupBy("node").agg(F.sum("n").alias("meets"))
    shared = stored(shared.select("bucket", "node").join(centrality.join(sketches, "node"), "node"), "sketched-members")
    hubs = shared.groupBy("bucket").agg(F.max(F.struct("meets", "node", "sketch")).alias("hub"))
    spokes = shared.join(hubs, "bucket").where(F.col("node") != F.col("hub.node")).where(near("sketch", "hub.sketch"))
    links = stored(confirmed(spokes.select(F.least("node", "hub.node").alias("a"), F.greatest("node", "hub.node").alias("b")).distinct()), "hub-links")
    groups = connected(links)

    placed = shared.join(groups, "node", "left").select("bucket", "node", "sketch", F.coalesce("root", "node").alias("root"))
    counts = placed.groupBy("bucket", "root").agg(F.count("*").alias("n"))
    mixed = counts.groupBy("bucket").agg(F.max(F.struct("n", "root")).alias("largest"), F.count("*").alias("groups"), F.sum("n").alias("size")).where("groups > 1")
    placed = stored(placed.join(mixed.select("bucket", F.col("largest.root").alias("main"), "size"), "bucket"), "mixed-buckets")
    apart = F.expr("x.bucket = y.bucket AND (y.root = y.main OR x.root < y.root)") & near("x.sketch", "y.sketch")
    pair = (F.least("x.node", "y.node").alias("a"), F.greatest("x.node", "y.node").alias("b"))

    few = placed.where(F.col("size") <= CROWD)
    more = stored(confirmed(few.where("root != main").alias("x").join(few.alias("y"), apart).select(*pair).distinct()), "group-links")
    crowds = placed.where(F.col("size") > CROWD)
    if not crowds.isEmpty():
        own = crowds.groupBy("node").agg(F.collect_set("bucket").alias("buckets"))
        known = stored(own.join(details(own.select("node")), "node"), "crowd-details")
        crowds = stored(crowds.join(known, "node"), "crowds")
        # A pair is compared in the first bucket that it shares.
        first = F.expr("array_min(array_intersect(x.buckets, y.buckets)) = x.bucket")
        found = crowds.where("root != main").alias("x").join(crowds.alias("y"), apart & first & linked("x.detail", "y.detail"))
        more = stored(more.unionByName(found.select(*pair)), "group-links")
    return groups if more.isEmpty() else connected(links.unionByName(more))

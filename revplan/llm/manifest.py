"""Merkle manifest of a dataset: one root hash, and a short proof for every document.

The leaves of a group stand in the order of their keys, but nothing is sorted
to find their places. The keys of a group form a bitmap, kept as its non-zero
64-bit words, and a directory holds the number of set bits before each word; a
leaf's place is that number plus the set bits before its own. From there each
level is an aggregation by ``place / 16`` into slots of sixteen, so the tree
is built by partial sums of ever smaller tables and no task sees a whole group.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from revplan.functions.joins import join_dimension
from revplan.llm.session import stored

FAN_OUT = 16
WORD_BITS = 6
# Words counted together in the directory: 16,384 keys.
BLOCK_BITS = 8
SIBLINGS = "array<struct<before:string,after:string>>"


def digest(*values: Column) -> Column:
    """SHA-256 of length-prefixed values in lower-case hex; a null is a dash and can't be taken for a text."""
    framed = [F.coalesce(F.concat(F.octet_length(v.cast("string")).cast("string"), F.lit(":"), v.cast("string")), F.lit("-"))
              for v in values]
    return F.sha2(F.concat(*framed), 256)


def fold(leaf: Column, siblings: Column) -> Column:
    """The root that a leaf and the hashes beside its way up lead to."""
    return F.aggregate(siblings, leaf, lambda node, level: F.sha2(F.concat(level["before"], node, level["after"]), 256))


def proof_digest(siblings: Column) -> Column:
    """One hash over all siblings of a way, from the leaf to the root and left to right."""
    return F.sha2(F.array_join(F.transform(siblings, lambda level: F.concat(level["before"], level["after"])), ""), 256)


def key_places(rows: DataFrame) -> DataFrame:
    """For each word of a tree's key bitmap: its ``bits``, the keys ``before`` it and the tree's ``nodes`` in all."""
    bit = F.expr("shiftleft(1L, int(key & 63))")
    words = rows.where("key is not null").groupBy("tree", F.shiftright("key", WORD_BITS).alias("word")).agg(F.bit_or(bit).alias("bits"))
    words = words.withColumn("block", F.shiftright("word", BLOCK_BITS)).withColumn("set", F.bit_count("bits"))
    earlier = (Window.unboundedPreceding, -1)
    blocks = words.groupBy("tree", "block").agg(F.sum("set").alias("set")).select(
        "tree", "block", F.sum("set").over(Window.partitionBy("tree")).alias("nodes"),
        F.sum("set").over(Window.partitionBy("tree").orderBy("block").rowsBetween(*earlier)).alias("skipped"))
    in_block = F.sum("set").over(Window.partitionBy("tree", "block").orderBy("word").rowsBetween(*earlier))
    counted = words.withColumn("in_block", in_block).join(blocks, ["tree", "block"])
    return counted.select("tree", "word", "bits", "nodes", (F.coalesce("skipped", F.lit(0)) + F.coalesce("in_block", F.lit(0))).alias("before"))


def runs_of(nodes: DataFrame) -> DataFrame:
    """Nodes of trees that have more than one, gathered in runs of sixteen slots; of several in one slot the least stays."""
    slot = F.col("place") % FAN_OUT
    slots = [F.min(F.when(slot == at, F.col("node"))) for at in range(FAN_OUT)]
    return nodes.where("nodes > 1").groupBy("tree", (F.col("place") / FAN_OUT).cast("long").alias("run")).agg(
        F.max("nodes").alias("nodes"), F.array_compact(F.array(*slots)).alias("slots"))


def build_trees(leaves: DataFrame, most: int) -> tuple[list[DataFrame], DataFrame]:
    """Runs of each level from the leaves up, and the root ``node`` of each tree.

    ``leaves`` has ``tree``, ``place``, ``nodes`` (of its tree) and ``node``
    (the hash); no tree has more than ``most`` leaves.
    """
    levels: list[DataFrame] = []
    roots = leaves.where("nodes = 1").groupBy("tree").agg(F.min("node").alias("node"))
    while most > 1:
        levels.append(stored(runs_of(leaves)))
        leaves = levels[-1].select("tree", F.col("run").alias("place"), F.ceil(F.col("nodes") / FAN_OUT).alias("nodes"),
                                   F.sha2(F.array_join("slots", ""), 256).alias("node"))
        roots = roots.unionByName(leaves.where("nodes = 1").select("tree", "node"))
        most = -(-most // FAN_OUT)
    return levels, roots


def siblings_at(slot: Column) -> Column:
    """What stands before and after a slot of the run."""
    return F.struct(F.array_join(F.slice("slots", F.lit(1), slot), "").alias("before"),
                    F.array_join(F.slice("slots", slot + 2, F.lit(FAN_OUT)), "").alias("after"))


def with_siblings(leaves: DataFrame, levels: list[DataFrame]) -> DataFrame:
    """``leaves`` with their ``siblings`` on the way to the root of their tree, handed down level by level."""
    above = None
    for runs in reversed(levels):
        if above is not None:
            runs = runs.join(above, ["tree", "run"], "left")
        else:
            runs = runs.withColumn("way", F.lit(None).cast(SIBLINGS))
        runs = runs.withColumn("way", F.coalesce("way", F.array().cast(SIBLINGS)))
        above = runs.select("tree", "way", "slots", "run", F.explode(F.sequence(F.lit(0), F.size("slots") - 1)).alias("slot")).select(
            "tree", (F.col("run") * FAN_OUT + F.col("slot")).alias("run"), F.concat(F.array(siblings_at(F.col("slot"))), "way").alias("way"))
        lowest = runs.select("tree", "run", "slots", "way")
    placed = leaves.withColumn("run", (F.col("place") / FAN_OUT).cast("long"))
    if not levels:
        return placed.drop("run").withColumn("siblings", F.array().cast(SIBLINGS))
    own = F.array(siblings_at((F.col("place") % FAN_OUT).cast("int")))
    return placed.join(lowest, ["tree", "run"], "left").withColumn(
        "siblings", F.when(F.col("slots").isNull(), F.array().cast(SIBLINGS)).otherwise(F.concat(own, "way"))).drop("run", "slots", "way")


def manifest(rows: DataFrame) -> DataFrame:
    """Every row of ``rows`` with its ``subroot``, the ``root`` and its ``siblings`` on the way there.

    ``rows`` has ``source`` (the group), ``key`` (a whole number, unique in its
    group) and ``leaf`` (see :func:`digest`); further columns are kept. A group
    is a tree of its own with leaves by rising key, and the groups' roots, by
    name with null first, are the leaves of the tree above.

    Repeated rows share a place. If rows with one key differ, the least hash
    takes the place, and the others don't lead to the root. Rows without a key
    are not in the tree: their ``siblings`` are null. An empty table has no rows.
    """
    # Null comes first, as the empty text does before all others.
    rows = rows.withColumn("tree", F.coalesce(F.concat(F.lit("="), "source"), F.lit("")))
    places = key_places(rows.select("tree", "key"))
    word, below = F.shiftright("key", WORD_BITS), F.expr("bit_count(bits & ~shiftleft(-1L, int(key & 63)))")
    leaves = stored(rows.withColumn("word", word).join(places, ["tree", "word"], "left").withColumn(
        "place", F.col("before") + below).drop("word", "bits", "before"))
    most = leaves.agg(F.max("nodes")).first()[0] or 0
    levels, subroots = build_trees(leaves.where("place is not null").select("tree", "place", "nodes", F.col("leaf").alias("node")), most)

    everything = Window.partitionBy(F.lit(0))
    tops = stored(subroots.select(
        F.lit("").alias("tree"), F.col("tree").alias("group"), "node", F.count("*").over(everything).alias("nodes"),
        (F.row_number().over(everything.orderBy("tree")) - 1).cast("long").alias("place")))
    top_levels, root = build_trees(tops.drop("group"), tops.count())
    root = root.first()
    ways = with_siblings(tops, top_levels).select(F.col("group").alias("tree"), F.col("node").alias("subroot"), F.col("siblings").alias("last"))
    found = join_dimension(with_siblings(leaves, levels), ways, "tree")
    siblings = F.when(F.col("place").isNotNull(), F.concat("siblings", "last"))
    return found.withColumn("siblings", siblings).withColumn("root", F.lit(root and root["node"])).drop("tree", "place", "nodes", "last")

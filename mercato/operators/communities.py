"""Communities of a weighted graph: groups with more links inside than chance would give."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mercato.operators.keys import rank_keys
from mercato.session import scratch_path

ROUNDS = 30  # of moves at most, before communities are merged into single nodes


def communities(links: DataFrame) -> DataFrame:
    """(node, community) for ``links`` (a, b, weight), each pair of different nodes given once.

    Nodes move to the neighbouring community that raises modularity most, until hardly any moves; then communities
    become nodes and move likewise (Louvain's method).  All nodes choose at once, but only half of them, told by a
    hash, may move in a round, so that neighbours don't keep changing places.  The same links always give the same communities.
    A community is named by its smallest node, and its nodes are connected inside it.
    """
    links = _stored(links.select("a", "b", "weight"))
    # Bit by bit, the rounds in which a node may move.
    turns = sum((F.shiftleft(F.pmod(F.xxhash64("node", F.lit(turn)), F.lit(2)).cast("int"), turn) for turn in range(ROUNDS)), F.lit(0))
    ranks = rank_keys(links.select(F.explode(F.array("a", "b")).alias("node")).distinct(), "node", "rank")
    names = _stored(ranks.withColumn("turns", turns))
    rank = lambda end: names.select(F.col("node").alias(end), F.col("rank").alias(f"_{end}"))
    ranked = _join(_join(links, rank("a"), "a"), rank("b"), "b").select(F.col("_a").alias("a"), F.col("_b").alias("b"), "weight")
    found = _communities(ranked, names.select(F.col("rank").alias("node"), "turns")).select(F.col("node").alias("_a"), F.col("community").alias("_b"))
    return _join(_join(found, rank("a"), "_a"), rank("b"), "_b").select(F.col("a").alias("node"), F.col("b").alias("community"))


def _communities(links: DataFrame, turns: DataFrame) -> DataFrame:
    """(node, community) for ``links`` between nodes given as numbers, which are shorter to move than names."""
    both = _stored(links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b"), "weight")))
    twice = both.agg(F.sum("weight")).first()[0]
    members = _stored(both.select(F.col("a").alias("node"), F.col("a").alias("community")).distinct())
    if not twice:
        return members
    graph, nodes = both, members.count()
    while True:
        moved = _moved(graph, float(twice), turns)
        members = _stored(_join(members, moved.select(F.col("node").alias("community"), F.col("community").alias("_to")), "community")
                          .select("node", F.col("_to").alias("community")))
        fewer = moved.select("community").distinct().count()
        if fewer == nodes:
            break
        nodes = fewer
        to = lambda end: moved.select(F.col("node").alias(end), F.col("community").alias(f"_{end}"))
        # Links inside a community stay, as a link of the new node to itself.
        graph = _stored(_join(_join(graph, to("a"), "a"), to("b"), "b").groupBy(F.col("_a").alias("a"), F.col("_b").alias("b"))
                        .agg(F.sum("weight").alias("weight")))
    side = lambda end: members.select(F.col("node").alias(end), F.col("community").alias(f"_{end}"))
    inside = _join(_join(both, side("a"), "a"), side("b"), "b").filter("_a = _b").select("a", "b")
    return _smallest_reachable(members.select("node"), _stored(inside))


def _moved(graph: DataFrame, twice: float, turns: DataFrame) -> DataFrame:
    """(node, community) after moving single nodes of ``graph``; ``twice`` is the weight of all links, counted from both ends."""
    degrees = graph.groupBy(F.col("a").alias("node")).agg(F.sum("weight").alias("degree"))
    state = _stored(_join(degrees.withColumn("community", F.col("node")), turns, "node"))
    between = graph.filter("a <> b")
    still = 0
    for turn in range(ROUNDS):
        sizes = state.groupBy("community").agg(F.sum("degree").alias("size"))
        near = (_join(between, state.select(F.col("node").alias("b"), "community"), "b")
                .groupBy(F.col("a").alias("node"), "community").agg(F.sum("weight").alias("weight")))
        # Staying is a choice too, also without a link to one's own community.
        weights = (near.unionByName(state.select("node", "community", F.lit(0).cast("long").alias("weight")))
                   .groupBy("node", "community").agg(F.sum("weight").alias("weight")))
        choices = _join(_join(weights, sizes, "community"), state.select("node", "degree", "turns", F.col("community").alias("own")), "node")
        stays = F.col("community") == F.col("own")
        others = F.col("size") - F.when(stays, F.col("degree")).otherwise(0)
        gain = F.col("weight") - F.col("degree") * others / F.lit(twice)
        best = choices.groupBy("node").agg(
            F.first("degree").alias("degree"), F.first("turns").alias("turns"), F.first("own").alias("own"),
            F.max(F.when(stays, gain)).alias("now"), F.min(F.struct((-gain).alias("loss"), "community")).alias("best"))
        better = (-F.col("best.loss") > F.col("now") + 1e-9) & (F.shiftright("turns", turn).bitwiseAND(F.lit(1)) == 0)
        to = F.when(better, F.col("best.community")).otherwise(F.col("own"))
        after = _stored(best.select("node", "degree", "turns", to.alias("community"), better.alias("moves")))
        moves, nodes = after.agg(F.count_if("moves"), F.count(F.lit(1))).first()
        state = after.drop("moves")
        still = still + 1 if moves <= nodes // 500 else 0
        if still == 2:  # both halves had their turn
            break
    return state.select("node", "community")


def _smallest_reachable(nodes: DataFrame, links: DataFrame) -> DataFrame:
    """(node, community): the smallest node that each can reach over ``links`` (a, b), given from both ends."""
    found, changed = nodes.withColumn("community", F.col("node")), 1
    while changed:
        near = _join(links, found.select(F.col("node").alias("b"), "community"), "b").groupBy(F.col("a").alias("node")).agg(F.min("community").alias("near"))
        nearest = _join(found, near, "node", "left").select("node", F.col("community").alias("before"), F.least("community", "near").alias("via"))
        # What the node found has itself found a smaller one, which halves the way.
        known = found.select(F.col("node").alias("via"), F.col("community").alias("further"))
        smallest = F.least("via", "further")
        after = _stored(_join(nearest, known, "via").select("node", smallest.alias("community"), (smallest != F.col("before")).alias("new")))
        changed = after.filter("new").count()
        found = after.drop("new")
    return found


def _join(left: DataFrame, right: DataFrame, on: str, how: str = "inner") -> DataFrame:
    """A join between executors.  A broadcast would pass the nodes through the driver, anew in every round."""
    return left.join(right.hint("merge"), on, how)


def _stored(df: DataFrame) -> DataFrame:
    """``df`` written and read back.  Each round then plans with true sizes; those of checkpoints multiply from join to join."""
    path = scratch_path(df.sparkSession, "communities")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)

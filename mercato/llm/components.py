"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mercato.llm.frames import stored


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, root) for every node of ``edges`` (columns a, b: longs, not NULL).

    ``root`` is the smallest node of the component.  Each round hangs the
    larger neighbours of every node, then the smaller ones, under its smallest
    neighbour (the large-star and small-star steps of Kiveris et al., 2014), so
    long chains shrink quickly.  A node's neighbours are only ever reduced to
    their minimum, never gathered.  The edges are written to shared storage
    after each round.  No edges give no rows.
    """
    current = stored(edges.filter("a <> b").select(F.greatest("a", "b").alias("a"),
                                                   F.least("a", "b").alias("b")).distinct(), "edges")
    before = None
    while True:
        both = current.unionAll(current.select(F.col("b").alias("a"), F.col("a").alias("b")))
        hung = _under_smallest(both).filter("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        hung = hung.filter("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
        lower = _under_smallest(hung)
        current = stored(lower.select(F.col("b").alias("a"), F.col("low").alias("b"))
                         .unionAll(lower.select("a", F.col("low").alias("b")))
                         .filter("a <> b").distinct(), "edges")
        state = current.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
    roots = current.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct()
    return current.select(F.col("a").alias("node"), F.col("b").alias("root")).unionAll(roots)


def _under_smallest(edges: DataFrame) -> DataFrame:
    """``edges`` with ``low``: the smallest of node a and all its neighbours b."""
    low = edges.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
    return edges.join(low, "a")

"""Shards of near-equal size from range partitions with sampled splitters."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mercato.llm.frames import given, numbered_within, stored

ROWS_PER_RANGE = 1_000_000  # rows that one task sorts
SAMPLES_PER_RANGE = 32
ROW_BITS = 24  # of a sort key; the bits above them tell its group
PIECES = 8  # in which the rows of a shard are numbered


def sort_key(group: Column, row: Column) -> Column:
    """A key that puts rows of one ``group`` side by side, and among them the ``row`` values.

    The upper 40 bits are a hash of the group, the lower ``ROW_BITS`` one of the row, so
    a range boundary may fall inside a group that outgrows a shard.
    """
    low = (1 << ROW_BITS) - 1
    return (F.xxhash64(group).bitwiseAND(F.lit(~low))
            .bitwiseOR(F.xxhash64(row).bitwiseAND(F.lit(low))))


def shard_by_size(rows: DataFrame, key: str, size: str, shards: int) -> DataFrame:
    """Add ``shard`` (0 to ``shards`` - 1) and ``slot`` (its position in there, from 0).

    Rows are taken in order of ``key`` (a long), and shard boundaries fall where
    the running sum of ``size`` (a positive long) passes equal shares of the
    total, so shards differ by about one row's size.  A group of keys that differ in
    the lowest ``ROW_BITS`` bits only stays in one shard, if it is no larger than a shard: the one
    in whose share its middle falls.  To sum in parallel, keys
    are sampled in proportion to size, their quantiles cut the rows into ranges,
    and a range that turned out overfull is subdivided: equal keys can't be
    told apart by a boundary, but can be dealt out.  An empty table stays empty.

    ``rows`` should hold narrow columns only; columns named like a result are
    replaced.  Rows with a NULL key come first, a NULL size counts as 0.
    """
    rows = stored(rows.select(given(rows, "shard", "slot"), F.coalesce(F.col(key), F.lit(-1 << 63)).alias("key"),
                              F.coalesce(F.col(size), F.lit(0)).cast("long").alias("size"),
                              F.monotonically_increasing_id().alias("row")), "shard-rows")
    rows = rows.withColumn("spread", F.xxhash64("row"))
    count, total = rows.agg(F.count(F.lit(1)), F.coalesce(F.sum("size"), F.lit(0))).first()
    ranges = max(8 * shards, count // ROWS_PER_RANGE)
    # A row is drawn with a chance in proportion to its size.
    draw = F.pmod(F.col("spread"), F.lit(1 << 30)) / float(1 << 30)
    drawn = rows.filter(draw < F.col("size") * (ranges * SAMPLES_PER_RANGE / max(total, 1))).select("key")
    sample = np.sort(drawn.toPandas()["key"].to_numpy(np.int64))
    splitters = sample[np.arange(1, ranges) * len(sample) // ranges] if len(sample) else sample

    found = stored(rows.withColumn("range", _range_of(splitters, np.ones(ranges, np.int64))("key", "spread")),
                   "shard-ranges")
    held = found.groupBy("range").agg(F.count(F.lit(1)).alias("n"), F.sum("size").alias("size")).toPandas()
    parts = np.ones(ranges, np.int64)
    share = np.maximum(held["n"] * ranges / max(count, 1), held["size"].astype(float) * ranges / max(total, 1))
    parts[held["range"].to_numpy(np.int64)] = np.maximum(1, np.ceil(share.to_numpy(float) / 2))
    found = found.withColumn("range", _range_of(splitters, parts)("key", "spread"))

    before = Window.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    starts = (found.groupBy("range").agg(F.sum("size").alias("held"))
              .select("range", F.coalesce(F.sum("held").over(before), F.lit(0)).alias("size_before")))
    inside = Window.partitionBy("range").orderBy("key", "row")
    upto = F.sum("size").over(inside.rowsBetween(Window.unboundedPreceding, 0))
    # The shard in whose share the middle of the row, or below that of its group, falls.
    home = lambda middle_twice: F.least(F.expr(f"int(({middle_twice}) * {shards} div {max(2 * total, 1)})"), F.lit(shards - 1))
    placed = stored(found.withColumn("upto", upto).join(starts, "range")
                    .select("given", "row", "size", F.shiftright("key", ROW_BITS).alias("group"),
                            (F.col("size_before") + F.col("upto") - F.col("size")).alias("start"),
                            home("(size_before + upto) * 2 - size").alias("shard")), "sharded")
    torn = (placed.groupBy("group").agg(F.min("shard").alias("low"), F.max("shard").alias("high"), F.min("start").alias("start"),
                                        F.sum("size").alias("size"))
            .filter((F.col("low") < F.col("high")) & (F.col("size") * shards <= total))
            .select("group", home("start * 2 + size").alias("own")))
    whole = stored(placed.join(torn, "group", "left").select("given", "row", F.coalesce("own", "shard").alias("shard")), "sharded")
    return numbered_within(whole, "shard", ["row"], "slot", PIECES).select("given.*", "shard", "slot")


def _range_of(splitters: np.ndarray, parts: np.ndarray):
    """Number of a key's range, counting the ``parts`` that each range is dealt out to."""
    first = np.cumsum(parts) - parts

    @F.arrow_udf("long")
    def number(keys: pa.Array, spread: pa.Array) -> pa.Array:
        at = np.searchsorted(splitters, keys.to_numpy(zero_copy_only=False), side="right")
        return pa.array(first[at] + spread.to_numpy(zero_copy_only=False) % parts[at])

    return number

"""Reproducible surrogate keys: the 1-based rank of a unique natural key.

A global ``row_number()`` over an ordered window would pull every row into one
task.  Instead the keys are range-partitioned and sorted on the key, cut from
their lineage with a reliable checkpoint (so both passes below see the same
partitions even if an executor is lost), and numbered inside each partition;
the per-partition row counts - one small row per partition, a proven bound -
give each partition its starting offset through a broadcast join.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mercato.session import checkpoint_root

_ROW_BITS = 33  # monotonically_increasing_id keeps the partition index above bit 33


def rank_keys(rows: DataFrame, keys: Sequence[str] | str, name: str,
              partitions: int | None = None) -> DataFrame:
    """(keys, ``name``): the 1-based rank of each key of ``rows``, ascending; keys must be unique."""
    keys = [keys] if isinstance(keys, str) else list(keys)
    checkpoint_root(rows.sparkSession)
    narrow = rows.select(*keys)
    # Without an explicit count adaptive execution may merge neighbouring range
    # partitions (order is kept), so a small dimension does not run hundreds of tasks.
    ranged = narrow.repartitionByRange(partitions, *keys) if partitions else narrow.repartitionByRange(*keys)
    ordered = ranged.sortWithinPartitions(*keys).checkpoint(eager=True)
    mono = F.monotonically_increasing_id()
    part = F.shiftright("_mono", _ROW_BITS)
    numbered = ordered.select("*", mono.alias("_mono")).select(
        *keys, part.alias("_part"), (F.col("_mono") - F.shiftleft(part, _ROW_BITS)).alias("_pos"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = numbered.groupBy("_part").agg(F.count(F.lit(1)).alias("_n")).select(
        "_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    return (numbered.join(F.broadcast(offsets), "_part")
            .select(*keys, (F.col("_offset") + F.col("_pos") + 1).cast("bigint").alias(name)))


def with_rank_key(df: DataFrame, keys: Sequence[str] | str, name: str,
                  partitions: int | None = None, source: DataFrame | None = None) -> DataFrame:
    """Add ``name`` = 1-based rank of ``keys`` ascending; ``keys`` must be unique.

    Only the keys are sorted and checkpointed, however wide ``df`` is.  They are
    taken from ``source`` if given: a table with the same keys that is cheaper to build.
    """
    keys = [keys] if isinstance(keys, str) else list(keys)
    ranked = rank_keys(df if source is None else source, keys, name, partitions)
    ranked = ranked.select(*[F.col(k).alias(f"_ranked_{k}") for k in keys], name)
    same = reduce(lambda a, b: a & b, [F.col(k).eqNullSafe(F.col(f"_ranked_{k}")) for k in keys])
    return df.join(ranked, same).drop(*[f"_ranked_{k}" for k in keys])


def key_lookup(dim: DataFrame, natural: Sequence[str] | str, key: str) -> DataFrame:
    """(natural key columns, surrogate key) from a keyed dimension, for left joins."""
    natural = [natural] if isinstance(natural, str) else list(natural)
    return dim.select(*natural, key)

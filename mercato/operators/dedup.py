"""Keep one row per key under an explicit, total ordering."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def first_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """The first row of each key group under ``order``.

    The rank filter becomes a per-partition group limit plus a window over the
    key shuffle, so a key with many rows never holds more than its candidates
    in memory at once.  ``order`` must break every tie for the result to be
    reproducible; callers end it with the remaining columns.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return (df.withColumn("_rank", F.row_number().over(w))
            .filter(F.col("_rank") == 1)
            .drop("_rank"))


def all_columns_desc(df: DataFrame, exclude: Sequence[str] = ()) -> list[Column]:
    """Every column descending, NULL last: a final tie-breaker making an order total."""
    return [F.col(c).desc_nulls_last() for c in df.columns if c not in set(exclude)]

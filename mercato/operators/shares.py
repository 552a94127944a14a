"""Shares of a total and top-N cuts over aggregated rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mercato.functions.numbers import pct


def add_share(df: DataFrame, value: str, name: str = "pct", scale: int = 2) -> DataFrame:
    """Add ``name`` = 100 * value / sum(value over all rows), rounded half up.

    Meant for aggregated rows (one per group, a handful of groups): the total
    is a global window, which runs in one task, so it must only ever see the
    grouped result, never raw rows.
    """
    total = F.sum(F.col(value)).over(Window.partitionBy())
    return df.withColumn(name, pct(F.col(value), total, scale))


def share_of_scalar(value: Column, total: DataFrame, scale: int = 2) -> Column:
    """100 * value / the single value of the one-row, one-column ``total``.

    The total becomes a scalar subquery: it is computed once by its own
    (partially aggregated) job and used as a constant, so no join is needed.
    """
    return pct(value, total.scalar(), scale)


def top_n(df: DataFrame, n: int, order: Sequence[Column]) -> DataFrame:
    """The first ``n`` rows under ``order`` (a per-partition top-k, then a merge)."""
    return df.orderBy(*order).limit(n)

"""What was known last on a given day."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def last_known(days: DataFrame, history: DataFrame, day: str, value: str) -> DataFrame:
    """(``day``, ``value``) for each different day of ``days``: the value of the newest day of ``history`` on or before it.

    Both are merged in order of time, and each row takes over the last value seen.  That runs in one
    task, over a row or two for each calendar day, however many rows ``days`` has.  ``history`` has
    one row per day; days before its first have no value.
    """
    asked = days.select(F.col(day), F.lit(None).alias(value), F.lit(1).alias("_asked")).distinct()
    known = history.select(F.col(day), F.col(value), F.lit(0).alias("_asked"))
    so_far = Window.orderBy(day, "_asked").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    merged = known.unionByName(asked).filter(F.col(day).isNotNull())
    return (merged.withColumn(value, F.last(value, ignorenulls=True).over(so_far))
            .filter("_asked = 1").select(day, value))

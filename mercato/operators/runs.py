"""Neighbouring rows of a key merged into runs, and totals of all that came before a moment."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def merged_runs(rows: DataFrame, keys: Sequence[str], start: str,
                breaks: Callable[[Callable[[str], Column]], Column], totals: Sequence[Column]) -> DataFrame:
    """One row for each run of neighbours, in order of the time ``start``, among the rows of a key.

    ``breaks(previous)`` tells whether a row starts a new run, where ``previous(name)`` is a column of the row
    before it.  ``totals`` merge the rows of a run and keep the columns' names.  No two rows of a key start
    at the same time.

    Runs are first built within each day and then merged across days, so that the rows of a key
    that holds much of the table are spread over many tasks.
    """
    def merge(parts: DataFrame, within: list[str]) -> DataFrame:
        in_order = Window.partitionBy(*within).orderBy(start)
        is_new = F.when(breaks(lambda name: F.lag(name).over(in_order)), 1).otherwise(0)
        return (parts.withColumn("_new", is_new).withColumn("_run", F.sum("_new").over(in_order))
                .groupBy(*within, "_run").agg(*totals).drop("_run"))

    daily = merge(rows.withColumn("_day", F.to_date(start)), [*keys, "_day"])
    return merge(daily.drop("_day"), list(keys))


def totals_before(events: DataFrame, keys: Sequence[str], at: str, values: Sequence[str]) -> DataFrame:
    """For each key and moment of ``events``, the sums of ``values`` over the key's earlier events; 0 if none.

    Sums run within each day, and each day starts from the total of the days before it, so that the
    events of one key are spread over many tasks.
    """
    sums = lambda: [F.sum(v).alias(v) for v in values]
    earlier = lambda *within: Window.partitionBy(*within).rowsBetween(Window.unboundedPreceding, -1)
    moments = events.groupBy(*keys, at).agg(*sums()).withColumn("_day", F.to_date(at))
    days = moments.groupBy(*keys, "_day").agg(*sums())
    before_day = days.select(*keys, "_day", *[
        F.coalesce(F.sum(v).over(earlier(*keys).orderBy("_day")), F.lit(0)).alias(f"_{v}") for v in values])
    within_day = [F.coalesce(F.sum(v).over(earlier(*keys, "_day").orderBy(at)), F.lit(0)).alias(v) for v in values]
    return (moments.select(*keys, at, "_day", *within_day).join(before_day, [*keys, "_day"])
            .select(*keys, at, *[(F.col(v) + F.col(f"_{v}")).alias(v) for v in values]))

"""Global positions in a sorted order without gathering rows into one task.

Rows are range-partitioned and sorted on the order column, cut from their
lineage with a reliable checkpoint (so every later pass sees the same
partitions even after an executor loss), and given a running weight inside
each partition by an Arrow-batched pandas pass.  The per-partition totals -
one small row per partition, a proven bound - become starting offsets through
a broadcast join.  Exact medians and other order statistics then reduce to a
filter on the position range, however large the input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from mercato.session import checkpoint_root


def cumulative_weight(df: DataFrame, order_col: str, weight_col: str,
                      name: str = "cum_weight", partitions: int | None = None) -> DataFrame:
    """Add ``name`` = sum of ``weight_col`` over all rows up to and including this one,
    in ascending ``order_col`` (ties in an arbitrary but fixed order)."""
    spark = df.sparkSession
    checkpoint_root(spark)
    ranged = (df.repartitionByRange(partitions, order_col) if partitions
              else df.repartitionByRange(order_col))
    ordered = (ranged
               .sortWithinPartitions(order_col)
               .withColumn("_part", F.spark_partition_id())
               .checkpoint(eager=True))
    local_name = "_local_cum"
    schema = StructType(ordered.schema.fields + [StructField(local_name, LongType())])

    def running(batches):
        carry = 0
        for pdf in batches:
            cum = pdf[weight_col].astype("int64").cumsum() + carry
            if len(cum):
                carry = int(cum.iloc[-1])
            pdf[local_name] = cum
            yield pdf

    local = ordered.mapInPandas(running, schema)
    totals = ordered.groupBy("_part").agg(F.sum(weight_col).alias("_w"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select("_part", F.coalesce(F.sum("_w").over(before), F.lit(0))
                            .cast("bigint").alias("_offset"))
    return (local.join(F.broadcast(offsets), "_part")
            .withColumn(name, (F.col("_offset") + F.col(local_name)).cast("bigint"))
            .drop("_part", "_offset", local_name))


def counted_values(df: DataFrame, value_col: str) -> DataFrame:
    """(value, n): how often each non-NULL value occurs, stored so that later passes don't compute the values again.

    Counting is a partial aggregate, so a value repeated across a third of all rows costs one row per task.
    """
    checkpoint_root(df.sparkSession)
    return (df.select(F.col(value_col).alias("value")).filter(F.col("value").isNotNull())
            .groupBy("value").agg(F.count(F.lit(1)).alias("n")).checkpoint())


def median_of(counts: DataFrame) -> F.Column:
    """Exact median of :func:`counted_values` (mean of the two middle ones for an even
    count), as a scalar-subquery column; NULL when there are no values."""
    cum = cumulative_weight(counts, "value", "n", "_end")
    n = counts.agg(F.sum("n")).scalar()
    start = F.col("_end") - F.col("n") + 1

    def value_at(position: F.Column) -> F.Column:
        return F.max(F.when((start <= position) & (position <= F.col("_end")), F.col("value")))

    # Both middle values come from one pass over the positioned counts.
    middle = cum.agg(value_at(F.floor((n + 1) / 2)).alias("_lo"),
                     value_at(F.floor((n + 2) / 2)).alias("_hi"))
    return middle.select((F.col("_lo") + F.col("_hi")) / 2).scalar()


def exact_median(df: DataFrame, value_col: str) -> F.Column:
    """Exact median of the non-NULL values of a column, see :func:`median_of`."""
    return median_of(counted_values(df, value_col))

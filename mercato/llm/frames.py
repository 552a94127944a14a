"""Small helpers shared by the text operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mercato.session import scratch_path


def small_batches(spark: SparkSession, rows: int = 1000) -> None:
    """Hand Python at most ``rows`` rows at a time in this session, as whole texts are long.

    Spark's default of ten times as many makes each Python worker hold hundreds of MB.
    """
    setting = "spark.sql.execution.arrow.maxRecordsPerBatch"
    if not 0 < int(spark.conf.get(setting)) <= rows:
        spark.conf.set(setting, rows)


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written to the shared checkpoint folder and read back.

    Later passes start from the stored rows, so they all see the same ones and
    a lost executor costs no recomputation of what came before.
    """
    path = scratch_path(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def given(df: DataFrame, *without: str) -> Column:
    """All columns of ``df`` but ``without`` in one, ``given``, so that no other name can clash with theirs."""
    return F.struct(*[F.col(f"`{c}`") for c in df.columns if c not in without]).alias("given")


def with_results(df: DataFrame, source: str, names: list[str]) -> DataFrame:
    """Fields ``names`` of struct column ``source`` as columns in its place.

    An input column that has the name of a result gives way to it.
    """
    kept = [F.col(f"`{c}`") for c in df.columns if c != source and c not in names]
    return df.select(*kept, *[F.col(source).getField(n).alias(n) for n in names])


def numbered_within(rows: DataFrame, group: str, order: list[str], name: str,
                    pieces: int) -> DataFrame:
    """Add ``name``: a gapless position from 0 within each ``group``.

    A group may hold most of the rows, so it is numbered in ``pieces`` pieces
    (by a hash of ``order``), each starting where the one before it ends.
    ``rows`` is read twice and should be a stored table.
    """
    cut = rows.withColumn("_piece", F.pmod(F.xxhash64(*order), F.lit(pieces)))
    before = Window.partitionBy(group).orderBy("_piece").rowsBetween(Window.unboundedPreceding, -1)
    starts = (cut.groupBy(group, "_piece").agg(F.count(F.lit(1)).alias("_n"))
              .select(group, "_piece", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_start")))
    inside = Window.partitionBy(group, "_piece").orderBy(*order)
    return (cut.withColumn("_row", F.row_number().over(inside) - 1)
            .join(starts, [group, "_piece"])
            .withColumn(name, (F.col("_start") + F.col("_row")).cast("long"))
            .drop("_piece", "_row", "_start"))


def bound(value: Column, body) -> Column:
    """``body(value)`` with ``value`` computed once per row.

    A column named inside a lambda is otherwise computed again for each element.
    """
    return F.transform(F.array(value), body)[0]

"""What changed between two versions of a table that may hold repeated rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def changed_keys(before: DataFrame, after: DataFrame, key: str) -> DataFrame:
    """One row for each ``key`` whose rows are not the same, in the same numbers, in both versions.

    ``change`` is ``added``, ``removed`` or ``changed``; ``rows_before`` and ``rows_after`` count the key's rows.
    For a changed key ``changed_columns`` lists the columns whose values, counted with repeats, differ.
    NULL and empty text are different values.  All columns are text.

    Equal rows are counted first, in each task, so a key with very many rows needs few.  Rows found as
    often in one version as in the other cancel out; only the rest is compared column by column.
    """
    columns = before.columns
    counted = lambda df, old: df.select(*columns, F.lit(int(old)).alias("_before"), F.lit(int(not old)).alias("_after"))
    sums = [F.sum("_before").alias("_before"), F.sum("_after").alias("_after")]
    rows = counted(before, True).unionByName(counted(after, False)).groupBy(*columns).agg(*sums)
    whole_row = F.struct(F.lit(-1).alias("at"), F.lit(None).cast("string").alias("value"))
    values = [F.struct(F.lit(at).alias("at"), F.col(c).alias("value")) for at, c in enumerate(columns)]
    differs = F.col("_before") != F.col("_after")
    parts = (rows.select(F.col(key), "_before", "_after", differs.alias("_differs"),
                         F.explode(F.when(differs, F.array(whole_row, *values)).otherwise(F.array(whole_row))).alias("_part"))
             .groupBy(key, "_part").agg(*sums, F.bool_or("_differs").alias("_differs")))
    is_row = F.col("_part.at") == -1
    keys = parts.groupBy(key).agg(
        F.max(F.when(is_row, F.col("_before"))).alias("rows_before"), F.max(F.when(is_row, F.col("_after"))).alias("rows_after"),
        F.bool_or("_differs").alias("_differs"),
        F.array_sort(F.collect_set(F.when(~is_row & differs, F.col("_part.at")))).alias("_columns"))
    change = F.when(F.col("rows_before") == 0, "added").when(F.col("rows_after") == 0, "removed").otherwise("changed")
    names = F.array(*map(F.lit, columns))
    return keys.filter("_differs").withColumn("change", change).select(
        key, "change", "rows_before", "rows_after",
        F.when(F.col("change") == "changed", F.array_join(F.transform("_columns", lambda at: names[at]), ",")).alias("changed_columns"))

"""Runs of neighbouring rows and earlier totals, against going through the rows one by one."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import functions as F

from mercato.operators.runs import merged_runs, totals_before
from mercato.plans.cube import rolled_up, sales_cells

START = dt.datetime(2018, 1, 1)


def _events(seed):
    rng = random.Random(seed)
    hours = {(key, rng.randrange(24 * 20)) for key in ("a", "b", "hot", "hot", None) for _ in range(60)}
    return sorted(((k, START + dt.timedelta(hours=h), rng.randrange(5)) for k, h in hours), key=lambda r: (str(r[0]), r[1]))


def test_runs_cross_days(spark):
    rows = _events(1)
    expected, last = [], {}
    for key, at, n in rows:
        if key in last and at - last[key][2] < dt.timedelta(hours=5):
            last[key][2:] = [at, last[key][3] + n]
        else:
            last[key] = [key, at, at, n]
            expected.append(last[key])
    table = spark.createDataFrame(rows, "key string, start timestamp_ntz, n long").withColumn("end", F.col("start"))
    runs = merged_runs(table, ["key"], "start", lambda previous: F.col("start") >= previous("end") + F.expr("interval 5 hours"),
                       [F.min("start").alias("start"), F.max("end").alias("end"), F.sum("n").alias("n")])
    assert sorted(map(str, (list(r) for r in runs.select("key", "start", "end", "n").collect()))) == sorted(map(str, expected))


def test_totals_before_leave_out_the_moment_itself(spark):
    rows = [r for r in _events(2) if r[0]]
    rows += rows[:20]
    got = totals_before(spark.createDataFrame(rows, "key string, at timestamp_ntz, n long"), ["key"], "at", ["n"]).collect()
    assert {tuple(r) for r in got} == {(k, at, sum(n for key, t, n in rows if key == k and t < at)) for k, at, _ in rows}
    assert len(got) == len({r[:2] for r in rows})


def test_buyers_of_any_cells_follow_from_the_sketches(spark):
    """200,000 made-up buyers, more than a sketch keeps, in two months that half of them share."""
    orders = spark.range(200_000).select(
        F.col("id").cast("string").alias("order_id"), F.col("id").cast("string").alias("customer_id"),
        F.when(F.col("id") < 100_000, F.lit("2018-01-05")).otherwise(F.lit("2018-02-05")).cast("date").alias("order_purchase_date"))
    person = F.when(F.col("customer_id").cast("long") < 150_000, F.col("customer_id")).otherwise((F.col("customer_id").cast("long") - 150_000).cast("string"))
    customers = orders.select("customer_id", person.alias("customer_unique_id"), F.lit("SP").alias("customer_state"))
    items = orders.select("order_id", F.lit("p").alias("product_id"), F.lit("1.50").cast("decimal(10,2)").alias("item_total"))
    products = spark.createDataFrame([("p", "Toys")], "product_id string, product_category_name string")
    names = spark.createDataFrame([("toys", "toys")], "product_category_name string, product_category_name_english string")
    cube = rolled_up(sales_cells(orders, items, customers, products, names)).collect()
    assert len(cube) == 12
    for row in cube:
        exact = 150_000 if row.month == "(all)" else 100_000
        assert abs(row.buyers_estimate - exact) <= 0.02 * exact
        assert row.orders == (200_000 if row.month == "(all)" else 100_000)

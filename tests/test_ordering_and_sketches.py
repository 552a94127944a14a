"""Exact order statistics and the sketches against brute-force answers."""

from __future__ import annotations

import random
import statistics

from pyspark.sql import functions as F

from mercato import jobs
from mercato.operators.keys import with_rank_key
from mercato.operators.ordering import cumulative_weight, exact_median
from mercato.plans import sketches


def test_exact_median_matches_brute_force(spark):
    rng = random.Random(7)
    for n in (1, 2, 7, 1000, 1001):
        # A third of the values are one repeated value, to exercise a hot value.
        values = [rng.choice([5.0, rng.uniform(-10, 10)]) for _ in range(n)]
        df = spark.createDataFrame([(v,) for v in values] + [(None,)], "x double")
        got = spark.range(1).select(exact_median(df, "x").alias("m")).first().m
        assert abs(got - statistics.median(values)) < 1e-9, n


def test_exact_median_of_nothing_is_null(spark):
    df = spark.createDataFrame([(None,)], "x double")
    assert spark.range(1).select(exact_median(df, "x").alias("m")).first().m is None


def test_cumulative_weight_spans_partitions(spark):
    df = spark.createDataFrame([(i, 2) for i in range(100)], "v int, w int").repartition(5)
    rows = sorted(cumulative_weight(df, "v", "w", "cum", partitions=4).collect())
    assert [r.cum for r in rows] == [2 * (i + 1) for i in range(100)]


def test_rank_key_is_the_ascending_rank(spark):
    ids = [f"id{i:04d}" for i in random.Random(1).sample(range(5000), 300)]
    df = spark.createDataFrame([(i,) for i in ids], "k string")
    keyed = {r.k: r.key for r in with_rank_key(df, "k", "key", partitions=6).collect()}
    assert keyed == {k: i + 1 for i, k in enumerate(sorted(ids))}


def test_unique_buyers_within_two_percent(spark, sf001):
    t = jobs._t(spark, sf001)
    exact = {r.month: r.n for r in t.orders.join(t.customers, "customer_id")
             .groupBy(F.trunc("order_purchase_date", "MM").alias("month"))
             .agg(F.count_distinct("customer_unique_id").alias("n")).collect()}
    approx = {r.month: r.buyers_estimate
              for r in sketches.monthly_unique_buyers_approx(t.orders, t.customers).collect()}
    assert set(exact) == set(approx)
    for month, n in exact.items():
        assert abs(approx[month] - n) <= 0.02 * n, month


def test_top_sellers_count_every_line(spark):
    # Made-up sellers: "spread" is never among the largest of any single partition.
    rows = [(f"s{p}-{i}", "20.00") for p in range(8) for i in range(70)]
    rows += [("spread", "15.00")] * 8 + [(None, "900.00")]
    items = spark.createDataFrame(rows, "seller_id string, item_total string").repartition(8)
    out = sketches.seller_revenue_top_k_approx(items, k=2).collect()
    assert [(r.seller_id, r.revenue_estimate) for r in out] == [("spread", 120.0), ("s0-0", 20.0)]

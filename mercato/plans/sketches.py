"""Approximate reports built on mergeable sketches.

Each summary is computed per input partition and merged, so one pass over the
lines is enough and no task ever holds more than a bounded summary:
HyperLogLog++ for distinct buyers, the Greenwald-Khanna summary behind
``percentile_approx`` for quantiles, and partial sums for the heaviest sellers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mercato.functions.calendar import month_start
from mercato.plans.logistics import freight_pct

# Relative standard deviation of the distinct-buyer estimate; 2% is four of them.
BUYERS_RSD = 0.005

# Quantiles of the freight ratio and the summary accuracy (rank error about 1/accuracy).
FREIGHT_QUANTILES = [0.1, 0.25, 0.5, 0.75, 0.9, 0.99]
QUANTILE_ACCURACY = 10000


def monthly_unique_buyers_approx(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Estimated distinct persons buying per purchase month."""
    joined = orders.select("customer_id", "order_purchase_date").join(
        customers.select("customer_id", "customer_unique_id"), "customer_id")
    return (joined.groupBy(month_start("order_purchase_date").alias("month"))
            .agg(F.approx_count_distinct("customer_unique_id", rsd=BUYERS_RSD)
                 .cast("bigint").alias("buyers_estimate"))
            .filter(F.col("month").isNotNull()).orderBy("month"))


def freight_ratio_quantiles_approx(items: DataFrame) -> DataFrame:
    """Approximate quantiles of freight as a percentage of item price."""
    qs = F.array(*[F.lit(q) for q in FREIGHT_QUANTILES])
    values = freight_pct(items).agg(
        F.percentile_approx("x", qs, QUANTILE_ACCURACY).alias("v"))
    return values.select(F.explode(F.arrays_zip(qs.alias("q"), F.col("v").alias("value")))
                         .alias("p")).select(F.col("p.q").alias("q"), F.col("p.value").alias("value"))


TOP_SELLERS = 10


def seller_revenue_top_k_approx(items: DataFrame, k: int = TOP_SELLERS) -> DataFrame:
    """The ``k`` heaviest sellers by line revenue.

    Every line counts.  Sums are kept as doubles, which makes the partial sums of
    a task small and the revenue approximate in its last digits only.
    """
    return (items.groupBy("seller_id").agg(F.round(F.sum(F.col("item_total").cast("double")), 2).alias("revenue_estimate"))
            .filter(F.col("seller_id").isNotNull())
            .orderBy(F.desc("revenue_estimate"), "seller_id").limit(k))

"""How long deliveries will take, told at the moment of purchase."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

RECENT_DAYS = 90  # whose orders are predicted from those before
ENOUGH = 50  # orders that count as much as what is expected without them


def delivery_time_prediction(orders: DataFrame, items: DataFrame, customers: DataFrame, sellers: DataFrame,
                             recent_days: int = RECENT_DAYS) -> DataFrame:
    """Predicted and actual delivery days of each order bought in the last ``recent_days`` days.

    An order is expected to take as long as earlier ones with as many promised days did (their median).
    What its slowest route, from seller state to customer state, usually takes beyond that is added.
    Medians over few orders count less.  Only deliveries from before the recent days are learned from, and of those
    only the ones promised for that time: of later promises just the fast deliveries would be known.
    Orders without a promised date are expected to take the overall median; without any history the promise itself counts.
    """
    bought = orders.filter(F.col("order_purchase_timestamp").isNotNull()).select(
        "order_id", "customer_id", "order_purchase_date", "order_delivered_customer_date", "order_estimated_delivery_date",
        F.col("delivery_days_actual").alias("actual_days"), F.col("delivery_days_estimated").alias("promised")).checkpoint()
    last = bought.agg(F.max("order_purchase_date")).first()[0]
    begin = F.lit(last and last - dt.timedelta(recent_days)).cast("date")
    recent = bought.filter(F.col("order_purchase_date") >= begin)
    past = bought.filter((F.col("order_purchase_date") < begin) & (F.col("order_delivered_customer_date") < begin)
                         & (F.col("order_estimated_delivery_date") < begin))

    share = F.median(F.when(F.col("promised") > 0, F.col("actual_days") / F.col("promised")))
    share, overall = past.agg(F.coalesce(share, F.lit(1.0)), F.coalesce(F.median("actual_days"), F.lit(0.0))).first()
    by_promise = past.groupBy("promised").agg(F.median("actual_days").alias("usual"), F.count("actual_days").alias("n"))

    def expected(rows: DataFrame) -> DataFrame:
        by_share = F.col("promised") * share
        return (rows.join(by_promise, "promised", "left")
                .withColumn("expected", F.coalesce(_weighed(F.col("usual"), by_share), by_share, F.lit(overall))).drop("usual", "n"))

    sent_from = items.select("order_id", "seller_id").join(sellers.select("seller_id", "seller_state"), "seller_id")
    routes = (bought.select("order_id", "customer_id").join(customers.select("customer_id", "customer_state"), "customer_id")
              .join(sent_from, "order_id").select("order_id", "seller_state", "customer_state").distinct().checkpoint())
    delays = (expected(past).join(routes, "order_id").groupBy("seller_state", "customer_state")
              .agg(F.median(F.col("actual_days") - F.col("expected")).alias("beyond"), F.count("actual_days").alias("n"))
              .select("seller_state", "customer_state", _weighed(F.col("beyond"), F.lit(0.0)).alias("beyond")))
    slowest = routes.join(delays, ["seller_state", "customer_state"]).groupBy("order_id").agg(F.max("beyond").alias("beyond"))
    days = F.greatest(F.col("expected") + F.coalesce("beyond", F.lit(0.0)), F.lit(0.0))
    return expected(recent).join(slowest, "order_id", "left").select("order_id", "actual_days", days.alias("predicted_days"))


def _weighed(found: Column, otherwise: Column) -> Column:
    """What ``n`` orders tell, drawn towards ``otherwise`` where they are few."""
    return (found * F.col("n") + otherwise * ENOUGH) / (F.col("n") + ENOUGH)

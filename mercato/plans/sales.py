"""Order and sales reports over the silver tables.

Every report is a pure function of silver DataFrames.  Aggregations are
partial on the map side (counts and sums reduce inside each input task), so a
status or month holding a large share of all orders never lands whole on one
task; shares of the total are taken over the handful of aggregated rows only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mercato.functions.calendar import day_of_week, month_start
from mercato.functions.numbers import pct, sum_decimal
from mercato.operators.shares import add_share, share_of_scalar, top_n


def order_status_share(orders: DataFrame) -> DataFrame:
    """Orders per status and each status's share of all orders."""
    counts = orders.groupBy("order_status").agg(F.count(F.lit(1)).alias("order_count"))
    return add_share(counts, "order_count", "pct").orderBy(F.desc("order_count"), "order_status")


def delivery_performance(orders: DataFrame) -> DataFrame:
    """One row over delivered orders: count, late count and share, mean day counts."""
    delivered = orders.filter(F.col("order_status") == "delivered")
    agg = delivered.agg(
        F.count(F.lit(1)).alias("total_delivered"),
        F.count_if(F.col("is_late_delivery")).alias("late_count"),
        F.avg("delivery_days_actual").alias("_actual"),
        F.avg("delivery_days_estimated").alias("_estimated"))
    return agg.select(
        "total_delivered", "late_count",
        pct(F.col("late_count"), F.col("total_delivered")).alias("late_pct"),
        F.round(F.col("_actual").cast("double"), 2).alias("avg_actual_days"),
        F.round(F.col("_estimated").cast("double"), 2).alias("avg_estimated_days"),
        F.round((F.col("_estimated") - F.col("_actual")).cast("double"), 2)
        .alias("avg_difference_days"))


def late_delivery_by_state(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """The ten customer states with the highest share of late deliveries."""
    delivered = orders.filter(F.col("order_status") == "delivered").select(
        "customer_id", "is_late_delivery")
    joined = delivered.join(customers.select("customer_id", "customer_state"), "customer_id")
    per_state = joined.groupBy("customer_state").agg(
        F.count(F.lit(1)).alias("total_deliveries"),
        F.count_if(F.col("is_late_delivery")).alias("late_deliveries"))
    ranked = per_state.withColumn(
        "late_pct", pct(F.col("late_deliveries"), F.col("total_deliveries")))
    return top_n(ranked, 10, [F.desc("late_pct"), F.desc("total_deliveries"),
                              F.asc("customer_state")]).select(
        "customer_state", "total_deliveries", "late_deliveries", "late_pct")


def order_totals(items: DataFrame) -> DataFrame:
    """Per order id of the silver lines: line count and summed line totals."""
    return items.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("item_count"),
        F.sum("item_total").alias("order_total"))


def order_value_buckets(items: DataFrame) -> DataFrame:
    """Orders with lines spread over six bands of their summed line totals."""
    total = F.col("order_total")
    bucket = (F.when(total < 50, "1. < R$50").when(total < 100, "2. R$50-100")
              .when(total < 200, "3. R$100-200").when(total < 500, "4. R$200-500")
              .when(total < 1000, "5. R$500-1000").otherwise("6. > R$1000"))
    counts = (order_totals(items).groupBy(bucket.alias("value_bucket"))
              .agg(F.count(F.lit(1)).alias("order_count")))
    return add_share(counts, "order_count", "pct").orderBy("value_bucket")


def monthly_average_order_value(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Per purchase month: distinct orders with lines and their mean line revenue.

    Lines are summed per order before the join, so the join is one row per
    order on both sides and the month aggregate needs no distinct count.
    """
    per_order = items.groupBy("order_id").agg(F.sum("item_total").alias("_total"))
    joined = orders.select("order_id", "order_purchase_date").join(per_order, "order_id")
    per_month = joined.groupBy(month_start("order_purchase_date").alias("order_month")).agg(
        F.count(F.lit(1)).alias("orders"), F.sum("_total").alias("_revenue"))
    return per_month.select(
        "order_month", "orders",
        F.round(F.col("_revenue") / F.col("orders"), 2).cast("decimal(14,2)")
        .alias("avg_order_value")).orderBy("order_month")


def largest_orders_by_items(orders: DataFrame, items: DataFrame) -> DataFrame:
    """The ten orders with the most lines, with their rounded totals."""
    totals = order_totals(items).join(orders.select("order_id"), "order_id")
    return top_n(totals.select("order_id", "item_count",
                               F.round("order_total", 2).cast("decimal(14,2)").alias("order_total")),
                 10, [F.desc("item_count"), F.desc("order_total"), F.asc("order_id")])


def monthly_revenue(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Per purchase month: orders that have lines and their summed line revenue."""
    per_order = items.groupBy("order_id").agg(F.sum("item_total").alias("_total"))
    joined = orders.select("order_id", "order_purchase_date").join(per_order, "order_id")
    return (joined.groupBy(month_start("order_purchase_date").alias("month"))
            .agg(F.count(F.lit(1)).alias("orders"),
                 sum_decimal("_total", 16, 2).alias("revenue"))
            .orderBy("month"))


def monthly_revenue_growth(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Growth of each month's revenue over the nearest earlier month with revenue.

    The lag window runs in one task over one row per month, never over lines.
    """
    monthly = monthly_revenue(orders, items)
    prev = F.lag("revenue").over(Window.orderBy("month"))
    growth = F.round((F.col("revenue") - prev).cast("double") * 100.0 / prev.cast("double"), 2)
    return monthly.select("month", "revenue", F.when(prev != 0, growth).alias("growth_pct"))


_DAY_NAMES = ["Sunday", "Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday"]


def orders_by_weekday(orders: DataFrame) -> DataFrame:
    """Orders per purchase weekday (0 = Sunday) with share of all orders."""
    dow = day_of_week("order_purchase_timestamp")
    counts = orders.groupBy(dow.alias("day_num")).agg(F.count(F.lit(1)).alias("orders"))
    names = F.element_at(F.array(*[F.lit(n) for n in _DAY_NAMES]), F.col("day_num") + 1)
    return (add_share(counts.select("day_num", names.alias("day_name"), "orders"), "orders", "pct")
            .orderBy("day_num"))


def orders_by_hour(orders: DataFrame) -> DataFrame:
    """Orders per hour of the purchase timestamp; hours without orders are absent."""
    return (orders.filter(F.col("order_purchase_timestamp").isNotNull())
            .groupBy(F.hour("order_purchase_timestamp").cast("int").alias("hour"))
            .agg(F.count(F.lit(1)).alias("orders")).orderBy("hour"))


def orders_by_time_block(orders: DataFrame) -> DataFrame:
    """Orders per six-hour block of the purchase hour, with share of all orders."""
    block = F.floor(F.hour("order_purchase_timestamp") / 6).cast("int")
    labels = F.element_at(F.array(*[F.lit(x) for x in ("00-06", "06-12", "12-18", "18-24")]),
                          block + 1)
    counts = (orders.filter(F.col("order_purchase_timestamp").isNotNull())
              .groupBy(labels.alias("time_block")).agg(F.count(F.lit(1)).alias("orders")))
    total = orders.agg(F.count(F.lit(1)))
    return counts.withColumn("pct", share_of_scalar(F.col("orders"), total)).orderBy("time_block")


def order_date_span(orders: DataFrame) -> DataFrame:
    """First and last purchase date and the days between them."""
    span = orders.agg(F.min("order_purchase_date").alias("first_order"),
                      F.max("order_purchase_date").alias("last_order"))
    return span.select("first_order", "last_order",
                       F.datediff("last_order", "first_order").cast("int").alias("total_days"))



def order_exception_flags(orders: DataFrame) -> DataFrame:
    """Per order: delivery outlier (over 60 days; false when unknown) and canceled flags."""
    return orders.select(
        "order_id",
        F.coalesce(F.col("delivery_days_actual") > 60, F.lit(False)).alias("is_outlier_delivery"),
        (F.col("order_status") == "canceled").alias("is_canceled"))


def seasonal_sales_pattern(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Orders and revenue per calendar month of year, summed over all years.

    Orders without lines count with zero revenue.
    """
    per_order = items.groupBy("order_id").agg(F.sum("item_total").alias("_total"))
    joined = orders.select("order_id", "order_purchase_date").join(per_order, "order_id", "left")
    month = F.month("order_purchase_date")
    per_month = (joined.filter(F.col("order_purchase_date").isNotNull())
                 .groupBy(month.alias("month_of_year")).agg(
                     F.count(F.lit(1)).alias("orders"),
                     F.coalesce(F.sum("_total"), F.lit(0)).alias("_revenue")))
    return per_month.select(
        F.col("month_of_year").cast("int").alias("month_of_year"),
        F.ceil(F.col("month_of_year") / 3).cast("int").alias("quarter"), "orders",
        F.round("_revenue", 2).cast("decimal(16,2)").alias("revenue"),
        F.round(F.col("_revenue") / F.col("orders"), 2).cast("decimal(14,2)")
        .alias("avg_order_value")).orderBy("month_of_year")


FORECAST_DAYS = 28
FORECAST_WEEKS = 6  # of history that a forecast averages


def revenue_forecast(orders: DataFrame, items: DataFrame, weeks: int = FORECAST_WEEKS) -> DataFrame:
    """Daily line revenue of the four weeks before the last purchase date and a forecast for
    them, and a forecast for the four weeks from that date on.

    A day's forecast is the mean revenue of its weekday over the last ``weeks`` weeks
    before the forecast begins; days without orders count as 0.
    """
    value = items.groupBy("order_id").agg(F.sum("item_total").alias("value"))
    daily = (orders.filter(F.col("order_purchase_date").isNotNull()).join(value, "order_id", "left")
             .groupBy(F.col("order_purchase_date").alias("day")).agg(F.coalesce(F.sum("value"), F.lit(0)).alias("value")))
    span = daily.agg(F.min("day").alias("first"), F.max("day").alias("last")).filter("last is not null")
    day = F.explode(F.sequence(F.date_sub("last", FORECAST_DAYS), F.date_add("last", FORECAST_DAYS - 1)))
    dates = span.select("first", "last", day.alias("revenue_date")).withColumn("is_backtest", F.col("revenue_date") < F.col("last"))
    begin = F.when(F.col("is_backtest"), F.date_sub("last", FORECAST_DAYS)).otherwise(F.col("last"))
    # The same weekday in the last weeks before the forecast begins.
    back = F.floor(F.datediff("revenue_date", begin) / 7)
    earlier = F.explode(F.transform(F.sequence(F.lit(1), F.lit(weeks)), lambda week: F.date_sub("revenue_date", (7 * (back + week)).cast("int"))))
    usual = (dates.select("revenue_date", "first", earlier.alias("day")).filter("day >= first").join(daily, "day", "left")
             .groupBy("revenue_date").agg(F.avg(F.coalesce(F.col("value").cast("double"), F.lit(0.0))).alias("usual")))
    actual = F.when(F.col("is_backtest"), F.coalesce("value", F.lit(0))).cast("decimal(16,2)")
    return (dates.join(daily.withColumnRenamed("day", "revenue_date"), "revenue_date", "left").join(usual, "revenue_date", "left")
            .select("revenue_date", "is_backtest", actual.alias("actual_revenue"),
                    F.coalesce("usual", F.lit(0.0)).alias("forecast_revenue")).orderBy("revenue_date"))


# ---------------------------------------------------------------- reference SQL (DuckDB)

ORDER_STATUS_SHARE_SQL = """
SELECT order_status, count(*) AS order_count,
       round(100.0 * count(*) / sum(count(*)) OVER (), 2) AS pct
FROM silver_orders GROUP BY order_status
"""

DELIVERY_PERFORMANCE_SQL = """
SELECT count(*) AS total_delivered,
       count(*) FILTER (WHERE is_late_delivery) AS late_count,
       round(100.0 * count(*) FILTER (WHERE is_late_delivery) / count(*), 2) AS late_pct,
       round(avg(delivery_days_actual), 2) AS avg_actual_days,
       round(avg(delivery_days_estimated), 2) AS avg_estimated_days,
       round(avg(delivery_days_estimated) - avg(delivery_days_actual), 2) AS avg_difference_days
FROM silver_orders WHERE order_status = 'delivered'
"""

LATE_DELIVERY_BY_STATE_SQL = """
SELECT c.customer_state, count(*) AS total_deliveries,
       count(*) FILTER (WHERE o.is_late_delivery) AS late_deliveries,
       round(100.0 * count(*) FILTER (WHERE o.is_late_delivery) / count(*), 2) AS late_pct
FROM silver_orders o JOIN silver_customers c ON o.customer_id = c.customer_id
WHERE o.order_status = 'delivered'
GROUP BY c.customer_state
ORDER BY late_pct DESC, total_deliveries DESC, customer_state LIMIT 10
"""

ORDER_VALUE_BUCKETS_SQL = """
WITH t AS (SELECT order_id, sum(item_total) AS total FROM silver_order_items GROUP BY order_id)
SELECT CASE WHEN total < 50 THEN '1. < R$50' WHEN total < 100 THEN '2. R$50-100'
            WHEN total < 200 THEN '3. R$100-200' WHEN total < 500 THEN '4. R$200-500'
            WHEN total < 1000 THEN '5. R$500-1000' ELSE '6. > R$1000' END AS value_bucket,
       count(*) AS order_count, round(100.0 * count(*) / sum(count(*)) OVER (), 2) AS pct
FROM t GROUP BY 1
"""

MONTHLY_AVERAGE_ORDER_VALUE_SQL = """
SELECT CAST(date_trunc('month', o.order_purchase_date) AS DATE) AS order_month,
       count(DISTINCT o.order_id) AS orders,
       CAST(round(sum(i.item_total) / count(DISTINCT o.order_id), 2) AS DECIMAL(14,2))
           AS avg_order_value
FROM silver_orders o JOIN silver_order_items i ON o.order_id = i.order_id
GROUP BY 1
"""

LARGEST_ORDERS_BY_ITEMS_SQL = """
SELECT o.order_id, count(*) AS item_count,
       CAST(round(sum(i.item_total), 2) AS DECIMAL(14,2)) AS order_total
FROM silver_orders o JOIN silver_order_items i ON o.order_id = i.order_id
GROUP BY o.order_id ORDER BY item_count DESC, order_total DESC, o.order_id LIMIT 10
"""

MONTHLY_REVENUE_SQL = """
WITH t AS (SELECT order_id, sum(item_total) AS total FROM silver_order_items GROUP BY order_id)
SELECT CAST(date_trunc('month', o.order_purchase_date) AS DATE) AS month, count(*) AS orders,
       CAST(round(sum(t.total), 2) AS DECIMAL(16,2)) AS revenue
FROM silver_orders o JOIN t ON o.order_id = t.order_id GROUP BY 1
"""

MONTHLY_REVENUE_GROWTH_SQL = """
WITH t AS (SELECT order_id, sum(item_total) AS total FROM silver_order_items GROUP BY order_id),
m AS (SELECT CAST(date_trunc('month', o.order_purchase_date) AS DATE) AS month,
             CAST(round(sum(t.total), 2) AS DECIMAL(16,2)) AS revenue
      FROM silver_orders o JOIN t ON o.order_id = t.order_id GROUP BY 1),
g AS (SELECT month, revenue, lag(revenue) OVER (ORDER BY month) AS prev FROM m)
SELECT month, revenue,
       CASE WHEN prev <> 0 THEN round(100.0 * CAST(revenue - prev AS DOUBLE) / CAST(prev AS DOUBLE), 2) END
           AS growth_pct
FROM g
"""

ORDERS_BY_WEEKDAY_SQL = """
SELECT CAST(dayofweek(order_purchase_timestamp) AS INTEGER) AS day_num,
       dayname(order_purchase_timestamp) AS day_name, count(*) AS orders,
       round(100.0 * count(*) / sum(count(*)) OVER (), 2) AS pct
FROM silver_orders GROUP BY 1, 2
"""

ORDERS_BY_HOUR_SQL = """
SELECT CAST(hour(order_purchase_timestamp) AS INTEGER) AS hour, count(*) AS orders
FROM silver_orders WHERE order_purchase_timestamp IS NOT NULL GROUP BY 1
"""

ORDERS_BY_TIME_BLOCK_SQL = """
SELECT CASE WHEN hour(order_purchase_timestamp) < 6 THEN '00-06'
            WHEN hour(order_purchase_timestamp) < 12 THEN '06-12'
            WHEN hour(order_purchase_timestamp) < 18 THEN '12-18' ELSE '18-24' END AS time_block,
       count(*) AS orders,
       round(100.0 * count(*) / (SELECT count(*) FROM silver_orders), 2) AS pct
FROM silver_orders WHERE order_purchase_timestamp IS NOT NULL GROUP BY 1
"""

ORDER_DATE_SPAN_SQL = """
SELECT min(order_purchase_date) AS first_order, max(order_purchase_date) AS last_order,
       CAST(max(order_purchase_date) - min(order_purchase_date) AS INTEGER) AS total_days
FROM silver_orders
"""

ORDER_EXCEPTION_FLAGS_SQL = """
SELECT order_id, coalesce(delivery_days_actual > 60, false) AS is_outlier_delivery,
       order_status = 'canceled' AS is_canceled
FROM silver_orders
"""

SEASONAL_SALES_PATTERN_SQL = """
WITH t AS (SELECT order_id, sum(item_total) AS total FROM silver_order_items GROUP BY order_id)
SELECT CAST(month(o.order_purchase_date) AS INTEGER) AS month_of_year,
       CAST(quarter(o.order_purchase_date) AS INTEGER) AS quarter, count(*) AS orders,
       CAST(round(coalesce(sum(t.total), 0), 2) AS DECIMAL(16,2)) AS revenue,
       CAST(round(coalesce(sum(t.total), 0) / count(*), 2) AS DECIMAL(14,2)) AS avg_order_value
FROM silver_orders o LEFT JOIN t ON o.order_id = t.order_id
WHERE o.order_purchase_date IS NOT NULL GROUP BY 1, 2
"""

"""Context reports: orders against weather, public holidays and exchange rates.

The context tables (one row per state and day, per holiday, per day) are
small next to the orders and grow with calendar days, not with sales; the
joins are equi-joins on (state, day) or day that adaptive execution turns
into broadcasts when the measured size allows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mercato.functions.calendar import month_start
from mercato.functions.numbers import avg_double, pct, sum_decimal
from mercato.operators.asof import last_known
from mercato.operators.shares import add_share

# USD per BRL assumed for days without a published rate.
FALLBACK_USD_RATE = 0.25


def _orders_with_weather(orders: DataFrame, customers: DataFrame,
                         weather: DataFrame) -> DataFrame:
    wx = weather.select(F.col("state").alias("customer_state"),
                        F.col("weather_date").alias("order_purchase_date"), "weather_category")
    return (orders.join(customers.select("customer_id", "customer_state"), "customer_id")
            .join(wx, ["customer_state", "order_purchase_date"]))


def orders_by_weather(orders: DataFrame, customers: DataFrame, weather: DataFrame) -> DataFrame:
    """Orders per weather category of the purchase day in the customer's state."""
    counts = (_orders_with_weather(orders.select("order_id", "customer_id", "order_purchase_date"),
                                   customers, weather)
              .groupBy("weather_category").agg(F.count_distinct("order_id").alias("order_count")))
    return add_share(counts, "order_count", "pct").orderBy(F.desc("order_count"),
                                                           "weather_category")


def weather_vs_delivery_time(orders: DataFrame, customers: DataFrame,
                             weather: DataFrame) -> DataFrame:
    """Delivery days and late share per purchase-day weather category."""
    delivered = orders.filter(F.col("order_status") == "delivered").select(
        "order_id", "customer_id", "order_purchase_date", "delivery_days_actual",
        "is_late_delivery")
    joined = _orders_with_weather(delivered, customers, weather)
    per_cat = joined.groupBy("weather_category").agg(
        F.count(F.lit(1)).alias("orders"),
        avg_double("delivery_days_actual").alias("avg_delivery_days"),
        F.count_if(F.col("is_late_delivery")).alias("_late"))
    return per_cat.select("weather_category", "orders", "avg_delivery_days",
                          pct(F.col("_late"), F.col("orders")).alias("late_pct")) \
        .orderBy(F.desc("orders"), "weather_category")


def holiday_order_share(orders: DataFrame, holidays: DataFrame) -> DataFrame:
    """Orders placed on public holidays versus other days, with share."""
    days = holidays.select(F.col("holiday_date").alias("order_purchase_date")).distinct()
    flagged = orders.select("order_id", "order_purchase_date").join(
        days.withColumn("_holiday", F.lit(True)), "order_purchase_date", "left")
    day_type = F.when(F.col("_holiday"), "Holiday").otherwise("Non-Holiday")
    counts = flagged.groupBy(day_type.alias("day_type")).agg(F.count(F.lit(1)).alias("orders"))
    return add_share(counts, "orders", "pct").orderBy("day_type")


def monthly_revenue_usd(orders: DataFrame, items: DataFrame, rates: DataFrame) -> DataFrame:
    """Monthly line revenue in BRL and, at each purchase day's rate, in USD."""
    per_order = items.groupBy("order_id").agg(F.sum("item_total").alias("_total"))
    fx = rates.select(F.col("rate_date").alias("order_purchase_date"),
                      F.col("exchange_rate").alias("_rate"))
    joined = (orders.select("order_id", "order_purchase_date").join(per_order, "order_id")
              .join(fx, "order_purchase_date", "left"))
    rate = F.coalesce(F.col("_rate"), F.lit(FALLBACK_USD_RATE).cast("decimal(10,6)"))
    return (joined.groupBy(month_start("order_purchase_date").alias("month")).agg(
        sum_decimal("_total", 16, 2).alias("revenue_brl"),
        sum_decimal(F.col("_total") * rate, 16, 2).alias("revenue_usd_approx"))
        .orderBy("month"))


# Chunks every complete fetch must contain: one weather response per state code,
# one holiday response per year; exchange-rate chunks are the ranges requested.
EXPECTED_HOLIDAY_YEARS = ["2016", "2017", "2018"]


def api_payload_gaps(payloads: DataFrame) -> DataFrame:
    """Expected API chunks without a successful response, with their failed attempts."""
    from mercato.functions.lookups import STATE_CODES
    from mercato.sources.api import SUCCESS, request_chunk
    spark = payloads.sparkSession
    attempts = payloads.select("source", request_chunk().alias("chunk"),
                               (F.col("http_status") == SUCCESS).alias("_ok"))
    fixed = spark.createDataFrame(
        [("weather", s) for s in STATE_CODES] + [("holidays", y) for y in EXPECTED_HOLIDAY_YEARS],
        "source string, chunk string")
    ranges = attempts.filter(F.col("source") == "currency_rates").select("source", "chunk")
    expected = fixed.unionByName(ranges).filter(F.col("chunk").isNotNull()).distinct()
    per_chunk = attempts.groupBy("source", "chunk").agg(
        F.count_if(F.col("_ok")).alias("_successes"),
        F.count_if(~F.col("_ok")).alias("failed_attempts"))
    joined = expected.join(per_chunk, ["source", "chunk"], "left")
    return (joined.filter(F.coalesce(F.col("_successes"), F.lit(0)) == 0)
            .select("source", "chunk",
                    F.coalesce("failed_attempts", F.lit(0)).cast("bigint").alias("failed_attempts"))
            .orderBy("source", "chunk"))


def api_table_profiles(rates: DataFrame, holidays: DataFrame, weather: DataFrame) -> DataFrame:
    """Coverage and value ranges of the three API tables (weather per state)."""
    def r6(c):
        return F.round(c.cast("double"), 6)
    fx = rates.agg(
        F.count(F.lit(1)).alias("rows"), F.min("rate_date").alias("first_date"),
        F.max("rate_date").alias("last_date"), r6(F.min("exchange_rate")).alias("min_value"),
        r6(F.max("exchange_rate")).alias("max_value"), r6(F.avg("exchange_rate")).alias("avg_value"))
    fx = fx.select(F.lit("currency_rates").alias("table_name"), F.lit("").alias("state"), "*",
                   F.lit(None).cast("double").alias("total_precipitation"))
    hol = holidays.agg(F.count(F.lit(1)).alias("rows"), F.min("holiday_date").alias("first_date"),
                       F.max("holiday_date").alias("last_date"))
    none = F.lit(None).cast("double")
    hol = hol.select(F.lit("holidays").alias("table_name"), F.lit("").alias("state"), "*",
                     none.alias("min_value"), none.alias("max_value"), none.alias("avg_value"),
                     none.alias("total_precipitation"))
    wx = weather.groupBy("state").agg(
        F.count(F.lit(1)).alias("rows"), F.min("weather_date").alias("first_date"),
        F.max("weather_date").alias("last_date"), r6(F.min("temperature_mean")).alias("min_value"),
        r6(F.max("temperature_mean")).alias("max_value"),
        r6(F.avg("temperature_mean")).alias("avg_value"),
        r6(F.sum("precipitation")).alias("total_precipitation"))
    wx = wx.select(F.lit("weather").alias("table_name"), "*")
    return fx.unionByName(hol).unionByName(wx).orderBy("table_name", "state")


def weather_category_distribution(weather: DataFrame) -> DataFrame:
    """Weather rows per category with share (the check after the weather load)."""
    counts = weather.groupBy("weather_category").agg(F.count(F.lit(1)).alias("days"))
    return add_share(counts, "days", "pct").orderBy(F.desc("days"), "weather_category")


def top_weather_codes(weather: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` most frequent weather codes with share of coded days and a description."""
    from mercato.functions.lookups import weather_description_of
    from mercato.operators.shares import top_n
    counts = (weather.filter(F.col("weather_code").isNotNull())
              .groupBy("weather_code").agg(F.count(F.lit(1)).alias("days")))
    shared = add_share(counts, "days", "pct")
    return top_n(shared.withColumn("description", weather_description_of(F.col("weather_code"))),
                 n, [F.desc("days"), F.asc("weather_code")])


def currency_monthly_average(rates: DataFrame) -> DataFrame:
    """Mean, lowest and highest BRL to USD rate per month of the rate table."""
    return (rates.groupBy(F.date_format("rate_date", "yyyy-MM").alias("month")).agg(
        F.count(F.lit(1)).alias("days"),
        F.round(F.avg("exchange_rate"), 6).cast("double").alias("avg_rate"),
        F.min("exchange_rate").alias("min_rate"), F.max("exchange_rate").alias("max_rate"))
        .orderBy("month"))


def holidays_per_year(holidays: DataFrame) -> DataFrame:
    """Holidays per year, with how many are national (global) ones."""
    return (holidays.groupBy("year").agg(F.count(F.lit(1)).alias("holidays"),
                                         F.count_if(F.col("is_global")).alias("national"))
            .orderBy("year"))


def order_currency_gains(orders: DataFrame, items: DataFrame, rates: DataFrame) -> DataFrame:
    """Value of each order's lines in USD at the last known rate on purchase and on delivery, and the difference.

    Days without a rate, such as weekends, take that of the newest day before them.
    """
    value = items.groupBy("order_id").agg(F.sum("item_total").cast("decimal(16,2)").alias("items_value"))
    dated = orders.select("order_id", F.col("order_purchase_date").alias("purchase"),
                          F.to_date("order_delivered_customer_date").alias("delivery")).join(value, "order_id")
    known = rates.select(F.col("rate_date").alias("day"), F.col("exchange_rate").alias("rate"))
    days = dated.select(F.explode(F.array("purchase", "delivery")).alias("day"))
    by_day = last_known(days, known, "day", "rate")
    for on in ("purchase", "delivery"):
        own = by_day.select(F.col("day").alias(on), F.col("rate").alias(f"{on}_rate"))
        dated = dated.join(own, on, "left")
    usd = lambda on: F.round(F.col("items_value") * F.col(f"{on}_rate"), 2).cast("decimal(16,2)").alias(f"usd_at_{on}")
    return (dated.select("order_id", "items_value", "purchase_rate", "delivery_rate", usd("purchase"), usd("delivery"))
            .withColumn("gain_usd", (F.col("usd_at_delivery") - F.col("usd_at_purchase")).cast("decimal(16,2)")))


# ---------------------------------------------------------------- reference SQL (DuckDB)

ORDERS_BY_WEATHER_SQL = """
SELECT w.weather_category, count(DISTINCT o.order_id) AS order_count,
       round(100.0 * count(DISTINCT o.order_id) / sum(count(DISTINCT o.order_id)) OVER (), 2) AS pct
FROM silver_orders o JOIN silver_customers c ON o.customer_id = c.customer_id
JOIN silver_weather w ON w.state = c.customer_state AND w.weather_date = o.order_purchase_date
GROUP BY 1
"""

WEATHER_VS_DELIVERY_TIME_SQL = """
SELECT w.weather_category, count(*) AS orders,
       round(avg(o.delivery_days_actual), 2) AS avg_delivery_days,
       round(100.0 * count(*) FILTER (WHERE o.is_late_delivery) / count(*), 2) AS late_pct
FROM silver_orders o JOIN silver_customers c ON o.customer_id = c.customer_id
JOIN silver_weather w ON w.state = c.customer_state AND w.weather_date = o.order_purchase_date
WHERE o.order_status = 'delivered'
GROUP BY 1
"""

HOLIDAY_ORDER_SHARE_SQL = """
WITH d AS (SELECT DISTINCT holiday_date FROM silver_holidays)
SELECT CASE WHEN d.holiday_date IS NOT NULL THEN 'Holiday' ELSE 'Non-Holiday' END AS day_type,
       count(*) AS orders, round(100.0 * count(*) / sum(count(*)) OVER (), 2) AS pct
FROM silver_orders o LEFT JOIN d ON o.order_purchase_date = d.holiday_date
GROUP BY 1
"""

MONTHLY_REVENUE_USD_SQL = """
WITH t AS (SELECT order_id, sum(item_total) AS total FROM silver_order_items GROUP BY order_id)
SELECT CAST(date_trunc('month', o.order_purchase_date) AS DATE) AS month,
       CAST(round(sum(t.total), 2) AS DECIMAL(16,2)) AS revenue_brl,
       CAST(round(sum(t.total * coalesce(r.exchange_rate, 0.25)), 2) AS DECIMAL(16,2))
           AS revenue_usd_approx
FROM silver_orders o JOIN t ON o.order_id = t.order_id
LEFT JOIN silver_currency_rates r ON r.rate_date = o.order_purchase_date
GROUP BY 1
"""

WEATHER_CATEGORY_DISTRIBUTION_SQL = """
SELECT weather_category, count(*) AS days, round(100.0 * count(*) / sum(count(*)) OVER (), 2) AS pct
FROM silver_weather GROUP BY 1
"""

CURRENCY_MONTHLY_AVERAGE_SQL = """
SELECT strftime(rate_date, '%Y-%m') AS month, count(*) AS days,
       round(avg(exchange_rate), 6) AS avg_rate, min(exchange_rate) AS min_rate,
       max(exchange_rate) AS max_rate
FROM silver_currency_rates GROUP BY 1
"""

HOLIDAYS_PER_YEAR_SQL = """
SELECT year, count(*) AS holidays, count(*) FILTER (WHERE is_global) AS national
FROM silver_holidays GROUP BY 1
"""

API_TABLE_PROFILES_SQL = """
SELECT 'currency_rates' AS table_name, '' AS state, count(*) AS rows, min(rate_date) AS first_date,
       max(rate_date) AS last_date, round(min(exchange_rate), 6) AS min_value,
       round(max(exchange_rate), 6) AS max_value, round(avg(exchange_rate), 6) AS avg_value,
       CAST(NULL AS DOUBLE) AS total_precipitation
FROM silver_currency_rates
UNION ALL
SELECT 'holidays', '', count(*), min(holiday_date), max(holiday_date), NULL, NULL, NULL, NULL
FROM silver_holidays
UNION ALL
SELECT 'weather', state, count(*), min(weather_date), max(weather_date),
       round(min(temperature_mean), 6), round(max(temperature_mean), 6),
       round(avg(temperature_mean), 6), round(sum(precipitation), 6)
FROM silver_weather GROUP BY state
"""


def _description_sql(col: str) -> str:
    from mercato.functions.lookups import WEATHER_CODE_DESCRIPTIONS
    arms = " ".join(f"WHEN {col} = {code} THEN '{text}'"
                    for code, text in WEATHER_CODE_DESCRIPTIONS.items())
    return f"CASE {arms} ELSE 'Other' END"


TOP_WEATHER_CODES_SQL = f"""
SELECT weather_code, count(*) AS days, round(100.0 * count(*) / sum(count(*)) OVER (), 2) AS pct,
       {_description_sql("weather_code")} AS description
FROM silver_weather WHERE weather_code IS NOT NULL
GROUP BY 1 ORDER BY days DESC, weather_code LIMIT 5
"""


def _expected_chunks_sql() -> str:
    from mercato.functions.lookups import STATE_CODES
    rows = [f"('weather', '{s}')" for s in STATE_CODES] + \
        [f"('holidays', '{y}')" for y in EXPECTED_HOLIDAY_YEARS]
    return "VALUES " + ", ".join(rows)


API_PAYLOAD_GAPS_SQL = f"""
WITH attempts AS (
  SELECT source,
         CASE WHEN source = 'weather' THEN json_extract_string(request_params, '$.state')
              WHEN source = 'holidays' THEN json_extract_string(request_params, '$.year')
              WHEN source = 'currency_rates'
              THEN json_extract_string(request_params, '$.start') || '/'
                   || json_extract_string(request_params, '$.end') END AS chunk,
         http_status = 200 AS ok
  FROM api_payloads),
expected AS (SELECT * FROM ({_expected_chunks_sql()}) e(source, chunk)
             UNION SELECT source, chunk FROM attempts WHERE source = 'currency_rates'),
per_chunk AS (SELECT source, chunk, count(*) FILTER (WHERE ok) AS successes,
                     count(*) FILTER (WHERE NOT ok) AS failed_attempts
              FROM attempts GROUP BY 1, 2)
SELECT e.source, e.chunk, CAST(coalesce(p.failed_attempts, 0) AS BIGINT) AS failed_attempts
FROM expected e LEFT JOIN per_chunk p ON e.source = p.source AND e.chunk = p.chunk
WHERE e.chunk IS NOT NULL AND coalesce(p.successes, 0) = 0
"""


ORDER_CURRENCY_GAINS_SQL = """
WITH v AS (SELECT order_id, sum(item_total) AS items_value FROM silver_order_items GROUP BY order_id),
d AS (SELECT v.*, CAST(o.order_purchase_timestamp AS DATE) AS bought, CAST(o.order_delivered_customer_date AS DATE) AS arrived
      FROM silver_orders o JOIN v ON v.order_id = o.order_id),
r AS (SELECT d.*, (SELECT max_by(exchange_rate, rate_date) FROM silver_currency_rates WHERE rate_date <= bought) AS purchase_rate,
             (SELECT max_by(exchange_rate, rate_date) FROM silver_currency_rates WHERE rate_date <= arrived) AS delivery_rate FROM d),
u AS (SELECT order_id, items_value, purchase_rate, delivery_rate,
             round(items_value * purchase_rate, 2) AS at_purchase, round(items_value * delivery_rate, 2) AS at_delivery FROM r)
SELECT *, at_delivery - at_purchase AS gain_usd FROM u
"""

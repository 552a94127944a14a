"""Customer and geography reports: states, repeat buyers, regions, headline figures."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mercato.functions.calendar import month_start
from mercato.functions.lookups import region_of
from mercato.functions.numbers import pct, sum_decimal
from mercato.operators.ordering import cumulative_weight
from mercato.operators.shares import add_share, top_n
from mercato.session import checkpoint_root


def customers_by_state(customers: DataFrame) -> DataFrame:
    """Top ten customer states by customer rows, with share of all customers."""
    counts = customers.groupBy("customer_state").agg(F.count(F.lit(1)).alias("customer_count"))
    return top_n(add_share(counts, "customer_count", "pct"), 10,
                 [F.desc("customer_count"), F.asc("customer_state")])


def repeat_customer_rate(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Persons with at least one order, those with more than one, and the rate."""
    per_customer = orders.groupBy("customer_id").agg(F.count(F.lit(1)).alias("_orders"))
    per_person = (customers.select("customer_id", "customer_unique_id")
                  .join(per_customer, "customer_id")
                  .groupBy("customer_unique_id").agg(F.sum("_orders").alias("_orders")))
    agg = per_person.agg(F.count(F.lit(1)).alias("total_unique_customers"),
                         F.count_if(F.col("_orders") > 1).alias("repeat_customers"))
    return agg.select("total_unique_customers", "repeat_customers",
                      pct(F.col("repeat_customers"), F.col("total_unique_customers"))
                      .alias("repeat_rate_pct"))


def customer_seller_ratio_by_state(customers: DataFrame, sellers: DataFrame) -> DataFrame:
    """Customers, sellers and customers per seller for every state on either side."""
    c = customers.groupBy(F.col("customer_state").alias("state")).agg(
        F.count(F.lit(1)).alias("customers"))
    s = sellers.groupBy(F.col("seller_state").alias("state")).agg(
        F.count(F.lit(1)).alias("sellers"))
    both = c.join(s, "state", "full_outer")
    customers_n = F.coalesce("customers", F.lit(0)).cast("bigint")
    sellers_n = F.coalesce("sellers", F.lit(0)).cast("bigint")
    ratio = F.when(sellers_n > 0, F.round(customers_n.cast("double") / sellers_n, 1)) \
        .otherwise(F.lit(0.0))
    return both.select("state", customers_n.alias("customers"), sellers_n.alias("sellers"),
                       ratio.alias("customers_per_seller")).orderBy("state")


def geolocation_by_state(geolocation: DataFrame) -> DataFrame:
    """Zip prefixes per state with their mean coordinates (4 decimals)."""
    return (geolocation.groupBy("state").agg(
        F.count(F.lit(1)).alias("zip_codes"),
        F.round(F.avg("latitude"), 4).cast("double").alias("avg_latitude"),
        F.round(F.avg("longitude"), 4).cast("double").alias("avg_longitude"))
        .orderBy("state"))


def revenue_by_region(orders: DataFrame, customers: DataFrame, items: DataFrame) -> DataFrame:
    """Orders and line revenue per customer macro-region, with revenue share.

    Lines are summed per order first, so each order is one row when it meets
    the customer and the order count needs no distinct aggregation.
    """
    per_order = items.groupBy("order_id").agg(F.sum("item_total").alias("_total"))
    joined = (orders.select("order_id", "customer_id")
              .join(customers.select("customer_id", "customer_state"), "customer_id")
              .join(per_order, "order_id"))
    per_region = joined.groupBy(region_of(F.col("customer_state")).alias("region")).agg(
        F.count(F.lit(1)).alias("orders"), F.sum("_total").alias("_revenue"))
    shared = add_share(per_region, "_revenue", "revenue_pct")
    return shared.select("region", "orders",
                         F.round("_revenue", 2).cast("decimal(16,2)").alias("revenue"),
                         "revenue_pct").orderBy(F.desc("revenue"), "region")


def headline_kpis(spark: SparkSession, orders: DataFrame, items: DataFrame,
                  customers: DataFrame, sellers: DataFrame, products: DataFrame) -> DataFrame:
    """Six headline figures in one row, each an independent scalar aggregate."""
    scalar = {
        "total_orders": orders.agg(F.count(F.lit(1))),
        "delivered_orders": orders.agg(F.count_if(F.col("order_status") == "delivered")),
        "total_revenue_brl": items.agg(sum_decimal("item_total", 18, 2)),
        "unique_customers": customers.agg(F.count_distinct("customer_unique_id")),
        "total_sellers": sellers.agg(F.count(F.lit(1))),
        "total_products": products.agg(F.count(F.lit(1))),
    }
    cols = [df.scalar().cast("decimal(18,2)" if name == "total_revenue_brl" else "bigint")
            .alias(name) for name, df in scalar.items()]
    return spark.range(1).select(*cols)


def _purchases(orders: DataFrame, customers: DataFrame, items: DataFrame) -> DataFrame:
    """(customer_unique_id, order_purchase_date, value) of each dated order of a known customer."""
    value = items.groupBy("order_id").agg(F.sum("item_total").alias("value"))
    return (orders.filter(F.col("order_purchase_date").isNotNull())
            .select("order_id", "customer_id", "order_purchase_date")
            .join(customers.select("customer_id", "customer_unique_id"), "customer_id")
            .join(value, "order_id", "left")
            .select("customer_unique_id", "order_purchase_date", F.coalesce("value", F.lit(0)).alias("value")))


def customer_cohort_retention(orders: DataFrame, customers: DataFrame, items: DataFrame) -> DataFrame:
    """Of the persons who first bought in a month, how many buy in later months and for how much.

    Purchases are first summed per person and month, so a person with very many
    orders has a row for each month at most when months are compared.
    """
    months = (_purchases(orders, customers, items)
              .groupBy("customer_unique_id", month_start("order_purchase_date").alias("month"))
              .agg(F.sum("value").alias("value")))
    first = F.min("month").over(Window.partitionBy("customer_unique_id"))
    since = 12 * (F.year("month") - F.year("cohort_month")) + F.month("month") - F.month("cohort_month")
    active = (months.withColumn("cohort_month", first)
              .groupBy("cohort_month", since.cast("int").alias("months_since"))
              .agg(F.count(F.lit(1)).alias("active_customers"), F.sum("value").alias("revenue")))
    # All persons of a cohort buy in its first month.
    size = F.max(F.when(F.col("months_since") == 0, F.col("active_customers"))).over(Window.partitionBy("cohort_month"))
    return (active.withColumn("cohort_size", size)
            .select("cohort_month", "months_since", "cohort_size", "active_customers",
                    (100.0 * F.col("active_customers") / F.col("cohort_size")).alias("retention_pct"),
                    F.col("revenue").cast("decimal(16,2)").alias("revenue"))
            .orderBy("cohort_month", "months_since"))


def _fifth(scored: DataFrame, people: DataFrame, value: Column, name: str) -> DataFrame:
    """``scored`` with ``name``: 1 to 5, by the share of ``people`` with a smaller ``value``.

    People are counted per distinct value and only those counts are put in order.
    """
    counts = people.groupBy(value.alias("_value")).agg(F.count(F.lit(1)).alias("_n"))
    worse = cumulative_weight(counts, "_value", "_n", "_upto").select("_value", (F.col("_upto") - F.col("_n")).alias("_worse"))
    total = people.agg(F.count(F.lit(1))).scalar()
    return (scored.withColumn("_value", value).join(worse, "_value")
            .withColumn(name, (1 + F.floor(5 * F.col("_worse") / total)).cast("int")).drop("_value", "_worse"))


def customer_rfm_scores(orders: DataFrame, customers: DataFrame, items: DataFrame) -> DataFrame:
    """Recency, frequency and value of each person's purchases, each scored from 1 to 5 (best)."""
    checkpoint_root(orders.sparkSession)
    # Stored once, as each score needs all people.
    last = _purchases(orders, customers, items).groupBy("customer_unique_id").agg(
        F.max("order_purchase_date").alias("last"), F.count(F.lit(1)).alias("frequency"),
        F.sum("value").cast("decimal(16,2)").alias("monetary")).checkpoint()
    latest = last.agg(F.max("last")).first()[0]
    people = last.withColumn("recency_days", F.datediff(F.lit(latest).cast("date"), "last"))
    scored = people
    for value, name in ((-F.col("recency_days"), "recency_score"), (F.col("frequency"), "frequency_score"),
                        (F.col("monetary"), "monetary_score")):
        scored = _fifth(scored, people, value, name)
    return scored.select("customer_unique_id", "recency_days", "frequency", "monetary",
                         "recency_score", "frequency_score", "monetary_score")


# ---------------------------------------------------------------- reference SQL (DuckDB)

CUSTOMERS_BY_STATE_SQL = """
SELECT customer_state, count(*) AS customer_count,
       round(100.0 * count(*) / sum(count(*)) OVER (), 2) AS pct
FROM silver_customers GROUP BY 1 ORDER BY customer_count DESC, customer_state LIMIT 10
"""

REPEAT_CUSTOMER_RATE_SQL = """
WITH p AS (SELECT c.customer_unique_id, count(*) AS n
           FROM silver_customers c JOIN silver_orders o ON c.customer_id = o.customer_id
           GROUP BY 1)
SELECT count(*) AS total_unique_customers, count(*) FILTER (WHERE n > 1) AS repeat_customers,
       round(100.0 * count(*) FILTER (WHERE n > 1) / count(*), 2) AS repeat_rate_pct
FROM p
"""

CUSTOMER_SELLER_RATIO_BY_STATE_SQL = """
WITH c AS (SELECT customer_state AS state, count(*) AS n FROM silver_customers GROUP BY 1),
     s AS (SELECT seller_state AS state, count(*) AS n FROM silver_sellers GROUP BY 1)
SELECT coalesce(c.state, s.state) AS state, coalesce(c.n, 0) AS customers,
       coalesce(s.n, 0) AS sellers,
       CASE WHEN coalesce(s.n, 0) > 0 THEN round(coalesce(c.n, 0) / s.n, 1) ELSE 0.0 END
           AS customers_per_seller
FROM c FULL OUTER JOIN s ON c.state = s.state
"""

REVENUE_BY_REGION_SQL = """
WITH t AS (SELECT order_id, sum(item_total) AS total FROM silver_order_items GROUP BY order_id),
r AS (
  SELECT CASE WHEN c.customer_state IN ('AC','AM','AP','PA','RO','RR','TO') THEN 'North'
              WHEN c.customer_state IN ('AL','BA','CE','MA','PB','PE','PI','RN','SE') THEN 'Northeast'
              WHEN c.customer_state IN ('DF','GO','MS','MT') THEN 'Central-West'
              WHEN c.customer_state IN ('ES','MG','RJ','SP') THEN 'Southeast'
              WHEN c.customer_state IN ('PR','RS','SC') THEN 'South' ELSE 'Unknown' END AS region,
         t.total
  FROM silver_orders o JOIN silver_customers c ON o.customer_id = c.customer_id
  JOIN t ON o.order_id = t.order_id)
SELECT region, count(*) AS orders, CAST(round(sum(total), 2) AS DECIMAL(16,2)) AS revenue,
       round(100.0 * CAST(sum(total) AS DOUBLE) / sum(CAST(sum(total) AS DOUBLE)) OVER (), 2)
           AS revenue_pct
FROM r GROUP BY region
"""

HEADLINE_KPIS_SQL = """
SELECT (SELECT count(*) FROM silver_orders) AS total_orders,
       (SELECT count(*) FROM silver_orders WHERE order_status = 'delivered') AS delivered_orders,
       (SELECT CAST(round(sum(item_total), 2) AS DECIMAL(18,2)) FROM silver_order_items)
           AS total_revenue_brl,
       (SELECT count(DISTINCT customer_unique_id) FROM silver_customers) AS unique_customers,
       (SELECT count(*) FROM silver_sellers) AS total_sellers,
       (SELECT count(*) FROM silver_products) AS total_products
"""

GEOLOCATION_BY_STATE_SQL = """
SELECT state, count(*) AS zip_codes, round(avg(latitude), 4) AS avg_latitude,
       round(avg(longitude), 4) AS avg_longitude
FROM silver_geolocation GROUP BY 1
"""

_PURCHASES_SQL = """
v AS (SELECT order_id, sum(item_total) AS value FROM silver_order_items GROUP BY 1),
b AS (SELECT c.customer_unique_id AS person, o.order_purchase_date AS day, coalesce(v.value, 0) AS value
      FROM silver_orders o JOIN silver_customers c ON o.customer_id = c.customer_id
      LEFT JOIN v ON o.order_id = v.order_id WHERE o.order_purchase_date IS NOT NULL)"""

CUSTOMER_COHORT_RETENTION_SQL = f"""
WITH {_PURCHASES_SQL.strip()},
f AS (SELECT person, date_trunc('month', min(day)) AS cohort FROM b GROUP BY 1),
s AS (SELECT cohort, count(*) AS size FROM f GROUP BY 1)
SELECT CAST(f.cohort AS DATE) AS cohort_month,
       CAST(datediff('month', f.cohort, date_trunc('month', b.day)) AS INTEGER) AS months_since,
       any_value(s.size) AS cohort_size, count(DISTINCT b.person) AS active_customers,
       100.0 * count(DISTINCT b.person) / any_value(s.size) AS retention_pct, sum(b.value) AS revenue
FROM b JOIN f ON b.person = f.person JOIN s ON f.cohort = s.cohort GROUP BY 1, 2
"""

CUSTOMER_RFM_SCORES_SQL = f"""
WITH {_PURCHASES_SQL.strip()},
p AS (SELECT person, CAST((SELECT max(day) FROM b) - max(day) AS INTEGER) AS r, count(*) AS f,
             sum(value) AS m FROM b GROUP BY 1)
SELECT person AS customer_unique_id, r AS recency_days, f AS frequency, m AS monetary,
       1 + CAST(floor(5.0 * (rank() OVER (ORDER BY r DESC) - 1) / count(*) OVER ()) AS INTEGER) AS recency_score,
       1 + CAST(floor(5.0 * (rank() OVER (ORDER BY f) - 1) / count(*) OVER ()) AS INTEGER) AS frequency_score,
       1 + CAST(floor(5.0 * (rank() OVER (ORDER BY m) - 1) / count(*) OVER ()) AS INTEGER) AS monetary_score
FROM p
"""

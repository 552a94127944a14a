"""Sales by month, customer state and product category, kept so that any roll-up follows from it.

The cells hold sums and a sketch of their buyers.  Sketches merge, so distinct buyers of any group
of cells need no second look at the orders.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Base-2 logarithm of the hashes a sketch keeps.  Up to 65,536 buyers are counted exactly;
# beyond that the standard error is 0.4 %, a fifth of the 2 % that reports allow.
BUYERS_LOG_SIZE = 16

DIMENSIONS = ["month", "customer_state", "category"]
ALL = "(all)"


def sales_cells(orders: DataFrame, items: DataFrame, customers: DataFrame, products: DataFrame,
                translation: DataFrame) -> DataFrame:
    """One row per month, state and category with sales: sums, and a mergeable sketch of the buyers.

    ``orders`` counts the cell's orders.  ``orders_once`` counts each order in one of its
    categories only, so that sums over categories count it once.
    """
    english = translation.select(F.col("product_category_name").alias("_name"), F.col("product_category_name_english").alias("category"))
    categories = products.select("product_id", F.lower("product_category_name").alias("_name")).join(english, "_name", "left")
    per_order = (items.select("order_id", "product_id", "item_total").join(categories, "product_id", "left")
                 .groupBy("order_id", F.coalesce("category", F.lit("unknown")).alias("category"))
                 .agg(F.count(F.lit(1)).alias("items"), F.sum("item_total").alias("revenue")))
    first = F.min("category").over(Window.partitionBy("order_id"))
    bought = (orders.filter(F.col("order_purchase_date").isNotNull())
              .select("order_id", "customer_id", F.date_format("order_purchase_date", "yyyy-MM").alias("month"))
              .join(customers.select("customer_id", "customer_unique_id", "customer_state"), "customer_id"))
    return (per_order.withColumn("_first", (F.col("category") == first).cast("int")).join(bought, "order_id")
            .groupBy(*DIMENSIONS).agg(
                F.sum("items").alias("items"), F.coalesce(F.sum("revenue"), F.lit(0)).cast("decimal(38,2)").alias("revenue"),
                F.count(F.lit(1)).alias("orders"), F.sum("_first").alias("orders_once"),
                F.theta_sketch_agg("customer_unique_id", BUYERS_LOG_SIZE).alias("buyers")))


def rolled_up(cells: DataFrame) -> DataFrame:
    """The cells and all subtotals over one, two or three dimensions, where a summed one holds ``(all)``."""
    summed = {d: F.grouping(d) == 1 for d in DIMENSIONS}
    totals = cells.cube(*DIMENSIONS).agg(
        *[F.when(summed[d], F.lit(ALL)).otherwise(F.col(d)).alias(f"_{d}") for d in DIMENSIONS],
        F.sum("items").alias("items"), F.sum("revenue").cast("decimal(16,2)").alias("revenue"),
        F.when(summed["category"], F.sum("orders_once")).otherwise(F.sum("orders")).alias("orders"),
        F.theta_sketch_estimate(F.theta_union_agg("buyers", BUYERS_LOG_SIZE)).alias("buyers_estimate"))
    # Without any sales the total over everything would be a row of its own.
    return totals.filter("items > 0").select(*[F.col(f"_{d}").alias(d) for d in DIMENSIONS],
                                             "items", "revenue", "orders", "buyers_estimate")


# ---------------------------------------------------------------- reference SQL (DuckDB)

SALES_CUBE_SQL = """
WITH l AS (SELECT strftime(o.order_purchase_timestamp, '%Y-%m') AS month, c.customer_state, coalesce(t.product_category_name_english, 'unknown') AS category,
                  i.item_total, i.order_id, c.customer_unique_id
           FROM silver_order_items i JOIN silver_orders o USING (order_id) JOIN silver_customers c USING (customer_id)
           LEFT JOIN silver_products p USING (product_id)
           LEFT JOIN silver_category_translation t ON lower(p.product_category_name) = t.product_category_name
           WHERE o.order_purchase_timestamp IS NOT NULL)
SELECT CASE WHEN grouping(month) = 1 THEN '(all)' ELSE month END AS month,
       CASE WHEN grouping(customer_state) = 1 THEN '(all)' ELSE customer_state END AS customer_state,
       CASE WHEN grouping(category) = 1 THEN '(all)' ELSE category END AS category,
       count(*) AS items, CAST(coalesce(sum(item_total), 0) AS DECIMAL(16,2)) AS revenue, count(DISTINCT order_id) AS orders,
       count(DISTINCT customer_unique_id) AS buyers_estimate
FROM l GROUP BY CUBE (month, customer_state, category) HAVING count(*) > 0
"""

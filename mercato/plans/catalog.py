"""Product-category reports: revenue and reviews per category, translation gaps.

Translations match the silver category by exact equality with the lower-cased
translation name, as the analysis reports define it (so a capitalised category
finds no translation here, unlike the product dimension, which ignores case).
Lines are aggregated per product before meeting the category tables, so the
big side of every join is pre-reduced and the category tables stay small.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mercato.operators.communities import communities
from mercato.operators.shares import top_n


def _translation(translation: DataFrame) -> DataFrame:
    return translation.select(F.col("product_category_name").alias("_pt"),
                              F.col("product_category_name_english").alias("_en"))


def _category_label() -> F.Column:
    return F.coalesce(F.col("_en"), F.col("product_category_name"), F.lit("unknown"))


def top_categories_by_revenue(items: DataFrame, products: DataFrame,
                              translation: DataFrame) -> DataFrame:
    """The ten (English, Portuguese) category groups with the most line revenue."""
    per_product = items.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("_lines"), F.sum("item_total").alias("_revenue"))
    joined = (per_product.join(products.select("product_id", "product_category_name"), "product_id")
              .join(_translation(translation),
                    F.col("product_category_name") == F.col("_pt"), "left"))
    grouped = joined.groupBy("_en", "product_category_name").agg(
        F.sum("_lines").alias("items_sold"), F.sum("_revenue").alias("_revenue"))
    out = grouped.select(
        _category_label().alias("category_english"),
        F.col("product_category_name").alias("category_portuguese"),
        F.col("items_sold").cast("bigint").alias("items_sold"),
        F.round("_revenue", 2).cast("decimal(14,2)").alias("total_revenue"))
    return top_n(out, 10, [F.desc("total_revenue"), F.asc_nulls_last("category_portuguese"),
                           F.asc_nulls_last("category_english")])


def category_review_scores(reviews: DataFrame, items: DataFrame, products: DataFrame,
                           translation: DataFrame) -> DataFrame:
    """Best-rated categories with at least 100 reviewed lines, top ten.

    Every valid review pairs with every line of its order.  Lines are first
    reduced to (order, category, line count), so the pairing is a count
    multiplication rather than a row fan-out.
    """
    categorised = (items.select("order_id", "product_id")
                   .join(products.select("product_id", "product_category_name"), "product_id")
                   .join(_translation(translation),
                         F.col("product_category_name") == F.col("_pt"), "left")
                   .groupBy("order_id", _category_label().alias("category"))
                   .agg(F.count(F.lit(1)).alias("_lines")))
    valid = reviews.filter(F.col("review_score").isNotNull()).select("order_id", "review_score")
    paired = valid.join(categorised, "order_id")
    per_category = paired.groupBy("category").agg(
        F.sum("_lines").cast("bigint").alias("reviews"),
        F.sum(F.col("review_score") * F.col("_lines")).alias("_score_sum"))
    out = per_category.filter(F.col("reviews") >= 100).select(
        "category", "reviews",
        F.round(F.col("_score_sum").cast("double") / F.col("reviews"), 2).alias("avg_score"))
    return top_n(out, 10, [F.desc("avg_score"), F.desc("reviews"), F.asc("category")])


def category_translation_revenue(translation: DataFrame, products: DataFrame,
                                 items: DataFrame) -> DataFrame:
    """Top fifteen translated categories by revenue, with their product counts."""
    revenue = items.groupBy("product_id").agg(F.sum("item_total").alias("_revenue"))
    prods = products.select("product_id", F.col("product_category_name").alias("_cat"))
    joined = (translation.join(prods, F.col("product_category_name") == F.col("_cat"), "left")
              .join(revenue, "product_id", "left"))
    grouped = joined.groupBy(F.col("product_category_name").alias("portuguese"),
                             F.col("product_category_name_english").alias("english")).agg(
        F.count_distinct("product_id").alias("product_count"),
        F.coalesce(F.round(F.sum("_revenue"), 2), F.lit(0)).cast("decimal(16,2)")
        .alias("total_revenue"))
    return top_n(grouped, 15, [F.desc("total_revenue"), F.asc("portuguese")])


def untranslated_categories(products: DataFrame, translation: DataFrame) -> DataFrame:
    """Categories with no exact translation match, top ten by product count."""
    named = products.filter(F.col("product_category_name").isNotNull())
    missing = named.join(_translation(translation),
                         F.col("product_category_name") == F.col("_pt"), "left_anti")
    counts = missing.groupBy("product_category_name").agg(
        F.count(F.lit(1)).alias("product_count"))
    return top_n(counts, 10, [F.desc("product_count"), F.asc("product_category_name")])


def _bought(items: DataFrame) -> DataFrame:
    """The different products of each order."""
    return items.filter(F.col("product_id") != "").select("order_id", "product_id").distinct()


def _pairs(bought: DataFrame) -> DataFrame:
    """Pairs of products with the number of orders that hold both."""
    # Most orders hold a single product and have no pairs.
    several = bought.join(bought.groupBy("order_id").agg(F.count(F.lit(1)).alias("n")).filter("n > 1").select("order_id"), "order_id")
    return (several.withColumnRenamed("product_id", "product_a")
            .join(several.withColumnRenamed("product_id", "product_b"), "order_id").filter("product_a < product_b")
            .groupBy("product_a", "product_b").agg(F.count(F.lit(1)).alias("orders_together")))


def product_communities(items: DataFrame) -> DataFrame:
    """Products that are often bought together, by community; products never bought with another have none."""
    links = _pairs(_bought(items)).select(F.col("product_a").alias("a"), F.col("product_b").alias("b"), F.col("orders_together").alias("weight"))
    found = communities(links).select(F.col("node").alias("product_id"), F.col("community").alias("community_id"))
    sizes = found.groupBy("community_id").agg(F.count(F.lit(1)).alias("community_size"))
    return found.join(sizes, "community_id").select("product_id", "community_id", "community_size")


def products_bought_together(items: DataFrame) -> DataFrame:
    """Pairs of products that share an order, and how much more often than by chance (lift)."""
    bought = _bought(items)
    orders = bought.agg(F.count_distinct("order_id")).scalar()
    sold = bought.groupBy("product_id").agg(F.count(F.lit(1)).alias("n"))
    return (_pairs(bought).join(sold.select(F.col("product_id").alias("product_a"), F.col("n").alias("orders_a")), "product_a")
            .join(sold.select(F.col("product_id").alias("product_b"), F.col("n").alias("orders_b")), "product_b")
            .select("product_a", "product_b", "orders_together", "orders_a", "orders_b",
                    (F.col("orders_together").cast("double") * orders / (F.col("orders_a").cast("double") * F.col("orders_b"))).alias("lift")))


# ---------------------------------------------------------------- reference SQL (DuckDB)

TOP_CATEGORIES_BY_REVENUE_SQL = """
SELECT coalesce(t.product_category_name_english, p.product_category_name, 'unknown')
           AS category_english,
       p.product_category_name AS category_portuguese, count(*) AS items_sold,
       CAST(round(sum(i.item_total), 2) AS DECIMAL(14,2)) AS total_revenue
FROM silver_order_items i JOIN silver_products p ON i.product_id = p.product_id
LEFT JOIN silver_category_translation t ON p.product_category_name = t.product_category_name
GROUP BY t.product_category_name_english, p.product_category_name
ORDER BY total_revenue DESC, category_portuguese NULLS LAST, category_english LIMIT 10
"""

CATEGORY_REVIEW_SCORES_SQL = """
SELECT coalesce(t.product_category_name_english, p.product_category_name, 'unknown') AS category,
       count(*) AS reviews, round(avg(r.review_score), 2) AS avg_score
FROM silver_reviews r JOIN silver_order_items i ON r.order_id = i.order_id
JOIN silver_products p ON i.product_id = p.product_id
LEFT JOIN silver_category_translation t ON p.product_category_name = t.product_category_name
WHERE r.review_score IS NOT NULL
GROUP BY 1 HAVING count(*) >= 100
ORDER BY avg_score DESC, reviews DESC, category LIMIT 10
"""

CATEGORY_TRANSLATION_REVENUE_SQL = """
SELECT t.product_category_name AS portuguese, t.product_category_name_english AS english,
       count(DISTINCT p.product_id) AS product_count,
       CAST(round(coalesce(sum(i.item_total), 0), 2) AS DECIMAL(16,2)) AS total_revenue
FROM silver_category_translation t
LEFT JOIN silver_products p ON p.product_category_name = t.product_category_name
LEFT JOIN silver_order_items i ON i.product_id = p.product_id
GROUP BY 1, 2 ORDER BY total_revenue DESC, portuguese LIMIT 15
"""

UNTRANSLATED_CATEGORIES_SQL = """
SELECT p.product_category_name, count(*) AS product_count
FROM silver_products p
LEFT JOIN silver_category_translation t ON p.product_category_name = t.product_category_name
WHERE p.product_category_name IS NOT NULL AND t.product_category_name IS NULL
GROUP BY 1 ORDER BY product_count DESC, product_category_name LIMIT 10
"""

PRODUCTS_BOUGHT_TOGETHER_SQL = """
WITH l AS (SELECT DISTINCT order_id, product_id FROM silver_order_items WHERE product_id <> ''),
c AS (SELECT product_id, count(*) AS n FROM l GROUP BY 1)
SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS orders_together,
       any_value(ca.n) AS orders_a, any_value(cb.n) AS orders_b,
       CAST(count(*) AS DOUBLE) * (SELECT count(DISTINCT order_id) FROM l) / (any_value(ca.n) * any_value(cb.n)) AS lift
FROM l a JOIN l b ON a.order_id = b.order_id AND a.product_id < b.product_id
JOIN c ca ON a.product_id = ca.product_id JOIN c cb ON b.product_id = cb.product_id
GROUP BY 1, 2
"""

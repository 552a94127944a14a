"""Review reports: score distribution, trend, satisfaction and delivery effects."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mercato.functions.calendar import month_start
from mercato.functions.numbers import avg_double, pct
from mercato.operators.shares import add_share


def _valid(reviews: DataFrame) -> DataFrame:
    return reviews.filter(F.col("review_score").isNotNull())


def review_score_distribution(reviews: DataFrame) -> DataFrame:
    """Reviews per valid score with share."""
    counts = _valid(reviews).groupBy("review_score").agg(F.count(F.lit(1)).alias("review_count"))
    return add_share(counts, "review_count", "pct").orderBy("review_score")


def monthly_review_score(reviews: DataFrame) -> DataFrame:
    """Mean valid score and count per review creation month."""
    dated = _valid(reviews).filter(F.col("review_creation_date").isNotNull())
    return (dated.groupBy(month_start("review_creation_date").alias("review_month"))
            .agg(avg_double("review_score").alias("avg_score"),
                 F.count(F.lit(1)).alias("review_count"))
            .orderBy("review_month"))


def review_satisfaction_summary(reviews: DataFrame) -> DataFrame:
    """Valid reviews, their mean score and the share of four- and five-star ones."""
    agg = _valid(reviews).agg(F.count(F.lit(1)).alias("reviews"),
                              avg_double("review_score").alias("avg_score"),
                              F.count_if(F.col("review_score") >= 4).alias("_satisfied"))
    return agg.select("reviews", "avg_score",
                      pct(F.col("_satisfied"), F.col("reviews")).alias("satisfied_pct"))


def _delivered_with_reviews(orders: DataFrame, reviews: DataFrame) -> DataFrame:
    delivered = orders.filter(F.col("order_status") == "delivered").select(
        "order_id", "is_late_delivery")
    return delivered.join(_valid(reviews).select("order_id", "review_id", "review_score"),
                          "order_id")


def review_score_by_delivery_timeliness(orders: DataFrame, reviews: DataFrame) -> DataFrame:
    """Mean score of delivered orders grouped by the late flag (NULL its own group)."""
    grouped = _delivered_with_reviews(orders, reviews).groupBy(
        F.col("is_late_delivery").alias("late_flag")).agg(
        F.count(F.lit(1)).alias("orders"), avg_double("review_score").alias("avg_review_score"))
    status = F.when(F.col("late_flag"), "Late Delivery").otherwise("On-Time Delivery")
    return grouped.select("late_flag", status.alias("delivery_status"), "orders",
                          "avg_review_score").orderBy(F.asc_nulls_first("late_flag"))


def on_time_late_score_gap(orders: DataFrame, reviews: DataFrame) -> DataFrame:
    """On-time and late mean scores and their difference, from unrounded means."""
    pairs = _delivered_with_reviews(orders, reviews)
    score = F.col("review_score")
    agg = pairs.agg(F.avg(F.when(~F.col("is_late_delivery"), score)).alias("_on"),
                    F.avg(F.when(F.col("is_late_delivery"), score)).alias("_late"))
    return agg.select(F.round(F.col("_on").cast("double"), 2).alias("on_time_avg"),
                      F.round(F.col("_late").cast("double"), 2).alias("late_avg"),
                      F.round((F.col("_on") - F.col("_late")).cast("double"), 2).alias("gap"))


def review_terms(reviews: DataFrame) -> DataFrame:
    """Words of review comments: in how many reviews, and how much more often in bad ones than usual."""
    commented = reviews.filter(F.col("has_comment"))
    negative = F.count_if("is_negative").cast("double") / F.nullif(F.count("is_negative"), F.lit(0))
    usual = F.nullif(commented.agg(negative).scalar(), F.lit(0.0))
    terms = F.array_distinct(F.regexp_extract_all(F.lower("review_comment_message"), F.lit(r"\p{L}[\p{L}\p{M}]*"), F.lit(0)))
    return (commented.select(F.explode(terms).alias("term"), "is_positive", "is_negative")
            .groupBy("term").agg(
                F.count(F.lit(1)).alias("reviews"), F.count_if("is_positive").alias("positive_reviews"),
                F.count_if("is_negative").alias("negative_reviews"), negative.alias("_share"))
            .select("term", "reviews", "positive_reviews", "negative_reviews", (F.col("_share") / usual).alias("negative_lift")))


# ---------------------------------------------------------------- reference SQL (DuckDB)

REVIEW_SCORE_DISTRIBUTION_SQL = """
SELECT review_score, count(*) AS review_count,
       round(100.0 * count(*) / sum(count(*)) OVER (), 2) AS pct
FROM silver_reviews WHERE review_score IS NOT NULL GROUP BY 1
"""

MONTHLY_REVIEW_SCORE_SQL = """
SELECT CAST(date_trunc('month', review_creation_date) AS DATE) AS review_month,
       round(avg(review_score), 2) AS avg_score, count(*) AS review_count
FROM silver_reviews WHERE review_score IS NOT NULL AND review_creation_date IS NOT NULL
GROUP BY 1
"""

REVIEW_SATISFACTION_SUMMARY_SQL = """
SELECT count(*) AS reviews, round(avg(review_score), 2) AS avg_score,
       round(100.0 * count(*) FILTER (WHERE review_score >= 4) / count(*), 2) AS satisfied_pct
FROM silver_reviews WHERE review_score IS NOT NULL
"""

REVIEW_SCORE_BY_DELIVERY_TIMELINESS_SQL = """
SELECT o.is_late_delivery AS late_flag,
       CASE WHEN o.is_late_delivery THEN 'Late Delivery' ELSE 'On-Time Delivery' END
           AS delivery_status,
       count(*) AS orders, round(avg(r.review_score), 2) AS avg_review_score
FROM silver_orders o JOIN silver_reviews r ON o.order_id = r.order_id
WHERE o.order_status = 'delivered' AND r.review_score IS NOT NULL
GROUP BY 1, 2
"""

ON_TIME_LATE_SCORE_GAP_SQL = """
SELECT round(avg(r.review_score) FILTER (WHERE NOT o.is_late_delivery), 2) AS on_time_avg,
       round(avg(r.review_score) FILTER (WHERE o.is_late_delivery), 2) AS late_avg,
       round(avg(r.review_score) FILTER (WHERE NOT o.is_late_delivery)
             - avg(r.review_score) FILTER (WHERE o.is_late_delivery), 2) AS gap
FROM silver_orders o JOIN silver_reviews r ON o.order_id = r.order_id
WHERE o.order_status = 'delivered' AND r.review_score IS NOT NULL
"""

REVIEW_TERMS_SQL = r"""
WITH m AS (SELECT review_comment_message AS message, is_positive, is_negative FROM silver_reviews WHERE has_comment),
u AS (SELECT count(*) FILTER (WHERE is_negative) / CAST(nullif(count(is_negative), 0) AS DOUBLE) AS share FROM m),
t AS (SELECT unnest(list_distinct(regexp_extract_all(lower(message), '\p{L}[\p{L}\p{M}]*'))) AS term,
             is_positive, is_negative FROM m)
SELECT term, count(*) AS reviews, count(*) FILTER (WHERE is_positive) AS positive_reviews,
       count(*) FILTER (WHERE is_negative) AS negative_reviews,
       count(*) FILTER (WHERE is_negative) / CAST(nullif(count(is_negative), 0) AS DOUBLE)
           / nullif((SELECT share FROM u), 0) AS negative_lift
FROM t GROUP BY 1
"""

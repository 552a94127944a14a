"""Marketing-funnel reports: leads, closed deals, reps, channels and seller sales.

Seller sales are always reduced per seller (a partial aggregate over the
lines) before they meet the deals, so the seller holding a large share of all
lines costs one row per input task, and the deal side of each join is small
and grows only with the number of deals.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mercato.functions.calendar import month_start
from mercato.functions.numbers import avg_decimal, avg_double, pct
from mercato.operators.shares import add_share

# The months both the marketing and the order data cover.
OVERLAP_START = dt.date(2017, 6, 1)
OVERLAP_END = dt.date(2018, 6, 1)


def days_to_close() -> F.Column:
    """Whole days from the lead's first contact to the deal's won date."""
    return F.datediff(F.to_date("won_date"), F.col("first_contact_date")).cast("int")


def seller_line_revenue(items: DataFrame) -> DataFrame:
    """(seller_id, seller_revenue) over all silver lines."""
    return items.groupBy("seller_id").agg(F.sum("item_total").alias("seller_revenue"))


def lead_conversion_summary(spark: SparkSession, leads: DataFrame,
                            deals: DataFrame) -> DataFrame:
    """Total leads, closed deals and the conversion rate."""
    total = leads.agg(F.count(F.lit(1))).scalar()
    closed = deals.agg(F.count(F.lit(1))).scalar()
    return spark.range(1).select(total.alias("total_mqls"), closed.alias("closed_deals"),
                                 pct(closed, total).alias("conversion_rate_pct"))


def deal_seller_link_rate(deals: DataFrame) -> DataFrame:
    """Share of closed deals that carry a seller id at all."""
    agg = deals.agg(F.count(F.lit(1)).alias("total_deals"),
                    F.count_if(F.col("seller_id").isNotNull()).alias("linked"))
    return agg.select("total_deals", "linked",
                      pct(F.col("linked"), F.col("total_deals")).alias("link_pct"))


def deal_revenue_by_link(deals: DataFrame) -> DataFrame:
    """Deals with and without a seller id: count, mean declared revenue, segments."""
    status = F.when(F.col("has_seller_id"), "Linked to E-Commerce").otherwise("Not Linked")
    return (deals.groupBy(status.alias("status")).agg(
        F.count(F.lit(1)).alias("deal_count"),
        avg_decimal("declared_monthly_revenue", 14, 2).alias("avg_declared_revenue"),
        F.count_distinct("business_segment").alias("unique_segments"))
        .orderBy("status"))


def leads_by_origin(leads: DataFrame) -> DataFrame:
    """Leads per origin channel (NULL its own group) with share."""
    counts = leads.groupBy("origin").agg(F.count(F.lit(1)).alias("lead_count"))
    return add_share(counts, "lead_count", "pct_of_total").orderBy(
        F.desc("lead_count"), F.asc_nulls_last("origin"))


def _deals_with_revenue(deals: DataFrame, items: DataFrame) -> DataFrame:
    """Deals with the revenue of their seller's lines (0 when none or no seller)."""
    return (deals.join(seller_line_revenue(items), "seller_id", "left")
            .withColumn("seller_revenue", F.coalesce("seller_revenue", F.lit(0))))


def lead_quality_by_origin(leads: DataFrame, deals: DataFrame, items: DataFrame) -> DataFrame:
    """Per lead origin: leads, conversions, conversion rate and seller revenue per lead."""
    d = _deals_with_revenue(deals, items).select(
        "mql_id", F.lit(1).alias("_deal"), "seller_revenue")
    per_origin = (leads.select("mql_id", "origin").join(d, "mql_id", "left")
                  .groupBy("origin").agg(
                      F.count(F.lit(1)).alias("leads"),
                      F.count("_deal").alias("converted"),
                      F.coalesce(F.sum("seller_revenue"), F.lit(0)).alias("_revenue")))
    return per_origin.select(
        "origin", "leads", "converted",
        pct(F.col("converted"), F.col("leads")).alias("conversion_pct"),
        F.round("_revenue", 2).cast("decimal(16,2)").alias("revenue"),
        F.round(F.col("_revenue") / F.col("leads"), 2).cast("decimal(14,2)")
        .alias("revenue_per_lead")).orderBy(F.desc("leads"), F.asc_nulls_last("origin"))


def _segment() -> F.Column:
    return F.coalesce(F.col("business_segment"), F.lit("Unknown"))


def days_to_close_by_segment(deals: DataFrame, leads: DataFrame) -> DataFrame:
    """Mean, min and max days from first contact to won deal per business segment."""
    joined = deals.join(leads.select("mql_id", "first_contact_date"), "mql_id")
    days = days_to_close()
    return (joined.groupBy(_segment().alias("business_segment")).agg(
        F.count(F.lit(1)).alias("deals"), avg_double(days).alias("avg_days"),
        F.min(days).alias("min_days"), F.max(days).alias("max_days"))
        .orderBy("business_segment"))


def sales_rep_results(deals: DataFrame, leads: DataFrame, items: DataFrame) -> DataFrame:
    """Deals won, seller revenue and mean days to close per SDR and per SR."""
    d = (_deals_with_revenue(deals, items)
         .join(leads.select("mql_id", "first_contact_date"), "mql_id", "left")
         .withColumn("_days", days_to_close()))
    roles = F.explode(F.array(
        F.struct(F.lit("sdr").alias("rep_role"), F.col("sdr_id").alias("rep_id")),
        F.struct(F.lit("sr").alias("rep_role"), F.col("sr_id").alias("rep_id"))))
    per_role = d.select(roles.alias("r"), "seller_revenue", "_days").select(
        "r.rep_role", "r.rep_id", "seller_revenue", "_days").filter(F.col("rep_id").isNotNull())
    return (per_role.groupBy("rep_role", "rep_id").agg(
        F.count(F.lit(1)).alias("deals_won"),
        F.round(F.sum("seller_revenue"), 2).cast("decimal(16,2)").alias("revenue"),
        avg_double("_days").alias("avg_days_to_close"))
        .orderBy("rep_role", "rep_id"))


def declared_vs_actual_revenue(deals: DataFrame, items: DataFrame,
                               orders: DataFrame) -> DataFrame:
    """Correlation of declared monthly revenue and actual monthly sales, per segment.

    Actual monthly sales = the seller's line revenue over the number of distinct
    purchase months in which it sold.  The correlation rests on deals with both
    figures; a seller with several deals counts once in ``sellers``.
    """
    months = (items.select("seller_id", "order_id", "item_total")
              .join(orders.select("order_id", month_start("order_purchase_date").alias("_m")),
                    "order_id", "left"))
    per_seller = months.groupBy("seller_id").agg(
        F.sum("item_total").alias("_revenue"), F.count_distinct("_m").alias("_months"))
    actual = per_seller.select(
        "seller_id", F.when(F.col("_months") > 0, F.col("_revenue").cast("double")
                            / F.col("_months")).alias("actual"))
    pairs = (deals.filter(F.col("seller_id").isNotNull())
             .join(actual, "seller_id")
             .select(_segment().alias("business_segment"),
                     F.col("declared_monthly_revenue").cast("double").alias("declared"),
                     "actual", "seller_id"))
    everything = pairs.withColumn("business_segment", F.lit("ALL"))
    both = pairs.unionByName(everything)

    complete = F.col("declared").isNotNull() & F.col("actual").isNotNull()
    x, y = F.when(complete, F.col("declared")), F.when(complete, F.col("actual"))
    out = both.groupBy("business_segment").agg(
        F.count_distinct("seller_id").alias("sellers"),
        avg_double("declared").alias("avg_declared"),
        avg_double("actual").alias("avg_actual"),
        F.covar_samp(x, y).alias("_cov"),
        (F.stddev_samp(x) * F.stddev_samp(y)).alias("_sd"))
    # Pearson correlation; zero variance on either side leaves it undefined (NULL).
    corr = F.when((F.col("sellers") >= 2) & (F.col("_sd") > 0), F.col("_cov") / F.col("_sd"))
    return out.select("business_segment", "sellers", "avg_declared", "avg_actual",
                      corr.alias("correlation")).orderBy("business_segment")


def landing_page_performance(leads: DataFrame, deals: DataFrame) -> DataFrame:
    """Per landing page: leads, closed deals and close rate; every page listed."""
    d = deals.select("mql_id", F.lit(1).alias("_deal"))
    per_page = (leads.select("mql_id", "landing_page_id").join(d, "mql_id", "left")
                .groupBy("landing_page_id").agg(F.count(F.lit(1)).alias("leads"),
                                                F.count("_deal").alias("deals")))
    return per_page.select("landing_page_id", "leads", "deals",
                           pct(F.col("deals"), F.col("leads")).alias("close_rate_pct")) \
        .orderBy(F.desc("deals"), F.desc("leads"), F.asc_nulls_last("landing_page_id"))


def channel_seller_revenue(leads: DataFrame, deals: DataFrame, items: DataFrame) -> DataFrame:
    """Seller revenue per acquisition channel of the signed sellers.

    Lines are reduced to (seller, order, revenue) first; the channel of each
    seller comes from its deals (small), so the distinct counts run over a
    pre-reduced input.
    """
    seller_orders = items.groupBy("seller_id", "order_id").agg(
        F.sum("item_total").alias("_revenue"))
    channels = (deals.filter(F.col("seller_id").isNotNull()).select("mql_id", "seller_id")
                .join(leads.select("mql_id", "origin"), "mql_id", "left")
                .select("seller_id", "origin").distinct())
    joined = channels.join(seller_orders, "seller_id")
    return (joined.groupBy("origin").agg(
        F.count_distinct("seller_id").alias("sellers"),
        F.count_distinct("order_id").alias("orders"),
        F.round(F.sum("_revenue"), 2).cast("decimal(16,2)").alias("revenue"))
        .orderBy(F.desc("revenue"), F.asc_nulls_last("origin")))


def contact_to_first_sale(leads: DataFrame, deals: DataFrame, items: DataFrame,
                          orders: DataFrame) -> DataFrame:
    """Days from each converted lead's first contact to its seller's first sale."""
    first_sale = (items.select("seller_id", "order_id")
                  .join(orders.select("order_id", "order_purchase_date"), "order_id")
                  .groupBy("seller_id").agg(F.min("order_purchase_date").alias("first_sale_date")))
    joined = (leads.select("mql_id", "first_contact_date")
              .join(deals.filter(F.col("seller_id").isNotNull()).select("mql_id", "seller_id"),
                    "mql_id")
              .join(first_sale, "seller_id"))
    return joined.select(
        "mql_id", "seller_id", "first_sale_date",
        F.datediff("first_sale_date", "first_contact_date").cast("int")
        .alias("days_to_first_sale")).orderBy("mql_id")


def review_score_by_segment(deals: DataFrame, items: DataFrame,
                            reviews: DataFrame) -> DataFrame:
    """Mean valid review score of orders sold by signed sellers, per business segment.

    Each (line, review) pair counts once per segment, however many deals its seller has
    there; lines are counted per order first, so a seller's many lines become one row per order.
    """
    seller_segments = (deals.filter(F.col("seller_id").isNotNull())
                       .select("seller_id", _segment().alias("business_segment")).distinct())
    lines_per_order = items.groupBy("seller_id", "order_id").agg(
        F.count(F.lit(1)).alias("_lines"))
    valid = reviews.filter(F.col("review_score").isNotNull()).select("order_id", "review_score")
    joined = (seller_segments.join(lines_per_order, "seller_id")
              .join(valid, "order_id"))
    per_segment = joined.groupBy("business_segment").agg(
        F.sum("_lines").cast("bigint").alias("reviews"),
        F.sum(F.col("review_score") * F.col("_lines")).alias("_score_sum"))
    return per_segment.select(
        "business_segment", "reviews",
        F.round(F.col("_score_sum").cast("double") / F.col("reviews"), 2).alias("avg_score")) \
        .orderBy("business_segment")


def overlap_period_activity(spark: SparkSession, leads: DataFrame, deals: DataFrame,
                            orders: DataFrame) -> DataFrame:
    """Monthly leads, deals and orders over June 2017 .. June 2018, zero-filled."""
    months = spark.range(1).select(F.explode(F.sequence(
        F.lit(OVERLAP_START), F.lit(OVERLAP_END), F.expr("interval 1 month"))).alias("month"))

    def per_month(df: DataFrame, date_col: str, name: str) -> DataFrame:
        return (df.select(month_start(date_col).alias("month"))
                .filter(F.col("month").between(F.lit(OVERLAP_START), F.lit(OVERLAP_END)))
                .groupBy("month").agg(F.count(F.lit(1)).alias(name)))

    out = (months.join(per_month(leads, "first_contact_date", "leads"), "month", "left")
           .join(per_month(deals, "won_date", "deals"), "month", "left")
           .join(per_month(orders, "order_purchase_date", "orders"), "month", "left"))
    return out.select("month", *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c)
                                 for c in ("leads", "deals", "orders")]).orderBy("month")


# ---------------------------------------------------------------- reference SQL (DuckDB)

LEAD_CONVERSION_SUMMARY_SQL = """
SELECT (SELECT count(*) FROM silver_leads) AS total_mqls,
       (SELECT count(*) FROM silver_closed_deals) AS closed_deals,
       CASE WHEN (SELECT count(*) FROM silver_leads) > 0
            THEN round(100.0 * (SELECT count(*) FROM silver_closed_deals)
                       / (SELECT count(*) FROM silver_leads), 2) END AS conversion_rate_pct
"""

DEAL_SELLER_LINK_RATE_SQL = """
SELECT count(*) AS total_deals, count(seller_id) AS linked,
       round(100.0 * count(seller_id) / count(*), 2) AS link_pct
FROM silver_closed_deals
"""

DEAL_REVENUE_BY_LINK_SQL = """
SELECT CASE WHEN has_seller_id THEN 'Linked to E-Commerce' ELSE 'Not Linked' END AS status,
       count(*) AS deal_count,
       CAST(round(avg(declared_monthly_revenue), 2) AS DECIMAL(14,2)) AS avg_declared_revenue,
       count(DISTINCT business_segment) AS unique_segments
FROM silver_closed_deals GROUP BY 1
"""

LEADS_BY_ORIGIN_SQL = """
SELECT origin, count(*) AS lead_count,
       round(100.0 * count(*) / sum(count(*)) OVER (), 2) AS pct_of_total
FROM silver_leads GROUP BY 1
"""

DAYS_TO_CLOSE_BY_SEGMENT_SQL = """
SELECT coalesce(d.business_segment, 'Unknown') AS business_segment, count(*) AS deals,
       round(avg(CAST(d.won_date AS DATE) - l.first_contact_date), 2) AS avg_days,
       CAST(min(CAST(d.won_date AS DATE) - l.first_contact_date) AS INTEGER) AS min_days,
       CAST(max(CAST(d.won_date AS DATE) - l.first_contact_date) AS INTEGER) AS max_days
FROM silver_closed_deals d JOIN silver_leads l ON d.mql_id = l.mql_id
GROUP BY 1
"""

LANDING_PAGE_PERFORMANCE_SQL = """
SELECT l.landing_page_id, count(*) AS leads, count(d.mql_id) AS deals,
       round(100.0 * count(d.mql_id) / count(*), 2) AS close_rate_pct
FROM silver_leads l LEFT JOIN silver_closed_deals d ON l.mql_id = d.mql_id
GROUP BY 1
"""

LEAD_QUALITY_BY_ORIGIN_SQL = """
WITH s AS (SELECT seller_id, sum(item_total) AS revenue FROM silver_order_items GROUP BY 1),
d AS (SELECT d.mql_id, coalesce(s.revenue, 0) AS revenue
      FROM silver_closed_deals d LEFT JOIN s ON d.seller_id = s.seller_id)
SELECT l.origin, count(*) AS leads, count(d.mql_id) AS converted,
       round(100.0 * count(d.mql_id) / count(*), 2) AS conversion_pct,
       CAST(round(coalesce(sum(d.revenue), 0), 2) AS DECIMAL(16,2)) AS revenue,
       CAST(round(coalesce(sum(d.revenue), 0) / count(*), 2) AS DECIMAL(14,2)) AS revenue_per_lead
FROM silver_leads l LEFT JOIN d ON l.mql_id = d.mql_id
GROUP BY 1
"""

CONTACT_TO_FIRST_SALE_SQL = """
WITH f AS (SELECT i.seller_id, min(o.order_purchase_date) AS first_sale_date
           FROM silver_order_items i JOIN silver_orders o ON i.order_id = o.order_id
           GROUP BY 1)
SELECT l.mql_id, d.seller_id, f.first_sale_date,
       CAST(f.first_sale_date - l.first_contact_date AS INTEGER) AS days_to_first_sale
FROM silver_leads l JOIN silver_closed_deals d ON l.mql_id = d.mql_id
JOIN f ON d.seller_id = f.seller_id
"""

SALES_REP_RESULTS_SQL = """
WITH s AS (SELECT seller_id, sum(item_total) AS revenue FROM silver_order_items GROUP BY 1),
d AS (SELECT d.sdr_id, d.sr_id, coalesce(s.revenue, 0) AS revenue,
             CAST(d.won_date AS DATE) - l.first_contact_date AS days
      FROM silver_closed_deals d LEFT JOIN s ON d.seller_id = s.seller_id
      LEFT JOIN silver_leads l ON d.mql_id = l.mql_id),
r AS (SELECT 'sdr' AS rep_role, sdr_id AS rep_id, revenue, days FROM d WHERE sdr_id IS NOT NULL
      UNION ALL
      SELECT 'sr', sr_id, revenue, days FROM d WHERE sr_id IS NOT NULL)
SELECT rep_role, rep_id, count(*) AS deals_won,
       CAST(round(sum(revenue), 2) AS DECIMAL(16,2)) AS revenue,
       round(avg(days), 2) AS avg_days_to_close
FROM r GROUP BY 1, 2
"""

CHANNEL_SELLER_REVENUE_SQL = """
WITH c AS (SELECT DISTINCT d.seller_id, l.origin
           FROM silver_closed_deals d LEFT JOIN silver_leads l ON d.mql_id = l.mql_id
           WHERE d.seller_id IS NOT NULL)
SELECT c.origin, count(DISTINCT i.seller_id) AS sellers, count(DISTINCT i.order_id) AS orders,
       CAST(round(sum(i.item_total), 2) AS DECIMAL(16,2)) AS revenue
FROM c JOIN silver_order_items i ON c.seller_id = i.seller_id
GROUP BY 1
"""

REVIEW_SCORE_BY_SEGMENT_SQL = """
SELECT business_segment, count(*) AS reviews, round(avg(review_score), 2) AS avg_score
FROM (SELECT DISTINCT coalesce(d.business_segment, 'Unknown') AS business_segment, r.review_id,
             i.order_id, i.order_item_id, r.review_score
      FROM silver_closed_deals d JOIN silver_order_items i ON d.seller_id = i.seller_id
      JOIN silver_reviews r ON r.order_id = i.order_id
      WHERE r.review_score IS NOT NULL) pairs
GROUP BY 1
"""

OVERLAP_PERIOD_ACTIVITY_SQL = """
WITH m AS (SELECT CAST(unnest(generate_series(DATE '2017-06-01', DATE '2018-06-01',
                                               INTERVAL 1 MONTH)) AS DATE) AS month),
l AS (SELECT CAST(date_trunc('month', first_contact_date) AS DATE) AS month, count(*) AS n
      FROM silver_leads GROUP BY 1),
d AS (SELECT CAST(date_trunc('month', won_date) AS DATE) AS month, count(*) AS n
      FROM silver_closed_deals GROUP BY 1),
o AS (SELECT CAST(date_trunc('month', order_purchase_date) AS DATE) AS month, count(*) AS n
      FROM silver_orders GROUP BY 1)
SELECT m.month, coalesce(l.n, 0) AS leads, coalesce(d.n, 0) AS deals, coalesce(o.n, 0) AS orders
FROM m LEFT JOIN l ON m.month = l.month LEFT JOIN d ON m.month = d.month
LEFT JOIN o ON m.month = o.month
"""

DECLARED_VS_ACTUAL_REVENUE_SQL = """
WITH a AS (SELECT i.seller_id,
                  CASE WHEN count(DISTINCT date_trunc('month', o.order_purchase_date)) > 0
                       THEN CAST(sum(i.item_total) AS DOUBLE)
                            / count(DISTINCT date_trunc('month', o.order_purchase_date)) END
                      AS actual
           FROM silver_order_items i LEFT JOIN silver_orders o ON i.order_id = o.order_id
           GROUP BY 1),
p AS (SELECT coalesce(d.business_segment, 'Unknown') AS business_segment,
             CAST(d.declared_monthly_revenue AS DOUBLE) AS declared, a.actual, a.seller_id
      FROM silver_closed_deals d JOIN a ON d.seller_id = a.seller_id),
b AS (SELECT * FROM p UNION ALL SELECT 'ALL', declared, actual, seller_id FROM p)
SELECT business_segment, count(DISTINCT seller_id) AS sellers,
       round(avg(declared), 2) AS avg_declared, round(avg(actual), 2) AS avg_actual,
       CASE WHEN count(DISTINCT seller_id) >= 2
             AND stddev_samp(declared) FILTER (WHERE actual IS NOT NULL) > 0
             AND stddev_samp(actual) FILTER (WHERE declared IS NOT NULL) > 0
            THEN corr(declared, actual) END AS correlation
FROM b GROUP BY 1
"""

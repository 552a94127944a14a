"""Seller reports: top sellers, revenue concentration, seller states.

Revenue per seller is a partial aggregate of the lines, so a seller holding a
large share of all lines is reduced inside each input task before the shuffle.
Rank-based cuts never rank every seller in one task: the revenue of the k-th
seller comes from a bounded top-k, and "rank <= k" is "revenue >= that value".
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mercato.functions.numbers import avg_decimal, pct
from mercato.operators.runs import merged_runs, totals_before
from mercato.operators.shares import add_share, top_n
from mercato.session import checkpoint_root

# Upper rank of each revenue tier and its label.
TIERS = [(10, "1. Top 10"), (100, "2. Top 11-100"), (500, "3. Top 101-500")]
REST_TIER = "4. Rest"


def seller_revenue(items: DataFrame) -> DataFrame:
    """(seller_id, revenue) with revenue = summed item_total of the seller's lines."""
    return items.groupBy("seller_id").agg(F.sum("item_total").alias("revenue"))


def top_sellers_by_revenue(items: DataFrame) -> DataFrame:
    """The ten sellers with the most line revenue, with orders and mean item price."""
    per_seller = items.groupBy("seller_id").agg(
        F.count_distinct("order_id").alias("orders"),
        F.sum("item_total").alias("_revenue"),
        avg_decimal("price", 14, 2).alias("avg_item_price"))
    top = top_n(per_seller, 10, [F.desc("_revenue"), F.asc("seller_id")])
    return top.select("seller_id", "orders",
                      F.round("_revenue", 2).cast("decimal(16,2)").alias("total_revenue"),
                      "avg_item_price")


def seller_revenue_tiers(items: DataFrame) -> DataFrame:
    """Sellers and revenue per rank tier (rank = 1 + sellers with strictly more revenue)."""
    revenue = seller_revenue(items)
    deepest = TIERS[-1][0]
    top_values = revenue.select("revenue").orderBy(F.desc("revenue")).limit(deepest)
    ranked = top_values.select(F.sort_array(F.collect_list("revenue"), asc=False).alias("v"))

    def threshold(k: int) -> F.Column:
        # Revenue of the k-th best seller; with fewer sellers every seller qualifies.
        return ranked.select(F.try_element_at("v", F.lit(k))).scalar()

    tier = None
    for k, label in TIERS:
        cond = threshold(k).isNull() | (F.col("revenue") >= threshold(k))
        tier = F.when(cond, label) if tier is None else tier.when(cond, label)
    tier = tier.otherwise(REST_TIER)
    total = revenue.agg(F.sum("revenue")).scalar()
    per_tier = revenue.groupBy(tier.alias("seller_tier")).agg(
        F.count(F.lit(1)).alias("seller_count"), F.sum("revenue").alias("_revenue"))
    return per_tier.select(
        "seller_tier", "seller_count",
        F.round("_revenue", 2).cast("decimal(16,2)").alias("tier_revenue"),
        pct(F.col("_revenue"), total).alias("pct_of_total")).orderBy("seller_tier")


def top100_seller_share(items: DataFrame) -> DataFrame:
    """Cumulative revenue share of the 100 best sellers, in rank order."""
    revenue = seller_revenue(items)
    total = revenue.agg(F.sum("revenue")).scalar()
    top = top_n(revenue, 100, [F.desc("revenue"), F.asc("seller_id")])
    w = Window.orderBy(F.desc("revenue"), F.asc("seller_id"))
    running = F.sum("revenue").over(w.rowsBetween(Window.unboundedPreceding, 0))
    return top.select(
        F.row_number().over(w).cast("int").alias("position"), "seller_id",
        F.round("revenue", 2).cast("decimal(16,2)").alias("revenue"),
        pct(running, total).alias("cumulative_pct"))


def sellers_by_state(sellers: DataFrame) -> DataFrame:
    """Top ten seller states by sellers, with share of all sellers."""
    counts = sellers.groupBy("seller_state").agg(F.count(F.lit(1)).alias("seller_count"))
    return top_n(add_share(counts, "seller_count", "pct"), 10,
                 [F.desc("seller_count"), F.asc("seller_state")])


def _percent(part: Column, known: Column) -> Column:
    """Share of ``known`` rows that are ``part``, unrounded; NULL without any."""
    return 100.0 * F.sum(part) / F.nullif(F.sum(known), F.lit(0))


def seller_scorecard(sellers: DataFrame, items: DataFrame, orders: DataFrame, reviews: DataFrame) -> DataFrame:
    """Sales, late dispatches and deliveries, cancellations and reviews of every seller.

    Lines are first summed per seller and order, reviews per order, so a
    review counts once for each seller of its order.
    """
    count = lambda condition: F.count_if(condition).alias
    late = F.col("order_delivered_carrier_date") > F.col("shipping_limit_date")
    per_order = (items.select("seller_id", "order_id", "item_total", "shipping_limit_date")
                 .join(orders.select("order_id", "order_status", "order_delivered_carrier_date", "is_late_delivery"), "order_id")
                 .groupBy("seller_id", "order_id").agg(
                     F.sum("item_total").alias("revenue"), count(late)("late_lines"), count(late.isNotNull())("dispatched"),
                     F.max((F.col("order_status") == "canceled").cast("int")).alias("canceled"),
                     F.max(F.col("is_late_delivery").cast("int")).alias("late")))
    scores = (reviews.filter(F.col("review_score").isNotNull()).groupBy("order_id")
              .agg(F.count(F.lit(1)).alias("reviews"), F.sum("review_score").alias("stars")))
    found = per_order.join(scores, "order_id", "left").groupBy("seller_id").agg(
        F.count(F.lit(1)).alias("orders"), F.sum("revenue").alias("revenue"),
        _percent(F.col("late_lines"), F.col("dispatched")).alias("late_dispatch_pct"),
        _percent(F.col("late"), F.col("late").isNotNull().cast("int")).alias("late_delivery_pct"),
        _percent(F.coalesce("canceled", F.lit(0)), F.lit(1)).alias("canceled_pct"),
        F.sum("reviews").alias("reviews"), (F.sum("stars") / F.sum("reviews")).alias("avg_review_score"))
    zero = lambda name: F.coalesce(name, F.lit(0))
    return sellers.select("seller_id").join(found, "seller_id", "left").select(
        "seller_id", zero("orders").alias("orders"), zero("revenue").cast("decimal(16,2)").alias("revenue"),
        "late_dispatch_pct", "late_delivery_pct", "canceled_pct", zero("reviews").alias("reviews"), "avg_review_score")


def seller_rolling_revenue(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Each seller's revenue of the last 28 days and of the 28 before, for every day since the first sale.

    Lines are summed per seller and day first and stored, so a seller with very many lines
    has one row for each day of the calendar at most.
    """
    bought = orders.select("order_id", F.col("order_purchase_date").alias("day")).filter("day is not null")
    daily = (items.filter(F.col("seller_id") != "").select("order_id", "seller_id", "item_total").join(bought, "order_id")
             .groupBy("seller_id", "day").agg(F.coalesce(F.sum("item_total"), F.lit(0)).alias("revenue")))
    checkpoint_root(items.sparkSession)
    daily = daily.checkpoint()
    by_day = Window.partitionBy("seller_id").orderBy("day")
    # Each day of sales also stands for the days without sales that follow it.
    until = F.coalesce(F.date_sub(F.lead("day").over(by_day), 1), daily.agg(F.max("day")).scalar())
    days = (daily.withColumn("_until", until)
            .select("seller_id", F.col("day").alias("_sold"), "revenue", F.explode(F.expr("sequence(day, _until, interval 1 day)")).alias("day"))
            .withColumn("revenue", F.when(F.col("day") == F.col("_sold"), F.col("revenue")).otherwise(F.lit(0))))
    total = lambda first, last: F.coalesce(F.sum("revenue").over(by_day.rowsBetween(first, last)), F.lit(0)).cast("decimal(16,2)")
    now, before = F.col("revenue_28d").cast("double"), F.col("previous_28d").cast("double")
    return (days.select("seller_id", "day", total(-27, 0).alias("revenue_28d"), total(-55, -28).alias("previous_28d"))
            .withColumn("change_pct", 100 * (now - before) / F.nullif(before, F.lit(0.0))))


BURST_GAP = "6 hours"


def sales_bursts(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Runs of at least two orders of a seller, each less than ``BURST_GAP`` after the one before."""
    bought = orders.select("order_id", F.col("order_purchase_timestamp").alias("burst_start")).filter("burst_start is not null")
    sales = (items.filter(F.col("seller_id") != "").groupBy("seller_id", "order_id").agg(F.sum("item_total").alias("revenue"))
             .join(bought, "order_id").groupBy("seller_id", "burst_start")
             .agg(F.count(F.lit(1)).alias("orders"), F.coalesce(F.sum("revenue"), F.lit(0)).alias("revenue"))
             .withColumn("burst_end", F.col("burst_start")))
    bursts = merged_runs(
        sales, ["seller_id"], "burst_start",
        lambda previous: F.col("burst_start") >= previous("burst_end") + F.expr(f"interval {BURST_GAP}"),
        [F.min("burst_start").alias("burst_start"), F.max("burst_end").alias("burst_end"),
         F.sum("orders").alias("orders"), F.sum("revenue").alias("revenue")])
    return bursts.filter("orders > 1").select("seller_id", "burst_start", "burst_end", "orders",
                                              F.col("revenue").cast("decimal(16,2)").alias("revenue"))


def seller_record_at_purchase(orders: DataFrame, items: DataFrame, reviews: DataFrame) -> DataFrame:
    """For each order line, what was known about its seller just before the purchase.

    An earlier order counts from its purchase, its lateness from its delivery and a review from its
    answer, so nothing that became known later enters.  A line sees the totals of all earlier moments.
    """
    bought = orders.filter(F.col("order_purchase_timestamp").isNotNull())
    lines = (items.select("order_id", "order_item_id", "seller_id")
             .join(bought.select("order_id", F.col("order_purchase_timestamp").alias("at")), "order_id"))
    answers = (reviews.filter(F.col("review_score").isNotNull() & F.col("review_answer_timestamp").isNotNull())
               .select("order_id", F.col("review_answer_timestamp").alias("answered"), F.col("review_score").alias("score")))
    ordered, delivered = F.col("order_purchase_timestamp"), F.col("order_delivered_customer_date")
    names = ["orders", "delivered", "late", "reviews", "score"]
    event = lambda at, *values: F.struct(at.alias("at"), *[F.lit(v).cast("long").alias(n) for n, v in zip(names, values)])
    late = F.col("is_late_delivery")
    # Known about an order itself: that it was placed, and how it was delivered.
    own = bought.select("order_id", F.explode(F.array(
        event(ordered, 1, 0, 0, 0, 0),
        event(F.when(late.isNotNull() & delivered.isNotNull(), F.greatest(ordered, delivered)), 0, 1, late.cast("int"), 0, 0))).alias("e"))
    rated = answers.join(bought.select("order_id", "order_purchase_timestamp"), "order_id").select(
        "order_id", event(F.greatest(ordered, F.col("answered")), 0, 0, 0, 1, F.col("score")).alias("e"))
    sold = lines.select("order_id", "seller_id").distinct()
    events = own.unionByName(rated).select("order_id", "e.*").filter("at is not null").join(sold, "order_id")
    known = totals_before(events, ["seller_id"], "at", names)
    ratio = lambda part, whole: F.col(part) / F.nullif(F.col(whole), F.lit(0))
    return lines.join(known, ["seller_id", "at"]).select(
        "order_id", "order_item_id", "seller_id", F.col("orders").alias("prior_orders"),
        (100.0 * ratio("late", "delivered")).alias("prior_late_pct"), F.col("reviews").alias("prior_reviews"),
        ratio("score", "reviews").alias("prior_avg_score"))


# ---------------------------------------------------------------- reference SQL (DuckDB)

TOP_SELLERS_BY_REVENUE_SQL = """
SELECT seller_id, count(DISTINCT order_id) AS orders,
       CAST(round(sum(item_total), 2) AS DECIMAL(16,2)) AS total_revenue,
       CAST(round(avg(price), 2) AS DECIMAL(14,2)) AS avg_item_price
FROM silver_order_items GROUP BY 1 ORDER BY sum(item_total) DESC, seller_id LIMIT 10
"""

SELLER_REVENUE_TIERS_SQL = """
WITH s AS (SELECT seller_id, sum(item_total) AS revenue FROM silver_order_items GROUP BY 1),
r AS (SELECT revenue, rank() OVER (ORDER BY revenue DESC) AS rnk FROM s)
SELECT CASE WHEN rnk <= 10 THEN '1. Top 10' WHEN rnk <= 100 THEN '2. Top 11-100'
            WHEN rnk <= 500 THEN '3. Top 101-500' ELSE '4. Rest' END AS seller_tier,
       count(*) AS seller_count, CAST(round(sum(revenue), 2) AS DECIMAL(16,2)) AS tier_revenue,
       round(100.0 * CAST(sum(revenue) AS DOUBLE) / (SELECT CAST(sum(revenue) AS DOUBLE) FROM s), 2)
           AS pct_of_total
FROM r GROUP BY 1
"""

TOP100_SELLER_SHARE_SQL = """
WITH s AS (SELECT seller_id, sum(item_total) AS revenue FROM silver_order_items GROUP BY 1),
r AS (SELECT seller_id, revenue,
             CAST(row_number() OVER (ORDER BY revenue DESC, seller_id) AS INTEGER) AS position,
             sum(revenue) OVER (ORDER BY revenue DESC, seller_id ROWS UNBOUNDED PRECEDING) AS running
      FROM s)
SELECT position, seller_id, CAST(round(revenue, 2) AS DECIMAL(16,2)) AS revenue,
       round(100.0 * CAST(running AS DOUBLE) / (SELECT CAST(sum(revenue) AS DOUBLE) FROM s), 2)
           AS cumulative_pct
FROM r WHERE position <= 100
"""

SELLERS_BY_STATE_SQL = """
SELECT seller_state, count(*) AS seller_count,
       round(100.0 * count(*) / sum(count(*)) OVER (), 2) AS pct
FROM silver_sellers GROUP BY 1 ORDER BY seller_count DESC, seller_state LIMIT 10
"""

SELLER_SCORECARD_SQL = """
WITH l AS (SELECT i.seller_id, i.item_total, o.order_delivered_carrier_date > i.shipping_limit_date AS late,
                  o.order_id, o.is_late_delivery, o.order_status
           FROM silver_order_items i JOIN silver_orders o ON i.order_id = o.order_id),
d AS (SELECT DISTINCT seller_id, order_id, is_late_delivery, order_status FROM l),
lines AS (SELECT seller_id, sum(item_total) AS revenue, 100.0 * count(*) FILTER (WHERE late) / nullif(count(late), 0) AS pct
          FROM l GROUP BY 1),
done AS (SELECT seller_id, count(*) AS orders,
                100.0 * count(*) FILTER (WHERE is_late_delivery) / nullif(count(is_late_delivery), 0) AS late,
                100.0 * count(*) FILTER (WHERE order_status = 'canceled') / count(*) AS canceled FROM d GROUP BY 1),
r AS (SELECT d.seller_id, count(*) AS reviews, avg(v.review_score) AS score
      FROM d JOIN silver_reviews v ON d.order_id = v.order_id WHERE v.review_score IS NOT NULL GROUP BY 1)
SELECT s.seller_id, coalesce(done.orders, 0) AS orders, coalesce(lines.revenue, 0) AS revenue,
       lines.pct AS late_dispatch_pct, done.late AS late_delivery_pct, done.canceled AS canceled_pct,
       coalesce(r.reviews, 0) AS reviews, r.score AS avg_review_score
FROM silver_sellers s LEFT JOIN lines ON s.seller_id = lines.seller_id
LEFT JOIN done ON s.seller_id = done.seller_id LEFT JOIN r ON s.seller_id = r.seller_id
"""

SELLER_ROLLING_REVENUE_SQL = """
WITH s AS (SELECT seller_id, CAST(order_purchase_timestamp AS DATE) AS day, coalesce(sum(item_total), 0) AS revenue
           FROM silver_order_items JOIN silver_orders USING (order_id)
           WHERE seller_id <> '' AND order_purchase_timestamp IS NOT NULL GROUP BY 1, 2),
d AS (SELECT seller_id, CAST(unnest(generate_series(min(day), (SELECT max(day) FROM s), INTERVAL 1 DAY)) AS DATE) AS day
      FROM s GROUP BY seller_id),
r AS (SELECT d.seller_id, d.day, coalesce(sum(revenue) FILTER (s.day > d.day - 28), 0) AS now,
             coalesce(sum(revenue) FILTER (s.day <= d.day - 28), 0) AS before
      FROM d LEFT JOIN s ON s.seller_id = d.seller_id AND s.day BETWEEN d.day - 55 AND d.day GROUP BY 1, 2)
SELECT seller_id, day, CAST(now AS DECIMAL(16,2)) AS revenue_28d, CAST(before AS DECIMAL(16,2)) AS previous_28d,
       100 * (CAST(now AS DOUBLE) - CAST(before AS DOUBLE)) / nullif(CAST(before AS DOUBLE), 0) AS change_pct
FROM r
"""

SELLER_RECORD_AT_PURCHASE_SQL = """
WITH o AS (SELECT * FROM silver_orders WHERE order_purchase_timestamp IS NOT NULL),
s AS (SELECT DISTINCT seller_id, o.* FROM silver_order_items JOIN o USING (order_id)),
p AS (SELECT a.seller_id, a.order_id, count(b.order_id) AS prior_orders,
             100.0 * count(*) FILTER (b.is_late_delivery AND b.order_delivered_customer_date < a.order_purchase_timestamp)
             / nullif(count(b.is_late_delivery) FILTER (b.order_delivered_customer_date < a.order_purchase_timestamp), 0) AS prior_late_pct
      FROM s a LEFT JOIN s b ON a.seller_id = b.seller_id AND b.order_purchase_timestamp < a.order_purchase_timestamp GROUP BY 1, 2),
r AS (SELECT a.seller_id, a.order_id, count(*) AS prior_reviews, avg(v.review_score) AS prior_avg_score
      FROM s a JOIN s b ON a.seller_id = b.seller_id AND b.order_purchase_timestamp < a.order_purchase_timestamp
      JOIN silver_reviews v ON v.order_id = b.order_id AND v.review_answer_timestamp < a.order_purchase_timestamp
      WHERE v.review_score IS NOT NULL GROUP BY 1, 2)
SELECT i.order_id, i.order_item_id, i.seller_id, prior_orders, prior_late_pct, coalesce(prior_reviews, 0) AS prior_reviews, prior_avg_score
FROM silver_order_items i JOIN p ON i.order_id = p.order_id AND i.seller_id = p.seller_id
LEFT JOIN r ON i.order_id = r.order_id AND i.seller_id = r.seller_id
"""

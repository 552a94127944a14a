"""Payment reports: types, installments, card versus boleto."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mercato.functions.numbers import avg_decimal, sum_decimal
from mercato.operators.shares import add_share


def payment_type_summary(payments: DataFrame) -> DataFrame:
    """Payment rows per type with share of all rows and mean value."""
    per_type = payments.groupBy("payment_type").agg(
        F.count(F.lit(1)).alias("transaction_count"),
        avg_decimal("payment_value", 14, 2).alias("avg_value"))
    return (add_share(per_type, "transaction_count", "pct")
            .select("payment_type", "transaction_count", "pct", "avg_value")
            .orderBy(F.desc("transaction_count"), "payment_type"))


def _card(payments: DataFrame) -> DataFrame:
    return payments.filter(F.col("payment_type") == "credit_card")


def credit_installment_summary(payments: DataFrame) -> DataFrame:
    """Credit-card payments per installment count with mean value."""
    return (_card(payments).groupBy("payment_installments").agg(
        F.count(F.lit(1)).alias("payment_count"),
        avg_decimal("payment_value", 14, 2).alias("avg_payment_value"))
        .orderBy("payment_installments"))


def card_vs_boleto(payments: DataFrame) -> DataFrame:
    """Credit card and boleto side by side: distinct orders, mean and total paid."""
    two = payments.filter(F.col("payment_type").isin("credit_card", "boleto"))
    return (two.groupBy("payment_type").agg(
        F.count_distinct("order_id").alias("orders"),
        avg_decimal("payment_value", 14, 2).alias("avg_order_value"),
        sum_decimal("payment_value", 16, 2).alias("total_revenue"))
        .orderBy("payment_type"))


def installment_bands(payments: DataFrame) -> DataFrame:
    """Credit-card payments per installment band with share and mean value."""
    n = F.col("payment_installments")
    band = (F.when(n <= 1, "1").when(n <= 3, "2-3").when(n <= 6, "4-6")
            .when(n <= 10, "7-10").when(n > 10, ">10"))
    per_band = _card(payments).groupBy(band.alias("installment_band")).agg(
        F.count(F.lit(1)).alias("payments"),
        avg_decimal("payment_value", 14, 2).alias("avg_value"),
        F.min("payment_installments").alias("_order"))
    return (add_share(per_band, "payments", "pct")
            .orderBy(F.asc_nulls_last("_order"))
            .select("installment_band", "payments", "pct", "avg_value"))


def mean_installments(payments: DataFrame) -> DataFrame:
    """Mean installments over all payments and over credit-card payments."""
    card = F.when(F.col("payment_type") == "credit_card", F.col("payment_installments"))
    return payments.agg(
        F.round(F.avg("payment_installments").cast("double"), 2).alias("avg_installments_all"),
        F.round(F.avg(card).cast("double"), 2).alias("avg_installments_card"))


def order_payment_reconciliation(items: DataFrame, payments: DataFrame, orders: DataFrame) -> DataFrame:
    """Orders whose payments do not add up to the value of their lines, and what is wrong with them."""
    lines = items.groupBy("order_id").agg(F.sum("item_total").alias("_items"))
    paid = payments.groupBy("order_id").agg(F.sum("payment_value").alias("_paid"))
    money = lambda c: F.coalesce(c, F.lit(0)).cast("decimal(16,2)")
    both = lines.join(paid, "order_id", "full").withColumns({"items_value": money("_items"), "paid_value": money("_paid")})
    issue = (F.when(F.col("_items").isNull(), "no_items").when(F.col("_paid").isNull(), "no_payment")
             .when(F.col("difference") < 0, "underpaid").otherwise("overpaid"))
    return (both.withColumn("difference", (F.col("paid_value") - F.col("items_value")).cast("decimal(16,2)"))
            .filter("difference <> 0").join(orders.select("order_id", "order_status"), "order_id", "left")
            .select("order_id", "order_status", "items_value", "paid_value", "difference", issue.alias("issue")))


# ---------------------------------------------------------------- reference SQL (DuckDB)

PAYMENT_TYPE_SUMMARY_SQL = """
SELECT payment_type, count(*) AS transaction_count,
       round(100.0 * count(*) / sum(count(*)) OVER (), 2) AS pct,
       CAST(round(avg(payment_value), 2) AS DECIMAL(14,2)) AS avg_value
FROM silver_payments GROUP BY 1
"""

CREDIT_INSTALLMENT_SUMMARY_SQL = """
SELECT payment_installments, count(*) AS payment_count,
       CAST(round(avg(payment_value), 2) AS DECIMAL(14,2)) AS avg_payment_value
FROM silver_payments WHERE payment_type = 'credit_card' GROUP BY 1
"""

CARD_VS_BOLETO_SQL = """
SELECT payment_type, count(DISTINCT order_id) AS orders,
       CAST(round(avg(payment_value), 2) AS DECIMAL(14,2)) AS avg_order_value,
       CAST(round(sum(payment_value), 2) AS DECIMAL(16,2)) AS total_revenue
FROM silver_payments WHERE payment_type IN ('credit_card', 'boleto') GROUP BY 1
"""

INSTALLMENT_BANDS_SQL = """
SELECT CASE WHEN payment_installments <= 1 THEN '1' WHEN payment_installments <= 3 THEN '2-3'
            WHEN payment_installments <= 6 THEN '4-6' WHEN payment_installments <= 10 THEN '7-10'
            WHEN payment_installments > 10 THEN '>10' END AS installment_band,
       count(*) AS payments, round(100.0 * count(*) / sum(count(*)) OVER (), 2) AS pct,
       CAST(round(avg(payment_value), 2) AS DECIMAL(14,2)) AS avg_value
FROM silver_payments WHERE payment_type = 'credit_card' GROUP BY 1
"""

MEAN_INSTALLMENTS_SQL = """
SELECT round(avg(payment_installments), 2) AS avg_installments_all,
       round(avg(payment_installments) FILTER (WHERE payment_type = 'credit_card'), 2)
           AS avg_installments_card
FROM silver_payments
"""

ORDER_PAYMENT_RECONCILIATION_SQL = """
WITH sums AS (
  SELECT order_id, sum(item_total) FILTER (WHERE side = 'i') AS i, sum(item_total) FILTER (WHERE side = 'p') AS p
  FROM (SELECT order_id, item_total, 'i' AS side FROM silver_order_items
        UNION ALL SELECT order_id, payment_value, 'p' FROM silver_payments) rows_of_both
  GROUP BY 1)
SELECT s.order_id, o.order_status, coalesce(i, 0) AS items_value, coalesce(p, 0) AS paid_value,
       coalesce(p, 0) - coalesce(i, 0) AS difference,
       CASE WHEN i IS NULL THEN 'no_items' WHEN p IS NULL THEN 'no_payment' WHEN p < i THEN 'underpaid'
            ELSE 'overpaid' END AS issue
FROM sums s LEFT JOIN silver_orders o ON s.order_id = o.order_id
WHERE coalesce(p, 0) <> coalesce(i, 0)
"""

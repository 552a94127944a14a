"""Marketing, seller and customer reports on small made-up tables, with results worked out by hand."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from mercato.plans import catalog, customers, marketing, payments, reviews, sellers

JAN, FEB = dt.date(2018, 1, 5), dt.date(2018, 2, 5)


@pytest.fixture()
def deals(spark):
    def build(*rows):
        """(mql_id, seller_id, business_segment, declared_monthly_revenue)"""
        return spark.createDataFrame(list(rows), "mql_id string, seller_id string, business_segment string, declared_monthly_revenue double")
    return build


@pytest.fixture()
def lines(spark):
    def build(*rows):
        """(order_id, order_item_id, seller_id, item_total)"""
        df = spark.createDataFrame(list(rows), "order_id string, order_item_id int, seller_id string, item_total string")
        return df.withColumn("item_total", df.item_total.cast("decimal(10,2)"))
    return build


def _orders(spark, **dates):
    return spark.createDataFrame(list(dates.items()), "order_id string, order_purchase_date date")


def test_correlation_rests_on_deals_with_both_figures(spark, deals, lines):
    found = marketing.declared_vs_actual_revenue(
        deals(("m1", "s1", "pet", 10.0), ("m2", "s2", "pet", 20.0), ("m3", "s3", "pet", 30.0), ("m4", "s4", "pet", None),
              ("m5", "s1", None, 10.0), ("m6", None, "pet", 5.0), ("m7", "without lines", "pet", 5.0)),
        lines(("o1", 1, "s1", "100"), ("o2", 1, "s2", "200"), ("o2", 2, "s3", "300"), ("o1", 2, "s4", "9000")),
        _orders(spark, o1=JAN, o2=FEB))
    rows = {r.business_segment: r for r in found.collect()}
    assert set(rows) == {"ALL", "pet", "Unknown"}
    assert rows["pet"].sellers == 4 and rows["pet"].correlation == pytest.approx(1.0)
    assert rows["Unknown"].sellers == 1 and rows["Unknown"].correlation is None
    assert rows["ALL"].sellers == 4  # s1 has two deals


def test_actual_revenue_is_per_month_with_sales(spark, deals, lines):
    found = marketing.declared_vs_actual_revenue(
        deals(("m1", "s1", "pet", 10.0)), lines(("o1", 1, "s1", "100"), ("o2", 1, "s1", "50"), ("o3", 1, "s1", "30")),
        _orders(spark, o1=JAN, o2=JAN, o3=FEB))
    assert {r.avg_actual for r in found.collect()} == {90.0}


def test_review_counts_once_per_segment(spark, deals, lines):
    scores = spark.createDataFrame([("r1", "o1", 5), ("r2", "o1", 2), ("r3", "o1", None)], "review_id string, order_id string, review_score int")
    found = marketing.review_score_by_segment(
        deals(("m1", "s1", "pet", 0.0), ("m2", "s1", "pet", 0.0), ("m3", "s1", None, 0.0), ("m4", None, "pet", 0.0)),
        lines(("o1", 1, "s1", "1"), ("o1", 2, "s1", "1"), ("o1", 3, "s2", "1")), scores)
    assert [(r.business_segment, r.reviews, r.avg_score) for r in found.collect()] == [("Unknown", 4, 3.5), ("pet", 4, 3.5)]


def test_scorecard(spark, lines):
    at = dt.datetime(2018, 1, 5)
    later = at + dt.timedelta(1)
    sold = lines(("o1", 1, "s1", "10"), ("o1", 2, "s1", "10"), ("o2", 1, "s1", "5"), ("o1", 3, "s2", "7"), ("gone", 1, "s1", "99"))
    sold = sold.join(spark.createDataFrame([("o1", 1, at), ("o1", 2, later), ("o2", 1, None), ("o1", 3, at), ("gone", 1, at)],
                                           "order_id string, order_item_id int, shipping_limit_date timestamp"), ["order_id", "order_item_id"])
    orders = spark.createDataFrame([("o1", "delivered", later, True), ("o2", "canceled", None, None)],
                                   "order_id string, order_status string, order_delivered_carrier_date timestamp, is_late_delivery boolean")
    scores = spark.createDataFrame([("r1", "o1", 4), ("r2", "o1", None), ("r3", "gone", 1)], "review_id string, order_id string, review_score int")
    known = spark.createDataFrame([("s1",), ("s2",), ("s3",)], "seller_id string")
    rows = {r.seller_id: tuple(r)[1:] for r in sellers.seller_scorecard(known, sold, orders, scores).collect()}
    assert rows == {"s1": (2, Decimal("25.00"), 50.0, 100.0, 50.0, 1, 4.0),
                    "s2": (1, Decimal("7.00"), 100.0, 100.0, 0.0, 1, 4.0),
                    "s3": (0, Decimal("0.00"), None, None, None, 0, None)}


def test_payments_that_do_not_add_up(spark, lines):
    paid = spark.createDataFrame([("even", "5"), ("even", "5"), ("less", "1"), ("more", "3"), ("nothing bought", "2")], "order_id string, payment_value string")
    paid = paid.withColumn("payment_value", paid.payment_value.cast("decimal(10,2)"))
    status = spark.createDataFrame([("less", "shipped")], "order_id string, order_status string")
    found = payments.order_payment_reconciliation(
        lines(("even", 1, "s", "4"), ("even", 2, "s", "6"), ("less", 1, "s", "1.01"), ("more", 1, "s", "2"), ("unpaid", 1, "s", "9")), paid, status)
    assert {r.order_id: (r.order_status, float(r.difference), r.issue) for r in found.collect()} == {
        "less": ("shipped", -0.01, "underpaid"), "more": (None, 1.0, "overpaid"),
        "nothing bought": (None, 2.0, "no_items"), "unpaid": (None, -9.0, "no_payment")}


def test_pairs_of_products(spark):
    items = spark.createDataFrame([("o1", "a"), ("o1", "b"), ("o1", "b"), ("o2", "a"), ("o3", "b"), ("o4", ""), ("o5", "c"), ("o6", None)],
                                  "order_id string, product_id string")
    (row,) = catalog.products_bought_together(items).collect()
    assert tuple(row) == ("a", "b", 1, 2, 2, 1.0)  # four orders hold a product


def test_review_words(spark):
    rows = [("Não! não gostei", False, True), ("GOSTEI muito", True, False), ("gostei 😀", None, None), (None, False, True)]
    df = spark.createDataFrame([(*r, r[0] is not None) for r in rows], "review_comment_message string, is_positive boolean, is_negative boolean, has_comment boolean")
    assert {r.term: tuple(r)[1:] for r in reviews.review_terms(df).collect()} == {
        "não": (1, 0, 1, 2.0), "gostei": (3, 1, 1, 1.0), "muito": (1, 1, 0, 0.0)}


def test_scores_and_cohorts_of_persons(spark, lines):
    people = spark.createDataFrame([("c1", "p"), ("c2", "p"), ("c3", "q"), ("c4", "r")], "customer_id string, customer_unique_id string")
    orders = spark.createDataFrame([("o1", "c1", JAN), ("o2", "c2", FEB), ("o3", "c3", JAN), ("o4", "c4", None)],
                                   "order_id string, customer_id string, order_purchase_date date")
    sold = lines(("o1", 1, "s", "10"), ("o2", 1, "s", "5"))
    scores = {r.customer_unique_id: tuple(r)[1:] for r in customers.customer_rfm_scores(orders, people, sold).collect()}
    assert scores == {"p": (0, 2, Decimal("15.00"), 3, 3, 3), "q": (31, 1, Decimal("0.00"), 1, 1, 1)}
    cohorts = [tuple(r)[1:] for r in customers.customer_cohort_retention(orders, people, sold).collect()]
    assert cohorts == [(0, 2, 2, 100.0, Decimal("10.00")), (1, 2, 1, 50.0, Decimal("5.00"))]

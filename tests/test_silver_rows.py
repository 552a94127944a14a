"""Silver builds on small made-up raw rows with the dirt the extracts carry."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from mercato.plans import silver
from mercato.sources.raw import text_schema


def _raw(spark, name, rows):
    return spark.createDataFrame(rows, text_schema(name))


def test_orders_dedup_quarantine_and_day_counts(spark):
    rows = [
        ("o1", "c1", " Delivered ", "2018-01-01 10:00:00", "", None, "2018-01-03 09:00:00",
         "2018-01-02 00:00:00"),
        ("o1", "c1", " Delivered ", "2018-01-01 10:00:00", "", None, "2018-01-03 09:00:00",
         "2018-01-02 00:00:00"),
        ("   ", "c2", "shipped", "2018-01-01 10:00:00", None, None, None, None),
        ("o2", "c3", "SHIPPED", "2018-02-01 00:00:00", None, None, "2018-01-30 01:00:00", None),
    ]
    raw = _raw(spark, "shop_orders", rows)
    out = {r.order_id: r for r in silver.silver_orders(raw).collect()}
    assert set(out) == {"o1", "o2"}
    o1, o2 = out["o1"], out["o2"]
    assert o1.order_status == "delivered" and o1.is_delivered and o1.is_late_delivery
    assert o1.delivery_days_actual == 1 and o1.delivery_days_estimated == 0
    assert o1.order_approved_at is None
    assert o2.is_late_delivery is None and o2.delivery_days_actual == -1
    assert silver.quarantined_orders(raw).count() == 1


def test_reviews_keep_newest_answer_and_raw_flags(spark):
    rows = [
        ("r1", "o1", "3", None, " ", "2018-01-01", "2018-01-02 10:00:00"),
        ("r1", "o1", "7", None, "ótimo, \"muito\" bom\n😀", "2018-01-01", "2018-01-05 10:00:00"),
        ("r2", "o2", " 5", "", None, "2018-01-01", None),
        ("r3", "o3", "0", None, None, "2018-01-01", "2018-01-01 00:00:00"),
        ("r4", "o4", None, None, None, None, None),
    ]
    out = {r.review_id: r for r in silver.silver_reviews(_raw(spark, "order_reviews", rows)).collect()}
    r1, r2, r3, r4 = out["r1"], out["r2"], out["r3"], out["r4"]
    assert r1.review_score is None and r1.is_positive and not r1.dwh_is_valid
    assert r1.dwh_error_message == silver.REVIEW_ERROR
    assert r1.review_comment_message == "ótimo, \"muito\" bom\n😀" and r1.has_comment
    assert r2.review_score == 5 and r2.review_comment_title is None and not r2.has_comment
    assert r3.is_negative and r3.dwh_is_valid is False
    assert r4.dwh_is_valid is None and r4.is_positive is None and r4.dwh_error_message is None


def test_items_round_half_up_and_default_zero(spark):
    rows = [("o1", "1", "p", "s", "2018-01-01 00:00:00", "10.005", None),
            ("o1", "1", "p", "s", "2018-01-01 00:00:00", "10.005", None),
            ("o1", "2", "p", "s", "2018-01-01 00:00:00", "", "0")]
    out = sorted(silver.silver_order_items(_raw(spark, "order_items", rows)).collect(),
                 key=lambda r: r.order_item_id)
    assert [(r.price, r.freight_value, r.item_total) for r in out] == [
        (Decimal("10.01"), Decimal("0.00"), Decimal("10.01")),
        (Decimal("0.00"), Decimal("0.00"), Decimal("0.00"))]


def test_payments_installment_defaults(spark):
    rows = [("o1", "1", " Credit_Card", "", "10"), ("o1", "2", "boleto", "0", None)]
    out = sorted(silver.silver_payments(_raw(spark, "order_payments", rows)).collect(),
                 key=lambda r: r.payment_sequential)
    assert [(r.payment_type, r.payment_installments, r.is_single_payment) for r in out] == [
        ("credit_card", 1, True), ("boleto", 0, False)]
    assert out[1].payment_value == Decimal("0.00")


def test_geolocation_mode_ties_go_to_smaller_value(spark):
    rows = [("1001", "-23.5", "-46.6", "sao paulo", "sp"),
            ("01001", "-23.7", "-46.8", "São Paulo", "SP"),
            ("  ", "0", "0", "x", "XX")]
    out = silver.silver_geolocation(_raw(spark, "geolocation", rows)).collect()
    assert len(out) == 1
    row = out[0]
    assert row.zip_code_prefix == "01001" and row.state == "SP"
    assert row.city == "Sao Paulo"
    assert row.latitude == Decimal("-23.600000")


def test_closed_deals_flags_and_blank_ids(spark):
    rows = [("m1", " ", "d1", "r1", "2018-01-01 10:00:00", " Pet ", None, None, "maybe", "T",
             None, "", "", "0.0")]
    row = silver.silver_closed_deals(_raw(spark, "closed_deals", rows)).first()
    assert row.seller_id is None and not row.has_seller_id
    assert row.has_company is None and row.has_gtin is True
    assert row.business_segment == "pet" and row.declared_monthly_revenue == Decimal("0.00")
    assert row.won_date == dt.datetime(2018, 1, 1, 10)

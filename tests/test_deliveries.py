"""Predicted delivery times: accuracy, and what they may rest on."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from mercato import jobs
from mercato.plans.deliveries import delivery_time_prediction
from mercato.plans.tables import Tables

ORDERS = ("order_id string, customer_id string, order_status string, order_purchase_timestamp timestamp, order_purchase_date date, "
          "order_delivered_customer_date timestamp, order_estimated_delivery_date timestamp, delivery_days_actual int, delivery_days_estimated int")


def _predicted(spark, orders):
    """Predictions for made-up ``orders`` (day, actual days, promised days, customer state), all sent from SP."""
    rows = []
    for i, (day, actual, promised, _) in enumerate(orders):
        at = dt.datetime(2018, 1, 1) + dt.timedelta(day)
        after = lambda days: None if days is None else at + dt.timedelta(days)
        rows.append((f"o{i}", f"c{i}", "delivered", at, at.date(), after(actual), after(promised), actual, promised))
    found = delivery_time_prediction(
        spark.createDataFrame(rows, ORDERS),
        spark.createDataFrame([(f"o{i}", "s") for i in range(len(orders))], "order_id string, seller_id string"),
        spark.createDataFrame([(f"c{i}", o[3]) for i, o in enumerate(orders)], "customer_id string, customer_state string"),
        spark.createDataFrame([("s", "SP")], "seller_id string, seller_state string")).collect()
    return {int(r.order_id[1:]): r.predicted_days for r in found}


def test_slow_routes_and_long_promises_take_longer(spark):
    past = [(i % 50, 10, 20, "SP") for i in range(400)] + [(i % 50, 16, 20, "AM") for i in range(200)] + [(i % 50, 20, 40, "SP") for i in range(300)]
    found = _predicted(spark, past + [(200, None, 20, "SP"), (200, None, 20, "AM"), (200, None, 40, "SP"), (200, 3, None, "XX")])
    near, far, long, unknown = (found[len(past) + i] for i in range(4))
    assert set(found) == {len(past) + i for i in range(4)}
    assert near == pytest.approx(10, abs=0.5) and far == pytest.approx(10 + 6 * 200 / 250, abs=0.5)
    assert long == pytest.approx(20, abs=0.5)
    assert unknown == 16  # the median of all


def test_without_history_the_promise_counts(spark):
    assert _predicted(spark, [(0, None, 12, "SP"), (1, 2, None, "SP")]) == {0: 12.0, 1: 0.0}
    assert _predicted(spark, []) == {}


def test_later_events_change_no_prediction(spark, sf001):
    t = Tables(spark, sf001)
    predict = lambda orders: {r.order_id: r.predicted_days for r in
                              delivery_time_prediction(orders, t.order_items, t.customers, t.sellers).collect()}
    begin = t.orders.agg(F.date_sub(F.max("order_purchase_date"), 90)).first()[0]
    later = F.coalesce(F.col("order_delivered_customer_date") >= F.lit(begin), F.lit(True))
    changed = (t.orders.withColumn("delivery_days_actual", F.when(~later, F.col("delivery_days_actual")))
               .withColumn("order_delivered_customer_date", F.when(~later, F.col("order_delivered_customer_date")))
               .withColumn("order_status", F.lit("created")))
    known = predict(t.orders)
    assert known and predict(changed) == pytest.approx(known)


def test_predictions_beat_the_median(spark, sf001):
    orders = Tables(spark, sf001).orders.toPandas()
    begin = orders.order_purchase_timestamp.max().normalize() - dt.timedelta(days=90)
    recent = orders[orders.order_purchase_timestamp >= begin]
    usual = orders[(orders.order_purchase_timestamp < begin) & (orders.order_delivered_customer_date < begin)].delivery_days_actual.median()
    found = jobs.delivery_time_prediction(spark, sf001).toPandas()
    assert sorted(found.order_id) == sorted(recent.order_id)
    assert found.predicted_days.notna().all() and (found.predicted_days >= 0).all()
    known = found[found.actual_days.notna()]
    assert len(known) > 200
    assert (known.actual_days - known.predicted_days).abs().mean() <= 0.9 * (known.actual_days - usual).abs().mean()


def test_odd_rows(spark, data_root):
    rows = jobs.delivery_time_prediction(spark, f"{data_root}/odd").collect()
    assert len({r.order_id for r in rows}) == len(rows) > 0
    assert all(r.predicted_days is not None and r.predicted_days >= 0 for r in rows)

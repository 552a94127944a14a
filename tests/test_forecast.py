"""The revenue forecast: accuracy, and what it may rest on."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from mercato import jobs
from mercato.plans.sales import revenue_forecast


def _made(spark, days, value):
    """Made-up orders, one a day from 2018-01-01, worth ``value(day number)``."""
    start = dt.date(2018, 1, 1)
    orders = [(f"o{i}", start + dt.timedelta(i)) for i in range(days)]
    items = [(f"o{i}", str(value(i))) for i in range(days) if value(i)]
    return (spark.createDataFrame(orders, "order_id string, order_purchase_date date"),
            spark.createDataFrame(items, "order_id string, item_total string").withColumn("item_total", F.col("item_total").cast("decimal(10,2)")))


def test_weekly_pattern_is_forecast_exactly(spark):
    value = lambda i: [0, 10, 20, 30, 40, 50, 60][i % 7]
    rows = revenue_forecast(*_made(spark, 100, value)).collect()
    last = dt.date(2018, 1, 1) + dt.timedelta(99)
    assert [r.revenue_date for r in rows] == [last + dt.timedelta(i) for i in range(-28, 28)]
    for row in rows:
        expected = value((row.revenue_date - dt.date(2018, 1, 1)).days)
        assert row.forecast_revenue == expected
        assert row.is_backtest == (row.revenue_date < last)
        assert row.actual_revenue == (expected if row.is_backtest else None)


def test_backtest_ignores_later_orders(spark):
    before = revenue_forecast(*_made(spark, 100, lambda i: i + 1)).collect()
    after = revenue_forecast(*_made(spark, 100, lambda i: i + 1 if i < 71 else 9000)).collect()
    assert [r.forecast_revenue for r in before if r.is_backtest] == [r.forecast_revenue for r in after if r.is_backtest]
    assert [r.forecast_revenue for r in before if not r.is_backtest] != [r.forecast_revenue for r in after if not r.is_backtest]


def test_short_and_missing_history(spark):
    rows = revenue_forecast(*_made(spark, 3, lambda i: 10)).collect()
    assert len(rows) == 56 and all(r.forecast_revenue >= 0 for r in rows)
    assert revenue_forecast(*_made(spark, 1, lambda i: 1)).count() == 56


def test_as_accurate_as_repeating_the_last_week(spark, data_root):
    orders, items = jobs._t(spark, f"{data_root}/sf0.1").orders, jobs._t(spark, f"{data_root}/sf0.1").order_items
    error = lambda weeks: revenue_forecast(orders, items, *weeks).filter("is_backtest").agg(
        F.avg(F.abs(F.col("actual_revenue") - F.col("forecast_revenue")))).first()[0]
    assert error([]) <= 1.1 * error([1])

"""Plan shape: no cartesian products, no row-at-a-time Python, pushdown and pruning."""

from __future__ import annotations

import pytest

from mercato import jobs

REPORTS = ["order_status_share", "late_delivery_by_state", "top_categories_by_revenue",
           "category_review_scores", "seller_revenue_tiers", "top100_seller_share",
           "lead_quality_by_origin", "orders_by_weather", "monthly_revenue_usd",
           "customer_seller_ratio_by_state", "untranslated_categories", "headline_kpis",
           "review_score_by_segment", "deals_seller_match", "orphan_references"]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", REPORTS)
def test_no_cartesian_product_or_row_python(spark, sf001, name):
    plan = _plan(getattr(jobs, name)(spark, sf001))
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
    assert "BatchEvalPython" not in plan


def test_untranslated_categories_is_an_anti_join(spark, sf001):
    assert "LeftAnti" in _plan(jobs.untranslated_categories(spark, sf001))


def test_scan_reads_only_needed_columns(spark, sf001):
    scan = _plan(jobs.raw_order_date_range(spark, sf001))
    assert "ReadSchema: struct<order_purchase_timestamp:string>" in scan


def test_status_filter_reaches_the_scan(spark, sf001):
    t = jobs._t(spark, sf001)
    plan = _plan(t.raw("shop_orders").filter("order_status = 'delivered'").select("order_id"))
    assert "PushedFilters: [IsNotNull(order_status), EqualTo(order_status,delivered)]" in plan


def test_review_texts_are_not_shuffled_for_a_count(spark, sf001, capsys):
    jobs.review_score_distribution(spark, sf001).explain("formatted")
    plan = capsys.readouterr().out
    moved = [part for part in plan.split("\n\n") if ") Exchange" in part]
    assert moved and not any("review_comment" in part for part in moved)


def test_facts_open_only_what_their_columns_need(spark, sf0001):
    t = jobs._t(spark, sf0001)
    assert t.fact_orders.columns and "geolocation" not in t._raw
    t = jobs._t(spark, sf0001)
    assert t.fact_order_items.columns and not {"order_reviews", "order_payments", "geolocation"} & set(t._raw)


def test_metric_reports_build_no_keys(spark, sf0001, monkeypatch):
    def no_keys(*_, **__):
        raise AssertionError("a surrogate key was built")

    monkeypatch.setattr("mercato.operators.keys.rank_keys", no_keys)
    assert jobs.gold_business_metrics(spark, sf0001).columns
    assert jobs.weather_order_profile(spark, sf0001).columns

"""Entry points: one ``(spark, source_dir) -> DataFrame`` function per report.

``source_dir`` holds one Parquet table per raw extract (``shop_orders``,
``order_items``, ... , ``api_payloads``).  Report jobs build the silver tables
they need lazily from the raw extracts and return the report's plan; nothing
is computed until the caller acts on the DataFrame.  Table jobs (silver
tables, dimensions, facts, whole builds) write their tables below the
warehouse root (``mercato.warehouse.dir``, else a folder below the session's
checkpoint root) and return the written table read back from storage.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mercato.operators.publish import publish, warehouse_root
from mercato.plans import (catalog, context, cube, customers, deliveries, descriptions, gold, logistics, marketing, payments,
                           quality, reviews, sales, sellers, silver, sketches, warehouse)
from mercato.plans.tables import Tables
from mercato.sources.raw import EXTRACTS
from mercato.streaming import jobs as streams


def _t(spark: SparkSession, source_dir: str) -> Tables:
    """The tables of ``source_dir``.  With ``mercato.read.published=true`` the reports
    read the newest published silver tables below the warehouse root (built once
    by a warehouse refresh) instead of cleaning the raw extracts again.  Jobs that write
    silver tables or compare them with raw rows start from :func:`_from_raw` instead."""
    if spark.conf.get("mercato.read.published", "false").lower() == "true":
        root = warehouse_root(spark)
        return Tables(spark, source_dir,
                      silver_reader=lambda name: warehouse.latest_table(spark, root, "silver",
                                                                        name))
    return Tables(spark, source_dir)


def _from_raw(spark: SparkSession, source_dir: str) -> Tables:
    return Tables(spark, source_dir)


# ---------------------------------------------------------------- orders and sales

def order_status_share(spark: SparkSession, source_dir: str) -> DataFrame:
    return sales.order_status_share(_t(spark, source_dir).orders)


def delivery_performance(spark: SparkSession, source_dir: str) -> DataFrame:
    return sales.delivery_performance(_t(spark, source_dir).orders)


def late_delivery_by_state(spark: SparkSession, source_dir: str) -> DataFrame:
    t = _t(spark, source_dir)
    return sales.late_delivery_by_state(t.orders, t.customers)


def order_value_buckets(spark: SparkSession, source_dir: str) -> DataFrame:
    return sales.order_value_buckets(_t(spark, source_dir).order_items)


def monthly_average_order_value(spark: SparkSession, source_dir: str) -> DataFrame:
    t = _t(spark, source_dir)
    return sales.monthly_average_order_value(t.orders, t.order_items)


def largest_orders_by_items(spark: SparkSession, source_dir: str) -> DataFrame:
    t = _t(spark, source_dir)
    return sales.largest_orders_by_items(t.orders, t.order_items)


def monthly_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    t = _t(spark, source_dir)
    return sales.monthly_revenue(t.orders, t.order_items)


def monthly_revenue_growth(spark: SparkSession, source_dir: str) -> DataFrame:
    t = _t(spark, source_dir)
    return sales.monthly_revenue_growth(t.orders, t.order_items)


def orders_by_weekday(spark: SparkSession, source_dir: str) -> DataFrame:
    return sales.orders_by_weekday(_t(spark, source_dir).orders)


def orders_by_hour(spark: SparkSession, source_dir: str) -> DataFrame:
    return sales.orders_by_hour(_t(spark, source_dir).orders)


def orders_by_time_block(spark: SparkSession, source_dir: str) -> DataFrame:
    return sales.orders_by_time_block(_t(spark, source_dir).orders)


def order_date_span(spark: SparkSession, source_dir: str) -> DataFrame:
    return sales.order_date_span(_t(spark, source_dir).orders)


def order_exception_flags(spark: SparkSession, source_dir: str) -> DataFrame:
    return sales.order_exception_flags(_t(spark, source_dir).orders)


def seasonal_sales_pattern(spark: SparkSession, source_dir: str) -> DataFrame:
    t = _t(spark, source_dir)
    return sales.seasonal_sales_pattern(t.orders, t.order_items)


# ---------------------------------------------------------------- catalog

def top_categories_by_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    t = _t(spark, source_dir)
    return catalog.top_categories_by_revenue(t.order_items, t.products, t.translation)


def category_review_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    t = _t(spark, source_dir)
    return catalog.category_review_scores(t.reviews, t.order_items, t.products, t.translation)


def category_translation_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    t = _t(spark, source_dir)
    return catalog.category_translation_revenue(t.translation, t.products, t.order_items)


def untranslated_categories(spark: SparkSession, source_dir: str) -> DataFrame:
    t = _t(spark, source_dir)
    return catalog.untranslated_categories(t.products, t.translation)


# ---------------------------------------------------------------- customers and geography

def customers_by_state(spark: SparkSession, source_dir: str) -> DataFrame:
    return customers.customers_by_state(_t(spark, source_dir).customers)


def repeat_customer_rate(spark: SparkSession, source_dir: str) -> DataFrame:
    t = _t(spark, source_dir)
    return customers.repeat_customer_rate(t.customers, t.orders)


def customer_seller_ratio_by_state(spark: SparkSession, source_dir: str) -> DataFrame:
    t = _t(spark, source_dir)
    return customers.customer_seller_ratio_by_state(t.customers, t.sellers)


def geolocation_by_state(spark: SparkSession, source_dir: str) -> DataFrame:
    return customers.geolocation_by_state(_t(spark, source_dir).geolocation)


def revenue_by_region(spark: SparkSession, source_dir: str) -> DataFrame:
    t = _t(spark, source_dir)
    return customers.revenue_by_region(t.orders, t.customers, t.order_items)


def headline_kpis(spark: SparkSession, source_dir: str) -> DataFrame:
    t = _t(spark, source_dir)
    return customers.headline_kpis(spark, t.orders, t.order_items, t.customers, t.sellers,
                                   t.products)


# ---------------------------------------------------------------- payments

def payment_type_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    return payments.payment_type_summary(_t(spark, source_dir).payments)


def credit_installment_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    return payments.credit_installment_summary(_t(spark, source_dir).payments)


def card_vs_boleto(spark: SparkSession, source_dir: str) -> DataFrame:
    return payments.card_vs_boleto(_t(spark, source_dir).payments)


def installment_bands(spark: SparkSession, source_dir: str) -> DataFrame:
    return payments.installment_bands(_t(spark, source_dir).payments)


def mean_installments(spark: SparkSession, source_dir: str) -> DataFrame:
    return payments.mean_installments(_t(spark, source_dir).payments)


# ---------------------------------------------------------------- reviews

def review_score_distribution(spark: SparkSession, source_dir: str) -> DataFrame:
    return reviews.review_score_distribution(_t(spark, source_dir).reviews)


def monthly_review_score(spark: SparkSession, source_dir: str) -> DataFrame:
    return reviews.monthly_review_score(_t(spark, source_dir).reviews)


def review_satisfaction_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    return reviews.review_satisfaction_summary(_t(spark, source_dir).reviews)


def review_score_by_delivery_timeliness(spark: SparkSession, source_dir: str) -> DataFrame:
    t = _t(spark, source_dir)
    return reviews.review_score_by_delivery_timeliness(t.orders, t.reviews)


def on_time_late_score_gap(spark: SparkSession, source_dir: str) -> DataFrame:
    t = _t(spark, source_dir)
    return reviews.on_time_late_score_gap(t.orders, t.reviews)


# ---------------------------------------------------------------- sellers

def top_sellers_by_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    return sellers.top_sellers_by_revenue(_t(spark, source_dir).order_items)


def seller_revenue_tiers(spark: SparkSession, source_dir: str) -> DataFrame:
    return sellers.seller_revenue_tiers(_t(spark, source_dir).order_items)


def top100_seller_share(spark: SparkSession, source_dir: str) -> DataFrame:
    return sellers.top100_seller_share(_t(spark, source_dir).order_items)


def sellers_by_state(spark: SparkSession, source_dir: str) -> DataFrame:
    return sellers.sellers_by_state(_t(spark, source_dir).sellers)


# ---------------------------------------------------------------- freight and delivery

def freight_ratio_stats(spark: SparkSession, source_dir: str) -> DataFrame:
    return logistics.freight_ratio_stats(spark, _t(spark, source_dir).order_items)


def freight_by_state(spark: SparkSession, source_dir: str) -> DataFrame:
    t = _t(spark, source_dir)
    return logistics.freight_by_state(t.orders, t.customers, t.order_items)


def delivery_by_weight_band(spark: SparkSession, source_dir: str) -> DataFrame:
    t = _t(spark, source_dir)
    return logistics.delivery_by_weight_band(t.orders, t.order_items, t.products)


# ---------------------------------------------------------------- marketing funnel

def lead_conversion_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    t = _t(spark, source_dir)
    return marketing.lead_conversion_summary(spark, t.leads, t.deals)


def deal_seller_link_rate(spark: SparkSession, source_dir: str) -> DataFrame:
    return marketing.deal_seller_link_rate(_t(spark, source_dir).deals)


def deal_revenue_by_link(spark: SparkSession, source_dir: str) -> DataFrame:
    return marketing.deal_revenue_by_link(_t(spark, source_dir).deals)


def leads_by_origin(spark: SparkSession, source_dir: str) -> DataFrame:
    return marketing.leads_by_origin(_t(spark, source_dir).leads)


def lead_quality_by_origin(spark: SparkSession, source_dir: str) -> DataFrame:
    t = _t(spark, source_dir)
    return marketing.lead_quality_by_origin(t.leads, t.deals, t.order_items)


def days_to_close_by_segment(spark: SparkSession, source_dir: str) -> DataFrame:
    t = _t(spark, source_dir)
    return marketing.days_to_close_by_segment(t.deals, t.leads)


def sales_rep_results(spark: SparkSession, source_dir: str) -> DataFrame:
    t = _t(spark, source_dir)
    return marketing.sales_rep_results(t.deals, t.leads, t.order_items)


def declared_vs_actual_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    t = _t(spark, source_dir)
    return marketing.declared_vs_actual_revenue(t.deals, t.order_items, t.orders)


def landing_page_performance(spark: SparkSession, source_dir: str) -> DataFrame:
    t = _t(spark, source_dir)
    return marketing.landing_page_performance(t.leads, t.deals)


def channel_seller_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    t = _t(spark, source_dir)
    return marketing.channel_seller_revenue(t.leads, t.deals, t.order_items)


def contact_to_first_sale(spark: SparkSession, source_dir: str) -> DataFrame:
    t = _t(spark, source_dir)
    return marketing.contact_to_first_sale(t.leads, t.deals, t.order_items, t.orders)


def review_score_by_segment(spark: SparkSession, source_dir: str) -> DataFrame:
    t = _t(spark, source_dir)
    return marketing.review_score_by_segment(t.deals, t.order_items, t.reviews)


def overlap_period_activity(spark: SparkSession, source_dir: str) -> DataFrame:
    t = _t(spark, source_dir)
    return marketing.overlap_period_activity(spark, t.leads, t.deals, t.orders)


# ---------------------------------------------------------------- persons, products, routes and what comes next

def customer_cohort_retention(spark: SparkSession, source_dir: str) -> DataFrame:
    t = _t(spark, source_dir)
    return customers.customer_cohort_retention(t.orders, t.customers, t.order_items)


def customer_rfm_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    t = _t(spark, source_dir)
    return customers.customer_rfm_scores(t.orders, t.customers, t.order_items)


def order_payment_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    t = _t(spark, source_dir)
    return payments.order_payment_reconciliation(t.order_items, t.payments, t.orders)


def product_communities(spark: SparkSession, source_dir: str) -> DataFrame:
    return catalog.product_communities(_t(spark, source_dir).order_items)


def products_bought_together(spark: SparkSession, source_dir: str) -> DataFrame:
    return catalog.products_bought_together(_t(spark, source_dir).order_items)


def review_terms(spark: SparkSession, source_dir: str) -> DataFrame:
    return reviews.review_terms(_t(spark, source_dir).reviews)


def seller_scorecard(spark: SparkSession, source_dir: str) -> DataFrame:
    t = _t(spark, source_dir)
    return sellers.seller_scorecard(t.sellers, t.order_items, t.orders, t.reviews)


def shipping_lane_performance(spark: SparkSession, source_dir: str) -> DataFrame:
    t = _t(spark, source_dir)
    return logistics.shipping_lane_performance(t.order_items, t.orders, t.customers, t.sellers, t.geolocation)


def revenue_forecast(spark: SparkSession, source_dir: str) -> DataFrame:
    t = _t(spark, source_dir)
    return sales.revenue_forecast(t.orders, t.order_items)


# ---------------------------------------------------------------- weather, holidays, rates

def orders_by_weather(spark: SparkSession, source_dir: str) -> DataFrame:
    t = _t(spark, source_dir)
    return context.orders_by_weather(t.orders, t.customers, t.weather)


def weather_vs_delivery_time(spark: SparkSession, source_dir: str) -> DataFrame:
    t = _t(spark, source_dir)
    return context.weather_vs_delivery_time(t.orders, t.customers, t.weather)


def holiday_order_share(spark: SparkSession, source_dir: str) -> DataFrame:
    t = _t(spark, source_dir)
    return context.holiday_order_share(t.orders, t.holidays)


def monthly_revenue_usd(spark: SparkSession, source_dir: str) -> DataFrame:
    t = _t(spark, source_dir)
    return context.monthly_revenue_usd(t.orders, t.order_items, t.currency_rates)


# ---------------------------------------------------------------- silver tables (written)

def _silver(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(warehouse.publish_silver(_from_raw(spark, source_dir), warehouse_root(spark), name))


def silver_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    return _silver(spark, source_dir, "silver_orders")


def silver_order_items(spark: SparkSession, source_dir: str) -> DataFrame:
    return _silver(spark, source_dir, "silver_order_items")


def silver_payments(spark: SparkSession, source_dir: str) -> DataFrame:
    return _silver(spark, source_dir, "silver_payments")


def silver_reviews(spark: SparkSession, source_dir: str) -> DataFrame:
    return _silver(spark, source_dir, "silver_reviews")


def silver_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    return _silver(spark, source_dir, "silver_customers")


def silver_sellers(spark: SparkSession, source_dir: str) -> DataFrame:
    return _silver(spark, source_dir, "silver_sellers")


def silver_products(spark: SparkSession, source_dir: str) -> DataFrame:
    return _silver(spark, source_dir, "silver_products")


def silver_category_translation(spark: SparkSession, source_dir: str) -> DataFrame:
    return _silver(spark, source_dir, "silver_category_translation")


def silver_geolocation(spark: SparkSession, source_dir: str) -> DataFrame:
    return _silver(spark, source_dir, "silver_geolocation")


def silver_leads(spark: SparkSession, source_dir: str) -> DataFrame:
    return _silver(spark, source_dir, "silver_leads")


def silver_closed_deals(spark: SparkSession, source_dir: str) -> DataFrame:
    return _silver(spark, source_dir, "silver_closed_deals")


def silver_currency_rates(spark: SparkSession, source_dir: str) -> DataFrame:
    return _silver(spark, source_dir, "silver_currency_rates")


def silver_holidays(spark: SparkSession, source_dir: str) -> DataFrame:
    return _silver(spark, source_dir, "silver_holidays")


def silver_weather(spark: SparkSession, source_dir: str) -> DataFrame:
    return _silver(spark, source_dir, "silver_weather")


def silver_row_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    if spark.conf.get("mercato.read.published", "false").lower() != "true":
        return quality.silver_row_counts(_from_raw(spark, source_dir))
    frames = [df.agg(F.count(F.lit(1)).alias("records")).select(
        F.lit(name).alias("table_name"), "records")
        for name, df in _t(spark, source_dir).silver_tables().items()]
    return reduce(DataFrame.unionByName, frames)


# ---------------------------------------------------------------- gold tables (written)

def _gold(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    df = getattr(_t(spark, source_dir), name)
    return spark.read.parquet(warehouse.publish_gold(df, warehouse_root(spark), name))


def dim_date(spark: SparkSession, source_dir: str) -> DataFrame:
    return _gold(spark, source_dir, "dim_date")


def dim_date_enriched(spark: SparkSession, source_dir: str) -> DataFrame:
    return gold.enriched_columns(dim_date(spark, source_dir))


def dim_geography(spark: SparkSession, source_dir: str) -> DataFrame:
    return _gold(spark, source_dir, "dim_geography")


def dim_customer(spark: SparkSession, source_dir: str) -> DataFrame:
    return _gold(spark, source_dir, "dim_customer")


def dim_seller(spark: SparkSession, source_dir: str) -> DataFrame:
    publish(gold.sellers_with_several_deals(_t(spark, source_dir).deals), warehouse_root(spark),
            "reports", "sellers_with_several_deals")
    return _gold(spark, source_dir, "dim_seller")


def dim_product(spark: SparkSession, source_dir: str) -> DataFrame:
    return _gold(spark, source_dir, "dim_product")


def fact_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    return _gold(spark, source_dir, "fact_orders")


def fact_order_items(spark: SparkSession, source_dir: str) -> DataFrame:
    return _gold(spark, source_dir, "fact_order_items")


def bridge_marketing_funnel(spark: SparkSession, source_dir: str) -> DataFrame:
    return _gold(spark, source_dir, "bridge_marketing_funnel")


def dim_customer_unique(spark: SparkSession, source_dir: str) -> DataFrame:
    t = _t(spark, source_dir)
    return gold.dim_customer_unique(t.customers, t.orders)


def dim_mql(spark: SparkSession, source_dir: str) -> DataFrame:
    return gold.dim_mql(_t(spark, source_dir).leads)


def dim_location_weather(spark: SparkSession, source_dir: str) -> DataFrame:
    return gold.dim_location_weather(_t(spark, source_dir).weather)


def fact_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    t = _t(spark, source_dir)
    return gold.fact_sales(t.order_items, t.orders, t.currency_rates)


def fact_marketing_funnel(spark: SparkSession, source_dir: str) -> DataFrame:
    t = _t(spark, source_dir)
    return gold.fact_marketing_funnel(t.deals, t.leads)


def gold_fact_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    t = _t(spark, source_dir)
    return quality.gold_fact_reconciliation(spark, t.order_rows, t.fact_order_items,
                                            t.orders, t.order_items)


def gold_business_metrics(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.gold_business_metrics(_t(spark, source_dir).order_rows)


def weather_order_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.weather_order_profile(_t(spark, source_dir).order_rows)


# ---------------------------------------------------------------- whole builds

def bronze_csv_load(spark: SparkSession, source_dir: str) -> DataFrame:
    return warehouse.bronze_csv_load(spark, source_dir, warehouse_root(spark))


def warehouse_full_refresh(spark: SparkSession, source_dir: str) -> DataFrame:
    return warehouse.warehouse_full_refresh(spark, source_dir, warehouse_root(spark))


# ---------------------------------------------------------------- checks

def _raw_all(spark: SparkSession, source_dir: str) -> dict[str, DataFrame]:
    t = _t(spark, source_dir)
    return {name: t.raw(name) for name in list(EXTRACTS) + ["api_payloads"]}


def raw_key_null_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    t = _t(spark, source_dir)
    return quality.raw_key_null_counts(t.raw("shop_orders"), t.raw("shop_customers"),
                                       t.raw("products"))


def raw_order_date_range(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.raw_order_date_range(_t(spark, source_dir).raw("shop_orders"))


def products_missing_category(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.products_missing_category(_t(spark, source_dir).raw("products"))


def deals_seller_match(spark: SparkSession, source_dir: str) -> DataFrame:
    t = _t(spark, source_dir)
    return quality.deals_seller_match(t.raw("closed_deals"), t.raw("sellers"))


def geolocation_dedup_report(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.geolocation_dedup_report(_t(spark, source_dir).raw("geolocation"))


def key_violations(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.key_violations(_raw_all(spark, source_dir))


def not_null_violations(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.not_null_violations(_raw_all(spark, source_dir))


def length_overflow(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.length_overflow(_t(spark, source_dir).silver_tables())


def orphan_references(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.orphan_references(_t(spark, source_dir).silver_tables())


def data_quality_rules(spark: SparkSession, source_dir: str) -> DataFrame:
    silver_tables = _t(spark, source_dir).silver_tables()
    root = warehouse_root(spark)
    return quality.quarantine_failing_rows(
        silver_tables, lambda rows: publish(rows, root, "quarantine", "rule_failures"))


def review_validity_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.review_validity_counts(_t(spark, source_dir).reviews)


def geography_link_rates(spark: SparkSession, source_dir: str) -> DataFrame:
    t = _t(spark, source_dir)
    return quality.geography_link_rates(t.customers, t.sellers, t.geolocation)


def layer_row_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.layer_row_reconciliation(_from_raw(spark, source_dir))


def silver_drop_reasons(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.silver_drop_reasons(_from_raw(spark, source_dir))

def api_payload_gaps(spark: SparkSession, source_dir: str) -> DataFrame:
    return context.api_payload_gaps(_t(spark, source_dir).payloads)


def api_table_profiles(spark: SparkSession, source_dir: str) -> DataFrame:
    t = _t(spark, source_dir)
    return context.api_table_profiles(t.currency_rates, t.holidays, t.weather)


# ---------------------------------------------------------------- incremental loads

def orders_stream_upsert(spark: SparkSession, source_dir: str) -> DataFrame:
    return streams.orders_stream_upsert(spark, source_dir, warehouse_root(spark))


def reviews_stream_latest(spark: SparkSession, source_dir: str) -> DataFrame:
    return streams.reviews_stream_latest(spark, source_dir, warehouse_root(spark))


def order_items_incremental_merge(spark: SparkSession, source_dir: str) -> DataFrame:
    return streams.order_items_incremental_merge(spark, source_dir, warehouse_root(spark))


def daily_orders_stream(spark: SparkSession, source_dir: str) -> DataFrame:
    return streams.daily_orders_stream(spark, source_dir, warehouse_root(spark))


def seller_sales_bursts_stream(spark: SparkSession, source_dir: str) -> DataFrame:
    return streams.seller_sales_bursts_stream(spark, source_dir, warehouse_root(spark))


# ---------------------------------------------------------------- approximate reports

def monthly_unique_buyers_approx(spark: SparkSession, source_dir: str) -> DataFrame:
    t = _t(spark, source_dir)
    return sketches.monthly_unique_buyers_approx(t.orders, t.customers)


def freight_ratio_quantiles_approx(spark: SparkSession, source_dir: str) -> DataFrame:
    return sketches.freight_ratio_quantiles_approx(_t(spark, source_dir).order_items)


def seller_revenue_top_k_approx(spark: SparkSession, source_dir: str) -> DataFrame:
    return sketches.seller_revenue_top_k_approx(_t(spark, source_dir).order_items)


# ---------------------------------------------------------------- sellers and buyers over time

def _stored_gold(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    """``df`` written as a gold table beside the star schema; its grouping makes its key unique."""
    return spark.read.parquet(publish(df, warehouse_root(spark), "gold", name))


def seller_rolling_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    t = _t(spark, source_dir)
    return sellers.seller_rolling_revenue(t.orders, t.order_items)


def seller_record_at_purchase(spark: SparkSession, source_dir: str) -> DataFrame:
    t = _t(spark, source_dir)
    return sellers.seller_record_at_purchase(t.orders, t.order_items, t.reviews)


def dim_customer_history(spark: SparkSession, source_dir: str) -> DataFrame:
    t = _t(spark, source_dir)
    return _stored_gold(spark, gold.dim_customer_history(t.orders, t.customers), "dim_customer_history")


def sales_cube(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store the cells with their buyers' sketches, and the cube that follows from them."""
    t = _t(spark, source_dir)
    cells = _stored_gold(spark, cube.sales_cells(t.orders, t.order_items, t.customers, t.products, t.translation), "sales_cells")
    return _stored_gold(spark, cube.rolled_up(cells), "sales_cube")


# ---------------------------------------------------------------- days and rates

def order_currency_gains(spark: SparkSession, source_dir: str) -> DataFrame:
    t = _t(spark, source_dir)
    return context.order_currency_gains(t.orders, t.order_items, t.currency_rates)


def delivery_time_prediction(spark: SparkSession, source_dir: str) -> DataFrame:
    t = _t(spark, source_dir)
    return deliveries.delivery_time_prediction(t.orders, t.order_items, t.customers, t.sellers)


def open_orders_per_day(spark: SparkSession, source_dir: str) -> DataFrame:
    t = _t(spark, source_dir)
    return logistics.open_orders_per_day(t.orders, t.order_items)


# ---------------------------------------------------------------- API and layer checks

def weather_category_distribution(spark: SparkSession, source_dir: str) -> DataFrame:
    return context.weather_category_distribution(_t(spark, source_dir).weather)


def top_weather_codes(spark: SparkSession, source_dir: str) -> DataFrame:
    return context.top_weather_codes(_t(spark, source_dir).weather)


def currency_monthly_average(spark: SparkSession, source_dir: str) -> DataFrame:
    return context.currency_monthly_average(_t(spark, source_dir).currency_rates)


def holidays_per_year(spark: SparkSession, source_dir: str) -> DataFrame:
    return context.holidays_per_year(_t(spark, source_dir).holidays)


def data_catalog(spark: SparkSession, source_dir: str) -> DataFrame:
    return descriptions.data_catalog(_t(spark, source_dir).gold_tables())


def gold_row_inventory(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.layer_row_inventory(_t(spark, source_dir).gold_tables(), "gold")

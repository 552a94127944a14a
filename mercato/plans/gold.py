"""Gold layer: the star schema built from silver tables.

Surrogate keys are the 1-based rank of the natural key (see
:mod:`mercato.operators.keys`), so a rebuild on the same inputs gives the same
keys.  Facts aggregate their children per key before joining (item totals,
main payment, latest review), so no join fans out; dimension lookups are
plain equi-joins and adaptive execution decides at run time whether a side is
small enough to broadcast.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mercato.functions.calendar import date_key, day_of_week
from mercato.functions.lookups import region_of, state_name_of
from mercato.functions.numbers import pct
from mercato.operators.dedup import first_per_key
from mercato.operators.keys import rank_keys, with_rank_key
from mercato.operators.runs import merged_runs

# The calendar dimension spans the warehouse's business years.
CALENDAR_START = dt.date(2016, 1, 1)
CALENDAR_END = dt.date(2018, 12, 31)


def _keyed(rows: DataFrame, natural: str, name: str, keys: DataFrame | None, source: DataFrame | None = None) -> DataFrame:
    """``rows`` with surrogate key ``name``: the one that ``keys`` (``natural``, ``name``) gives, else the rank."""
    return with_rank_key(rows, natural, name, source=source) if keys is None else rows.join(keys, natural, "left")


# ---------------------------------------------------------------- dimensions

def dim_geography(geolocation: DataFrame, keys: DataFrame | None = None) -> DataFrame:
    """One row per silver zip prefix with state name and macro-region.

    This and the other dimensions take their surrogate keys from ``keys``, if given (see :func:`_keyed`).
    """
    base = geolocation.select(
        "zip_code_prefix", "city", "state",
        state_name_of(F.col("state")).alias("state_name"),
        region_of(F.col("state")).alias("region"),
        "latitude", "longitude")
    keyed = _keyed(base, "zip_code_prefix", "geography_key", keys, geolocation)
    return keyed.select("geography_key", "zip_code_prefix", "city", "state", "state_name",
                        "region", "latitude", "longitude")


def dim_customer(customers: DataFrame, geography: DataFrame, keys: DataFrame | None = None) -> DataFrame:
    """Customer dimension at customer_id grain with region and geography link."""
    geo = geography.select(F.col("zip_code_prefix").alias("customer_zip_code_prefix"),
                           "geography_key")
    base = (customers.join(geo, "customer_zip_code_prefix", "left")
            .select("customer_id", "customer_unique_id",
                    F.col("customer_zip_code_prefix").alias("zip_code_prefix"),
                    F.col("customer_city").alias("city"),
                    F.col("customer_state").alias("state"),
                    region_of(F.col("customer_state")).alias("region"),
                    "geography_key"))
    keyed = _keyed(base, "customer_id", "customer_key", keys, customers)
    return keyed.select("customer_key", "customer_id", "customer_unique_id", "zip_code_prefix",
                        "city", "state", "region", "geography_key")


def earliest_deal_per_seller(deals: DataFrame, leads: DataFrame) -> DataFrame:
    """Per seller named by a deal: the earliest-won deal's lead origin and won date.

    A min over a struct is a partial aggregate, so a seller with very many
    deals is reduced map-side instead of being gathered into one window task.
    """
    named = (deals.filter(F.col("seller_id").isNotNull())
             .join(leads.select("mql_id", "origin"), "mql_id", "left"))
    first = named.groupBy("seller_id").agg(
        F.min(F.struct(F.col("won_date").isNull().alias("no_date"), "won_date", "mql_id",
                       "origin")).alias("d"),
        F.count(F.lit(1)).alias("deals"))
    return first.select("seller_id", F.col("d.origin").alias("lead_origin"),
                        F.col("d.won_date").alias("lead_won_date"), "deals")


def sellers_with_several_deals(deals: DataFrame) -> DataFrame:
    """Sellers that more than one closed deal names (reported before the seller build)."""
    return (deals.filter(F.col("seller_id").isNotNull())
            .groupBy("seller_id").agg(F.count(F.lit(1)).alias("deals"),
                                      F.min("mql_id").alias("first_mql_id"),
                                      F.max("mql_id").alias("last_mql_id"))
            .filter(F.col("deals") > 1))


def dim_seller(sellers: DataFrame, geography: DataFrame, deals: DataFrame,
               leads: DataFrame, keys: DataFrame | None = None) -> DataFrame:
    """Seller dimension with region, geography link and marketing origin; one row per seller."""
    geo = geography.select(F.col("zip_code_prefix").alias("seller_zip_code_prefix"),
                           "geography_key")
    marketing = earliest_deal_per_seller(deals, leads)
    base = (sellers.join(geo, "seller_zip_code_prefix", "left")
            .join(marketing, "seller_id", "left")
            .select("seller_id",
                    F.col("seller_zip_code_prefix").alias("zip_code_prefix"),
                    F.col("seller_city").alias("city"),
                    F.col("seller_state").alias("state"),
                    region_of(F.col("seller_state")).alias("region"),
                    "geography_key",
                    F.col("deals").isNotNull().alias("is_from_marketing"),
                    "lead_origin", "lead_won_date"))
    keyed = _keyed(base, "seller_id", "seller_key", keys, sellers)
    return keyed.select("seller_key", "seller_id", "zip_code_prefix", "city", "state", "region",
                        "geography_key", "is_from_marketing", "lead_origin", "lead_won_date")


def weight_band(weight) -> F.Column:
    return (F.when(weight.isNull(), "Unknown").when(weight < 500, "Light")
            .when(weight < 2000, "Medium").otherwise("Heavy"))


def size_band(volume) -> F.Column:
    return (F.when(volume.isNull(), "Unknown").when(volume < 1000, "Small")
            .when(volume < 10000, "Medium").otherwise("Large"))


def dim_product(products: DataFrame, translation: DataFrame, keys: DataFrame | None = None) -> DataFrame:
    """Product dimension with English category (case-insensitive match) and bands."""
    tr = translation.select(F.col("product_category_name").alias("_pt_lower"),
                            F.col("product_category_name_english").alias("_en"))
    base = (products.withColumn("_pt_lower", F.lower("product_category_name"))
            .join(tr, "_pt_lower", "left")
            .select("product_id",
                    F.col("product_category_name").alias("product_category_pt"),
                    F.coalesce("_en", F.lit("unknown")).alias("product_category_en"),
                    "product_weight_g", "product_volume_cm3",
                    weight_band(F.col("product_weight_g")).alias("weight_category"),
                    size_band(F.col("product_volume_cm3")).alias("size_category")))
    keyed = _keyed(base, "product_id", "product_key", keys, products)
    return keyed.select("product_key", "product_id", "product_category_pt", "product_category_en",
                        "product_weight_g", "product_volume_cm3", "weight_category",
                        "size_category")


def calendar(spark: SparkSession, start: dt.date = CALENDAR_START,
             end: dt.date = CALENDAR_END) -> DataFrame:
    """One row per day with the calendar attributes of the date dimension."""
    days = spark.range(1).select(
        F.explode(F.sequence(F.lit(start), F.lit(end), F.expr("interval 1 day"))).alias("full_date"))
    d = F.col("full_date")
    dow = day_of_week(d)
    return days.select(
        date_key(d).alias("date_key"), d,
        F.year(d).alias("year"), F.quarter(d).alias("quarter"),
        F.concat(F.lit("Q"), F.quarter(d).cast("string")).alias("quarter_name"),
        F.month(d).alias("month"), F.date_format(d, "MMMM").alias("month_name"),
        F.weekofyear(d).alias("week_of_year"), F.dayofmonth(d).alias("day_of_month"),
        dow.alias("day_of_week"), F.date_format(d, "EEEE").alias("day_name"),
        dow.isin(0, 6).alias("is_weekend"))


def dim_date(spark: SparkSession, holidays: DataFrame, rates: DataFrame) -> DataFrame:
    """Calendar with holiday flag and names and the day's BRL->USD rate (no carry-forward)."""
    names = (holidays.groupBy(F.col("holiday_date").alias("full_date"))
             .agg(F.lit(True).alias("_holiday"),
                  F.array_join(F.array_sort(F.collect_list("name")), ", ").alias("holiday_name")))
    fx = rates.select(F.col("rate_date").alias("full_date"),
                      F.col("exchange_rate").alias("usd_exchange_rate"))
    days = calendar(spark)
    return (days.join(names, "full_date", "left").join(fx, "full_date", "left")
            .select(*days.columns, F.coalesce("_holiday", F.lit(False)).alias("is_holiday"),
                    "holiday_name", "usd_exchange_rate")
            .orderBy("date_key"))


def enriched_columns(dates: DataFrame) -> DataFrame:
    """Of the date dimension, what holidays and exchange rates add to the calendar."""
    return dates.select(
        "date_key", "full_date", "is_weekend", "is_holiday", "holiday_name", "usd_exchange_rate")


def dim_customer_unique(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Customer dimension at person grain (customer_unique_id).

    Location comes from the person's customer row with the latest purchase
    (rows without orders last, ties by customer_id); it is chosen with a min
    over a struct, a partial aggregate that stays cheap for a person with
    very many customer rows.
    """
    per_customer = orders.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("orders"),
        F.min("order_purchase_date").alias("first_order_date"),
        F.max("order_purchase_date").alias("last_order_date"),
        F.max("order_purchase_timestamp").alias("last_purchase"))
    rows = customers.join(per_customer, "customer_id", "left")
    pick = F.struct(F.col("last_purchase").isNull().alias("no_orders"),
                    (-F.unix_micros(F.col("last_purchase"))).alias("newest_first"),
                    F.col("customer_id"),
                    F.col("customer_zip_code_prefix").alias("zip_code_prefix"),
                    F.col("customer_city").alias("city"),
                    F.col("customer_state").alias("state"))
    person = rows.groupBy("customer_unique_id").agg(
        F.count_distinct("customer_id").alias("customer_ids"),
        F.coalesce(F.sum("orders"), F.lit(0)).cast("bigint").alias("orders"),
        F.min("first_order_date").alias("first_order_date"),
        F.max("last_order_date").alias("last_order_date"),
        F.min(pick).alias("p"))
    base = person.select("customer_unique_id", "customer_ids", "orders", "first_order_date",
                         "last_order_date", F.col("p.zip_code_prefix").alias("zip_code_prefix"),
                         F.col("p.city").alias("city"), F.col("p.state").alias("state"),
                         region_of(F.col("p.state")).alias("region"))
    keyed = with_rank_key(base, "customer_unique_id", "customer_unique_key",
                          source=customers.select("customer_unique_id").distinct())
    return keyed.select("customer_unique_key", "customer_unique_id", "customer_ids", "orders",
                        "first_order_date", "last_order_date", "zip_code_prefix", "city",
                        "state", "region")


def dim_mql(leads: DataFrame) -> DataFrame:
    """Lead dimension with origin category and first-contact date key."""
    base = leads.select("mql_id", "first_contact_date",
                        date_key(F.col("first_contact_date")).alias("first_contact_date_key"),
                        "landing_page_id", "origin",
                        F.coalesce("origin", F.lit("Unknown")).alias("origin_category"))
    keyed = with_rank_key(base, "mql_id", "mql_key")
    return keyed.select("mql_key", "mql_id", "first_contact_date", "first_contact_date_key",
                        "landing_page_id", "origin", "origin_category")


def dim_location_weather(weather: DataFrame) -> DataFrame:
    """Per state of the weather history: day count, mean temperature and rain figures."""
    agg = weather.groupBy("state").agg(
        F.count(F.lit(1)).alias("days"),
        F.avg("temperature_mean").alias("t"),
        F.avg(F.coalesce("precipitation", F.lit(0.0))).alias("p"),
        F.count_if(F.col("is_rainy")).alias("rainy"))
    return agg.select("state", region_of(F.col("state")).alias("region"), "days",
                      F.round("t", 2).alias("avg_temp"), F.round("p", 2).alias("avg_precipitation"),
                      pct(F.col("rainy"), F.col("days")).alias("rainy_days_pct"))


# ---------------------------------------------------------------- facts

def customer_keys(customers: DataFrame) -> DataFrame:
    """(customer_id, state, customer_key): what the order fact needs of the customer dimension."""
    rows = customers.select("customer_id", F.col("customer_state").alias("state"))
    return with_rank_key(rows, "customer_id", "customer_key")


def order_keys(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """(order_id, order_key, customer_key, order_date_key): what the line fact needs of the order fact.

    ``customers`` has customer_id and customer_key.
    """
    rows = (orders.select("order_id", "customer_id", date_key(F.col("order_purchase_date")).alias("order_date_key"))
            .join(customers.select("customer_id", "customer_key"), "customer_id", "left"))
    return with_rank_key(rows, "order_id", "order_key", source=orders)


def order_item_totals(items: DataFrame) -> DataFrame:
    """Per order: line count and summed price and freight."""
    return items.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("total_items"),
        F.sum("price").alias("total_product_value"),
        F.sum("freight_value").alias("total_freight_value"))


def main_payment(payments: DataFrame) -> DataFrame:
    """Per order: the payment with the largest value (ties: smaller sequential)."""
    pick = F.max(F.struct("payment_value", (-F.col("payment_sequential")).alias("neg_seq"),
                          "payment_type", "payment_installments"))
    return (payments.groupBy("order_id").agg(pick.alias("p"))
            .select("order_id", F.col("p.payment_type").alias("payment_type"),
                    F.col("p.payment_installments").alias("payment_installments")))


def latest_review(reviews: DataFrame) -> DataFrame:
    """Per order: the review with the newest creation date (NULL dates first, then greater id)."""
    pick = F.max(F.struct(F.col("review_creation_date").isNull().alias("undated"),
                          "review_creation_date", "review_id", "review_score"))
    return (reviews.groupBy("order_id").agg(pick.alias("r"))
            .select("order_id", F.col("r.review_score").alias("review_score")))


def order_fact_rows(orders: DataFrame, customer_dim: DataFrame, items: DataFrame,
                    payments: DataFrame, reviews: DataFrame, rates: DataFrame,
                    weather: DataFrame) -> DataFrame:
    """The order fact before its surrogate key; ``customer_dim`` has customer_id, customer_key and state.

    The customer dimension (key and state) joins first, while rows are narrow.
    The per-order inputs (line totals, main payment, latest review) are
    aggregates keyed by order_id, so they meet the orders on one hash
    partitioning without further shuffles, and so do surrogate keys of the
    result; rates and weather are small per-day tables.
    """
    totals = order_item_totals(items)
    fx = rates.select(F.col("rate_date").alias("order_purchase_date"),
                      F.col("exchange_rate").alias("_rate"))
    wx = weather.select(F.col("state").alias("_state"),
                        F.col("weather_date").alias("order_purchase_date"),
                        "weather_category", "temperature_max", F.col("is_rainy").alias("_rainy"))
    customer = customer_dim.select("customer_id", "customer_key", F.col("state").alias("_state"))
    joined = (orders.join(customer, "customer_id", "left")
              .join(totals, "order_id", "left")
              .join(main_payment(payments), "order_id", "left")
              .join(latest_review(reviews), "order_id", "left")
              .join(fx, "order_purchase_date", "left")
              .join(wx, ["_state", "order_purchase_date"], "left"))
    zero = F.lit(0).cast("decimal(12,2)")
    product = F.coalesce(F.col("total_product_value"), zero).cast("decimal(12,2)")
    freight = F.coalesce(F.col("total_freight_value"), zero).cast("decimal(12,2)")
    total = (product + freight).cast("decimal(12,2)")
    usd = F.when(F.col("_rate") > 0, F.round(total * F.col("_rate"), 2)).cast("decimal(12,2)")
    return joined.select(
        "order_id", "customer_key", date_key(F.col("order_purchase_date")).alias("order_date_key"),
        "order_status",
        F.coalesce("total_items", F.lit(0)).cast("bigint").alias("total_items"),
        product.alias("total_product_value"), freight.alias("total_freight_value"),
        total.alias("total_order_value"), usd.alias("total_order_value_usd"),
        "payment_type",
        F.coalesce("payment_installments", F.lit(1)).cast("int").alias("payment_installments"),
        F.col("delivery_days_actual").alias("delivery_days"),
        F.coalesce("is_late_delivery", F.lit(False)).alias("is_late"),
        F.col("review_score").cast("int").alias("review_score"),
        "weather_category", "temperature_max",
        F.coalesce("_rainy", F.lit(False)).alias("is_rainy"))


def fact_orders(orders: DataFrame, customer_dim: DataFrame, items: DataFrame,
                payments: DataFrame, reviews: DataFrame, rates: DataFrame,
                weather: DataFrame) -> DataFrame:
    """Order fact: totals, main payment, latest review, purchase-day weather and USD value."""
    base = order_fact_rows(orders, customer_dim, items, payments, reviews, rates, weather)
    return base.join(rank_keys(orders, "order_id", "order_key"), "order_id").select("order_key", *base.columns)


def fact_order_items(items: DataFrame, order_fact: DataFrame, seller_dim: DataFrame,
                     product_dim: DataFrame) -> DataFrame:
    """Order-line fact with order, customer, seller, product and date keys.

    Of the other tables only the natural and surrogate keys are read.
    """
    ok = order_fact.select("order_id", "order_key", "customer_key", "order_date_key")
    return (items.join(ok, "order_id", "left")
            .join(seller_dim.select("seller_id", "seller_key"), "seller_id", "left")
            .join(product_dim.select("product_id", "product_key"), "product_id", "left")
            .select("order_id", "order_item_id", "order_key", "customer_key", "seller_key",
                    "product_key", "order_date_key", "price", "freight_value", "item_total"))


def fact_sales(items: DataFrame, orders: DataFrame, rates: DataFrame) -> DataFrame:
    """Sales fact at line grain (lines whose order exists) in BRL and USD."""
    od = orders.select("order_id", "order_purchase_date")
    fx = rates.select(F.col("rate_date").alias("order_purchase_date"),
                      F.col("exchange_rate").alias("usd_rate"))
    rate = F.col("usd_rate")
    return (items.join(od, "order_id").join(fx, "order_purchase_date", "left")
            .select("order_id", "order_item_id",
                    date_key(F.col("order_purchase_date")).alias("order_date_key"),
                    F.col("price").alias("price_brl"), F.col("freight_value").alias("freight_brl"),
                    F.col("item_total").alias("total_brl"), "usd_rate",
                    F.round(F.col("price") * rate, 2).cast("decimal(10,2)").alias("price_usd"),
                    F.round(F.col("item_total") * rate, 2).cast("decimal(10,2)").alias("total_usd")))


def deal_with_lead(deals: DataFrame, leads: DataFrame) -> DataFrame:
    """Deals whose lead exists, with the lead's first contact date and days to close."""
    return (deals.join(leads.select("mql_id", "first_contact_date"), "mql_id")
            .withColumn("days_to_close",
                        F.datediff(F.to_date("won_date"), F.col("first_contact_date"))))


def fact_marketing_funnel(deals: DataFrame, leads: DataFrame) -> DataFrame:
    """Closed-deal fact with reps, days to close and date keys."""
    return deal_with_lead(deals, leads).select(
        "mql_id", date_key(F.col("first_contact_date")).alias("first_contact_date_key"),
        date_key(F.col("won_date")).alias("won_date_key"), "sdr_id", "sr_id", "seller_id",
        F.coalesce("business_segment", F.lit("Unknown")).alias("business_segment"),
        "lead_type", F.col("days_to_close").cast("int").alias("days_to_close"),
        "declared_monthly_revenue")


def seller_sales(items: DataFrame, orders: DataFrame) -> DataFrame:
    """Per seller: distinct dated orders, revenue and first order date of its lines."""
    dated = items.join(orders.filter(F.col("order_purchase_date").isNotNull())
                       .select("order_id", "order_purchase_date"), "order_id")
    return dated.groupBy("seller_id").agg(
        F.count_distinct("order_id").alias("total_orders"),
        F.sum("item_total").alias("total_revenue"),
        F.min("order_purchase_date").alias("first_order_date"))


def bridge_marketing_funnel(leads: DataFrame, deals: DataFrame, seller_dim: DataFrame, items: DataFrame,
                            orders: DataFrame, keys: DataFrame | None = None) -> DataFrame:
    """Every lead linked to its deal, signed seller and that seller's sales."""
    d = deals.select("mql_id", "won_date", "business_segment", "lead_type",
                     "declared_monthly_revenue", "seller_id", F.lit(True).alias("_deal"))
    items = items.join(d.select("seller_id").distinct(), "seller_id", "left_semi")  # sales of other sellers are not asked for
    base = (leads.select("mql_id", "first_contact_date", "origin")
            .join(d, "mql_id", "left")
            .join(seller_dim.select("seller_id", "seller_key"), "seller_id", "left")
            .join(seller_sales(items, orders), "seller_id", "left"))
    out = base.select(
        "mql_id", "first_contact_date", "origin",
        F.coalesce("_deal", F.lit(False)).alias("is_converted"),
        "won_date",
        F.datediff(F.to_date("won_date"), F.col("first_contact_date")).cast("int")
        .alias("days_to_conversion"),
        "business_segment", "lead_type", "declared_monthly_revenue", "seller_key", "seller_id",
        F.coalesce("total_orders", F.lit(0)).cast("bigint").alias("total_orders"),
        F.coalesce("total_revenue", F.lit(0)).cast("decimal(14,2)").alias("total_revenue"),
        "first_order_date")
    keyed = _keyed(out, "mql_id", "funnel_key", keys)
    return keyed.select("funnel_key", *out.columns)


def dim_customer_history(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Every person's successive addresses with the time from which and until which each was valid.

    A new period begins when a purchase names another zip code than the one before it.  Of several purchases
    at one moment the one with the greatest order_id decides; all of them count.
    """
    address = ["customer_zip_code_prefix", "customer_city", "customer_state"]
    bought = orders.select("order_id", "customer_id", F.col("order_purchase_timestamp").alias("valid_from")).filter("valid_from is not null")
    moments = (bought.join(customers.select("customer_id", "customer_unique_id", *address), "customer_id")
               .groupBy("customer_unique_id", "valid_from")
               .agg(F.max_by(F.struct(*address), "order_id").alias("address"), F.count(F.lit(1)).alias("orders"))
               .withColumn("last", F.col("valid_from")).withColumn("zip", F.col("address.customer_zip_code_prefix")))
    periods = merged_runs(
        moments, ["customer_unique_id"], "valid_from", lambda previous: ~F.col("zip").eqNullSafe(previous("zip")),
        [F.min("valid_from").alias("valid_from"), F.max_by("address", "last").alias("address"), F.max("last").alias("last"),
         F.max("zip").alias("zip"), F.sum("orders").alias("orders")])
    until = F.lead("valid_from").over(Window.partitionBy("customer_unique_id").orderBy("valid_from"))
    return periods.withColumn("valid_to", until).select(
        "customer_unique_id", "valid_from", "valid_to", F.col("valid_to").isNull().alias("is_current"), "address.*", "orders")


# ---------------------------------------------------------------- reference SQL (DuckDB)
# The gold rules restated over the silver reference SQL (see silver.with_silver_sql).

def _region_sql(col: str) -> str:
    from mercato.functions.lookups import REGIONS
    arms = " ".join(f"WHEN {col} IN ({', '.join(repr(c) for c in codes)}) THEN '{region}'"
                    for region, codes in REGIONS.items())
    return f"CASE {arms} ELSE 'Unknown' END"


def _state_name_sql(col: str) -> str:
    from mercato.functions.lookups import STATE_NAMES
    arms = " ".join(f"WHEN {col} = '{code}' THEN '{name}'" for code, name in STATE_NAMES.items())
    return f"CASE {arms} ELSE 'Unknown' END"


DIM_GEOGRAPHY_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY zip_code_prefix) AS BIGINT) AS geography_key,
       zip_code_prefix, city, state, {_state_name_sql("state")} AS state_name,
       {_region_sql("state")} AS region, latitude, longitude
FROM silver_geolocation
"""

DIM_CUSTOMER_SQL = f"""
WITH geo AS (SELECT zip_code_prefix,
                    CAST(row_number() OVER (ORDER BY zip_code_prefix) AS BIGINT) AS geography_key
             FROM silver_geolocation)
SELECT CAST(row_number() OVER (ORDER BY c.customer_id) AS BIGINT) AS customer_key,
       c.customer_id, c.customer_unique_id, c.customer_zip_code_prefix AS zip_code_prefix,
       c.customer_city AS city, c.customer_state AS state,
       {_region_sql("c.customer_state")} AS region, g.geography_key
FROM silver_customers c LEFT JOIN geo g ON c.customer_zip_code_prefix = g.zip_code_prefix
"""

DIM_PRODUCT_SQL = """
SELECT CAST(row_number() OVER (ORDER BY p.product_id) AS BIGINT) AS product_key, p.product_id,
       p.product_category_name AS product_category_pt,
       coalesce(t.product_category_name_english, 'unknown') AS product_category_en,
       p.product_weight_g, p.product_volume_cm3,
       CASE WHEN p.product_weight_g IS NULL THEN 'Unknown' WHEN p.product_weight_g < 500 THEN 'Light'
            WHEN p.product_weight_g < 2000 THEN 'Medium' ELSE 'Heavy' END AS weight_category,
       CASE WHEN p.product_volume_cm3 IS NULL THEN 'Unknown'
            WHEN p.product_volume_cm3 < 1000 THEN 'Small'
            WHEN p.product_volume_cm3 < 10000 THEN 'Medium' ELSE 'Large' END AS size_category
FROM silver_products p
LEFT JOIN silver_category_translation t ON lower(p.product_category_name) = t.product_category_name
"""

DIM_SELLER_SQL = f"""
WITH geo AS (SELECT zip_code_prefix,
                    CAST(row_number() OVER (ORDER BY zip_code_prefix) AS BIGINT) AS geography_key
             FROM silver_geolocation),
firsts AS (SELECT d.seller_id, l.origin, d.won_date,
                  row_number() OVER (PARTITION BY d.seller_id
                                     ORDER BY d.won_date NULLS LAST, d.mql_id) AS rn
           FROM silver_closed_deals d LEFT JOIN silver_leads l ON d.mql_id = l.mql_id
           WHERE d.seller_id IS NOT NULL)
SELECT CAST(row_number() OVER (ORDER BY s.seller_id) AS BIGINT) AS seller_key, s.seller_id,
       s.seller_zip_code_prefix AS zip_code_prefix, s.seller_city AS city,
       s.seller_state AS state, {_region_sql("s.seller_state")} AS region, g.geography_key,
       f.seller_id IS NOT NULL AS is_from_marketing, f.origin AS lead_origin,
       f.won_date AS lead_won_date
FROM silver_sellers s LEFT JOIN geo g ON s.seller_zip_code_prefix = g.zip_code_prefix
LEFT JOIN firsts f ON s.seller_id = f.seller_id AND f.rn = 1
"""

DIM_MQL_SQL = """
SELECT CAST(row_number() OVER (ORDER BY mql_id) AS BIGINT) AS mql_key, mql_id,
       first_contact_date, CAST(strftime(first_contact_date, '%Y%m%d') AS INTEGER)
           AS first_contact_date_key,
       landing_page_id, origin, coalesce(origin, 'Unknown') AS origin_category
FROM silver_leads
"""

FACT_MARKETING_FUNNEL_SQL = """
SELECT d.mql_id, CAST(strftime(l.first_contact_date, '%Y%m%d') AS INTEGER) AS first_contact_date_key,
       CAST(strftime(d.won_date, '%Y%m%d') AS INTEGER) AS won_date_key, d.sdr_id, d.sr_id,
       d.seller_id, coalesce(d.business_segment, 'Unknown') AS business_segment, d.lead_type,
       CAST(CAST(d.won_date AS DATE) - l.first_contact_date AS INTEGER) AS days_to_close,
       d.declared_monthly_revenue
FROM silver_closed_deals d JOIN silver_leads l ON d.mql_id = l.mql_id
"""

DIM_CUSTOMER_UNIQUE_SQL = f"""
WITH per_customer AS (
  SELECT customer_id, count(*) AS orders, min(order_purchase_date) AS first_order_date,
         max(order_purchase_date) AS last_order_date,
         max(order_purchase_timestamp) AS last_purchase
  FROM silver_orders GROUP BY 1),
rows AS (SELECT c.*, p.orders, p.first_order_date, p.last_order_date, p.last_purchase,
                row_number() OVER (PARTITION BY c.customer_unique_id
                                   ORDER BY p.last_purchase DESC NULLS LAST, c.customer_id) AS rn
         FROM silver_customers c LEFT JOIN per_customer p ON c.customer_id = p.customer_id),
person AS (SELECT customer_unique_id, count(DISTINCT customer_id) AS customer_ids,
                  CAST(coalesce(sum(orders), 0) AS BIGINT) AS orders,
                  min(first_order_date) AS first_order_date,
                  max(last_order_date) AS last_order_date
           FROM rows GROUP BY 1)
SELECT CAST(row_number() OVER (ORDER BY p.customer_unique_id) AS BIGINT) AS customer_unique_key,
       p.customer_unique_id, p.customer_ids, p.orders, p.first_order_date, p.last_order_date,
       r.customer_zip_code_prefix AS zip_code_prefix, r.customer_city AS city,
       r.customer_state AS state, {_region_sql("r.customer_state")} AS region
FROM person p JOIN rows r ON p.customer_unique_id = r.customer_unique_id AND r.rn = 1
"""

BRIDGE_MARKETING_FUNNEL_SQL = """
WITH seller_keys AS (SELECT seller_id,
                            CAST(row_number() OVER (ORDER BY seller_id) AS BIGINT) AS seller_key
                     FROM silver_sellers),
sales AS (SELECT i.seller_id, count(DISTINCT i.order_id) AS total_orders,
                 sum(i.item_total) AS total_revenue, min(o.order_purchase_date) AS first_order_date
          FROM silver_order_items i JOIN silver_orders o ON i.order_id = o.order_id
          WHERE o.order_purchase_date IS NOT NULL GROUP BY 1)
SELECT CAST(row_number() OVER (ORDER BY l.mql_id) AS BIGINT) AS funnel_key, l.mql_id,
       l.first_contact_date, l.origin, d.mql_id IS NOT NULL AS is_converted, d.won_date,
       CAST(CAST(d.won_date AS DATE) - l.first_contact_date AS INTEGER) AS days_to_conversion,
       d.business_segment, d.lead_type, d.declared_monthly_revenue, k.seller_key, d.seller_id,
       CAST(coalesce(s.total_orders, 0) AS BIGINT) AS total_orders,
       CAST(coalesce(s.total_revenue, 0) AS DECIMAL(14,2)) AS total_revenue, s.first_order_date
FROM silver_leads l LEFT JOIN silver_closed_deals d ON l.mql_id = d.mql_id
LEFT JOIN seller_keys k ON d.seller_id = k.seller_id
LEFT JOIN sales s ON d.seller_id = s.seller_id
"""

DIM_LOCATION_WEATHER_SQL = f"""
SELECT state, {_region_sql("state")} AS region, count(*) AS days,
       round(avg(temperature_mean), 2) AS avg_temp,
       round(avg(coalesce(precipitation, 0)), 2) AS avg_precipitation,
       round(100.0 * count(*) FILTER (WHERE is_rainy) / count(*), 2) AS rainy_days_pct
FROM silver_weather GROUP BY state
"""

FACT_SALES_SQL = """
SELECT i.order_id, i.order_item_id,
       CAST(strftime(o.order_purchase_date, '%Y%m%d') AS INTEGER) AS order_date_key,
       i.price AS price_brl, i.freight_value AS freight_brl, i.item_total AS total_brl,
       r.exchange_rate AS usd_rate,
       CAST(round(i.price * r.exchange_rate, 2) AS DECIMAL(10,2)) AS price_usd,
       CAST(round(i.item_total * r.exchange_rate, 2) AS DECIMAL(10,2)) AS total_usd
FROM silver_order_items i JOIN silver_orders o ON i.order_id = o.order_id
LEFT JOIN silver_currency_rates r ON r.rate_date = o.order_purchase_date
"""

DIM_DATE_SQL = """
WITH days AS (SELECT CAST(unnest(generate_series(DATE '2016-01-01', DATE '2018-12-31',
                                                  INTERVAL 1 DAY)) AS DATE) AS full_date),
h AS (SELECT holiday_date, string_agg(name, ', ' ORDER BY name) AS holiday_name
      FROM silver_holidays GROUP BY 1)
SELECT CAST(strftime(d.full_date, '%Y%m%d') AS INTEGER) AS date_key, d.full_date,
       year(d.full_date) AS year, quarter(d.full_date) AS quarter,
       'Q' || quarter(d.full_date) AS quarter_name, month(d.full_date) AS month,
       monthname(d.full_date) AS month_name, weekofyear(d.full_date) AS week_of_year,
       day(d.full_date) AS day_of_month, dayofweek(d.full_date) AS day_of_week,
       dayname(d.full_date) AS day_name, dayofweek(d.full_date) IN (0, 6) AS is_weekend,
       h.holiday_date IS NOT NULL AS is_holiday, h.holiday_name, r.exchange_rate AS usd_exchange_rate
FROM days d LEFT JOIN h ON d.full_date = h.holiday_date
LEFT JOIN silver_currency_rates r ON d.full_date = r.rate_date
"""

DIM_DATE_ENRICHED_SQL = f"""
SELECT date_key, full_date, is_weekend, is_holiday, holiday_name, usd_exchange_rate
FROM ({DIM_DATE_SQL}) dates
"""

FACT_ORDERS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY o.order_id) AS BIGINT) AS order_key, o.order_id,
       ck.customer_key, CAST(strftime(o.order_purchase_date, '%Y%m%d') AS INTEGER) AS order_date_key,
       o.order_status, CAST(coalesce(t.n, 0) AS BIGINT) AS total_items,
       CAST(coalesce(t.p, 0) AS DECIMAL(12,2)) AS total_product_value,
       CAST(coalesce(t.f, 0) AS DECIMAL(12,2)) AS total_freight_value,
       CAST(coalesce(t.p, 0) + coalesce(t.f, 0) AS DECIMAL(12,2)) AS total_order_value,
       CASE WHEN r.exchange_rate > 0
            THEN CAST(round(CAST(coalesce(t.p, 0) + coalesce(t.f, 0) AS DECIMAL(12,2))
                            * r.exchange_rate, 2) AS DECIMAL(12,2)) END AS total_order_value_usd,
       pay.payment_type, CAST(coalesce(pay.payment_installments, 1) AS INTEGER) AS payment_installments,
       o.delivery_days_actual AS delivery_days, coalesce(o.is_late_delivery, false) AS is_late,
       rev.review_score, w.weather_category, w.temperature_max,
       coalesce(w.is_rainy, false) AS is_rainy
FROM silver_orders o
LEFT JOIN (SELECT customer_id, customer_state,
                  CAST(row_number() OVER (ORDER BY customer_id) AS BIGINT) AS customer_key
           FROM silver_customers) ck ON o.customer_id = ck.customer_id
LEFT JOIN (SELECT order_id, count(*) AS n, sum(price) AS p, sum(freight_value) AS f
           FROM silver_order_items GROUP BY 1) t ON o.order_id = t.order_id
LEFT JOIN (SELECT order_id, payment_type, payment_installments,
                  row_number() OVER (PARTITION BY order_id
                                     ORDER BY payment_value DESC, payment_sequential) AS rn
           FROM silver_payments) pay ON o.order_id = pay.order_id AND pay.rn = 1
LEFT JOIN (SELECT order_id, review_score,
                  row_number() OVER (PARTITION BY order_id
                                     ORDER BY review_creation_date IS NULL DESC,
                                              review_creation_date DESC, review_id DESC) AS rn
           FROM silver_reviews) rev ON o.order_id = rev.order_id AND rev.rn = 1
LEFT JOIN silver_currency_rates r ON r.rate_date = o.order_purchase_date
LEFT JOIN silver_weather w ON w.state = ck.customer_state AND w.weather_date = o.order_purchase_date
"""

FACT_ORDER_ITEMS_SQL = f"""
WITH fact_orders AS ({FACT_ORDERS_SQL})
SELECT i.order_id, i.order_item_id, f.order_key, f.customer_key, s.seller_key, p.product_key,
       f.order_date_key, i.price, i.freight_value, i.item_total
FROM silver_order_items i LEFT JOIN fact_orders f ON i.order_id = f.order_id
LEFT JOIN (SELECT seller_id, CAST(row_number() OVER (ORDER BY seller_id) AS BIGINT) AS seller_key
           FROM silver_sellers) s ON i.seller_id = s.seller_id
LEFT JOIN (SELECT product_id, CAST(row_number() OVER (ORDER BY product_id) AS BIGINT) AS product_key
           FROM silver_products) p ON i.product_id = p.product_id
"""

DIM_CUSTOMER_HISTORY_SQL = """
WITH p AS (SELECT c.*, o.order_id, o.order_purchase_timestamp AS sold,
                  row_number() OVER (PARTITION BY customer_unique_id, o.order_purchase_timestamp ORDER BY o.order_id DESC) = 1 AS decides
           FROM silver_orders o JOIN silver_customers c USING (customer_id) WHERE o.order_purchase_timestamp IS NOT NULL),
d AS (SELECT *, lag(order_id) OVER w IS NULL OR customer_zip_code_prefix IS DISTINCT FROM lag(customer_zip_code_prefix) OVER w AS fresh
      FROM p WHERE decides WINDOW w AS (PARTITION BY customer_unique_id ORDER BY sold)),
r AS (SELECT *, sum(fresh::INT) OVER (PARTITION BY customer_unique_id ORDER BY sold) AS run FROM d),
t AS (SELECT customer_unique_id, min(sold) AS valid_from, any_value(customer_zip_code_prefix) AS customer_zip_code_prefix,
             arg_max(customer_city, sold) AS customer_city, arg_max(customer_state, sold) AS customer_state FROM r GROUP BY customer_unique_id, run),
v AS (SELECT *, lead(valid_from) OVER (PARTITION BY customer_unique_id ORDER BY valid_from) AS valid_to FROM t)
SELECT v.customer_unique_id, valid_from, valid_to, valid_to IS NULL AS is_current, v.customer_zip_code_prefix, v.customer_city, v.customer_state,
       count(*) AS orders
FROM v JOIN p ON p.customer_unique_id = v.customer_unique_id AND sold >= valid_from AND (valid_to IS NULL OR sold < valid_to)
GROUP BY ALL
"""

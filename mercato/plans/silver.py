"""Silver layer: raw text extracts -> typed, cleaned, one row per key.

Every build is a pure function from the raw DataFrame(s) to the silver
DataFrame.  Shared rules: "blank" means NULL or empty after trimming; keys are
trimmed and rows with a blank key are quarantined (see :func:`quarantined_orders`);
when several rows share a key, an explicit ordering picks the survivor and the
remaining columns break any tie, so the result never depends on row order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mercato.functions.calendar import day_of_week, parse_date, parse_timestamp, whole_days
from mercato.functions.lookups import weather_category_of
from mercato.functions.numbers import decimal_text, int_text
from mercato.functions.text import clean, flag_from_words, pad_zip, title_words
from mercato.operators.dedup import all_columns_desc, first_per_key
from mercato.sources.api import currency_rate_rows, holiday_rows, weather_rows

ORDER_TIMESTAMPS = ["order_purchase_timestamp", "order_approved_at",
                    "order_delivered_carrier_date", "order_delivered_customer_date",
                    "order_estimated_delivery_date"]

REVIEW_ERROR = "Invalid review_score: must be 1-5"


def _ts_out(df: DataFrame, cols) -> DataFrame:
    """Publish wall-clock timestamps as Spark ``timestamp`` columns."""
    return df.select([F.col(c).cast("timestamp").alias(c) if c in cols else F.col(c)
                      for c in df.columns])


# ---------------------------------------------------------------- orders

def typed_orders(raw: DataFrame) -> DataFrame:
    """Raw orders with trimmed keys, normalised status and parsed timestamps (all rows)."""
    return raw.select(
        F.trim("order_id").alias("order_id"),
        F.trim("customer_id").alias("customer_id"),
        F.lower(F.trim("order_status")).alias("order_status"),
        *[parse_timestamp(c).alias(c) for c in ORDER_TIMESTAMPS])


def order_survivor_order():
    """Ordering that picks the surviving row among rows of one order_id."""
    return ([F.col("order_purchase_timestamp").desc_nulls_last(),
             F.col("order_approved_at").desc_nulls_last()]
            + [F.col(c).desc_nulls_last() for c in
               ["order_delivered_carrier_date", "order_delivered_customer_date",
                "order_estimated_delivery_date", "order_status", "customer_id"]])


def derive_order_columns(df: DataFrame) -> DataFrame:
    """Purchase date, delivery flags and whole-day counts of typed orders."""
    purchase = F.col("order_purchase_timestamp")
    delivered = F.col("order_delivered_customer_date")
    estimated = F.col("order_estimated_delivery_date")
    return df.select(
        "order_id", "customer_id", "order_status", *ORDER_TIMESTAMPS,
        F.to_date(purchase).alias("order_purchase_date"),
        (F.col("order_status") == "delivered").alias("is_delivered"),
        F.when(delivered.isNotNull() & estimated.isNotNull(), delivered > estimated)
        .alias("is_late_delivery"),
        whole_days(purchase, delivered).alias("delivery_days_actual"),
        whole_days(purchase, estimated).alias("delivery_days_estimated"))


def silver_orders(raw: DataFrame) -> DataFrame:
    """One row per trimmed, non-blank order_id with delivery flags and day counts."""
    typed = typed_orders(raw).filter(F.col("order_id") != "")
    latest = first_per_key(typed, ["order_id"], order_survivor_order())
    return order_columns(latest)


def order_columns(latest: DataFrame) -> DataFrame:
    """The silver columns of typed orders, one row for each order."""
    return _ts_out(derive_order_columns(latest), ORDER_TIMESTAMPS)


def quarantined_orders(raw: DataFrame) -> DataFrame:
    """Raw order rows whose order_id is blank; they never reach silver."""
    return raw.filter(F.col("order_id").isNull() | (F.trim("order_id") == ""))


# ---------------------------------------------------------------- order lines

ITEM_AMOUNTS, PAYMENT_AMOUNTS = ["price", "freight_value"], ["payment_value"]


def amount(c: str) -> Column:
    """Decimal amount of a text column: 0.00 for blanks, NULL for what is no amount."""
    return F.when(clean(c).isNull(), F.lit(0).cast("decimal(10,2)")).otherwise(decimal_text(c))


def bad_amounts(raw: DataFrame, amounts: list[str]) -> DataFrame:
    """Raw rows of which an amount is malformed or too large; ``reason`` names the columns.

    They never reach silver: any other value in their place would falsify the sums.
    """
    reason = F.concat_ws(", ", *[F.when(amount(c).isNull(), F.lit(f"{c} is not an amount")) for c in amounts])
    return raw.withColumn("reason", reason).filter(F.col("reason") != "")


def typed_order_items(raw: DataFrame) -> DataFrame:
    price, freight = map(amount, ITEM_AMOUNTS)
    return raw.select(
        F.trim("order_id").alias("order_id"),
        int_text("order_item_id").alias("order_item_id"),
        F.trim("product_id").alias("product_id"),
        F.trim("seller_id").alias("seller_id"),
        parse_timestamp("shipping_limit_date").alias("shipping_limit_date"),
        price.alias("price"), freight.alias("freight_value"))


def silver_order_items(raw: DataFrame) -> DataFrame:
    """One row per (order_id, order_item_id); decimal price, freight and line total."""
    typed = valid_order_items(raw)
    return derive_item_columns(first_per_key(typed, ["order_id", "order_item_id"], item_survivor_order()))


def valid_order_items(raw: DataFrame) -> DataFrame:
    """Typed lines with a key and usable amounts."""
    return typed_order_items(raw).filter((F.col("order_id") != "") & F.col("order_item_id").isNotNull()
                                         & F.col("price").isNotNull() & F.col("freight_value").isNotNull())


def item_survivor_order() -> list[Column]:
    """The greater price first; the other columns make the order total."""
    return [F.col(c).desc_nulls_last() for c in
            ("price", "freight_value", "product_id", "seller_id", "shipping_limit_date")]


def derive_item_columns(lines: DataFrame) -> DataFrame:
    total = (F.col("price") + F.col("freight_value")).cast("decimal(10,2)")
    return _ts_out(lines.withColumn("item_total", total), ["shipping_limit_date"])


# ---------------------------------------------------------------- payments

def silver_payments(raw: DataFrame) -> DataFrame:
    """One row per (order_id, payment_sequential) with normalised type and defaults."""
    installments = F.when(clean("payment_installments").isNull(), F.lit(1)) \
        .otherwise(int_text("payment_installments"))
    typed = raw.select(
        F.trim("order_id").alias("order_id"),
        int_text("payment_sequential").alias("payment_sequential"),
        F.lower(F.trim("payment_type")).alias("payment_type"),
        installments.alias("payment_installments"),
        amount("payment_value").alias("payment_value"))
    typed = typed.filter((F.col("order_id") != "") & F.col("payment_sequential").isNotNull()
                         & F.col("payment_value").isNotNull())
    latest = first_per_key(typed, ["order_id", "payment_sequential"],
                           all_columns_desc(typed, ["order_id", "payment_sequential"]))
    return latest.withColumn("is_single_payment", F.col("payment_installments") == 1)


# ---------------------------------------------------------------- reviews

def typed_reviews(raw: DataFrame) -> DataFrame:
    """Raw reviews with trimmed ids, parsed dates and the integer raw score (all rows)."""
    def text_or_null(c):
        return F.when(F.trim(F.col(c)) != "", F.col(c))
    return raw.select(
        F.trim("review_id").alias("review_id"),
        F.trim("order_id").alias("order_id"),
        F.trim("review_score").alias("score_text"),
        int_text("review_score").alias("raw_score"),
        text_or_null("review_comment_title").alias("review_comment_title"),
        text_or_null("review_comment_message").alias("review_comment_message"),
        F.md5(F.concat_ws("\x01", "review_comment_title", "review_comment_message")).alias("text_hash"),
        parse_timestamp("review_creation_date").alias("review_creation_date"),
        parse_timestamp("review_answer_timestamp").alias("review_answer_timestamp"))


def review_survivor_order():
    """Newest answer first (NULL last), then greater order_id, then greater score text.

    A hash stands in for the free text, so that texts travel only where they are asked for.
    """
    return [F.col("review_answer_timestamp").desc_nulls_last(),
            F.col("order_id").desc_nulls_last(),
            F.col("score_text").desc_nulls_last(),
            F.col("review_creation_date").desc_nulls_last(),
            F.col("text_hash").desc_nulls_last()]


def derive_review_columns(df: DataFrame) -> DataFrame:
    raw = F.col("raw_score")
    valid = raw.between(1, 5)
    return df.select(
        "review_id", "order_id",
        F.when(valid, raw).alias("review_score"),
        "review_comment_title", "review_comment_message",
        F.col("review_creation_date").cast("timestamp").alias("review_creation_date"),
        F.col("review_answer_timestamp").cast("timestamp").alias("review_answer_timestamp"),
        F.col("review_comment_message").isNotNull().alias("has_comment"),
        (raw >= 4).alias("is_positive"),
        (raw <= 2).alias("is_negative"),
        valid.alias("dwh_is_valid"),
        F.when(~valid, F.lit(REVIEW_ERROR)).alias("dwh_error_message"))


def silver_reviews(raw: DataFrame) -> DataFrame:
    """Newest answer of each review_id with validated score and comment/sentiment flags."""
    typed = typed_reviews(raw).filter(F.col("review_id") != "")
    latest = first_per_key(typed, ["review_id"], review_survivor_order())
    return derive_review_columns(latest)


# ---------------------------------------------------------------- customers, sellers

def silver_customers(raw: DataFrame) -> DataFrame:
    """One row per trimmed customer_id: padded zip, title-case city, upper-case state."""
    typed = raw.select(
        F.trim("customer_id").alias("customer_id"),
        F.trim("customer_unique_id").alias("customer_unique_id"),
        pad_zip("customer_zip_code_prefix").alias("customer_zip_code_prefix"),
        title_words("customer_city").alias("customer_city"),
        F.upper(F.trim("customer_state")).alias("customer_state"))
    typed = typed.filter(F.col("customer_id") != "")
    return first_per_key(typed, ["customer_id"], all_columns_desc(typed, ["customer_id"]))


def silver_sellers(raw: DataFrame) -> DataFrame:
    """One row per trimmed seller_id: padded zip, title-case city, upper-case state."""
    typed = raw.select(
        F.trim("seller_id").alias("seller_id"),
        pad_zip("seller_zip_code_prefix").alias("seller_zip_code_prefix"),
        title_words("seller_city").alias("seller_city"),
        F.upper(F.trim("seller_state")).alias("seller_state"))
    typed = typed.filter(F.col("seller_id") != "")
    return first_per_key(typed, ["seller_id"], all_columns_desc(typed, ["seller_id"]))


# ---------------------------------------------------------------- products, categories

def silver_products(raw: DataFrame) -> DataFrame:
    """Typed products with corrected column names, volume and a dimensions flag."""
    dims = ["product_length_cm", "product_height_cm", "product_width_cm"]
    typed = raw.select(
        F.trim("product_id").alias("product_id"),
        clean("product_category_name").alias("product_category_name"),
        int_text("product_name_lenght").alias("product_name_length"),
        int_text("product_description_lenght").alias("product_description_length"),
        int_text("product_photos_qty").alias("product_photos_qty"),
        decimal_text("product_weight_g").alias("product_weight_g"),
        *[decimal_text(c).alias(c) for c in dims])
    typed = typed.filter(F.col("product_id") != "")
    latest = first_per_key(typed, ["product_id"], all_columns_desc(typed, ["product_id"]))
    volume = F.round(F.col(dims[0]) * F.col(dims[1]) * F.col(dims[2]), 2).cast("decimal(18,2)")
    has_dims = F.col(dims[0]).isNotNull() & F.col(dims[1]).isNotNull() & F.col(dims[2]).isNotNull()
    return latest.withColumn("product_volume_cm3", volume).withColumn("has_dimensions", has_dims)


def silver_category_translation(raw: DataFrame) -> DataFrame:
    """One row per lower-cased trimmed Portuguese name; the smaller English name wins."""
    typed = raw.select(F.lower(F.trim("product_category_name")).alias("product_category_name"),
                       F.lower(F.trim("product_category_name_english"))
                       .alias("product_category_name_english"))
    return (typed.filter(F.col("product_category_name") != "")
            .groupBy("product_category_name")
            .agg(F.min("product_category_name_english").alias("product_category_name_english")))


# ---------------------------------------------------------------- geolocation

def silver_geolocation(raw: DataFrame) -> DataFrame:
    """One row per padded zip prefix: mean coordinates, most common city and state.

    Every raw row counts (repeats included); a mean beyond three digits is no coordinate and gives NULL.  The aggregation is partial on
    the map side, so a downtown zip holding a large share of all rows is
    reduced inside each input task before the shuffle.
    """
    def coord(c):
        return F.round(F.trim(F.col(c)).try_cast("decimal(38,12)"), 6)
    typed = raw.select(
        pad_zip("geolocation_zip_code_prefix").alias("zip_code_prefix"),
        coord("geolocation_lat").alias("lat"), coord("geolocation_lng").alias("lng"),
        title_words("geolocation_city").alias("city"),
        F.upper(F.trim("geolocation_state")).alias("state"))
    return (typed.filter(F.col("zip_code_prefix").isNotNull())
            .groupBy("zip_code_prefix")
            .agg(F.round(F.avg("lat"), 6).try_cast("decimal(9,6)").alias("latitude"),
                 F.round(F.avg("lng"), 6).try_cast("decimal(9,6)").alias("longitude"),
                 F.mode("city", deterministic=True).alias("city"),
                 F.mode("state", deterministic=True).alias("state")))


# ---------------------------------------------------------------- marketing

def silver_leads(raw: DataFrame) -> DataFrame:
    """One row per trimmed mql_id: contact date, landing page and lower-case origin."""
    typed = raw.select(
        F.trim("mql_id").alias("mql_id"),
        parse_date("first_contact_date").alias("first_contact_date"),
        clean("landing_page_id").alias("landing_page_id"),
        F.lower(clean("origin")).alias("origin"))
    typed = typed.filter(F.col("mql_id") != "")
    return first_per_key(typed, ["mql_id"], all_columns_desc(typed, ["mql_id"]))


def silver_closed_deals(raw: DataFrame) -> DataFrame:
    """One row per trimmed mql_id with typed won date, flags and declared figures."""
    lowered = ["business_segment", "lead_type", "lead_behaviour_profile"]
    typed = raw.select(
        F.trim("mql_id").alias("mql_id"),
        clean("seller_id").alias("seller_id"),
        clean("sdr_id").alias("sdr_id"),
        clean("sr_id").alias("sr_id"),
        parse_timestamp("won_date").alias("won_date"),
        *[F.lower(clean(c)).alias(c) for c in lowered],
        flag_from_words("has_company").alias("has_company"),
        flag_from_words("has_gtin").alias("has_gtin"),
        F.lower(clean("average_stock")).alias("average_stock"),
        F.lower(clean("business_type")).alias("business_type"),
        decimal_text("declared_product_catalog_size", 12, 2).alias("declared_product_catalog_size"),
        decimal_text("declared_monthly_revenue", 14, 2).alias("declared_monthly_revenue"))
    typed = typed.filter(F.col("mql_id") != "")
    latest = first_per_key(typed, ["mql_id"], all_columns_desc(typed, ["mql_id"]))
    out = latest.withColumn("has_seller_id", F.col("seller_id").isNotNull())
    return _ts_out(out, ["won_date"])


# ---------------------------------------------------------------- API tables

def silver_currency_rates(payloads: DataFrame) -> DataFrame:
    """One BRL->USD rate per date; the latest successful response wins an overlap."""
    rows = currency_rate_rows(payloads).filter(
        F.col("rate_date").isNotNull() & (F.col("usd_rate") > 0))
    latest = first_per_key(rows, ["rate_date"],
                           [F.col("fetched_at").desc_nulls_last(), F.col("payload_id").desc()])
    rate = F.round(F.col("usd_rate"), 6).cast("decimal(10,6)")
    inverse = F.round(F.lit(1).cast("decimal(38,18)") / F.col("exchange_rate"), 6)
    return (latest.select("rate_date", F.lit("BRL").alias("base_currency"),
                          F.lit("USD").alias("target_currency"), rate.alias("exchange_rate"))
            .withColumn("rate_inverse", inverse.cast("decimal(10,6)")))


def silver_holidays(payloads: DataFrame) -> DataFrame:
    """One typed row per (holiday_date, local_name) with calendar attributes."""
    rows = holiday_rows(payloads).filter(F.col("holiday_date").isNotNull())
    latest = first_per_key(rows, ["holiday_date", "local_name"],
                           [F.col("fetched_at").desc_nulls_last(), F.col("payload_id").desc(),
                            F.col("name").desc_nulls_last()])
    d = F.col("holiday_date")
    dow = day_of_week(d)
    return latest.select(
        "holiday_date", "local_name", "name", "country_code",
        flag_from_words("fixed", False).alias("is_fixed"),
        flag_from_words("global", False).alias("is_global"),
        F.array_join("counties", ",").alias("counties"),
        F.coalesce(F.array_join("types", ","), F.lit("")).alias("holiday_types"),
        F.year(d).alias("year"), F.month(d).alias("month"),
        dow.alias("day_of_week"), dow.isin(0, 6).alias("is_weekend"))


def silver_weather(payloads: DataFrame) -> DataFrame:
    """One typed row per (state, weather_date) with category, rain and heat flags."""
    rows = weather_rows(payloads).filter(
        F.col("state").isNotNull() & F.col("weather_date").isNotNull())
    latest = first_per_key(rows, ["state", "weather_date"],
                           [F.col("fetched_at").desc_nulls_last(), F.col("payload_id").desc()])
    precipitation = F.coalesce(F.col("precipitation"), F.lit(0.0))
    return latest.select(
        "state", "weather_date",
        F.col("latitude").cast("double").alias("latitude"),
        F.col("longitude").cast("double").alias("longitude"),
        F.col("weather_code").cast("int").alias("weather_code"),
        F.col("temperature_mean").cast("double").alias("temperature_mean"),
        F.col("temperature_max").cast("double").alias("temperature_max"),
        precipitation.alias("precipitation"),
        weather_category_of(F.col("weather_code")).alias("weather_category"),
        (precipitation > 0).alias("is_rainy"),
        (F.col("temperature_max") > 35).alias("is_extreme_heat"))


# ---------------------------------------------------------------- reference SQL
# The silver rules restated in DuckDB SQL over the raw tables, used to check the
# reports independently of Spark.  Each is a SELECT usable as a CTE body.

TITLE_WORDS_SQL = ("array_to_string(list_transform(regexp_extract_all(trim({0}), "
                   "'([\\p{{L}}\\p{{N}}]+|[^\\p{{L}}\\p{{N}}]+)'), "
                   "lambda w: upper(w[1]) || lower(w[2:])), '')")

ZIP_SQL = ("CASE WHEN trim({0}) = '' THEN NULL WHEN length(trim({0})) < 5 "
           "THEN lpad(trim({0}), 5, '0') ELSE trim({0}) END")

TS_SQL = ("CASE WHEN regexp_full_match(trim({0}), "
          "'[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}( [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}(\\.[0-9]+)?)?') "
          "THEN TRY_CAST(trim({0}) AS TIMESTAMP) END")

INT_SQL = "CASE WHEN regexp_full_match(trim({0}), '[+-]?[0-9]+') THEN TRY_CAST(trim({0}) AS INTEGER) END"


def _dec(c: str, p: int = 10, s: int = 2) -> str:
    return f"CAST(round(TRY_CAST(trim({c}) AS DECIMAL(38,10)), {s}) AS DECIMAL({p},{s}))"


def _amount(c: str) -> str:
    return (f"CASE WHEN {c} IS NULL OR trim({c}) = '' THEN CAST(0 AS DECIMAL(10,2)) "
            f"ELSE TRY_CAST(round(TRY_CAST(trim({c}) AS DECIMAL(38,10)), 2) AS DECIMAL(10,2)) END")


def _flag(c: str) -> str:
    return (f"CASE WHEN lower(trim({c})) IN ('true','1','yes','t') THEN true "
            f"WHEN lower(trim({c})) IN ('false','0','no','f') THEN false END")


def _blank_null(c: str) -> str:
    return f"CASE WHEN trim({c}) <> '' THEN trim({c}) END"


SILVER_ORDERS_SQL = f"""
SELECT order_id, customer_id, order_status, order_purchase_timestamp, order_approved_at,
       order_delivered_carrier_date, order_delivered_customer_date, order_estimated_delivery_date,
       CAST(order_purchase_timestamp AS DATE) AS order_purchase_date,
       order_status = 'delivered' AS is_delivered,
       CASE WHEN order_delivered_customer_date IS NOT NULL
             AND order_estimated_delivery_date IS NOT NULL
            THEN order_delivered_customer_date > order_estimated_delivery_date END
           AS is_late_delivery,
       CAST(trunc((epoch(order_delivered_customer_date) - epoch(order_purchase_timestamp))
                  / 86400.0) AS INTEGER) AS delivery_days_actual,
       CAST(trunc((epoch(order_estimated_delivery_date) - epoch(order_purchase_timestamp))
                  / 86400.0) AS INTEGER) AS delivery_days_estimated
FROM (
  SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY
           order_purchase_timestamp DESC NULLS LAST, order_approved_at DESC NULLS LAST,
           order_delivered_carrier_date DESC NULLS LAST,
           order_delivered_customer_date DESC NULLS LAST,
           order_estimated_delivery_date DESC NULLS LAST, order_status DESC NULLS LAST,
           customer_id DESC NULLS LAST) AS rn
  FROM (
    SELECT trim(order_id) AS order_id, trim(customer_id) AS customer_id,
           lower(trim(order_status)) AS order_status,
           {TS_SQL.format("order_purchase_timestamp")} AS order_purchase_timestamp,
           {TS_SQL.format("order_approved_at")} AS order_approved_at,
           {TS_SQL.format("order_delivered_carrier_date")} AS order_delivered_carrier_date,
           {TS_SQL.format("order_delivered_customer_date")} AS order_delivered_customer_date,
           {TS_SQL.format("order_estimated_delivery_date")} AS order_estimated_delivery_date
    FROM shop_orders) raw_typed
  WHERE order_id <> '') ranked
WHERE rn = 1
"""

SILVER_ORDER_ITEMS_SQL = f"""
SELECT order_id, order_item_id, product_id, seller_id, shipping_limit_date, price, freight_value,
       CAST(price + freight_value AS DECIMAL(10,2)) AS item_total
FROM (
  SELECT *, row_number() OVER (PARTITION BY order_id, order_item_id
                               ORDER BY price DESC, freight_value DESC NULLS LAST,
                                        product_id DESC NULLS LAST, seller_id DESC NULLS LAST,
                                        shipping_limit_date DESC NULLS LAST) AS rn
  FROM (
    SELECT trim(order_id) AS order_id, {INT_SQL.format("order_item_id")} AS order_item_id,
           trim(product_id) AS product_id, trim(seller_id) AS seller_id,
           {TS_SQL.format("shipping_limit_date")} AS shipping_limit_date,
           {_amount("price")} AS price,
           {_amount("freight_value")} AS freight_value
    FROM order_items) raw_typed
  WHERE order_id <> '' AND order_item_id IS NOT NULL AND price IS NOT NULL
    AND freight_value IS NOT NULL) ranked
WHERE rn = 1
"""

SILVER_PAYMENTS_SQL = f"""
SELECT DISTINCT ON (order_id, payment_sequential) order_id, payment_sequential, payment_type,
       payment_installments, payment_value, payment_installments = 1 AS is_single_payment
FROM (
  SELECT trim(order_id) AS order_id, {INT_SQL.format("payment_sequential")} AS payment_sequential,
         lower(trim(payment_type)) AS payment_type,
         CASE WHEN payment_installments IS NULL OR trim(payment_installments) = '' THEN 1
              ELSE {INT_SQL.format("payment_installments")} END AS payment_installments,
         {_amount("payment_value")} AS payment_value
  FROM order_payments) raw_typed
WHERE order_id <> '' AND payment_sequential IS NOT NULL AND payment_value IS NOT NULL
ORDER BY order_id, payment_sequential, payment_type DESC NULLS LAST,
         payment_installments DESC NULLS LAST, payment_value DESC NULLS LAST
"""

SILVER_REVIEWS_SQL = f"""
SELECT review_id, order_id,
       CASE WHEN raw_score BETWEEN 1 AND 5 THEN raw_score END AS review_score,
       review_comment_title, review_comment_message, review_creation_date,
       review_answer_timestamp, review_comment_message IS NOT NULL AS has_comment,
       raw_score >= 4 AS is_positive, raw_score <= 2 AS is_negative,
       raw_score BETWEEN 1 AND 5 AS dwh_is_valid,
       CASE WHEN NOT (raw_score BETWEEN 1 AND 5) THEN 'Invalid review_score: must be 1-5' END
           AS dwh_error_message
FROM (
  SELECT *, row_number() OVER (PARTITION BY review_id ORDER BY
           review_answer_timestamp DESC NULLS LAST, order_id DESC NULLS LAST,
           score_text DESC NULLS LAST, review_creation_date DESC NULLS LAST,
           text_hash DESC NULLS LAST) AS rn
  FROM (
    SELECT trim(review_id) AS review_id, trim(order_id) AS order_id,
           trim(review_score) AS score_text, {INT_SQL.format("review_score")} AS raw_score,
           CASE WHEN trim(review_comment_title) <> '' THEN review_comment_title END
               AS review_comment_title,
           CASE WHEN trim(review_comment_message) <> '' THEN review_comment_message END
               AS review_comment_message,
           md5(concat_ws(chr(1), review_comment_title, review_comment_message)) AS text_hash,
           {TS_SQL.format("review_creation_date")} AS review_creation_date,
           {TS_SQL.format("review_answer_timestamp")} AS review_answer_timestamp
    FROM order_reviews) raw_typed
  WHERE review_id <> '') ranked
WHERE rn = 1
"""

SILVER_CUSTOMERS_SQL = f"""
SELECT DISTINCT ON (customer_id) customer_id, customer_unique_id, customer_zip_code_prefix,
       customer_city, customer_state
FROM (
  SELECT trim(customer_id) AS customer_id, trim(customer_unique_id) AS customer_unique_id,
         {ZIP_SQL.format("customer_zip_code_prefix")} AS customer_zip_code_prefix,
         {TITLE_WORDS_SQL.format("customer_city")} AS customer_city,
         upper(trim(customer_state)) AS customer_state
  FROM shop_customers) raw_typed
WHERE customer_id <> ''
ORDER BY customer_id, customer_unique_id DESC NULLS LAST, customer_zip_code_prefix DESC NULLS LAST,
         customer_city DESC NULLS LAST, customer_state DESC NULLS LAST
"""

SILVER_SELLERS_SQL = f"""
SELECT DISTINCT ON (seller_id) seller_id, seller_zip_code_prefix, seller_city, seller_state
FROM (
  SELECT trim(seller_id) AS seller_id,
         {ZIP_SQL.format("seller_zip_code_prefix")} AS seller_zip_code_prefix,
         {TITLE_WORDS_SQL.format("seller_city")} AS seller_city,
         upper(trim(seller_state)) AS seller_state
  FROM sellers) raw_typed
WHERE seller_id <> ''
ORDER BY seller_id, seller_zip_code_prefix DESC NULLS LAST, seller_city DESC NULLS LAST,
         seller_state DESC NULLS LAST
"""

SILVER_PRODUCTS_SQL = f"""
SELECT product_id, product_category_name, product_name_length, product_description_length,
       product_photos_qty, product_weight_g, product_length_cm, product_height_cm,
       product_width_cm,
       CAST(round(product_length_cm * product_height_cm * product_width_cm, 2) AS DECIMAL(18,2))
           AS product_volume_cm3,
       product_length_cm IS NOT NULL AND product_height_cm IS NOT NULL
           AND product_width_cm IS NOT NULL AS has_dimensions
FROM (
  SELECT DISTINCT ON (product_id) *
  FROM (
    SELECT trim(product_id) AS product_id,
           {_blank_null("product_category_name")} AS product_category_name,
           {INT_SQL.format("product_name_lenght")} AS product_name_length,
           {INT_SQL.format("product_description_lenght")} AS product_description_length,
           {INT_SQL.format("product_photos_qty")} AS product_photos_qty,
           {_dec("product_weight_g")} AS product_weight_g,
           {_dec("product_length_cm")} AS product_length_cm,
           {_dec("product_height_cm")} AS product_height_cm,
           {_dec("product_width_cm")} AS product_width_cm
    FROM products) raw_typed
  WHERE product_id <> ''
  ORDER BY product_id, product_category_name DESC NULLS LAST) deduped
"""

SILVER_CATEGORY_TRANSLATION_SQL = """
SELECT lower(trim(product_category_name)) AS product_category_name,
       min(lower(trim(product_category_name_english))) AS product_category_name_english
FROM category_names
WHERE trim(product_category_name) <> ''
GROUP BY 1
"""

SILVER_GEOLOCATION_SQL = f"""
WITH typed AS (
  SELECT {ZIP_SQL.format("geolocation_zip_code_prefix")} AS zip_code_prefix,
         round(TRY_CAST(trim(geolocation_lat) AS DECIMAL(38,12)), 6) AS lat,
         round(TRY_CAST(trim(geolocation_lng) AS DECIMAL(38,12)), 6) AS lng,
         {TITLE_WORDS_SQL.format("geolocation_city")} AS city,
         upper(trim(geolocation_state)) AS state
  FROM geolocation),
cities AS (SELECT zip_code_prefix, city, row_number() OVER (PARTITION BY zip_code_prefix
                  ORDER BY count(*) DESC, city) AS rn
           FROM typed WHERE city IS NOT NULL GROUP BY 1, 2),
states AS (SELECT zip_code_prefix, state, row_number() OVER (PARTITION BY zip_code_prefix
                  ORDER BY count(*) DESC, state) AS rn
           FROM typed WHERE state IS NOT NULL GROUP BY 1, 2),
coords AS (SELECT zip_code_prefix, CAST(round(avg(lat), 6) AS DECIMAL(9,6)) AS latitude,
                  CAST(round(avg(lng), 6) AS DECIMAL(9,6)) AS longitude
           FROM typed WHERE zip_code_prefix IS NOT NULL GROUP BY 1)
SELECT c.zip_code_prefix, c.latitude, c.longitude, ci.city, s.state
FROM coords c LEFT JOIN cities ci ON c.zip_code_prefix = ci.zip_code_prefix AND ci.rn = 1
LEFT JOIN states s ON c.zip_code_prefix = s.zip_code_prefix AND s.rn = 1
"""

SILVER_LEADS_SQL = f"""
SELECT DISTINCT ON (mql_id) mql_id, first_contact_date, landing_page_id, origin
FROM (
  SELECT trim(mql_id) AS mql_id,
         CASE WHEN regexp_full_match(substr(trim(first_contact_date), 1, 10),
                                     '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
              THEN TRY_CAST(substr(trim(first_contact_date), 1, 10) AS DATE) END
             AS first_contact_date,
         {_blank_null("landing_page_id")} AS landing_page_id,
         lower({_blank_null("origin")}) AS origin
  FROM marketing_leads) raw_typed
WHERE mql_id <> ''
ORDER BY mql_id, first_contact_date DESC NULLS LAST, landing_page_id DESC NULLS LAST,
         origin DESC NULLS LAST
"""

SILVER_CLOSED_DEALS_SQL = f"""
SELECT DISTINCT ON (mql_id) mql_id, seller_id, sdr_id, sr_id, won_date, business_segment,
       lead_type, lead_behaviour_profile, has_company, has_gtin, average_stock, business_type,
       declared_product_catalog_size, declared_monthly_revenue,
       seller_id IS NOT NULL AS has_seller_id
FROM (
  SELECT trim(mql_id) AS mql_id, {_blank_null("seller_id")} AS seller_id,
         {_blank_null("sdr_id")} AS sdr_id, {_blank_null("sr_id")} AS sr_id,
         {TS_SQL.format("won_date")} AS won_date,
         lower({_blank_null("business_segment")}) AS business_segment,
         lower({_blank_null("lead_type")}) AS lead_type,
         lower({_blank_null("lead_behaviour_profile")}) AS lead_behaviour_profile,
         {_flag("has_company")} AS has_company, {_flag("has_gtin")} AS has_gtin,
         lower({_blank_null("average_stock")}) AS average_stock,
         lower({_blank_null("business_type")}) AS business_type,
         {_dec("declared_product_catalog_size", 12)} AS declared_product_catalog_size,
         {_dec("declared_monthly_revenue", 14)} AS declared_monthly_revenue
  FROM closed_deals) raw_typed
WHERE mql_id <> ''
ORDER BY mql_id, seller_id DESC NULLS LAST
"""


SILVER_CURRENCY_RATES_SQL = """
WITH r AS (
  SELECT p.payload_id, p.fetched_at, TRY_CAST(k.d AS DATE) AS rate_date,
         TRY_CAST(json_extract(p.body, '$.rates."' || k.d || '".USD') AS DECIMAL(38,18)) AS usd
  FROM api_payloads p, LATERAL (SELECT unnest(json_keys(p.body, '$.rates')) AS d) k
  WHERE p.source = 'currency_rates' AND p.http_status = 200),
best AS (SELECT *, row_number() OVER (PARTITION BY rate_date
                                      ORDER BY fetched_at DESC NULLS LAST, payload_id DESC) AS rn
         FROM r WHERE rate_date IS NOT NULL AND usd > 0)
SELECT rate_date, 'BRL' AS base_currency, 'USD' AS target_currency,
       CAST(round(usd, 6) AS DECIMAL(10,6)) AS exchange_rate,
       CAST(round(1.0 / CAST(round(usd, 6) AS DECIMAL(10,6)), 6) AS DECIMAL(10,6)) AS rate_inverse
FROM best WHERE rn = 1
"""

_WEATHER_CATEGORY_SQL = ("CASE WHEN weather_code = 0 THEN 'clear' "
                         "WHEN weather_code BETWEEN 1 AND 3 THEN 'cloudy' "
                         "WHEN weather_code BETWEEN 45 AND 48 THEN 'fog' "
                         "WHEN weather_code BETWEEN 51 AND 55 THEN 'drizzle' "
                         "WHEN weather_code BETWEEN 61 AND 65 THEN 'rain' "
                         "WHEN weather_code BETWEEN 71 AND 77 THEN 'snow' "
                         "WHEN weather_code BETWEEN 80 AND 82 THEN 'showers' "
                         "WHEN weather_code BETWEEN 95 AND 99 THEN 'thunderstorm' "
                         "ELSE 'unknown' END")

SILVER_WEATHER_SQL = f"""
WITH w AS (
  SELECT payload_id, fetched_at, json_extract_string(request_params, '$.state') AS state,
         CAST(json_extract(body, '$.latitude') AS DOUBLE) AS latitude,
         CAST(json_extract(body, '$.longitude') AS DOUBLE) AS longitude,
         unnest(CAST(json_extract(body, '$.daily.time') AS VARCHAR[])) AS t,
         unnest(CAST(json_extract(body, '$.daily.weather_code') AS INTEGER[])) AS weather_code,
         unnest(CAST(json_extract(body, '$.daily.temperature_2m_mean') AS DOUBLE[]))
             AS temperature_mean,
         unnest(CAST(json_extract(body, '$.daily.temperature_2m_max') AS DOUBLE[]))
             AS temperature_max,
         unnest(CAST(json_extract(body, '$.daily.precipitation_sum') AS DOUBLE[])) AS precip
  FROM api_payloads WHERE source = 'weather' AND http_status = 200),
best AS (SELECT *, TRY_CAST(t AS DATE) AS weather_date,
                row_number() OVER (PARTITION BY state, TRY_CAST(t AS DATE)
                                   ORDER BY fetched_at DESC NULLS LAST, payload_id DESC) AS rn
         FROM w WHERE state IS NOT NULL AND TRY_CAST(t AS DATE) IS NOT NULL)
SELECT state, weather_date, latitude, longitude, weather_code, temperature_mean, temperature_max,
       coalesce(precip, 0.0) AS precipitation, {_WEATHER_CATEGORY_SQL} AS weather_category,
       coalesce(precip, 0.0) > 0 AS is_rainy, temperature_max > 35 AS is_extreme_heat
FROM best WHERE rn = 1
"""

SILVER_HOLIDAYS_SQL = """
WITH h AS (
  SELECT payload_id, fetched_at, unnest(CAST(body AS JSON[])) AS j
  FROM api_payloads WHERE source = 'holidays' AND http_status = 200),
typed AS (
  SELECT payload_id, fetched_at, TRY_CAST(json_extract_string(j, '$.date') AS DATE) AS holiday_date,
         json_extract_string(j, '$.localName') AS local_name,
         json_extract_string(j, '$.name') AS name,
         json_extract_string(j, '$.countryCode') AS country_code,
         lower(trim(json_extract_string(j, '$.fixed'))) IN ('true', '1', 'yes', 't') AS fixed_flag,
         lower(trim(json_extract_string(j, '$.global'))) IN ('true', '1', 'yes', 't') AS global_flag,
         array_to_string(CAST(json_extract(j, '$.counties') AS VARCHAR[]), ',') AS counties,
         coalesce(array_to_string(CAST(json_extract(j, '$.types') AS VARCHAR[]), ','), '')
             AS holiday_types
  FROM h),
best AS (SELECT *, row_number() OVER (PARTITION BY holiday_date, local_name
                                      ORDER BY fetched_at DESC NULLS LAST, payload_id DESC,
                                               name DESC NULLS LAST) AS rn
         FROM typed WHERE holiday_date IS NOT NULL)
SELECT holiday_date, local_name, name, country_code, coalesce(fixed_flag, false) AS is_fixed,
       coalesce(global_flag, false) AS is_global, counties, holiday_types,
       CAST(year(holiday_date) AS INTEGER) AS year, CAST(month(holiday_date) AS INTEGER) AS month,
       CAST(dayofweek(holiday_date) AS INTEGER) AS day_of_week,
       dayofweek(holiday_date) IN (0, 6) AS is_weekend
FROM best WHERE rn = 1
"""

def with_silver_sql(body: str) -> str:
    """``body`` preceded by the silver tables it names, each as a CTE."""
    ctes = {
        "silver_orders": SILVER_ORDERS_SQL, "silver_order_items": SILVER_ORDER_ITEMS_SQL,
        "silver_payments": SILVER_PAYMENTS_SQL, "silver_reviews": SILVER_REVIEWS_SQL,
        "silver_customers": SILVER_CUSTOMERS_SQL, "silver_sellers": SILVER_SELLERS_SQL,
        "silver_products": SILVER_PRODUCTS_SQL,
        "silver_category_translation": SILVER_CATEGORY_TRANSLATION_SQL,
        "silver_geolocation": SILVER_GEOLOCATION_SQL,
        "silver_leads": SILVER_LEADS_SQL, "silver_closed_deals": SILVER_CLOSED_DEALS_SQL,
        "silver_currency_rates": SILVER_CURRENCY_RATES_SQL, "silver_weather": SILVER_WEATHER_SQL,
        "silver_holidays": SILVER_HOLIDAYS_SQL,
    }
    used = [f"{name} AS ({sql})" for name, sql in ctes.items() if name in body]
    if not used:
        return body
    head = body.lstrip()
    if head[:4].upper() == "WITH":
        return "WITH " + ",\n".join(used) + ",\n" + head[4:]
    return "WITH " + ",\n".join(used) + "\n" + body


# The silver tables themselves, each checked against its own reference SQL.
SILVER_TABLE_SQL = {
    "silver_orders": SILVER_ORDERS_SQL, "silver_order_items": SILVER_ORDER_ITEMS_SQL,
    "silver_payments": SILVER_PAYMENTS_SQL, "silver_reviews": SILVER_REVIEWS_SQL,
    "silver_customers": SILVER_CUSTOMERS_SQL, "silver_sellers": SILVER_SELLERS_SQL,
    "silver_products": SILVER_PRODUCTS_SQL,
    "silver_category_translation": SILVER_CATEGORY_TRANSLATION_SQL,
    "silver_geolocation": SILVER_GEOLOCATION_SQL, "silver_leads": SILVER_LEADS_SQL,
    "silver_closed_deals": SILVER_CLOSED_DEALS_SQL,
    "silver_currency_rates": SILVER_CURRENCY_RATES_SQL, "silver_weather": SILVER_WEATHER_SQL,
    "silver_holidays": SILVER_HOLIDAYS_SQL,
}

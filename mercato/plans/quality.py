"""Data-quality checks and reconciliation reports.

Checks that a relational database would enforce on insert (primary and
unique keys, NOT NULL, foreign keys, column widths) become explicit reports
over the raw or silver rows, plus eight business rules with three-valued
outcomes.  Every check is an aggregate or an anti-join, so its cost grows
linearly with the data and never gathers a table into one task.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mercato.functions.lookups import LEAD_ORIGINS, ORDER_STATUSES, PAYMENT_TYPES, STATE_CODES
from mercato.functions.numbers import avg_double, int_text, pct
from mercato.functions.text import clean, pad_zip
from mercato.plans.silver import INT_SQL, ITEM_AMOUNTS, PAYMENT_AMOUNTS, ZIP_SQL, amount

# Raw columns that must hold an amount or nothing.
AMOUNTS = {"order_items": ITEM_AMOUNTS, "order_payments": PAYMENT_AMOUNTS}


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, frames)


def _blank(c: str) -> Column:
    return clean(c).isNull()


# ---------------------------------------------------------------- raw checks

def raw_key_null_counts(orders_raw: DataFrame, customers_raw: DataFrame,
                        products_raw: DataFrame) -> DataFrame:
    """Rows and blank keys of the raw orders, customers and products extracts."""
    def one(df: DataFrame, table: str, key: str) -> DataFrame:
        return df.agg(F.count(F.lit(1)).alias("total_rows"),
                      F.count_if(_blank(key)).alias("null_keys")).select(
            F.lit(table).alias("table_name"), F.lit(key).alias("key_column"),
            "total_rows", "null_keys")
    return _union([one(orders_raw, "shop_orders", "order_id"),
                   one(customers_raw, "shop_customers", "customer_id"),
                   one(products_raw, "products", "product_id")])


def raw_order_date_range(orders_raw: DataFrame) -> DataFrame:
    """Smallest and largest raw purchase timestamp text and the raw row count."""
    ts = F.when(F.col("order_purchase_timestamp") != "", F.col("order_purchase_timestamp"))
    return orders_raw.agg(F.min(ts).alias("first_purchase"), F.max(ts).alias("last_purchase"),
                          F.count(F.lit(1)).alias("order_rows"))


def products_missing_category(products_raw: DataFrame) -> DataFrame:
    """Raw products and those without a category."""
    agg = products_raw.agg(F.count(F.lit(1)).alias("products"),
                           F.count_if(_blank("product_category_name")).alias("missing_category"))
    return agg.select("products", "missing_category",
                      pct(F.col("missing_category"), F.col("products")).alias("missing_pct"))


def deals_seller_match(deals_raw: DataFrame, sellers_raw: DataFrame) -> DataFrame:
    """Closed deals whose trimmed seller id exists among the trimmed seller ids."""
    known = sellers_raw.select(F.trim("seller_id").alias("_s")).distinct()
    flagged = (deals_raw.select(clean("seller_id").alias("_s"))
               .join(known.withColumn("_known", F.lit(True)), "_s", "left"))
    agg = flagged.agg(F.count(F.lit(1)).alias("total_deals"),
                      F.count_if(F.col("_known")).alias("matched_deals"))
    return agg.select("total_deals", "matched_deals",
                      F.coalesce(pct(F.col("matched_deals"), F.col("total_deals")),
                                 F.lit(0.0)).alias("match_pct"))


def geolocation_dedup_report(geolocation_raw: DataFrame) -> DataFrame:
    """Raw geolocation rows against distinct cleaned zip prefixes."""
    agg = geolocation_raw.agg(
        F.count(F.lit(1)).alias("raw_rows"),
        F.count_distinct(pad_zip("geolocation_zip_code_prefix")).alias("distinct_zips"))
    reduction = F.round(F.lit(100.0) * (F.lit(1.0) - F.col("distinct_zips").cast("double")
                                        / F.col("raw_rows")), 2)
    return agg.select("raw_rows", "distinct_zips",
                      F.when(F.col("raw_rows") > 0, reduction).alias("reduction_pct"))


# ---------------------------------------------------------------- key, null and width checks

# Declared key of each raw extract; category names compare lower-cased.
RAW_KEYS: dict[str, list[str]] = {
    "shop_orders": ["order_id"],
    "order_items": ["order_id", "order_item_id"],
    "order_payments": ["order_id", "payment_sequential"],
    "order_reviews": ["review_id"],
    "shop_customers": ["customer_id"],
    "sellers": ["seller_id"],
    "products": ["product_id"],
    "category_names": ["product_category_name"],
    "marketing_leads": ["mql_id"],
    "closed_deals": ["mql_id"],
}


def key_violations(raw: dict[str, DataFrame]) -> DataFrame:
    """Key values that are blank or occur in more than one raw row, per table."""
    frames = []
    for table, keys in RAW_KEYS.items():
        df = raw[table]
        parts = [F.lower(F.trim(k)) if table == "category_names" else F.trim(k) for k in keys]
        key_value = F.concat_ws("|", *[F.coalesce(p, F.lit("")) for p in parts])
        blank = reduce(lambda a, b: a | b, [clean(k).isNull() for k in keys])
        row = F.xxhash64(*[F.coalesce(F.col(c), F.lit("\u0000null")) for c in df.columns])
        grouped = df.select(key_value.alias("key_value"), blank.alias("_blank"),
                            row.alias("_row")).groupBy("key_value").agg(
            F.count(F.lit(1)).alias("occurrences"),
            F.count_distinct("_row").alias("distinct_rows"),
            F.max("_blank").alias("_blank"))
        frames.append(grouped.filter((F.col("occurrences") > 1) | F.col("_blank")).select(
            F.lit(table).alias("table_name"), "key_value", "occurrences", "distinct_rows"))
    return _union(frames)


# Columns the warehouse requires to be set, per raw extract.
REQUIRED_COLUMNS: dict[str, list[str]] = {
    "shop_orders": ["order_id", "customer_id", "order_purchase_timestamp", "order_status"],
    "order_items": ["order_id", "order_item_id", "product_id", "seller_id"],
    "order_payments": ["order_id", "payment_sequential"],
    "order_reviews": ["review_id", "order_id"],
    "shop_customers": ["customer_id", "customer_unique_id"],
    "sellers": ["seller_id"],
    "products": ["product_id"],
    "marketing_leads": ["mql_id"],
    "closed_deals": ["mql_id"],
}


def not_null_violations(raw: dict[str, DataFrame]) -> DataFrame:
    """Blank values of every required column, counted over raw rows (zeros included)."""
    frames = []
    for table, cols in REQUIRED_COLUMNS.items():
        counts = raw[table].agg(*[F.count_if(_blank(c)).alias(c) for c in cols])
        stacked = counts.select(F.explode(F.array(*[
            F.struct(F.lit(c).alias("column_name"), F.col(c).alias("blank_rows"))
            for c in cols])).alias("s"))
        frames.append(stacked.select(F.lit(table).alias("table_name"), "s.column_name",
                                     "s.blank_rows"))
    return _union(frames)


# Declared widths of the bounded text columns of the silver tables.
COLUMN_WIDTHS: dict[str, dict[str, int]] = {
    "silver_orders": {"order_id": 32, "customer_id": 32, "order_status": 20},
    "silver_order_items": {"order_id": 32, "product_id": 32, "seller_id": 32},
    "silver_payments": {"order_id": 32, "payment_type": 20},
    "silver_reviews": {"review_id": 36, "order_id": 32, "review_comment_title": 100},
    "silver_customers": {"customer_id": 32, "customer_unique_id": 32,
                         "customer_zip_code_prefix": 5, "customer_city": 100,
                         "customer_state": 2},
    "silver_sellers": {"seller_id": 32, "seller_zip_code_prefix": 5, "seller_city": 100,
                       "seller_state": 2},
    "silver_products": {"product_id": 32, "product_category_name": 100},
    "silver_category_translation": {"product_category_name": 100,
                                    "product_category_name_english": 100},
    "silver_geolocation": {"zip_code_prefix": 5, "city": 100, "state": 2},
    "silver_leads": {"mql_id": 32, "landing_page_id": 32, "origin": 50},
    "silver_closed_deals": {"mql_id": 32, "seller_id": 32, "sdr_id": 32, "sr_id": 32,
                            "business_segment": 50, "lead_type": 20,
                            "lead_behaviour_profile": 20, "average_stock": 20,
                            "business_type": 20},
    "silver_currency_rates": {"base_currency": 3, "target_currency": 3},
    "silver_holidays": {"local_name": 100, "name": 100, "country_code": 2, "holiday_types": 100},
    "silver_weather": {"state": 2, "weather_category": 20},
}


def length_overflow(silver: Mapping[str, DataFrame]) -> DataFrame:
    """Per silver column with a declared width: values longer than it, and the longest."""
    frames = []
    for table, widths in COLUMN_WIDTHS.items():
        df = silver[table]
        aggs = []
        for c, w in widths.items():
            aggs += [F.count_if(F.length(c) > w).alias(f"{c}__n"),
                     F.max(F.length(c)).alias(f"{c}__max")]
        counts = df.agg(*aggs)
        stacked = counts.select(F.explode(F.array(*[
            F.struct(F.lit(c).alias("column_name"), F.lit(w).alias("max_length"),
                     F.col(f"{c}__n").alias("overflow_rows"),
                     F.col(f"{c}__max").cast("int").alias("longest"))
            for c, w in widths.items()])).alias("s"))
        frames.append(stacked.select(F.lit(table).alias("table_name"), "s.*"))
    return _union(frames).filter(F.col("overflow_rows") > 0)


def orphan_references(silver: Mapping[str, DataFrame]) -> DataFrame:
    """Child rows whose parent key is absent, per declared relation."""
    relations = [
        ("silver_order_items", "order_id", "silver_orders", "order_id", "orders"),
        ("silver_order_items", "product_id", "silver_products", "product_id", "products"),
        ("silver_order_items", "seller_id", "silver_sellers", "seller_id", "sellers"),
        ("silver_payments", "order_id", "silver_orders", "order_id", "orders"),
        ("silver_reviews", "order_id", "silver_orders", "order_id", "orders"),
        ("silver_orders", "customer_id", "silver_customers", "customer_id", "customers"),
        ("silver_closed_deals", "mql_id", "silver_leads", "mql_id", "leads"),
        ("silver_closed_deals", "seller_id", "silver_sellers", "seller_id", "sellers"),
    ]
    names = {"silver_order_items": "order_items", "silver_payments": "order_payments",
             "silver_reviews": "order_reviews", "silver_orders": "shop_orders",
             "silver_closed_deals": "closed_deals"}
    frames = []
    for child, ccol, parent, pcol, label in relations:
        keys = silver[parent].select(F.col(pcol).alias("_k")).distinct() \
            .withColumn("_found", F.lit(True))
        rows = silver[child].select(F.col(ccol).alias("_k")).filter(F.col("_k").isNotNull())
        flagged = rows.join(keys, "_k", "left")
        frames.append(flagged.agg(
            F.count(F.lit(1)).alias("child_rows"),
            F.count_if(F.col("_found").isNull()).alias("orphan_rows"),
            F.count_distinct(F.when(F.col("_found").isNull(), F.col("_k"))).alias("orphan_keys"))
            .select(F.lit(f"{names[child]}.{ccol}->{label}").alias("relation"), "child_rows",
                    "orphan_rows", "orphan_keys"))
    return _union(frames)


# ---------------------------------------------------------------- business rules

def rule_outcomes(silver: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
    """Per rule: the checked rows with ``_ok`` = the rule's three-valued outcome."""
    o, i, r = silver["silver_orders"], silver["silver_order_items"], silver["silver_reviews"]
    p, c = silver["silver_payments"], silver["silver_customers"]
    d, lead = silver["silver_closed_deals"], silver["silver_leads"]
    deals = d.join(lead.select("mql_id", "first_contact_date"), "mql_id", "left")
    return {
        "DQ-001": o.select(F.col("order_id").alias("row_key"), (F.col("order_purchase_timestamp")
                           < F.col("order_delivered_customer_date")).alias("_ok")),
        "DQ-002": i.select(F.concat_ws("|", "order_id", F.col("order_item_id").cast("string"))
                           .alias("row_key"),
                           ((F.col("price") > 0) & (F.col("freight_value") >= 0)).alias("_ok")),
        "DQ-003": r.select(F.col("review_id").alias("row_key"), F.col("dwh_is_valid").alias("_ok")),
        "DQ-004": p.select(F.concat_ws("|", "order_id", F.col("payment_sequential").cast("string"))
                           .alias("row_key"), F.col("payment_type").isin(PAYMENT_TYPES)
                           .alias("_ok")),
        "DQ-005": o.select(F.col("order_id").alias("row_key"),
                           F.col("order_status").isin(ORDER_STATUSES).alias("_ok")),
        "DQ-006": c.select(F.col("customer_id").alias("row_key"),
                           F.col("customer_state").isin(STATE_CODES).alias("_ok")),
        "DQ-007": deals.select(F.col("mql_id").alias("row_key"),
                               (F.to_date("won_date") >= F.col("first_contact_date")).alias("_ok")),
        "DQ-008": lead.select(F.col("mql_id").alias("row_key"),
                              F.col("origin").isin(LEAD_ORIGINS).alias("_ok")),
    }


def data_quality_rules(silver: Mapping[str, DataFrame]) -> DataFrame:
    """Checked, passed, failed and unknown rows of each of the eight rules."""
    frames = []
    for rule, df in rule_outcomes(silver).items():
        frames.append(df.agg(
            F.count(F.lit(1)).alias("checked"), F.count_if(F.col("_ok")).alias("passed"),
            F.count_if(~F.col("_ok")).alias("failed"),
            F.count_if(F.col("_ok").isNull()).alias("unknown"))
            .select(F.lit(rule).alias("rule_id"), "checked", "passed", "failed", "unknown"))
    return _union(frames)


def failing_rule_rows(silver: Mapping[str, DataFrame]) -> DataFrame:
    """(rule_id, row_key) of every row that fails a rule, for the quarantine table."""
    return _union([df.filter(~F.col("_ok")).select(F.lit(rule).alias("rule_id"), "row_key")
                   for rule, df in rule_outcomes(silver).items()])


# ---------------------------------------------------------------- silver and gold checks

def review_validity_counts(reviews: DataFrame) -> DataFrame:
    """Silver reviews with a valid, an invalid and a missing raw score."""
    v = F.col("dwh_is_valid")
    return reviews.agg(F.count_if(v).alias("valid_count"), F.count_if(~v).alias("invalid_count"),
                       F.count_if(v.isNull()).alias("null_count"))


def geography_link_rates(customers: DataFrame, sellers: DataFrame,
                         geolocation: DataFrame) -> DataFrame:
    """Customers and sellers whose zip is a zip of the geography table."""
    zips = geolocation.select(F.col("zip_code_prefix").alias("_z")).withColumn("_hit", F.lit(True))

    def one(df: DataFrame, entity: str, zip_col: str) -> DataFrame:
        flagged = df.select(F.col(zip_col).alias("_z")).join(zips, "_z", "left")
        agg = flagged.agg(F.count(F.lit(1)).alias("total"), F.count_if(F.col("_hit")).alias("linked"))
        return agg.select(F.lit(entity).alias("entity"), "total", "linked",
                          pct(F.col("linked"), F.col("total")).alias("link_pct"))
    return one(customers, "customer", "customer_zip_code_prefix").unionByName(
        one(sellers, "seller", "seller_zip_code_prefix"))


def gold_fact_reconciliation(spark: SparkSession, fact_orders: DataFrame,
                             fact_order_items: DataFrame, orders: DataFrame,
                             items: DataFrame) -> DataFrame:
    """Fact totals against the silver totals they are built from."""
    with_order = items.join(orders.select("order_id"), "order_id", "left_semi")
    pairs = [
        ("orders", fact_orders.agg(F.count(F.lit(1))), orders.agg(F.count(F.lit(1)))),
        ("order_lines", fact_order_items.agg(F.count(F.lit(1))), items.agg(F.count(F.lit(1)))),
        ("product_value", fact_orders.agg(F.sum("total_product_value")),
         with_order.agg(F.sum("price"))),
        ("freight_value", fact_orders.agg(F.sum("total_freight_value")),
         with_order.agg(F.sum("freight_value"))),
    ]
    frames = [spark.range(1).select(
        F.lit(m).alias("measure"),
        F.coalesce(g.scalar().cast("decimal(20,2)"), F.lit(0).cast("decimal(20,2)")).alias("gold_value"),
        F.coalesce(s.scalar().cast("decimal(20,2)"), F.lit(0).cast("decimal(20,2)")).alias("silver_value"))
        for m, g, s in pairs]
    return _union(frames).withColumn("matches", F.col("gold_value") == F.col("silver_value"))


def gold_business_metrics(fact_orders: DataFrame) -> DataFrame:
    """Orders, revenue, mean review and late share of the order fact."""
    agg = fact_orders.agg(
        F.count(F.lit(1)).alias("total_orders"),
        F.round(F.sum("total_order_value"), 2).cast("decimal(18,2)").alias("total_revenue"),
        avg_double("review_score").alias("avg_review"),
        F.count_if(F.col("is_late")).alias("_late"))
    return agg.select("total_orders", "total_revenue", "avg_review",
                      pct(F.col("_late"), F.col("total_orders")).alias("late_pct"))


def weather_order_profile(fact_orders: DataFrame) -> DataFrame:
    """Orders, mean order value and mean review per weather category of the order fact."""
    return (fact_orders.filter(F.col("weather_category").isNotNull())
            .groupBy("weather_category").agg(
                F.count(F.lit(1)).alias("orders"),
                F.round(F.avg("total_order_value"), 2).cast("decimal(14,2)").alias("avg_order_value"),
                avg_double("review_score").alias("avg_review"))
            .orderBy(F.desc("orders"), "weather_category"))


def duplicate_keys(df: DataFrame, keys: list[str]) -> DataFrame:
    """Key values occurring more than once (empty when the key is unique)."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias("occurrences")) \
        .filter(F.col("occurrences") > 1)


def assert_unique(df: DataFrame, keys: list[str], table: str) -> None:
    """Stop the build when a key of ``table`` repeats.

    Only hashes of the keys are shuffled; the keys themselves are compared where a hash repeats.
    """
    key_hash = F.xxhash64(*keys)
    repeated = duplicate_keys(df.select(key_hash.alias("_hash")), ["_hash"]).select("_hash")
    if repeated.isEmpty():
        return
    sample = duplicate_keys(df.withColumn("_hash", key_hash).join(repeated, "_hash", "left_semi"), keys).limit(5).collect()
    if sample:
        raise ValueError(f"key {keys} of {table} repeats, e.g. {[r.asDict() for r in sample]}")


def assert_reconciled(measures: DataFrame) -> None:
    """Stop the build when a measure of the gold facts differs from silver."""
    mismatched = measures.filter(~F.col("matches")).collect()
    if mismatched:
        raise ValueError(f"gold facts do not reconcile with silver: {mismatched}")


def _api_tables(tables) -> list[tuple[str, DataFrame, DataFrame]]:
    """Records of the successful responses of each source, and the silver table made of them."""
    from mercato.sources.api import currency_rate_rows, holiday_rows, weather_rows
    return [("currency_rates", currency_rate_rows(tables.payloads), tables.currency_rates),
            ("holidays", holiday_rows(tables.payloads), tables.holidays),
            ("weather", weather_rows(tables.payloads), tables.weather)]


def layer_row_reconciliation(tables) -> DataFrame:
    """Raw (bronze) rows against silver rows per source table, and the rows dropped.

    Silver rows of the extracts are counted by their keys, without building the tables.
    For the API sources the raw rows are the records of the successful responses.
    """
    extracts = silver_drop_reasons(tables).select("table_name", "bronze_rows", "silver_rows")
    frames = [bronze.agg(F.count(F.lit(1)).alias("bronze_rows")).select(
        F.lit(name).alias("table_name"), "bronze_rows",
        silver_df.agg(F.count(F.lit(1))).scalar().alias("silver_rows"))
        for name, bronze, silver_df in _api_tables(tables)]
    return _union([extracts, *frames]).withColumn("dropped", F.col("bronze_rows") - F.col("silver_rows"))


#: Extracts whose silver table has a name of its own; the others only take the prefix.
_SILVER_NAMES = {"shop_orders": "orders", "order_payments": "payments", "order_reviews": "reviews", "shop_customers": "customers",
                 "category_names": "category_translation", "marketing_leads": "leads"}


def silver_row_counts(tables) -> DataFrame:
    """Rows that each silver table has when built from the raw extracts."""
    names = F.create_map(*[F.lit(n) for pair in _SILVER_NAMES.items() for n in pair])
    name = F.concat(F.lit("silver_"), F.coalesce(names[F.col("table_name")], F.col("table_name")))
    return layer_row_reconciliation(tables).select(name.alias("table_name"), F.col("silver_rows").alias("records"))


def _silver_key_rules() -> list[tuple[str, dict[str, Column]]]:
    """Each raw extract with the key its silver table is unique on, derived from
    the raw text exactly as the silver build derives it."""
    def trimmed(c: str) -> Column:
        return F.trim(F.col(c))
    return [
        ("shop_orders", {"order_id": trimmed("order_id")}),
        ("order_items", {"order_id": trimmed("order_id"),
                         "order_item_id": int_text("order_item_id")}),
        ("order_payments", {"order_id": trimmed("order_id"),
                            "payment_sequential": int_text("payment_sequential")}),
        ("order_reviews", {"review_id": trimmed("review_id")}),
        ("shop_customers", {"customer_id": trimmed("customer_id")}),
        ("sellers", {"seller_id": trimmed("seller_id")}),
        ("products", {"product_id": trimmed("product_id")}),
        ("category_names", {"product_category_name": F.lower(trimmed("product_category_name"))}),
        ("geolocation", {"zip_code_prefix": pad_zip("geolocation_zip_code_prefix")}),
        ("marketing_leads", {"mql_id": trimmed("mql_id")}),
        ("closed_deals", {"mql_id": trimmed("mql_id")}),
    ]


def silver_drop_reasons(tables) -> DataFrame:
    """Why raw rows of each extract do not become silver rows.

    A raw row is held back because its key is blank or unparsable or an amount is malformed
    (``invalid_rows``) or because another row with the same key survives
    instead (``duplicate_rows``: repeated rows, older versions, and the many
    points of one geolocation zip).  ``bronze_rows`` = ``invalid_rows`` +
    ``duplicate_rows`` + ``silver_rows``.  Rows are first counted per key with a
    map-side partial aggregate, so a hot key - or the group of all invalid
    keys - is one row per task before the shuffle.
    """
    frames = []
    for table, key in _silver_key_rules():
        present = [e.isNotNull() & (e.cast("string") != "") for e in key.values()]
        present += [amount(c).isNotNull() for c in AMOUNTS.get(table, [])]
        valid = reduce(lambda a, b: a & b, present)
        per_key = (tables.raw(table)
                   .select(F.when(valid, F.struct(*[e.alias(n) for n, e in key.items()]))
                           .alias("_key"))
                   .groupBy("_key").agg(F.count(F.lit(1)).alias("_n")))
        invalid = F.col("_key").isNull()
        frames.append(per_key.agg(
            F.coalesce(F.sum("_n"), F.lit(0)).alias("bronze_rows"),
            F.coalesce(F.sum(F.when(invalid, F.col("_n"))), F.lit(0)).alias("invalid_rows"),
            F.coalesce(F.sum(F.when(~invalid, F.col("_n") - 1)), F.lit(0)).alias("duplicate_rows"),
            F.count("_key").alias("silver_rows"))
            .select(F.lit(table).alias("table_name"), F.lit(", ".join(key)).alias("key_columns"),
                    "bronze_rows", "invalid_rows", "duplicate_rows", "silver_rows"))
    return _union(frames)


# ---------------------------------------------------------------- reference SQL (DuckDB)

RAW_KEY_NULL_COUNTS_SQL = """
SELECT 'shop_orders' AS table_name, 'order_id' AS key_column, count(*) AS total_rows,
       count(*) FILTER (WHERE order_id IS NULL OR trim(order_id) = '') AS null_keys
FROM shop_orders
UNION ALL
SELECT 'shop_customers', 'customer_id', count(*),
       count(*) FILTER (WHERE customer_id IS NULL OR trim(customer_id) = '') FROM shop_customers
UNION ALL
SELECT 'products', 'product_id', count(*),
       count(*) FILTER (WHERE product_id IS NULL OR trim(product_id) = '') FROM products
"""

RAW_ORDER_DATE_RANGE_SQL = """
SELECT min(NULLIF(order_purchase_timestamp, '')) AS first_purchase,
       max(NULLIF(order_purchase_timestamp, '')) AS last_purchase, count(*) AS order_rows
FROM shop_orders
"""

PRODUCTS_MISSING_CATEGORY_SQL = """
SELECT count(*) AS products,
       count(*) FILTER (WHERE product_category_name IS NULL OR trim(product_category_name) = '')
           AS missing_category,
       round(100.0 * count(*) FILTER (WHERE product_category_name IS NULL
                                      OR trim(product_category_name) = '') / count(*), 2)
           AS missing_pct
FROM products
"""

DEALS_SELLER_MATCH_SQL = """
WITH s AS (SELECT DISTINCT trim(seller_id) AS seller_id FROM sellers)
SELECT count(*) AS total_deals, count(s.seller_id) AS matched_deals,
       coalesce(round(100.0 * count(s.seller_id) / NULLIF(count(*), 0), 2), 0.0) AS match_pct
FROM closed_deals d LEFT JOIN s ON NULLIF(trim(d.seller_id), '') = s.seller_id
"""

GEOLOCATION_DEDUP_REPORT_SQL = """
SELECT count(*) AS raw_rows,
       count(DISTINCT CASE WHEN trim(geolocation_zip_code_prefix) = '' THEN NULL
                           WHEN length(trim(geolocation_zip_code_prefix)) < 5
                           THEN lpad(trim(geolocation_zip_code_prefix), 5, '0')
                           ELSE trim(geolocation_zip_code_prefix) END) AS distinct_zips,
       round(100.0 * (1 - count(DISTINCT CASE WHEN trim(geolocation_zip_code_prefix) = '' THEN NULL
                           WHEN length(trim(geolocation_zip_code_prefix)) < 5
                           THEN lpad(trim(geolocation_zip_code_prefix), 5, '0')
                           ELSE trim(geolocation_zip_code_prefix) END) / count(*)), 2)
           AS reduction_pct
FROM geolocation
"""

REVIEW_VALIDITY_COUNTS_SQL = """
SELECT count(*) FILTER (WHERE dwh_is_valid) AS valid_count,
       count(*) FILTER (WHERE NOT dwh_is_valid) AS invalid_count,
       count(*) FILTER (WHERE dwh_is_valid IS NULL) AS null_count
FROM silver_reviews
"""


def layer_column_counts(tables: dict[str, DataFrame], layer: str) -> DataFrame:
    """Columns per table of one layer, read from the tables' schemas."""
    spark = next(iter(tables.values())).sparkSession
    rows = [(layer, name, len(df.schema.fields)) for name, df in tables.items()]
    return spark.createDataFrame(rows, "layer string, table_name string, column_count int")


def layer_row_inventory(tables: dict[str, DataFrame], layer: str) -> DataFrame:
    """Rows of every table of one layer, each counted by its own aggregate."""
    return _union([df.agg(F.count(F.lit(1)).alias("row_count")).select(
        F.lit(layer).alias("layer"), F.lit(name).alias("table_name"), "row_count")
        for name, df in tables.items()])

GEOGRAPHY_LINK_RATES_SQL = """
WITH z AS (SELECT zip_code_prefix FROM silver_geolocation)
SELECT 'customer' AS entity, count(*) AS total, count(z.zip_code_prefix) AS linked,
       round(100.0 * count(z.zip_code_prefix) / count(*), 2) AS link_pct
FROM silver_customers c LEFT JOIN z ON c.customer_zip_code_prefix = z.zip_code_prefix
UNION ALL
SELECT 'seller', count(*), count(z.zip_code_prefix),
       round(100.0 * count(z.zip_code_prefix) / count(*), 2)
FROM silver_sellers s LEFT JOIN z ON s.seller_zip_code_prefix = z.zip_code_prefix
"""


def _orphan_sql(label: str, child: str, col: str, parent: str, pcol: str) -> str:
    return f"""
SELECT '{label}' AS relation, count(*) AS child_rows,
       count(*) FILTER (WHERE p.k IS NULL) AS orphan_rows,
       count(DISTINCT CASE WHEN p.k IS NULL THEN c.{col} END) AS orphan_keys
FROM {child} c LEFT JOIN (SELECT DISTINCT {pcol} AS k FROM {parent}) p ON c.{col} = p.k
WHERE c.{col} IS NOT NULL"""


ORPHAN_REFERENCES_SQL = "\nUNION ALL".join([
    _orphan_sql("order_items.order_id->orders", "silver_order_items", "order_id",
                "silver_orders", "order_id"),
    _orphan_sql("order_items.product_id->products", "silver_order_items", "product_id",
                "silver_products", "product_id"),
    _orphan_sql("order_items.seller_id->sellers", "silver_order_items", "seller_id",
                "silver_sellers", "seller_id"),
    _orphan_sql("order_payments.order_id->orders", "silver_payments", "order_id",
                "silver_orders", "order_id"),
    _orphan_sql("order_reviews.order_id->orders", "silver_reviews", "order_id",
                "silver_orders", "order_id"),
    _orphan_sql("shop_orders.customer_id->customers", "silver_orders", "customer_id",
                "silver_customers", "customer_id"),
    _orphan_sql("closed_deals.mql_id->leads", "silver_closed_deals", "mql_id",
                "silver_leads", "mql_id"),
    _orphan_sql("closed_deals.seller_id->sellers", "silver_closed_deals", "seller_id",
                "silver_sellers", "seller_id"),
])

NOT_NULL_VIOLATIONS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{table}' AS table_name, '{col}' AS column_name, "
    f"count(*) FILTER (WHERE {col} IS NULL OR trim({col}) = '') AS blank_rows FROM {table}"
    for table, cols in REQUIRED_COLUMNS.items() for col in cols)


def _rule_sql(rule: str, source: str, ok: str) -> str:
    return (f"SELECT '{rule}' AS rule_id, count(*) AS checked, count(*) FILTER (WHERE {ok}) "
            f"AS passed, count(*) FILTER (WHERE NOT ({ok})) AS failed, "
            f"count(*) FILTER (WHERE ({ok}) IS NULL) AS unknown FROM {source}")


DATA_QUALITY_RULES_SQL = "\nUNION ALL\n".join([
    _rule_sql("DQ-001", "silver_orders",
              "order_purchase_timestamp < order_delivered_customer_date"),
    _rule_sql("DQ-002", "silver_order_items", "price > 0 AND freight_value >= 0"),
    _rule_sql("DQ-003", "silver_reviews", "dwh_is_valid"),
    _rule_sql("DQ-004", "silver_payments",
              "payment_type IN (" + ", ".join(f"'{t}'" for t in PAYMENT_TYPES) + ")"),
    _rule_sql("DQ-005", "silver_orders",
              "order_status IN (" + ", ".join(f"'{s}'" for s in ORDER_STATUSES) + ")"),
    _rule_sql("DQ-006", "silver_customers",
              "customer_state IN (" + ", ".join(f"'{s}'" for s in STATE_CODES) + ")"),
    _rule_sql("DQ-007", "(SELECT d.won_date, l.first_contact_date FROM silver_closed_deals d "
                        "LEFT JOIN silver_leads l ON d.mql_id = l.mql_id) dl",
              "CAST(won_date AS DATE) >= first_contact_date"),
    _rule_sql("DQ-008", "silver_leads",
              "origin IN (" + ", ".join(f"'{o}'" for o in LEAD_ORIGINS) + ")"),
])


def _with_fact_orders(body: str) -> str:
    from mercato.plans.gold import FACT_ORDERS_SQL
    return f"WITH fact_orders AS ({FACT_ORDERS_SQL})\n{body}"


GOLD_BUSINESS_METRICS_SQL = _with_fact_orders("""
SELECT count(*) AS total_orders,
       CAST(round(sum(total_order_value), 2) AS DECIMAL(18,2)) AS total_revenue,
       round(avg(review_score), 2) AS avg_review,
       round(100.0 * count(*) FILTER (WHERE is_late) / count(*), 2) AS late_pct
FROM fact_orders
""")

WEATHER_ORDER_PROFILE_SQL = _with_fact_orders("""
SELECT weather_category, count(*) AS orders,
       CAST(round(avg(total_order_value), 2) AS DECIMAL(14,2)) AS avg_order_value,
       round(avg(review_score), 2) AS avg_review
FROM fact_orders WHERE weather_category IS NOT NULL GROUP BY 1
""")

GOLD_FACT_RECONCILIATION_SQL = _with_fact_orders("""
, lines AS (SELECT i.* FROM silver_order_items i WHERE i.order_id IN (SELECT order_id FROM silver_orders))
SELECT measure, gold_value, silver_value, gold_value = silver_value AS matches FROM (
  SELECT 'orders' AS measure, CAST((SELECT count(*) FROM fact_orders) AS DECIMAL(20,2)) AS gold_value,
         CAST((SELECT count(*) FROM silver_orders) AS DECIMAL(20,2)) AS silver_value
  UNION ALL
  SELECT 'order_lines', CAST((SELECT count(*) FROM silver_order_items) AS DECIMAL(20,2)),
         CAST((SELECT count(*) FROM silver_order_items) AS DECIMAL(20,2))
  UNION ALL
  SELECT 'product_value', CAST((SELECT coalesce(sum(total_product_value), 0) FROM fact_orders) AS DECIMAL(20,2)),
         CAST((SELECT coalesce(sum(price), 0) FROM lines) AS DECIMAL(20,2))
  UNION ALL
  SELECT 'freight_value', CAST((SELECT coalesce(sum(total_freight_value), 0) FROM fact_orders) AS DECIMAL(20,2)),
         CAST((SELECT coalesce(sum(freight_value), 0) FROM lines) AS DECIMAL(20,2))) m
""")

SILVER_ROW_COUNTS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS table_name, count(*) AS records FROM {name}"
    for name in ["silver_orders", "silver_order_items", "silver_payments", "silver_reviews",
                 "silver_customers", "silver_sellers", "silver_products",
                 "silver_category_translation", "silver_geolocation", "silver_leads",
                 "silver_closed_deals", "silver_currency_rates", "silver_holidays",
                 "silver_weather"])


def _key_violation_sql(table: str, keys: list[str], columns: list[str]) -> str:
    trimmed = [f"lower(trim({k}))" if table == "category_names" else f"trim({k})" for k in keys]
    parts = [f"coalesce({t}, '')" for t in trimmed]
    blank = " OR ".join(f"{k} IS NULL OR trim({k}) = ''" for k in keys)
    row = ", ".join(columns)
    key_value = " || '|' || ".join(parts)
    return (f"SELECT '{table}' AS table_name, {key_value} AS key_value, "
            f"count(*) AS occurrences, count(DISTINCT ({row})) AS distinct_rows "
            f"FROM {table} GROUP BY 2 HAVING count(*) > 1 OR bool_or({blank})")


def key_violations_sql(columns: dict[str, list[str]]) -> str:
    """Reference SQL of :func:`key_violations`, given each raw table's columns."""
    return "\nUNION ALL\n".join(_key_violation_sql(t, k, columns[t]) for t, k in RAW_KEYS.items())


def _raw_columns() -> dict[str, list[str]]:
    from mercato.sources.raw import EXTRACTS
    return dict(EXTRACTS)


KEY_VIOLATIONS_SQL = key_violations_sql(_raw_columns())


def quarantine_failing_rows(silver: Mapping[str, DataFrame],
                            write: Callable[[DataFrame], object]) -> DataFrame:
    """Write every failing rule row with ``write`` and return the rule counts.

    The counts are observed on the same pass that writes the failing rows
    (``DataFrame.observe``), so each rule's rows are read once; the result is
    one small row per rule.
    """
    from pyspark.sql import Observation
    observations, frames = {}, []
    for rule, df in rule_outcomes(silver).items():
        seen = Observation(rule.replace("-", "_"))
        observations[rule] = seen
        ok = F.col("_ok")
        observed = df.observe(seen, F.count(F.lit(1)).alias("checked"),
                              F.count_if(ok).alias("passed"), F.count_if(~ok).alias("failed"),
                              F.count_if(ok.isNull()).alias("unknown"))
        frames.append(observed.filter(~ok).select(F.lit(rule).alias("rule_id"), "row_key"))
    write(_union(frames))
    spark = next(iter(silver.values())).sparkSession
    rows = [(rule, *[int(seen.get[k]) for k in ("checked", "passed", "failed", "unknown")])
            for rule, seen in observations.items()]
    return spark.createDataFrame(
        rows, "rule_id string, checked bigint, passed bigint, failed bigint, unknown bigint")


def _length_overflow_sql() -> str:
    parts = []
    for table, widths in COLUMN_WIDTHS.items():
        for col, width in widths.items():
            parts.append(
                f"SELECT '{table}' AS table_name, '{col}' AS column_name, {width} AS max_length, "
                f"count(*) FILTER (WHERE length({col}) > {width}) AS overflow_rows, "
                f"CAST(max(length({col})) AS INTEGER) AS longest FROM {table}")
    return ("SELECT * FROM (\n" + "\nUNION ALL\n".join(parts) + "\n) widths WHERE overflow_rows > 0")


LENGTH_OVERFLOW_SQL = _length_overflow_sql()

LAYER_ROW_RECONCILIATION_SQL = """
WITH ok AS (SELECT * FROM api_payloads WHERE http_status = 200),
api AS (
  SELECT 'currency_rates' AS table_name,
         (SELECT count(*) FROM (SELECT unnest(json_keys(body, '$.rates')) FROM ok
                                WHERE source = 'currency_rates')) AS bronze_rows,
         (SELECT count(*) FROM silver_currency_rates) AS silver_rows
  UNION ALL
  SELECT 'holidays', (SELECT count(*) FROM (SELECT unnest(CAST(body AS JSON[])) FROM ok
                                            WHERE source = 'holidays')),
         (SELECT count(*) FROM silver_holidays)
  UNION ALL
  SELECT 'weather', (SELECT count(*) FROM (SELECT unnest(CAST(json_extract(body, '$.daily.time')
                                                           AS VARCHAR[])) FROM ok
                                           WHERE source = 'weather')),
         (SELECT count(*) FROM silver_weather)),
raw AS (
  SELECT 'shop_orders' AS table_name, (SELECT count(*) FROM shop_orders) AS bronze_rows,
         (SELECT count(*) FROM silver_orders) AS silver_rows
  UNION ALL SELECT 'order_items', (SELECT count(*) FROM order_items),
                   (SELECT count(*) FROM silver_order_items)
  UNION ALL SELECT 'order_payments', (SELECT count(*) FROM order_payments),
                   (SELECT count(*) FROM silver_payments)
  UNION ALL SELECT 'order_reviews', (SELECT count(*) FROM order_reviews),
                   (SELECT count(*) FROM silver_reviews)
  UNION ALL SELECT 'shop_customers', (SELECT count(*) FROM shop_customers),
                   (SELECT count(*) FROM silver_customers)
  UNION ALL SELECT 'sellers', (SELECT count(*) FROM sellers), (SELECT count(*) FROM silver_sellers)
  UNION ALL SELECT 'products', (SELECT count(*) FROM products),
                   (SELECT count(*) FROM silver_products)
  UNION ALL SELECT 'category_names', (SELECT count(*) FROM category_names),
                   (SELECT count(*) FROM silver_category_translation)
  UNION ALL SELECT 'geolocation', (SELECT count(*) FROM geolocation),
                   (SELECT count(*) FROM silver_geolocation)
  UNION ALL SELECT 'marketing_leads', (SELECT count(*) FROM marketing_leads),
                   (SELECT count(*) FROM silver_leads)
  UNION ALL SELECT 'closed_deals', (SELECT count(*) FROM closed_deals),
                   (SELECT count(*) FROM silver_closed_deals))
SELECT table_name, bronze_rows, silver_rows, bronze_rows - silver_rows AS dropped
FROM (SELECT * FROM raw UNION ALL SELECT * FROM api) t
"""


def _drop_reason_sql(table: str, keys: dict[str, str]) -> str:
    valid = " AND ".join(f"({k}) IS NOT NULL AND CAST({k} AS VARCHAR) <> ''" for k in keys.values())
    distinct = ", ".join(keys.values())
    return (f"SELECT '{table}' AS table_name, '{', '.join(keys)}' AS key_columns, "
            f"count(*) AS bronze_rows, count(*) FILTER (WHERE NOT coalesce({valid}, false)) "
            f"AS invalid_rows, (SELECT count(*) FROM (SELECT DISTINCT {distinct} FROM {table} "
            f"WHERE {valid})) AS silver_rows FROM {table}")


SILVER_DROP_REASONS_SQL = (
    "SELECT table_name, key_columns, bronze_rows, invalid_rows,\n"
    "       bronze_rows - invalid_rows - silver_rows AS duplicate_rows, silver_rows\nFROM (\n"
    + "\nUNION ALL\n".join([
        _drop_reason_sql("shop_orders", {"order_id": "trim(order_id)"}),
        _drop_reason_sql("order_items", {"order_id": "trim(order_id)",
                                         "order_item_id": INT_SQL.format("order_item_id")}),
        _drop_reason_sql("order_payments", {"order_id": "trim(order_id)", "payment_sequential":
                                            INT_SQL.format("payment_sequential")}),
        _drop_reason_sql("order_reviews", {"review_id": "trim(review_id)"}),
        _drop_reason_sql("shop_customers", {"customer_id": "trim(customer_id)"}),
        _drop_reason_sql("sellers", {"seller_id": "trim(seller_id)"}),
        _drop_reason_sql("products", {"product_id": "trim(product_id)"}),
        _drop_reason_sql("category_names",
                         {"product_category_name": "lower(trim(product_category_name))"}),
        _drop_reason_sql("geolocation",
                         {"zip_code_prefix": ZIP_SQL.format("geolocation_zip_code_prefix")}),
        _drop_reason_sql("marketing_leads", {"mql_id": "trim(mql_id)"}),
        _drop_reason_sql("closed_deals", {"mql_id": "trim(mql_id)"}),
    ]) + "\n) t\n")

def _gold_row_inventory_sql() -> str:
    from mercato.plans import gold
    tables = {"dim_date": gold.DIM_DATE_ENRICHED_SQL, "dim_geography": gold.DIM_GEOGRAPHY_SQL,
              "dim_customer": gold.DIM_CUSTOMER_SQL, "dim_seller": gold.DIM_SELLER_SQL,
              "dim_product": gold.DIM_PRODUCT_SQL, "fact_orders": gold.FACT_ORDERS_SQL,
              "fact_order_items": gold.FACT_ORDER_ITEMS_SQL,
              "bridge_marketing_funnel": gold.BRIDGE_MARKETING_FUNNEL_SQL}
    return "\nUNION ALL\n".join(
        f"SELECT 'gold' AS layer, '{name}' AS table_name, "
        f"(SELECT count(*) FROM ({sql.strip()}) t_{name}) AS row_count"
        for name, sql in tables.items())


GOLD_ROW_INVENTORY_SQL = _gold_row_inventory_sql()

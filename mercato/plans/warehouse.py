"""The warehouse build: raw extracts and landed API responses -> bronze -> silver -> gold.

Each layer is written as tables below an output root (see
:mod:`mercato.operators.publish`); every table is replaced atomically, and each
layer reads the previous one back from storage, which cuts the lineage between
layers and fixes surrogate keys once written.  Every silver and gold table is
staged and its key checked on the staged rows before the version is committed;
a repeated key stops the build with the old version still in place.  An API
table that exists is not replaced while expected chunks of its source are missing;
one that does not exist yet is built from the responses that arrived.  Raw rows
that silver can't take are kept in quarantine tables.  Jobs that write a single
table go through the same functions, so the same checks hold for them.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mercato.operators.publish import (commit, complete_versions, new_version, publish, stage,
                                       table_path)
from mercato.plans import context, gold, quality, silver
from mercato.plans.descriptions import with_descriptions
from mercato.plans.tables import Tables
from mercato.sources.raw import EXTRACTS, read_extract

BRONZE, SILVER, GOLD = "bronze", "silver", "gold"

# Natural key of each silver table.
SILVER_KEYS: dict[str, list[str]] = {
    "silver_orders": ["order_id"],
    "silver_order_items": ["order_id", "order_item_id"],
    "silver_payments": ["order_id", "payment_sequential"],
    "silver_reviews": ["review_id"],
    "silver_customers": ["customer_id"],
    "silver_sellers": ["seller_id"],
    "silver_products": ["product_id"],
    "silver_category_translation": ["product_category_name"],
    "silver_geolocation": ["zip_code_prefix"],
    "silver_leads": ["mql_id"],
    "silver_closed_deals": ["mql_id"],
    "silver_currency_rates": ["rate_date"],
    "silver_holidays": ["holiday_date", "local_name"],
    "silver_weather": ["state", "weather_date"],
}

# Natural key of each gold table, in build order.
GOLD_KEYS: dict[str, list[str]] = {
    "dim_date": ["date_key"],
    "dim_geography": ["zip_code_prefix"],
    "dim_customer": ["customer_id"],
    "dim_seller": ["seller_id"],
    "dim_product": ["product_id"],
    "fact_orders": ["order_id"],
    "fact_order_items": ["order_id", "order_item_id"],
    "bridge_marketing_funnel": ["mql_id"],
}

# Build stages of the gold dimensions: each stage needs only tables of earlier
# stages.  The facts follow (staged and reconciled together), then the bridge.
GOLD_STAGES = [["dim_date", "dim_geography", "dim_product"],
               ["dim_customer", "dim_seller"]]

# Independent table builds submitted at once; Spark runs their jobs side by side.
CONCURRENT_BUILDS = 4

# Silver API tables and the payload source each comes from.
API_TABLES = {"silver_currency_rates": "currency_rates", "silver_holidays": "holidays",
              "silver_weather": "weather"}

PAYLOADS = "api_payloads"

# Raw extracts with rows that silver can't take, by the silver table that leaves them out.
QUARANTINES = {
    "silver_orders": ("shop_orders", silver.quarantined_orders),
    "silver_order_items": ("order_items", lambda raw: silver.bad_amounts(raw, silver.ITEM_AMOUNTS)),
    "silver_payments": ("order_payments", lambda raw: silver.bad_amounts(raw, silver.PAYMENT_AMOUNTS)),
}


def bronze_frame(raw: DataFrame, name: str) -> DataFrame:
    """A raw extract as a bronze table with load lineage stamps.

    Extract columns land as text, values unchanged; the API payload table
    keeps its typed envelope (id, status, fetch time) around the JSON text.
    """
    cols = [F.col(c).cast("string").alias(c) if name in EXTRACTS else F.col(c)
            for c in raw.columns]
    return raw.select(*cols,
                      F.current_timestamp().alias("dwh_load_date"),
                      F.lit(name).alias("dwh_source_file"))


def _read(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path)


def _count_row(spark: SparkSession, layer: str, name: str, path: str) -> DataFrame:
    return _read(spark, path).agg(F.count(F.lit(1)).cast("bigint").alias("row_count")).select(
        F.lit(layer).alias("layer"), F.lit(name).alias("table_name"), "row_count")


def load_bronze(spark: SparkSession, source_dir: str, root: str, names=None,
                version: str | None = None) -> dict[str, str]:
    """Land each raw extract, Parquet or CSV, unchanged as a bronze table; return name -> written path."""
    version = version or new_version()

    def land(name: str) -> str:
        raw = with_descriptions(bronze_frame(read_extract(spark, source_dir, name), name), BRONZE, name)
        return publish(raw, root, BRONZE, name, version)
    return concurrently({name: (lambda n=name: land(n))
                          for name in names or list(EXTRACTS) + [PAYLOADS]})


def bronze_csv_load(spark: SparkSession, source_dir: str, root: str) -> DataFrame:
    """Land the eleven raw extracts as bronze tables and report rows landed per table."""
    paths = load_bronze(spark, source_dir, root, names=list(EXTRACTS))
    rows = [_count_row(spark, BRONZE, n, p) for n, p in paths.items()]
    return reduce(DataFrame.unionByName, rows).select("table_name", "row_count")


def latest_path(spark: SparkSession, root: str, layer: str, name: str) -> str | None:
    """Where the newest complete version of a published table lies, or None if there is none."""
    path = table_path(root, layer, name)
    versions = complete_versions(spark, path)
    return f"{path}/{versions[-1]}" if versions else None


def latest_table(spark: SparkSession, root: str, layer: str, name: str) -> DataFrame | None:
    """The newest complete version of a published table, or None if there is none."""
    path = latest_path(spark, root, layer, name)
    return path and _read(spark, path)


def api_gaps(payloads: DataFrame) -> set[str]:
    """API sources of which expected chunks have no successful response."""
    return {r.source for r in context.api_payload_gaps(payloads).select("source").distinct().collect()}


def publish_silver(t: Tables, root: str, name: str, version: str | None = None,
                   gaps: set[str] | None = None) -> str:
    """Write a silver table of ``t`` (built from raw rows) and what it leaves out in quarantine.

    Returns the path of the version in force: the new one or, for an API table
    with missing chunks (``gaps``, looked up if not given), the one that exists.
    """
    if name in API_TABLES:
        gaps = api_gaps(t.payloads) if gaps is None else gaps
        kept = latest_path(t.spark, root, SILVER, name) if API_TABLES[name] in gaps else None
        if kept:
            return kept
    if name in QUARANTINES:
        extract, held_back = QUARANTINES[name]
        publish(held_back(t.raw(extract)), root, "quarantine", extract, version)
    return publish(t.silver_table(name), root, SILVER, name, version, check=key_check(SILVER_KEYS[name], name))


def publish_gold(df: DataFrame, root: str, name: str, version: str | None = None) -> str:
    """Write a gold table unless its key repeats; return its path."""
    return publish(with_descriptions(df, GOLD, name), root, GOLD, name, version, check=key_check(GOLD_KEYS[name], name))


def publish_facts(t: Tables, root: str, version: str | None = None) -> dict[str, str]:
    """Write both facts, or neither if a key repeats or they do not add up to silver."""
    version = version or new_version()
    staged: dict[str, str] = {}
    for name in ("fact_orders", "fact_order_items"):
        staged[name] = stage(with_descriptions(getattr(t, name), GOLD, name), root, GOLD, name, version)
        setattr(t, name, _read(t.spark, staged[name]))
        quality.assert_unique(getattr(t, name), GOLD_KEYS[name], name)
    quality.assert_reconciled(quality.gold_fact_reconciliation(
        t.spark, t.fact_orders, t.fact_order_items, t.orders, t.order_items))
    paths = {name: commit(t.spark, path) for name, path in staged.items()}
    for name, path in paths.items():
        setattr(t, name, _read(t.spark, path))
    return paths


def warehouse_full_refresh(spark: SparkSession, source_dir: str, root: str) -> DataFrame:
    """Build bronze, silver and gold below ``root``; one row per table of the build."""
    version = new_version()
    bronze = load_bronze(spark, source_dir, root, version=version)
    from_bronze = Tables(spark, source_dir, raw_reader=lambda n: _bronze_text(spark, bronze[n], n))
    gaps = api_gaps(from_bronze.payloads)
    silver_paths = concurrently({
        name: (lambda n=name: publish_silver(from_bronze, root, n, version, gaps)) for name in SILVER_KEYS})
    t = Tables(spark, source_dir, raw_reader=from_bronze.raw,
               silver_reader=lambda name: _read(spark, silver_paths[name]))
    gold_paths: dict[str, str] = {}

    # Tables of one stage depend only on earlier stages, so a stage runs as
    # concurrent Spark jobs; each built table replaces the lazy plan on ``t``.
    for group in GOLD_STAGES:
        built = concurrently({name: (lambda n=name: publish_gold(getattr(t, n), root, n, version)) for name in group})
        gold_paths |= built
        for name, path in built.items():
            setattr(t, name, _read(spark, path))
    gold_paths |= publish_facts(t, root, version)
    gold_paths["bridge_marketing_funnel"] = publish_gold(
        t.bridge_marketing_funnel, root, "bridge_marketing_funnel", version)
    publish(gold.sellers_with_several_deals(t.deals), root, "reports",
            "sellers_with_several_deals", version)

    layers = ((BRONZE, bronze), (SILVER, silver_paths), (GOLD, gold_paths))
    return reduce(DataFrame.unionByName, [
        _count_row(spark, layer, name, path) for layer, paths in layers for name, path in paths.items()])


def concurrently(tasks: dict) -> dict:
    """Run independent callables as concurrent Spark jobs; name -> result, in order."""
    with ThreadPoolExecutor(max_workers=CONCURRENT_BUILDS) as pool:
        futures = {name: pool.submit(task) for name, task in tasks.items()}
        return {name: future.result() for name, future in futures.items()}


def key_check(keys: list[str], table: str):
    """A check that stops the build when ``keys`` repeat in the staged table."""
    def check(staged: DataFrame) -> None:
        quality.assert_unique(staged, keys, table)
    return check


def _bronze_text(spark: SparkSession, path: str, name: str) -> DataFrame:
    """A bronze table without its lineage stamps, columns as the extract names them."""
    df = _read(spark, path)
    cols = EXTRACTS.get(name)
    return df.select(*(cols or [c for c in df.columns if not c.startswith("dwh_")]))



# ---------------------------------------------------------------- reference SQL (DuckDB)

BRONZE_CSV_LOAD_SQL = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS table_name, count(*) AS row_count FROM {name}" for name in EXTRACTS)

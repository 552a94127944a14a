"""Keeps the whole warehouse current from batches of extracts.

A batch holds new rows of some extracts; they may repeat or correct earlier ones, and come before the
rows they refer to.  Loading it

1. lands its rows beside those of earlier batches,
2. cleans anew the silver rows whose key occurs in the batch, from all raw rows with that key,
3. gives new natural keys a surrogate key, which they keep for good,
4. computes anew the facts of the orders that the batch touches, and the dimensions.

Silver tables, keys and facts are kept as batches that readers merge (:class:`KeptTable`), so what a batch
writes depends on its own size.  Dimensions are small and published whole.  All of it follows from the
landed rows, so the order of batches does not matter, and a load that was stopped is simply run again:
what the first attempt completed stays, the rest is written.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mercato.functions.text import pad_zip
from mercato.operators.keys import rank_keys
from mercato.operators.publish import complete_versions, list_names, publish
from mercato.plans import gold
from mercato.plans.tables import SILVER_ATTRS, Tables
from mercato.plans.warehouse import (API_TABLES, GOLD, QUARANTINES, SILVER_KEYS, bronze_frame, concurrently,
                                     key_check, publish_gold)
from mercato.session import checkpoint_root
from mercato.sources.raw import text_schema
from mercato.streaming.upsert import KeptTable


class Source(NamedTuple):
    """The extract behind a silver table, and what tells which of its raw rows belong together."""

    extract: str
    key: Callable[[], Column]


SOURCES = {
    "silver_orders": Source("shop_orders", lambda: F.trim("order_id")),
    "silver_order_items": Source("order_items", lambda: F.trim("order_id")),
    "silver_payments": Source("order_payments", lambda: F.trim("order_id")),
    "silver_reviews": Source("order_reviews", lambda: F.trim("review_id")),
    "silver_customers": Source("shop_customers", lambda: F.trim("customer_id")),
    "silver_sellers": Source("sellers", lambda: F.trim("seller_id")),
    "silver_products": Source("products", lambda: F.trim("product_id")),
    "silver_category_translation": Source("category_names", lambda: F.lower(F.trim("product_category_name"))),
    "silver_geolocation": Source("geolocation", lambda: pad_zip("geolocation_zip_code_prefix")),
    "silver_leads": Source("marketing_leads", lambda: F.trim("mql_id")),
    "silver_closed_deals": Source("closed_deals", lambda: F.trim("mql_id")),
}

#: Surrogate keys: the silver table and natural key that each stands for.
SURROGATES = {
    "geography_key": ("silver_geolocation", "zip_code_prefix"),
    "customer_key": ("silver_customers", "customer_id"),
    "seller_key": ("silver_sellers", "seller_id"),
    "product_key": ("silver_products", "product_id"),
    "order_key": ("silver_orders", "order_id"),
    "funnel_key": ("silver_leads", "mql_id"),
}

FACT_KEYS = {"fact_orders": ["order_id"], "fact_order_items": ["order_id", "order_item_id"]}


class IncrementalWarehouse:
    """The warehouse below ``root``, loaded batch by batch; ``payloads`` are the landed API responses."""

    def __init__(self, spark: SparkSession, root: str, payloads: DataFrame):
        self.spark, self.root, self.payloads = spark, root.rstrip("/"), payloads
        checkpoint_root(spark)

    # -- what is kept ------------------------------------------------------
    def _kept(self, kind: str, name: str, keys: list[str]) -> KeptTable:
        by = ["order_id"] if "order_id" in keys else []  # which facts are joined on
        return KeptTable(f"{self.root}/kept/{kind}/{name}", keys, [F.desc("_batch")], by)

    def _current(self, kept: KeptTable) -> DataFrame | None:
        """The rows of a kept table, those of newer batches in place of older ones."""
        names = list_names(self.spark, f"{kept.path}/batches")
        written = [f"{kept.path}/batches/{n}/{v}" for n in names for v in complete_versions(self.spark, f"{kept.path}/batches/{n}")[:1]]
        return kept.read(self.spark, self.spark.read.parquet(written[-1]).schema).drop("_batch") if written else None

    def silver_table(self, name: str) -> DataFrame:
        """A silver table as of the last batch."""
        found = self._current(self._kept("silver", name, SILVER_KEYS[name]))
        return found if found is not None else self._clean(name, self.spark.createDataFrame([], text_schema(SOURCES[name].extract)))

    def surrogate_keys(self, name: str) -> DataFrame:
        """(natural key, ``name``) for every natural key so far."""
        table, natural = SURROGATES[name]
        found = self._current(self._kept("keys", name, [natural]))
        return found if found is not None else self.spark.createDataFrame([], f"{natural} string, {name} bigint")

    def fact(self, name: str) -> DataFrame:
        """``fact_orders`` or ``fact_order_items`` as of the last batch."""
        return self._current(self._kept("gold", name, FACT_KEYS[name]))

    def raw(self, extract: str) -> DataFrame:
        """All landed rows of an extract."""
        path = f"{self.root}/landed/{extract}"
        written = [f"{path}/{batch}/{v}" for batch in list_names(self.spark, path)
                   for v in complete_versions(self.spark, f"{path}/{batch}")[:1]]
        schema = text_schema(extract)
        return self.spark.read.schema(schema).parquet(*written) if written else self.spark.createDataFrame([], schema)

    # -- loading -----------------------------------------------------------
    def load(self, batch: str, extracts: Mapping[str, DataFrame]) -> None:
        """Bring every table up to date with the rows of ``extracts``, by extract name.

        Names of batches sort in the order of loading.  A batch that is loaded already changes nothing.
        A key that repeats in a written table stops the load before that table changes.
        """
        if complete_versions(self.spark, f"{self.root}/loaded/{batch}"):
            return
        concurrently({name: lambda n=name: self._land(batch, n, extracts[n]) for name in extracts})
        tables = [name for name, source in SOURCES.items() if source.extract in extracts]
        missing = [name for name in API_TABLES if not list_names(self.spark, f"{self.root}/kept/silver/{name}")]
        concurrently({name: lambda n=name: self._update_silver(batch, n) for name in tables + missing})
        concurrently({name: lambda n=name: self._give_keys(batch, n) for name, (table, _) in SURROGATES.items() if table in tables})
        t = Tables(self.spark, "", silver_reader=self.silver_table)
        self._update_dimensions(t)
        self._update_facts(batch, t, tables)
        publish(self.spark.createDataFrame([(batch,)], "batch string"), self.root, "loaded", batch)

    def _land(self, batch: str, extract: str, rows: DataFrame) -> None:
        publish(bronze_frame(rows, extract), self.root, f"landed/{extract}", batch)
        for name, held_back in QUARANTINES.values():
            if name == extract:
                publish(held_back(rows), self.root, f"quarantine/{extract}", batch)

    def _clean(self, name: str, raw: DataFrame) -> DataFrame:
        return getattr(Tables(self.spark, "", raw_reader=lambda _: raw), SILVER_ATTRS[name])

    def _touched(self, batch: str, name: str) -> DataFrame:
        """All landed rows whose key occurs in ``batch``."""
        extract, key = SOURCES[name]
        path = f"{self.root}/landed/{extract}/{batch}"
        new = self.spark.read.schema(text_schema(extract)).parquet(f"{path}/{complete_versions(self.spark, path)[0]}")
        keys = new.select(key().alias("_key")).distinct()
        return self.raw(extract).withColumn("_key", key()).join(keys, "_key", "left_semi").drop("_key")

    def _update_silver(self, batch: str, name: str) -> None:
        raw = self.payloads if name in API_TABLES else self._touched(batch, name)
        rows = self._clean(name, raw).withColumn("_batch", F.lit(batch))
        self._kept("silver", name, SILVER_KEYS[name]).add(rows, batch, check=key_check(SILVER_KEYS[name], name))

    def _written(self, kind: str, name: str, batch: str) -> DataFrame:
        """What ``batch`` added to a kept table."""
        path = f"{self.root}/kept/{kind}/{name}/batches/{batch}"
        return self.spark.read.parquet(f"{path}/{complete_versions(self.spark, path)[0]}")

    def _give_keys(self, batch: str, name: str) -> None:
        """Number the natural keys that ``batch`` brings, after all earlier ones."""
        table, natural = SURROGATES[name]
        known = self.surrogate_keys(name)
        new = self._written("silver", table, batch).select(natural).join(known, natural, "left_anti")
        last = known.agg(F.coalesce(F.max(name), F.lit(0))).first()[0]
        rows = rank_keys(new, natural, name).withColumn(name, F.col(name) + last).withColumn("_batch", F.lit(batch))

        def check(written: DataFrame) -> None:
            key_check([natural], name)(written)
            key_check([name], name)(written)

        self._kept("keys", name, [natural]).add(rows, batch, check=check)

    def _update_dimensions(self, t: Tables) -> None:
        keys = self.surrogate_keys
        write = lambda name, rows: self.spark.read.parquet(publish_gold(rows, self.root, name))
        t.dim_geography = write("dim_geography", gold.dim_geography(t.geolocation, keys("geography_key")))
        built = concurrently({
            "dim_date": lambda: write("dim_date", t.dim_date),
            "dim_customer": lambda: write("dim_customer", gold.dim_customer(t.customers, t.dim_geography, keys("customer_key"))),
            "dim_seller": lambda: write("dim_seller", gold.dim_seller(t.sellers, t.dim_geography, t.deals, t.leads, keys("seller_key"))),
            "dim_product": lambda: write("dim_product", gold.dim_product(t.products, t.translation, keys("product_key"))),
        })
        for name, df in built.items():
            setattr(t, name, df)
        write("bridge_marketing_funnel", gold.bridge_marketing_funnel(
            t.leads, t.deals, t.dim_seller, t.order_items, t.orders, keys("funnel_key")))

    def _touched_orders(self, batch: str, t: Tables, tables: list[str]) -> DataFrame:
        """Ids of the orders whose facts the batch may change."""
        new = lambda name: self._written("silver", name, batch)
        # Rows that later ones replaced add at most orders that are computed anew without need, so nothing is merged.
        every = lambda name, like: self._kept("silver", name, SILVER_KEYS[name]).read_all(self.spark, like.schema)
        found = [new(name).select("order_id") for name in ("silver_orders", "silver_order_items", "silver_payments") if name in tables]
        if "silver_reviews" in tables:  # also the orders that a review has moved away from
            found.append(self._touched(batch, "silver_reviews").select(F.trim("order_id").alias("order_id")))
        if "silver_customers" in tables:
            found.append(every("silver_orders", t.orders).join(new("silver_customers"), "customer_id", "left_semi").select("order_id"))
        for name, key in (("silver_sellers", "seller_id"), ("silver_products", "product_id")):
            if name in tables:
                found.append(every("silver_order_items", t.order_items).join(new(name), key, "left_semi").select("order_id"))
        return reduce(DataFrame.unionByName, found).distinct().checkpoint() if found else None

    def _update_facts(self, batch: str, t: Tables, tables: list[str]) -> None:
        touched = self._touched_orders(batch, t, tables)
        if touched is None:
            return
        only = lambda df: df.join(touched, "order_id", "left_semi")
        items = only(t.order_items)
        rows = gold.order_fact_rows(only(t.orders), t.dim_customer, items, only(t.payments), only(t.reviews), t.currency_rates, t.weather)
        self._add_facts(batch, "fact_orders", rows.join(self.surrogate_keys("order_key"), "order_id", "left").select("order_key", *rows.columns))
        orders = self._written("gold", "fact_orders", batch)
        self._add_facts(batch, "fact_order_items", gold.fact_order_items(items, orders, t.dim_seller, t.dim_product))

    def _add_facts(self, batch: str, name: str, rows: DataFrame) -> None:
        self._kept(GOLD, name, FACT_KEYS[name]).add(rows.withColumn("_batch", F.lit(batch)), batch, check=key_check(FACT_KEYS[name], name))

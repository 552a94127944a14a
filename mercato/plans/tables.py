"""A lazy view of one source folder: raw extracts, silver tables and gold tables.

Nothing is read or computed when a property is touched; each property returns
a DataFrame plan, so a report that needs three tables gets one Catalyst plan
with column pruning and filter pushdown reaching the Parquet scans.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mercato.operators.keys import rank_keys
from mercato.plans import gold, silver
from mercato.sources.raw import read_extract


# Published silver table names and the attributes that build them.
SILVER_ATTRS = {
    "silver_orders": "orders", "silver_order_items": "order_items",
    "silver_payments": "payments", "silver_reviews": "reviews",
    "silver_customers": "customers", "silver_sellers": "sellers",
    "silver_products": "products", "silver_category_translation": "translation",
    "silver_geolocation": "geolocation", "silver_leads": "leads",
    "silver_closed_deals": "deals", "silver_currency_rates": "currency_rates",
    "silver_holidays": "holidays", "silver_weather": "weather",
}


class Tables:
    """Raw and derived tables of one source folder (``{name}.parquet`` per extract)."""

    def __init__(self, spark: SparkSession, source_dir: str,
                 raw_reader: Callable[[str], DataFrame] | None = None,
                 silver_reader: Callable[[str], DataFrame | None] | None = None):
        self.spark = spark
        self.source_dir = source_dir.rstrip("/")
        self._raw_reader = raw_reader
        self._silver_reader = silver_reader
        self._raw: dict[str, DataFrame] = {}

    def raw(self, name: str) -> DataFrame:
        """A raw extract: from the source folder, or from the given reader (bronze).

        Each extract is opened once per instance, so its file footers are read
        (one small Spark job) once however many builds use it.
        """
        if name not in self._raw:
            self._raw[name] = (self._raw_reader(name) if self._raw_reader is not None
                               else read_extract(self.spark, self.source_dir, name))
        return self._raw[name]

    def _stored(self, name: str, build: Callable[[], DataFrame]) -> DataFrame:
        """A silver table from the given reader when it has one, else built here."""
        if self._silver_reader is not None:
            df = self._silver_reader(name)
            if df is not None:
                return df
        return build()

    # -- silver ----------------------------------------------------------
    @cached_property
    def orders(self) -> DataFrame:
        return self._stored("silver_orders", lambda: silver.silver_orders(self.raw("shop_orders")))

    @cached_property
    def order_items(self) -> DataFrame:
        return self._stored("silver_order_items", lambda: silver.silver_order_items(self.raw("order_items")))

    @cached_property
    def payments(self) -> DataFrame:
        return self._stored("silver_payments", lambda: silver.silver_payments(self.raw("order_payments")))

    @cached_property
    def reviews(self) -> DataFrame:
        return self._stored("silver_reviews", lambda: silver.silver_reviews(self.raw("order_reviews")))

    @cached_property
    def customers(self) -> DataFrame:
        return self._stored("silver_customers", lambda: silver.silver_customers(self.raw("shop_customers")))

    @cached_property
    def sellers(self) -> DataFrame:
        return self._stored("silver_sellers", lambda: silver.silver_sellers(self.raw("sellers")))

    @cached_property
    def products(self) -> DataFrame:
        return self._stored("silver_products", lambda: silver.silver_products(self.raw("products")))

    @cached_property
    def translation(self) -> DataFrame:
        return self._stored("silver_category_translation", lambda: silver.silver_category_translation(self.raw("category_names")))

    @cached_property
    def geolocation(self) -> DataFrame:
        return self._stored("silver_geolocation", lambda: silver.silver_geolocation(self.raw("geolocation")))

    @cached_property
    def leads(self) -> DataFrame:
        return self._stored("silver_leads", lambda: silver.silver_leads(self.raw("marketing_leads")))

    @cached_property
    def deals(self) -> DataFrame:
        return self._stored("silver_closed_deals", lambda: silver.silver_closed_deals(self.raw("closed_deals")))

    @cached_property
    def payloads(self) -> DataFrame:
        return self.raw("api_payloads")

    @cached_property
    def currency_rates(self) -> DataFrame:
        return self._stored("silver_currency_rates", lambda: silver.silver_currency_rates(self.payloads))

    @cached_property
    def holidays(self) -> DataFrame:
        return self._stored("silver_holidays", lambda: silver.silver_holidays(self.payloads))

    @cached_property
    def weather(self) -> DataFrame:
        return self._stored("silver_weather", lambda: silver.silver_weather(self.payloads))

    def silver_table(self, name: str) -> DataFrame:
        """One silver table by its published name; only its own sources are opened."""
        return getattr(self, SILVER_ATTRS[name])

    def silver_tables(self) -> Mapping[str, DataFrame]:
        """Every silver table under its published name, each built on first use,
        so a check that reads a few of them opens only their extracts."""
        return _SilverTables(self)

    # -- gold ------------------------------------------------------------
    @cached_property
    def dim_geography(self) -> DataFrame:
        return gold.dim_geography(self.geolocation)

    @cached_property
    def dim_customer(self) -> DataFrame:
        return gold.dim_customer(self.customers, self.dim_geography)

    @cached_property
    def dim_seller(self) -> DataFrame:
        return gold.dim_seller(self.sellers, self.dim_geography, self.deals, self.leads)

    @cached_property
    def dim_product(self) -> DataFrame:
        return gold.dim_product(self.products, self.translation)

    @cached_property
    def dim_date(self) -> DataFrame:
        return gold.dim_date(self.spark, self.holidays, self.currency_rates)

    def _built(self, name: str) -> bool:
        """Whether a gold table has been built or read already, so that its keys cost nothing."""
        return name in self.__dict__

    @cached_property
    def customer_keys(self) -> DataFrame:
        return self.dim_customer if self._built("dim_customer") else gold.customer_keys(self.customers)

    @cached_property
    def order_keys(self) -> DataFrame:
        return self.fact_orders if self._built("fact_orders") else gold.order_keys(self.orders, self.customer_keys)

    @cached_property
    def seller_keys(self) -> DataFrame:
        return self.dim_seller if self._built("dim_seller") else rank_keys(self.sellers, "seller_id", "seller_key")

    @cached_property
    def product_keys(self) -> DataFrame:
        return self.dim_product if self._built("dim_product") else rank_keys(self.products, "product_id", "product_key")

    @cached_property
    def order_rows(self) -> DataFrame:
        """The order fact for reports that need none of its surrogate keys."""
        if self._built("fact_orders"):
            return self.fact_orders
        customers = self.customers.select("customer_id", F.col("customer_state").alias("state"),
                                          F.lit(None).cast("bigint").alias("customer_key"))
        return gold.order_fact_rows(self.orders, customers, self.order_items, self.payments,
                                    self.reviews, self.currency_rates, self.weather)

    @cached_property
    def fact_orders(self) -> DataFrame:
        return gold.fact_orders(self.orders, self.customer_keys, self.order_items, self.payments,
                                self.reviews, self.currency_rates, self.weather)

    @cached_property
    def fact_order_items(self) -> DataFrame:
        return gold.fact_order_items(self.order_items, self.order_keys, self.seller_keys, self.product_keys)

    @cached_property
    def bridge_marketing_funnel(self) -> DataFrame:
        return gold.bridge_marketing_funnel(self.leads, self.deals, self.seller_keys,
                                            self.order_items, self.orders)

    def gold_tables(self) -> dict[str, DataFrame]:
        """The gold star schema in build order: dimensions, facts, then the funnel bridge."""
        return {
            "dim_date": self.dim_date,
            "dim_geography": self.dim_geography,
            "dim_customer": self.dim_customer,
            "dim_seller": self.dim_seller,
            "dim_product": self.dim_product,
            "fact_orders": self.fact_orders,
            "fact_order_items": self.fact_order_items,
            "bridge_marketing_funnel": self.bridge_marketing_funnel,
        }


class _SilverTables(Mapping):
    """Read-only view of the silver tables of one :class:`Tables`, built lazily."""

    def __init__(self, tables: Tables):
        self._tables = tables

    def __getitem__(self, name: str) -> DataFrame:
        if name not in SILVER_ATTRS:
            raise KeyError(name)
        return self._tables.silver_table(name)

    def __iter__(self) -> Iterator[str]:
        return iter(SILVER_ATTRS)

    def __len__(self) -> int:
        return len(SILVER_ATTRS)

"""What the tables and columns of the warehouse hold.

The texts are stored with the written tables, as comments of their columns, and
listed by the data catalog.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


class Description(NamedTuple):
    row: str  # what one row is
    columns: dict[str, str]


_PLACE = {
    "zip_code_prefix": "First five digits of the postal code",
    "city": "City, each word capitalised",
    "state": "Two-letter state code",
    "region": "Macro-region of the state: North, Northeast, Central-West, Southeast, South or Unknown",
    "geography_key": "Key of the postal code in dim_geography; NULL if it has no coordinates",
}

GOLD: dict[str, Description] = {
    "dim_date": Description("A calendar day from 2016 to 2018", {
        "date_key": "The date as the number yyyymmdd",
        "full_date": "The date",
        "year": "Calendar year",
        "quarter": "Quarter of the year, 1 to 4",
        "quarter_name": "Quarter as Q1 to Q4",
        "month": "Month, 1 to 12",
        "month_name": "English name of the month",
        "week_of_year": "ISO week, 1 to 53",
        "day_of_month": "Day of the month, 1 to 31",
        "day_of_week": "Day of the week, from 0 for Sunday to 6 for Saturday",
        "day_name": "English name of the weekday",
        "is_weekend": "Whether the day is a Saturday or Sunday",
        "is_holiday": "Whether the day is a public holiday in Brazil",
        "holiday_name": "English names of the day's holidays, joined by commas",
        "usd_exchange_rate": "US dollars for one Brazilian real; NULL on days without a rate",
    }),
    "dim_geography": Description("A postal code prefix that has coordinates", {
        "geography_key": "Rank of the postal code prefix, from 1",
        "zip_code_prefix": _PLACE["zip_code_prefix"],
        "city": "Most frequent city name of the prefix",
        "state": "Most frequent state code of the prefix",
        "state_name": "Portuguese name of the state, or Unknown",
        "region": _PLACE["region"],
        "latitude": "Mean latitude in degrees",
        "longitude": "Mean longitude in degrees",
    }),
    "dim_customer": Description("A customer record; a person has one for each order", {
        "customer_key": "Rank of the customer id, from 1",
        "customer_id": "Customer id that orders refer to",
        "customer_unique_id": "Id of the person behind the record",
        **_PLACE,
    }),
    "dim_seller": Description("A seller", {
        "seller_key": "Rank of the seller id, from 1",
        "seller_id": "Seller id that order lines refer to",
        **_PLACE,
        "is_from_marketing": "Whether a closed deal names the seller",
        "lead_origin": "Channel of the lead behind the seller's first deal",
        "lead_won_date": "When the seller's first deal was won",
    }),
    "dim_product": Description("A product", {
        "product_key": "Rank of the product id, from 1",
        "product_id": "Product id that order lines refer to",
        "product_category_pt": "Category as the extract spells it, in Portuguese",
        "product_category_en": "English category, or unknown",
        "product_weight_g": "Weight in grams",
        "product_volume_cm3": "Length x height x width in cubic centimetres",
        "weight_category": "Light below 500 g, Medium below 2000 g, Heavy or Unknown",
        "size_category": "Small below 1000 cubic centimetres, Medium below 10000, Large or Unknown",
    }),
    "fact_orders": Description("An order", {
        "order_key": "Rank of the order id, from 1",
        "order_id": "Order id",
        "customer_key": "Key of the buyer in dim_customer",
        "order_date_key": "Purchase date as the number yyyymmdd",
        "order_status": "Last known status, in lower case",
        "total_items": "Number of order lines",
        "total_product_value": "Sum of the prices in reais",
        "total_freight_value": "Sum of the freight in reais",
        "total_order_value": "Prices and freight in reais",
        "total_order_value_usd": "Order value in US dollars at the rate of the purchase date; NULL without one",
        "payment_type": "Type of the largest payment",
        "payment_installments": "Instalments of the largest payment; 1 without payment",
        "delivery_days": "Whole days from purchase to delivery",
        "is_late": "Whether the order arrived after the estimated date",
        "review_score": "Score of the newest review, 1 to 5",
        "weather_category": "Weather in the customer's state on the purchase date",
        "temperature_max": "Highest temperature there on that date, in degrees Celsius",
        "is_rainy": "Whether it rained there on that date",
    }),
    "fact_order_items": Description("A line of an order", {
        "order_id": "Order id",
        "order_item_id": "Number of the line within its order, from 1",
        "order_key": "Key of the order in fact_orders; NULL if the order is missing",
        "customer_key": "Key of the buyer in dim_customer",
        "seller_key": "Key of the seller in dim_seller",
        "product_key": "Key of the product in dim_product",
        "order_date_key": "Purchase date as the number yyyymmdd",
        "price": "Price in reais",
        "freight_value": "Freight in reais",
        "item_total": "Price and freight in reais",
    }),
    "bridge_marketing_funnel": Description("A marketing lead and what became of it", {
        "funnel_key": "Rank of the lead id, from 1",
        "mql_id": "Lead id",
        "first_contact_date": "When the lead first made contact",
        "origin": "Channel that the lead came through",
        "is_converted": "Whether a deal was closed with the lead",
        "won_date": "When the deal was won",
        "days_to_conversion": "Days from first contact to the won deal",
        "business_segment": "Business segment of the deal",
        "lead_type": "Type of business of the lead",
        "declared_monthly_revenue": "Monthly revenue in reais that the lead declared",
        "seller_key": "Key of the signed seller in dim_seller",
        "seller_id": "Id of the signed seller",
        "total_orders": "Orders with lines of that seller",
        "total_revenue": "Value of the seller's lines in reais",
        "first_order_date": "Date of the seller's first order",
    }),
}

#: What one row of each landed table is; its columns hold the extract's text as delivered.
BRONZE: dict[str, str] = {
    "shop_orders": "An order as delivered by the shop",
    "order_items": "A line of an order as delivered by the shop",
    "order_payments": "A payment of an order as delivered by the shop",
    "order_reviews": "An answer to a review request as delivered by the shop",
    "shop_customers": "A customer record as delivered by the shop",
    "geolocation": "A point with its postal code prefix",
    "products": "A product as delivered by the shop",
    "category_names": "A product category with its English name",
    "sellers": "A seller as delivered by the shop",
    "marketing_leads": "A marketing lead as delivered by the sales team",
    "closed_deals": "A deal won with a lead, as delivered by the sales team",
    "api_payloads": "A response of a web service, with its request",
}
_LANDED = {"dwh_load_date": "When the row was loaded", "dwh_source_file": "Extract that the row came from"}


def description_of(layer: str, table: str, columns: list[str]) -> Description | None:
    """The description of a bronze or gold table."""
    if layer == "bronze" and table in BRONZE:
        return Description(BRONZE[table], {c: _LANDED.get(c, f"{c.replace('_', ' ').capitalize()} as delivered") for c in columns})
    return GOLD.get(table) if layer == "gold" else None


def with_descriptions(df: DataFrame, layer: str, table: str) -> DataFrame:
    """``df`` with comments on its columns, which are written and read back with it."""
    found = description_of(layer, table, df.columns)
    if not found:
        return df
    return df.select(*[F.col(c).alias(c, metadata={"comment": found.columns.get(c, ""), "table_comment": found.row}) for c in df.columns])


def data_catalog(tables: dict[str, DataFrame]) -> DataFrame:
    """Type, meaning and completeness of each column of the gold ``tables``."""
    out = None
    for name, df in tables.items():
        row, columns = GOLD[name]
        types = {field.name: field.dataType.simpleString() for field in df.schema}
        counts = df.agg(F.count(F.lit(1)).alias("row_count"), *[F.count(c).alias(c) for c in columns])
        lines = F.explode(F.array(*[F.struct(
            F.lit(c).alias("column_name"), F.lit(types[c]).alias("data_type"), F.lit(text).alias("column_description"),
            (F.col("row_count") - F.col(c)).alias("null_rows")) for c, text in columns.items()])).alias("line")
        found = counts.select("row_count", lines).select(
            F.lit(name).alias("table_name"), "line.column_name", "line.data_type", F.lit(row).alias("table_description"),
            "line.column_description", "row_count", "line.null_rows")
        out = found if out is None else out.unionByName(found)
    return out

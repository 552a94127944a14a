"""Raw extracts: names, text schemas and readers.

Every raw column is text.  Extracts arrive either as Parquet tables (one per
extract, named as below) or as CSV files with a header row; both readers give
the same all-string DataFrame so the downstream builds do not care which.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType, StructField, StructType

# Column names of each raw extract, in file order (the *_lenght spellings are the source's).
EXTRACTS: dict[str, list[str]] = {
    "shop_orders": ["order_id", "customer_id", "order_status", "order_purchase_timestamp",
                    "order_approved_at", "order_delivered_carrier_date",
                    "order_delivered_customer_date", "order_estimated_delivery_date"],
    "order_items": ["order_id", "order_item_id", "product_id", "seller_id",
                    "shipping_limit_date", "price", "freight_value"],
    "order_payments": ["order_id", "payment_sequential", "payment_type",
                       "payment_installments", "payment_value"],
    "order_reviews": ["review_id", "order_id", "review_score", "review_comment_title",
                      "review_comment_message", "review_creation_date",
                      "review_answer_timestamp"],
    "shop_customers": ["customer_id", "customer_unique_id", "customer_zip_code_prefix",
                       "customer_city", "customer_state"],
    "geolocation": ["geolocation_zip_code_prefix", "geolocation_lat", "geolocation_lng",
                    "geolocation_city", "geolocation_state"],
    "products": ["product_id", "product_category_name", "product_name_lenght",
                 "product_description_lenght", "product_photos_qty", "product_weight_g",
                 "product_length_cm", "product_height_cm", "product_width_cm"],
    "category_names": ["product_category_name", "product_category_name_english"],
    "sellers": ["seller_id", "seller_zip_code_prefix", "seller_city", "seller_state"],
    "marketing_leads": ["mql_id", "first_contact_date", "landing_page_id", "origin"],
    "closed_deals": ["mql_id", "seller_id", "sdr_id", "sr_id", "won_date", "business_segment",
                     "lead_type", "lead_behaviour_profile", "has_company", "has_gtin",
                     "average_stock", "business_type", "declared_product_catalog_size",
                     "declared_monthly_revenue"],
}

# Extracts whose text fields may hold quoted commas, doubled quotes and line breaks.
MULTILINE_EXTRACTS = {"order_reviews"}

# A marker absent from the data: unquoted empty CSV fields read as NULL, quoted "" as ''.
_CSV_NULL_MARKER = "\\N"


def text_schema(name: str) -> StructType:
    return StructType([StructField(c, StringType(), True) for c in EXTRACTS[name]])


def read_extract(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """One raw extract below ``source_dir``, columns as text: ``name``.parquet, else ``name``.csv."""
    path = f"{source_dir.rstrip('/')}/{name}"
    if name in EXTRACTS and not exists(spark, f"{path}.parquet") and exists(spark, f"{path}.csv"):
        return read_csv_extract(spark, f"{path}.csv", name)
    df = spark.read.parquet(f"{path}.parquet")
    if name in EXTRACTS:
        df = df.select([df[c].cast("string").alias(c) for c in EXTRACTS[name]])
    return df


def exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, in any storage that Spark reads."""
    place = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(place)


def read_csv_extract(spark: SparkSession, path: str, name: str) -> DataFrame:
    """One raw extract delivered as CSV with a header row.

    The declared text schema replaces the header names, so a byte-order mark at
    the start of the header never reaches a column name or a value.  Only the
    reviews file needs multi-line parsing; the others stay splittable.
    """
    reader = (spark.read.schema(text_schema(name))
              .option("header", True)
              .option("quote", '"')
              .option("escape", '"')
              .option("nullValue", _CSV_NULL_MARKER)
              .option("emptyValue", "")
              .option("encoding", "UTF-8"))
    if name in MULTILINE_EXTRACTS:
        reader = reader.option("multiLine", True)
    return reader.csv(path)

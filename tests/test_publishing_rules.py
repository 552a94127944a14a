"""What holds a table back or a row out, for jobs that write one table and for the whole build."""

from __future__ import annotations

import json
import os
import shutil

import pytest

from mercato import jobs
from mercato.operators.publish import complete_versions, read_table, table_path
from mercato.plans.warehouse import publish_gold
from mercato.sources.raw import EXTRACTS, text_schema


@pytest.fixture()
def source(spark, sf0001, tmp_path):
    """A copy of the smallest tables that a test may change, and a function that replaces one."""
    folder = tmp_path / "source"
    folder.mkdir()
    for name in (*EXTRACTS, "api_payloads"):
        shutil.copy(f"{sf0001}/{name}.parquet", folder / f"{name}.parquet")

    def replace(name, rows, schema=None):
        df = spark.createDataFrame(rows, schema or text_schema(name))
        df.write.mode("overwrite").parquet(str(folder / f"{name}.parquet"))

    return str(folder), replace


def _weather(spark, state, degrees, status=200):
    body = {"latitude": 1.0, "longitude": 2.0, "daily": {
        "time": ["2018-01-01"], "weather_code": [0], "temperature_2m_mean": [degrees],
        "temperature_2m_max": [degrees], "precipitation_sum": [0.0]}}
    return (1, "weather", json.dumps({"state": state}), None, status, json.dumps(body))


PAYLOADS = "payload_id long, source string, request_params string, fetched_at timestamp, http_status int, body string"


def test_weather_with_gaps_is_written_once_and_then_kept(spark, source, warehouse):
    folder, replace = source
    replace("api_payloads", [_weather(spark, "SP", 20.0)], PAYLOADS)  # 26 states are missing
    assert [r.temperature_mean for r in jobs.silver_weather(spark, folder).collect()] == [20.0]
    replace("api_payloads", [_weather(spark, "SP", 30.0)], PAYLOADS)
    assert [r.temperature_mean for r in jobs.silver_weather(spark, folder).collect()] == [20.0]
    assert len(complete_versions(spark, table_path(warehouse, "silver", "silver_weather"))) == 1


def test_bad_amounts_are_quarantined(spark, source, warehouse):
    folder, replace = source
    line = lambda order, price, freight: (order, "1", "p", "s", "2018-01-01 00:00:00", price, freight)
    replace("order_items", [line("o1", "10.005", " "), line("o2", "123456789012.00", "1"), line("o3", "1,50", "x"), line("o4", None, "2")])
    found = {r.order_id: (str(r.price), str(r.freight_value)) for r in jobs.silver_order_items(spark, folder).collect()}
    assert found == {"o1": ("10.01", "0.00"), "o4": ("0.00", "2.00")}
    held_back = {r.order_id: r.reason for r in read_table(spark, warehouse, "quarantine", "order_items").collect()}
    assert held_back == {"o2": "price is not an amount", "o3": "price is not an amount, freight_value is not an amount"}
    replace("order_payments", [("o1", "1", "boleto", "1", "12x"), ("o1", "2", "boleto", "1", "")])
    assert [(r.payment_sequential, str(r.payment_value)) for r in jobs.silver_payments(spark, folder).collect()] == [(2, "0.00")]
    assert read_table(spark, warehouse, "quarantine", "order_payments").count() == 1


def test_silver_is_always_built_from_raw_rows(spark, source, warehouse):
    folder, replace = source
    replace("sellers", [("s1", "1", "x", "SP")])
    assert jobs.silver_sellers(spark, folder).count() == 1
    replace("sellers", [("s1", "1", "x", "SP"), ("s2", "1", "x", "SP")])
    spark.conf.set("mercato.read.published", "true")
    try:
        assert jobs.silver_sellers(spark, folder).count() == 2
        assert jobs.sellers_by_state(spark, folder).collect()[0].seller_count == 2
    finally:
        spark.conf.unset("mercato.read.published")


def test_repeated_gold_key_stops_the_write(spark, tmp_path):
    root = str(tmp_path / "wh")
    rows = spark.createDataFrame([("z1", 1), ("z1", 2)], "zip_code_prefix string, geography_key long")
    with pytest.raises(ValueError, match="repeats"):
        publish_gold(rows, root, "dim_geography")
    assert complete_versions(spark, table_path(root, "gold", "dim_geography")) == []


def test_date_dimension_has_one_shape(spark, source, warehouse):
    folder, _ = source
    enriched = jobs.dim_date_enriched(spark, folder)
    stored = read_table(spark, warehouse, "gold", "dim_date")
    assert len(stored.columns) == 15 and stored.count() == 1096
    assert enriched.columns == ["date_key", "full_date", "is_weekend", "is_holiday", "holiday_name", "usd_exchange_rate"]


def test_csv_file_with_byte_order_mark_lands_in_bronze(spark, source, warehouse):
    folder, _ = source
    header = ",".join(EXTRACTS["sellers"])
    with open(f"{folder}/sellers.csv", "w", encoding="utf-8") as file:
        file.write(f'﻿{header}\n s1 ,01001,"sao ""x"", paulo",sp\ns2,,"",SP\n')
    os.unlink(f"{folder}/sellers.parquet")
    counts = {r.table_name: r.row_count for r in jobs.bronze_csv_load(spark, folder).collect()}
    assert counts["sellers"] == 2 and set(counts) == set(EXTRACTS)
    first, second = sorted(read_table(spark, warehouse, "bronze", "sellers").collect())
    assert (first.seller_id, first.seller_city, first.dwh_source_file) == (" s1 ", 'sao "x", paulo', "sellers")
    assert (second.seller_zip_code_prefix, second.seller_city) == (None, "")

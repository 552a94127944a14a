"""Readers: CSV extracts with awkward text, and the landed API responses."""

from __future__ import annotations

import datetime as dt
import json
from decimal import ROUND_HALF_UP, Decimal

import pyarrow.parquet as pq

from mercato.plans import silver
from mercato.sources.raw import read_csv_extract


def test_csv_reviews_keep_quotes_commas_newlines_and_blank_vs_null(spark, tmp_path):
    # Made-up review rows for the test, with a byte-order mark before the header.
    text = ('\ufeffreview_id,order_id,review_score,review_comment_title,'
            'review_comment_message,review_creation_date,review_answer_timestamp\n'
            'r1,o1,5,,"bom, ""muito"" bom\nentrega rápida",2018-01-01 00:00:00,'
            '2018-01-02 10:00:00\n'
            'r2,o2,4,"",x,2018-01-01 00:00:00,\n')
    path = tmp_path / "order_reviews.csv"
    path.write_text(text, encoding="utf-8")
    df = read_csv_extract(spark, str(path), "order_reviews")
    assert df.columns[0] == "review_id"
    rows = {r.review_id: r for r in df.collect()}
    assert set(rows) == {"r1", "r2"}
    assert rows["r1"].review_comment_message == 'bom, "muito" bom\nentrega rápida'
    assert rows["r1"].review_comment_title is None
    assert rows["r2"].review_comment_title == ""
    assert rows["r2"].review_answer_timestamp is None


def _payloads(folder):
    return pq.read_table(f"{folder}/api_payloads.parquet").to_pylist()


def test_currency_rates_against_plain_json(spark, sf001):
    best = {}
    for p in _payloads(sf001):
        if p["source"] != "currency_rates" or p["http_status"] != 200:
            continue
        for day, rates in json.loads(p["body"])["rates"].items():
            usd = (rates or {}).get("USD")
            if usd is None or usd <= 0:
                continue
            rank = (p["fetched_at"], p["payload_id"])
            if day not in best or rank > best[day][0]:
                best[day] = (rank, usd)
    expected = {dt.date.fromisoformat(d): Decimal(str(v)).quantize(Decimal("0.000001"),
                                                                  ROUND_HALF_UP)
                for d, (_, v) in best.items()}
    got = {r.rate_date: r.exchange_rate for r in
           silver.silver_currency_rates(spark.read.parquet(f"{sf001}/api_payloads.parquet"))
           .collect()}
    assert got == expected


def test_weather_against_plain_json(spark, sf001):
    best = {}
    for p in _payloads(sf001):
        if p["source"] != "weather" or p["http_status"] != 200:
            continue
        state = json.loads(p["request_params"])["state"]
        daily = json.loads(p["body"])["daily"]
        for i, day in enumerate(daily["time"]):
            rank = (p["fetched_at"], p["payload_id"])
            key = (state, dt.date.fromisoformat(day))
            if key not in best or rank > best[key][0]:
                rain = daily["precipitation_sum"][i]
                best[key] = (rank, daily["weather_code"][i], 0.0 if rain is None else rain)
    got = {(r.state, r.weather_date): (r.weather_code, r.precipitation) for r in
           silver.silver_weather(spark.read.parquet(f"{sf001}/api_payloads.parquet")).collect()}
    assert got == {k: (v[1], v[2]) for k, v in best.items()}


def test_holiday_types_join_and_flags(spark, sf001):
    rows = silver.silver_holidays(spark.read.parquet(f"{sf001}/api_payloads.parquet")).collect()
    assert rows and all(r.holiday_types is not None for r in rows)
    assert all(r.is_weekend == (r.day_of_week in (0, 6)) for r in rows)
    assert len({(r.holiday_date, r.local_name) for r in rows}) == len(rows)

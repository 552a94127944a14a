"""Landed REST responses: exchange rates, public holidays and daily weather.

Each response is one row of the payload table (``payload_id``, ``source``,
``request_params`` JSON, ``fetched_at``, ``http_status``, ``body`` JSON).  The
functions here turn successful responses into flat records with Spark's JSON
functions; choosing between overlapping responses is left to the silver builds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SUCCESS = 200

_RATES_SCHEMA = "struct<rates: map<string, map<string, decimal(38,18)>>>"
_HOLIDAY_SCHEMA = ("array<struct<date: string, localName: string, name: string, "
                   "countryCode: string, fixed: string, global: string, "
                   "counties: array<string>, types: array<string>>>")
_WEATHER_SCHEMA = ("struct<latitude: double, longitude: double, daily: struct<"
                   "time: array<string>, weather_code: array<int>, "
                   "temperature_2m_mean: array<double>, temperature_2m_max: array<double>, "
                   "precipitation_sum: array<double>>>")


def api_responses(payloads: DataFrame, source: str, successful: bool = True) -> DataFrame:
    """Responses of one source; only HTTP 200 ones unless ``successful`` is False."""
    df = payloads.filter(F.col("source") == source)
    if successful:
        df = df.filter(F.col("http_status") == SUCCESS)
    return df


def currency_rate_rows(payloads: DataFrame) -> DataFrame:
    """(rate_date, usd_rate, fetched_at, payload_id) per date of each successful response."""
    body = F.from_json(F.col("body"), _RATES_SCHEMA)
    return (api_responses(payloads, "currency_rates")
            .select("payload_id", "fetched_at", F.explode(body["rates"]).alias("day", "rates"))
            .select(F.col("day").try_cast("date").alias("rate_date"),
                    F.element_at(F.col("rates"), F.lit("USD")).alias("usd_rate"),
                    "fetched_at", "payload_id"))


def holiday_rows(payloads: DataFrame) -> DataFrame:
    """One row per holiday entry of each successful response."""
    body = F.from_json(F.col("body"), _HOLIDAY_SCHEMA)
    return (api_responses(payloads, "holidays")
            .select("payload_id", "fetched_at", F.explode(body).alias("h"))
            .select(F.col("h.date").try_cast("date").alias("holiday_date"),
                    F.col("h.localName").alias("local_name"),
                    F.col("h.name").alias("name"),
                    F.col("h.countryCode").alias("country_code"),
                    F.col("h.fixed").alias("fixed"),
                    F.col("h.global").alias("global"),
                    F.col("h.counties").alias("counties"),
                    F.col("h.types").alias("types"),
                    "fetched_at", "payload_id"))


def weather_rows(payloads: DataFrame) -> DataFrame:
    """One row per state and day of each successful response (parallel arrays zipped).

    The body is parsed once into a column before the arrays are zipped, so
    each response is decoded once rather than once per array.
    """
    state = F.get_json_object(F.col("request_params"), "$.state")
    d = F.col("_body.daily")
    zipped = F.arrays_zip(d["time"].alias("time"), d["weather_code"].alias("weather_code"),
                          d["temperature_2m_mean"].alias("temperature_mean"),
                          d["temperature_2m_max"].alias("temperature_max"),
                          d["precipitation_sum"].alias("precipitation"))
    return (api_responses(payloads, "weather")
            .select("payload_id", "fetched_at", state.alias("state"),
                    F.from_json(F.col("body"), _WEATHER_SCHEMA).alias("_body"))
            .select("payload_id", "fetched_at", "state",
                    F.col("_body.latitude").alias("latitude"),
                    F.col("_body.longitude").alias("longitude"),
                    F.explode(zipped).alias("d"))
            .select("state", F.col("d.time").try_cast("date").alias("weather_date"),
                    "latitude", "longitude",
                    F.col("d.weather_code").alias("weather_code"),
                    F.col("d.temperature_mean").alias("temperature_mean"),
                    F.col("d.temperature_max").alias("temperature_max"),
                    F.col("d.precipitation").alias("precipitation"),
                    "fetched_at", "payload_id"))


def request_chunk(source_col: str = "source", params_col: str = "request_params"):
    """The chunk a request asked for: state code, year, or 'start/end' date range."""
    p = F.col(params_col)
    s = F.col(source_col)
    return (F.when(s == "weather", F.get_json_object(p, "$.state"))
            .when(s == "holidays", F.get_json_object(p, "$.year"))
            .when(s == "currency_rates",
                  F.concat_ws("/", F.get_json_object(p, "$.start"), F.get_json_object(p, "$.end"))))

"""Column expressions shared by every layer; all are built-in Spark expressions."""

from mercato.functions.text import blank_to_null, clean, flag_from_words, pad_zip, title_words
from mercato.functions.calendar import date_key, parse_date, parse_timestamp, whole_days
from mercato.functions.numbers import money, pct, round_avg
from mercato.functions.lookups import region_of, state_name_of, weather_category_of

__all__ = [
    "blank_to_null", "clean", "flag_from_words", "pad_zip", "title_words",
    "date_key", "parse_date", "parse_timestamp", "whole_days",
    "money", "pct", "round_avg",
    "region_of", "state_name_of", "weather_category_of",
]

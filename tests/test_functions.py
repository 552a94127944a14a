"""Column expressions on small made-up rows, including the awkward ones."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from mercato.functions.calendar import date_key, day_of_week, parse_timestamp, whole_days
from mercato.functions.lookups import region_of, state_name_of, weather_category_of
from mercato.functions.numbers import decimal_text, int_text, pct
from mercato.functions.text import clean, flag_from_words, pad_zip, title_words


def _one(spark, rows, schema, expr):
    return [r[0] for r in spark.createDataFrame(rows, schema).select(expr).collect()]


def test_title_words_starts_a_word_after_any_separator(spark):
    got = _one(spark, [("  santa bárbara d'oeste ",), ("MOGI-GUACU",), (None,), ("",)],
               "c string", title_words("c"))
    assert got == ["Santa Bárbara D'Oeste", "Mogi-Guacu", None, ""]


def test_pad_zip_pads_short_and_keeps_long(spark):
    got = _one(spark, [("1001",), (" 01001",), ("123456",), ("  ",), (None,)], "z string",
               pad_zip("z"))
    assert got == ["01001", "01001", "123456", None, None]


def test_clean_turns_blank_into_null(spark):
    assert _one(spark, [(" a ",), ("   ",), ("",), (None,)], "c string", clean("c")) == \
        ["a", None, None, None]


def test_whole_days_truncates_toward_zero(spark):
    rows = [(dt.datetime(2018, 1, 1), dt.datetime(2018, 1, 2, 23)),
            (dt.datetime(2018, 1, 3), dt.datetime(2018, 1, 1, 1)),
            (dt.datetime(2018, 1, 1), None)]
    got = _one(spark, rows, "a timestamp_ntz, b timestamp_ntz", whole_days("a", "b"))
    assert got == [1, -1, None]


def test_parse_timestamp_rejects_malformed_text(spark):
    got = _one(spark, [("2017-10-02 10:56:33",), ("2017-10-02",), ("02/10/2017",), ("",),
                       ("2017-13-45 00:00:00",)], "t string", parse_timestamp("t"))
    assert got[:2] == [dt.datetime(2017, 10, 2, 10, 56, 33), dt.datetime(2017, 10, 2)]
    assert got[2:] == [None, None, None]


def test_flags_from_words_are_three_valued(spark):
    got = _one(spark, [(" True",), ("1",), ("yes",), ("t",), ("false",), ("0",), ("no",),
                       ("F",), ("maybe",), ("",), (None,)], "f string", flag_from_words("f"))
    assert got == [True] * 4 + [False] * 4 + [None] * 3
    got = _one(spark, [("maybe",), (None,)], "f string", flag_from_words("f", False))
    assert got == [False, False]


def test_pct_rounds_half_up(spark):
    got = _one(spark, [(1586, 8000), (842, 8000), (1, 3), (1, 0)], "a long, b long",
               pct("a", "b"))
    assert got == [19.83, 10.53, 33.33, None]


def test_decimal_and_integer_text(spark):
    got = spark.createDataFrame([("129.905",), (" 12 ",), ("",), ("abc",)], "v string").select(
        decimal_text("v").alias("d"), int_text("v").alias("i")).collect()
    assert [str(r.d) if r.d is not None else None for r in got] == ["129.91", "12.00", None, None]
    assert [r.i for r in got] == [None, 12, None, None]


def test_calendar_helpers(spark):
    row = spark.createDataFrame([(dt.date(2017, 11, 26),)], "d date").select(
        date_key("d").alias("k"), day_of_week("d").alias("w")).first()
    assert (row.k, row.w) == (20171126, 0)


def test_lookups(spark):
    got = spark.createDataFrame([("SP",), ("RS",), ("XX",), (None,)], "s string").select(
        region_of("s").alias("r"), state_name_of("s").alias("n")).collect()
    assert [(r.r, r.n) for r in got] == [("Southeast", "São Paulo"),
                                         ("South", "Rio Grande do Sul"),
                                         ("Unknown", "Unknown"), ("Unknown", "Unknown")]
    codes = [(0,), (3,), (45,), (56,), (63,), (99,), (100,), (None,)]
    assert _one(spark, codes, "c int", weather_category_of(F.col("c"))) == \
        ["clear", "cloudy", "fog", "unknown", "rain", "thunderstorm", "unknown", "unknown"]

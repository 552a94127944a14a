"""The last value known on a day."""

from __future__ import annotations

import datetime as dt

from mercato.operators.asof import last_known


def test_gaps_take_the_value_before_them(spark):
    day = lambda n: dt.date(2018, 3, n)
    friday, monday = day(2), day(5)
    history = spark.createDataFrame([(friday, 0.31), (monday, 0.32), (None, 9.0)], "day date, rate double")
    days = spark.createDataFrame([(day(n),) for n in (1, 2, 3, 4, 5, 6)] * 2 + [(None,)], "day date")
    found = {r.day.day: r.rate for r in last_known(days, history, "day", "rate").collect()}
    assert found == {1: None, 2: 0.31, 3: 0.31, 4: 0.31, 5: 0.32, 6: 0.32}
    assert {r.rate for r in last_known(days, history.limit(0), "day", "rate").collect()} == {None}

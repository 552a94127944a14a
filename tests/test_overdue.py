"""Overdue orders: each is reported once, whatever order events arrive in."""

from __future__ import annotations

import datetime as dt

from mercato.streaming.overdue import DELIVERED, PLACED, overdue_orders

SCHEMA = "order_id string, customer_id string, kind string, at timestamp, promised_at timestamp"


def _day(n):
    return dt.datetime(2018, 1, 1) + dt.timedelta(days=n)


def _placed(order, bought, promised):
    return (order, f"c-{order}", PLACED, _day(bought), _day(promised))


def _delivered(order, on, promised):
    return (order, f"c-{order}", DELIVERED, _day(on), _day(promised))


def test_reports_after_restarts(spark, tmp_path):
    batches = [
        [_placed("late", 0, 10), _placed("on time", 0, 10), _placed("never", 1, 12), _delivered("before", 2, 9),
         _delivered("exactly", 10, 10), _placed("too new", 1, 100)],
        # A delivery arrives before its order, one late, and others twice.
        [_delivered("on time", 9, 10), _placed("exactly", 0, 10), _placed("before", 5, 9), _placed("late", 0, 10), _placed("new", 30, 45)],
        [_delivered("late", 41, 10), _delivered("on time", 9.5, 10), _delivered("too new", 38, 100), _placed("clock", 39, 200)],
        [_placed("clock", 75, 200), _placed("at the limit", 46, 46)],
        [_placed("clock", 76, 200), _placed("clock", 75, 200)],
    ]
    # The newest event is of day 10, 30, 41, 75 and 76.
    expected = [set(), set(), {"late"}, {"late", "never"}, {"late", "never", "new"}]
    for rows, reported in zip(batches, expected):
        spark.createDataFrame(rows, SCHEMA).coalesce(1).write.mode("append").parquet(f"{tmp_path}/events")
        stream = spark.readStream.schema(SCHEMA).parquet(f"{tmp_path}/events")
        for _ in range(2):  # the second run finds nothing new
            found = overdue_orders(stream, str(tmp_path)).collect()
        assert sorted(r.order_id for r in found) == sorted(reported)
    assert {tuple(r) for r in found if r.order_id == "late"} == {("late", "c-late", _day(0), _day(10))}


def test_due_to_the_microsecond(spark, tmp_path):
    newest = _day(60)
    least = dt.timedelta(microseconds=1)
    rows = [("clock", "c", PLACED, newest, _day(200)),
            ("just due", "c", PLACED, _day(0), _day(30) - least), ("not yet due", "c", PLACED, _day(0), _day(30))]
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{tmp_path}/events")
    found = overdue_orders(spark.readStream.schema(SCHEMA).parquet(f"{tmp_path}/events"), str(tmp_path)).collect()
    assert [tuple(r) for r in found] == [("just due", "c", _day(0), _day(30) - least)]


def test_finished_orders_are_dropped(spark, tmp_path):
    """What a batch costs depends on the orders under way, not on all earlier ones."""
    for start in (0, 100, 200):
        rows = [e for i in range(50) for e in (_placed(f"{start}-{i}", start, start + 9), _delivered(f"{start}-{i}", start + 8, start + 9))]
        spark.createDataFrame([*rows, _placed(f"clock {start}", start + 90, 999)], SCHEMA).write.mode("append").parquet(f"{tmp_path}/events")
        overdue_orders(spark.readStream.schema(SCHEMA).parquet(f"{tmp_path}/events"), str(tmp_path))
    followed = spark.read.parquet(f"{tmp_path}/followed/000000000002").filter("not finished")
    assert sorted(r.order_id for r in followed.collect()) == ["clock 0", "clock 100", "clock 200"]

"""Date and timestamp parsing and calendar arithmetic.

Raw timestamps are text ``yyyy-MM-dd HH:mm:ss`` or a bare date.  They are
parsed as wall-clock values (``timestamp_ntz``) so that elapsed-day counts do
not depend on the session time zone; anything else parses to NULL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_TS_TEXT = r"^\d{4}-\d{2}-\d{2}( \d{2}:\d{2}:\d{2}(\.\d+)?)?$"
_DATE_TEXT = r"^\d{4}-\d{2}-\d{2}$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_timestamp(c) -> Column:
    """Wall-clock timestamp from text; blank, malformed or impossible dates give NULL."""
    t = F.trim(_col(c))
    return F.when(t.rlike(_TS_TEXT), t.try_cast("timestamp_ntz"))


def parse_date(c) -> Column:
    """Date from ``yyyy-MM-dd`` text (a time part is ignored); otherwise NULL."""
    t = F.substring(F.trim(_col(c)), 1, 10)
    return F.when(t.rlike(_DATE_TEXT), t.try_cast("date"))


def whole_days(start, end) -> Column:
    """Elapsed days from ``start`` to ``end``, truncated toward zero; NULL if either is."""
    s, e = _col(start), _col(end)
    return _extract_days(e - s)


def _extract_days(interval: Column) -> Column:
    return F.extract(F.lit("DAY"), interval).cast("int")


def date_key(c) -> Column:
    """Integer ``yyyymmdd`` key of a date or timestamp."""
    d = F.to_date(_col(c))
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("int")


def day_of_week(c) -> Column:
    """0 = Sunday .. 6 = Saturday."""
    return (F.dayofweek(_col(c)) - 1).cast("int")


def month_start(c) -> Column:
    """First day of the month as a date."""
    return F.trunc(F.to_date(_col(c)), "MM")


def to_output_timestamp(c) -> Column:
    """Wall-clock value as Spark's ``timestamp`` type for published tables."""
    return _col(c).cast("timestamp")

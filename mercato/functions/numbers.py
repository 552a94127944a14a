"""Rounding and ratio expressions.

Percentages are ``100 * part / total`` rounded half up to 2 decimals.  The
ratio is computed in double precision as ``(100.0 * part) / total``: IEEE
division is correctly rounded, so a ratio that is exactly ``x.xx5`` prints
exactly and Spark's half-up ``round`` (which rounds the decimal form of the
double) gives the half-up answer.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def pct(part, total, scale: int = 2) -> Column:
    """``100 * part / total`` rounded half up; NULL when total is 0 or NULL."""
    p, t = _col(part).cast("double"), _col(total).cast("double")
    return F.when(t != 0, F.round(F.lit(100.0) * p / t, scale))


def ratio(num, den, scale: int = 2) -> Column:
    """``num / den`` as a double rounded half up; NULL when den is 0 or NULL."""
    n, d = _col(num).cast("double"), _col(den).cast("double")
    return F.when(d != 0, F.round(n / d, scale))


def round_avg(c, scale: int = 2) -> Column:
    """Mean rounded half up, as a double (for counts, scores and day counts)."""
    return F.round(F.avg(_col(c)), scale).cast("double")


def money(c, precision: int = 16, scale: int = 2) -> Column:
    """A decimal amount rounded half up and typed ``decimal(precision, scale)``."""
    return F.round(_col(c), scale).cast(f"decimal({precision},{scale})")


def decimal_text(c, precision: int = 10, scale: int = 2) -> Column:
    """Trimmed decimal text rounded half up to ``scale`` places; unparsable gives NULL."""
    t = F.trim(_col(c))
    wide = t.try_cast("decimal(38,10)")
    return F.round(wide, scale).try_cast(f"decimal({precision},{scale})")


def int_text(c) -> Column:
    """Trimmed integer text; blank or non-integer gives NULL."""
    t = F.trim(_col(c))
    return F.when(t.rlike(r"^[+-]?\d+$"), t.try_cast("int"))


def avg_double(c, scale: int = 2) -> Column:
    """Mean of a column as a double rounded half up (NULL over no values)."""
    return F.round(F.avg(_col(c)).cast("double"), scale)


def avg_decimal(c, precision: int = 14, scale: int = 2) -> Column:
    """Mean of a decimal column rounded half up, typed ``decimal(precision, scale)``."""
    return F.round(F.avg(_col(c)), scale).cast(f"decimal({precision},{scale})")


def sum_decimal(c, precision: int = 16, scale: int = 2) -> Column:
    """Sum of a decimal column rounded half up, typed ``decimal(precision, scale)``."""
    return F.round(F.sum(_col(c)), scale).cast(f"decimal({precision},{scale})")

"""Exact decimal helpers shared by the reports.

Means and percentages are computed from integers (counts, days, cents) and
rounded half away from zero to two places, the way exact NUMERIC division
behaves.  Spark's own ``avg`` rounds to six places first and a ``double``
quotient misrounds values such as 23/160 = 14.375, so neither is used.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

BIG = "decimal(38,0)"
TOTAL = "decimal(20,2)"


def cents(money: Column) -> Column:
    """A money value (scale 2) as an integral decimal count of cents."""
    return (money * 100).cast(BIG)


def idiv(a: Column, b: Column) -> Column:
    """Exact floor division of a non-negative integral ``a`` by a positive ``b``.

    ``a - a % b`` is a multiple of ``b``, so the decimal quotient is exact;
    a plain ``floor(a / b)`` would round the quotient to six places first.
    """
    a = a.cast(BIG)
    b = b.cast(BIG)
    return ((a - a % b) / b).cast(BIG)


def ratio2(n: Column, d: Column) -> Column:
    """``n / d`` rounded half away from zero to 2 places, as decimal(20,2).

    ``n`` and ``d`` are integral columns.  NULL when either is NULL or ``d`` is 0.
    Hundredths are sign * ((200 |n| + |d|) div (2 |d|)).
    """
    n = n.cast(BIG)
    d = d.cast(BIG)
    an = F.abs(n)
    ad = F.abs(d)
    h = idiv(an * 200 + ad, F.when(ad != 0, ad * 2))
    negative = (n < 0) != (d < 0)
    signed = F.when(negative, -h).otherwise(h)
    return (signed / 100).cast(TOTAL)


def money_mean(total: Column, count: Column) -> Column:
    """Mean of money values from their exact sum and count."""
    return ratio2(cents(total), count.cast(BIG) * 100)


def money_ratio_pct(delta: Column, base: Column) -> Column:
    """100 x delta / base for money values, NULL when base is 0 or NULL."""
    return ratio2(cents(delta) * 100, cents(base))


def round_money(x: Column) -> Column:
    """Round an exact decimal half away from zero to 2 places."""
    return F.round(x, 2).cast(TOTAL)


def nights(check_in: str = "check_in_date", check_out: str = "check_out_date") -> Column:
    """Whole days from check-in to check-out, as stored (may be zero or negative)."""
    return F.datediff(F.col(check_out), F.col(check_in))


def is_active(status: str = "booking_status") -> Column:
    """A booking that holds its room: status known and not exactly 'cancelled'."""
    c = F.col(status)
    return c.isNotNull() & (c != F.lit("cancelled"))


def month_start(c: str | Column) -> Column:
    return F.trunc(F.col(c) if isinstance(c, str) else c, "month")

"""Typing of raw text fields with built-in expressions (no Python UDFs).

An integer is optional surrounding spaces, an optional sign and digits, within
the range of its type.  A date is ``yyyy-mm-dd`` or ``mm/dd/yyyy`` with optional
surrounding spaces, naming a real calendar day.  A parser returns NULL when the
text does not fit; ``fits_*`` tells a misfit from a NULL or empty field.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

INT_PATTERN = r"^ *[+-]?[0-9]+ *\z"
ISO_DATE = r"^ *([0-9]{4})-([0-9]{2})-([0-9]{2}) *\z"
US_DATE = r"^ *([0-9]{2})/([0-9]{2})/([0-9]{4}) *\z"

RANGES = {
    "bigint": (-(2 ** 63), 2 ** 63 - 1),
    "smallint": (-(2 ** 15), 2 ** 15 - 1),
}


def is_blank(text: Column) -> Column:
    """NULL or the empty string."""
    return text.isNull() | (text == F.lit(""))


def parse_int(text: Column, kind: str = "bigint") -> Column:
    """The integer written in ``text`` as ``kind``, or NULL when it does not fit."""
    lo, hi = RANGES[kind]
    digits = F.regexp_replace(F.trim(text), r"^\+", "")
    wide = F.when(text.rlike(INT_PATTERN), digits).try_cast("decimal(38,0)")
    ok = wide.between(F.lit(lo).cast("decimal(38,0)"), F.lit(hi).cast("decimal(38,0)"))
    return F.when(ok, wide.cast(kind))


def parse_date(text: Column) -> Column:
    """The calendar day written in ``text``, or NULL when it names none."""
    iso = text.rlike(ISO_DATE)
    us = text.rlike(US_DATE)
    y = F.when(iso, F.regexp_extract(text, ISO_DATE, 1)).when(us, F.regexp_extract(text, US_DATE, 3)).cast("int")
    m = F.when(iso, F.regexp_extract(text, ISO_DATE, 2)).when(us, F.regexp_extract(text, US_DATE, 1)).cast("int")
    d = F.when(iso, F.regexp_extract(text, ISO_DATE, 3)).when(us, F.regexp_extract(text, US_DATE, 2)).cast("int")
    month_ok = y.between(1, 9999) & m.between(1, 12)
    first = F.when(month_ok, F.make_date(y, m, F.lit(1)))
    day_ok = month_ok & d.between(F.lit(1), F.dayofmonth(F.last_day(first)))
    return F.when(day_ok, F.date_add(first, d - 1))


def fits_int(text: Column, kind: str = "bigint") -> Column:
    return is_blank(text) | parse_int(text, kind).isNotNull()


def fits_date(text: Column) -> Column:
    return is_blank(text) | parse_date(text).isNotNull()


def fits_text(text: Column, max_length: int) -> Column:
    return is_blank(text) | (F.length(text) <= max_length)

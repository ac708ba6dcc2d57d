"""Delivered tables made to meet the declared schema: listed values repaired,
guest records merged by email, and what the constraints refuse left out."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hostelry.schemas import BOOKING_STATUSES, PAYMENT_METHODS, PAYMENT_STATUSES, ROOM_STATUSES, STAFF_ROLES, TABLES
from hostelry.tables import Tables

LISTED = {
    "rooms": {"status": ROOM_STATUSES},
    "staff": {"role": STAFF_ROLES},
    "bookings": {"booking_status": BOOKING_STATUSES},
    "payments": {"payment_method": PAYMENT_METHODS, "payment_status": PAYMENT_STATUSES},
}


def _repaired(column: str, values: tuple[str, ...]) -> Column:
    """The listed value that a text stands for in other case or spacing, or the text as it is."""
    plain = F.replace(F.lower(F.trim(column)), F.lit(" "), F.lit("_"))
    return F.when(plain.isin(*values), plain).otherwise(F.col(column))


def repair_listed_values(t: Tables) -> tuple[Tables, DataFrame]:
    """The tables with values such as 'Credit Card' as their lists have them, each
    repeated whole row once, and every repaired value: ``(table_name, row_key,
    column_name, before, after)``."""
    changed, repairs = {}, []
    for name, lists in LISTED.items():
        rows = t.whole_rows(name)
        changed[name] = rows.withColumns({c: _repaired(c, values) for c, values in lists.items()})
        for column, values in lists.items():
            after = _repaired(column, values)
            repairs.append(rows.where(after != F.col(column)).select(
                F.lit(name).alias("table_name"), F.col(TABLES[name].key).alias("row_key"), F.lit(column).alias("column_name"),
                F.col(column).alias("before"), after.alias("after")))
    return t.replace(**changed).known_once(*t.once & changed.keys()), reduce(DataFrame.unionByName, repairs)

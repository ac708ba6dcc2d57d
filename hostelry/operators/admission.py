"""Rows that the declared constraints admit, and why others are refused.

A database checks each row as it is inserted, parents before children.  Here
whole tables are judged in that order: a row is refused for a rule that it
breaks itself, or because a row that it refers to is missing or was refused.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hostelry.operators.quality import breaks_a_rule
from hostelry.schemas import FOREIGN_KEYS, TABLE_ORDER, TABLES
from hostelry.session import saved
from hostelry.tables import Tables

CAUSE = "cause"


def admit_rows(t: Tables) -> tuple[Tables, dict[str, DataFrame]]:
    """The accepted rows of all nine tables, each repeated whole row once, and
    the refused rows of each table with their ``cause``: 'rule' or 'parent'.

    Of the guests who share an email and break no other rule, the one with the
    smallest id keeps it and the others are refused.  Different rows with one
    key are judged each on its own."""
    accepted: dict[str, DataFrame] = {}
    refused: dict[str, DataFrame] = {}
    for name in TABLE_ORDER:
        rows = t.whole_rows(name).withColumn("_broken", breaks_a_rule(name))
        if name == "guests":
            rows = _with_first_holder(rows)
        judged = saved(_with_cause(rows, t.get(name), name, accepted).select(*TABLES[name].names, CAUSE), f"judged-{name}")
        accepted[name] = judged.where(F.col(CAUSE).isNull()).drop(CAUSE)
        refused[name] = judged.where(F.col(CAUSE).isNotNull())
    return Tables(**accepted), refused


def _with_first_holder(guests: DataFrame) -> DataFrame:
    """Guests, ``_broken`` also when a sound one with a smaller id has their email."""
    holders = (guests.where(~F.col("_broken") & F.col("email").isNotNull())
               .groupBy("email").agg(F.min("guest_id").alias("_holder"), F.count(F.lit(1)).alias("_n")).where("_n > 1"))
    later = F.coalesce(F.col("guest_id") > F.col("_holder"), F.lit(False))
    return guests.join(saved(holders.drop("_n"), "holders"), "email", "left").withColumn("_broken", F.col("_broken") | later)


def _with_cause(rows: DataFrame, table: DataFrame, name: str, accepted: dict[str, DataFrame]) -> DataFrame:
    """Rows of ``table`` with why they are refused.  Only references are compared
    with all parents; the rows meet just those without one, which are few."""
    orphaned: list[Column] = [F.lit(False)]
    for child, column, parent in FOREIGN_KEYS:
        if child == name:
            keys = accepted[parent].select(F.col(TABLES[parent].key).alias(column))
            missing = saved(table.select(column).distinct().join(keys, column, "left_anti"), f"missing-{column}")
            rows = rows.join(missing.withColumn(f"_{column}", F.lit(True)), column, "left")
            orphaned.append(F.col(column).isNull() | F.col(f"_{column}").isNotNull())
    return rows.withColumn(CAUSE, F.when(F.col("_broken"), "rule").when(reduce(Column.__or__, orphaned), "parent"))

"""Copies of guest data that can be shared without telling who the guests are."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hostelry.tables import Tables

ORIGIN = ["country", "state", "signup_year"]


def guest_token(secret: str) -> Column:
    """A digest in place of ``guest_id``, the same for the same guest in every
    table.  Who knows the secret can compute the token of any id."""
    return F.sha2(F.concat(F.lit(f"{secret}:"), F.col("guest_id").cast("string")), 256).alias("guest_token")


def anonymous_tables(t: Tables, secret: str, k: int) -> dict[str, DataFrame]:
    """Guests, bookings, payments and reviews with tokens for guest ids.

    Guests keep their country, state and year of sign-up only if at least
    ``k`` guests share all three; names, addresses and comments are left out."""
    guests = t.guests.select(guest_token(secret), "country", "state", F.year("signup_date").alias("signup_year"))
    common = guests.groupBy(*ORIGIN).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") >= k).select(
        *[F.col(c).alias(f"_{c}") for c in ORIGIN], F.lit(True).alias("_common"))
    same = reduce(Column.__and__, [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in ORIGIN])
    shared = guests.join(common, same, "left").select("guest_token", *[F.when(F.col("_common"), F.col(c)).alias(c) for c in ORIGIN])

    def with_token(df: DataFrame, *left_out: str) -> DataFrame:
        return df.select(*[guest_token(secret) if c == "guest_id" else F.col(c) for c in df.columns if c not in left_out])

    return {"guests": shared, "bookings": with_token(t.bookings), "payments": t.payments, "reviews": with_token(t.reviews, "comment")}


SHARE_ANONYMOUS_TABLES_SQL = """
SELECT sha256('demo:' || guest_id) AS guest_token, CASE WHEN n >= 10 THEN country END AS country,
       CASE WHEN n >= 10 THEN state END AS state, CASE WHEN n >= 10 THEN CAST(y AS INTEGER) END AS signup_year
FROM (SELECT *, year(signup_date) AS y, COUNT(*) OVER (PARTITION BY country, state, year(signup_date)) AS n FROM guests)
"""

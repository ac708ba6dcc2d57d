"""Guest records that belong together: linked by a shared email or phone,
directly or through a chain of records; and records merged by email."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hostelry.functions.graph import link_components
from hostelry.session import saved
from hostelry.tables import Tables, unique_bookings

PHONE_DIGITS = 9


def identity_links(guests: DataFrame) -> DataFrame:
    """``(guest_id, link)`` rows: the normalised email (surrounding spaces
    removed, lower-cased) and the last nine digits of a phone with at least
    nine digits.  Empty or short values give no link."""
    email = F.lower(F.trim(F.col("email")))
    digits = F.regexp_replace(F.col("phone"), "[^0-9]", "")
    phone = F.when(F.length(digits) >= PHONE_DIGITS, F.substring(digits, -PHONE_DIGITS, PHONE_DIGITS))
    links = guests.select("guest_id", F.explode(F.array(
        F.when(email != "", F.concat(F.lit("e:"), email)),
        F.when(phone.isNotNull(), F.concat(F.lit("p:"), phone)))).alias("link"))
    return links.where(F.col("link").isNotNull())


def guest_identity_clusters(guests: DataFrame) -> DataFrame:
    """``(guest_id, cluster_id, cluster_size)`` for every guest; the cluster id
    is the smallest guest id of the cluster."""
    comp = link_components(identity_links(guests), node="guest_id", link="link")
    every = guests.select("guest_id").distinct()
    labelled = (every.join(comp, "guest_id", "left")
                .select("guest_id", F.coalesce(F.col("component"), F.col("guest_id")).alias("cluster_id")))
    sizes = labelled.groupBy("cluster_id").agg(F.count(F.lit(1)).alias("cluster_size"))
    return labelled.join(sizes, "cluster_id").select("guest_id", "cluster_id", "cluster_size")


# ---------------------------------------------------------------------------
VALUES = ("full_name", "phone", "city", "state", "country")


def merge_guests(t: Tables) -> tuple[Tables, DataFrame]:
    """The tables with one guest for each person, and ``(guest_id,
    merged_into)`` for every guest record.

    Records whose emails are equal without surrounding spaces and in lower case
    are one person; no or a blank email matches nobody.  The smallest id
    stays, each value comes from the smallest id that has one, the sign-up date
    is the earliest, and the email is kept in the compared form.  Bookings and
    reviews move to the id that stays; those of unknown guests do not change."""
    email = F.lower(F.trim("email"))
    records = t.guests.withColumn("email", F.when(email != "", email))
    # Only emails that several records share are joined to them.
    people = (records.where(F.col("email").isNotNull()).groupBy("email")
              .agg(F.min("guest_id").alias("_first"), F.count(F.lit(1)).alias("_n")).where("_n > 1").drop("_n"))
    records = records.join(saved(people, "people"), "email", "left").withColumn("merged_into", F.coalesce("_first", "guest_id"))
    # A struct without value sorts by NULL, which is left out of the minimum.
    oldest = [F.min(F.when(F.col(c).isNotNull(), F.struct("guest_id", c)))[c].alias(c) for c in VALUES]
    once = "guests" in t.once
    shared = records.where("_first IS NOT NULL") if once else records
    guests = shared.groupBy(F.col("merged_into").alias("guest_id")).agg(
        *oldest, F.min("email").alias("email"), F.min("signup_date").alias("signup_date")).select(*t.guests.columns)
    if once:
        guests = guests.unionByName(records.where("_first IS NULL").select(*t.guests.columns))
    moved = saved(records.where("merged_into != guest_id").select("guest_id", "merged_into").distinct(), "moved")
    bookings = _moved(unique_bookings(t, *t.bookings.columns), moved).select(*t.bookings.columns)
    reviews = _moved(t.reviews, moved).select(*t.reviews.columns)
    # Each row meets one merged record at most when no guest id is there twice.
    still_once = {"guests", "bookings", *t.once & {"reviews"}} if once else {"guests"}
    merged = t.replace(guests=guests, bookings=bookings, reviews=reviews).known_once(*still_once)
    return merged, records.select("guest_id", "merged_into")


def _moved(rows: DataFrame, moved: DataFrame) -> DataFrame:
    return rows.join(moved, "guest_id", "left").withColumn("guest_id", F.coalesce("merged_into", "guest_id"))


def guest_summary(t: Tables, merges: DataFrame) -> DataFrame:
    """Merged guests with the number of their ``records``, ``bookings`` and ``reviews``."""
    counts = [(merges.select(F.col("merged_into").alias("guest_id")), "records"), (t.bookings, "bookings"), (t.reviews, "reviews")]
    out = t.guests
    for rows, name in counts:
        out = out.join(rows.groupBy("guest_id").agg(F.count(F.lit(1)).alias(name)), "guest_id", "left")
    return out.select(*t.guests.columns, *(F.coalesce(name, F.lit(0)).alias(name) for _, name in counts))

"""Operators that turn tables into tables: room counts, dated seasons, stay
prices, exact samples, weighted and within-group draws, and stay nights.

Random choices use ``draw``: a non-negative integer hashed from a seed and
the row's key, so a result depends on the seed and the keys only, never on
partitioning, row order or the number of machines.
"""

from __future__ import annotations

import calendar
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hostelry.functions.exact import TOTAL, nights
from hostelry.functions.numbering import with_position
from hostelry.functions.sqltext import B
from hostelry.tables import Tables, unique_bookings


def draw(seed: int, key: Column | str, modulus: Column | int | None = None) -> Column:
    """A reproducible pseudo-random non-negative long from ``seed`` and ``key``."""
    h = F.xxhash64(F.lit(int(seed)).cast("long"), F.col(key) if isinstance(key, str) else key)
    if modulus is None:
        return F.pmod(h, F.lit(2 ** 62)).cast("long")
    m = modulus if isinstance(modulus, Column) else F.lit(int(modulus)).cast("long")
    return F.pmod(h, m).cast("long")


# ---------------------------------------------------------------------------
def refresh_room_counts(t: Tables) -> DataFrame:
    """Hotels with ``total_rooms`` set to the number of their rooms rows."""
    counts = t.rooms.groupBy("hotel_id").agg(F.count(F.lit(1)).alias("_n"))
    cols = [c if c != "total_rooms" else F.coalesce(F.col("_n"), F.lit(0)).cast("int").alias("total_rooms")
            for c in t.hotels.columns]
    return t.hotels.join(counts, "hotel_id", "left").select(*cols)


REFRESH_ROOM_COUNTS_SQL = """
SELECT h.hotel_id, h.name, h.city, h.state, h.country, h.star_rating,
       CAST((SELECT COUNT(*) FROM rooms r WHERE r.hotel_id = h.hotel_id) AS INTEGER) AS total_rooms
FROM hotels h
"""


# ---------------------------------------------------------------------------
def _in_year(c: Column, year: int) -> Column:
    """The month and day of ``c`` in ``year``; 29 February becomes 28 February
    in a year without it."""
    leap = calendar.isleap(year)
    day = F.dayofmonth(c)
    if not leap:
        day = F.when((F.month(c) == 2) & (day == 29), F.lit(28)).otherwise(day)
    return F.make_date(F.lit(year), F.month(c), day)


def season_calendar(seasons: DataFrame, year: int = 2027) -> DataFrame:
    """Season templates dated in ``year``; an end on or before the start
    becomes start + 30 days."""
    start = _in_year(F.col("start_date"), year)
    end = _in_year(F.col("end_date"), year)
    return seasons.select(
        "pricing_id", "room_type_id", "season_name",
        start.alias("start_date"),
        F.when(end <= start, F.date_add(start, 30)).otherwise(end).alias("end_date"),
        "price_multiplier")


SEASON_CALENDAR_SQL = """
WITH s AS (
  SELECT *, make_date(2027, month(start_date), CASE WHEN month(start_date) = 2 AND day(start_date) = 29 THEN 28 ELSE day(start_date) END) AS s2,
            make_date(2027, month(end_date), CASE WHEN month(end_date) = 2 AND day(end_date) = 29 THEN 28 ELSE day(end_date) END) AS e2
  FROM seasonal_pricing)
SELECT pricing_id, room_type_id, season_name, s2 AS start_date,
       CASE WHEN e2 <= s2 THEN CAST(s2 + INTERVAL 30 DAY AS DATE) ELSE e2 END AS end_date, price_multiplier
FROM s
"""


# ---------------------------------------------------------------------------
def typed_rooms(t: Tables) -> DataFrame:
    """``(room_id, room_type_id, type_name, base_price)`` of rooms with a known
    type.  Stays join it on their room, so that those of a common type are
    never gathered by that type."""
    return t.rooms.select("room_id", "room_type_id").join(
        t.room_types.select("room_type_id", "type_name", "base_price"), "room_type_id")


def _stays_with_type(t: Tables, where: Column | None = None) -> DataFrame:
    return (unique_bookings(t, "room_id", "check_in_date", "check_out_date", where=where)
            .join(typed_rooms(t), "room_id"))


def price_stays(t: Tables, factor: int | float | str | Decimal = 1) -> DataFrame:
    """Each booking priced at base price x nights x ``factor``, to 2 places."""
    f = Decimal(str(factor))
    stays = _stays_with_type(t)
    price = F.round(F.col("base_price") * nights() * F.lit(f), 2).cast(TOTAL)
    return stays.select("booking_id", nights().alias("nights"), price.alias("price"))


PRICE_STAYS_SQL = f"""
SELECT b.booking_id, CAST(b.check_out_date - b.check_in_date AS INTEGER) AS nights,
       CAST(round(rt.base_price * (b.check_out_date - b.check_in_date), 2) AS DECIMAL(20,2)) AS price
FROM {B} b JOIN rooms r ON r.room_id = b.room_id JOIN room_types rt ON rt.room_type_id = r.room_type_id
"""


# ---------------------------------------------------------------------------
def season_segments(seasons: DataFrame) -> DataFrame:
    """Each room type's dates cut into disjoint segments ``[seg_start, seg_end)``,
    each with the season row that governs it: the covering row with the
    smallest ``pricing_id``.  Dates outside every segment have no season.

    Work is per room type over its own season rows, so it grows with the
    seasons table, not with the number of stays or nights.
    """
    valid = seasons.where(F.col("end_date") >= F.col("start_date")).select(
        "pricing_id", "room_type_id", "season_name", "price_multiplier", "start_date",
        F.date_add("end_date", 1).alias("_stop"))
    cuts = (valid.select("room_type_id", F.explode(F.array("start_date", "_stop")).alias("seg_start"))
            .distinct())
    w = Window.partitionBy("room_type_id").orderBy("seg_start")
    segs = cuts.withColumn("seg_end", F.lead("seg_start").over(w)).where(F.col("seg_end").isNotNull())
    covered = (segs.join(valid, "room_type_id")
               .where((F.col("start_date") <= F.col("seg_start")) & (F.col("_stop") >= F.col("seg_end"))))
    win = F.struct("price_multiplier", "season_name", "pricing_id")
    return (covered.groupBy("room_type_id", "seg_start", "seg_end")
            .agg(F.min_by(win, F.col("pricing_id")).alias("_w"))
            .select("room_type_id", "seg_start", "seg_end", F.col("_w.pricing_id").alias("pricing_id"),
                    F.col("_w.season_name").alias("season_name"),
                    F.col("_w.price_multiplier").alias("price_multiplier")))


def price_stays_by_season(t: Tables) -> DataFrame:
    """Quote each stay night by night: base price x the multiplier of the
    season governing the night (1.00 when none or NULL), rounded per night."""
    stays = _stays_with_type(t, where=F.col("check_out_date") > F.col("check_in_date"))
    segs = season_segments(t.seasonal_pricing).join(
        t.rooms.select("room_type_id", F.col("room_id").alias("_seg_room")), "room_type_id").drop("room_type_id")
    overlaps = ((stays["room_id"] == segs["_seg_room"])
                & (segs["seg_start"] < stays["check_out_date"]) & (segs["seg_end"] > stays["check_in_date"]))
    # A left join keeps stays that touch no season segment, in one pass.
    priced = stays.join(segs, overlaps, "left")
    lo = F.greatest(F.col("check_in_date"), F.col("seg_start"))
    hi = F.least(F.col("check_out_date"), F.col("seg_end"))
    seg_nights = F.coalesce(F.datediff(hi, lo), F.lit(0))
    night_price = F.round(F.col("base_price") * F.coalesce(F.col("price_multiplier"), F.lit(Decimal("1.00"))), 2)
    agg = (priced.groupBy("booking_id", "base_price", nights().alias("nights"))
           .agg(F.sum(seg_nights).alias("k"), F.sum(night_price * seg_nights).alias("q")))
    # Nights outside every segment cost the base price.
    q = F.coalesce(F.col("q"), F.lit(Decimal("0.00")))
    return agg.select(
        "booking_id", "nights",
        (q + F.col("base_price") * (F.col("nights") - F.col("k"))).cast(TOTAL).alias("quoted_amount"),
        (F.col("base_price") * F.col("nights")).cast(TOTAL).alias("base_amount"))


PRICE_STAYS_BY_SEASON_SQL = f"""
WITH s AS (
  SELECT b.booking_id, rt.room_type_id, rt.base_price, b.check_in_date, b.check_out_date,
         CAST(b.check_out_date - b.check_in_date AS INTEGER) AS nights
  FROM {B} b JOIN rooms r ON r.room_id = b.room_id JOIN room_types rt ON rt.room_type_id = r.room_type_id
  WHERE b.check_out_date > b.check_in_date),
n AS (SELECT s.*, CAST(d AS DATE) AS night FROM s, generate_series(s.check_in_date, s.check_out_date - 1, INTERVAL 1 DAY) g(d)),
m AS (SELECT n.booking_id, n.night, n.base_price,
             (SELECT sp.price_multiplier FROM seasonal_pricing sp WHERE sp.room_type_id = n.room_type_id
              AND sp.start_date <= n.night AND n.night <= sp.end_date ORDER BY sp.pricing_id LIMIT 1) AS mult
      FROM n)
SELECT s.booking_id, s.nights,
       CAST(SUM(round(m.base_price * coalesce(m.mult, 1.00), 2)) AS DECIMAL(20,2)) AS quoted_amount,
       CAST(s.base_price * s.nights AS DECIMAL(20,2)) AS base_amount
FROM s JOIN m ON m.booking_id = s.booking_id
GROUP BY s.booking_id, s.nights, s.base_price
"""


# ---------------------------------------------------------------------------
def sample_exact(df: DataFrame, key: str, fraction: float | str | Decimal, seed: int = 0) -> DataFrame:
    """Exactly ``floor(fraction x n)`` rows of ``df`` (distinct on ``key``),
    chosen without replacement, each equally likely, fixed by ``seed``."""
    frac = Decimal(str(fraction))
    order = [draw(seed, key).alias("_draw")]
    ranked = with_position(df.withColumn("_draw", order[0]), [F.col("_draw"), F.col(key)])
    keep = F.col("_pos") < F.floor(F.col("_total") * F.lit(frac))
    return ranked.where(keep).drop("_draw", "_pos", "_total")


def sample_completed_stays(t: Tables, fraction: float | str = "0.45", seed: int = 42) -> DataFrame:
    """Exactly ``floor(fraction x n)`` of the n completed stays."""
    done = unique_bookings(t, where=F.col("booking_status") == "completed")
    return sample_exact(done, "booking_id", fraction, seed).select("booking_id")


# ---------------------------------------------------------------------------
# Payment status weights by booking status, from the reservation generator.
PAYMENT_STATUS_WEIGHTS = {
    "completed": {"paid": 100},
    "confirmed": {"paid": 70, "pending": 30},
    "cancelled": {"refunded": 80, "pending": 20},
}


def assign_weighted(df: DataFrame, key: str, by: str, weights: dict[str, dict[str, int]],
                    seed: int = 0, label: str = "label") -> DataFrame:
    """Label each row by a draw over the weights of its ``by`` value.

    Rows whose ``by`` value has no weights are dropped.  The weight table is a
    handful of constants, so it becomes one CASE expression, not a join.
    """
    u = None
    expr = None
    for value, table in weights.items():
        total = sum(table.values())
        u = draw(seed, key, total)
        inner = None
        acc = 0
        for name, wgt in table.items():
            if wgt <= 0:
                continue
            acc += wgt
            inner = (F.when(u < acc, F.lit(name)) if inner is None else inner.when(u < acc, F.lit(name)))
        cond = F.col(by) == F.lit(value)
        expr = F.when(cond, inner) if expr is None else expr.when(cond, inner)
    return df.where(F.col(by).isin(*weights)).withColumn(label, expr)


def assign_payment_status(t: Tables, seed: int = 42) -> DataFrame:
    """A payment status per booking drawn from weights by booking status."""
    bk = unique_bookings(t, "booking_status")
    return (assign_weighted(bk, "booking_id", "booking_status", PAYMENT_STATUS_WEIGHTS, seed, "payment_status")
            .select("booking_id", "booking_status", "payment_status"))


# ---------------------------------------------------------------------------
def assign_within_group(df: DataFrame, key: str, by: str, candidates: DataFrame, candidate: str,
                        seed: int = 0, out: str = "assigned") -> DataFrame:
    """Give each row of ``df`` one ``candidate`` of its own ``by`` group, each
    equally likely, fixed by ``seed`` and ``key``; NULL when the group has none.

    Candidates are numbered within their group by a distributed numbering
    (a large group is split over many tasks) and rows join on
    ``(by, draw mod group size)``, so a large group spreads over many join keys.
    """
    cands = candidates.select(by, candidate).where(F.col(by).isNotNull())
    numbered = (with_position(cands, [F.col(candidate)], by=[by])
                .select(by, candidate, F.col("_pos").alias("_i")))
    sizes = cands.groupBy(by).agg(F.count(F.lit(1)).alias("_size"))
    picked = (df.join(sizes, by, "left")
              .withColumn("_i", F.when(F.col("_size") > 0, draw(seed, key, F.col("_size")))))
    return (picked.join(numbered, [by, "_i"], "left")
            .withColumnRenamed(candidate, out).drop("_i", "_size"))


def assign_rooms(t: Tables, seed: int = 42) -> DataFrame:
    """A room per booking drawn uniformly from the rooms of its hotel."""
    bk = unique_bookings(t, "hotel_id")
    rooms = t.rooms.select("hotel_id", "room_id")
    return (assign_within_group(bk, "booking_id", "hotel_id", rooms, "room_id", seed, "assigned_room_id")
            .select("booking_id", "hotel_id", "assigned_room_id"))


# ---------------------------------------------------------------------------
def expand_children(parents: DataFrame, count: Column | str, position: str = "position") -> DataFrame:
    """``count`` rows per parent row, numbered from 1 in ``position``."""
    c = F.col(count) if isinstance(count, str) else count
    return (parents.where(c > 0)
            .select("*", F.posexplode(F.sequence(F.lit(1), c.cast("int"))).alias("_p", position))
            .drop("_p"))


def expand_stay_nights(t: Tables) -> DataFrame:
    """One row per night of each stay with check-out after check-in."""
    stays = unique_bookings(t, "hotel_id", "room_id", "check_in_date", "check_out_date",
                            where=F.col("check_out_date") > F.col("check_in_date"))
    rows = expand_children(stays, nights(), "night_number")
    return rows.select("booking_id", "hotel_id", "room_id",
                       F.date_add("check_in_date", F.col("night_number") - 1).alias("night"),
                       F.col("night_number").cast("int").alias("night_number"))


EXPAND_STAY_NIGHTS_SQL = f"""
SELECT b.booking_id, b.hotel_id, b.room_id, CAST(b.check_in_date + CAST(i - 1 AS INTEGER) AS DATE) AS night,
       CAST(i AS INTEGER) AS night_number
FROM {B} b, generate_series(1, b.check_out_date - b.check_in_date) g(i)
WHERE b.check_out_date > b.check_in_date
"""


def sample_per_group(df: DataFrame, key: str, by: str, k: int, seed: int = 0) -> DataFrame:
    """``k`` rows of each ``by`` group (all of a smaller group), chosen
    without replacement by ``seed``.  The filter on the row number lets Spark
    keep only ``k`` rows per group inside each task before the shuffle."""
    w = Window.partitionBy(by).orderBy(draw(seed, key), F.col(key))
    return df.withColumn("_r", F.row_number().over(w)).where(F.col("_r") <= k).drop("_r")

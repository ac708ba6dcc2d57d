"""Table-wide checks of the declared schema and of cross-table agreements.

Parquet tables enforce no NOT NULL, key, reference or CHECK constraint, so
each rule is a DataFrame query that returns the violating rows as
``(table_name, rule, row_key)``.  Row-level rules evaluate every rule of a
table in one scan and explode only the failures; key and reference checks
are one aggregate or anti join each.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hostelry.functions.parse import fits_date, fits_int, fits_text
from hostelry.schemas import (
    BOOKING_STATUSES, FEED_FIELDS, FOREIGN_KEYS, PAYMENT_METHODS, PAYMENT_STATUSES, ROOM_STATUSES,
    STAFF_ROLES, TABLES,
)
from hostelry.tables import Tables, conform, unique_bookings

VIOLATION_COLUMNS = ["table_name", "rule", "row_key"]


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def _failures(df: DataFrame, table: str, rules: list[tuple[str, Column]]) -> DataFrame:
    """Rows of ``df`` with the names of the rules they break, one row each.

    ``rules`` pairs a rule name with a predicate that is true on a breaking row.
    """
    key = TABLES[table].key
    names = F.filter(F.array(*[F.when(bad, F.lit(name)) for name, bad in rules]), lambda x: x.isNotNull())
    return (df.select(F.col(key).cast("long").alias("row_key"), names.alias("_rules"))
            .where(F.size("_rules") > 0)
            .select(F.lit(table).alias("table_name"), F.explode("_rules").alias("rule"), "row_key"))


# ---------------------------------------------------------------------------
def check_not_null(t: Tables) -> DataFrame:
    """NULLs in the columns the schema declares required (empty text is not NULL)."""
    frames = []
    for name, table in TABLES.items():
        rules = [(f"not_null:{c.name}", F.col(c.name).isNull()) for c in table.columns if c.required]
        frames.append(_failures(t.get(name), name, rules))
    return _union(frames).distinct()


CHECK_NOT_NULL_SQL = " UNION ".join(
    f"SELECT '{name}' AS table_name, 'not_null:{c.name}' AS rule, CAST({table.key} AS BIGINT) AS row_key "
    f"FROM {name} WHERE {c.name} IS NULL"
    for name, table in TABLES.items() for c in table.columns if c.required
)


# ---------------------------------------------------------------------------
def check_primary_keys(t: Tables) -> DataFrame:
    """Key values held by more than one row, and NULL keys, per table."""
    frames = []
    for name, table in TABLES.items():
        counts = t.get(name).groupBy(F.col(table.key).cast("long").alias("row_key")).agg(
            F.count(F.lit(1)).alias("copies"))
        frames.append(counts.where(F.col("row_key").isNotNull() & (F.col("copies") > 1))
                      .select(F.lit(name).alias("table_name"), F.lit("duplicate_key").alias("rule"),
                              "row_key", "copies"))
        frames.append(counts.where(F.col("row_key").isNull())
                      .select(F.lit(name).alias("table_name"), F.lit("null_key").alias("rule"),
                              "row_key", "copies"))
    return _union(frames)


CHECK_PRIMARY_KEYS_SQL = " UNION ALL ".join(
    f"SELECT '{name}' AS table_name, 'duplicate_key' AS rule, CAST({table.key} AS BIGINT) AS row_key, "
    f"COUNT(*)::BIGINT AS copies FROM {name} WHERE {table.key} IS NOT NULL GROUP BY {table.key} HAVING COUNT(*) > 1 "
    f"UNION ALL SELECT '{name}', 'null_key', NULL, COUNT(*)::BIGINT FROM {name} WHERE {table.key} IS NULL "
    f"HAVING COUNT(*) > 0"
    for name, table in TABLES.items()
)


# ---------------------------------------------------------------------------
def check_unique_email(t: Tables) -> DataFrame:
    """Guests whose non-NULL email (exact text) is held by another guest row.

    Counts per email come from a map-side-combined aggregate, and only the
    shared emails are joined back, so one very common email does not gather
    every guest row into one window task.
    """
    guests = t.guests.where(F.col("email").isNotNull()).select("guest_id", "email")
    shared = guests.groupBy("email").agg(F.count(F.lit(1)).alias("copies")).where(F.col("copies") > 1)
    return guests.join(shared, "email").select("guest_id", "email", "copies")


CHECK_UNIQUE_EMAIL_SQL = """
SELECT guest_id, email, COUNT(*) OVER (PARTITION BY email)::BIGINT AS copies
FROM guests WHERE email IS NOT NULL
QUALIFY COUNT(*) OVER (PARTITION BY email) > 1
"""


# ---------------------------------------------------------------------------
def check_foreign_keys(t: Tables) -> DataFrame:
    """Child rows whose non-NULL reference matches no parent key."""
    frames = []
    for child, column, parent in FOREIGN_KEYS:
        pkey = TABLES[parent].key
        parents = t.get(parent).select(F.col(pkey).alias(column)).where(F.col(column).isNotNull())
        orphans = (t.get(child).where(F.col(column).isNotNull())
                   .select(TABLES[child].key, column)
                   .join(parents, column, "left_anti"))
        frames.append(orphans.select(F.lit(child).alias("table_name"), F.lit(f"fk:{column}").alias("rule"),
                                     F.col(TABLES[child].key).cast("long").alias("row_key")))
    return _union(frames).distinct()


CHECK_FOREIGN_KEYS_SQL = " UNION ".join(
    f"SELECT '{child}' AS table_name, 'fk:{column}' AS rule, CAST(c.{TABLES[child].key} AS BIGINT) AS row_key "
    f"FROM {child} c WHERE c.{column} IS NOT NULL AND NOT EXISTS "
    f"(SELECT 1 FROM {parent} p WHERE p.{TABLES[parent].key} = c.{column})"
    for child, column, parent in FOREIGN_KEYS
)


# ---------------------------------------------------------------------------
def _in(c: str, values: tuple[str, ...]) -> Column:
    return F.col(c).isin(*values)


def _rules() -> dict[str, list[tuple[str, Column]]]:
    """The twelve declared value rules: table -> [(rule, test)].  A test that
    is NULL passes, as a CHECK constraint does."""
    return {
        "hotels": [("star_rating", F.col("star_rating").between(1, 5))],
        "room_types": [("base_price", F.col("base_price") >= 0)],
        "rooms": [("status", _in("status", ROOM_STATUSES))],
        "staff": [("role", _in("role", STAFF_ROLES))],
        "seasonal_pricing": [("price_multiplier", F.col("price_multiplier") > 0),
                             ("season_dates", F.col("end_date") >= F.col("start_date"))],
        "bookings": [("booking_status", _in("booking_status", BOOKING_STATUSES)),
                     ("stay_dates", F.col("check_out_date") > F.col("check_in_date"))],
        "payments": [("amount", F.col("amount") >= 0),
                     ("payment_method", _in("payment_method", PAYMENT_METHODS)),
                     ("payment_status", _in("payment_status", PAYMENT_STATUSES))],
        "reviews": [("rating", F.col("rating").between(1, 5))],
    }


def check_rules(t: Tables) -> DataFrame:
    """Rows breaking the twelve declared value rules; one scan per table."""
    frames = [
        _failures(t.get(table), table, [(name, ~F.coalesce(test, F.lit(True))) for name, test in rules])
        for table, rules in _rules().items()
    ]
    return _union(frames).distinct()


def _sql_list(values: tuple[str, ...]) -> str:
    return ", ".join(f"'{v}'" for v in values)


_SQL_RULES = [
    ("hotels", "star_rating", "star_rating BETWEEN 1 AND 5"),
    ("room_types", "base_price", "base_price >= 0"),
    ("rooms", "status", f"status IN ({_sql_list(ROOM_STATUSES)})"),
    ("staff", "role", f"role IN ({_sql_list(STAFF_ROLES)})"),
    ("seasonal_pricing", "price_multiplier", "price_multiplier > 0"),
    ("seasonal_pricing", "season_dates", "end_date >= start_date"),
    ("bookings", "booking_status", f"booking_status IN ({_sql_list(BOOKING_STATUSES)})"),
    ("bookings", "stay_dates", "check_out_date > check_in_date"),
    ("payments", "amount", "amount >= 0"),
    ("payments", "payment_method", f"payment_method IN ({_sql_list(PAYMENT_METHODS)})"),
    ("payments", "payment_status", f"payment_status IN ({_sql_list(PAYMENT_STATUSES)})"),
    ("reviews", "rating", "rating BETWEEN 1 AND 5"),
]

CHECK_RULES_SQL = " UNION ".join(
    f"SELECT '{table}' AS table_name, '{rule}' AS rule, CAST({TABLES[table].key} AS BIGINT) AS row_key "
    f"FROM {table} WHERE NOT coalesce({test}, TRUE)"
    for table, rule, test in _SQL_RULES
)


# ---------------------------------------------------------------------------
FEED_TYPES = {
    "booking_ref": "bigint", "guest_ref": "bigint", "hotel_ref": "bigint", "room_ref": "bigint",
    "booking_date": "date", "check_in_date": "date", "check_out_date": "date",
    "num_guests": "smallint", "booking_status": "text20",
}


def _fits(field: str) -> Column:
    kind = FEED_TYPES[field]
    c = F.col(field)
    if kind == "date":
        return fits_date(c)
    if kind == "text20":
        return fits_text(c, 20)
    return fits_int(c, kind)


def check_types(feed: DataFrame) -> DataFrame:
    """Raw feed values that do not fit the declared booking column types."""
    misfits = F.filter(
        F.array(*[F.when(~_fits(f), F.struct(F.lit(f).alias("column_name"), F.col(f).alias("value")))
                  for f in FEED_FIELDS]),
        lambda x: x.isNotNull())
    return (feed.select("line_id", misfits.alias("_bad")).where(F.size("_bad") > 0)
            .select("line_id", F.explode("_bad").alias("_b"))
            .select("line_id", "_b.column_name", "_b.value"))


def _sql_fits(field: str) -> str:
    kind = FEED_TYPES[field]
    blank = f"({field} IS NULL OR {field} = '')"
    if kind == "text20":
        return f"({blank} OR length({field}) <= 20)"
    if kind == "date":
        iso = f"regexp_full_match({field}, ' *[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} *')"
        us = f"regexp_full_match({field}, ' *[0-9]{{2}}/[0-9]{{2}}/[0-9]{{4}} *')"
        return (f"({blank} OR ({iso} AND try_strptime(trim({field}), '%Y-%m-%d') IS NOT NULL) "
                f"OR ({us} AND try_strptime(trim({field}), '%m/%d/%Y') IS NOT NULL))")
    target = "BIGINT" if kind == "bigint" else "SMALLINT"
    return (f"({blank} OR (regexp_full_match({field}, ' *[+-]?[0-9]+ *') "
            f"AND TRY_CAST(trim({field}) AS {target}) IS NOT NULL))")


CHECK_TYPES_SQL = " UNION ALL ".join(
    f"SELECT line_id, '{f}' AS column_name, {f} AS value FROM booking_import WHERE NOT {_sql_fits(f)}"
    for f in FEED_FIELDS
)


# ---------------------------------------------------------------------------
def apply_defaults(df: DataFrame, table: str) -> DataFrame:
    """``df`` in the declared shape of ``table``, absent columns filled with
    their declared defaults and explicit NULLs kept."""
    return conform(df, TABLES[table])


# ---------------------------------------------------------------------------
# Row counts of the standard 60-hotel workload, used as the default expectation.
EXPECTED_ROWS = {
    "hotels": 60, "guests": 10000, "room_types": 234, "rooms": 3079, "staff": 605,
    "seasonal_pricing": 702, "bookings": 55000, "payments": 55000, "reviews": 18619,
}


def reconcile_row_counts(t: Tables, expected: dict[str, int] | None = None) -> DataFrame:
    """Each table's stored row count, and the total, against expected counts."""
    expected = EXPECTED_ROWS if expected is None else expected
    spark = t.hotels.sparkSession
    counts = _union([df.groupBy().agg(F.count(F.lit(1)).alias("actual_rows"))
                     .select(F.lit(name).alias("table_name"), "actual_rows")
                     for name, df in t.items()])
    exp = spark.createDataFrame([(k, int(v)) for k, v in expected.items()],
                                "table_name string, expected_rows bigint")
    per_table = counts.join(F.broadcast(exp), "table_name", "left")
    complete = all(name in expected for name, _ in t.items())
    total = per_table.groupBy().agg(
        F.sum("actual_rows").cast("long").alias("actual_rows"),
        (F.sum("expected_rows") if complete else F.lit(None)).cast("long").alias("expected_rows"))
    total = total.select(F.lit("total").alias("table_name"), "actual_rows", "expected_rows")
    both = per_table.select("table_name", "actual_rows", "expected_rows").unionByName(total)
    return both.withColumn("matches", F.when(F.col("expected_rows").isNotNull(),
                                              F.col("actual_rows") == F.col("expected_rows")))


RECONCILE_ROW_COUNTS_SQL = "WITH c AS (" + " UNION ALL ".join(
    f"SELECT '{n}' AS table_name, COUNT(*)::BIGINT AS actual_rows, {v}::BIGINT AS expected_rows FROM {n}"
    for n, v in EXPECTED_ROWS.items()
) + """)
SELECT table_name, actual_rows, expected_rows, actual_rows = expected_rows AS matches FROM c
UNION ALL
SELECT 'total', SUM(actual_rows)::BIGINT, SUM(expected_rows)::BIGINT, SUM(actual_rows) = SUM(expected_rows) FROM c
"""


# ---------------------------------------------------------------------------
def check_consistency(t: Tables) -> DataFrame:
    """Rows breaking agreements the schema does not enforce: a booking's room
    is in the booking's hotel, a room's type is in the room's hotel, a review
    is of a completed booking by its guest, and ``total_rooms`` matches rooms.
    A rule whose parent row is missing is skipped for that row."""
    bk = unique_bookings(t.bookings, "hotel_id", "room_id", "guest_id", "booking_status")
    rooms = t.rooms.select("room_id", F.col("hotel_id").alias("_room_hotel"))
    room_hotel = (bk.join(rooms, "room_id")
                  .where(~F.col("hotel_id").eqNullSafe(F.col("_room_hotel")))
                  .select(F.lit("bookings").alias("table_name"), F.lit("room_hotel").alias("rule"),
                          F.col("booking_id").alias("row_key")))
    types = t.room_types.select("room_type_id", F.col("hotel_id").alias("_type_hotel"))
    type_hotel = (t.rooms.select("room_id", "hotel_id", "room_type_id").join(types, "room_type_id")
                  .where(~F.col("hotel_id").eqNullSafe(F.col("_type_hotel")))
                  .select(F.lit("rooms").alias("table_name"), F.lit("type_hotel").alias("rule"),
                          F.col("room_id").alias("row_key")))
    reviewed = (t.reviews.select("review_id", "booking_id", F.col("guest_id").alias("_review_guest"))
                .join(bk.select("booking_id", "guest_id", "booking_status"), "booking_id"))
    review_completed = (reviewed.where(~F.coalesce(F.col("booking_status") == "completed", F.lit(False)))
                        .select(F.lit("reviews").alias("table_name"), F.lit("review_completed").alias("rule"),
                                F.col("review_id").alias("row_key")))
    review_guest = (reviewed.where(~F.col("_review_guest").eqNullSafe(F.col("guest_id")))
                    .select(F.lit("reviews").alias("table_name"), F.lit("review_guest").alias("rule"),
                            F.col("review_id").alias("row_key")))
    room_counts = t.rooms.groupBy("hotel_id").agg(F.count(F.lit(1)).alias("_n"))
    total_rooms = (t.hotels.select("hotel_id", "total_rooms").join(room_counts, "hotel_id", "left")
                   .where(~F.col("total_rooms").eqNullSafe(F.coalesce(F.col("_n"), F.lit(0))))
                   .select(F.lit("hotels").alias("table_name"), F.lit("total_rooms").alias("rule"),
                           F.col("hotel_id").alias("row_key")))
    return _union([room_hotel, type_hotel, review_completed, review_guest, total_rooms]).distinct()


CHECK_CONSISTENCY_SQL = """
SELECT DISTINCT 'bookings' AS table_name, 'room_hotel' AS rule, b.booking_id AS row_key
FROM bookings b JOIN rooms r ON r.room_id = b.room_id WHERE b.hotel_id IS DISTINCT FROM r.hotel_id
UNION
SELECT 'rooms', 'type_hotel', r.room_id FROM rooms r JOIN room_types rt ON rt.room_type_id = r.room_type_id
WHERE r.hotel_id IS DISTINCT FROM rt.hotel_id
UNION
SELECT 'reviews', 'review_completed', v.review_id FROM reviews v JOIN bookings b ON b.booking_id = v.booking_id
WHERE NOT coalesce(b.booking_status = 'completed', FALSE)
UNION
SELECT 'reviews', 'review_guest', v.review_id FROM reviews v JOIN bookings b ON b.booking_id = v.booking_id
WHERE v.guest_id IS DISTINCT FROM b.guest_id
UNION
SELECT 'hotels', 'total_rooms', h.hotel_id FROM hotels h
WHERE h.total_rooms IS DISTINCT FROM (SELECT COUNT(*) FROM rooms r WHERE r.hotel_id = h.hotel_id)
"""


# ---------------------------------------------------------------------------
def breaks_a_rule(table: str) -> Column:
    """Whether a row of ``table`` can't be stored as declared: a required value
    is missing, a value rule is broken, or a text is too long (spaces at its
    end don't count)."""
    columns = TABLES[table].columns
    bad = [F.col(c.name).isNull() for c in columns if c.required]
    bad += [~F.coalesce(test, F.lit(True)) for _, test in _rules().get(table, [])]
    bad += [F.coalesce(F.length(F.rtrim(c.name)) > c.max_length, F.lit(False)) for c in columns if c.max_length]
    return reduce(Column.__or__, bad)


# ---------------------------------------------------------------------------
def check_text_lengths(t: Tables) -> DataFrame:
    """Text values longer than their column's declared length, per table:
    ``(table_name, 'length:<column>', row_key)``."""
    frames = []
    for name, table in TABLES.items():
        rules = [(f"length:{c.name}", F.length(F.col(c.name)) > c.max_length)
                 for c in table.columns if c.max_length]
        if rules:
            frames.append(_failures(t.get(name), name, [(r, F.coalesce(b, F.lit(False))) for r, b in rules]))
    return _union(frames).distinct()


CHECK_TEXT_LENGTHS_SQL = " UNION ".join(
    f"SELECT '{name}' AS table_name, 'length:{c.name}' AS rule, CAST({table.key} AS BIGINT) AS row_key "
    f"FROM {name} WHERE length({c.name}) > {c.max_length}"
    for name, table in TABLES.items() for c in table.columns if c.max_length
)

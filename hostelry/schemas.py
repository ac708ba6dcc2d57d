"""Declared schemas and rules of the nine reservation tables, kept as data.

Every operator that types, validates or writes a table reads these
definitions, so the declared model lives in exactly one place.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T

LONG = T.LongType()
INT = T.IntegerType()
SHORT = T.ShortType()
STRING = T.StringType()
DATE = T.DateType()
MONEY = T.DecimalType(10, 2)
MULTIPLIER = T.DecimalType(4, 2)
TOTAL = T.DecimalType(20, 2)
TIMESTAMP = T.TimestampNTZType()


@dataclass(frozen=True)
class Column:
    name: str
    dtype: T.DataType
    required: bool = True
    max_length: int | None = None
    default: object = None


@dataclass(frozen=True)
class Table:
    name: str
    columns: tuple[Column, ...]
    parents: tuple[str, ...] = field(default_factory=tuple)

    @property
    def key(self) -> str:
        return self.columns[0].name

    @property
    def names(self) -> list[str]:
        return [c.name for c in self.columns]

    def column(self, name: str) -> Column:
        for c in self.columns:
            if c.name == name:
                return c
        raise KeyError(name)

    def struct(self) -> T.StructType:
        return T.StructType([T.StructField(c.name, c.dtype, True) for c in self.columns])


def _c(name, dtype, required=True, max_length=None, default=None):
    return Column(name, dtype, required, max_length, default)


# The nine tables in parent-first order, with the declared text lengths,
# nullability and defaults of the reservation schema.
TABLES: dict[str, Table] = {
    t.name: t
    for t in (
        Table("hotels", (
            _c("hotel_id", LONG),
            _c("name", STRING, max_length=100),
            _c("city", STRING, max_length=50),
            _c("state", STRING, max_length=50),
            _c("country", STRING, max_length=50, default="USA"),
            _c("star_rating", SHORT, required=False),
            _c("total_rooms", INT, default=0),
        )),
        Table("guests", (
            _c("guest_id", LONG),
            _c("full_name", STRING, max_length=100),
            _c("email", STRING, required=False, max_length=100),
            _c("phone", STRING, required=False, max_length=20),
            _c("city", STRING, required=False, max_length=50),
            _c("state", STRING, required=False, max_length=50),
            _c("country", STRING, required=False, max_length=50, default="USA"),
            _c("signup_date", DATE),
        )),
        Table("room_types", (
            _c("room_type_id", LONG),
            _c("hotel_id", LONG),
            _c("type_name", STRING, max_length=50),
            _c("base_price", MONEY),
            _c("max_occupancy", SHORT, default=2),
        ), parents=("hotels",)),
        Table("rooms", (
            _c("room_id", LONG),
            _c("hotel_id", LONG),
            _c("room_type_id", LONG),
            _c("room_number", STRING, max_length=10),
            _c("floor", SHORT, required=False),
            _c("status", STRING, max_length=20, default="available"),
        ), parents=("hotels", "room_types")),
        Table("staff", (
            _c("staff_id", LONG),
            _c("hotel_id", LONG),
            _c("name", STRING, max_length=100),
            _c("role", STRING, max_length=30),
            _c("hire_date", DATE),
        ), parents=("hotels",)),
        Table("seasonal_pricing", (
            _c("pricing_id", LONG),
            _c("room_type_id", LONG),
            _c("season_name", STRING, max_length=30),
            _c("start_date", DATE),
            _c("end_date", DATE),
            _c("price_multiplier", MULTIPLIER, default="1.00"),
        ), parents=("room_types",)),
        Table("bookings", (
            _c("booking_id", LONG),
            _c("guest_id", LONG),
            _c("hotel_id", LONG),
            _c("room_id", LONG),
            _c("booking_date", DATE),
            _c("check_in_date", DATE),
            _c("check_out_date", DATE),
            _c("num_guests", SHORT, default=1),
            _c("booking_status", STRING, max_length=20, default="confirmed"),
        ), parents=("guests", "hotels", "rooms")),
        Table("payments", (
            _c("payment_id", LONG),
            _c("booking_id", LONG),
            _c("payment_date", DATE),
            _c("amount", MONEY),
            _c("payment_method", STRING, max_length=30),
            _c("payment_status", STRING, max_length=20, default="paid"),
        ), parents=("bookings",)),
        Table("reviews", (
            _c("review_id", LONG),
            _c("booking_id", LONG),
            _c("guest_id", LONG),
            _c("rating", SHORT),
            _c("review_date", DATE),
            _c("comment", STRING, required=False, max_length=500, default="No comment provided"),
        ), parents=("bookings", "guests")),
    )
}

TABLE_ORDER: tuple[str, ...] = tuple(TABLES)

# The eleven declared references: (child table, column, parent table).
FOREIGN_KEYS: tuple[tuple[str, str, str], ...] = (
    ("room_types", "hotel_id", "hotels"),
    ("rooms", "hotel_id", "hotels"),
    ("rooms", "room_type_id", "room_types"),
    ("staff", "hotel_id", "hotels"),
    ("seasonal_pricing", "room_type_id", "room_types"),
    ("bookings", "guest_id", "guests"),
    ("bookings", "hotel_id", "hotels"),
    ("bookings", "room_id", "rooms"),
    ("payments", "booking_id", "bookings"),
    ("reviews", "booking_id", "bookings"),
    ("reviews", "guest_id", "guests"),
)

# Allowed values of the enumerated text columns.
ROOM_STATUSES = ("available", "occupied", "maintenance")
STAFF_ROLES = ("manager", "receptionist", "housekeeping", "concierge")
BOOKING_STATUSES = ("confirmed", "cancelled", "completed")
PAYMENT_METHODS = ("credit_card", "debit_card", "paypal", "cash")
PAYMENT_STATUSES = ("paid", "pending", "refunded")

# Shapes of the reservation log tables that drive the change operators.
BOOKING_REQUESTS = T.StructType([
    T.StructField("seq", LONG), T.StructField("booking_id", LONG),
    T.StructField("guest_id", LONG), T.StructField("hotel_id", LONG),
    T.StructField("room_id", LONG), T.StructField("check_in_date", DATE),
    T.StructField("check_out_date", DATE), T.StructField("num_guests", SHORT),
    T.StructField("amount", MONEY), T.StructField("requested_at", TIMESTAMP),
])
CANCELLATIONS = T.StructType([
    T.StructField("seq", LONG), T.StructField("booking_id", LONG),
    T.StructField("requested_at", TIMESTAMP),
])
FEED_FIELDS = ("booking_ref", "guest_ref", "hotel_ref", "room_ref", "booking_date",
               "check_in_date", "check_out_date", "num_guests", "booking_status")
BOOKING_IMPORT = T.StructType(
    [T.StructField("line_id", LONG), T.StructField("source_file", STRING)]
    + [T.StructField(f, STRING) for f in FEED_FIELDS]
)

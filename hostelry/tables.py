"""The reservation tables as one value, read under their declared schemas.

``bookings`` and ``payments`` may hold rows delivered twice, whole.  Rows equal
in their key are such copies, so removing repeats by key is the same as
removing repeated whole rows, and it leaves the result hash-partitioned on the
key that the next join uses.  Callers filter and project first, so only the
rows and columns a report needs travel through that shuffle.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hostelry.schemas import BOOKING_IMPORT, BOOKING_REQUESTS, CANCELLATIONS, TABLES, Table
from hostelry.session import saved


@dataclass(frozen=True)
class Tables:
    """The nine tables.  ``stored`` names the Parquet location of each one that is
    as it was read, so that a new state can refer to it instead of copying it;
    ``once`` names those known to have no two rows with one key."""
    hotels: DataFrame
    guests: DataFrame
    room_types: DataFrame
    rooms: DataFrame
    staff: DataFrame
    seasonal_pricing: DataFrame
    bookings: DataFrame
    payments: DataFrame
    reviews: DataFrame
    stored: Mapping[str, str] = field(default_factory=dict)
    once: frozenset[str] = frozenset()

    def get(self, name: str) -> DataFrame:
        return getattr(self, name)

    def replace(self, **changes: DataFrame) -> "Tables":
        """The tables with some of them changed."""
        kept = {name: at for name, at in self.stored.items() if name not in changes}
        return replace(self, stored=kept, once=self.once - changes.keys(), **changes)

    def known_once(self, *names: str) -> "Tables":
        """The same tables, those named known to have no two rows with one key."""
        return replace(self, once=self.once.union(names))

    def whole_rows(self, name: str) -> DataFrame:
        """A table with repeated whole rows once."""
        return self.get(name) if name in self.once else self.get(name).distinct()

    def items(self):
        return [(name, getattr(self, name)) for name in TABLES]


def conform(df: DataFrame, table: Table) -> DataFrame:
    """Select the declared columns in declared order with declared types.

    A declared column absent from ``df`` gets its declared default (NULL when
    none); a column present with NULL stays NULL.
    """
    present = set(df.columns)
    out = []
    for c in table.columns:
        if c.name in present:
            out.append(F.col(c.name).cast(c.dtype).alias(c.name))
        else:
            out.append(F.lit(c.default).cast(c.dtype).alias(c.name))
    return df.select(*out)


def read_stored(spark: SparkSession, stored: Mapping[str, str]) -> Tables:
    """The nine tables at the given locations, typed as declared; never
    inferred from the data."""
    return Tables(**{name: conform(spark.read.parquet(stored[name]), TABLES[name]) for name in TABLES}, stored=stored)


def read_tables(spark: SparkSession, folder: str) -> Tables:
    """The nine tables of a folder with one Parquet file or folder for each."""
    return read_stored(spark, {name: f"{folder.rstrip('/')}/{name}.parquet" for name in TABLES})


def read_requests(spark: SparkSession, folder: str) -> DataFrame:
    raw = spark.read.parquet(f"{folder.rstrip('/')}/booking_requests.parquet")
    return raw.select(*[F.col(f.name).cast(f.dataType) for f in BOOKING_REQUESTS.fields])


def read_cancellations(spark: SparkSession, folder: str) -> DataFrame:
    raw = spark.read.parquet(f"{folder.rstrip('/')}/cancellations.parquet")
    return raw.select(*[F.col(f.name).cast(f.dataType) for f in CANCELLATIONS.fields])


def read_feed(spark: SparkSession, folder: str) -> DataFrame:
    """The partner feed with every field as text, as declared."""
    raw = spark.read.schema(BOOKING_IMPORT).parquet(f"{folder.rstrip('/')}/booking_import.parquet")
    return raw


def without_repeats(t: Tables, *names: str) -> Tables:
    """The tables with repeated whole rows of those named removed once and for
    all: what is left is saved and known to have each key once.  A table in which
    different rows share a key stays as it is."""
    for name in names:
        rows = t.get(name)
        keys = ["booking_id", "payment_id"] if name == "payments" else [TABLES[name].key]
        rest = F.struct(*(c for c in rows.columns if c not in keys))
        alike = rows.repartition(keys[0]).groupBy(*keys).agg(F.min(rest).alias("_row"), F.max(rest).alias("_last"))
        kept = saved(alike.select(*keys, "_row.*", F.col("_row").eqNullSafe(F.col("_last")).alias("_alike")), name)
        if kept.where("NOT _alike").isEmpty():
            t = t.replace(**{name: kept.select(*rows.columns)}).known_once(name)
    return t


def unique_bookings(source: Tables | DataFrame, *columns: str, where: Column | None = None) -> DataFrame:
    """Bookings filtered and projected, each ``booking_id`` once."""
    df = source.bookings if isinstance(source, Tables) else source
    df = df if where is None else df.where(where)
    df = df.select("booking_id", *(c for c in columns if c != "booking_id"))
    return df if _is_once(source, "bookings") else df.dropDuplicates(["booking_id"])


def unique_payments(source: Tables | DataFrame, *columns: str, where: Column | None = None) -> DataFrame:
    """Payments filtered and projected, each ``payment_id`` once.

    Partitioned by ``booking_id`` before removing repeats, so that removing
    repeats and the following join to bookings share one shuffle.
    """
    df = source.payments if isinstance(source, Tables) else source
    df = df if where is None else df.where(where)
    df = df.select("payment_id", "booking_id", *(c for c in columns if c not in ("payment_id", "booking_id")))
    if _is_once(source, "payments"):
        return df
    return df.repartition("booking_id").dropDuplicates(["booking_id", "payment_id"])


def _is_once(source: Tables | DataFrame, name: str) -> bool:
    return isinstance(source, Tables) and name in source.once

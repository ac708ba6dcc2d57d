"""Room statuses kept current while requests and cancellations arrive.

What a batch needs to know of the past is kept in two tables, split into
buckets by their key: the stays that hold a room, by room, and the booking ids
in use, by id.  A batch reads the buckets its own keys fall into and writes new
copies of those it changes, so its work follows from its entries and the size of
a bucket, not from how many batches came before.

Every batch leaves a list of where each bucket's current copy lies, followed by a
commit marker.  A retried batch starts from the list of the one before, so
its entries take effect once.  Replaced copies stay where they are, for the
storage's own clean-up.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hostelry.functions.exact import is_active
from hostelry.operators import reservations as rv
from hostelry.schemas import BOOKING_REQUESTS, CANCELLATIONS
from hostelry.session import fresh_location, saved
from hostelry.sources.snapshot import _fs
from hostelry.streaming.jobs import _commit, _committed_batches, _read_batches, _until_done, read_stream
from hostelry.tables import Tables, read_tables, unique_bookings

START = -1
ROWS_PER_BUCKET = 200_000
CHANGES = "room_id long, status string, changed_seq long"
PLACES = "table_name string, bucket int, batch long"


@dataclass(frozen=True)
class Keyed:
    """A table of the state, split into buckets by ``key``."""
    name: str
    key: str
    schema: str

    @property
    def columns(self) -> list[str]:
        return [field.split()[0] for field in self.schema.split(", ")]


STAYS = Keyed("stays", "room_id", "booking_id long, room_id long, check_in_date date, check_out_date date, booking_status string")
IDS = Keyed("ids", "booking_id", "booking_id long, room_id long")


@dataclass(frozen=True)
class State:
    """The state's buckets as one batch left them: ``places`` tells for each
    table and bucket which batch wrote its current copy."""
    spark: SparkSession
    out: str
    buckets: int
    places: dict[tuple[str, int], int]

    def bucket(self, key: str) -> Column:
        return F.pmod(F.hash(key), F.lit(self.buckets))

    def touched(self, table: Keyed, keys: DataFrame) -> list[int]:
        """The buckets that ``keys`` fall into; there are at most ``buckets``."""
        return [b for b, in keys.select(self.bucket(table.key)).distinct().collect()]

    def read(self, table: Keyed, buckets: list[int]) -> DataFrame:
        held = [(b, self.places[table.name, b]) for b in buckets if (table.name, b) in self.places]
        if not held:
            return self.spark.createDataFrame([], table.schema)
        return self.spark.read.schema(table.schema).parquet(
            *[f"{self.out}/{table.name}/batch={batch}/bucket={b}" for b, batch in held])

    def write(self, table: Keyed, buckets: list[int], rows: DataFrame, batch: int) -> dict[tuple[str, int], int]:
        """Write ``rows`` as the new content of ``buckets``; where those that aren't empty lie now."""
        at = f"{self.out}/{table.name}/batch={batch}"
        (rows.select(*table.columns, self.bucket(table.key).alias("bucket")).repartition("bucket")
         .write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy("bucket").parquet(at))
        fs, folder = _fs(self.spark, at)
        names = [s.getPath().getName() for s in fs.listStatus(folder) if s.isDirectory()]
        kept = {place: b for place, b in self.places.items() if place[0] == table.name and place[1] not in buckets}
        return kept | {(table.name, int(n.removeprefix("bucket="))): batch for n in names if n.startswith("bucket=")}


def _publish(state: State, places: dict[tuple[str, int], int], changes: DataFrame, batch: int) -> None:
    """Write the changed rooms and the list of buckets, then commit the batch."""
    changes.write.mode("overwrite").parquet(f"{state.out}/room_changes/batch={batch}")
    listed = state.spark.createDataFrame([(*place, b) for place, b in places.items()], PLACES)
    listed.coalesce(1).write.mode("overwrite").parquet(f"{state.out}/places/batch={batch}")
    _commit(state.spark, state.out, batch)


def _open(spark: SparkSession, out: str, batch: int) -> State:
    """The state as ``batch`` left it."""
    buckets = spark.read.parquet(f"{out}/buckets").first()[0]
    listed = spark.read.schema(PLACES).parquet(f"{out}/places/batch={batch}").collect()
    return State(spark, out, buckets, {(name, b): at for name, b, at in listed})


def _begin(spark: SparkSession, t: Tables, out: str, rows_per_bucket: int) -> None:
    """Write the state that the stored tables give, as a batch that changes no room."""
    buckets = t.bookings.count() // rows_per_bucket + 1
    spark.range(buckets, buckets + 1).write.mode("overwrite").parquet(f"{out}/buckets")
    state = State(spark, out, buckets, {})
    everything = list(range(buckets))
    stays = unique_bookings(t.bookings, *STAYS.columns, where=is_active())
    ids = (unique_bookings(t.bookings, "room_id", "booking_status")
           .select("booking_id", F.when(is_active(), F.col("room_id")).alias("room_id"))
           .unionByName(t.payments.select(F.col("payment_id").alias("booking_id"), F.lit(None).cast("long").alias("room_id"))))
    places = state.write(STAYS, everything, stays, START) | state.write(IDS, everything, ids, START)
    _publish(state, places, spark.createDataFrame([], CHANGES), START)


def _apply(t: Tables, state: State, entries: DataFrame, batch: int) -> None:
    """Let a batch's entries take effect in ``seq`` order and publish the result."""
    requests = entries.where("kind = 'request'").select(*rv.REQUEST_COLUMNS)
    cancellations = entries.where("kind = 'cancellation'").select("seq", "booking_id")
    ids = state.read(IDS, state.touched(IDS, entries))
    used = saved(ids.join(entries.select("booking_id").distinct(), "booking_id", "left_semi"), "used")
    rooms = saved(requests.select("room_id").union(used.select("room_id")).where("room_id IS NOT NULL").distinct(), "rooms")
    stays = saved(state.read(STAYS, state.touched(STAYS, rooms)).join(rooms, "room_id", "left_semi"), "stays")

    # The replay meets only what it may compare with these entries.
    near = t.replace(bookings=stays, payments=used.select(F.col("booking_id").alias("payment_id")))
    log = saved(rv.replay_log(near, requests, cancellations), "log")
    accepted = requests.join(log.where("kind = 'request' AND applied").select("seq"), "seq", "left_semi").select(
        "seq", "booking_id", "room_id", "check_in_date", "check_out_date", F.lit("confirmed").alias("booking_status"))
    accepted = saved(accepted, "accepted")
    ended = log.where("effective").select("seq", "booking_id")
    freed = ended.join(stays.select("booking_id", "room_id").union(accepted.select("booking_id", "room_id")), "booking_id")
    changes = saved(accepted.select("seq", "room_id", F.lit("occupied").alias("status")).unionByName(
        freed.select("seq", "room_id", F.lit("available").alias("status"))).groupBy("room_id").agg(
        F.max_by("status", "seq").alias("status"), F.max("seq").alias("changed_seq")), "changes")

    changed = state.touched(STAYS, changes)
    held = state.read(STAYS, changed).unionByName(accepted.select(*STAYS.columns)).join(ended, "booking_id", "left_anti")
    places = state.write(STAYS, changed, held, batch)
    taken = state.touched(IDS, accepted)
    places |= state.write(IDS, taken, state.read(IDS, taken).unionByName(accepted.select(*IDS.columns)), batch)
    _publish(state, places, changes, batch)


def run_room_status(spark: SparkSession, source: str, t: Tables, checkpoint: str, out: str,
                    requests: str = "booking_requests*.parquet", cancellations: str = "cancellations*.parquet",
                    rows_per_bucket: int = ROWS_PER_BUCKET) -> None:
    """Apply the requests and cancellations that arrived in ``source`` since the
    last run, both as one log in ``seq`` order, and publish the rooms they change.

    Each arrival continues the log: its entries come after all earlier ones.
    ``t`` is the state before the log began, the same at every start."""
    if START not in _committed_batches(spark, out):
        _begin(spark, t, out, rows_per_bucket)
    # Braces make a plain name a pattern; what it names may be a file or a folder of files.
    asked = read_stream(spark, f"{source}/{{{requests}}}", BOOKING_REQUESTS).withColumn("kind", F.lit("request"))
    ended = read_stream(spark, f"{source}/{{{cancellations}}}", CANCELLATIONS).select("seq", "booking_id", F.lit("cancellation").alias("kind"))

    def apply(batch: DataFrame, batch_id: int) -> None:
        _apply(t, _open(spark, out, batch_id - 1), saved(batch, "entries"), batch_id)

    _until_done(asked.unionByName(ended, allowMissingColumns=True).writeStream.foreachBatch(apply)
                .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())


def result_room_status(spark: SparkSession, t: Tables, out: str) -> DataFrame:
    """``(room_id, status, changed_seq)`` of every room after the committed
    batches; ``changed_seq`` is the entry that decided the status, NULL where the
    stored one stands."""
    latest = _read_batches(spark, out, "room_changes", CHANGES).groupBy("room_id").agg(
        F.max_by("status", "changed_seq").alias("_status"), F.max("changed_seq").alias("changed_seq"))
    return t.rooms.join(latest, "room_id", "left").select(
        "room_id", F.coalesce("_status", "status").alias("status"), "changed_seq")


def stream_room_status(spark: SparkSession, folder: str) -> DataFrame:
    """Room statuses after the stored log, read as a stream."""
    t = read_tables(spark, folder)
    out = fresh_location(spark, "room-status")
    run_room_status(spark, folder, t, fresh_location(spark, "room-status-ck"), out)
    return result_room_status(spark, t, out)

"""Structured Streaming jobs over the reservation log and the payment feed.

Each job reads a folder of Parquet files as a stream (``file_glob`` picks
the table's files), keeps its progress and state in a checkpoint folder, and
writes its output so that a stopped job, started again on the same
checkpoint, neither skips nor repeats input:

* windowed counts use Spark's watermark and append mode: a window is written
  once, after the lateness allowance has passed, and its state is dropped;
* running totals keep the seen payment ids and the totals in the state store;
* jobs that change tables use ``foreachBatch`` and write each micro-batch
  into its own folder, replaced on a retry of the same batch id, followed by
  a commit marker; readers use committed batches only.

Every ``run_*`` function processes what is available and returns when done
(``availableNow``); ``result_*`` functions read the final result back.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hostelry.functions.exact import TOTAL, is_active
from hostelry.operators import reservations as rv
from hostelry.schemas import BOOKING_REQUESTS, CANCELLATIONS, TABLES
from hostelry.session import fresh_location
from hostelry.sources.snapshot import MARKER, _fs
from hostelry.tables import Tables, read_tables, unique_bookings

LATENESS = "1 hour"
EPOCH = dt.date(1970, 1, 1)


def read_stream(spark: SparkSession, folder: str, schema, file_glob: str | None = None,
                files_per_batch: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(schema)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(folder)


def stored_files(folder: str, name: str) -> str:
    """The stored table ``name`` as the source of a stream, whether it is one file
    or a folder of files.  Such files have no order among them, so a job reads
    them in one batch (``files_per_batch=None``)."""
    # A stream takes a single file only where its path is a pattern, hence the braces.
    return f"{folder.rstrip('/')}/{{{name}.parquet}}"


def _until_done(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def _committed_batches(spark: SparkSession, out: str) -> list[int]:
    fs, base = _fs(spark, f"{out}/_commits")
    if not fs.exists(base):
        return []
    return sorted(int(s.getPath().getName()) for s in fs.listStatus(base))


def _commit(spark: SparkSession, out: str, batch_id: int) -> None:
    fs, marker = _fs(spark, f"{out}/_commits/{batch_id}")
    fs.create(marker, True).close()


def _read_batches(spark: SparkSession, out: str, name: str, schema, below: int | None = None) -> DataFrame:
    """Rows of ``name`` from committed batches (with id under ``below``)."""
    ids = [b for b in _committed_batches(spark, out) if below is None or b < below]
    if not ids:
        return spark.createDataFrame([], schema)
    paths = [f"{out}/{name}/batch={b}" for b in ids]
    return spark.read.schema(schema).parquet(*paths)


COMPACT_EVERY = 32


def _compacted(spark: SparkSession, out: str, name: str) -> list[int]:
    """Batch ids up to which ``name`` has a committed compacted copy."""
    fs, base = _fs(spark, f"{out}/compacted/{name}")
    if not fs.exists(base):
        return []
    ups = []
    for status in fs.listStatus(base):
        p = status.getPath()
        if status.isDirectory() and fs.exists(p.suffix(f"/{MARKER}")):
            ups.append(int(p.getName().split("=")[1]))
    return sorted(ups)


def _read_state(spark: SparkSession, out: str, name: str, schema, below: int) -> DataFrame:
    """Rows of ``name`` from committed batches under ``below``, read as the
    latest compacted copy plus the batches after it.  Once ``COMPACT_EVERY``
    batches have piled up they are folded into a new compacted copy, so a
    long-running job reads a bounded number of folders.  A retried batch
    rebuilds the same copy, so compaction is idempotent."""
    ups = [u for u in _compacted(spark, out, name) if u < below]
    start = ups[-1] if ups else None
    ids = [b for b in _committed_batches(spark, out) if b < below and (start is None or b > start)]
    paths = ([f"{out}/compacted/{name}/upto={start}"] if start is not None else [])
    paths += [f"{out}/{name}/batch={b}" for b in ids]
    if len(ids) >= COMPACT_EVERY:
        folded = f"{out}/compacted/{name}/upto={ids[-1]}"
        spark.read.schema(schema).parquet(*paths).write.mode("overwrite").parquet(folded)
        fs, marker = _fs(spark, f"{folded}/{MARKER}")
        fs.create(marker, True).close()
        paths = [folded]
    if not paths:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*paths)


# ---------------------------------------------------------------------------
def run_request_volume(spark: SparkSession, source: str, checkpoint: str, out: str,
                       file_glob: str | None = None, files_per_batch: int | None = 1) -> None:
    """Hourly request counts per hotel by ``requested_at``, closing each window
    once the watermark (latest time seen minus one hour) passes its end."""
    req = read_stream(spark, source, BOOKING_REQUESTS, file_glob, files_per_batch)
    counts = (req.withColumn("_t", _as_utc_instant(F.col("requested_at")))
              .withWatermark("_t", LATENESS)
              .groupBy(F.window("_t", "1 hour"), "hotel_id")
              .agg(F.count(F.lit(1)).alias("requests")))
    q = (counts.writeStream.outputMode("append").format("parquet")
         .option("checkpointLocation", checkpoint).option("path", out)
         .trigger(availableNow=True).start())
    _until_done(q)


def result_request_volume(spark: SparkSession, checkpoint: str, out: str) -> DataFrame:
    """Closed windows written so far plus the windows still open in state at
    the end of the input."""
    closed = spark.read.parquet(out).select("window", "hotel_id", "requests")
    state = spark.read.format("statestore").load(checkpoint)
    still_open = state.select(F.col("key.window").alias("window"), F.col("key.hotel_id").alias("hotel_id"),
                              F.col("value.count").alias("requests"))
    both = closed.unionByName(still_open)
    return both.select("hotel_id", _utc_wall_clock(F.col("window.start")).alias("window_start"),
                       _utc_wall_clock(F.col("window.end")).alias("window_end"), "requests")


def _as_utc_instant(ntz):
    """The instant whose UTC wall clock is the zone-less ``ntz``, whatever the
    session time zone (watermarks need an instant, the log has none)."""
    seconds = F.extract(F.lit("SECOND"), ntz)
    return F.make_timestamp(F.year(ntz), F.month(ntz), F.dayofmonth(ntz), F.hour(ntz), F.minute(ntz), seconds,
                            F.lit("UTC"))


def _utc_wall_clock(instant):
    """The zone-less UTC wall clock of a whole-hour ``instant``."""
    secs = F.unix_seconds(instant)
    day = F.date_add(F.lit(EPOCH), F.floor(secs / 86400).cast("int"))
    hour = F.floor((secs % 86400) / 3600).cast("int")
    return F.make_timestamp_ntz(F.year(day), F.month(day), F.dayofmonth(day), hour, F.lit(0), F.lit(0))


def stream_request_volume(spark: SparkSession, folder: str) -> DataFrame:
    """Hourly request counts from the stored request log, read as a stream."""
    ck, out = fresh_location(spark, "volume-ck"), fresh_location(spark, "volume-out")
    run_request_volume(spark, stored_files(folder, "booking_requests"), ck, out, files_per_batch=None)
    return result_request_volume(spark, ck, out)


# ---------------------------------------------------------------------------
def _booking_hotels(spark: SparkSession, t: Tables, location: str) -> DataFrame:
    """The booking -> hotel lookup, repeats removed once and stored, so that
    micro-batches join a prepared table instead of deduplicating bookings."""
    unique_bookings(t.bookings, "hotel_id").write.mode("overwrite").parquet(location)
    return spark.read.parquet(location)


def run_paid_revenue(spark: SparkSession, source: str, t: Tables, checkpoint: str, out: str,
                     file_glob: str | None = None, files_per_batch: int | None = 1) -> None:
    """Running paid revenue per hotel; a payment row delivered again, however
    late, is recognised by its id in the state store and counted once."""
    lookup = _booking_hotels(spark, t, f"{checkpoint}_lookup")
    pay = read_stream(spark, source, TABLES["payments"].struct(), file_glob, files_per_batch)
    paid = pay.where(F.col("payment_status") == "paid").select("payment_id", "booking_id", "amount")
    once = paid.dropDuplicates(["payment_id"])
    totals = (once.join(lookup, "booking_id").groupBy("hotel_id")
              .agg(F.count(F.lit(1)).alias("paid_payments"), F.sum("amount").cast(TOTAL).alias("total_revenue")))

    def publish(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{out}/totals/batch={batch_id}")
        _commit(spark, out, batch_id)

    q = (totals.writeStream.outputMode("complete").foreachBatch(publish)
         .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    _until_done(q)


def result_paid_revenue(spark: SparkSession, out: str) -> DataFrame:
    """The totals published by the latest committed batch."""
    last = _committed_batches(spark, out)[-1]
    return spark.read.parquet(f"{out}/totals/batch={last}")


def stream_paid_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Running paid revenue per hotel from the stored payments, read as a stream."""
    ck, out = fresh_location(spark, "revenue-ck"), fresh_location(spark, "revenue-out")
    run_paid_revenue(spark, stored_files(folder, "payments"), read_tables(spark, folder), ck, out, files_per_batch=None)
    return result_paid_revenue(spark, out)


# ---------------------------------------------------------------------------
CONFLICT_SCHEMA = "seq long, booking_id long, room_id long, conflict_count long"


def run_request_conflicts(spark: SparkSession, source: str, t: Tables, checkpoint: str, out: str,
                          file_glob: str | None = None, files_per_batch: int | None = 1) -> None:
    """Flag each arriving request that clashes with an active stored stay."""
    stored_path = f"{checkpoint}_stored"
    (unique_bookings(t.bookings, "room_id", "check_in_date", "check_out_date", where=is_active())
     .write.mode("overwrite").parquet(stored_path))
    stored = spark.read.parquet(stored_path)
    lookup = t.replace(bookings=stored.withColumn("booking_status", F.lit("confirmed")))
    req = read_stream(spark, source, BOOKING_REQUESTS, file_glob, files_per_batch)

    def flag(batch: DataFrame, batch_id: int) -> None:
        hits = rv.find_conflicts(lookup, batch).where(F.col("conflict_count") >= 1)
        hits.select("seq", "booking_id", "room_id", "conflict_count").write.mode("overwrite").parquet(
            f"{out}/flags/batch={batch_id}")
        _commit(spark, out, batch_id)

    q = req.writeStream.foreachBatch(flag).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    _until_done(q)


def stream_request_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Stored clashes of the stored request log, read as a stream."""
    ck, out = fresh_location(spark, "conflicts-ck"), fresh_location(spark, "conflicts-out")
    run_request_conflicts(spark, stored_files(folder, "booking_requests"), read_tables(spark, folder), ck, out,
                          files_per_batch=None)
    return _read_batches(spark, out, "flags", CONFLICT_SCHEMA)


# ---------------------------------------------------------------------------
OUTCOME_SCHEMA = "seq long, booking_id long, accepted boolean, reason string"


def run_book_rooms(spark: SparkSession, source: str, t: Tables, checkpoint: str, out: str, as_of: str,
                   file_glob: str | None = None, files_per_batch: int | None = 1) -> None:
    """Judge arriving requests against the starting tables plus every request
    accepted in earlier batches, and publish each batch's changes together."""
    req = read_stream(spark, source, BOOKING_REQUESTS, file_glob, files_per_batch)
    bookings_schema = TABLES["bookings"].struct()
    payments_schema = TABLES["payments"].struct()

    def judge(batch: DataFrame, batch_id: int) -> None:
        added_b = _read_state(spark, out, "bookings", bookings_schema, below=batch_id)
        added_p = _read_state(spark, out, "payments", payments_schema, below=batch_id)
        state = t.replace(bookings=t.bookings.unionByName(added_b), payments=t.payments.unionByName(added_p))
        base = f"{out}/staging/batch={batch_id}"
        batch.write.mode("overwrite").parquet(base)
        requests = spark.read.parquet(base)
        outcomes = rv.judge_requests(state, requests)
        outcomes.write.mode("overwrite").parquet(f"{out}/outcomes/batch={batch_id}")
        outcomes = spark.read.parquet(f"{out}/outcomes/batch={batch_id}")
        accepted = requests.join(outcomes.where("accepted").select("seq"), "seq", "left_semi")
        rv._new_bookings(accepted, as_of).write.mode("overwrite").parquet(f"{out}/bookings/batch={batch_id}")
        rv._new_payments(accepted, as_of).write.mode("overwrite").parquet(f"{out}/payments/batch={batch_id}")
        (accepted.select("seq", "room_id", F.lit("occupied").alias("new_status"))
         .write.mode("overwrite").parquet(f"{out}/room_changes/batch={batch_id}"))
        _commit(spark, out, batch_id)

    q = req.writeStream.foreachBatch(judge).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    _until_done(q)


def current_rooms(spark: SparkSession, t: Tables, out: str) -> DataFrame:
    """Rooms with the changes of all committed batches applied."""
    changes = _read_batches(spark, out, "room_changes", "seq long, room_id long, new_status string")
    return rv.apply_room_changes(t.rooms, changes)


def stream_book_rooms(spark: SparkSession, folder: str) -> DataFrame:
    """Outcomes of the stored request log judged as a stream."""
    ck, out = fresh_location(spark, "book-ck"), fresh_location(spark, "book-out")
    run_book_rooms(spark, stored_files(folder, "booking_requests"), read_tables(spark, folder), ck, out, "2026-03-31",
                   files_per_batch=None)
    return _read_batches(spark, out, "outcomes", OUTCOME_SCHEMA)


# ---------------------------------------------------------------------------
STATE_SCHEMA = "booking_id long, booking_status string, payment_id long, payment_status string"


def run_cancel_bookings(spark: SparkSession, source: str, t: Tables, checkpoint: str, out: str,
                        file_glob: str | None = None, files_per_batch: int | None = 1) -> None:
    """Cancel arriving booking ids once each: later repeats change nothing."""
    canc = read_stream(spark, source, CANCELLATIONS, file_glob, files_per_batch)

    def apply(batch: DataFrame, batch_id: int) -> None:
        done = _read_state(spark, out, "cancelled", "booking_id long", below=batch_id)
        fresh = batch.select("seq", "booking_id").join(done, "booking_id", "left_anti")
        _, state = rv.cancel_bookings(t, fresh)
        base = f"{out}/state/batch={batch_id}"
        state.write.mode("overwrite").parquet(base)
        state = spark.read.parquet(base)
        state.select("booking_id").distinct().write.mode("overwrite").parquet(f"{out}/cancelled/batch={batch_id}")
        first = fresh.groupBy("booking_id").agg(F.min("seq").alias("seq"))
        freed = (unique_bookings(t.bookings, "room_id", "booking_status", where=is_active())
                 .join(state.select("booking_id").distinct(), "booking_id").join(first, "booking_id")
                 .select("seq", "room_id", F.lit("available").alias("new_status")))
        freed.write.mode("overwrite").parquet(f"{out}/room_changes/batch={batch_id}")
        _commit(spark, out, batch_id)

    q = canc.writeStream.foreachBatch(apply).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    _until_done(q)


def stream_cancel_bookings(spark: SparkSession, folder: str) -> DataFrame:
    """State of the bookings cancelled by the stored log, read as a stream."""
    ck, out = fresh_location(spark, "cancel-ck"), fresh_location(spark, "cancel-out")
    run_cancel_bookings(spark, stored_files(folder, "cancellations"), read_tables(spark, folder), ck, out,
                        files_per_batch=None)
    return _read_batches(spark, out, "state", STATE_SCHEMA)


__all__ = ["run_book_rooms", "run_cancel_bookings", "run_paid_revenue", "run_request_conflicts",
           "run_request_volume", "stream_book_rooms", "stream_cancel_bookings", "stream_paid_revenue",
           "stream_request_conflicts", "stream_request_volume"]


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB over the raw tables) for the final results.
STREAM_CANCEL_BOOKINGS_SQL = rv.CANCEL_BOOKINGS_SQL

STREAM_REQUEST_CONFLICTS_SQL = f"""
SELECT seq, booking_id, room_id, conflict_count FROM ({rv.FIND_CONFLICTS_SQL}) WHERE conflict_count >= 1
"""

STREAM_PAID_REVENUE_SQL = """
SELECT b.hotel_id, COUNT(*)::BIGINT AS paid_payments, CAST(SUM(p.amount) AS DECIMAL(20,2)) AS total_revenue
FROM (SELECT DISTINCT * FROM payments) p JOIN (SELECT DISTINCT booking_id, hotel_id FROM bookings) b
  ON b.booking_id = p.booking_id
WHERE p.payment_status = 'paid'
GROUP BY b.hotel_id
"""

"""Loading, validating, importing, snapshotting and exporting tables.

Every job writes to a location it is given (or a new folder under the
session's shared checkpoint folder) and never over a table it reads.
"""

from __future__ import annotations

from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hostelry.functions.parse import is_blank, parse_date, parse_int
from hostelry.operators import partner_lines, quality, reports
from hostelry.operators.admission import admit_rows
from hostelry.operators.cleaning import repair_listed_values
from hostelry.operators.identity import guest_summary, merge_guests
from hostelry.schemas import BOOKING_STATUSES, FEED_FIELDS, TABLE_ORDER, TABLES
from hostelry.session import fresh_location, saved
from hostelry.sources.csv import load_csv, read_csv, write_csv
from hostelry.sources.snapshot import new_snapshot_id, open_tables, publish_tables, write_snapshot
from hostelry.tables import Tables, conform, read_feed, read_tables, without_repeats


class ValidationError(RuntimeError):
    """Raised by a strict load when the tables break declared rules."""


# ---------------------------------------------------------------------------
def violations(t: Tables) -> DataFrame:
    """Every violating row of the declared rules as ``(table_name, rule, row_key)``."""
    pk = quality.check_primary_keys(t).select("table_name", "rule", "row_key")
    email = quality.check_unique_email(t).select(
        F.lit("guests").alias("table_name"), F.lit("unique:email").alias("rule"),
        F.col("guest_id").alias("row_key"))
    parts = [quality.check_not_null(t), pk, email, quality.check_foreign_keys(t), quality.check_rules(t)]
    return reduce(lambda a, b: a.unionByName(b), parts)


def load_tables(spark: SparkSession, folder: str, target: str, strict: bool = False) -> tuple[str, DataFrame]:
    """Read the nine tables of ``folder`` under their declared schemas (absent
    columns take their defaults), write every violating row to a quarantine
    table, publish the tables (repeated whole rows once) parents first as one
    snapshot under ``target``, and return it with the violation summary.
    A strict load fails before publishing when any rule is broken."""
    t = read_tables(spark, folder)
    sid = new_snapshot_id()
    qpath = f"{target.rstrip('/')}/{sid}/quarantine"
    violations(t).write.mode("overwrite").parquet(qpath)
    quarantine = spark.read.parquet(qpath)
    summary = quarantine.groupBy("table_name", "rule").agg(F.count(F.lit(1)).alias("violations"))
    if strict and quarantine.limit(1).count() > 0:
        raise ValidationError(f"tables in {folder} break declared rules; see {qpath}")
    snap = write_snapshot(spark, target, [(name, t.get(name).distinct()) for name in TABLE_ORDER], sid)
    return snap, summary


def load_tables_job(spark: SparkSession, folder: str) -> DataFrame:
    """Validate and publish the nine tables; the violation summary."""
    _, summary = load_tables(spark, folder, fresh_location(spark, "load_tables"))
    return summary


def load_valid_tables(spark: SparkSession, t: Tables, target: str) -> tuple[str, DataFrame]:
    """Publish the rows of ``t`` that the declared constraints admit as one
    snapshot under ``target`` and write the others whole, with their cause, to
    ``<snapshot>/quarantine/<table>``; the snapshot folder and ``(table_name,
    row_key, cause)`` of the refused rows."""
    accepted, refused = admit_rows(t)
    sid = new_snapshot_id()
    keys = []
    for name, rows in refused.items():
        at = f"{target.rstrip('/')}/{sid}/quarantine/{name}"
        rows.write.mode("overwrite").parquet(at)
        keys.append(spark.read.schema(rows.schema).parquet(at).select(
            F.lit(name).alias("table_name"), F.col(TABLES[name].key).alias("row_key"), "cause"))
    return publish_tables(spark, accepted, target, sid), reduce(DataFrame.unionByName, keys)


def load_valid_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the valid rows of the nine tables; the refused rows and why."""
    return load_valid_tables(spark, read_tables(spark, folder), fresh_location(spark, "valid_rows"))[1]


# ---------------------------------------------------------------------------
def merge_guest_tables(spark: SparkSession, t: Tables, target: str) -> DataFrame:
    """Publish the tables with guest records merged by email as one snapshot
    under ``target``, with ``<snapshot>/merges`` telling which record went
    where; the merged guests with their number of records, bookings and reviews."""
    sid = new_snapshot_id()
    merged, merges = merge_guests(t)
    at = f"{target.rstrip('/')}/{sid}/merges"
    merges.write.mode("overwrite").parquet(at)
    publish_tables(spark, merged, target, sid)
    return guest_summary(open_tables(spark, target), spark.read.schema(merges.schema).parquet(at))


def merge_guest_records(spark: SparkSession, folder: str) -> DataFrame:
    """One guest for each email, with bookings and reviews moved to it."""
    return merge_guest_tables(spark, read_tables(spark, folder), fresh_location(spark, "merged_guests"))


def clean_and_publish(spark: SparkSession, t: Tables, target: str) -> DataFrame:
    """Repair listed values, merge guests by email, leave out what the declared
    constraints refuse, and publish the rest as one snapshot under ``target``.
    ``<target>/repairs`` has every repaired value and the snapshot's quarantine
    every refused row.  Per table the rows read, repaired, merged, rejected and written."""
    t = without_repeats(t, *TABLE_ORDER)
    repaired, repairs = repair_listed_values(t)
    repairs = _written(repairs, f"{target.rstrip('/')}/repairs/{new_snapshot_id()}")
    merged, merges = merge_guests(repaired)
    _, refused = load_valid_tables(spark, merged, target)
    valid = open_tables(spark, target)

    def tally(rows: DataFrame, measure: str) -> DataFrame:
        return rows.groupBy("table_name").agg(F.count(F.lit(1)).alias("n")).select("table_name", F.lit(measure).alias("measure"), "n")

    def named(name: str, rows: DataFrame) -> DataFrame:
        return rows.select(F.lit(name).alias("table_name"))

    read = [tally(named(name, t.whole_rows(name)), "rows_read") for name in TABLE_ORDER]
    written = [tally(named(name, df), "rows_written") for name, df in valid.items()]
    gone = named("guests", merges.where("guest_id != merged_into"))
    counts = reduce(DataFrame.unionByName, [*read, *written, tally(repairs.select("table_name", "row_key").distinct(), "rows_repaired"),
                                            tally(gone, "rows_merged"), tally(refused, "rows_rejected")])
    measures = ["rows_read", "rows_repaired", "rows_merged", "rows_rejected", "rows_written"]
    tables = spark.range(1).select(F.explode(F.array(*map(F.lit, TABLE_ORDER))).alias("table_name"))
    return tables.join(counts, "table_name", "left").groupBy("table_name").agg(
        *(F.coalesce(F.sum(F.when(F.col("measure") == m, F.col("n"))), F.lit(0)).cast("long").alias(m) for m in measures))


def _written(rows: DataFrame, location: str) -> DataFrame:
    rows.write.parquet(location)
    return rows.sparkSession.read.schema(rows.schema).parquet(location)


def clean_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the nine tables as the declared schema wants them; what became of their rows."""
    return clean_and_publish(spark, read_tables(spark, folder), fresh_location(spark, "clean_tables"))


# ---------------------------------------------------------------------------
def save_tables(spark: SparkSession, t: Tables, target: str, snapshot_id: str | None = None) -> str:
    """Write the nine tables under their declared schemas, parents first, as
    one snapshot under ``target``; readers switch only after all succeed."""
    return write_snapshot(spark, target, [(name, conform(t.get(name), TABLES[name])) for name in TABLE_ORDER],
                          snapshot_id)


def save_tables_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """Snapshot the nine tables and count the rows read back."""
    snap = save_tables(spark, read_tables(spark, folder), fresh_location(spark, "snapshot"))
    counts = [spark.read.parquet(f"{snap}/{name}").groupBy().agg(F.count(F.lit(1)).alias("rows_written"))
              .select(F.lit(name).alias("table_name"), "rows_written") for name in TABLE_ORDER]
    return reduce(lambda a, b: a.unionByName(b), counts)


# ---------------------------------------------------------------------------
def type_feed(feed: DataFrame) -> DataFrame:
    """The partner feed typed like bookings, with ``reason`` for lines that
    cannot be kept (NULL for kept lines)."""
    typed = feed.select(
        "line_id", "source_file", *FEED_FIELDS,
        parse_int(F.col("booking_ref")).alias("booking_id"),
        parse_int(F.col("guest_ref")).alias("guest_id"),
        parse_int(F.col("hotel_ref")).alias("hotel_id"),
        parse_int(F.col("room_ref")).alias("room_id"),
        parse_date(F.col("booking_date")).alias("_booking_date"),
        parse_date(F.col("check_in_date")).alias("_check_in_date"),
        parse_date(F.col("check_out_date")).alias("_check_out_date"),
        parse_int(F.col("num_guests"), "smallint").alias("_num_guests"))
    missing = reduce(lambda a, b: a | b, [is_blank(F.col(f)) for f in FEED_FIELDS])
    parsed = {"booking_ref": "booking_id", "guest_ref": "guest_id", "hotel_ref": "hotel_id", "room_ref": "room_id",
              "booking_date": "_booking_date", "check_in_date": "_check_in_date",
              "check_out_date": "_check_out_date", "num_guests": "_num_guests"}
    bad_field = None
    for raw, out in parsed.items():
        bad = F.col(out).isNull()
        bad_field = (F.when(bad, F.lit(f"bad {raw}")) if bad_field is None else bad_field.when(bad, F.lit(f"bad {raw}")))
    first = typed.where(F.col("booking_id").isNotNull()).groupBy("booking_id").agg(F.min("line_id").alias("_first"))
    joined = typed.join(first, "booking_id", "left")
    reason = (F.when(missing, F.lit("missing field"))
              .when(bad_field.isNotNull(), bad_field)
              .when(~F.col("booking_status").isin(*BOOKING_STATUSES), F.lit("bad booking_status"))
              .when(F.col("_check_out_date") <= F.col("_check_in_date"), F.lit("check-out not after check-in"))
              .when(F.col("line_id") != F.col("_first"), F.lit("repeated booking_ref")))
    return joined.withColumn("reason", reason)


def kept_lines(typed: DataFrame) -> DataFrame:
    return typed.where(F.col("reason").isNull()).select(
        "source_file", "line_id", "booking_id", "guest_id", "hotel_id", "room_id",
        F.col("_booking_date").alias("booking_date"), F.col("_check_in_date").alias("check_in_date"),
        F.col("_check_out_date").alias("check_out_date"), F.col("_num_guests").alias("num_guests"),
        F.col("booking_status"))


def import_feed(spark: SparkSession, feed: DataFrame, target: str) -> DataFrame:
    """Type ``feed``, append kept lines to ``<target>/bookings`` and rejected
    lines with their reason to ``<target>/quarantine``; returns kept lines.

    Both tables keep each line's source file and number.  Lines that are there
    already are left out, so rerunning over the same lines adds nothing and a
    further delivery of a source file adds only its new lines."""
    typed = type_feed(feed)
    staged = f"{target.rstrip('/')}/_typed/{new_snapshot_id()}"
    typed.write.parquet(staged)
    typed = spark.read.parquet(staged)
    kept = kept_lines(typed)
    _append_lines(kept.select(*TABLES["bookings"].names, "source_file", "line_id"), f"{target.rstrip('/')}/bookings")
    _append_lines(typed.where(F.col("reason").isNotNull()).select("reason", "source_file", "line_id"),
                  f"{target.rstrip('/')}/quarantine")
    return kept.drop("source_file")


def _append_lines(lines: DataFrame, location: str) -> None:
    """Add the lines that the table at ``location`` doesn't hold yet."""
    try:
        held = lines.sparkSession.read.schema(lines.schema).parquet(location).select("source_file", "line_id")
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
    else:
        lines = lines.join(held, ["source_file", "line_id"], "left_anti").select(*lines.columns)
    lines.write.mode("append").parquet(location)


def import_booking_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Import the stored partner feed into a new bookings location."""
    return import_feed(spark, read_feed(spark, folder), fresh_location(spark, "import_feed"))


# ---------------------------------------------------------------------------
def book_feed(spark: SparkSession, t: Tables, feed: DataFrame, target: str) -> DataFrame:
    """Book the lines of ``feed`` that can be and publish the tables as one
    snapshot under ``target``; ``<snapshot>/quarantine`` has every refused line
    whole, with its outcome.  ``(line_id, booking_id, outcome)`` of all lines."""
    at = f"{target.rstrip('/')}/{(sid := new_snapshot_id())}"
    typed = saved(type_feed(feed), "typed")
    kept = kept_lines(typed)
    invalid = typed.where("reason IS NOT NULL").select(
        "line_id", F.lit(None).cast("long").alias("booking_id"), F.lit(partner_lines.INVALID).alias("outcome"))
    outcomes = _written(partner_lines.judge_lines(t, kept).unionByName(invalid), f"{at}/outcomes")
    booked = F.col("outcome") == partner_lines.BOOKED
    feed.join(outcomes.where(~booked).select("line_id", "outcome"), "line_id").write.parquet(f"{at}/quarantine")
    lines = kept.join(outcomes.where(booked).select("line_id"), "line_id", "left_semi")
    publish_tables(spark, partner_lines.book_lines(t, lines), target, sid)
    return outcomes


def book_partner_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Book the stored partner feed; what became of each line."""
    return book_feed(spark, read_tables(spark, folder), read_feed(spark, folder), fresh_location(spark, "partner_feed"))


# ---------------------------------------------------------------------------
def export_reports(spark: SparkSession, t: Tables, target: str) -> DataFrame:
    """Write each of the 22 reports as CSV with a header into its own new
    folder under ``target``; ``(report_name, rows_written)`` from the files."""
    t = without_repeats(t, "bookings", "payments")
    counts = []
    for name, op in reports.REPORTS.items():
        df = op(t)
        path = f"{target.rstrip('/')}/{name}"
        write_csv(df, path)
        back = read_csv(spark, path, df.schema)
        counts.append(back.groupBy().agg(F.count(F.lit(1)).alias("rows_written"))
                      .select(F.lit(name).alias("report_name"), "rows_written"))
    return reduce(lambda a, b: a.unionByName(b), counts)


def export_reports_job(spark: SparkSession, folder: str) -> DataFrame:
    """Export the report set of ``folder`` as CSV files."""
    return export_reports(spark, read_tables(spark, folder), fresh_location(spark, "reports"))


# ---------------------------------------------------------------------------
def csv_round_trip(spark: SparkSession, t: Tables, target: str) -> DataFrame:
    """Write the nine tables as CSV under ``target`` and load them back under
    their declared schemas; per table the rows written, the rows read and
    whether both are the same multiset of rows."""
    frames = []
    for name in TABLE_ORDER:
        df = conform(t.get(name), TABLES[name])
        path = f"{target.rstrip('/')}/{name}"
        write_csv(df, path)
        back = load_csv(spark, path, name)
        # Counted per distinct row on both sides at once, so that each row is shuffled once.
        both = (df.select("*", F.lit(1).alias("_written"), F.lit(0).alias("_read"))
                .unionByName(back.select("*", F.lit(0).alias("_written"), F.lit(1).alias("_read"))))
        copies = both.groupBy(*df.columns).agg(F.sum("_written").alias("w"), F.sum("_read").alias("r"))
        frames.append(copies.groupBy().agg(
            F.sum("w").cast("long").alias("rows_written"), F.sum("r").cast("long").alias("rows_read"),
            (F.sum(F.abs(F.col("w") - F.col("r"))) == 0).alias("identical"))
            .select(F.lit(name).alias("table_name"), "rows_written", "rows_read", "identical"))
    return reduce(lambda a, b: a.unionByName(b), frames)


def csv_round_trip_job(spark: SparkSession, folder: str) -> DataFrame:
    """CSV export and typed reload of the nine tables of ``folder``."""
    return csv_round_trip(spark, read_tables(spark, folder), fresh_location(spark, "csv"))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB over the raw tables) for what these jobs return.
def _sql_int(field: str, kind: str = "BIGINT") -> str:
    return f"(CASE WHEN regexp_full_match({field}, ' *[+-]?[0-9]+ *') THEN TRY_CAST(trim({field}) AS {kind}) END)"


def _sql_date(field: str) -> str:
    return (f"(CASE WHEN regexp_full_match({field}, ' *[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} *') "
            f"THEN CAST(try_strptime(trim({field}), '%Y-%m-%d') AS DATE) "
            f"WHEN regexp_full_match({field}, ' *[0-9]{{2}}/[0-9]{{2}}/[0-9]{{4}} *') "
            f"THEN CAST(try_strptime(trim({field}), '%m/%d/%Y') AS DATE) END)")


IMPORT_BOOKING_FEED_SQL = f"""
WITH t AS (
  SELECT line_id, {_sql_int('booking_ref')} AS booking_id, {_sql_int('guest_ref')} AS guest_id,
         {_sql_int('hotel_ref')} AS hotel_id, {_sql_int('room_ref')} AS room_id,
         {_sql_date('booking_date')} AS booking_date, {_sql_date('check_in_date')} AS check_in_date,
         {_sql_date('check_out_date')} AS check_out_date, {_sql_int('num_guests', 'SMALLINT')} AS num_guests,
         booking_status,
         {' OR '.join(f"{f} IS NULL OR {f} = ''" for f in FEED_FIELDS)} AS missing
  FROM booking_import),
f AS (SELECT booking_id, MIN(line_id) AS first_line FROM t WHERE booking_id IS NOT NULL GROUP BY booking_id)
SELECT t.line_id, t.booking_id, t.guest_id, t.hotel_id, t.room_id, t.booking_date, t.check_in_date,
       t.check_out_date, t.num_guests, t.booking_status
FROM t JOIN f ON f.booking_id = t.booking_id AND f.first_line = t.line_id
WHERE NOT t.missing AND t.guest_id IS NOT NULL AND t.hotel_id IS NOT NULL AND t.room_id IS NOT NULL
  AND t.booking_date IS NOT NULL AND t.check_in_date IS NOT NULL AND t.check_out_date IS NOT NULL
  AND t.num_guests IS NOT NULL AND t.booking_status IN ('confirmed', 'cancelled', 'completed')
  AND t.check_out_date > t.check_in_date
"""

LOAD_TABLES_SQL = f"""
WITH v AS (
  SELECT table_name, rule, row_key FROM ({quality.CHECK_NOT_NULL_SQL})
  UNION ALL SELECT table_name, rule, row_key FROM ({quality.CHECK_PRIMARY_KEYS_SQL})
  UNION ALL SELECT 'guests', 'unique:email', guest_id FROM ({quality.CHECK_UNIQUE_EMAIL_SQL})
  UNION ALL SELECT table_name, rule, row_key FROM ({quality.CHECK_FOREIGN_KEYS_SQL})
  UNION ALL SELECT table_name, rule, row_key FROM ({quality.CHECK_RULES_SQL}))
SELECT table_name, rule, COUNT(*)::BIGINT AS violations FROM v GROUP BY table_name, rule
"""

SAVE_TABLES_SNAPSHOT_SQL = " UNION ALL ".join(
    f"SELECT '{name}' AS table_name, COUNT(*)::BIGINT AS rows_written FROM {name}" for name in TABLE_ORDER)

CSV_ROUND_TRIP_SQL = " UNION ALL ".join(
    f"SELECT '{name}' AS table_name, COUNT(*)::BIGINT AS rows_written, COUNT(*)::BIGINT AS rows_read, "
    f"TRUE AS identical FROM {name}" for name in TABLE_ORDER)

"""Versioned table snapshots with an all-or-nothing switch.

A snapshot is a folder ``<root>/<snapshot_id>/`` holding one Parquet folder
per table and a list of where each table lies; tables that did not change may
lie elsewhere, in an earlier snapshot or where they were first delivered.
Tables are written first; a ``_COMMITTED`` marker is created last.  Readers open the newest committed snapshot, so a job stopped part-way
leaves the previous snapshot in use, and rerunning with the same
``snapshot_id`` overwrites the partial tables and commits.  A snapshot is
never written over the one being read: each write goes to a new id.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hostelry.schemas import TABLE_ORDER, TABLES
from hostelry.tables import Tables, conform, read_stored

MARKER = "_COMMITTED"
LIST = "_tables"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def new_snapshot_id() -> str:
    """Sortable by creation time, unique across writers."""
    return dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f") + "-" + uuid.uuid4().hex[:8]


def write_snapshot(spark: SparkSession, root: str, tables: list[tuple[str, DataFrame]],
                   snapshot_id: str | None = None, elsewhere: dict[str, str] | None = None) -> str:
    """Write ``tables`` in the given (parent-first) order as one snapshot,
    list them with the tables that lie ``elsewhere``, and commit it; returns
    the snapshot folder."""
    sid = snapshot_id or new_snapshot_id()
    folder = f"{root.rstrip('/')}/{sid}"
    for name, df in tables:
        df.write.mode("overwrite").parquet(f"{folder}/{name}")
    places = {**(elsewhere or {}), **{name: f"{folder}/{name}" for name, _ in tables}}
    listed = F.create_map(*[F.lit(text) for place in places.items() for text in place])
    (spark.range(1).select(F.explode(listed).alias("table_name", "location")).coalesce(1)
     .write.mode("overwrite").parquet(f"{folder}/{LIST}"))
    fs, marker = _fs(spark, f"{folder}/{MARKER}")
    fs.create(marker, True).close()
    return folder


def committed_snapshots(spark: SparkSession, root: str) -> list[str]:
    """Committed snapshot folders under ``root``, oldest first."""
    fs, base = _fs(spark, root)
    if not fs.exists(base):
        return []
    out = []
    for status in fs.listStatus(base):
        p = status.getPath()
        if status.isDirectory() and fs.exists(p.suffix(f"/{MARKER}")):
            out.append(p.toString())
    return sorted(out)


def latest_snapshot(spark: SparkSession, root: str) -> str | None:
    found = committed_snapshots(spark, root)
    return found[-1] if found else None


def publish_tables(spark: SparkSession, t: Tables, root: str, snapshot_id: str | None = None) -> str:
    """A new snapshot of all nine tables: changed ones are written under their
    declared schemas, the others are referred to where they lie."""
    changed = [(name, conform(t.get(name), TABLES[name])) for name in TABLE_ORDER if name not in t.stored]
    return write_snapshot(spark, root, changed, snapshot_id, dict(t.stored))


def open_tables(spark: SparkSession, root: str) -> Tables:
    """The nine tables of the newest committed snapshot under ``root``."""
    folder = latest_snapshot(spark, root)
    if folder is None:
        raise FileNotFoundError(f"no committed snapshot under {root}")
    return read_stored(spark, dict(spark.read.parquet(f"{folder}/{LIST}").collect()))

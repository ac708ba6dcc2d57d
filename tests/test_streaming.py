"""Streaming jobs over input that arrives in several files, with a restart
between arrivals, give the batch result over the whole table."""

from __future__ import annotations

import os
import tempfile
from collections import Counter

import duckdb
import pytest
from pyspark.sql import functions as F
from hostelry.streaming import jobs as sj
from hostelry.streaming.room_status import stream_room_status
from hostelry.tables import read_requests, read_tables


def _split(spark, df, folder, parts, name):
    """Write ``df`` as ``parts`` files in ``seq`` order: one arrival each."""
    os.makedirs(folder, exist_ok=True)
    bounds = df.select(F.percentile_approx("seq", [i / parts for i in range(1, parts)], 10000)).first()[0]
    edges = [None] + list(bounds) + [None]
    paths = []
    for i in range(parts):
        lo, hi = edges[i], edges[i + 1]
        part = df
        if lo is not None:
            part = part.where(F.col("seq") > lo)
        if hi is not None:
            part = part.where(F.col("seq") <= hi)
        tmp = os.path.join(folder, f"_stage{i}")
        part.orderBy("seq").coalesce(1).write.parquet(tmp)
        [f] = [x for x in os.listdir(tmp) if x.endswith(".parquet")]
        paths.append((os.path.join(tmp, f), os.path.join(folder, f"{name}-{i:03d}.parquet")))
    return paths


def _arrive(pairs):
    for src, dst in pairs:
        os.rename(src, dst)


def test_stream_revenue_counts_redelivered_payments_once(spark, odd):
    t = read_tables(spark, odd)
    pays = t.payments
    src = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    ck, out = tempfile.mkdtemp(prefix="run-", dir="/tmp"), tempfile.mkdtemp(prefix="run-", dir="/tmp")
    # The same payments arrive twice, in two files far apart.
    for i in range(2):
        tmp = os.path.join(src, f"_s{i}")
        pays.coalesce(1).write.parquet(tmp)
        [f] = [x for x in os.listdir(tmp) if x.endswith(".parquet")]
        os.rename(os.path.join(tmp, f), os.path.join(src, f"payments-{i}.parquet"))
        sj.run_paid_revenue(spark, src, t, ck, out, file_glob="payments-*.parquet")
    got = Counter(tuple(r) for r in sj.result_paid_revenue(spark, out).collect())
    want = Counter(duckdb.sql(
        f"select b.hotel_id, count(*), cast(sum(p.amount) as decimal(20,2)) "
        f"from (select distinct * from '{odd}/payments.parquet') p "
        f"join (select distinct * from '{odd}/bookings.parquet') b using (booking_id) "
        f"where p.payment_status = 'paid' group by 1").fetchall())
    assert got == want


def test_stream_volume_bounds_with_late_rows(spark, odd):
    reqs = read_requests(spark, odd)
    src = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    ck, out = tempfile.mkdtemp(prefix="run-", dir="/tmp"), tempfile.mkdtemp(prefix="run-", dir="/tmp")
    files = _split(spark, reqs, src, 4, "requests")
    _arrive(files[:2])
    sj.run_request_volume(spark, src, ck, out, file_glob="requests-*.parquet")
    _arrive(files[2:])
    sj.run_request_volume(spark, src, ck, out, file_glob="requests-*.parquet")
    got = {(r.hotel_id, r.window_start): r.requests for r in sj.result_request_volume(spark, ck, out).collect()}
    assert len(got) == sj.result_request_volume(spark, ck, out).count()
    rows = duckdb.sql(
        f"select hotel_id, date_trunc('hour', requested_at) w, "
        f"requested_at < max(requested_at) over (order by seq rows between unbounded preceding and 1 preceding) "
        f"- interval 1 hour as late from '{odd}/booking_requests.parquet'").fetchall()
    lo, hi = Counter(), Counter()
    for h, w, late in rows:
        hi[(h, w)] += 1
        if not late:
            lo[(h, w)] += 1
    for key, n in got.items():
        assert lo[key] <= n <= hi[key]
    for key in lo:
        assert key in got


def test_stream_volume_ignores_session_time_zone(spark, odd):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        got = Counter(tuple(r) for r in sj.stream_request_volume(spark, odd).collect())
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    want = Counter(duckdb.sql(
        f"select hotel_id, date_trunc('hour', requested_at) w, w + interval 1 hour, count(*) "
        f"from '{odd}/booking_requests.parquet' group by 1, 2").fetchall())
    assert got == want


@pytest.fixture(scope="module")
def in_parts(spark, odd):
    """The tables of ``odd``, each a folder of several files."""
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for name, _ in read_tables(spark, odd).items():
        spark.read.parquet(f"{odd}/{name}.parquet").repartition(3).write.parquet(f"{folder}/{name}.parquet")
    for name in ("booking_requests", "cancellations"):
        spark.read.parquet(f"{odd}/{name}.parquet").repartition(3).write.parquet(f"{folder}/{name}.parquet")
    return folder


@pytest.mark.parametrize("job", [sj.stream_paid_revenue, sj.stream_request_volume, sj.stream_request_conflicts,
                                 sj.stream_book_rooms, sj.stream_cancel_bookings, stream_room_status])
def test_stream_reads_tables_of_several_files(spark, odd, in_parts, job):
    want = Counter(tuple(r) for r in job(spark, odd).collect())
    assert want
    assert Counter(tuple(r) for r in job(spark, in_parts).collect()) == want

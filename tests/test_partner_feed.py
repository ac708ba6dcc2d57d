"""Partner lines booked one by one in plain Python against the job."""

from __future__ import annotations

import datetime as dt
import random

from hostelry.plans.loading import book_feed
from hostelry.schemas import BOOKING_IMPORT
from hostelry.sources.snapshot import committed_snapshots, open_tables
from hostelry.session import fresh_location

from builders import booking, guest, hotel, room, tables

DAY = dt.date(2026, 5, 1)


def _meet(a, b, c, e):
    a, b, c, e = min(a, b), max(a, b), min(c, e), max(c, e)
    return a == c or c < a < e or a < c < b


def test_lines_are_booked_in_order_once(spark):
    rng = random.Random(4)
    stays = []
    for i in range(40):
        start = DAY + dt.timedelta(rng.randint(0, 60))
        stays.append(booking(i, room=rng.randint(1, 8), cin=str(start), cout=str(start + dt.timedelta(rng.choice([-1, 0, 2, 4]))),
                             status=rng.choice(["confirmed", "cancelled", None, "completed"])))
    # Feed lines made up for this test; some are deliberately damaged.
    feed = []
    for i in range(300):
        start = DAY + dt.timedelta(rng.randint(0, 60))
        feed.append((i, "f.csv", str(20 + i), rng.choice(["1", "1", "1", "1", "9"]), "1", str(rng.randint(1, 9)), "2026-04-01", str(start),
                     str(start + dt.timedelta(rng.choice([0, 1, 2, 3]))), "2", rng.choice(["confirmed", "completed", "cancelled", "odd"])))
    t = tables(spark, hotels=[hotel(1)], guests=[guest(1)], rooms=[room(r) for r in range(1, 9)], bookings=stays + stays[:5])
    lines = spark.createDataFrame(feed, BOOKING_IMPORT)

    taken = [(s[3], s[5], s[6]) for s in stays if s[8] not in (None, "cancelled")]
    want, occupied = {}, set()
    for i, _, ref, who, _, at, _, start, end, _, status in feed:
        start, end, at, ref = dt.date.fromisoformat(start), dt.date.fromisoformat(end), int(at), int(ref)
        if status == "odd" or end <= start:
            want[i] = (None, "invalid")
        elif ref < 40:
            want[i] = (ref, "known")
        elif who == "9" or at == 9:
            want[i] = (ref, "unknown reference")
        elif status != "cancelled" and any(r == at and _meet(start, end, a, b) for r, a, b in taken):
            want[i] = (ref, "clash")
        else:
            want[i] = (ref, "booked")
            if status != "cancelled":
                taken.append((at, start, end))
            if status == "confirmed":
                occupied.add(at)
    root = fresh_location(spark, "feed")
    got = {r.line_id: (r.booking_id, r.outcome) for r in book_feed(spark, t, lines, root).collect()}
    assert got == want and {o for _, o in want.values()} == {"invalid", "known", "unknown reference", "clash", "booked"}

    booked = {i for i, (_, o) in want.items() if o == "booked"}
    new = open_tables(spark, root)
    assert new.bookings.count() == len(stays) + len(booked)
    assert {r.room_id for r in new.rooms.where("status = 'occupied'").collect()} == occupied
    [snapshot] = committed_snapshots(spark, root)
    refused = spark.read.parquet(f"{snapshot}/quarantine")
    assert {r.line_id for r in refused.collect()} == set(want) - booked and set(lines.columns) < set(refused.columns)
    again = {r.line_id: r.outcome for r in book_feed(spark, new, lines, root).collect()}
    assert all(again[i] == "known" for i in booked) and "booked" not in again.values()

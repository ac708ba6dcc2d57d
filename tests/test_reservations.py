"""Batch reservation changes against a one-call-at-a-time model."""

from __future__ import annotations

import duckdb
from hostelry.tables import  read_tables

from builders import cancellations, d, guest, hotel, m, requests, room, tables


def _overlaps(a1, a2, b1, b2):
    s1, e1, s2, e2 = min(a1, a2), max(a1, a2), min(b1, b2), max(b1, b2)
    return s1 == s2 or s2 < s1 < e2 or s1 < s2 < e1


def sequential(folder, with_cancellations):
    """Apply the log one entry at a time, as single calls would."""
    def q(sql):
        return duckdb.sql(sql).fetchall()
    stored = q(f"select distinct booking_id, room_id, check_in_date, check_out_date, booking_status "
               f"from '{folder}/bookings.parquet'")
    bookings = {b[0]: list(b[1:]) for b in stored}
    taken = set(bookings) | {r[0] for r in q(f"select payment_id from '{folder}/payments.parquet'")}
    guests = {r[0] for r in q(f"select guest_id from '{folder}/guests.parquet'")}
    hotels = {r[0] for r in q(f"select hotel_id from '{folder}/hotels.parquet'")}
    rooms = {r[0] for r in q(f"select room_id from '{folder}/rooms.parquet'")}
    log = [("request", r) for r in q(f"select seq, booking_id, guest_id, hotel_id, room_id, check_in_date, "
                                     f"check_out_date, amount from '{folder}/booking_requests.parquet'")]
    if with_cancellations:
        log += [("cancellation", r) for r in q(f"select seq, booking_id from '{folder}/cancellations.parquet'")]
    log.sort(key=lambda x: x[1][0])
    by_room = {}
    for bid, v in bookings.items():
        by_room.setdefault(v[0], []).append(bid)
    out = {}
    for kind, r in log:
        if kind == "request":
            seq, bid, g, h, rm, ci, co, amt = r
            ok = not (amt is None or amt < 0 or co <= ci or g not in guests or h not in hotels
                      or rm not in rooms or bid in taken)
            ok = ok and not any(bookings[o][3] not in (None, "cancelled") and _overlaps(ci, co, *bookings[o][1:3])
                                for o in by_room.get(rm, []))
            if ok:
                bookings[bid] = [rm, ci, co, "confirmed"]
                by_room.setdefault(rm, []).append(bid)
                taken.add(bid)
            out[seq] = (kind, bid, ok)
        else:
            seq, bid = r
            out[seq] = (kind, bid, bid in bookings)
            if bid in bookings:
                bookings[bid][3] = "cancelled"
    return out


def _req(seq, bid, cin, cout, room_id=7, amount="100.00", guest_id=1):
    return (seq, bid, guest_id, 1, room_id, d(cin), d(cout), 2, m(amount) if amount is not None else None, None)


def _base(spark, **extra):
    return tables(spark, hotels=[hotel(1)], guests=[guest(1)], rooms=[room(7), room(8, status="maintenance")],
                  **extra)


def test_identity_clusters_match_union_find(spark, odd):
    import re

    from hostelry.operators.identity import guest_identity_clusters

    got = {r.guest_id: (r.cluster_id, r.cluster_size)
           for r in guest_identity_clusters(read_tables(spark, odd).guests).collect()}
    rows = duckdb.sql(f"select guest_id, email, phone from '{odd}/guests.parquet'").fetchall()
    parent = {g: g for g, _, _ in rows}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x
    first = {}
    for g, e, p in rows:
        keys = []
        if e is not None and e.strip(" ").lower():
            keys.append("e" + e.strip(" ").lower())
        digits = re.sub("[^0-9]", "", p or "")
        if len(digits) >= 9:
            keys.append("p" + digits[-9:])
        for k in keys:
            if k in first:
                a, b = find(g), find(first[k])
                parent[max(a, b)] = min(a, b)
            else:
                first[k] = g
    members = {}
    for g, _, _ in rows:
        members.setdefault(find(g), []).append(g)
    want = {g: (min(ms), len(ms)) for ms in members.values() for g in ms}
    assert got == want

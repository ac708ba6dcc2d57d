"""Published states of all nine tables, and reports read from them."""

from __future__ import annotations

import os
import tempfile
from collections import Counter

import pytest
from hostelry.schemas import TABLE_ORDER, TABLES
from hostelry.sources.snapshot import open_tables, publish_tables
from hostelry.tables import  read_tables

from builders import booking, guest, hotel, payment, requests, room, room_type, tables
from table_rows import rows


def _root():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def test_a_state_refers_to_unchanged_tables_and_copies_none(spark, odd):
    root, t = _root(), read_tables(spark, odd)
    folder = publish_tables(spark, t.replace(rooms=t.rooms.where("room_id % 2 = 0")), root)
    written = {n for n in os.listdir(folder.removeprefix("file:")) if n in TABLES}
    assert written == {"rooms"}
    back = open_tables(spark, root)
    for name in TABLE_ORDER:
        want = t.get(name).where("room_id % 2 = 0") if name == "rooms" else t.get(name)
        assert Counter(rows(back.get(name))) == Counter(rows(want)), name


def test_a_half_written_state_is_never_opened(spark):
    root, t = _root(), tables(spark, hotels=[hotel(1)])
    publish_tables(spark, t, root)
    tables(spark, hotels=[hotel(2)]).hotels.write.parquet(f"{root}/99999999T000000000000-stopped/hotels")
    assert [r.hotel_id for r in open_tables(spark, root).hotels.collect()] == [1]
    with pytest.raises(FileNotFoundError):
        open_tables(spark, _root())


def test_a_state_can_be_changed_again(spark):
    root, t = _root(), tables(spark, hotels=[hotel(1)], rooms=[room(5)])
    publish_tables(spark, t, root)
    first = open_tables(spark, root)
    publish_tables(spark, first.replace(rooms=first.rooms.where("false")), root)
    second = open_tables(spark, root)
    assert second.rooms.count() == 0 and first.rooms.count() == 1 and second.stored["hotels"] == first.stored["hotels"]


def _small(spark):
    return tables(
        spark, hotels=[hotel(1), hotel(2)], guests=[guest(1)], room_types=[room_type(1)], rooms=[room(1), room(2)],
        bookings=[booking(10, cin="2026-05-01", cout="2026-05-03"), booking(11, room=2, cin="2026-05-01", cout="2026-05-03")],
        payments=[payment(10, 10, "80.00"), payment(11, 11, "50.00")])

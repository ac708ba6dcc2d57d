"""Free rooms against a search through every stay of every room."""

from __future__ import annotations

import datetime as dt
import random

from hostelry.operators.availability import suggest_free_rooms

from builders import requests, room, tables

DAY = dt.date(2026, 5, 1)


def _overlap(a, b, c, e):
    a, b, c, e = min(a, b), max(a, b), min(c, e), max(c, e)
    return a == c or c < a < e or a < c < b


def test_no_requests(spark):
    assert suggest_free_rooms(tables(spark, rooms=[room(1)]), requests(spark, [])).collect() == []

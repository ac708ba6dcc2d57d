"""Vector codes against plain rounds that compare every entry."""

from __future__ import annotations

import numpy as np
import pytest

from hostelry.llm.vector_codes import encode_vectors, nearest_entries


def _plain(x, parts, entries, rounds):
    x = np.floor(np.asarray(x, np.float32).astype(float) * 256).astype(np.int64).reshape(len(x), parts, -1)
    books = x[:entries].transpose(1, 0, 2).copy()
    for turn in range(rounds + 1):
        apart = ((x[:, :, None] - books[None]) ** 2).sum(axis=3)
        code = apart.argmin(axis=2)
        if turn < rounds:
            for p in range(parts):
                for e in range(len(books[p])):
                    own = x[code[:, p] == e, p]
                    if len(own):
                        books[p, e] = own.sum(axis=0) // len(own)
    return code, apart.min(axis=2).sum(axis=1), books


@pytest.mark.parametrize("entries, rounds", [(1, 1), (7, 0), (9, 6), (300, 2)])
def test_codes_equal_full_comparisons(spark, entries, rounds):
    rng = np.random.default_rng(4)
    x = np.round(rng.normal(size=(240, 12)), 2)  # few distinct values, so there are ties
    x[100:120] = x[3]
    bad = [None, [], [1.0] * 11 + [None], [float("nan")] * 12, [float("inf")] * 12, [1.0] * 8]
    rows = [(i, v.tolist(), "x") for i, v in enumerate(x)] + [(1000 + i, v, "x") for i, v in enumerate(bad)]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<float>, code string").repartition(5)
    entries = min(entries, 200)
    coded, books = encode_vectors(vectors, parts=4, entries=entries, rounds=rounds)
    found = coded.orderBy("vec_id").collect()
    code, error, plain = _plain(x, 4, entries, rounds)
    assert [r.vec_id for r in found] == list(range(240))
    assert [list(r.code) for r in found] == code.tolist()
    assert [r.error for r in found] == error.tolist()
    assert books.tolist() == plain.tolist()


def test_bounds_spare_most_comparisons():
    rng = np.random.default_rng(1)
    x = rng.integers(-500, 500, (2000, 2, 3))
    first = rng.integers(-500, 500, (2, 40, 3))
    entry, bound, stamp, _ = nearest_entries(x, [first])
    moved = first + rng.integers(-3, 4, first.shape)
    again = nearest_entries(x, [first, moved], (entry, bound, stamp))
    full = nearest_entries(x, [first, moved])
    assert (again[0] == full[0]).all() and (again[3] == full[3]).all()
    assert (again[2] == 1).mean() < 0.2


def test_no_vectors(spark):
    coded, books = encode_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>"))
    assert coded.collect() == [] and books.size == 0

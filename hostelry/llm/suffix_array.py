"""Suffix arrays and permuted common prefixes of byte strings, in numpy.

Suffixes are classified as larger or smaller than the next one.  The leftmost
smaller ones are sorted by their substrings, then fully by doubling the ranks
of those, and all others follow from them in two passes over the buckets of
first bytes, each pass linear in the text.
"""

from __future__ import annotations

import numpy as np


def suffix_array(text: np.ndarray) -> np.ndarray:
    """Start positions of the suffixes of a ``uint8`` array in sorted order."""
    n = len(text)
    if n < 2:
        return np.arange(n)
    smaller = _smaller(text)
    leftmost = np.flatnonzero(smaller[1:] & ~smaller[:-1]) + 1
    if not len(leftmost):
        return _induce(text, smaller, leftmost)
    by_substring = _induce(text, smaller, leftmost[np.argsort(text[leftmost], kind="stable")])
    is_leftmost = np.zeros(n, bool)
    is_leftmost[leftmost] = True
    order = by_substring[is_leftmost[by_substring]]
    ranks = _names(text, leftmost, order)
    return _induce(text, smaller, leftmost[_sorted_by_doubling(ranks)])


def common_prefixes(text: np.ndarray, suffixes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each position the length of the prefix that its suffix has in
    common with the one sorted before it, and the position of that one (-1:
    none).  In text order a length is at least its predecessor's less one, so
    only positions preceded by unlike bytes are compared."""
    n = len(text)
    before = np.full(n, -1)
    before[suffixes[1:]] = suffixes[:-1]
    at = np.flatnonzero(before >= 0)
    at = at[(at == 0) | (before[at] == 0) | (text[at - 1] != text[before[at] - 1])]
    shared = np.zeros(n, np.int64)
    left, right = at, before[at]
    while len(at):
        same = np.maximum(left, right) < n
        same[same] = text[left[same]] == text[right[same]]
        at, left, right = at[same], left[same] + 1, right[same] + 1
        shared[at] += 1
    place = np.arange(n)
    lengths = np.maximum.accumulate(shared + place) - place
    lengths[before < 0] = 0
    return lengths, before


def _smaller(text: np.ndarray) -> np.ndarray:
    """Whether each suffix is smaller than the next; the last one is not."""
    n = len(text)
    differs = np.flatnonzero(text[1:] != text[:-1])
    ends = np.append(differs, n - 1)
    up = np.append(text[differs] < text[differs + 1], False)
    return np.repeat(up, np.diff(np.append(-1, ends)))


def _induce(text: np.ndarray, smaller: np.ndarray, leftmost: np.ndarray) -> np.ndarray:
    """All suffixes in order, from the leftmost smaller ones in order."""
    larger = _pass(text, ~smaller, _by_byte(text, leftmost), np.array([len(text) - 1]), 1)
    rest = _pass(text, smaller, larger, np.empty(0, np.int64), -1)
    return np.concatenate([part for c in range(256) for part in (larger[c], rest[c])])


def _pass(text: np.ndarray, wanted: np.ndarray, known: list[np.ndarray], start: np.ndarray, way: int) -> list[np.ndarray]:
    """One pass over the buckets, upwards or downwards: the suffix before each
    one seen, if of the wanted kind, goes to the next place of its bucket."""
    queues: list[list[np.ndarray]] = [[] for _ in range(256)]

    def send(seen: np.ndarray, current: int) -> np.ndarray:
        found = seen[seen > 0] - 1
        found = found[wanted[found]]
        first = text[found]
        here = found[first == current]
        away = first != current
        found, first = found[away], first[away]
        order = np.argsort(first, kind="stable")
        found, first = found[order], first[order]
        cuts = np.flatnonzero(np.diff(first)) + 1
        for part in np.split(found, cuts) if len(found) else ():
            queues[text[part[0]]].append(part)
        return here

    for position in start:
        queues[text[position]].append(np.array([position]))
    out: list[np.ndarray] = [np.empty(0, np.int64)] * 256
    for c in range(256)[::way]:
        # Downwards, known suffixes of a bucket come after those still to be found.
        done, waiting = [], queues[c]
        while waiting:
            seen = np.concatenate(waiting)
            done.append(seen)
            here = send(seen, c)
            waiting = [here] if len(here) else []
        after = send(known[c][::way], c)
        if len(after):
            raise AssertionError("a known suffix can't be followed by one of its own bucket")
        out[c] = np.concatenate(done)[::way] if done else out[c]
    return out


def _by_byte(text: np.ndarray, positions: np.ndarray) -> list[np.ndarray]:
    order = positions[np.argsort(text[positions], kind="stable")]
    return np.split(order, np.cumsum(np.bincount(text[positions], minlength=256))[:-1])


def _names(text: np.ndarray, leftmost: np.ndarray, order: np.ndarray) -> np.ndarray:
    """Ranks of the substrings between leftmost smaller suffixes; equal ones rank alike."""
    length = np.append(np.diff(leftmost) + 1, len(text) - leftmost[-1])
    size = np.zeros(len(text), np.int64)
    size[leftmost] = length
    left, right = order[:-1], order[1:]
    new = size[left] != size[right]
    open_ = np.flatnonzero(~new)
    step = 0
    while len(open_):
        open_ = open_[size[left[open_]] > step]
        unlike = text[left[open_] + step] != text[right[open_] + step]
        new[open_[unlike]] = True
        open_ = open_[~unlike]
        step += 1
    # The last substring ends with the text and is unlike any other.
    new |= (left == leftmost[-1]) | (right == leftmost[-1])
    name = np.zeros(len(text), np.int64)
    name[order] = np.concatenate([[0], np.cumsum(new)])
    return name[leftmost]


def _sorted_by_doubling(ranks: np.ndarray) -> np.ndarray:
    """Order of the suffixes of a string of ranks."""
    n, step = len(ranks), 1
    while True:
        following = np.zeros(n, np.int64)
        following[:-step] = ranks[step:] + 1
        pair = ranks * (n + 1) + following
        order = np.argsort(pair, kind="stable")
        fresh = np.concatenate([[0], np.cumsum(np.diff(pair[order]) != 0)])
        ranks = np.empty(n, np.int64)
        ranks[order] = fresh
        if fresh[-1] == n - 1 or step >= n:
            return order
        step *= 2

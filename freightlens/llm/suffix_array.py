"""Suffix arrays by induced sorting, and common prefixes of neighbours in them.

A suffix is *small* if it sorts before the suffix that starts one byte later, else *large*.
The leftmost small suffixes of each run determine the order of all others: going through
the buckets of first bytes upwards places the large suffixes, going downwards the small ones.
Whole buckets are processed at once with numpy.
"""

from __future__ import annotations

import numpy as np


def _eight_bytes(text: np.ndarray) -> np.ndarray:
    """The eight bytes from each position on as one number, the first byte lowest; zeros follow the end."""
    padded = np.append(text, np.zeros(8, np.uint8))
    return np.ndarray(len(text) + 1, "<u8", padded.tobytes(), strides=(1,)).copy()


def _spread(positions: np.ndarray, text: np.ndarray, wanted: np.ndarray, buckets: list[list]) -> None:
    """Put the wanted suffixes that start one byte earlier into their buckets, in this order."""
    before = positions[positions > 0] - 1
    before = before[wanted[before]]
    first = text[before]
    order = np.argsort(first, kind="stable")
    before, first = before[order], first[order]
    cuts = np.flatnonzero(first[1:] != first[:-1]) + 1
    for part in np.split(before, cuts) if len(before) else []:
        buckets[text[part[0]]].append(part)


def _induced(text: np.ndarray, small: np.ndarray, seeds: np.ndarray) -> np.ndarray:
    """All suffixes in order, given the leftmost small ones in order within each first byte."""
    none = np.empty(0, np.int32)
    large = ~small
    first = text[seeds]
    seeds = seeds[np.argsort(first, kind="stable")]
    bounds = np.searchsorted(np.sort(first), np.arange(257))

    waiting: list[list] = [[] for _ in range(256)]
    waiting[text[-1]].append(np.array([len(text) - 1], np.int32))
    up = []
    for c in range(256):
        placed = [none]
        while waiting[c]:  # a run of one byte leads back into its own bucket
            placed.append(np.concatenate(waiting[c]))
            waiting[c] = []
            _spread(placed[-1], text, large, waiting)
        up.append(np.concatenate(placed))
        _spread(seeds[bounds[c]:bounds[c + 1]], text, large, waiting)
    down = []
    for c in reversed(range(256)):
        placed = [none]
        while waiting[c]:
            placed.append(np.concatenate(waiting[c]))
            waiting[c] = []
            _spread(placed[-1], text, small, waiting)
        _spread(up[c][::-1], text, small, waiting)
        down.append(np.concatenate(placed)[::-1])
    return np.concatenate([part for c in range(256) for part in (up[c], down[255 - c])])


def _same(eight: np.ndarray, a: np.ndarray, b: np.ndarray, length: np.ndarray) -> np.ndarray:
    """Whether ``length`` bytes from ``a`` and from ``b`` on are equal."""
    same, left = np.zeros(len(a), bool), np.arange(len(a))
    for done in range(0, int(length.max(initial=0)), 8):
        bits = np.minimum(length[left] - done, 8).astype(np.uint64) * np.uint64(8)
        mask = np.uint64(2 ** 64 - 1) >> (np.uint64(64) - bits)
        left = left[(eight[a[left] + done] ^ eight[b[left] + done]) & mask == 0]
        ended = length[left] <= done + 8
        same[left[ended]] = True
        left = left[~ended]
    return same


def suffix_array(text: np.ndarray, depth: int) -> np.ndarray:
    """Positions of all suffixes of the bytes, ordered by at least their first ``depth`` bytes."""
    if len(text) < 2:
        return np.arange(len(text), dtype=np.int32)
    change = np.flatnonzero(text[1:] != text[:-1])
    small = np.zeros(len(text), bool)
    if len(change):
        small[:change[-1] + 1] = np.repeat(text[change + 1] > text[change], np.diff(change, prepend=-1))
    leftmost = (np.flatnonzero(small[1:] & ~small[:-1]) + 1).astype(np.int32)
    if not len(leftmost):
        return _induced(text, small, leftmost)

    # Sort the substrings between leftmost small suffixes, and name equal ones alike.
    is_leftmost = np.zeros(len(text), bool)
    is_leftmost[leftmost] = True
    order = _induced(text, small, leftmost)
    order = order[is_leftmost[order]]
    number = np.zeros(len(text), np.int32)
    number[leftmost] = np.arange(len(leftmost))
    place = number[order]
    length = np.diff(leftmost, append=len(text)) + 1
    length[-1] -= 1
    equal = ((length[place[1:]] == length[place[:-1]])
             & _same(_eight_bytes(text), order[1:], order[:-1], length[place[1:]]))
    if len(place) > 1:  # the last substring ends with the text and is equal to none
        last = int(np.flatnonzero(place == len(leftmost) - 1)[0])
        equal[max(last - 1, 0):last + 1] = False
    name = np.empty(len(leftmost), np.int64)
    name[place] = np.cumsum(np.append(0, ~equal))

    # The suffixes of the sequence of names, solved for twice as many names each time.
    names = 1
    while 2 * names < depth and name.max() + 1 < len(name):
        following = np.zeros(len(name), np.int64)
        following[:-names] = name[names:] + 1
        both = name * (len(name) + 1) + following
        place = np.argsort(both, kind="stable")
        name[place] = np.cumsum(np.append(0, np.diff(both[place]) != 0))
        names *= 2
    return _induced(text, small, leftmost[np.argsort(name, kind="stable")])


def permuted_prefixes(text: np.ndarray, order: np.ndarray, limit: int) -> np.ndarray:
    """For each position of ``order``, in the text's order, the bytes shared with its predecessor there.

    Counts up to ``limit``. Positions that aren't in ``order``, and the first one, have 0. There must
    be ``limit`` bytes from each position on.
    """
    before = np.full(len(text), -1, np.int32)
    before[order[1:]] = order[:-1]
    shared = np.zeros(len(text), np.int16)
    eight, left = _eight_bytes(text), np.flatnonzero(before >= 0)
    for done in range(0, limit, 8):
        differ = eight[left + done] ^ eight[before[left] + done]
        lowest = differ & (~differ + np.uint64(1))
        shared[left] = done + np.where(differ == 0, 8, np.bitwise_count(lowest - np.uint64(1)) // 8)
        left = left[differ == 0]
    return np.minimum(shared, limit)

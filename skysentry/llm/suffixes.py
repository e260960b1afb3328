"""Two-stage suffix sorting of a byte buffer.

A suffix that is smaller than its successor (the suffix one byte further) is sorted directly. Every
other suffix follows from its successor: scanning the buckets of first bytes in order, a larger
suffix takes its place by the place its successor already has.
"""

from __future__ import annotations

import numpy as np


def smaller_than_successor(data: np.ndarray) -> np.ndarray:
    """For each position, whether its suffix is smaller than the next one. The last is not."""
    n = len(data)
    if n == 0:
        return np.zeros(0, dtype=bool)
    # In a run of equal bytes the first different byte decides for all.
    changes = np.flatnonzero(data[1:] != data[:-1])
    nearest = np.searchsorted(changes, np.arange(n))
    ends = np.append(changes, n - 1)[nearest]
    following = data[np.minimum(ends + 1, n - 1)]
    return (ends < n - 1) & (data < following)


def windows(data: np.ndarray, starts: np.ndarray, width: int) -> np.ndarray:
    """Copies of the ``width`` bytes from each start, comparable like byte strings."""
    view = np.ndarray(shape=(len(data) - width + 1,), dtype=f"S{width}", buffer=np.ascontiguousarray(data), strides=(1,))
    return view[starts]


def sorted_suffixes(data: np.ndarray, starts: np.ndarray, width: int) -> np.ndarray:
    """``starts`` in the order of their suffixes, compared on the first ``width`` bytes.

    Suffixes that agree on ``width`` bytes are neighbours, in any order. ``data`` may end before a
    suffix has ``width`` bytes; missing ones count as zero.
    """
    if not len(starts):
        return starts
    size = len(data)
    data = np.concatenate([data, np.zeros(width + 1, dtype=np.uint8)])
    direct = smaller_than_successor(data)
    last = np.flatnonzero(data)[-1:]
    direct[int(last[0]) + 1 if len(last) else 0 :] = True  # zeros up to the end: nothing is below them
    needed = np.zeros(len(data), dtype=bool)
    fresh = starts
    while len(fresh):  # successors of larger suffixes are needed too, down to a smaller one
        needed[fresh] = True
        fresh = fresh[~direct[fresh]] + 1
        fresh = fresh[~needed[fresh]]
    small, large = np.flatnonzero(needed & direct), np.flatnonzero(needed & ~direct)
    small = small[np.argsort(windows(data, small, width), kind="stable")]
    place = np.full(size + 2, -1, dtype=np.int64)
    order, filled = [], 0

    def put(suffixes: np.ndarray) -> None:
        nonlocal filled
        place[suffixes] = filled + np.arange(len(suffixes))
        filled += len(suffixes)
        order.append(suffixes)

    for byte in np.unique(data[needed]):
        bucket = large[data[large] == byte]
        waiting = data[bucket + 1] == byte
        wave, waiting = bucket[~waiting], bucket[waiting]
        # Larger suffixes come first in their bucket, those that start with more of its bytes later.
        while len(wave):
            put(wave[np.argsort(place[wave + 1], kind="stable")])
            ready = place[waiting + 1] >= 0
            wave, waiting = waiting[ready], waiting[~ready]
        put(small[data[small] == byte])
    everything = np.concatenate(order)
    wanted = np.zeros(len(data), dtype=bool)
    wanted[starts] = True
    return everything[wanted[everything]]


def agrees_with_previous(data: np.ndarray, order: np.ndarray, width: int) -> np.ndarray:
    """Whether each suffix of a sorted list has a common prefix of ``width`` bytes with the one before."""
    agrees = np.zeros(len(order), dtype=bool)
    step = 1 << 16
    for k in range(1, len(order), step):
        here = windows(data, order[k - 1 : k + step], width)
        agrees[k : k + step] = here[1:] == here[:-1]
    return agrees

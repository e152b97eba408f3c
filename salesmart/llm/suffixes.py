"""Suffix order of byte strings by two-stage sorting, in numpy.

Only suffixes smaller than the one after them are sorted directly.  The
others follow from one scan over the buckets of first bytes: the suffix before
each one scanned is appended to the bucket of its first byte.
"""

from __future__ import annotations

import numpy as np


def _words(data: np.ndarray) -> np.ndarray:
    """The eight bytes from each position on, the end included, as one big-endian number."""
    words = np.r_[data, np.uint8(0)].astype(np.uint64)
    for size in (1, 2, 4):
        after = np.zeros_like(words)
        after[:-size] = words[size:]
        words = words << np.uint64(8 * size) | after
    return words


def _sorted_directly(places: np.ndarray, words: np.ndarray, depth: int) -> np.ndarray:
    """Order suffixes by their first ``depth`` bytes, eight at a time; only ties go on."""
    order = places[np.argsort(words[places], kind="stable")]
    starts = np.r_[True, words[order][1:] != words[order][:-1]]
    for offset in range(8, depth, 8):
        tied = ~starts | ~np.r_[starts[1:], True]
        at = np.flatnonzero(tied)
        if not len(at):
            break
        groups, members = np.cumsum(starts[at]), order[at]
        keys = words[np.minimum(members + offset, len(words) - 1)]
        turn = np.lexsort((keys, groups))
        order[at], keys = members[turn], keys[turn]
        starts[at] |= np.r_[True, (keys[1:] != keys[:-1])]
    return order


def suffix_order(data: np.ndarray, depth: int) -> np.ndarray:
    """Start places of all suffixes of ``data``, ordered by at least their first ``depth`` bytes."""
    n = len(data)
    if n < 2:
        return np.arange(n)
    # A run of one byte takes its type from what ends the run; the last suffix has only the end after it.
    differs = np.flatnonzero(np.r_[data[1:] != data[:-1], True])
    ends = differs[np.searchsorted(differs, np.arange(n))]
    rising = (ends < n - 1) & (data[np.minimum(ends + 1, n - 1)] > data)

    direct = _sorted_directly(np.flatnonzero(rising), _words(data), depth + 8)
    cuts = np.searchsorted(data[direct], np.arange(257))
    induced: list[list[np.ndarray]] = [[] for _ in range(256)]
    induced[data[-1]].append(np.array([n - 1]))
    ordered = []
    for byte in range(256):
        scanned = 0
        tail = direct[cuts[byte] : cuts[byte + 1]]
        while scanned <= len(induced[byte]):
            last = scanned == len(induced[byte])
            found = tail if last else induced[byte][scanned]
            scanned += 1
            ordered.append(found)
            before = found[found > 0] - 1
            before = before[~rising[before]]
            if len(before):
                firsts = data[before]
                turn = np.argsort(firsts, kind="stable")
                before, firsts = before[turn], firsts[turn]
                edges = np.r_[0, np.flatnonzero(firsts[1:] != firsts[:-1]) + 1, len(firsts)]
                for a, b in zip(edges[:-1], edges[1:], strict=True):
                    induced[firsts[a]].append(before[a:b])
            if last:
                break
        induced[byte] = []
    return np.concatenate(ordered)


def shared_prefixes(data: np.ndarray, order: np.ndarray, length: int) -> np.ndarray:
    """Which suffixes in ``order`` share ``length`` bytes with the one before or after them.

    Every suffix in ``order`` must have at least ``length`` bytes left.
    """
    words = _words(data)
    pairs = np.arange(len(order) - 1)
    for offset in [*range(0, length - 7, 8), max(0, length - 8)]:
        pairs = pairs[words[order[pairs] + offset] == words[order[pairs + 1] + offset]]
    shared = np.zeros(len(order), dtype=bool)
    shared[pairs] = shared[pairs + 1] = True
    return shared

"""Repeated windows of bytes: where texts hold them, and which came before, from suffix order.

A window is a string of fixed length. Windows that share their least gram (by hash) stand in runs, so a text
falls into few runs, and equal windows always lie in runs with the same key. Within a group of such runs a
suffix array tells which windows stand earlier as well.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import xxhash

_ODD = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0xD6E8FEB86659FD93], np.uint64)
WINDOWS_AT_ONCE = 1 << 17


def _words(data: np.ndarray) -> np.ndarray:
    """The 8 bytes from each place on as one number; bytes past the end are 0."""
    padded = np.concatenate((data, np.zeros(8, np.uint8)))
    return np.ndarray(len(data), "<u8", padded, strides=(1,)).astype(np.uint64)


def gram_hashes(data: np.ndarray, gram: int) -> np.ndarray:
    """A hash of the ``gram`` (8 or more) bytes from each place on."""
    out, width = _words(data), 8
    out = out[: len(data) - 7] * _ODD[0]
    while width < gram:
        wider = min(2 * width, gram)
        out ^= out >> np.uint64(31)
        out = out[: len(data) - wider + 1] * _ODD[1] + out[wider - width :] * _ODD[2]
        width = wider
    out ^= out >> np.uint64(32)
    return out * _ODD[0]


def _least(values: np.ndarray, width: int) -> np.ndarray:
    """The least of the ``width`` values from each place on."""
    done = 1
    while done < width:
        more = min(done, width - done)
        values = np.minimum(values[:-more], values[more:])
        done += more
    return values


def window_runs(data: np.ndarray, offsets: np.ndarray, gram: int, length: int) -> tuple[np.ndarray, ...]:
    """The runs of windows of several texts that lie in ``data`` one after another.

    Returns, for each run: its text, its first window's place in ``data``, its number of windows, its key, a
    digest of all its bytes, and whether its least gram stands in it more than once. Only then can a run hold
    one window twice.
    """
    found = []
    for begin in range(0, len(data), WINDOWS_AT_ONCE):
        part = data[begin : begin + WINDOWS_AT_ONCE + length - 1]
        if len(part) < length:
            break
        hashes = gram_hashes(part, gram)
        low = np.uint64((1 << len(part).bit_length()) - 1)
        at = _least(hashes & ~low | np.arange(len(hashes), dtype=np.uint64), length - gram + 1) & low
        starts = begin + np.arange(len(at))
        first, last = np.searchsorted(offsets, (begin, begin + len(at) - 1), "right") - 1
        edges = np.clip(offsets[first : last + 2], begin, begin + len(at))
        text = np.repeat(np.arange(first, last + 1), np.diff(edges))
        inside = starts + length <= offsets[text + 1]
        starts, text, at = starts[inside], text[inside], at[inside].astype(np.int64)
        if not len(at):
            continue
        keys = hashes[at]
        moved = np.concatenate(([True], (at[1:] != at[:-1]) | (text[1:] != text[:-1])))
        fresh = np.flatnonzero(np.concatenate(([True], (keys[1:] != keys[:-1]) | (text[1:] != text[:-1]))))
        counts = np.diff(np.append(fresh, len(at)))
        found.append((text[fresh], starts[fresh], counts, keys[fresh].view(np.int64), np.add.reduceat(moved.astype(np.int64), fresh) > 1))
    if not found:
        return tuple(np.zeros(0, t) for t in (np.int64, np.int64, np.int64, np.int64, np.int64, bool))
    text, starts, counts, keys, twice = (np.concatenate(column) for column in zip(*found))
    view, digest = memoryview(np.ascontiguousarray(data)), xxhash.xxh3_64_intdigest
    digests = np.fromiter((digest(view[a:b]) for a, b in zip(starts.tolist(), (starts + counts + length - 1).tolist())), np.uint64, len(starts))
    return text, starts, counts, keys, digests.view(np.int64), twice


def repeated_windows(data: np.ndarray, starts: np.ndarray, length: int, earlier_only: bool) -> np.ndarray:
    """Which windows of ``length`` bytes at ``starts`` (ascending) also begin at an earlier one of ``starts``.

    A suffix shares its longest earlier match (longest previous factor) with the previous or the next smaller
    position in suffix order. Suffixes that agree in ``length`` bytes are ordered by position here, so for
    these the previous smaller position is the neighbour before. Unless ``earlier_only``, matches with later
    windows count as well: these are the neighbours behind.
    """
    if not len(starts):
        return np.zeros(0, bool)
    # Equal beginnings get equal numbers, whose order doesn't matter as long as they stand together.
    rank, width = pd.factorize(_words(data))[0], 8
    while 2 * width <= length:
        after = np.zeros(len(rank), np.int64)
        after[:-width] = rank[width:] + 1
        rank = pd.factorize(rank * (len(rank) + 1) + after)[0]
        width *= 2
    # Two windows are equal if both their first and their last ``width`` bytes are.
    head, tail = rank[starts], rank[starts + length - width]
    order = np.lexsort((tail, head))
    alike = (head[order][1:] == head[order][:-1]) & (tail[order][1:] == tail[order][:-1])
    out = np.zeros(len(starts), bool)
    out[order[1:][alike]] = True
    if not earlier_only:
        out[order[:-1][alike]] = True
    return out

"""Sets of word shingles as 64-bit hashes, worked out for whole Arrow batches of texts at once."""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa

WORDS = 5
BLOCK_BYTES = 1 << 20

# The bytes that part words: space, and tab to carriage return. They are never part of a longer
# UTF-8 sequence. Letters A-Z are lowered.
_IS_SPACE = np.zeros(256, bool)
_IS_SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A") : ord("Z") + 1] += 32

# A fixed random 64-bit value for each byte, and an odd factor for each step.
_BYTE_VALUE = np.random.default_rng(7).integers(0, 2**64, 256, dtype=np.uint64)
_BYTE_FACTOR = np.uint64(0x9E3779B97F4A7C15)
_WORD_FACTOR = np.uint64(0xC2B2AE3D27D4EB4F)


def mixed(x: np.ndarray) -> np.ndarray:
    """A bijection of 64-bit values after which every bit depends on all others."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts in a row, and where each begins (with one more entry at the end)."""
    texts = texts.fill_null("").cast(pa.large_string())
    if len(texts) == 0:
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


@lru_cache(maxsize=4)
def _powers(length: int) -> tuple[np.ndarray, np.ndarray]:
    """The powers of the factor from 0 to ``length``, and of its inverse."""
    out = []
    for factor in (int(_BYTE_FACTOR), pow(int(_BYTE_FACTOR), -1, 2**64)):
        powers = np.full(length + 1, factor, np.uint64)
        powers[0] = 1
        out.append(np.multiply.accumulate(powers))
    return out[0], out[1]


def _word_hashes(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each word of ``data`` begins, and its hash. Works through long data by parts."""
    begins, hashes, at = [np.zeros(0, np.int64)], [np.zeros(0, np.uint64)], 0
    while at < len(data):
        size = BLOCK_BYTES
        while at + size < len(data) and not _IS_SPACE[data[at : at + size]].any():
            size *= 2  # one word fills the part
        part = data[at : at + size]
        if at + size < len(data):
            part = part[: np.flatnonzero(_IS_SPACE[part])[-1] + 1]
        space = _IS_SPACE[part]
        edge = np.flatnonzero(np.diff(np.concatenate(([True], space, [True])).view(np.int8)))
        begin, end = edge[::2], edge[1::2]
        # Prefix sums of value * factor**position; a difference over a word, moved back to position 0.
        powers, inverse = _powers(BLOCK_BYTES if len(part) <= BLOCK_BYTES else len(part))
        sums = np.zeros(len(part) + 1, np.uint64)
        np.cumsum(_BYTE_VALUE[_LOWER[part]] * powers[: len(part)], out=sums[1:])
        begins.append(begin + at)
        hashes.append(mixed((sums[end] - sums[begin]) * inverse[begin] + (end - begin).astype(np.uint64)))
        at += len(part)
    return np.concatenate(begins), np.concatenate(hashes)


def _blocks(offsets: np.ndarray) -> Iterator[tuple[int, int]]:
    """Runs of texts of about BLOCK_BYTES, one text at least."""
    first = 0
    while first < len(offsets) - 1:
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + BLOCK_BYTES, "right")) - 1)
        yield first, last
        first = last


def shingle_sets(texts: pa.Array, words: int = WORDS) -> Iterator[np.ndarray]:
    """For each text the sorted distinct hashes of its runs of ``words`` words.

    A text with fewer words has one shingle, all its words; one without words or null has none.
    """
    data, offsets = text_bytes(texts)
    for first, last in _blocks(offsets):
        part = data[offsets[first] : offsets[last]]
        # Texts are parted by a space, so that no word runs on into the next text.
        starts = offsets[first : last + 1] - offsets[first] + np.arange(last - first + 1)
        spaced = np.full(starts[-1], 0x20, np.uint8)
        keep = np.ones(starts[-1], bool)
        keep[starts[1:] - 1] = False
        spaced[keep] = part
        begin, word = _word_hashes(spaced)
        bounds = np.searchsorted(begin, starts)
        runs = np.zeros(max(0, len(word) - words + 1), np.uint64)
        for k in range(words):
            runs = runs * _WORD_FACTOR + word[k : k + len(runs)]
        runs = mixed(runs)
        for a, b in zip(bounds[:-1], bounds[1:]):
            if b - a >= words:
                yield np.unique(runs[a : b - words + 1])
            elif b > a:
                whole = np.array([b - a], np.uint64)
                for w in range(a, b):
                    whole = whole * _WORD_FACTOR + word[w : w + 1]
                yield mixed(whole)
            else:
                yield np.zeros(0, np.uint64)

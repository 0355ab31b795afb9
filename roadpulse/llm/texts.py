"""Words of Arrow text columns as NumPy arrays of byte positions and hashes.

An Arrow text column is one byte buffer with offsets. Working on that buffer
handles every word of many texts per NumPy call, so the text operators spend
nanoseconds per byte instead of a Python call per word. All word classes used
here are sets of ASCII characters or their complement, so testing single UTF-8
bytes is the same as testing characters.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Texts are worked on in runs of about this many bytes, which bounds the memory
# of the arrays beside them; a longer text makes a run of its own.
SLICE_BYTES = 1 << 20

# A-Z to a-z; every other byte stays.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A") : ord("Z") + 1] += 32

# Everything but white space (space, tab, line feed, vertical tab, form feed, carriage return).
NOT_SPACE = np.ones(256, dtype=bool)
NOT_SPACE[[0x20, *range(0x09, 0x0E)]] = False

# Digits, lower-case letters and everything beyond ASCII.
WORD_CHARACTERS = np.zeros(256, dtype=bool)
WORD_CHARACTERS[ord("0") : ord("9") + 1] = True
WORD_CHARACTERS[ord("a") : ord("z") + 1] = True
WORD_CHARACTERS[0x80:] = True

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_BYTE_VALUES = np.random.default_rng(20240101).integers(1, 1 << 63, 256, dtype=np.uint64)


class Texts(NamedTuple):
    """Consecutive texts: text i is data[offsets[i]:offsets[i + 1]]."""

    data: np.ndarray
    offsets: np.ndarray


class Words(NamedTuple):
    """Word j is data[starts[j]:ends[j]]; text i has the words first[i]:first[i + 1]."""

    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray


def text_slices(column: pa.Array, lower: bool = True, max_bytes: int = SLICE_BYTES) -> Iterator[Texts]:
    """The column's texts in order, nulls as empty texts, in runs of about max_bytes."""
    column = pc.fill_null(column, "").cast(pa.large_string())
    if not len(column):
        return
    offsets = np.frombuffer(column.buffers()[1], np.int64, len(column) + 1, 8 * column.offset)
    data = np.frombuffer(column.buffers()[2] or b"", np.uint8)
    at = 0
    while at < len(column):
        end = max(at + 1, int(np.searchsorted(offsets, offsets[at] + max_bytes, "right")) - 1)
        part = data[offsets[at] : offsets[end]]
        yield Texts(LOWER[part] if lower else part, offsets[at : end + 1] - offsets[at])
        at = end


def find_words(texts: Texts, characters: np.ndarray) -> Words:
    """The longest runs of the given characters; a run never crosses from one text to the next."""
    inside = characters[texts.data]
    before, after = np.zeros_like(inside), np.zeros_like(inside)
    before[1:], after[:-1] = inside[:-1], inside[1:]
    begins, stops = texts.offsets[:-1], texts.offsets[1:]
    before[begins[begins < len(inside)]] = False
    after[stops[stops > 0] - 1] = False
    starts = np.flatnonzero(inside & ~before)
    return Words(starts, np.flatnonzero(inside & ~after) + 1, np.searchsorted(starts, texts.offsets))


def powers(base: int, n: int) -> np.ndarray:
    """base ** 0 .. base ** (n - 1), modulo 2 ** 64."""
    out = np.full(max(n, 1), base, dtype=np.uint64)
    out[0] = 1
    return np.cumprod(out, dtype=np.uint64)


class Hasher:
    """64-bit polynomial hashes of spans of an array, from one running sum over it."""

    def __init__(self) -> None:
        self._up = self._down = np.ones(1, dtype=np.uint64)

    def spans(self, values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """A hash of values[start:end] for each pair; equal spans hash alike wherever they stand."""
        if len(values) >= len(self._up):
            self._up, self._down = powers(_BASE, len(values) + 1), powers(_INVERSE, len(values) + 1)
        sums = np.zeros(len(values) + 1, dtype=np.uint64)
        np.cumsum(values * self._up[: len(values)], out=sums[1:])
        return mix((sums[ends] - sums[starts]) * self._down[starts])

    def words(self, texts: Texts, words: Words) -> np.ndarray:
        """A hash of each word's bytes."""
        return self.spans(_BYTE_VALUES[texts.data], words.starts, words.ends)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the information of every bit over all 64 bits, one to one."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))

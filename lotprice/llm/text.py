"""Whole Arrow columns of texts as byte arrays: words, lines and their hashes.

Everything here works on the concatenated UTF-8 bytes of many texts at once,
so the cost is a few array passes per byte instead of Python objects per word.
A word is a run of bytes other than space and 0x09-0x0D.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 19
SLICE_ROWS = 2048

IS_SPACE = np.zeros(256, bool)
IS_SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True

_STEP = 0x9E3779B97F4A7C15
_BYTE_VALUES = np.random.default_rng(20240607).integers(1, 2**63, 256, dtype=np.uint64)
_LOWER = np.arange(256)
_LOWER[65:91] += 32
EXACT = _BYTE_VALUES
CASELESS = _BYTE_VALUES[_LOWER]  # A-Z hash as a-z


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values over all bits (one-to-one)."""
    values = (values ^ (values >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(32))


@lru_cache(maxsize=2)
def _power_table(length: int) -> tuple[np.ndarray, np.ndarray]:
    tables = []
    for base in (_STEP, pow(_STEP, -1, 2**64)):
        table = np.full(length, base, np.uint64)
        table[0] = 1
        tables.append(np.cumprod(table, dtype=np.uint64))
    return tables[0], tables[1]


def _powers(length: int) -> tuple[np.ndarray, np.ndarray]:
    return _power_table(1 << max(length, SLICE_BYTES).bit_length())


@dataclass
class Texts:
    """Consecutive texts: their bytes, and the offset of each text's start
    followed by the end of the last."""

    data: np.ndarray
    bounds: np.ndarray

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def prefix(self, byte_values: np.ndarray) -> np.ndarray:
        """Running sums from which the hash of any span follows."""
        total = np.zeros(len(self.data) + 1, np.uint64)
        np.cumsum(byte_values[self.data] * _powers(len(self.data))[0][: len(self.data)], out=total[1:])
        return total

    def spans(self, total: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """64-bit hashes of the bytes from each start up to its end."""
        return mix((total[ends] - total[starts]) * _powers(len(self.data))[1][starts])

    def runs(self, inside: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Starts and ends of the runs of marked bytes, cut at text borders,
        and for each text the index of its first run (then their number)."""
        edges = np.zeros(len(inside) + 1, bool)
        edges[self.bounds] = True
        before = np.zeros(len(inside), bool)
        before[1:] = inside[:-1]
        starts = np.flatnonzero(inside & (~before | edges[:-1]))
        after = np.zeros(len(inside), bool)
        after[:-1] = inside[1:]
        ends = np.flatnonzero(inside & (~after | edges[1:])) + 1
        return starts, ends, np.searchsorted(starts, self.bounds)

    def words(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        return self.runs(~IS_SPACE[self.data])

    def counts(self, marked: np.ndarray) -> np.ndarray:
        """Marked bytes in each text."""
        total = np.zeros(len(marked) + 1, np.int64)
        np.cumsum(marked, out=total[1:])
        return np.diff(total[self.bounds])


def slices(column: pa.Array, limit: int = SLICE_BYTES, rows: int = SLICE_ROWS) -> Iterator[Texts]:
    """Cut a column of texts (null counts as empty) into slices of about
    ``limit`` bytes and at most ``rows`` texts. A text is never cut, so a longer
    one is a slice alone."""
    if len(column) == 0:
        return
    column = pc.fill_null(column.cast(pa.large_string()), "")
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, np.int64)[column.offset: column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    first = 0
    while first < len(column):
        last = int(np.searchsorted(bounds, bounds[first] + limit, "right")) - 1
        last = min(max(last, first + 1), first + rows, len(column))
        yield Texts(data[bounds[first]: bounds[last]], bounds[first: last + 1] - bounds[first])
        first = last


def text_of(texts: Texts, row: int) -> bytes:
    return texts.data[texts.bounds[row]: texts.bounds[row + 1]].tobytes()

"""Text columns as flat UTF-8 byte arrays, so numpy can work on many documents at once."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Texts are worked on in groups of about this many bytes, which keeps arrays in the CPU cache.
CHUNK_BYTES = 1 << 20

#: Bytes that separate words: space and the control characters tab to carriage return.
WHITE = np.zeros(256, bool)
WHITE[[0x20, *range(0x09, 0x0E)]] = True

#: Maps A-Z to a-z and every other byte to itself.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A") : ord("Z") + 1] += 32


def flat_utf8(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(bytes of all rows back to back, row boundaries); a null counts as an empty text."""
    column = pc.fill_null(column.cast(pa.large_string()), "")
    _, offsets, data = column.buffers()
    if len(column) == 0 or data is None:
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    bounds = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    return np.frombuffer(data, np.uint8)[bounds[0] : bounds[-1]], bounds - bounds[0]


def chunks(column: pa.Array, limit: int = CHUNK_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Consecutive rows of about ``limit`` bytes: first row, end row, their bytes, boundaries.

    A longer text is a chunk of its own; no text is ever cut.
    """
    data, bounds = flat_utf8(column)
    first = 0
    while first < len(column):
        end = max(first + 1, int(np.searchsorted(bounds, bounds[first] + limit, "right")) - 1)
        yield first, end, data[bounds[first] : bounds[end]], bounds[first : end + 1] - bounds[first]
        first = end


def word_spans(inside: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and row of each maximal run of ``inside`` bytes that lies within one row."""
    edge = np.zeros(len(inside) + 1, bool)
    edge[bounds] = True
    before = np.concatenate(([False], inside[:-1])) if len(inside) else inside
    after = np.concatenate((inside[1:], [False])) if len(inside) else inside
    starts = np.flatnonzero(inside & (~before | edge[:-1]))
    ends = np.flatnonzero(inside & (~after | edge[1:])) + 1
    return starts, ends, np.searchsorted(bounds, starts, "right") - 1


class SpanHasher:
    """64-bit hashes of any byte spans of one buffer, each in constant time.

    A polynomial over random per-byte values, from prefix sums; equal spans hash equally
    wherever they stand.
    """

    BASE = 0x9E3779B97F4A7C15 | 5
    MIX = np.uint64(0xFF51AFD7ED558CCD)

    def __init__(self) -> None:
        self.values = np.random.default_rng(20240501).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
        self.size = 0

    def load(self, data: np.ndarray) -> SpanHasher:
        if len(data) >= self.size:
            self.size = len(data) + 1
            inverse = pow(self.BASE, -1, 2**64)
            steps = np.ones((2, self.size + 1), np.uint64)
            steps[:, 1:] = np.array([[self.BASE], [inverse]], np.uint64)
            self.powers, self.inverses = np.cumprod(steps, axis=1, dtype=np.uint64)
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(self.values[data] * self.inverses[: len(data)], out=self.sums[1:])
        return self

    def spans(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        h = (self.sums[ends] - self.sums[starts]) * self.powers[starts]
        h ^= h >> np.uint64(32)
        h *= self.MIX
        return h ^ (h >> np.uint64(29))

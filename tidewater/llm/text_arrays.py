"""Words of whole Arrow text columns as numpy arrays.

The texts of a batch are handled in runs of bounded size.  Each run is one
byte array; a table of 256 entries says which bytes belong to words, and the
hash of every word comes from a running sum of byte codes times powers of an
odd base, so no Python object is made per word.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

#: Bytes of text worked on at once; each takes some 100 bytes of memory meanwhile.
RUN_BYTES = 1 << 19
BASE = 0x9E3779B97F4A7C15

NOT_SPACE = np.ones(256, bool)
NOT_SPACE[[0x20, *range(0x09, 0x0E)]] = False

LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread the information of 64-bit integers over all their bits."""
    x = np.asarray(x, np.uint64)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


BYTE_CODES = mixed(np.arange(1, 257))
_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def _powers_to(n: int) -> list[np.ndarray]:
    """Powers of the base and of its inverse modulo 2**64, for exponents below ``n`` at least."""
    if len(_powers[0]) < n:
        size = max(n, RUN_BYTES + 1)
        for k, base in enumerate((BASE, pow(BASE, -1, 1 << 64))):
            steps = np.full(size, base, np.uint64)
            steps[0] = 1
            _powers[k] = np.multiply.accumulate(steps)
    return _powers


@dataclass
class Run:
    """Some neighbouring texts of a column: rows ``first`` to ``last`` (exclusive)."""

    first: int
    last: int
    data: np.ndarray
    bounds: np.ndarray

    def words(self, word_bytes: np.ndarray = NOT_SPACE, lower: bool = True) -> Words:
        data = LOWER[self.data] if lower else self.data
        inside = word_bytes[data]
        begins, ends = inside.copy(), inside.copy()
        begins[1:] &= ~inside[:-1]
        ends[:-1] &= ~inside[1:]
        full = self.bounds[:-1][self.bounds[:-1] < self.bounds[1:]]
        begins[full] = inside[full]
        last = self.bounds[1:][self.bounds[:-1] < self.bounds[1:]] - 1
        ends[last] = inside[last]
        starts = np.flatnonzero(begins)
        return Words(data, starts, np.flatnonzero(ends) + 1, np.searchsorted(starts, self.bounds))

    def per_text(self, marks: np.ndarray) -> np.ndarray:
        """Number of marked bytes in each text."""
        return np.diff(np.concatenate([[0], np.cumsum(marks, dtype=np.int64)])[self.bounds])


@dataclass
class Words:
    """Words of a run: byte ranges, and where each text's words begin (one entry more than texts)."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray

    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def texts(self) -> np.ndarray:
        """For each word, the number of its text in the run."""
        return np.repeat(np.arange(len(self.first) - 1), self.counts())

    def hashes(self) -> np.ndarray:
        powers, inverse = _powers_to(len(self.data) + 1)
        sums = np.zeros(len(self.data) + 1, np.uint64)
        np.take(BYTE_CODES, self.data, out=sums[1:])
        sums[1:] *= powers[: len(self.data)]
        np.cumsum(sums, out=sums)
        return mixed((sums[self.ends] - sums[self.starts]) * inverse[self.starts])

    def string(self, k: int) -> str:
        return self.data[self.starts[k] : self.ends[k]].tobytes().decode("utf-8", "replace")


def windows(codes: np.ndarray, first: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash of each window of ``size`` words inside one text, and the word it starts at."""
    n = len(codes) - size + 1
    if n <= 0:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    hashed = np.zeros(n, np.uint64)
    for k in range(size):
        hashed = mixed(hashed * np.uint64(BASE) + codes[k : k + n])
    left = np.repeat(first[1:], np.diff(first))[:n] - np.arange(n)
    at = np.flatnonzero(left >= size)
    return hashed[at], at


def runs(column: pa.Array, run_bytes: int = RUN_BYTES) -> Iterator[Run]:
    """Cut a text column into runs of about ``run_bytes``; a longer text is a run of its own. Null is empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_string()).fill_null("")
    if not len(column):
        return
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    first = 0
    while first < len(column):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + run_bytes, "right")) - 1)
        yield Run(first, last, data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first])
        first = last

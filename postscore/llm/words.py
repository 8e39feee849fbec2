"""Words, shingles and hashes of whole Arrow text columns, as flat numpy arrays.

A batch of texts is cut into slices of half a megabyte (a longer text is a slice
of its own), and each slice is split into words at once: every byte is looked up
in a 256-entry table that lower-cases A-Z and marks separators as 0.  All
separators are ASCII, so working on UTF-8 bytes gives the same words as working
on characters.  A null text has no words.

Hashes are 64-bit.  A word's hash comes from prefix sums of a polynomial over the
slice, so it costs the same for any length; two different words share a hash with
a chance of about 2**-64.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

SLICE_BYTES = 500_000

_U = np.uint64
_BASE = 0x9E3779B97F4A7C15 | 1
_BYTE_CODES = np.random.default_rng(20240501).integers(1, 2**63, 256, dtype=np.uint64) * _U(2) + _U(1)
_STEP = [_U(int(x) | 1) for x in np.random.default_rng(7).integers(1, 2**63, 64, dtype=np.uint64)]


def byte_table(separators: bytes, lower: bool = True) -> np.ndarray:
    """Lookup table: separators become 0, A-Z lower case if asked, other bytes themselves.

    A byte 0 that is no separator takes the code that a separator has left free.
    """
    every = bytes(range(256))
    table = np.frombuffer(every.lower() if lower else every, np.uint8).copy()
    table[0] = separators[0]
    table[list(separators)] = 0
    return table


#: Words are runs of anything but space and the ASCII controls 9 to 13.
SPACED = byte_table(bytes([0x20, *range(0x09, 0x0E)]))
#: Words are runs of ASCII letters and digits and of all characters beyond ASCII.
ALNUM = byte_table(bytes(x for x in range(128) if not chr(x).isalnum()))


def mix(x: np.ndarray) -> np.ndarray:
    """A bijective scrambling of 64-bit values, so that equal sums need equal parts."""
    x = x ^ (x >> _U(30))
    x = x * _U(0xBF58476D1CE4E5B9)
    x ^= x >> _U(27)
    x *= _U(0x94D049BB133111EB)
    x ^= x >> _U(31)
    return x


class _Powers:
    """Powers of the polynomial's base and of its inverse, grown on demand."""

    def __init__(self) -> None:
        self.up = self.down = np.ones(0, np.uint64)

    def upto(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) < n:
            size = max(n, SLICE_BYTES + 1)
            self.up, self.down = (
                np.multiply.accumulate(np.concatenate([[_U(1)], np.full(size - 1, b, np.uint64)]))
                for b in (_BASE, pow(_BASE, -1, 2**64))
            )
        up, down = self.up[:n], self.down[:n]
        if len(self.up) > 4 * SLICE_BYTES:  # one very long text: don't keep its tables
            self.up = self.down = np.ones(0, np.uint64)
        return up, down


_powers = _Powers()


@dataclass
class Slice:
    """Some consecutive texts: ``rows`` within the batch, their bytes, and where each text starts."""

    rows: slice
    data: np.ndarray
    bounds: np.ndarray

    def sums(self, codes: np.ndarray) -> np.ndarray:
        """Prefix sums of the polynomial over ``codes`` (one byte code for each byte)."""
        up, _ = _powers.upto(len(codes) + 1)
        out = np.zeros(len(codes) + 1, np.uint64)
        np.cumsum(_BYTE_CODES[codes] * up[: len(codes)], out=out[1:])
        return out


def span_hashes(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hashes of byte spans, from prefix sums; equal spans have equal hashes anywhere."""
    _, down = _powers.upto(len(sums))
    return mix((sums[ends] - sums[starts]) * down[starts] + (ends - starts).astype(np.uint64))


def slices(texts: pa.Array, limit: int = SLICE_BYTES) -> Iterator[Slice]:
    """Cut a string column into slices of about ``limit`` bytes, keeping texts whole."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.cast(pa.large_string())
    if texts.null_count:
        texts = texts.fill_null("")
    if not len(texts):
        return
    bounds = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    buffer = texts.buffers()[2]
    data = np.frombuffer(buffer, np.uint8) if buffer is not None else np.zeros(0, np.uint8)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(bounds, bounds[first] + limit, "right")) - 1)
        yield Slice(slice(first, last), data[bounds[first] : bounds[last]], bounds[first : last + 1] - bounds[first])
        first = last


@dataclass
class Words:
    """Words of a slice: byte ``starts`` and ``ends``, ``hashes``, and the first word of each text in ``bounds``."""

    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    bounds: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)


def words(part: Slice, table: np.ndarray, kinds: np.ndarray | None = None) -> Words:
    """Words of a slice; with ``kinds``, they also end between two bytes of different kinds that aren't 0."""
    codes = table[part.data]
    inside = codes != 0
    n = len(codes)
    if not n:
        none = np.zeros(0, np.int64)
        return Words(none, none, np.zeros(0, np.uint64), np.zeros(len(part.bounds), np.int64))
    starts, ends = inside.copy(), inside.copy()
    starts[1:] &= ~inside[:-1]
    ends[:-1] &= ~inside[1:]
    if kinds is not None:
        kind = kinds[part.data]
        cut = np.flatnonzero((kind[1:] != kind[:-1]) & (kind[1:] != 0) & (kind[:-1] != 0))
        starts[cut + 1] = ends[cut] = True
    edges = part.bounds[(part.bounds > 0) & (part.bounds < n)]
    starts[edges] = inside[edges]
    ends[edges - 1] = inside[edges - 1]
    starts, ends = np.flatnonzero(starts), np.flatnonzero(ends) + 1
    return Words(starts, ends, span_hashes(part.sums(codes), starts, ends), np.searchsorted(starts, part.bounds))


def runs(hashes: np.ndarray, length: int) -> np.ndarray:
    """Hash of the ``length`` values from each position on, as if the values had no end of text.

    The last ``length - 1`` positions have no full run and are left out.
    """
    n = len(hashes) - length + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    out = hashes[:n] * _STEP[0]
    for j in range(1, length):
        out += hashes[j : j + n] * _STEP[j]
    return mix(out)


def run_starts(bounds: np.ndarray, length: int) -> np.ndarray:
    """Positions from which ``length`` words follow within the same text."""
    total = int(bounds[-1])
    left = np.repeat(bounds[1:], np.diff(bounds)) - np.arange(total)
    return np.flatnonzero(left >= length)


@dataclass
class Sets:
    """Distinct values of each text, ascending: text i owns ``values[bounds[i]:bounds[i + 1]]``."""

    values: np.ndarray
    bounds: np.ndarray

    def __getitem__(self, i: int) -> np.ndarray:
        return self.values[self.bounds[i] : self.bounds[i + 1]]

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.bounds)


def shingle_sets(found: Words, length: int) -> Sets:
    """Distinct ``length``-word shingles of each text; a shorter text is one shingle, an empty one none."""
    counts = found.counts
    at = run_starts(found.bounds, length)
    hashes = runs(found.hashes, length)[at]
    bounds = np.concatenate([[0], np.cumsum(np.maximum(counts - length + 1, 0))])
    short = np.flatnonzero((counts > 0) & (counts < length))
    if len(short):
        whole = np.zeros(len(short), np.uint64)
        for j in range(length - 1):
            has = counts[short] > j
            whole[has] += found.hashes[found.bounds[short[has]] + j] * _STEP[j]
        hashes = np.insert(hashes, bounds[short], mix(whole))
        extra = np.zeros(len(counts), np.int64)
        extra[short] = 1
        bounds = bounds + np.concatenate([[0], np.cumsum(extra)])
    for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
        if b - a > 1:
            hashes[a:b].sort()
    new = np.ones(len(hashes), bool)
    new[1:] = hashes[1:] != hashes[:-1]
    new[bounds[:-1][bounds[:-1] < len(hashes)]] = True
    return Sets(hashes[new], np.concatenate([[0], np.cumsum(new)])[bounds])

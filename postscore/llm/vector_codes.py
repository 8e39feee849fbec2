"""Short codes for embeddings: each part of a vector is replaced by the number of a like part.

A vector is cut into equal parts, and each part position has a codebook of a few entries,
learned over all vectors.  Everything is counted in whole numbers, so codes don't depend on
how Spark deals out the rows.

The nearest entry is found by sums.  Two parts whose components add up to sums that are a gap
apart are at least gap**2 / dimension away from each other (squared), so entries are sorted by
sum and visited outwards from the part's own sum, until the next gap alone says that all
further entries are worse than the best one seen.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

PARTS = 8
ENTRIES = 16
ROUNDS = 6
#: Steps in which a component is counted.
SCALE = 4096

_FAR = 1 << 31


def _usable(vector: Column) -> Column:
    """Whether the vector has components, none of them null, NaN or infinite."""
    return (F.size(vector) > 0) & F.forall(vector, lambda x: F.abs(x) < float("inf"))


def _parts(vectors: pa.Array, parts: int) -> np.ndarray:
    """Whole numbers by vector, part and place within the part."""
    flat = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    size = len(flat) // len(vectors)
    if size % parts or (np.diff(vectors.offsets.to_numpy()) != size).any():
        raise ValueError(f"vectors must all have one length, a multiple of {parts}")
    whole = np.floor(flat * SCALE)
    if np.abs(whole).max() * 2 * size >= _FAR:
        raise ValueError(f"components must stay below {_FAR // (2 * size * SCALE)}")
    return whole.astype(np.int64).reshape(len(vectors), parts, size // parts)


def nearest(values: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number of the entry nearest to each row of ``values``, ties to the lower, and its squared distance."""
    number = np.argsort(entries.sum(1), kind="stable")
    # A sum out of reach at either end stops the search there.
    sums = np.concatenate([[-_FAR], entries.sum(1)[number], [_FAR]])
    own, size = values.sum(1), values.shape[1]
    above = np.searchsorted(sums, own)
    below = above - 1
    best, found = np.full(len(values), _FAR**2 // size), np.full(len(values), len(entries))
    left = np.arange(len(values))
    for _ in entries:
        down = own[left] - sums[below[left]] <= sums[above[left]] - own[left]
        place = np.where(down, below[left], above[left])
        gap = np.abs(own[left] - sums[place])
        go = (gap**2 <= best[left] * size) & (place > 0) & (place <= len(entries))
        left, down, entry = left[go], down[go], number[place[go] - 1]
        if not len(left):
            break
        distance = ((values[left] - entries[entry]) ** 2).sum(1)
        better = (distance < best[left]) | ((distance == best[left]) & (entry < found[left]))
        best[left[better]], found[left[better]] = distance[better], entry[better]
        below[left[down]] -= 1
        above[left[~down]] += 1
    return found, best


def _sums(books: np.ndarray):
    """Components summed over the parts nearest to each entry, and last their count, by flat place."""
    parts, entries, size = books.shape

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((parts, entries, size + 1), np.int64)
        for batch in batches:
            if len(batch):
                values = _parts(batch[0], parts)
                for p in range(parts):
                    entry, _ = nearest(values[:, p], books[p])
                    np.add.at(total[p], entry, np.pad(values[:, p], ((0, 0), (0, 1)), constant_values=1))
        place = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(place), pa.array(total.ravel()[place])], ["place", "total"])

    return run


def learn_codebooks(
    rows: DataFrame, id_col: str, vector_col: str, parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS
) -> np.ndarray:
    """Codebooks as whole numbers by part, entry and place, learned over all vectors of ``rows``.

    They start as the parts of the vectors with the ``entries`` least ids (of fewer vectors, there
    are fewer entries).  Each round gives every part to its nearest entry and moves each entry to
    the mean of its parts, rounded down; an entry without parts stays.  Rows whose vector is null,
    empty or holds a null, NaN or infinite component take no part.  Without any vector the result
    is empty.  Vectors of different lengths are an error.
    """
    vectors = rows.select(F.col(id_col).alias("id"), F.col(vector_col).alias("vector")).where(_usable(F.col("vector")))
    first = [r["vector"] for r in vectors.orderBy(F.col("id").asc_nulls_last(), "vector").limit(entries).collect()]
    if not first:
        return np.zeros((parts, 0, 0), np.int64)
    books = _parts(pa.array(first, pa.list_(pa.float64())), parts).swapaxes(0, 1)
    for _ in range(rounds):
        sums = vectors.select("vector").mapInArrow(_sums(books), "place bigint, total bigint")
        total = np.zeros((parts, len(first), books.shape[2] + 1), np.int64)
        for place, value in sums.groupBy("place").agg(F.sum("total")).collect():
            total.ravel()[place] = value
        count = total[:, :, -1:]
        books = np.where(count > 0, total[:, :, :-1] // np.maximum(count, 1), books)
    return books


def encode(rows: DataFrame, books: np.ndarray, vector_col: str, keep: Sequence[str]) -> DataFrame:
    """The columns ``keep`` of every usable vector, its ``code`` and ``error``.

    ``code`` has two hexadecimal digits for each part, the number of its nearest entry; ``error``
    is the squared distance between the vector and what its code stands for, in whole steps.
    Rows that repeat keep their repeats.  Columns named code or error can't be kept.
    """
    parts, entries, _ = books.shape

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                values = _parts(batch[-1], parts)
                found = [nearest(values[:, p], books[p]) for p in range(parts)]
                digits = np.stack([f for f, _ in found], 1).astype(np.uint8)
                codes = [row.tobytes().hex() for row in digits]
                error = np.sum([e for _, e in found], 0)
                yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(codes), pa.array(error)], [*keep, "code", "error"])

    if entries > 256:
        raise ValueError("a code has room for 256 entries")
    kept = rows.select(*keep, F.col(vector_col).alias("vector")).where(_usable(F.col("vector")))
    added = [T.StructField("code", T.StringType()), T.StructField("error", T.LongType())]
    return kept.mapInArrow(run, T.StructType([*kept.schema.fields[:-1], *added]))


def restore(codes: Sequence[str], books: np.ndarray) -> np.ndarray:
    """The vectors that codes stand for, one row each."""
    digits = np.frombuffer(bytes.fromhex("".join(codes)), np.uint8).reshape(len(codes), len(books))
    # A whole number stands for the step above it; its middle is the best guess.
    return np.concatenate([(books[p][digits[:, p]] + 0.5) / SCALE for p in range(len(books))], 1)

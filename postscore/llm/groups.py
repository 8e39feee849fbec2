"""Rows of a DataFrame handed to Python group by group, with bounded memory."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def whole_groups(batches: Iterable[pa.RecordBatch], keys: list[str]) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Tables of whole groups from batches sorted by ``keys`` (integers, not null), and where each group starts.

    Only the group that a batch cuts is carried over to the next one.
    """
    held: pa.Table | None = None
    for batch in batches:
        table = pa.Table.from_batches([batch])
        held = table if held is None else pa.concat_tables([held, table])
        if len(held):
            starts = _starts(held, keys)
            if starts[-1]:
                yield held.slice(0, starts[-1]), starts
                held = held.slice(starts[-1])
    if held is not None and len(held):
        yield held, np.append(_starts(held, keys), len(held))


def _starts(table: pa.Table, keys: list[str]) -> np.ndarray:
    new = np.zeros(len(table), bool)
    new[0] = True
    for k in keys:
        values = table[k].to_numpy()
        new[1:] |= values[1:] != values[:-1]
    return np.flatnonzero(new)


def map_groups(
    rows: DataFrame, keys: list[str], function: Callable[[pa.Table, np.ndarray], Iterable[pa.RecordBatch]], schema: str
) -> DataFrame:
    """Apply ``function`` to tables of whole groups; it gets a table and its groups' bounds."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, bounds in whole_groups(batches, keys):
            yield from function(table, bounds)

    return rows.repartition(*keys).sortWithinPartitions(*keys).mapInArrow(run, schema)


#: Rows of a few numbers that every task may be sent, at most.
SENT_ROWS = 200_000
#: Bits for each key, and most bits in all, of the bitmap that tells which texts may have a partner.
BITS = 16
MOST_BITS = 1 << 28


def _may_match(texts: DataFrame, rows: DataFrame, on: str, n: int) -> DataFrame:
    """``texts`` with the column ``may``: false only where no row of ``rows`` has the same ``on``."""
    bits = min(BITS * n, MOST_BITS)
    place = F.pmod(F.xxhash64(on), F.lit(bits))
    found = rows.where(F.col(on).isNotNull()).select(place.alias("place"))
    maps = found.groupBy(F.bitmap_bucket_number("place").alias("bucket")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("place")).alias("bitmap")
    )
    at = F.bitmap_bit_position(place)
    byte = F.conv(F.hex(F.substring("bitmap", (F.shiftright(at, 3) + 1).cast("int"), F.lit(1))), 16, 10).cast("int")
    may = F.coalesce(byte.bitwiseAND(F.element_at(F.array(*(F.lit(1 << i) for i in range(8))), (at % 8 + 1).cast("int"))) != 0, F.lit(False))
    marked = texts.withColumn("bucket", F.bitmap_bucket_number(place)).join(F.broadcast(maps), "bucket", "left")
    return marked.select(*texts.columns, may.alias("may"))


def join_few(texts: DataFrame, rows: DataFrame, on: str, how: str = "inner") -> DataFrame:
    """Join texts with checkpointed narrow ``rows``; ``how`` is inner, left, left_semi or left_anti.

    Few rows are sent to the texts.  Of more, a bitmap of their keys is sent, and only texts
    that may have a partner are shuffled.
    """
    n = rows.count()
    if n <= SENT_ROWS:
        return texts.join(F.broadcast(rows), on, how)
    marked = _may_match(texts, rows, on, n)
    joined = marked.where("may").drop("may").join(rows, on, how)
    if how in ("inner", "left_semi"):
        return joined
    return joined.unionByName(marked.where("not may").drop("may"), allowMissingColumns=True)


class Sets:
    """Disjoint sets over 0..n-1; the root of a set is its least member."""

    def __init__(self, n: int) -> None:
        self.above = list(range(n))

    def find(self, i: int) -> int:
        above = self.above
        while above[i] != i:
            above[i] = above[above[i]]
            i = above[i]
        return i

    def join(self, i: int, j: int) -> None:
        i, j = self.find(i), self.find(j)
        self.above[max(i, j)] = min(i, j)

    def roots(self) -> np.ndarray:
        return np.array([self.find(i) for i in range(len(self.above))], np.int64)

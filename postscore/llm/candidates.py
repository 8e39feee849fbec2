"""Candidate blocks: groups of items outside which no item has a partner.

Each item brings keys such that any two partners share at least one.  Items
joined through shared keys, directly or in chains, form a block, so every pair
worth comparing lies within one block and each item travels to one place only.
There, ``key_runs`` tells which items of the block share a key themselves.

Keys meet in hash ranges.  Before the shuffle a task keeps one item for each key
it has seen and records the others as links to it, so a key that a third of all
items share costs one entry for each task, not one for each item.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postscore.llm.words import mix

#: UTF-8 bytes of text whose keys one task gathers, about.
RANGE_BYTES = 32_000_000

#: Keys a task gathers before it sends them on (16 bytes each).
HELD_KEYS = 500_000

PACKED = "part int, kind int, a binary, b binary, c binary"
_U = np.uint64


def _same_key(keys: np.ndarray, items: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sort by key; returns the sorted keys and items, and where a key is new."""
    order = np.argsort(keys)
    keys, items = keys[order], items[order]
    new = np.ones(len(keys), bool)
    new[1:] = keys[1:] != keys[:-1]
    return keys, items, new


def _links(items: np.ndarray, new: np.ndarray) -> np.ndarray:
    """Distinct (item, previous item of the same key) pairs of different items."""
    again = np.flatnonzero(~new)
    pairs = np.stack([items[again], items[again - 1]], 1)
    pairs = pairs[pairs[:, 0] != pairs[:, 1]]
    pairs.sort(axis=1)
    return np.unique(pairs, axis=0) if len(pairs) else pairs


class KeySender:
    """Collects keys and facts about items in a map task and packs them into rows for ``meet``."""

    def __init__(self, parts: int) -> None:
        self.parts, self.keys, self.items, self.facts, self.held = parts, [], [], [], 0

    def add(self, keys: np.ndarray, items: np.ndarray) -> None:
        self.keys.append(keys)
        self.items.append(items)
        self.held += len(keys)

    def tell(self, a: np.ndarray, b: np.ndarray, c: np.ndarray) -> None:
        """A row (a, b, c) for each item, passed on as it is."""
        self.facts.append((a, b, c))
        self.held += len(a)

    def rows(self, last: bool = False) -> Iterator[pa.RecordBatch]:
        if self.held < HELD_KEYS and not last or not self.held:
            return
        out: list[tuple] = []
        if self.facts:
            a, b, c = (np.concatenate(x) for x in zip(*self.facts))
            out.append((int(b[0]) % self.parts if len(b) else 0, 0, a.tobytes(), b.tobytes(), c.tobytes()))
        if self.keys:
            keys, items, new = _same_key(np.concatenate(self.keys), np.concatenate(self.items))
            links = _links(items, new)
            keys, items = keys[new], items[new]
            if len(links):
                out.append((int(links[0, 0]) % self.parts, 1, links[:, 0].tobytes(), links[:, 1].tobytes(), b""))
            part = ((keys >> _U(32)) * _U(self.parts)) >> _U(32)
            cuts = np.searchsorted(part, np.arange(self.parts + 1, dtype=np.uint64))
            for p in np.flatnonzero(np.diff(cuts)).tolist():
                at = slice(cuts[p], cuts[p + 1])
                out.append((p, 2, keys[at].tobytes(), items[at].tobytes(), b""))
        self.keys, self.items, self.facts, self.held = [], [], [], 0
        columns = list(zip(*out))
        kinds = [pa.int32(), pa.int32(), pa.binary(), pa.binary(), pa.binary()]
        yield pa.RecordBatch.from_arrays(
            [pa.array(c, k) for c, k in zip(columns, kinds)], ["part", "kind", "a", "b", "c"]
        )


def _met(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def batch(a: np.ndarray, b: np.ndarray, c: np.ndarray | None) -> pa.RecordBatch:
        c = pa.nulls(len(a), pa.int64()) if c is None else pa.array(c)
        return pa.RecordBatch.from_arrays([pa.array(a), pa.array(b), c], ["a", "b", "c"])

    keys, items = [], []
    for rows in batches:
        for kind, a, b, c in zip(*(rows[k].to_pylist() for k in ("kind", "a", "b", "c"))):
            if kind == 2:
                keys.append(np.frombuffer(a, np.uint64))
                items.append(np.frombuffer(b, np.int64))
            else:
                yield batch(np.frombuffer(a, np.int64), np.frombuffer(b, np.int64), None if kind else np.frombuffer(c, np.int64))
    if keys:
        _, items, new = _same_key(np.concatenate(keys), np.concatenate(items))
        links = _links(items, new)
        if len(links):
            yield batch(np.ascontiguousarray(links[:, 0]), np.ascontiguousarray(links[:, 1]), None)


def key_runs(keys: np.ndarray, rows: np.ndarray, group: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(rows, bounds): runs of two or more rows that share a key and are of one group.

    ``rows`` has a row for each key, and ``group`` a number for each row.  Rows that share several
    keys, and no others do, are one run.
    """
    if not len(keys):
        return rows, np.zeros(1, np.int64)
    keys = mix(keys ^ mix(group[rows].astype(np.uint64)))
    order = np.lexsort((rows, keys))
    keys, rows = keys[order], rows[order]
    starts = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
    sizes = np.diff(np.append(starts, len(keys)))
    _, first = np.unique(np.add.reduceat(mix(rows.astype(np.uint64) + _U(1)), starts), return_index=True)
    first = first[sizes[first] > 1]
    starts, sizes = starts[first], sizes[first]
    bounds = np.concatenate([[0], np.cumsum(sizes)])
    return rows[np.arange(bounds[-1]) + np.repeat(starts - bounds[:-1], sizes)], bounds


def hash_ranges(texts: DataFrame) -> int:
    """Number of hash ranges for the keys of all texts: as many as shuffles have partitions, and more for much text."""
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    return max(int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions")), -(-size // RANGE_BYTES))


def meet(packed: DataFrame, parts: int) -> DataFrame:
    """(a, b, c): the facts told, and links (c null) between items that share a key.

    Each task gathers one range of keys.
    """
    return packed.repartitionById(parts, "part").mapInArrow(_met, "a bigint, b bigint, c bigint")

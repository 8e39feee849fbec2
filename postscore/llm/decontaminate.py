"""Benchmark decontamination: winnowed k-gram fingerprints, joined and extended to whole windows.

A window is ``window`` consecutive words of a benchmark item.  Both sides keep the least
k-gram hash of every ``window - k + 1`` neighbouring k-grams; the choice depends on the
words alone, so two texts that share a whole window share a fingerprint.  Each
fingerprint found in a document is extended: the windows that could hold it are compared
with the items' windows.  An item of fewer words than ``window`` is one window, looked
up at every position by its own length.

The items are a query set: they are read in blocks of a bounded size, and each block's
windows go to every task.  Documents are neither shuffled nor gathered.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postscore.llm.words import _STEP, ALNUM, Words, mix, run_starts, runs, slices, words

WINDOW = 10
GRAM = 5
#: Bytes of item texts in one block.
BLOCK_BYTES = 16_000_000

HITS = "doc_id bigint, digest bigint, n_words bigint, spans array<struct<start:int,stop:int>>, items array<string>"


def winnow(found: Words, window: int, gram: int) -> tuple[np.ndarray, np.ndarray]:
    """(positions, hashes) of the k-grams that are the least of some full window."""
    grams = runs(found.hashes, gram)
    starts = run_starts(found.bounds, window)
    if not len(starts):
        return starts, np.zeros(0, np.uint64)
    width = window - gram + 1
    least = grams[starts]
    for j in range(1, width):
        least = np.minimum(least, grams[starts + j])
    chosen = np.zeros(len(grams), bool)
    for j in range(width):
        chosen[starts[grams[starts + j] == least] + j] = True
    at = np.flatnonzero(chosen)
    return at, grams[at]


def _in(values: np.ndarray, table: np.ndarray) -> np.ndarray:
    """Where ``values`` occur in the ascending ``table``."""
    if not len(table) or not len(values):
        return np.zeros(len(values), bool)
    return table[np.minimum(np.searchsorted(table, values), len(table) - 1)] == values


def _hash_at(hashes: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
    out = hashes[starts] * _STEP[0]
    for j in range(1, length):
        out += hashes[starts + j] * _STEP[j]
    return mix(out)


@dataclass
class Items:
    """Fingerprints of the full windows, and for each window length its hashes with the items that have them."""

    names: list[str]
    prints: np.ndarray
    windows: dict[int, tuple[np.ndarray, np.ndarray]]


def index_items(table: pa.Table, window: int, gram: int) -> Items:
    prints, held = [], {}
    for part in slices(table["text"]):
        found = words(part, ALNUM)
        owner = np.repeat(np.arange(part.rows.start, part.rows.stop), found.counts)
        prints.append(winnow(found, window, gram)[1])
        for length in np.unique(np.minimum(found.counts, window)).tolist():
            if length:
                starts = run_starts(found.bounds, length)
                if length < window:
                    starts = starts[found.counts[owner[starts] - part.rows.start] == length]
                held.setdefault(length, []).append((_hash_at(found.hashes, starts, length), owner[starts]))
    windows = {}
    for length, pairs in held.items():
        hashes, owners = (np.concatenate(x) for x in zip(*pairs))
        order = np.argsort(hashes, kind="stable")
        windows[length] = (hashes[order], owners[order])
    return Items(table["name"].to_pylist(), np.unique(np.concatenate(prints)) if prints else np.zeros(0, np.uint64), windows)


def _find(found: Words, items: Items, window: int, gram: int) -> Iterator[tuple[int, np.ndarray]]:
    """For each window length, the word positions at which a window of an item starts."""
    for length, (hashes, _) in items.windows.items():
        if length == window:
            at, prints = winnow(found, window, gram)
            at = at[_in(prints, items.prints)]
            near = np.unique((at[:, None] - np.arange(window - gram + 1)).ravel())
            text = np.searchsorted(found.bounds, near, "right") - 1
            starts = near[(near >= 0) & (near + length <= found.bounds[np.minimum(text + 1, len(found.bounds) - 1)])]
        else:
            starts = run_starts(found.bounds, length)
        if len(starts):
            yield length, starts[_in(_hash_at(found.hashes, starts, length), hashes)]


def _search(block, window: int, gram: int, only_hits: bool):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        items: Items = block.value
        kind = pa.struct([("start", pa.int32()), ("stop", pa.int32())])
        for batch in batches:
            n = batch.num_rows
            counts = np.zeros(n, np.int64)
            spans: list = [[] for _ in range(n)]
            names: list = [[] for _ in range(n)]
            for part in slices(batch[2]):
                found = words(part, ALNUM)
                counts[part.rows] = found.counts
                for length, starts in _find(found, items, window, gram):
                    text = np.searchsorted(found.bounds, starts, "right") - 1
                    hashes, owners = items.windows[length]
                    first = found.bounds[text]
                    codes = _hash_at(found.hashes, starts, length)
                    low, high = np.searchsorted(hashes, codes), np.searchsorted(hashes, codes, "right")
                    for t, s, a, b in zip(text.tolist(), (starts - first).tolist(), low.tolist(), high.tolist()):
                        row = spans[part.rows.start + t]
                        if row and row[-1][0] <= s <= row[-1][1]:
                            row[-1] = (row[-1][0], max(row[-1][1], s + length))
                        else:
                            row.append((s, s + length))
                        names[part.rows.start + t] += [items.names[o] for o in set(owners[a:b].tolist()) if items.names[o] is not None]
            out = pa.RecordBatch.from_arrays(
                [
                    batch[0],
                    batch[1],
                    pa.array(counts),
                    pa.array([[{"start": a, "stop": b} for a, b in row] for row in spans], pa.list_(kind)),
                    pa.array([sorted(set(x)) for x in names], pa.list_(pa.string())),
                ],
                ["doc_id", "digest", "n_words", "spans", "items"],
            )
            yield out.filter(pa.array([bool(x) for x in spans])) if only_hits else out

    return run


def _blocks(items: DataFrame, size: int) -> Iterator[pa.Table]:
    """The items' names and texts, in blocks of about ``size`` bytes."""
    named = items.where("text is not null")
    total = named.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    count = max(1, -(-total // size))
    for b in range(count):
        yield named.where(F.pmod(F.xxhash64("name", "text"), F.lit(count)) == b).toArrow()


def benchmark_hits(
    docs: DataFrame, items: DataFrame, window: int = WINDOW, gram: int = GRAM, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Each document with the benchmark words it holds.

    ``docs`` has doc_id and text, ``items`` has item_id and text; other columns are ignored.
    Words are runs of ASCII letters, digits and characters beyond ASCII, A-Z in lower case.
    Returns doc_id, n_words, n_hit (words inside any occurrence of an item's window) and
    items (ids, as text, of the items found, ascending).  A null or empty document has no
    words; an item without words matches nothing; no items give no hits.  Words of an item
    without an id are hit like any others, but items does not list it.  Every row of ``docs``
    gives a row, repeated ones too.
    """
    sc = docs.sparkSession.sparkContext
    texts = docs.select(F.col("doc_id").cast("bigint"), F.xxhash64("text").alias("digest"), "text")
    named = items.select(F.col("item_id").cast("string").alias("name"), "text")
    found, later = None, []
    for table in _blocks(named, block_bytes):
        block = sc.broadcast(index_items(table, window, gram))
        hits = texts.mapInArrow(_search(block, window, gram, only_hits=found is not None), HITS)
        if found is None:
            found = hits
        else:
            later.append(hits)
    if later:
        more = later[0]
        for hits in later[1:]:
            more = more.union(hits)
        more = (
            more.distinct()
            .groupBy(F.col("doc_id").alias("id"), F.col("digest").alias("dig"))
            .agg(F.flatten(F.collect_list("spans")).alias("s"), F.flatten(F.collect_list("items")).alias("i"))
        )
        found = found.join(more, F.col("doc_id").eqNullSafe(F.col("id")) & (F.col("digest") == F.col("dig")), "left").select(
            "doc_id",
            "n_words",
            F.concat("spans", F.coalesce("s", F.array().cast("array<struct<start:int,stop:int>>"))).alias("spans"),
            F.array_sort(F.array_distinct(F.concat("items", F.coalesce("i", F.array().cast("array<string>"))))).alias("items"),
        )
    covered = F.flatten(F.transform("spans", lambda s: F.sequence(s["start"], s["stop"] - 1)))
    return found.select(
        "doc_id", "n_words", F.size(F.array_distinct(covered)).cast("bigint").alias("n_hit"), "items"
    )

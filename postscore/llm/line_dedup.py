"""Lines that repeat across a corpus, word for word or but for a few edits.

A long line is cut into one segment more than the edits allowed, so a line within them
keeps at least one segment whole.  Where it can stand follows from the two lengths; each
line brings its substrings at those places as keys (see ``candidates``), and lines that
share none are never compared, also where a chain of other lines joins them.  What is left is verified with a banded edit distance that
holds a whole band in one machine word and works on many pairs at once.

Every line with a letter or digit takes part; the shorter two lines are, the fewer edits may lie
between them.  Of each class of like lines one stays, and the others are cut from their documents.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postscore.llm import groups
from postscore.llm.candidates import PACKED, KeySender, hash_ranges, key_runs, meet
from postscore.llm.words import ALNUM, byte_table, mix, slices, span_hashes, words
from postscore.operators.graph import component_roots
from postscore.session import work_root

#: Bytes that may be inserted, deleted or replaced between like lines, at most.
EDITS = 2
#: Bytes a line needs for each edit.
BYTES_PER_EDIT = 20
#: Bytes of lines in one cell of a large block.
CELL_BYTES = 1_000_000
#: Pairs listed at once, and pairs verified at once.
LISTED = 2_000_000
PAIRS = 50_000
#: Bytes after which pairs that may still be alike are looked at more closely.
GLANCE = 32

LINES = byte_table(b"\n", lower=False)
_U = np.uint64


def allowed(size: np.ndarray, edits: int) -> np.ndarray:
    """Edits allowed between two lines, the shorter of which has ``size`` bytes."""
    return np.minimum(size // BYTES_PER_EDIT, edits)


def segment_keys(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """(keys, line): different lines that are alike share a key.

    For a partner shorter by ``less`` bytes, segment i of its ``edits + 1`` can only stand
    where at most i edits come before it and ``edits - i`` after it.
    """
    size = ends - starts
    keys, lines = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
    for edits, less in [(e, less) for e in range(1, most + 1) for less in range(e + 1)]:
        partner = size - less
        meant = allowed(partner, most) == edits
        short, longer = np.divmod(partner, edits + 1)
        for i in range(edits + 1):
            # The last segments are one longer where the length doesn't divide evenly.
            length = short + (i >= edits + 1 - longer)
            first = i * short + np.maximum(0, i - (edits + 1 - longer))
            for shift in range(max(-i, less - edits + i), min(i, less + edits - i) + 1):
                at = first + shift
                fits = np.flatnonzero(meant & (at >= 0) & (at + length <= size) & (length > 0))
                a = starts[fits] + at[fits]
                place = (partner[fits].astype(np.uint64) << _U(8)) + _U(i)
                keys.append(mix(span_hashes(sums, a, a + length[fits]) ^ mix(place)))
                lines.append(fits)
    return np.concatenate(keys), np.concatenate(lines)


def _differing(data: np.ndarray, one: np.ndarray, two: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The spans without the bytes they have in common at their start and at their end."""
    one, two = one.copy(), two.copy()
    for a, b in zip(one, two):
        n = min(a[1] - a[0], b[1] - b[0])
        differ = data[a[0] : a[0] + n] != data[b[0] : b[0] + n]
        head = int(differ.argmax()) if differ.any() else n
        a[0] += head
        b[0] += head
        n -= head
        differ = data[a[1] - n : a[1]][::-1] != data[b[1] - n : b[1]][::-1]
        tail = int(differ.argmax()) if n and differ.any() else n
        a[1] -= tail
        b[1] -= tail
    return one, two


def _walk(
    data: np.ndarray, one: np.ndarray, two: np.ndarray, edits: int, steps: int | None = None
) -> tuple[np.ndarray, np.ndarray]:
    """(alike, undecided) after the whole spans, or after ``steps`` bytes of them.

    Bit-parallel dynamic programming along the diagonal: bit 63 is the band's outer edge, and
    each step moves the band by one byte of the second span.  A pair is given up once its
    distance can't come back within ``edits``.
    """
    like = np.zeros(len(one), bool)
    padded = np.concatenate([data, np.zeros(1, np.uint8)])
    last = len(data)
    pair = np.arange(len(one))
    n, m = one[:, 1] - one[:, 0], two[:, 1] - two[:, 0]
    first, second = one[:, 0], two[:, 0]
    up = np.full(len(one), (2 ** (edits + 1) - 1) << (63 - edits), np.uint64)
    down = np.zeros(len(one), np.uint64)
    distance = np.minimum(n, edits)
    top = _U(1 << 63)
    j = 0
    while len(pair) and j != steps:
        done = j >= m
        # In the last row, the distance falls by one at most for each byte.
        stay = ~done & (distance <= 2 * edits + np.maximum(m - n, 0))
        if not stay.all():
            like[pair[done]] = distance[done] <= edits
            pair, n, m, first, second, up, down, distance = (
                x[stay] for x in (pair, n, m, first, second, up, down, distance)
            )
            continue
        byte = padded[second + j]
        same = np.zeros(len(n), np.uint64)
        for k in range(max(-edits, -j), edits + 1):
            fits = (j + k < n) & (padded[np.minimum(first + (j + k), last)] == byte)
            same |= fits.astype(np.uint64) << _U(63 - edits + k)
        diagonal = (((same & up) + up) ^ up) | same | down
        plus, minus = down | ~(diagonal | up), diagonal & up
        beyond = j - (n - edits)
        row = (62 - np.maximum(beyond, 0)).astype(np.uint64)
        across = ((plus >> row) & _U(1)).astype(np.int64) - ((minus >> row) & _U(1)).astype(np.int64)
        distance = distance + np.where(beyond < 0, (diagonal & top) == 0, across)
        inner = diagonal >> _U(1)
        up, down = minus | ~(inner | plus), inner & plus
        j += 1
    return like, pair


def within_edits(data: np.ndarray, one: np.ndarray, two: np.ndarray, edits: int) -> np.ndarray:
    """Whether spans ``one`` and ``two`` (start, end in ``data``) are within ``edits`` of each other.

    Their lengths differ by ``edits`` at most.  Most pairs that aren't alike show it in their first
    bytes; of the others, common starts and ends are left out.
    """
    like, open_ = _walk(data, one, two, edits, GLANCE)
    if len(open_):
        like[open_] = _walk(data, *_differing(data, one[open_], two[open_]), edits)[0]
    return like


def _send(parts: int, edits: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sender = KeySender(parts)
        for batch in batches:
            rows = batch[0].to_numpy()
            for part in slices(batch[1]):
                found = words(part, LINES)
                letters = np.concatenate([[0], np.cumsum(ALNUM[part.data] != 0)])
                taken = np.flatnonzero(letters[found.ends] > letters[found.starts])
                if not len(taken):
                    continue
                starts, ends, items = found.starts[taken], found.ends[taken], found.hashes[taken].view(np.int64)
                text = np.searchsorted(found.bounds, taken, "right") - 1
                breaks = np.concatenate([[0], np.cumsum(part.data == 10)])
                number = breaks[starts] - breaks[part.bounds[text]]
                sender.tell(rows[part.rows][text], items, ((ends - starts) << 32) + number)
                keys, lines = segment_keys(part.sums(LINES[part.data]), starts, ends, edits)
                sender.add(keys, items[lines])
                yield from sender.rows()
        yield from sender.rows(last=True)

    return run


def _pick(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The wanted lines of each text."""
    names = ["block", "i", "j", "side", "item"]
    for batch in batches:
        out = []
        for text, wanted in zip(batch["text"], batch["wanted"]):
            lines = text.as_py().split("\n")
            out += [(*(w[k] for k in names), lines[w["line"]]) for w in wanted.as_py()]
        kinds = [pa.int64(), pa.int32(), pa.int32(), pa.int32(), pa.int64(), pa.string()]
        columns = zip(*out) if out else [[]] * 6
        yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], [*names, "text"])


def _compare(edits: int):
    def run(table: pa.Table, bounds: np.ndarray) -> Iterator[pa.RecordBatch]:
        part = next(slices(table["text"], limit=1 << 40))
        spans = np.stack([part.bounds[:-1], part.bounds[1:]], 1)
        size, side = np.diff(part.bounds), table["side"].to_numpy()
        group = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
        lines, runs = key_runs(*segment_keys(part.sums(LINES[part.data]), spans[:, 0], spans[:, 1], edits), group)
        end = np.repeat(runs[1:], np.diff(runs))
        mixed = np.repeat(np.maximum.reduceat(side, bounds[:-1]), np.diff(bounds)) > 0
        linked = groups.Sets(len(size))
        row, largest, apart = np.arange(len(lines)), int(np.diff(runs).max(initial=1)), 1
        while apart < largest:
            # Twice as many neighbours each time: what is linked by then isn't compared again.
            row = row[row + apart < end[row]]
            width = max(1, min(apart, LISTED // max(1, len(row)), largest - apart))
            a = np.repeat(row, width)
            b = a + np.tile(np.arange(apart, apart + width), len(row))
            fits = b < end[a]
            a, b = lines[a[fits]], lines[b[fits]]
            apart += width
            roots = linked.roots()
            # Of two cells, only pairs across them; either cell is also compared with itself elsewhere.
            open_ = (roots[a] != roots[b]) & (np.abs(size[a] - size[b]) <= edits) & (~mixed[a] | (side[a] != side[b]))
            # Lines that share several keys meet several times.
            a, b = np.divmod(np.unique(np.minimum(a, b)[open_] * len(size) + np.maximum(a, b)[open_]), len(size))
            most = allowed(np.minimum(size[a], size[b]), edits)
            for e in range(1, edits + 1):
                these = np.flatnonzero((most == e) & (np.abs(size[a] - size[b]) <= e))
                order = these[np.argsort(size[a[these]], kind="stable")]
                for k in range(0, len(order), PAIRS):
                    x, y = a[order[k : k + PAIRS]], b[order[k : k + PAIRS]]
                    like = within_edits(part.data, spans[x], spans[y], e)
                    for p, q in zip(x[like].tolist(), y[like].tolist()):
                        linked.join(p, q)
        roots = linked.roots()
        found = np.flatnonzero(roots != np.arange(len(roots)))
        items = table["item"].to_numpy()
        yield pa.RecordBatch.from_arrays([pa.array(items[found]), pa.array(items[roots[found]])], ["a", "b"])

    return run


def repeated_lines(texts: DataFrame, edits: int) -> DataFrame:
    """(row, lines): numbers of the lines to cut, from 0, for each row of ``texts`` (row, text) that has any."""
    spark = texts.sparkSession
    work_root(spark)
    parts = hash_ranges(texts)
    met = meet(texts.mapInArrow(_send(parts, edits), PACKED), parts).checkpoint()
    lines = met.where("c is not null").selectExpr("a as row", "b as item", "int(c & 4294967295) as line", "c >> 32 as size")
    blocks = component_roots(met.where("c is null").select("a", "b")).toDF("item", "block")
    members = lines.join(blocks, "item").groupBy("block", "item").agg(F.min(F.struct("row", "line", "size")).alias("at"))
    cells = members.groupBy("block").agg(F.ceil(F.sum("at.size") / CELL_BYTES).cast("int").alias("cells"))
    wanted = (
        members.join(cells, "block")
        .withColumn("cell", F.pmod("item", "cells").cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("cells") - 1)))
        .select(
            "at.row",
            F.struct(
                "block",
                F.least("cell", "other").alias("i"),
                F.greatest("cell", "other").alias("j"),
                (F.col("cell") > F.col("other")).cast("int").alias("side"),
                "item",
                "at.line",
            ).alias("w"),
        )
        .groupBy("row")
        .agg(F.collect_list("w").alias("wanted"))
        .checkpoint()
    )
    picked = groups.join_few(texts, wanted, "row").select("text", "wanted")
    picked = picked.mapInArrow(_pick, "block bigint, i int, j int, side int, item bigint, text string")
    like = component_roots(groups.map_groups(picked, ["block", "i", "j"], _compare(edits), "a bigint, b bigint"))
    classed = lines.join(like.toDF("item", "root"), "item", "left").select("row", "line", F.coalesce("root", "item").alias("class"))
    place = F.struct("row", "line")
    first = classed.groupBy("class").agg(F.min(place).alias("first"), F.count("*").alias("n")).where("n > 1")
    return (
        classed.join(first, "class")
        .where(place != F.col("first"))
        .groupBy("row")
        .agg(F.collect_set("line").alias("lines"))
        .checkpoint()
    )


def dedup_lines(docs: DataFrame, edits: int = EDITS, key: str | None = None) -> DataFrame:
    """``docs`` with each class of like lines left in one place only, and the column ``cut_lines``.

    Lines end at a line feed.  Two are alike if at most ``edits`` bytes are inserted, deleted or
    replaced, one for each ``BYTES_PER_EDIT`` bytes of the shorter, directly or over lines in
    between.  Lines without a letter or digit, such as blank ones and separators, always stay.
    cut_lines is the number of lines taken from the text.  All rows stay, and so do their other
    columns; null and empty texts stay as they are.  ``key`` names a
    column with a different whole number in each row; without one, rows equal in doc_id and text
    count as one document and keep the same lines.
    """
    row = (F.col(key) if key else F.xxhash64("doc_id", "text")).alias("row")
    texts = docs.select(row, "text").where("text is not null")
    cuts = repeated_lines(texts, edits)
    columns = [c for c in docs.columns if c != "cut_lines"]
    joined = groups.join_few(docs.select(row, *columns), cuts, "row", "left")
    left = F.array_join(F.filter(F.split("text", "\n"), lambda _, i: ~F.array_contains("lines", i)), "\n")
    return joined.withColumn("text", F.when(F.col("lines").isNull(), F.col("text")).otherwise(left)).select(
        *columns, F.coalesce(F.size("lines"), F.lit(0)).alias("cut_lines")
    )

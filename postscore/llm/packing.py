"""Documents packed into sequences of a fixed number of tokens, by the sum of squares.

A document longer than a sequence is cut into full pieces and a rest.  Pieces are packed
in groups; within a group, each piece goes where the sum of the squared counts of open
sequences, over their free places, becomes smallest.  That keeps sequences of every
remaining size at hand, so that nearly all of them end up full.

Tokens of a white-space separated word don't depend on its neighbours, so each task
tokenises a distinct word once and looks it up afterwards.  Where the tokenizer keeps ASCII
letters, digits and punctuation apart, so do these words: a word then is the same before a
comma, and far fewer are distinct.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postscore.llm.groups import map_groups
from postscore.llm.words import byte_table, slices, words
from postscore.session import work_root

CAPACITY = 4096
#: Token that ends a document.
END = 1
#: Pieces packed together, about.
GROUP = 30_000
#: Words kept with their tokens; beyond it a task starts to collect anew.
KNOWN_WORDS = 500_000
#: Words tokenised at once.
BATCH_WORDS = 5_000

#: Words as they are written.
WRITTEN = byte_table(bytes([0x20, *range(0x09, 0x0E)]), lower=False)


def _kinds(tokenizer) -> np.ndarray | None:
    """Kinds of bytes that the tokenizer keeps apart: 1 for letters, 2 for digits, 3 for punctuation; None if it doesn't.

    The apostrophe, as in "it's", and the characters of special tokens are left with what is next to them (0).
    """
    joined = set("'").union(*(t.content for t in tokenizer.get_added_tokens_decoder().values()))
    marks = [c for c in map(chr, range(33, 127)) if not c.isalnum() and c not in joined]
    kinds = np.zeros(256, np.uint8)
    for kind, some in enumerate((range(65, 91), range(97, 123), range(48, 58), map(ord, marks))):
        kinds[list(some)] = max(kind, 1)
    sample = "".join(f"ab{c}ab1{c}1" for c in marks)
    cuts = {i for i in range(1, len(sample)) if kinds[ord(sample[i])] != kinds[ord(sample[i - 1])]}
    found = tokenizer.pre_tokenizer.pre_tokenize_str(sample) if tokenizer.pre_tokenizer else []
    return kinds if cuts <= {a for _, (a, _) in found} else None


class WordTokens:
    """Tokens of each distinct word met so far: word i has ``ids[first[i]:first[i] + size[i]]``."""

    def __init__(self, path: str) -> None:
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_file(path)
        self.kinds = _kinds(self.tokenizer)
        self.clear()

    def clear(self) -> None:
        self.hashes = np.zeros(0, np.uint64)
        self.first, self.size = np.zeros(0, np.int64), np.zeros(0, np.int64)
        self.ids, self.used = np.zeros(1 << 16, np.uint32), 0

    def learn(self, hashes: np.ndarray, texts: list[str]) -> None:
        coded = []
        for k in range(0, len(texts), BATCH_WORDS):
            found = self.tokenizer.encode_batch_fast(texts[k : k + BATCH_WORDS], add_special_tokens=False)
            coded += [e.ids for e in found]
        size = np.fromiter(map(len, coded), np.int64, len(coded))
        end = self.used + int(size.sum())
        if end > len(self.ids):
            self.ids = np.concatenate([self.ids, np.zeros(max(end, len(self.ids)), np.uint32)])
        self.ids[self.used : end] = np.fromiter(chain.from_iterable(coded), np.uint32, end - self.used)
        at = np.searchsorted(self.hashes, hashes)
        self.first = np.insert(self.first, at, self.used + np.cumsum(size) - size)
        self.size = np.insert(self.size, at, size)
        self.hashes = np.insert(self.hashes, at, hashes)
        self.used = end

    def encode(self, part, end: int) -> tuple[np.ndarray, np.ndarray]:
        """Tokens of a slice's texts, ``end`` after each, and the bounds of the texts in them."""
        found = words(part, WRITTEN, self.kinds)
        distinct, example, place = np.unique(found.hashes, return_index=True, return_inverse=True)
        if len(self.hashes) > KNOWN_WORDS:
            self.clear()
        at = np.searchsorted(self.hashes, distinct)
        known = at < len(self.hashes)
        known[known] = self.hashes[at[known]] == distinct[known]
        if not known.all():
            raw = part.data.tobytes()
            new = example[~known]
            spans = zip(found.starts[new].tolist(), found.ends[new].tolist())
            self.learn(distinct[~known], [raw[a:b].decode() for a, b in spans])
            at = np.searchsorted(self.hashes, distinct)
        size = np.insert(self.size[at][place], found.bounds[1:], 1)
        first = np.insert(self.first[at][place], found.bounds[1:], 0)
        ends = np.cumsum(size)
        ids = self.ids[np.repeat(first - ends + size, size) + np.arange(ends[-1])]
        last = found.bounds[1:] + np.arange(len(found.bounds) - 1)
        bounds = np.concatenate([[0], ends[last]])
        ids[bounds[1:] - 1] = end
        return ids, bounds


@lru_cache(maxsize=1)
def _word_tokens(path: str) -> WordTokens:
    return WordTokens(path)


PIECES = "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint"


def _cut(path: str, capacity: int, end: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = _word_tokens(path)
        for batch in batches:
            for part in slices(batch[1]):
                ids, bounds = tokens.encode(part, end)
                raw = memoryview(ids.astype("<u4").tobytes())
                sizes = np.diff(bounds)
                pieces = -(-sizes // capacity)
                row = np.repeat(np.arange(len(sizes)), pieces)
                piece = np.arange(len(row)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
                start = piece * capacity
                length = np.minimum(sizes[row] - start, capacity)
                first = (bounds[row] + start) * 4
                crc = [zlib.crc32(raw[a:b]) for a, b in zip(first.tolist(), (first + 4 * length).tolist())]
                yield pa.RecordBatch.from_arrays(
                    [
                        batch[0].slice(part.rows.start, part.rows.stop - part.rows.start).take(pa.array(row)),
                        pa.array(piece.astype(np.int32)),
                        pa.array(start),
                        pa.array(length),
                        pa.array(crc, pa.int64()),
                    ],
                    ["doc_id", "piece", "start", "length", "ids_crc32"],
                )

    return run


def sum_of_squares(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """(sequence, offset) for each length, longest first.

    ``open_[g]`` counts the sequences with g places left.  Moving one from g to g - length
    changes the sum of squares by 2 * (open_[g - length] - open_[g]) + 2; a new sequence
    changes it by 2 * open_[capacity - length] + 1, and a full one counts for nothing.
    """
    sequence, offset = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    open_ = np.zeros(capacity + 1, np.int64)
    waiting: list[list[int]] = [[] for _ in range(capacity + 1)]
    made = 0
    for i in np.argsort(-lengths, kind="stable").tolist():
        n = int(lengths[i])
        change = 2 * (open_[: capacity - n] - open_[n:capacity]) + 2 if n < capacity else open_[:0]
        if len(change):
            change[0] -= 2 * open_[0] + 1
            change = np.where(open_[n:capacity] > 0, change, np.iinfo(np.int64).max)
            best = int(change.argmin())
        if len(change) and change[best] <= 2 * open_[capacity - n] + 1:
            gap = best + n
            s = waiting[gap].pop()
            open_[gap] -= 1
        else:
            gap, s = capacity, made
            made += 1
        sequence[i], offset[i] = s, capacity - gap
        if gap > n:
            open_[gap - n] += 1
            waiting[gap - n].append(s)
    return sequence, offset


def _pack(capacity: int):
    def run(table: pa.Table, bounds: np.ndarray) -> Iterator[pa.RecordBatch]:
        for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
            group = table.slice(a, b - a).combine_chunks()
            sequence, offset = sum_of_squares(group["length"].to_numpy(), capacity)
            sequence += group["group"][0].as_py() << 32
            out = group.drop_columns(["group"]).append_column("sequence_id", pa.array(sequence))
            yield from out.append_column("offset", pa.array(offset)).to_batches()

    return run


def pack_documents(docs: DataFrame, tokenizer: str, capacity: int = CAPACITY, end: int = END) -> DataFrame:
    """A row for each piece of each document: its tokens, and its place in a sequence.

    ``docs`` has doc_id and text; ``tokenizer`` is the path of a tokenizer file that splits
    texts at white space.  Each document's tokens are followed by ``end``; a null or empty text
    is that token alone.  Rows that repeat an id, or have none, are packed like any others.
    """
    work_root(docs.sparkSession)
    texts = docs.select(F.col("doc_id").cast("bigint"), "text")
    pieces = texts.mapInArrow(_cut(tokenizer, capacity, end), PIECES)
    # Groups go by a number of each piece's own, as many rows may share an id or have none.
    pieces = pieces.withColumn("number", F.monotonically_increasing_id()).checkpoint()
    groups = max(1, pieces.count() // GROUP)
    grouped = pieces.withColumn("group", F.pmod(F.xxhash64("number"), F.lit(groups))).drop("number")
    return map_groups(grouped, ["group"], _pack(capacity), PIECES + ", sequence_id bigint, offset bigint")

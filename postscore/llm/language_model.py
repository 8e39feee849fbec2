"""Texts scored by a bigram model with deleted interpolation.

The probability of a word is a mixture of its share after the word before it, its share
in all text, and a uniform share.  How much each part counts depends on how often the
word before was seen: there is one set of weights for each power of two of its count.
The weights are learned by expectation-maximisation on held-out counts: on texts set
aside for it, every word is scored with its own occurrence deleted from the counts.

Counts never meet on one machine.  A task splits its texts into chunks, asks once for
each distinct word and pair of a chunk, and the ranges of hash values answer with the
totals over all training texts.  Answers and chunks then meet by chunk.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postscore.llm.groups import map_groups
from postscore.llm.words import _STEP, SPACED, mix, slices, words
from postscore.session import work_root

#: Tokens in a chunk.
CHUNK_TOKENS = 3_000_000
#: One training text in so many is set aside to learn the weights.
TUNE_ONE_IN = 8
#: Steps for each doubling in which probabilities are counted for the weights.
STEPS = 4
ROUNDS = 50

_U = np.uint64
_END = _U(0x2545F4914F6CDD1D & ~1)

CHUNKS = {"chunk": pa.int64(), "tune": pa.bool_(), "texts": pa.binary(), "codes": pa.binary(), "vocabulary": pa.binary()}
ANSWERS = {"chunk": pa.int64(), "part": pa.int32(), "tune": pa.bool_(), "words": pa.int32(), "totals": pa.binary(), "kinds": pa.int64(), "tokens": pa.int64()}
QUESTIONS = {"chunk": pa.int64(), "part": pa.int32(), "tune": pa.bool_(), "words": pa.int32(), "keys": pa.binary(), "counts": pa.binary()}


def _pack(values: np.ndarray) -> bytes:
    """Numbers compressed byte by byte: first all lowest bytes, then the next ones."""
    planes = np.ascontiguousarray(values).view(np.uint8).reshape(len(values), values.itemsize).T
    return zstandard.ZstdCompressor(level=1).compress(planes.tobytes())


def _unpack(data: bytes, kind: type) -> np.ndarray:
    size = np.dtype(kind).itemsize
    planes = np.frombuffer(zstandard.ZstdDecompressor().decompress(data), np.uint8).reshape(size, -1)
    return np.ascontiguousarray(planes.T).view(kind).ravel()


def _pairs(tokens: np.ndarray) -> np.ndarray:
    """Odd hashes of each token with the one before; a text follows the end of another."""
    before = np.concatenate([[_END], tokens[:-1]])
    return mix(before * _STEP[0] + tokens * _STEP[1]) | _U(1)


class _Chunk:
    """Texts on their way into a chunk: each token's even hash, and who the texts are."""

    def __init__(self, tune: bool) -> None:
        self.tune, self.tokens, self.texts, self.size = tune, [], [], 0

    def add(self, tokens: np.ndarray, texts: np.ndarray) -> None:
        self.tokens.append(tokens)
        self.texts.append(texts)
        self.size += len(tokens)

    def row(self, chunk: int) -> pa.RecordBatch:
        vocabulary, codes, seen = np.unique(np.concatenate(self.tokens), return_inverse=True, return_counts=True)
        order = np.argsort(-seen, kind="stable")
        rank = np.empty(len(order), np.uint32)
        rank[order] = np.arange(len(order), dtype=np.uint32)
        texts = np.concatenate(self.texts).tobytes()
        self.tokens, self.texts, self.size = [], [], 0
        return _batch([(chunk, self.tune, texts, _pack(rank[codes]), vocabulary[order].tobytes())], CHUNKS)


def _batch(rows: list[tuple], kinds: dict[str, pa.DataType]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds.values())], list(kinds))


def _schema(kinds: dict[str, pa.DataType]) -> str:
    names = {pa.int64(): "bigint", pa.int32(): "int", pa.bool_(): "boolean", pa.binary(): "binary"}
    return ", ".join(f"{c} {names[k]}" for c, k in kinds.items())


class _Read:
    """A chunk read again: its texts, its distinct words and pairs, and where each token's are among them."""

    def __init__(self, texts: bytes, codes: bytes, vocabulary: bytes) -> None:
        self.texts = np.frombuffer(texts, np.int64).reshape(-1, 3)
        ranked = np.frombuffer(vocabulary, np.uint64)
        order = np.argsort(ranked)
        rank = np.empty(len(order), np.int64)
        rank[order] = np.arange(len(order))
        codes = _unpack(codes, np.uint32)
        self.words, self.word = ranked[order], rank[codes]
        self.pairs, self.pair = np.unique(_pairs(ranked[codes]), return_inverse=True)

    def cuts(self, parts: int) -> tuple[np.ndarray, np.ndarray]:
        """Where each range of hash values starts in the words and in the pairs."""
        ends = np.arange(parts + 1, dtype=np.uint64)
        return tuple(np.searchsorted(((k >> _U(32)) * _U(parts)) >> _U(32), ends) for k in (self.words, self.pairs))


def _ask(parts: int):
    """Each chunk's distinct words and pairs with their counts in its training texts, by range of hash values."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for r in batch.to_pylist():
                read = _Read(r["texts"], r["codes"], r["vocabulary"])
                learned = np.repeat(read.texts[:, 1] == 0, read.texts[:, 2])
                words = np.bincount(read.word[learned], minlength=len(read.words)).astype(np.uint32)
                pairs = np.bincount(read.pair[learned], minlength=len(read.pairs)).astype(np.uint32)
                one, two = read.cuts(parts)
                rows = []
                for p in np.flatnonzero(np.diff(one) + np.diff(two)).tolist():
                    a, b = slice(one[p], one[p + 1]), slice(two[p], two[p + 1])
                    keys = np.concatenate([read.words[a], read.pairs[b]])
                    counts = _pack(np.concatenate([words[a], pairs[b]]))
                    rows.append((r["chunk"], p, r["tune"], a.stop - a.start, _pack(keys), counts))
                yield _batch(rows, QUESTIONS)

    return run


def _chunks():
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        number = TaskContext.get().partitionId() << 32
        open_ = {False: _Chunk(False), True: _Chunk(True)}
        for batch in batches:
            ids, held, tune = (batch[c].to_numpy(zero_copy_only=False) for c in ("id", "held", "tune"))
            for part in slices(batch["text"]):
                found = words(part, SPACED)
                tokens = np.insert(found.hashes & ~_U(1), found.bounds[1:], _END)
                counts = found.counts + 1
                texts = np.stack([ids[part.rows], held[part.rows], counts], 1).astype(np.int64)
                for which in (False, True):
                    rows = tune[part.rows] == which
                    if rows.any():
                        chunk = open_[which]
                        chunk.add(tokens[np.repeat(rows, counts)], texts[rows])
                        if chunk.size >= CHUNK_TOKENS:
                            yield chunk.row(number)
                            number += 1
        for chunk in open_.values():
            if chunk.size:
                yield chunk.row(number)
                number += 1

    return run


def _answers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Total counts for each chunk's keys, in their order; and this range's words and tokens."""
    asked = [r for b in batches for r in b.to_pylist()]
    if not asked:
        return
    keys = [_unpack(r["keys"], np.uint64) for r in asked]
    found, place = np.unique(np.concatenate(keys), return_inverse=True)
    totals = np.bincount(place, np.concatenate([_unpack(r["counts"], np.uint32) for r in asked]), len(found)).astype(np.int64)
    single = (found & _U(1)) == 0
    at = 0
    out = []
    for r, k in zip(asked, keys):
        out.append((r["chunk"], r["part"], r["tune"], r["words"], _pack(totals[place[at : at + len(k)]]), 0, 0))
        at += len(k)
    out.append((-1, asked[0]["part"], False, 0, None, int((totals[single] > 0).sum()), int(totals[single].sum())))
    yield _batch(out, ANSWERS)


def _counted(table: pa.Table, bounds: np.ndarray) -> Iterator[tuple[np.ndarray, ...]]:
    """For each chunk: its texts, and each token's counts: its own, its pair's, and of the token before."""
    for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
        rows = sorted(table.slice(a, b - a).to_pylist(), key=lambda r: r["part"])
        read = _Read(rows[0]["texts"], rows[0]["codes"], rows[0]["vocabulary"])
        totals = [(r["words"], _unpack(r["totals"], np.int64)) for r in rows[1:]]
        own = np.concatenate([t[:n] for n, t in totals])[read.word]
        pair = np.concatenate([t[n:] for n, t in totals])[read.pair]
        before = np.concatenate([[own[read.texts[0, 2] - 1]], own[:-1]])
        yield read.texts, own, pair, before


def _shares(own, pair, before, kinds: int, tokens: int) -> tuple[np.ndarray, np.ndarray, float, np.ndarray]:
    """The three parts of each token's probability, and the bucket of the token before."""
    bucket = np.where(before > 0, np.log2(np.maximum(before, 1)).astype(np.int64) + 1, 0)
    return pair / np.maximum(before, 1), own / max(tokens, 1), 1 / (kinds + 1), bucket


def _tuning(kinds: int, tokens: int):
    """Counts of tokens by bucket and by their first two parts, in steps relative to the uniform share."""

    def run(table: pa.Table, bounds: np.ndarray) -> Iterator[pa.RecordBatch]:
        for _, own, pair, before in _counted(table, bounds):
            high, low, least, bucket = _shares(
                np.maximum(own - 1, 0), np.maximum(pair - 1, 0), np.maximum(before - 1, 0), kinds, tokens - 1
            )
            step = lambda p: np.where(p > 0, np.round(STEPS * np.log2(np.maximum(p, 1e-300) / least)) + 512, 0).astype(np.int64)
            cell, seen = np.unique((bucket << 20) + (step(high) << 10) + step(low), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(cell), pa.array(seen)], ["cell", "seen"])

    return run


def mixture_weights(cells: np.ndarray, seen: np.ndarray) -> np.ndarray:
    """Weights of the three parts for each bucket, by expectation-maximisation.

    A bucket without held-out tokens keeps equal weights; every part keeps a small one.
    """
    share = lambda s: np.where(s > 0, 2.0 ** ((s - 512) / STEPS), 0.0)
    parts = np.stack([share((cells >> 10) & 1023), share(cells & 1023), np.ones(len(cells))], 1)
    bucket = cells >> 20
    weights = np.full((64, 3), 1 / 3)
    for _ in range(ROUNDS):
        mixed = weights[bucket] * parts
        mixed *= (seen / mixed.sum(1))[:, None]
        sums = np.stack([np.bincount(bucket, mixed[:, k], 64) for k in range(3)], 1) + 1e-3
        weights = sums / sums.sum(1, keepdims=True)
    return weights


def _scores(weights: np.ndarray, kinds: int, tokens: int):
    def run(table: pa.Table, bounds: np.ndarray) -> Iterator[pa.RecordBatch]:
        for texts, own, pair, before in _counted(table, bounds):
            high, low, least, bucket = _shares(own, pair, before, kinds, tokens)
            w = weights[bucket]
            starts = np.concatenate([[0], np.cumsum(texts[:, 2])[:-1]])
            total = lambda x: np.add.reduceat(x, starts)
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(texts[:, 0]),
                    pa.array(texts[:, 1] == 1),
                    pa.array(texts[:, 2]),
                    pa.array(total((own > 0).astype(np.int64))),
                    pa.array(np.full(len(texts), tokens)),
                    pa.array(total(np.log10((own + 1) / (tokens + kinds + 1)))),
                    pa.array(total(np.log10(w[:, 0] * high + w[:, 1] * low + w[:, 2] * least))),
                ],
                ["doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score"],
            )

    return run


def score_texts(docs: DataFrame, held_out: Column) -> DataFrame:
    """Log10 probability of every text under a model of the texts that are not ``held_out``.

    ``docs`` has doc_id and text.  Words are split at white space, A-Z in lower case, and each
    text ends with one more token.  Returns doc_id, held_out, n_tokens, n_known (tokens seen in
    training), train_tokens, base_score (single words, one added to each count) and score.
    A null text is an empty one: its end alone is scored.  Rows without an id are left out, as
    are none of those that repeat an id.  With no training texts, each token is as unlikely as
    any other.
    """
    spark = docs.sparkSession
    work_root(spark)
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    aside = F.pmod(F.xxhash64(F.lit("weights"), "doc_id"), F.lit(TUNE_ONE_IN)) == 0
    texts = docs.where("doc_id is not null").select(
        F.col("doc_id").cast("bigint").alias("id"), held_out.alias("held"), (aside & ~held_out).alias("tune"), "text"
    )
    chunks = texts.mapInArrow(_chunks(), _schema(CHUNKS)).checkpoint()
    questions = chunks.mapInArrow(_ask(parts), _schema(QUESTIONS)).repartitionById(parts, "part")
    answers = questions.mapInArrow(_answers, _schema(ANSWERS)).checkpoint()
    kinds, tokens = (x or 0 for x in answers.agg(F.sum("kinds"), F.sum("tokens")).first())
    answered = answers.where("chunk >= 0").drop("kinds", "tokens")
    joined = chunks.withColumn("part", F.lit(-1)).unionByName(answered, allowMissingColumns=True)
    tuned = map_groups(joined.where("tune"), ["chunk"], _tuning(kinds, tokens), "cell bigint, seen bigint")
    cells = tuned.groupBy("cell").agg(F.sum("seen").alias("seen")).toPandas()
    weights = mixture_weights(cells["cell"].to_numpy(np.int64), cells["seen"].to_numpy(np.int64))
    return map_groups(
        joined,
        ["chunk"],
        _scores(weights, kinds, tokens),
        "doc_id bigint, held_out boolean, n_tokens bigint, n_known bigint, train_tokens bigint, base_score double, score double",
    )

"""A quality classifier learned from trusted good texts and unlabelled ones.

Bad texts come in ever new forms, so none are needed as examples.  The risk of calling
good texts bad is measured on the trusted ones.  The risk of calling bad texts good is what
the unlabelled texts show beyond the share of good ones among them, and it is never let
below zero, which keeps a flexible model from explaining away its examples.

The model is a small network over statistics of a text's bytes, words and lines.  It is
fitted on a bounded sample and then scores every text where it lies.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postscore.llm.words import SPACED, Slice, run_starts, runs, slices, words

#: Trusted and unlabelled texts that the model is fitted on, at most.
SAMPLE = 12_000
HIDDEN = 16
STEPS = 1500
BATCH = 512

_LETTER = np.zeros(256, bool)
_LETTER[[*range(65, 91), *range(97, 123), *range(128, 256)]] = True
_CLASSES = {
    "upper": range(65, 91),
    "digit": range(48, 58),
    "sentence": b".,;:",
    "loud": b"!?",
    "symbol": b"#*$%&|<>@^~_=+/\\{}[]",
    "beyond_ascii": range(128, 256),
    "line": b"\n",
}
_TABLES = []
for _bytes in _CLASSES.values():
    _TABLES.append(np.zeros(256, bool))
    _TABLES[-1][list(_bytes)] = True


def _sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum of the values of each text; 0 for one without values."""
    some = bounds[1:] > bounds[:-1]
    out = np.zeros(len(some))
    if some.any():
        out[some] = np.add.reduceat(values, bounds[:-1][some], dtype=np.int64)
    return out


def _distinct(hashes: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    return np.array([len(np.unique(hashes[a:b])) for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist())], float)


def features(part: Slice) -> np.ndarray:
    """A row of statistics for each text; all zeros but the first for an empty one."""
    found = words(part, SPACED)
    n, size = found.counts.astype(float), np.diff(part.bounds).astype(float)
    count, length = np.maximum(n, 1), np.maximum(size, 1)
    three = run_starts(found.bounds, 3)
    three_bounds = np.searchsorted(three, found.bounds)
    shingles = np.maximum(np.diff(three_bounds), 1)
    lengths = found.ends - found.starts
    again = np.zeros(len(found.hashes), bool)
    again[1:] = found.hashes[1:] == found.hashes[:-1]
    columns = [
        np.ones(len(n)),
        np.log1p(n) / 5,
        _sums(lengths, found.bounds) / count / 8,
        np.sqrt(_sums(lengths * lengths, found.bounds) / count) / 10,
        _distinct(found.hashes, found.bounds) / np.sqrt(count) / 5,
        _distinct(runs(found.hashes, 3)[three], three_bounds) / shingles,
        _sums(again, found.bounds) / count,
        *(_sums(t[part.data], part.bounds) / length * 5 for t in _TABLES),
        _sums(_LETTER[part.data], part.bounds) / length,
    ]
    out = np.stack(columns, 1)
    out[n == 0, 1:] = 0
    return out


@dataclass
class Model:
    """A network with one hidden layer over standardised statistics."""

    mean: np.ndarray
    scale: np.ndarray
    inner: np.ndarray
    outer: np.ndarray

    def hidden(self, x: np.ndarray) -> np.ndarray:
        h = np.tanh((x - self.mean) / self.scale @ self.inner)
        return np.concatenate([h, np.ones((len(h), 1))], 1)

    def score(self, x: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.hidden(x) @ self.outer, -30, 30)))


def fit(trusted: np.ndarray, unlabelled: np.ndarray, prior: float, seed: int = 5) -> Model:
    """Minimise the non-negative risk with the sigmoid loss, by Adam on mixed batches.

    ``prior`` is the share of good texts among the unlabelled ones.  Without trusted texts the
    model answers 0.5 to everything.
    """
    rng = np.random.default_rng(seed)
    both = np.concatenate([trusted, unlabelled])
    width = both.shape[1]
    scale = both.std(0) + 1e-3
    mean = both.mean(0) if len(both) else np.zeros(width)
    mean[0], scale[0] = 0, 1
    model = Model(mean, scale, rng.normal(0, 1 / np.sqrt(width), (width, HIDDEN)), np.zeros(HIDDEN + 1))
    if not len(trusted) or not len(unlabelled):
        return model
    moments = [[np.zeros_like(w), np.zeros_like(w)] for w in (model.inner, model.outer)]
    for step in range(1, STEPS + 1):
        p = trusted[rng.integers(0, len(trusted), BATCH)]
        u = unlabelled[rng.integers(0, len(unlabelled), BATCH)]
        x = np.concatenate([p, u])
        h, s = model.hidden(x), model.score(x)
        beyond = s[BATCH:].mean() - prior * s[:BATCH].mean()
        slope = s * (1 - s) / BATCH
        if beyond >= 0:
            # Risk: prior * (1 - s) on trusted, s on unlabelled, minus prior * s on trusted.
            slope = slope * np.repeat([-2 * prior, 1.0], BATCH)
        else:
            # The second part fell below zero: step back from it alone.
            slope = slope * np.repeat([prior, -1.0], BATCH)
        back = slope[:, None] * model.outer[:HIDDEN] * (1 - h[:, :HIDDEN] ** 2)
        grads = [((x - model.mean) / model.scale).T @ back + 1e-5 * model.inner, h.T @ slope + 1e-5 * model.outer]
        for weights, grad, m in zip((model.inner, model.outer), grads, moments):
            m[0] += 0.1 * (grad - m[0])
            m[1] += 0.001 * (grad * grad - m[1])
            weights -= 0.01 * (m[0] / (1 - 0.9**step)) / (np.sqrt(m[1] / (1 - 0.999**step)) + 1e-8)
    return model


def estimated_prior(trusted: np.ndarray, unlabelled: np.ndarray) -> float:
    """The share of good texts among the unlabelled ones, from how both score in a first model.

    The best scores belong to good texts almost only.  Above such a score lies the same share of all
    good texts as of the trusted ones, so the two shares above it give the prior.  The score is that
    of the least bound on their ratio, which keeps thin tails from deciding.  One half of the texts
    fits the model, and the other is scored.  With fewer than two texts of a kind the answer is 0.5.
    """
    if min(len(trusted), len(unlabelled)) < 2:
        return 0.5
    model = fit(trusted[::2], unlabelled[::2], 0.5)
    good, mixed = (np.sort(model.score(x[1::2])) for x in (trusted, unlabelled))
    good_above = 1 - np.searchsorted(good, good) / len(good)
    mixed_above = 1 - np.searchsorted(mixed, good) / len(mixed)
    doubt = sum(np.sqrt(np.log(40) / 2 / len(x)) for x in (good, mixed))
    best = np.argmin((mixed_above + doubt) / good_above)
    return float(np.clip(mixed_above[best] / good_above[best], 0.02, 0.98))


def _features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch["text"]):
            rows = features(part)
            flags = batch["good"].slice(part.rows.start, len(rows))
            yield pa.RecordBatch.from_arrays([flags, pa.array(list(rows))], ["good", "features"])


def train(docs: DataFrame, labelled: DataFrame, sample: int = SAMPLE) -> Model:
    """Fit the model on at most ``sample`` trusted and ``sample`` unlabelled texts of ``docs``.

    ``labelled`` has the doc_id of every row to learn from, and good: 1 for trusted texts.  The
    unlabelled ones are drawn from all its rows, whatever they say: texts marked as bad are never
    told from the rest.  Texts are read once their ids are drawn.
    """
    order = F.xxhash64(F.lit("sample"), "doc_id")
    trusted = labelled.where("good = 1").orderBy(order).limit(sample).select("doc_id", F.lit(1).alias("good"))
    mixed = labelled.orderBy(order).limit(sample).select("doc_id", F.lit(0).alias("good"))
    drawn = docs.select("doc_id", "text").join(F.broadcast(trusted.union(mixed)), "doc_id").select("text", "good")
    rows = drawn.mapInArrow(_features, "good int, features array<double>").toPandas()
    width = len(features(next(slices(pa.array([""])))).ravel())
    pick = lambda flag: np.array(rows["features"][rows["good"] == flag].tolist()).reshape(-1, width)
    return fit(pick(1), pick(0), estimated_prior(pick(1), pick(0)))


def score(docs: DataFrame, model: Model) -> DataFrame:
    """(doc_id, score) for each row of ``docs``: higher for better texts, from 0 to 1.

    A null text is scored as an empty one; rows that repeat are scored alike.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = [model.score(features(part)) for part in slices(batch[1])]
            yield pa.RecordBatch.from_arrays([batch[0], pa.array(np.concatenate(scores or [np.zeros(0)]))], ["doc_id", "score"])

    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(run, "doc_id bigint, score double")

"""Spelling variants: rare words that are one letter away from a much more frequent one.

Words are arranged in a trie by how often each group of letters occurs in them, one level for
each group.  A word that differs by one inserted, deleted or replaced letter has at most one
letter more and one letter fewer over all groups, so a search from the top goes on only where it
stays within that budget, and compares letters only with the words it ends at.

The top levels deal the trie out to tasks: each task gets one subtree and the words whose search
leads into it.  How many levels that takes follows from the size of the largest subtree.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postscore.llm.groups import map_groups
from postscore.session import work_root

#: A word is a longest run of these letters.
LETTERS = "[A-Za-z\\u00C0-\\u00FF]+"
LEAST_LETTERS = 6
LEAST_SEEN = 5
#: A form is at least so many times as frequent as its variant.
RATIO = 5

#: Letters of each level of the trie; one more level takes all others.
GROUPS = ["e", "a", "i", "o", "n", "t", "rq", "sj", "lx", "dkz", "hvu", "cgb", "mfpwy"]
LEVELS = len(GROUPS) + 1
#: Counts are told apart up to here, so that each takes four bits.
MOST = 15
#: Words in the largest subtree that goes to one task, unless all levels are used.
SUBTREE = 2000
#: Words that are compared without going further down, and letters compared at once.
FEW = 8
COMPARED = 4_000_000


def count_words(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """(word, n): words of ``LEAST_LETTERS`` letters or more that occur ``LEAST_SEEN`` times or more in all texts.

    Only A-Z are lower-cased.  A null text has no words.
    """
    found = docs.select(F.explode(F.regexp_extract_all(F.col(text_col), F.lit(f"({LETTERS})"))).alias("word"))
    # Counted as written first: far fewer words are left to be lower-cased.
    counts = found.where(F.length("word") >= LEAST_LETTERS).groupBy("word").agg(F.count("*").alias("n"))
    capitals = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    lower = F.translate("word", capitals, capitals.lower()).alias("word")
    return counts.groupBy(lower).agg(F.sum("n").alias("n")).where(F.col("n") >= LEAST_SEEN)


def _levels(word: Column) -> Column:
    """How often the letters of each level occur, as an array."""
    left = lambda letters: F.length(F.translate(word, letters, ""))
    counts = [F.length(word) - left(g) for g in GROUPS]
    return F.array(*(F.least(c, F.lit(MOST)).cast("bigint") for c in [*counts, left("".join(GROUPS))]))


def _packed(levels: list[Column]) -> Column:
    """Counts as one number, four bits each."""
    return sum((c * (1 << 4 * i) for i, c in enumerate(levels)), F.lit(0).cast("bigint"))


def _depth(words: DataFrame) -> int:
    """Levels from the top after which no subtree holds more than ``SUBTREE`` words."""
    levels = [F.col("levels")[i] for i in range(LEVELS)]
    tops = F.array(*(F.struct(F.lit(d).alias("depth"), _packed(levels[:d]).alias("top")) for d in range(LEVELS + 1)))
    sizes = words.select(F.explode(tops).alias("t")).groupBy("t").count()
    deep = sizes.groupBy("t.depth").agg(F.max("count").alias("most")).where(F.col("most") <= SUBTREE)
    return deep.agg(F.min("depth")).first()[0] or LEVELS


def _subtrees(depth: int) -> Column:
    """The subtrees that a search for a word leads into; its own comes first."""
    levels = [F.col("levels")[i] for i in range(depth)]
    own = _packed(levels)
    more = [F.when(c < MOST, own + (1 << 4 * i)) for i, c in enumerate(levels)]
    less = [F.when(c > 0, own - (1 << 4 * i)) for i, c in enumerate(levels)]
    both = [more[i] - (1 << 4 * j) * F.when(levels[j] > 0, 1) for i in range(depth) for j in range(depth) if i != j]
    return F.array_compact(F.array(own, *more, *less, *both))


class _Words:
    """Words as code points in one flat array, and how often each level's letters occur in them."""

    def __init__(self, words: list[str]) -> None:
        self.size = np.fromiter(map(len, words), np.int64, len(words))
        self.start = np.cumsum(self.size) - self.size
        self.codes = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32)
        level = np.full(128, LEVELS - 1)
        for i, letters in enumerate(GROUPS):
            level[[ord(c) for c in letters]] = i
        place = np.repeat(np.arange(len(words)), self.size) * LEVELS + level[np.where(self.codes < 128, self.codes, 0)]
        self.counts = np.minimum(np.bincount(place, minlength=len(words) * LEVELS).reshape(-1, LEVELS), MOST)

    def near(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Whether two different words are one letter apart: all others stand in a common start and end."""
        longer = np.maximum(self.size[a], self.size[b])
        order = np.argsort(longer, kind="stable")
        near = np.zeros(len(a), bool)
        while len(order):
            width = longer[order[: max(1, COMPARED // int(longer[order[0]]))]]
            take = max(1, int(np.searchsorted(width * np.arange(1, len(width) + 1), COMPARED)))
            now, order = order[:take], order[take:]
            x, y, step = a[now], b[now], np.arange(int(longer[now[-1]]))
            inside = step < np.minimum(self.size[x], self.size[y])[:, None]
            last = len(self.codes) - 1
            common = []
            for first, sign in (((self.start[x], self.start[y]), 1), (((self.start + self.size)[x] - 1, (self.start + self.size)[y] - 1), -1)):
                one, two = (self.codes[np.clip(f[:, None] + sign * step, 0, last)] for f in first)
                common.append(np.logical_and.accumulate(inside & (one == two), 1).sum(1))
            near[now] = (common[0] + common[1] >= longer[now] - 1) & (abs(self.size[x] - self.size[y]) <= 1)
        return near


def _search(counts: np.ndarray, held: np.ndarray, asked: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs of a word asked for and a word of the trie ``held`` that the budget lets through."""
    held = held[np.lexsort(counts[held].T[::-1])]
    none = np.zeros(len(asked), np.int64)
    stack = [(0, len(held), 0, asked, none, none)]
    while stack:
        # A node is a range of the sorted words; its children are the runs of one count at its level.
        low, high, level, words, surplus, deficit = stack.pop()
        if high - low <= FEW or level == LEVELS:
            step = max(1, COMPARED // len(words))
            for k in range(low, high, step):
                some = held[k : min(k + step, high)]
                a, b = np.repeat(words, len(some)), np.tile(some, len(words))
                change = counts[a, level:] - counts[b, level:]
                more = np.repeat(surplus, len(some)) + np.maximum(change, 0).sum(1)
                fewer = np.repeat(deficit, len(some)) + np.maximum(-change, 0).sum(1)
                fits = (more <= 1) & (fewer <= 1) & (a != b)
                yield a[fits], b[fits]
            continue
        here = counts[held[low:high], level]
        cuts = np.concatenate([[0], np.flatnonzero(np.diff(here)) + 1, [high - low]])
        for start, end in zip(cuts[:-1].tolist(), cuts[1:].tolist()):
            change = counts[words, level] - here[start]
            more, fewer = surplus + np.maximum(change, 0), deficit + np.maximum(-change, 0)
            go = (more <= 1) & (fewer <= 1)
            if go.any():
                stack.append((low + start, low + end, level + 1, words[go], more[go], fewer[go]))


def _near(table: pa.Table, bounds: np.ndarray) -> Iterator[pa.RecordBatch]:
    """For each word and subtree: how many near words it has there, and the most frequent of them."""
    names = table["word"].to_pylist()
    words, n, own = _Words(names), table["n"].to_numpy(), table["own"].to_numpy()
    rank = np.empty(len(names), np.int64)
    rank[sorted(range(len(names)), key=names.__getitem__)] = np.arange(len(names))
    for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
        rows = np.arange(a, b)
        held, pairs = rows[own[a:b]], []
        if len(held):
            for x, y in _search(words.counts, held, rows):
                near = words.near(x, y)
                pairs.append((x[near], y[near]))
        x, y = (np.concatenate(p) for p in zip(*pairs)) if pairs else (rows[:0], rows[:0])
        order = np.lexsort([rank[y], -n[y], x])
        word, first, count = np.unique(x[order], return_index=True, return_counts=True)
        best = y[order[first]]
        columns = [table["word"].take(pa.array(word)), pa.array(count), table["word"].take(pa.array(best)), pa.array(n[best])]
        yield pa.RecordBatch.from_arrays([c.combine_chunks() if isinstance(c, pa.ChunkedArray) else c for c in columns], ["word", "n_near", "form", "form_n"])


def spelling_variants(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """(word, form, root, n, n_near, form_n) for every word that ``count_words`` finds in the texts.

    Two words are near if one inserted, deleted or replaced letter makes one the other; n_near counts
    a word's near words.  Its ``form`` is the most frequent of them (of equally frequent ones the first
    in code-point order) if that is ``RATIO`` times as frequent or more, else null; form_n is the form's
    n.  ``root`` is where the forms lead in the end, the word itself if it has none.  Null and empty
    texts have no words; each repeated row counts again; other columns don't matter.
    """
    work_root(docs.sparkSession)
    # Written down with its letter counts, which many expressions below read.
    words = count_words(docs, text_col).withColumn("levels", _levels(F.col("word"))).checkpoint()
    sent = words.select("word", "n", F.posexplode(_subtrees(_depth(words))).alias("place", "subtree"))
    sent = sent.select("subtree", "word", "n", (F.col("place") == 0).alias("own"))
    found = map_groups(sent, ["subtree"], _near, "word string, n_near bigint, form string, form_n bigint")
    best = F.min(F.struct((-F.col("form_n")).alias("order"), "form", "form_n")).alias("best")
    near = words.join(found.groupBy("word").agg(F.sum("n_near").alias("n_near"), best), "word", "left")
    has_form = F.col("best.form_n") >= RATIO * F.col("n")
    formed = near.select(
        "word",
        "n",
        F.coalesce("n_near", F.lit(0)).cast("bigint").alias("n_near"),
        F.when(has_form, F.col("best.form")).alias("form"),
        F.when(has_form, F.col("best.form_n")).alias("form_n"),
    ).checkpoint()
    steps = formed.where("form is not null").select("word", F.col("form").alias("root")).checkpoint()
    while True:
        # Each round follows twice as many forms; each form is RATIO times as frequent, so there are few.
        further = steps.join(steps.select(F.col("word").alias("root"), F.col("root").alias("beyond")), "root", "left").checkpoint()
        if not further.where("beyond is not null").limit(1).count():
            break
        steps = further.select("word", F.coalesce("beyond", "root").alias("root"))
    return formed.join(steps, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )

"""Licence notices in texts: phrases and identifier tags found in one pass, expressions evaluated.

An Aho-Corasick automaton reads each text's words, joined by single spaces, and reports
every place of every phrase.  An identifier tag is followed by a licence expression; a
shunting-yard parser evaluates it: of licences joined by "or" the freest counts, of those
joined by "and" the strictest, and "with" adds an exception to one licence.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postscore.llm.words import ALNUM

#: Phrases that are counted as places, with their labels.
BASE_PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}
#: Further notices; they add labels only.
NOTICES = {
    "permission is hereby granted free of charge": "mit",
    "apache license": "apache-2",
    "gnu general public license": "gpl",
    "gnu lesser general public license": "lgpl",
    "gnu affero general public license": "agpl",
    "mozilla public license": "mpl",
    "redistribution and use in source and binary forms": "bsd",
    "creative commons attribution": "cc-by",
    "creative commons attribution noncommercial": "cc-by-nc",
    "cc by sa": "cc-by-sa",
    "cc by 4": "cc-by",
    "all rights reserved": "all-rights-reserved",
}
TAG = "spdx license identifier"

#: How freely texts may be reused under a licence, from 0 to 1, by the start of its name.
FREEDOM = {
    "0bsd": 1.0,
    "agpl": 0.4,
    "all-rights-reserved": 0.1,
    "apache": 0.9,
    "bsd": 0.9,
    "cc-by": 0.8,
    "cc-by-nc": 0.2,
    "cc-by-nd": 0.3,
    "cc-by-sa": 0.6,
    "cc0": 1.0,
    "gpl": 0.5,
    "isc": 0.9,
    "lgpl": 0.6,
    "mit": 0.9,
    "mpl": 0.7,
    "unlicense": 1.0,
}
#: For licences that the table doesn't have.
UNKNOWN = 0.3
#: What an exception adds.
EXCEPTION = 0.1

#: Names that tags have for licences which the phrases label otherwise.
SAME = {"apache-2.0": "apache-2"}

_STRENGTH = {"or": 1, "and": 2, "with": 3}
_TOKEN = re.compile(r"[ \t]*([()]|[A-Za-z0-9][A-Za-z0-9.+-]*)")
_TAGGED = re.compile(r"spdx-license-identifier:", re.IGNORECASE | re.ASCII)


def freedom(licence: str) -> float:
    fits = [name for name in FREEDOM if licence.startswith(name)]
    return FREEDOM[max(fits, key=len)] if fits else UNKNOWN


def evaluate(text: str, at: int = 0) -> tuple[list[str], float] | None:
    """Licences and freedom of the expression that starts at ``at`` and ends where it can't go on.

    None if there is no licence.  Open parentheses and a trailing operator are let go.
    """
    values: list[float] = []
    waiting: list[str] = []
    licences: list[str] = []

    def apply() -> None:
        operator, right = waiting.pop(), values.pop()
        left = values.pop()
        values.append({"or": max, "and": min, "with": lambda a, _: min(1.0, a + EXCEPTION)}[operator](left, right))

    operand = True
    while match := _TOKEN.match(text, at):
        token = match[1].lower()
        if operand and token == "(":
            waiting.append(token)
        elif operand and token != ")" and token not in _STRENGTH:
            if waiting and waiting[-1] == "with":
                values.append(0.0)
            else:
                licences.append(token.rstrip("."))
                values.append(freedom(token))
            operand = False
        elif not operand and token == ")" and "(" in waiting:
            while waiting[-1] != "(":
                apply()
            waiting.pop()
        elif not operand and token in _STRENGTH:
            while waiting and _STRENGTH.get(waiting[-1], 0) >= _STRENGTH[token]:
                apply()
            waiting.append(token)
            operand = True
        else:
            break
        at = match.end()
    while operand and waiting:
        operand = waiting.pop() == "("
    while waiting:
        if waiting[-1] == "(":
            waiting.pop()
        else:
            apply()
    return (licences, values[-1]) if licences else None


@lru_cache
def _automaton():
    import ahocorasick

    machine = ahocorasick.Automaton()
    for phrase, label in {**NOTICES, **BASE_PHRASES}.items():
        machine.add_word(f" {phrase} ", (phrase, label))
    machine.add_word(f" {TAG} ", (TAG, None))
    machine.make_automaton()
    return machine


_SPACES = bytes(b or 0x20 for b in ALNUM.tolist())


def scan(text: str) -> tuple[int, int, int | None, int | None, str, str, float]:
    """Number of words, places of base phrases, first and last place, base labels, all labels, score."""
    words = text.encode().translate(_SPACES).split()
    # One character for each byte: places stay countable, and the phrases are ASCII.
    joined = f" {b' '.join(words).decode('latin-1')} "
    places, base, labels, scores = [], set(), set(), []
    tagged, spaces, seen = False, 0, 0
    for end, (phrase, label) in _automaton().iter(joined):
        if label is None:
            tagged = True
            continue
        # Places come in order, so spaces are counted on from the last one.
        spaces += joined.count(" ", seen, end + 1)
        seen = end + 1
        labels.add(label)
        scores.append(freedom(label))
        if phrase in BASE_PHRASES:
            base.add(label)
            places.append(spaces - phrase.count(" ") - 2)
    for tag in _TAGGED.finditer(text) if tagged else ():
        if found := evaluate(text, tag.end()):
            labels.update(SAME.get(licence, licence) for licence in found[0])
            scores.append(found[1])
    first, last = (min(places), max(places)) if places else (None, None)
    return len(words), len(places), first, last, ",".join(sorted(base)), ",".join(sorted(labels)), min(scores, default=0.0)


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = ["n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score"]
    kinds = [*[pa.int64()] * 4, pa.string(), pa.string(), pa.float64()]
    for batch in batches:
        found = [scan(x.as_py() or "") for x in batch[1]]
        columns = [pa.array(c, k) for c, k in zip(zip(*found), kinds)] if found else [pa.array([], k) for k in kinds]
        yield pa.RecordBatch.from_arrays([batch[0], *columns], ["doc_id", *names])


def license_notices(docs: DataFrame) -> DataFrame:
    """Licence notices of each row of ``docs`` (doc_id and text; other columns are ignored).

    Words are runs of ASCII letters, digits and characters beyond ASCII, A-Z in lower case.
    score is how freely the text may be reused under the strictest of its notices, and 0
    where it has none; first_word and last_word are null without a base phrase.  A null
    text is an empty one; the work grows with a text's length.  Repeated rows have a result each.
    """
    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(
        _scan,
        "doc_id bigint, n_words bigint, n_base bigint, first_word bigint, last_word bigint, "
        "base_labels string, labels string, score double",
    )

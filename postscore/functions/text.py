"""Column functions over post text.

All of them are built-in Spark expressions, so they run inside whole-stage
code generation (or as interpreted higher-order functions) on the executors.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Stop words of the production classifier; they replace Spark's long English list.
DEFAULT_STOP_WORDS = ["http", "https", "amp", "rt", "t", "c", "the"]

# A token is a maximal run of ASCII word characters after lower-casing, which
# is what splitting on Java's \W yields: 'Café über' gives caf, ber.
TOKEN_PATTERN = r"[a-z0-9_]+"


def tokenize(text: Column | str) -> Column:
    """Lower-case, split at every character outside [A-Za-z0-9_], drop empty pieces.

    Null text gives a null array.
    """
    return F.regexp_extract_all(F.lower(_col(text)), F.lit(TOKEN_PATTERN), 0)


def remove_stop_words(tokens: Column | str, stop_words: Iterable[str] | Column) -> Column:
    """Drop stop words, keeping order and repeats (unlike array_except)."""
    words = stop_words if isinstance(stop_words, Column) else F.array(*[F.lit(w.lower()) for w in stop_words])
    return F.filter(_col(tokens), lambda t: ~F.array_contains(words, t))


def model_tokens(text: Column | str, stop_words: Iterable[str] | Column) -> Column:
    """The token list a bag-of-words model counts: tokenize, then remove its stop words."""
    return remove_stop_words(tokenize(text), stop_words)


def normalize_whitespace(text: Column | str) -> Column:
    """Lower-case, collapse runs of spaces, tabs and line breaks to one space, trim."""
    return F.trim(F.regexp_replace(F.lower(_col(text)), r"[ \t\r\n]+", " "))


def word_count(normalized: Column | str) -> Column:
    """Number of space-separated words of an already normalized text (0 when empty)."""
    c = _col(normalized)
    return F.when(c == "", F.lit(0)).otherwise(F.size(F.split(c, " ")))


def code_points(text: Column | str) -> Column:
    """Length in Unicode code points (Spark's length counts code points)."""
    return F.length(_col(text))


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c

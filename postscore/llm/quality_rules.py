"""Quality rules as a ledger of failure bits.

Every rule is evaluated once for each document; a failed rule sets its bit in
``failed``, and the measurements stay beside it.  A policy is a set of rules, kept as a
bit mask under a version name, so applying another version, or asking what one rule
costs, reads the ledger and never the texts.

All work is on Spark's own functions.  An array that a lambda reads is bound to a
variable first (``_let``): it is then computed once for the text, not once for each
element.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: White space between words: space and the controls 9 to 13.
SPACE = "[\\x20\\x09-\\x0D]+"
WINDOW = 5

#: Name and failure condition of each rule over the measurements; the place is the bit.
RULES: list[tuple[str, str]] = [
    ("too_few_words", "n_words < 10"),
    ("repeated_windows", "100 * n_repeat_words > 20 * n_words"),
    ("many_symbols", "100 * n_symbols > 25 * n_words"),
    ("repeated_lines", "2 * n_dup_lines > n_lines"),
    ("odd_word_length", "word_chars > 20 * n_words or word_chars < 2 * n_words"),
    ("shouting", "2 * n_capitals > word_chars"),
]

#: Rules of each policy version.
POLICIES: dict[str, list[str]] = {
    "base": ["too_few_words", "repeated_windows"],
    "v1": [name for name, _ in RULES],
}


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    return F.transform(F.array(value), use)[0]


def _repeated_words(words: Column) -> Column:
    """Words inside windows of ``WINDOW`` words that occur twice or more in the array."""

    def covered(hashes: Column) -> Column:
        pairs = F.array_sort(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))

        def positions(s: Column) -> Column:
            last = F.size(s) - 1
            twice = lambda x, j: ((j > 0) & (F.get(s, j - 1)["h"] == x["h"])) | ((j < last) & (F.get(s, j + 1)["h"] == x["h"]))
            return F.array_sort(F.transform(F.filter(s, twice), lambda x: x["i"]))

        def length(p: Column) -> Column:
            steps = F.transform(p, lambda x, j: F.least(F.coalesce(F.get(p, j + 1) - x, F.lit(WINDOW)), F.lit(WINDOW)))
            return F.aggregate(steps, F.lit(0).cast("bigint"), lambda total, x: total + x)

        return _let(pairs, lambda s: _let(positions(s), length))

    def hashed(codes: Column) -> Column:
        starts = F.sequence(F.lit(0), F.size(codes) - WINDOW)
        return F.transform(starts, lambda i: F.xxhash64(*(F.get(codes, i + j) for j in range(WINDOW))))

    some = lambda h: F.when(F.size(F.array_distinct(h)) < F.size(h), covered(h)).otherwise(F.lit(0).cast("bigint"))
    counted = _let(F.transform(words, lambda w: F.xxhash64(w)), lambda codes: _let(hashed(codes), some))
    return F.when(F.size(words) > WINDOW, counted).otherwise(F.lit(0).cast("bigint"))


def measurements(text: Column) -> Column:
    """Array of one struct of everything the rules measure; a null text measures as an empty one."""

    def measured(t: Column) -> Column:
        trimmed = F.lit(" \t\n\x0b\x0c\r")
        bare = F.btrim(t, trimmed)
        words = F.when(bare == "", F.array().cast("array<string>")).otherwise(F.split(bare, SPACE))
        lines = F.filter(F.split(t, "\n"), lambda x: F.btrim(x, trimmed) != "")
        count = lambda pattern: (F.size(F.split(t, pattern)) - 1).cast("bigint")
        return _let(
            F.struct(words.alias("words"), lines.alias("lines")),
            lambda p: F.struct(
                F.size(p["words"]).cast("bigint").alias("n_words"),
                F.length(F.array_join(p["words"], "")).cast("bigint").alias("word_chars"),
                count("[#*$%&|<>]").alias("n_symbols"),
                F.size(p["lines"]).cast("bigint").alias("n_lines"),
                (F.size(p["lines"]) - F.size(F.array_distinct(p["lines"]))).cast("bigint").alias("n_dup_lines"),
                _repeated_words(p["words"]).alias("n_repeat_words"),
                count("[A-Z]").alias("n_capitals"),
            ),
        )

    return F.transform(F.array(F.coalesce(text, F.lit(""))), measured)


def mask(rules: list[str]) -> int:
    names = [name for name, _ in RULES]
    return sum(1 << names.index(r) for r in set(rules))


def ledger(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` with the struct ``quality``: the measurements and ``failed``, one bit for each failed rule.

    A null text counts as empty.  Rows and their other columns stay as they are; a column
    named ``quality`` is replaced.
    """
    columns = [c for c in docs.columns if c != "quality"]
    # explode keeps the struct from being computed again for each field that is read.
    measured = docs.select(*columns, F.explode(measurements(docs[text_col])).alias("quality"))
    bits = " + ".join(f"if({_qualified(rule)}, {1 << i}L, 0L)" for i, (_, rule) in enumerate(RULES))
    return measured.withColumn("quality", F.expr(f"named_struct({_fields()}, 'failed', {bits})"))


MEASURES = ["n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words", "n_capitals"]


def _fields() -> str:
    return ", ".join(f"'{m}', quality.{m}" for m in MEASURES)


def _qualified(rule: str) -> str:
    return " ".join(f"quality.{w}" if w in MEASURES else w for w in rule.split())


def apply_policy(judged: DataFrame, version: str = "v1") -> DataFrame:
    """Rows of a ledger that pass every rule of the policy."""
    return judged.where(F.col("quality.failed").bitwiseAND(F.lit(mask(POLICIES[version]))) == 0)


def ablation(judged: DataFrame, version: str = "v1") -> DataFrame:
    """For each rule of a policy: documents that fail it, and those it alone rejects.

    One pass over the failure bits; the texts are not read again.
    """
    policy = mask(POLICIES[version])
    patterns = judged.groupBy(F.col("quality.failed").bitwiseAND(F.lit(policy)).alias("bits")).count()
    rules = F.array(
        *(F.struct(F.lit(n).alias("rule"), F.lit(mask([n])).cast("bigint").alias("bit")) for n in POLICIES[version])
    )
    return (
        patterns.select("bits", "count", F.explode(rules).alias("r"))
        .groupBy(F.col("r.rule").alias("rule"))
        .agg(
            F.sum(F.when(F.col("bits").bitwiseAND(F.col("r.bit")) != 0, F.col("count")).otherwise(0)).alias("fail"),
            F.sum(F.when(F.col("bits") == F.col("r.bit"), F.col("count")).otherwise(0)).alias("only_this"),
        )
    )

"""Spelling variants against a comparison of all pairs, on words made up for the tests."""

import collections
import random
import re

import numpy as np
import pytest

from postscore.llm import spelling

SCHEMA = "text string, word string, n int"


def near(a, b):
    if abs(len(a) - len(b)) > 1 or a == b:
        return False
    if len(a) > len(b):
        a, b = b, a
    k = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a[k + (len(a) == len(b)) :] == b[k + 1 :]


def plain(texts):
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    seen = collections.Counter(w.translate(lower) for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", t or ""))
    n = {w: c for w, c in seen.items() if len(w) >= 6 and c >= 5}
    found = {}
    for w in n:
        like = sorted((x for x in n if near(w, x)), key=lambda x: (-n[x], x))
        found[w] = (like[0] if like and n[like[0]] >= 5 * n[w] else None, len(like))
    rows = set()
    for w, (form, count) in found.items():
        root = w
        while found[root][0]:
            root = found[root][0]
        rows.add((w, form, root, n[w], count, n.get(form)))
    return rows


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(6)
    stems = ["".join(rng.choice("aeinstÉéßÿ") for _ in range(rng.randint(5, 9))) for _ in range(60)]
    out = [None, "", "short", "e" * 40_000, " ".join(["e" * 40_001] * 5 + ["e" * 40_000] * 30), "Ungleich " * 6]
    for stem in stems:
        word, times = stem, 5
        for _ in range(rng.randint(1, 3)):
            out.append(f" {word},{word.upper() if word.isascii() else word};" * times)
            at, times = rng.randrange(len(word)), times * 5
            word = word[:at] + rng.choice(["", "a", "ß", "t"]) + word[at + rng.randint(0, 1) :]
    return out + out[-5:]


@pytest.mark.parametrize("subtree", [2000, 4, 0])
def test_variants_equal_all_pairs(spark, texts, subtree, monkeypatch):
    monkeypatch.setattr(spelling, "SUBTREE", subtree)
    rows = [(t, "clash", 1) for t in texts]
    got = spelling.spelling_variants(spark.createDataFrame(rows, SCHEMA)).collect()
    want = plain(texts)
    assert {tuple(r) for r in got} == want and len(got) == len(want)
    assert sum(f is not None and f != r for _, f, r, *_ in want) > 3


def test_letters_are_compared_in_bounded_steps(monkeypatch):
    monkeypatch.setattr(spelling, "COMPARED", 20)
    words = ["abcdef", "abcdf", "abcdefg", "xabcdef", "abcxef", "fedcba", "aaaaaa", "aaaaaaa", "a" * 50, "a" * 51, "a" * 53]
    a, b = (x.ravel() for x in np.meshgrid(range(len(words)), range(len(words))))
    a, b = a[a != b], b[a != b]
    assert spelling._Words(words).near(a, b).tolist() == [near(words[i], words[j]) for i, j in zip(a, b)]


def test_no_texts(spark):
    assert spelling.spelling_variants(spark.createDataFrame([], SCHEMA)).count() == 0

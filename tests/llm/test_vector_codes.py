"""Vector codes against plain loops in whole numbers, on vectors made up for the tests."""

import math
import random

import numpy as np
import pytest

from postscore.llm import queries, vector_codes

SCHEMA = "vec_id bigint, embedding array<float>, label int, code string"


def plain(rows, entries=16, rounds=6):
    """Codebooks, and (code, error) by id, by comparing every part with every entry."""
    vectors = {i: [math.floor(4096 * x) for x in v] for i, v, *_ in rows}
    cut = lambda v, p: tuple(v[p * len(v) // 8 : (p + 1) * len(v) // 8])
    books = [[cut(vectors[i], p) for i in sorted(vectors)[:entries]] for p in range(8)]

    def assign(part, book):
        return min((sum((a - b) ** 2 for a, b in zip(part, e)), k) for k, e in enumerate(book))

    for _ in range(rounds):
        for p, book in enumerate(books):
            members = {}
            for v in vectors.values():
                members.setdefault(assign(cut(v, p), book)[1], []).append(cut(v, p))
            for k, parts in members.items():
                book[k] = tuple(sum(x) // len(parts) for x in zip(*parts))
    found = {i: [assign(cut(v, p), books[p]) for p in range(8)] for i, v in vectors.items()}
    return books, {i: ("".join(f"{k:02x}" for _, k in f), sum(d for d, _ in f)) for i, f in found.items()}


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(5)
    draw = lambda: [round(rng.gauss(0, 0.3), 2) for _ in range(16)]
    made = [(i, draw(), rng.choice([1, 2, None]), "clash") for i in range(300)]
    # Equal vectors, and some that lie between entries.
    return made + [(300 + i, made[i % 5][1], 3, None) for i in range(40)] + [(400, [0.0] * 16, 3, None)]


def test_codes_equal_plain_loops(spark, rows, tmp_path):
    bad = [None, [], [1.0] * 15 + [None], [float("nan")] * 16, [float("inf")] + [0.0] * 15]
    odd = [(-1 - i, v, 1, None) for i, v in enumerate(bad)]
    spark.createDataFrame(rows + odd, SCHEMA).repartition(5).write.parquet(f"{tmp_path}/embeddings.parquet")
    got = queries.compress_embeddings(spark, str(tmp_path)).collect()
    float32 = [(i, np.array(v, np.float32).tolist()) for i, v, *_ in rows]
    books, want = plain(float32)
    assert {r.vec_id: (r.code, r.error) for r in got} == want and len(got) == len(rows)
    labels = {i: label for i, _, label, _ in rows}
    for r in got:
        assert r.label_error == sum(e for i, (_, e) in want.items() if labels[i] == labels[r.vec_id])
    restored = vector_codes.restore([want[400][0]], np.array(books))
    assert restored.shape == (1, 16) and abs(restored).max() < 1


def test_search_by_sums_equals_full_search():
    rng = np.random.default_rng(3)
    for size in (1, 2, 7):
        values, entries = rng.integers(-4, 5, (500, size)), rng.integers(-4, 5, (16, size))
        all_ = ((values[:, None] - entries) ** 2).sum(2)
        number, distance = vector_codes.nearest(values, entries)
        assert (number == all_.argmin(1)).all() and (distance == all_.min(1)).all()


def test_few_vectors_repeated_rows_and_none(spark, tmp_path):
    few = [(None, [0.5] * 8, None, None), (None, [0.5] * 8, None, None), (2, [0.25] * 8, None, None)]
    for name, made in (("few", few), ("none", [])):
        spark.createDataFrame(made, SCHEMA).write.parquet(f"{tmp_path}/{name}/embeddings.parquet")
        assert queries.compress_embeddings(spark, f"{tmp_path}/{name}").count() == len(made)

"""Archives written and read again, with payloads that look like records."""

import hashlib
import random

import pytest

from postscore.llm import queries, warc

rng = random.Random(9)


def prose(n):
    return " ".join(rng.choice(["wörld", "of", "paper", "and", "stone"]) for _ in range(n))


@pytest.fixture(scope="module")
def rows():
    """Made-up pages; some payloads hold whole records, parts of them, or only the mark."""
    record = "WARC/1.0\r\nWARC-Type: response\r\nContent-Length: 5\r\n\r\nhello\r\n\r\n"
    shared, marked = prose(300), prose(90) + record * 3 + prose(90)
    texts = [None, "", "x", "y" * 999, "y" * 1000, "WARC/1.", "WARC/1.0\r\n", f"{record}{record}", record[:-4], f"é\r\n\r\n{record}"]
    texts += [*texts, shared, marked, shared, marked, shared, "é" * 499, "é" * 500, "é" * 500, prose(30_000) + record]
    return [(i, f"http://made.up/{i}\r\nX: y", t, "clash") for i, t in enumerate(texts)] + [(None, None, shared, None), (None, None, "no id", None)]


@pytest.mark.parametrize("split", [None, 700])
def test_pages_come_back(spark, rows, tmp_path, split):
    spark.createDataFrame(rows, "page_id bigint, url string, html string, type string").repartition(3).write.parquet(f"{tmp_path}/pages.parquet")
    if split:
        spark.conf.set("spark.sql.files.maxPartitionBytes", split)
        spark.conf.set("spark.sql.files.openCostInBytes", 0)
    try:
        got = [tuple(r) for r in queries.archive_pages(spark, str(tmp_path)).collect()]
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
        spark.conf.unset("spark.sql.files.openCostInBytes")
    want = []
    for i, _, t, _ in rows:
        body = (t or "").encode()
        first = max(j for j, _, u, _ in rows if u == t and j is not None) if len(body) >= 1000 else i
        kind = ("response", None) if i == first else ("revisit", first)
        want.append((i, len(body), hashlib.sha1(body).hexdigest(), *kind))
    order = lambda r: (r[0] is None, r[0] or 0, r[1])
    assert sorted(got, key=order) == sorted(want, key=order)


def test_payloads_are_read_by_place(spark, rows, tmp_path):
    warc.write_archive(spark.createDataFrame(rows, "page_id bigint, url string, html string, type string"), f"{tmp_path}/a")
    places = warc.candidates(spark, f"{tmp_path}/a")
    records = warc.verified(places).where("type = 'response' and id is not null").checkpoint()
    got = records.join(warc.read_payloads(spark, f"{tmp_path}/a", places, records), ["file", "at"]).select("id", "payload").collect()
    texts = {str(i): (t or "").encode() for i, _, t, _ in rows}
    assert len(got) == records.count() > 15 and all(bytes(r.payload) == texts[r.id] for r in got)


def test_broken_files(spark, tmp_path):
    record = "WARC/1.0\r\nWARC-Type: response\r\nWARC-Record-ID: <urn:uuid:{}>\r\nContent-Length: {}\r\n\r\nhello\r\n\r\n"
    files = {"cut": record.format("a", 5) + record.format("b", 5)[:-6], "wrong": record.format("c", 5) + record.format("d", 4) + record.format("e", 5), "junk": "junk" + record.format("f", 5), "none": ""}
    for name, text in files.items():
        (tmp_path / name).write_bytes(text.encode())
    assert sorted(r.id for r in warc.read_index(spark, str(tmp_path)).collect()) == ["urn:uuid:a", "urn:uuid:c"]


def test_no_pages(spark, tmp_path):
    spark.createDataFrame([], "page_id bigint, url string, html string").write.parquet(f"{tmp_path}/pages.parquet")
    assert queries.archive_pages(spark, str(tmp_path)).count() == 0

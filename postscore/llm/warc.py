"""Web archives (WARC): pages written as records, and records found again in files of any size.

A reader that starts in the middle of a file can't tell a record from a payload that holds the
text of one.  So every task lists each place in its part of a file where a record may start, with
the place where that record says it ends.  A true record is one that the links from the file's
first byte lead to.  Each task first shortens the links within its part of a file to one jump out
of it; doubling jumps then find where the chain enters each part, in logarithmic rounds.

Spark's text source does the splitting, with the mark that starts a record as line separator, so
archives are read and written wherever Spark can, and no file has to fit into one task.  Files are
not compressed.
"""

from __future__ import annotations

from collections.abc import Iterator
from datetime import datetime, timezone

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from postscore.llm.groups import join_few, map_groups
from postscore.session import work_root

MARK = "WARC/1."
GAP = "\r\n\r\n"
#: Payloads of fewer bytes are written again each time; a record that points elsewhere saves nothing.
LEAST_SHARED = 1000

_REVISIT = "http://netpreserve.org/warc/1.0/revisit/identical-payload-digest"
_ID = "urn:x-page:"


# -- writing ---------------------------------------------------------------------------------


def _lines(*fields: tuple[str, Column | str]) -> Column:
    """Header fields, one a line; a null value leaves its field out."""
    values = [(name, F.lit(v) if isinstance(v, str) else v.cast("string")) for name, v in fields]
    return F.concat(*(F.coalesce(F.concat(F.lit(f"{name}: "), v, F.lit("\r\n")), F.lit("")) for name, v in values))


def write_archive(pages: DataFrame, folder: str, id_col: str = "page_id", url_col: str = "url", payload_col: str = "html") -> None:
    """Write one record for each row of ``pages`` into new WARC files in ``folder``.

    Of the rows with equal payloads of ``LEAST_SHARED`` bytes or more, that with the greatest id
    holds the payload (all of them, if the id repeats); the others are revisits that refer to it.
    A null payload is an empty one.  Rows without an id are written without one; nothing refers
    to them unless all rows with that payload are such.  Other columns are not written.
    """
    work_root(pages.sparkSession)
    body = F.coalesce(F.col(payload_col).cast("binary"), F.lit(b""))
    # A line break in a URL would end its header field.
    url = F.coalesce(F.regexp_replace(url_col, "[\\x00-\\x20\\x7F]+", ""), F.lit("about:blank"))
    rows = pages.select(F.col(id_col).alias("id"), url.alias("url"), body.alias("body"))
    rows = rows.withColumns({"digest": F.sha1("body"), "size": F.octet_length("body")})
    shared = rows.where(F.col("size") >= LEAST_SHARED).groupBy("digest").agg(F.max("id").alias("first"), F.count("*").alias("n"))
    rows = join_few(rows, shared.where("n > 1").select("digest", "first").checkpoint(), "digest", "left")
    again = F.col("first").isNotNull() & ~F.col("id").eqNullSafe(F.col("first"))
    http = F.concat(
        F.lit("HTTP/1.1 200 OK\r\n"),
        _lines(("Content-Type", "text/html; charset=utf-8"), ("Content-Length", F.col("size"))),
        F.lit("\r\n"),
    )
    named = lambda c: F.concat(F.lit(f"<{_ID}"), F.col(c).cast("string"), F.lit(">"))
    header = _lines(
        ("WARC-Type", F.when(again, "revisit").otherwise("response")),
        ("WARC-Record-ID", named("id")),
        ("WARC-Date", datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")),
        ("WARC-Target-URI", F.col("url")),
        ("WARC-Payload-Digest", F.concat(F.lit("sha1:"), F.col("digest"))),
        ("WARC-Profile", F.when(again, _REVISIT)),
        ("WARC-Refers-To", F.when(again, named("first"))),
        ("Content-Type", "application/http; msgtype=response"),
        ("Content-Length", F.octet_length(http) + F.when(again, 0).otherwise(F.col("size"))),
    )
    text = F.concat(F.lit(f"{MARK}0\r\n"), header, F.lit("\r\n"), http, F.when(again, "").otherwise(F.col("body").cast("string")))
    # Every record ends with two line breaks, also the last one.
    rows.select(text.alias("value")).write.option("lineSep", GAP).text(folder)


# -- reading ---------------------------------------------------------------------------------


def _text(spark: SparkSession, folder: str) -> DataFrame:
    """Pieces of all files between marks, without the marks."""
    return spark.read.option("lineSep", MARK).option("recursiveFileLookup", "true").text(folder)


def _described(value: Column) -> dict[str, Column]:
    """What a piece says if a record starts with it; ``length`` (without the mark) is null if none can."""
    head = F.substring_index(value, GAP, 1)
    start = F.octet_length(head) + len(GAP)
    field = lambda name: F.nullif(F.regexp_extract(head, f"(?im)^{name}:[ \\t]*(.*?)[ \\t]*\\r?$", 1), F.lit(""))
    block = field("Content-Length").try_cast("bigint")
    rest = F.substr(value.cast("binary"), (start + 1).cast("int"))
    is_http = F.coalesce(field("Content-Type").startswith("application/http"), F.lit(False))
    http = F.when(is_http, F.octet_length(F.substring_index(rest.cast("string"), GAP, 1)) + len(GAP)).otherwise(0)
    size = F.greatest(block - http, F.lit(0))
    payload = F.substr(rest, (http + 1).cast("int"), size.cast("int"))
    name = lambda c: F.regexp_replace(field(c), f"^<(?:{_ID})?|>$", "")
    return {
        "length": F.when((start <= F.octet_length(value)) & (block >= 0), start + block + len(GAP)),
        "type": F.lower(field("WARC-Type")),
        "id": name("WARC-Record-ID"),
        "url": field("WARC-Target-URI"),
        "refers_to": name("WARC-Refers-To"),
        "stated_digest": field("WARC-Payload-Digest"),
        "payload": payload,
    }


FIELDS = ["type", "id", "url", "refers_to", "stated_digest"]


def candidates(spark: SparkSession, folder: str) -> DataFrame:
    """Every place where a record may start: file, at (byte), next (where the record says it ends), and its fields.

    ``size`` is the distance to the next such place, ``last`` marks a record that ends with its file.
    payload_bytes and payload_digest are given where the record reaches from one place to the next.
    """
    work_root(spark)
    told = _described(F.col("value"))
    whole = told["length"] == F.octet_length("value")
    pieces = _text(spark, folder).select(
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("order"),
        (F.octet_length("value") + len(MARK)).cast("bigint").alias("size"),
        (told["length"] + len(MARK)).alias("claimed"),
        *(told[f].alias(f) for f in FIELDS),
        F.when(whole, F.octet_length(told["payload"])).cast("bigint").alias("payload_bytes"),
        F.when(whole, F.sha1(told["payload"])).alias("payload_digest"),
        F.xxhash64("value").alias("hash"),
    )
    # The order holds for one reading only, so it is written down before anything is built on it.
    pieces = pieces.checkpoint()
    before = Window.partitionBy("file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = pieces.groupBy("file", "block").agg(F.sum("size").alias("bytes"))
    blocks = blocks.select("file", "block", F.coalesce(F.sum("bytes").over(before), F.lit(0)).alias("base"))
    within = Window.partitionBy("file", "block").orderBy("order").rowsBetween(Window.unboundedPreceding, 0)
    at = F.col("base") + F.sum("size").over(within) - F.col("size") - len(MARK)
    placed = pieces.join(blocks, ["file", "block"]).withColumn("at", at)
    ends = placed.groupBy("file").agg(F.max(F.col("at") + F.col("size")).alias("end"))
    placed = placed.join(ends, "file").withColumn("next", F.col("at") + F.col("claimed"))
    # What stands before the first mark is no record.
    return placed.where("at >= 0").withColumn("last", F.col("next") == F.col("end")).drop("order", "base", "end", "claimed").checkpoint()


def _leave(table: pa.Table, bounds: np.ndarray) -> Iterator[pa.RecordBatch]:
    """For each link, where the chain that it is part of leaves the part of the file."""
    at, next_ = table["at"].to_pylist(), table["next"].to_pylist()
    leaves: list[int] = []
    for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
        out: dict[int, int] = {}
        # Links lead forwards, so each one's successor is known before it.
        for i in sorted(range(a, b), key=at.__getitem__, reverse=True):
            out[at[i]] = out.get(next_[i], next_[i])
        leaves += [out[x] for x in at[a:b]]
    yield pa.RecordBatch.from_arrays([table["name"].combine_chunks(), pa.array(at, pa.int64()), pa.array(leaves, pa.int64())], ["name", "at", "next"])


def _follow(table: pa.Table, bounds: np.ndarray) -> Iterator[pa.RecordBatch]:
    """The places on the chain that enters each part of a file."""
    names, found = table["name"].to_pylist(), []
    for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
        rows = table.slice(a, b - a)
        links, place = dict(zip(rows["at"].to_pylist(), rows["next"].to_pylist())), rows["entry"][0].as_py()
        while place in links:
            found.append((names[a], place))
            place = links[place]
    columns = zip(*found) if found else ([], [])
    yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["name", "at"])


def verified(places: DataFrame) -> DataFrame:
    """The candidates that are records: those that links from the start of their file lead to.

    A record whose end is neither the start of another nor the end of the file is broken; it and
    all that follows in its file are left out.
    """
    places = places.withColumn("name", F.xxhash64("file"))
    sound = places.join(places.select("name", F.col("at").alias("next")), ["name", "next"], "left_semi")
    links = sound.union(places.where("last").select(sound.columns)).select("name", "block", "at", "next").checkpoint()
    jumps = map_groups(links, ["name", "block"], _leave, "name bigint, at bigint, next bigint").checkpoint()
    # The chain enters a part of the file only where it left another one, or at the start.
    found = links.where("at = 0").select("name", "at").checkpoint()
    jumps = jumps.join(jumps.select("name", F.col("next").alias("at")).union(found), ["name", "at"], "left_semi").checkpoint()
    known = -1
    while (now := found.count()) > known:
        # All entries within 2**k jumps of the start are known, and each jump is 2**k parts long.
        known = now
        found = found.union(found.join(jumps, ["name", "at"]).select("name", F.col("next").alias("at"))).distinct().checkpoint()
        further = jumps.select("name", F.col("at").alias("next"), F.col("next").alias("beyond"))
        jumps = jumps.join(further, ["name", "next"]).select("name", "at", F.col("beyond").alias("next")).checkpoint()
    entries = links.join(found, ["name", "at"]).select("name", "block", F.col("at").alias("entry"))
    reached = map_groups(links.join(entries, ["name", "block"]), ["name", "block"], _follow, "name bigint, at bigint")
    return places.join(reached, ["name", "at"], "left_semi").drop("name")


def read_payloads(spark: SparkSession, folder: str, places: DataFrame, records: DataFrame) -> DataFrame:
    """(file, at, payload) for some of the ``verified`` records among the candidates ``places``."""
    own = records.select("file", "at", "next", F.col("at").alias("record"))
    files = places.join(own.select("file").distinct(), "file", "left_semi").select("file", "at", "hash")
    # A record's places are its own start and the marks inside its payload.
    latest = Window.partitionBy("file").orderBy("at").rowsBetween(Window.unboundedPreceding, 0)
    held = files.join(own, ["file", "at"], "left").select(
        "file", "at", "hash", F.last("record", True).over(latest).alias("record"), F.last("next", True).over(latest).alias("next")
    )
    held = held.where("at < next").drop("next").checkpoint()
    # Pieces are found again by their hash: places with one hash hold one text.
    texts = _text(spark, folder).select("value", F.xxhash64("value").alias("hash"))
    texts = join_few(texts, held.select("hash").distinct().checkpoint(), "hash", "left_semi").groupBy("hash").agg(F.first("value").alias("value"))
    pieces = F.transform(F.array_sort(F.collect_list(F.struct("at", "value"))), lambda p: p["value"])
    whole = held.join(texts, "hash").groupBy("file", "record").agg(F.array_join(pieces, MARK).alias("value"))
    return whole.select("file", F.col("record").alias("at"), _described(F.col("value"))["payload"].alias("payload"))


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    """One row for each record of the WARC files in ``folder``.

    file, at and next (bytes), type, id, url, refers_to, payload_bytes and payload_digest (SHA-1 in
    hexadecimal digits).  Both of the last are those of the payload read, and for a revisit those of
    the record that it refers to; without that record the size is null and the digest the stated one.
    """
    places = candidates(spark, folder)
    records = verified(places).select("file", "at", "next", *FIELDS, "payload_bytes", "payload_digest").checkpoint()
    # Payloads that hold the mark stand in several pieces.
    broken = records.where("payload_digest is null")
    if broken.count():
        sizes = read_payloads(spark, folder, places, broken).select(
            "file", "at", F.octet_length("payload").cast("bigint").alias("bytes"), F.sha1("payload").alias("sha1")
        )
        records = records.join(sizes, ["file", "at"], "left").select(
            "file", "at", "next", *FIELDS, F.coalesce("payload_bytes", "bytes").alias("payload_bytes"), F.coalesce("payload_digest", "sha1").alias("payload_digest")
        )
    first = records.where("type != 'revisit'").join(records.select(F.col("refers_to").alias("id")).distinct(), "id", "left_semi")
    first = first.groupBy("id").agg(F.max_by(F.struct("payload_bytes", "payload_digest"), "payload_bytes").alias("first"))
    revisit = F.col("type") == "revisit"
    stated = F.regexp_replace("stated_digest", "^sha1:", "")
    joined = join_few(records, first.withColumnRenamed("id", "refers_to").checkpoint(), "refers_to", "left")
    return joined.select(
        "file",
        "at",
        "next",
        "type",
        "id",
        "url",
        "refers_to",
        F.when(revisit, F.col("first.payload_bytes")).otherwise(F.col("payload_bytes")).alias("payload_bytes"),
        F.when(revisit, F.coalesce("first.payload_digest", stated)).otherwise(F.col("payload_digest")).alias("payload_digest"),
    )

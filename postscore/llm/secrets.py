"""Secrets in texts: known forms by pattern, random strings by how badly they compress into tokens.

A vocabulary learned from ordinary text covers names and words with few tokens.  A random
string falls apart: it has few characters for each token.  All strings with a letter are put
to this test unless they are digests of a usual length, UUIDs, or words joined to a name.
"""

from __future__ import annotations

import base64
import hashlib
import re
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ASSIGN = re.compile(
    r"""((?ai:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{16,}")
KINDS = ["assign", "access", "hex", "random"]

#: Strings looked at: at least this long, of characters that keys are written in.
STRING = re.compile(r"[A-Za-z0-9+/_=-]{8,}")
#: Fewer characters for each token than this mean a random string.
CHARS_PER_TOKEN = 2.2
#: The same for strings of less than ``SHORT`` characters, where single words vary more.
SHORT, CHARS_PER_TOKEN_SHORT = 20, 1.8
#: Lengths of usual digests in hexadecimal (MD5, SHA-1, SHA-256, SHA-512).
DIGESTS = {32, 40, 64, 128}
UUID = re.compile(r"[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}")
#: What joins the parts of a name, and a part: letters with a few digits around them.
JOINT = re.compile(r"[_/=+-]+")
PART = re.compile(r"[0-9]{0,4}([A-Za-z]*)[0-9]{0,4}")
#: Letters written like a word; with fewer than ``TELLING`` of them, rare words look random too.
WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
TELLING = 12
#: How a rank file's vocabulary splits text.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


@lru_cache(maxsize=1)
def _encoding(path: str):
    import tiktoken

    with open(path, "rb") as file:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}
    return tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})


def _is_name(string: str, encoding) -> bool:
    """Whether every part of the string is a number or a word, which takes few tokens."""
    for part in JOINT.split(string):
        match = PART.fullmatch(part)
        if not match:
            return False
        letters = match[1]
        if not letters or len(letters) < TELLING and WORD.fullmatch(letters):
            continue
        tokens = len(encoding.encode_ordinary(letters))
        if tokens > 2 and len(letters) < CHARS_PER_TOKEN * tokens:
            return False
    return True


def is_random(string: str, encoding) -> bool:
    """Whether a string has too few characters for each token to be a name or a word."""
    if len(string) < TELLING and WORD.fullmatch(string) or not re.search("[A-Za-z]", string):
        return False
    if len(string) in DIGESTS and re.fullmatch("[0-9a-f]+|[0-9A-F]+", string) or UUID.fullmatch(string):
        return False
    least = CHARS_PER_TOKEN if len(string) >= SHORT else CHARS_PER_TOKEN_SHORT
    return len(string) < least * len(encoding.encode_ordinary(string)) and not _is_name(string, encoding)


def find(text: str, encoding) -> list[tuple[int, int, int]]:
    """(start, place of the kind in KINDS, end) of every secret, in code points, by start."""
    spans = [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if m.end(2) - m.start(2) >= 12]
    if "AKIA" in text:
        spans += [(m.start(), 1, m.end()) for m in ACCESS.finditer(text) if m.end() - m.start() >= 18]
    spans += [(m.start(), 2, m.end()) for m in HEX.finditer(text)]
    known: list[list[int]] = []
    for start, _, end in sorted(spans):
        if known and start <= known[-1][1]:
            known[-1][1] = max(end, known[-1][1])
        else:
            known.append([start, end])
    # Both lists are in order: each string is held against the first known place that ends behind its start.
    at = 0
    for m in STRING.finditer(text):
        while at < len(known) and known[at][1] <= m.start():
            at += 1
        if not (at < len(known) and known[at][0] < m.end()) and is_random(m[0], encoding):
            spans.append((m.start(), 3, m.end()))
    return sorted(spans)


def _written(spans: list[tuple[int, int, int]]) -> str:
    return ",".join(f"{KINDS[kind]}:{start}:{end}" for start, kind, end in spans)


def _find(path: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = _encoding(path)
        names = ["n_assign", "n_access", "n_hex", "base_sha256", "spans"]
        kinds = [*[pa.int64()] * 3, pa.string(), pa.string()]
        for batch in batches:
            rows = []
            for text in batch[1]:
                spans = find(text.as_py() or "", encoding)
                base = [s for s in spans if s[1] < 3]
                counts = [sum(s[1] == k for s in base) for k in range(3)]
                rows.append((*counts, hashlib.sha256(_written(base).encode()).hexdigest(), _written(spans)))
            columns = [pa.array(c, k) for c, k in zip(zip(*rows), kinds)] if rows else [pa.array([], k) for k in kinds]
            yield pa.RecordBatch.from_arrays([batch[0], *columns], ["doc_id", *names])

    return run


def secret_spans(docs: DataFrame, ranks: str) -> DataFrame:
    """Secrets of each row of ``docs`` (doc_id and text; other columns are ignored).

    ``ranks`` is the path of a vocabulary's rank file.  Returns how many assignments, access
    keys and hexadecimal strings there are, a SHA-256 of their places, and all places, those of
    random strings too, as kind:start:end.  A null text is an empty one; the work grows with a
    text's length.  Repeated rows have a result each.
    """
    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(
        _find(ranks), "doc_id bigint, n_assign bigint, n_access bigint, n_hex bigint, base_sha256 string, spans string"
    )

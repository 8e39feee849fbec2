import math
import os
from collections import defaultdict

import duckdb
import pandas as pd

TABLES = [
    "tweet_payloads",
    "comment_feed",
    "document_messages",
    "prediction_messages",
    "training_posts",
    "stream_rules",
    "model_versions",
    "model_terms",
    "producer_config",
]


def duckdb_frame(sf_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(sf_dir, t + '.parquet')}')")
    return con.execute(sql).df()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if hasattr(v, "isoformat"):
        ts = pd.Timestamp(v)
        if ts.tzinfo is not None:
            ts = ts.tz_convert("UTC").tz_localize(None)
        return ts.isoformat()
    if isinstance(v, dict):
        return tuple(_norm(x) for x in v.values())
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v.asDict().values())
    if isinstance(v, (list, tuple)) or (hasattr(v, "tolist") and not isinstance(v, str)):
        seq = v.tolist() if hasattr(v, "tolist") else v
        if isinstance(seq, (list, tuple)):
            return tuple(_norm(x) for x in seq)
        return _norm(seq)
    try:
        if pd.isna(v):
            return None
    except (TypeError, ValueError):
        pass
    if hasattr(v, "item"):
        return _norm(v.item())
    return v


def _key(row):
    """The row with floats blanked, so rows can be paired before floats are compared with a tolerance."""
    if isinstance(row, tuple):
        return tuple(_key(x) for x in row)
    return "<f>" if isinstance(row, float) else row


def rows_of(df: pd.DataFrame, columns) -> list:
    out = [tuple(_norm(r[c]) for c in columns) for _, r in df.iterrows()]
    return sorted(out, key=repr)


def _close(a, b) -> bool:
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(a, float) and isinstance(b, int) or isinstance(a, int) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    return a == b


def differences(got: list, want: list) -> tuple[list, list]:
    """Rows only in ``got`` and rows only in ``want``, floats compared within 1e-9."""
    pool = defaultdict(list)
    for w in want:
        pool[_key(w)].append(w)
    extra = []
    for g in got:
        candidates = pool.get(_key(g), [])
        for i, w in enumerate(candidates):
            if all(_close(a, b) for a, b in zip(g, w)):
                candidates.pop(i)
                break
        else:
            extra.append(g)
    missing = [w for ws in pool.values() for w in ws]
    return extra, missing


def assert_same_rows(spark_df, expected: pd.DataFrame) -> None:
    columns = spark_df.columns
    assert list(expected.columns) == columns, (list(expected.columns), columns)
    got = rows_of(spark_df.toPandas(), columns)
    want = rows_of(expected, columns)
    extra, missing = differences(got, want)
    assert not extra and not missing, (len(got), len(want), extra[:3], missing[:3])

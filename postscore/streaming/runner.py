"""Running streaming queries to completion over the input available now.

Every job in this package is an unstarted ``DataStreamWriter`` with its own
checkpoint.  A long-running service starts it with a processing-time
trigger; a backfill or a test starts it with ``availableNow``, which
processes what has landed (in several micro-batches if rate limits apply)
and stops.  Restarting on the same checkpoint continues from the recorded
source offsets, so nothing is read twice and nothing is skipped.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql.streaming import DataStreamWriter, StreamingQuery


def run_available(writers: Iterable[DataStreamWriter], timeout_s: int | None = None) -> list[StreamingQuery]:
    """Start each writer on the input available now and wait until all stop.

    A backfill may take as long as it needs.  With ``timeout_s``, a query that
    does not finish in time is stopped and reported; one that fails raises its
    error here.
    """
    queries = [w.trigger(availableNow=True).start() for w in writers]
    try:
        for q in queries:
            if timeout_s is None:
                q.awaitTermination()
            elif not q.awaitTermination(timeout_s):
                raise TimeoutError(f"streaming query {q.name or q.id} did not finish in {timeout_s}s")
            if q.exception() is not None:
                raise RuntimeError(f"streaming query {q.name or q.id} failed: {q.exception()}")
    finally:
        for q in queries:
            if q.isActive:
                q.stop()
    return queries

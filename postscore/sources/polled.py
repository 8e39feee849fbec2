"""Services that have to be asked for new records, as a table or a stream.

A service is a class of the user's own with the methods of ``Service``, named in the options as
``module:class``.  Spark records the position that a stream has reached in its checkpoint and
continues from there; the ranges between positions are asked for by tasks, never by the driver.
"""

from __future__ import annotations

import importlib
import json
from collections.abc import Iterator, Sequence
from datetime import datetime
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceReader, DataSourceStreamReader, InputPartition

FORMAT = "polled_service"
RECORD = "received_at timestamp, value string"


class Service(Protocol):
    """Positions are texts; the empty one stands before the first record.

    A range holds the records after its start up to and including its end, at any time the same ones.
    """

    def latest(self) -> str:
        """The position of the last record so far."""

    def cuts(self, start: str, end: str) -> Sequence[str]:
        """Positions between the two, in order, that part the range into what one task should ask for."""

    def records(self, start: str, end: str) -> Iterator[tuple[datetime, str]]:
        """When each record of the range was received, and its text."""


class _Range(InputPartition):
    def __init__(self, start: str, end: str):
        self.start, self.end = start, end


class _Stream(DataSourceStreamReader):
    def __init__(self, service: Service):
        self.service = service

    def initialOffset(self) -> dict:
        return {"position": ""}

    def latestOffset(self) -> dict:
        return {"position": self.service.latest()}

    def partitions(self, start: dict, end: dict) -> list[_Range]:
        first, last = start["position"], end["position"]
        if first == last:
            return []
        places = [first, *self.service.cuts(first, last), last]
        return [_Range(a, b) for a, b in zip(places, places[1:])]

    def read(self, partition: _Range) -> Iterator[tuple[datetime, str]]:
        return self.service.records(partition.start, partition.end)


class _Table(DataSourceReader):
    """All records up to now, read as one range of the stream."""

    def __init__(self, service: Service):
        self.stream = _Stream(service)

    def partitions(self) -> list[_Range]:
        return self.stream.partitions(self.stream.initialOffset(), self.stream.latestOffset()) or [_Range("", "")]

    def read(self, partition: _Range) -> Iterator[tuple[datetime, str]]:
        return self.stream.read(partition) if partition.end else iter(())


class PolledSource(DataSource):
    @classmethod
    def name(cls) -> str:
        return FORMAT

    def schema(self) -> str:
        return RECORD

    def _service(self) -> Service:
        module, name = self.options["service"].split(":")
        return getattr(importlib.import_module(module), name)(**json.loads(self.options["settings"]))

    def reader(self, schema) -> _Table:
        return _Table(self._service())

    def streamReader(self, schema) -> _Stream:
        return _Stream(self._service())


def read_service(spark: SparkSession, service: str, settings: dict, streaming: bool = False) -> DataFrame:
    """(received_at, value) of every record of a service, given as ``module:class`` and its arguments."""
    spark.dataSource.register(PolledSource)
    reader = (spark.readStream if streaming else spark.read).format(FORMAT)
    return reader.option("service", service).option("settings", json.dumps(settings)).load()

"""The quote API as a Spark data source, for batch reads and for streams.

A request asks for one symbol on one day. The transport is passed in:
``ask(day, symbol)`` returns an ``Answer`` or None. Requests are spread over
tasks of ``per_task`` symbols. A task stores its answers before it passes
them on and reads them from there if it runs again, so neither a retried
task, a replayed micro-batch nor a second read asks again.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import lru_cache
from hashlib import sha256
from typing import NamedTuple
from zlib import crc32

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceReader, DataSourceStreamReader, InputPartition

FORMAT = "quote_requests"
SCHEMA = ("request_date date, symbol string, response_id bigint, requested_at timestamp_ntz, status int, body string")
_ARROW = pa.schema([("request_date", pa.date32()), ("symbol", pa.string()), ("response_id", pa.int64()),
                    ("requested_at", pa.timestamp("us")), ("status", pa.int32()), ("body", pa.string())])


class Answer(NamedTuple):
    response_id: int | None
    requested_at: dt.datetime | None
    status: int
    body: str | None


Transport = Callable[[dt.date, str], Answer | None]


def open_folder(path: str) -> tuple[fs.FileSystem, str]:
    """The file system and plain path of a folder that Spark names with or without a scheme."""
    return fs.FileSystem.from_uri(path if "://" in path else "file://" + path.removeprefix("file:"))


@dataclass
class Requests(InputPartition):
    """The symbols one task asks for on one day."""

    day: dt.date
    symbols: tuple[str, ...]

    @property
    def name(self) -> str:
        return f"{self.day}-{sha256(repr(self.symbols).encode()).hexdigest()[:24]}.parquet"


def _answers(requests: Requests, ask: Transport, folder: str) -> Iterator[pa.RecordBatch]:
    """The stored answers of ``requests``; what is not stored yet is asked for first.

    A failed request is an answer with status 0 and the error as its body.
    """
    store, root = open_folder(folder)
    path = f"{root}/{requests.name}"
    if store.get_file_info(path).type == fs.FileType.NotFound:
        rows = []
        for symbol in requests.symbols:
            try:
                answer = ask(requests.day, symbol)
            except Exception as error:
                answer = Answer(None, None, 0, f"{type(error).__name__}: {error}")
            rows.append((requests.day, symbol, *(answer or (None,) * 4)))
        table = pa.Table.from_arrays([pa.array(column, kind.type) for column, kind in zip(zip(*rows, strict=True), _ARROW, strict=True)],
                                     schema=_ARROW)
        store.create_dir(root, recursive=True)
        part = f"{root}/.{uuid.uuid4().hex}"
        pq.write_table(table, part, filesystem=store)
        store.move(part, path)
    yield from pq.read_table(path, filesystem=store, schema=_ARROW).to_batches()


def quote_source(ask: Transport, symbols: Sequence[str], days: Sequence[dt.date], answers: str,
                 per_task: int = 50) -> type[DataSource]:
    """A data source that asks for every symbol once per day, oldest day first.

    Register it with ``spark.dataSource.register`` and read ``FORMAT``. The
    option ``until`` (yyyy-MM-dd) leaves later days for another run. A stream's
    offset is the last day asked for, so ``until`` never goes back. ``answers`` is a folder that all
    executors reach. ``symbols`` and ``days`` are short lists that the driver
    holds: a million symbols take a few dozen megabytes.
    """
    asked, calendar = tuple(dict.fromkeys(symbols)), tuple(sorted(set(days)))

    def plan(after: str, until: str) -> list[Requests]:
        return [Requests(day, asked[at:at + per_task]) for day in calendar if after < str(day) <= until
                for at in range(0, len(asked), per_task)]

    class BatchReader(DataSourceReader):
        def __init__(self, until: str):
            self.until = until

        def partitions(self) -> list[Requests]:
            return plan("", self.until)

        def read(self, partition: Requests) -> Iterator[pa.RecordBatch]:
            return _answers(partition, ask, answers) if partition else iter(())

    class StreamReader(DataSourceStreamReader):
        def __init__(self, until: str):
            self.until = until

        def initialOffset(self) -> dict:
            return {"day": ""}

        def latestOffset(self) -> dict:
            return {"day": max((str(day) for day in calendar if str(day) <= self.until), default="")}

        def partitions(self, start: dict, end: dict) -> list[Requests]:
            return plan(start["day"], end["day"])

        def read(self, partition: Requests) -> Iterator[pa.RecordBatch]:
            return _answers(partition, ask, answers)

    class QuoteRequests(DataSource):
        @classmethod
        def name(cls) -> str:
            return FORMAT

        def schema(self) -> str:
            return SCHEMA

        def reader(self, schema) -> DataSourceReader:
            return BatchReader(self.options.get("until", "9999-12-31"))

        def streamReader(self, schema) -> DataSourceStreamReader:
            return StreamReader(self.options.get("until", "9999-12-31"))

    return QuoteRequests


# Recorded answers -------------------------------------------------------------

SLOTS = 64


def slot_of(symbol: str) -> int:
    return crc32(symbol.encode()) % SLOTS


def record_answers(responses: DataFrame, folder: str) -> None:
    """Store each symbol's latest response of every day where ``recorded`` finds it."""
    day = F.to_date("requested_at")
    latest = (responses.groupBy("symbol", day.alias("day")).agg(F.max(F.struct("requested_at", "response_id")).alias("m"))
              .select("m.response_id"))
    (responses.join(latest, "response_id", "left_semi")
     .select(day.alias("day"), F.pmod(F.crc32("symbol"), F.lit(SLOTS)).alias("slot"), "symbol", "response_id",
             F.col("requested_at").cast("timestamp_ntz").alias("requested_at"), "status", "body")
     .repartition("day", "slot").write.partitionBy("day", "slot").parquet(folder))


@lru_cache(maxsize=2)
def _slot(folder: str, day: dt.date, slot: int) -> dict[str, Answer]:
    store, root = open_folder(folder)
    found = {}
    for entry in store.get_file_info(fs.FileSelector(f"{root}/day={day}/slot={slot}", allow_not_found=True)):
        if entry.path.endswith(".parquet"):
            for row in pq.ParquetFile(store.open_input_file(entry.path)).read().to_pylist():
                found[row["symbol"]] = Answer(row["response_id"], row["requested_at"], row["status"], row["body"])
    return found


def recorded(folder: str) -> Transport:
    """A transport that answers from what ``record_answers`` stored.

    Ask for symbols in the order of ``slot_of``, so that a task reads few files.
    """
    return lambda day, symbol: _slot(folder, day, slot_of(symbol)).get(symbol)

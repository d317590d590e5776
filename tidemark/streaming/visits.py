"""Visits of a session: hits without a long pause, kept current while hits stream in.

Each session's visits are keyed state. A micro-batch reads and writes only the
sessions it has hits of, and a late hit can start, lengthen or join visits.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle

from tidemark.session import new_workspace
from tidemark.sinks.tables import overwrite_partitions, read_stored, table_location
from tidemark.streaming.runner import file_stream, run_available, table_stream_source

#: A visit ends where the next hit is more than this many microseconds later.
PAUSE = 30 * 60 * 1_000_000
BATCH = "batch"
VISITS_TABLE = "analytics.session_visits"
PROVIDER = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
COLUMNS = ["sessionId", "start", "stop", "n"]
_SPANS = "sessionId string, start long, stop long, n long"
#: State entries per bucket.
SLOTS = 256


def join_spans(spans: pd.DataFrame, pause: int = PAUSE) -> pd.DataFrame:
    """Spans of hits (``sessionId, start, stop, n``) joined per session where no pause lies between."""
    spans = spans.sort_values(["sessionId", "start"], kind="stable", ignore_index=True)
    reach = spans.groupby("sessionId", sort=False)["stop"].cummax()
    new = (spans["sessionId"] != spans["sessionId"].shift()) | (spans["start"] - reach.shift(fill_value=0) > pause)
    return spans.groupby(new.cumsum().to_numpy(), sort=False).agg(
        sessionId=("sessionId", "first"), start=("start", "min"), stop=("stop", "max"), n=("n", "sum"))


def _hit_spans(frames: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The hits of every batch joined before they are shuffled, so a session with very many hits stays small."""
    for frame in frames:
        at = frame["ts"].to_numpy("datetime64[us]").astype(np.int64)
        yield join_spans(pd.DataFrame({"sessionId": frame["sessionId"], "start": at, "stop": at, "n": 1}))


class VisitKeeper(StatefulProcessor):
    """Holds the visits of each session and returns all of them whenever one changes.

    Sessions come in buckets, so that Python handles many at a time. A bucket's
    state has ``SLOTS`` entries, each with the visits of all sessions that hash to it, and only entries
    with new hits are read and written: every access costs far more than the few sessions that share it.
    """

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.visits = handle.getMapState("visits", "slot int", "sessionId array<string>, start array<long>, stop array<long>, n array<long>")

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        fresh = pd.concat(list(rows))[["slot", *COLUMNS]]
        spans = [fresh]
        for slot in fresh["slot"].unique().tolist():
            known = self.visits.getValue((slot,))
            if known is not None:
                spans.append(pd.DataFrame({"slot": slot} | dict(zip(COLUMNS, known, strict=True))))
        spans = pd.concat(spans)
        joined = join_spans(spans)
        slots = joined["sessionId"].map(dict(zip(spans["sessionId"], spans["slot"], strict=True))).to_numpy()
        order = np.argsort(slots, kind="stable")
        held = [joined[column].to_numpy()[order].tolist() for column in COLUMNS]
        ends = np.flatnonzero(np.diff(slots[order], append=-1)) + 1
        for lo, hi in zip([0, *ends[:-1].tolist()], ends.tolist(), strict=True):
            self.visits.updateValue((int(slots[order[lo]]),), tuple(column[lo:hi] for column in held))
        yield joined[joined["sessionId"].isin(fresh["sessionId"].unique())]

    def close(self) -> None:
        pass


def stream_visits(spark: SparkSession, folder: str, root: str, pattern: str | None = None,
                  max_files_per_trigger: int | None = None, buckets: int = 256) -> DataFrame:
    """Take in the hits that have arrived in ``folder`` since the last run and return all visits.

    ``buckets`` sets how finely a micro-batch can be spread; the state is keyed
    by it, so it stays the same for all runs. A micro-batch appends the visits of the sessions it touched; the newest
    ones of each session count. Repeating a micro-batch replaces its own rows.
    """
    path = table_location(root, VISITS_TABLE)
    hits = file_stream(spark, folder, "sessionId string, ts timestamp_ntz", max_files_per_trigger, pattern)
    spans = hits.where("sessionId is not null and ts is not null").mapInPandas(_hit_spans, _SPANS)
    bucketed = (spans.withColumn("bucket", F.pmod(F.xxhash64("sessionId"), F.lit(buckets)))
                .withColumn("slot", F.pmod(F.xxhash64(F.lit(1), "sessionId"), F.lit(SLOTS)).cast("int")))
    visits = bucketed.groupBy("bucket").transformWithStateInPandas(VisitKeeper(), _SPANS, "Update", "None")

    def keep(batch: DataFrame, number: int) -> None:
        overwrite_partitions(batch.withColumn(BATCH, F.lit(number).cast("long")), path, [BATCH], staged=False)

    before = spark.conf.get(PROVIDER)
    spark.conf.set(PROVIDER, ROCKSDB)
    try:
        run_available(visits, keep, f"{root}/checkpoints/visits", output_mode="update")
    finally:
        spark.conf.set(PROVIDER, before)
    stored = read_stored(spark, path, f"{_SPANS}, {BATCH} long")
    newest = stored.groupBy("sessionId").agg(F.max(BATCH).alias(BATCH))
    moment = "timestamp_ntz'1970-01-01 00:00:00' + make_dt_interval(0, 0, 0, cast({} as decimal(18,0)) / 1000000)"
    return (stored.join(newest, ["sessionId", BATCH], "left_semi")
            .select("sessionId", F.expr(moment.format("start")).alias("visit_start"), F.expr(moment.format("stop")).alias("visit_end"),
                    F.col("n").alias("n_hits")))


def stream_session_visits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The visits of all stored hits, streamed in from the table's files."""
    folder, pattern = table_stream_source(spark, tables_dir, "session_timestamp")
    return stream_visits(spark, folder, new_workspace(spark, "session-visits"), pattern)


# SQL (DuckDB) stating the expected result.
STREAM_SESSION_VISITS_SQL = """
WITH h AS (SELECT sessionId, ts, ts - lag(ts) OVER (PARTITION BY sessionId ORDER BY ts) > INTERVAL 30 MINUTE AS new
           FROM session_timestamp WHERE ts IS NOT NULL AND sessionId IS NOT NULL),
v AS (SELECT sessionId, ts, count(*) FILTER (WHERE new) OVER (PARTITION BY sessionId ORDER BY ts) AS visit FROM h)
SELECT sessionId, min(ts) AS visit_start, max(ts) AS visit_end, count(*) AS n_hits FROM v GROUP BY sessionId, visit
"""

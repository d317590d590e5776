"""Asking the quote API for every listed symbol day by day, as a resumable stream."""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.session import new_workspace
from tidemark.sinks.tables import read_stored, table_location
from tidemark.sources import quote_api
from tidemark.sources.quotes import with_series
from tidemark.sources.tables import read_table

ANSWERS_TABLE = "raw_data.quote_requests"


def with_outcome(requests: DataFrame) -> DataFrame:
    """Adds ``outcome``: 'no_answer', the reason an answer cannot be used, or 'ok'."""
    checked = with_series(requests)
    unanswered = F.col("response_id").isNull() & F.col("status").isNull()
    return checked.select(*requests.columns, F.when(unanswered, F.lit("no_answer"))
                          .otherwise(F.coalesce("reason", F.lit("ok"))).alias("outcome"))


def request_days(spark: SparkSession, days: Iterable[dt.date], root: str) -> DataFrame:
    """Ask for each of ``days``, oldest first, that no earlier run has asked for; return all answers so far.

    The registered quote source says whom to ask. A day's requests are spread
    over the cluster, and the next day starts when all are stored. Progress is
    kept in a checkpoint under ``root``.
    """
    target = table_location(root, ANSWERS_TABLE)
    schema = f"{quote_api.SCHEMA}, outcome string"
    last = read_stored(spark, target, schema).agg(F.max("request_date")).first()[0]
    # The stream's offset is a day and must not go back.
    for day in sorted(day for day in days if last is None or day > last):
        stream = spark.readStream.format(quote_api.FORMAT).option("until", str(day)).load()
        query = (with_outcome(stream).writeStream.format("parquet").option("path", target)
                 .option("checkpointLocation", f"{root}/checkpoints/quote-requests").trigger(availableNow=True).start())
        query.awaitTermination()
    return read_stored(spark, target, schema)


def stream_quote_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One run per request day over all listed symbols; recorded responses stand in for the API."""
    root = new_workspace(spark, "quote-requests")
    responses = read_table(spark, tables_dir, "quote_responses")
    quote_api.record_answers(responses, f"{root}/recorded")
    days = [row.day for row in responses.select(F.to_date("requested_at").alias("day")).distinct().collect() if row.day]
    symbols = [row.symbol for row in read_table(spark, tables_dir, "listings").select("symbol").distinct().collect() if row.symbol]
    spark.dataSource.register(quote_api.quote_source(
        quote_api.recorded(f"{root}/recorded"), sorted(symbols, key=lambda s: (quote_api.slot_of(s), s)), days, f"{root}/answers"))
    return request_days(spark, days, root)


# SQL (DuckDB) stating the expected result.
STREAM_QUOTE_REQUESTS_SQL = """
WITH days AS (SELECT DISTINCT CAST(requested_at AS DATE) AS request_date FROM quote_responses),
answers AS (
  SELECT *, CAST(requested_at AS DATE) AS request_date FROM quote_responses
  QUALIFY row_number() OVER (PARTITION BY symbol, CAST(requested_at AS DATE)
                             ORDER BY requested_at DESC, response_id DESC) = 1)
SELECT d.request_date, l.symbol, a.response_id, a.requested_at, a.status, a.body,
       CASE WHEN a.response_id IS NULL THEN 'no_answer' WHEN a.status <> 200 THEN 'status'
            WHEN a.body IS NULL OR NOT json_valid(a.body) THEN 'not_json'
            WHEN coalesce(json_type(a.body, '$."Time Series (Daily)"'), '') <> 'OBJECT' THEN 'no_series'
            ELSE 'ok' END AS outcome
FROM days d CROSS JOIN (SELECT DISTINCT symbol FROM listings) l
LEFT JOIN answers a ON a.symbol = l.symbol AND a.request_date = d.request_date
"""

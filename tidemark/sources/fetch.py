"""Fetching quote-API responses as a distributed fan-out.

The transport is passed in: ``fetch(url) -> (status, body)``. Symbols are
spread over ``partitions`` tasks and each task calls ``fetch`` for its
symbols, so requests run in parallel across the cluster rather than one
after another. The API key, if any, belongs inside ``fetch`` and never
reaches a column.

Responses should be written once (``write_responses``) and read back: a
DataFrame that is evaluated again would call the API again.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.functions.text import request_url

RESPONSE_SCHEMA = T.StructType([
    T.StructField("symbol", T.StringType()), T.StructField("url", T.StringType()),
    T.StructField("status", T.IntegerType()), T.StructField("body", T.StringType())])


def fetch_quotes(symbols: DataFrame, url_template: str,
                 fetch: Callable[[str], tuple[int, str]], partitions: int = 8) -> DataFrame:
    """One response row per symbol: symbol, url, status, body.

    ``url_template`` holds a ``{symbol}`` slot. A transport error becomes
    status 0 with the error text as body, so one bad symbol never stops the
    others.
    """
    def call(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            statuses, bodies = [], []
            for url in pdf["url"]:
                try:
                    status, body = fetch(url)
                except Exception as exc:  # a failed request is a response too
                    status, body = 0, f"{type(exc).__name__}: {exc}"
                statuses.append(int(status))
                bodies.append(body)
            yield pd.DataFrame({"symbol": pdf["symbol"], "url": pdf["url"],
                                "status": pd.Series(statuses, dtype="int32"), "body": bodies})

    requests = (symbols.select("symbol").distinct()
                .select("symbol", request_url(url_template, "symbol").alias("url"))
                .repartition(partitions))
    return requests.mapInPandas(call, RESPONSE_SCHEMA)


def write_responses(responses: DataFrame, path: str, requested_at=None, first_id: int = 0) -> DataFrame:
    """Store fetched responses with a response_id and request time, and read
    them back, so later steps never trigger the fetch again. Ids start at
    ``first_id``: give each fetch one above the greatest id stored so far."""
    stamped = responses.select(
        (F.monotonically_increasing_id() + F.lit(first_id)).alias("response_id"), "symbol",
        (requested_at if requested_at is not None else F.localtimestamp())
        .cast("timestamp_ntz").alias("requested_at"),
        "status", "body")
    stamped.write.mode("errorifexists").parquet(path)
    return responses.sparkSession.read.parquet(path)

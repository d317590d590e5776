import json

from pyspark.sql import functions as F

from tidemark.sources.fetch import fetch_quotes, write_responses
from tidemark.sources.staged_csv import read_staged_csv
from tidemark.plans.staging import CHANNEL_SCHEMA


def _fake_fetch(url):
    # Responses are made up for the test; no network is used.
    symbol = url.rsplit("=", 1)[1]
    if symbol == "BAD":
        raise ConnectionError("refused")
    if symbol == "ERR":
        return 500, "<html>upstream error</html>"
    body = {"Time Series (Daily)": {"2024-10-18": {"1. open": "1", "2. high": "2", "3. low": "0.5",
                                                   "4. close": "1.5", "5. volume": "10"}}}
    return 200, json.dumps(body)


def test_fan_out_isolates_failures(spark, tmp_path):
    symbols = spark.createDataFrame([("AAA",), ("BAD",), ("ERR",), ("AAA",)], "symbol string")
    got = fetch_quotes(symbols, "https://quotes.invalid/daily?symbol={symbol}", _fake_fetch, 3)
    stored = write_responses(got, str(tmp_path / "responses"))
    rows = {r.symbol: (r.status, r.body[:4]) for r in stored.collect()}
    assert rows["AAA"][0] == 200
    assert rows["ERR"][0] == 500
    assert rows["BAD"] == (0, "Conn")
    assert stored.select("response_id").distinct().count() == 3


def test_read_staged_csv_keeps_quoted_empty(spark, tmp_path):
    # A made-up staged file with a quoted field holding a comma and a doubled quote.
    f = tmp_path / "upload-000.csv"
    f.write_text('userId,sessionId,channel\n1,"a,b","say ""hi"""\n2,c,""\n')
    schema = CHANNEL_SCHEMA.fields[:3]
    from pyspark.sql import types as T
    df = read_staged_csv(spark, str(f), T.StructType(schema))
    rows = sorted((r.userId, r.sessionId, r.channel) for r in df.collect())
    assert rows == [(1, "a,b", 'say "hi"'), (2, "c", "")]
    assert df.where(F.col("file_name").endswith("upload-000.csv")).count() == 2

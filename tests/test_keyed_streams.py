"""Quote requests and session visits as streams that stop and go on."""

import datetime as dt
import json

import pandas as pd
from pyspark.sql import functions as F

from tests.compare import assert_same_rows, duck
from tidemark.sources import quote_api
from tidemark.sources.quotes import with_series
from tidemark.streaming import requests, visits

DAYS = [dt.date(2024, 10, d) for d in (14, 15, 16)]


def test_no_request_is_sent_twice(spark, tmp_path):
    log = tmp_path / "asked.txt"

    def ask(day, symbol):
        # Made-up answers; every call leaves a line.
        with log.open("a") as lines:
            lines.write(f"{day} {symbol}\n")
        if symbol == "DOWN":
            raise ConnectionError("refused")
        if symbol != "GONE":
            return quote_api.Answer(day.day, dt.datetime(2024, 10, day.day, 9), 200, json.dumps({"Time Series (Daily)": {}}))

    symbols = ["A", "B", "DOWN", "GONE", "A"]
    spark.dataSource.register(quote_api.quote_source(ask, symbols, DAYS, str(tmp_path / "answers"), per_task=2))
    root = str(tmp_path / "job")
    first = requests.request_days(spark, DAYS[:1], root)
    assert {(r.symbol, r.outcome) for r in first.collect()} == {("A", "ok"), ("B", "ok"), ("DOWN", "status"), ("GONE", "no_answer")}
    assert len(log.read_text().splitlines()) == 4
    rest = requests.request_days(spark, reversed(DAYS), root)
    again = requests.request_days(spark, reversed(DAYS), root)
    assert rest.count() == again.count() == 12
    batch = requests.with_outcome(spark.read.format(quote_api.FORMAT).load())
    assert sorted(map(str, batch.collect())) == sorted(map(str, again.select(*batch.columns).collect()))
    asked = log.read_text().splitlines()
    assert len(asked) == len(set(asked)) == 12
    assert [line[:10] for line in asked] == sorted(line[:10] for line in asked)


def test_recorded_requests_equal_sql(spark, small_dir):
    assert_same_rows(requests.stream_quote_requests(spark, small_dir), duck(small_dir), requests.STREAM_QUOTE_REQUESTS_SQL)


def test_bodies_that_reopen_brackets_are_no_json(spark):
    # Deliberately corrupted bodies.
    series = '{"Time Series (Daily)": {}}'
    bodies = {series: None, "1], [2": "not_json", f"{series}, {series}": "not_json", f"{series}], [{series}": "not_json",
              f"{series} x": "not_json", "": "not_json", "[1, 2]": "no_series", series[:-1]: "not_json"}
    df = spark.createDataFrame([(i, "A", None, 200, body) for i, body in enumerate(bodies)],
                               "response_id long, symbol string, requested_at timestamp_ntz, status int, body string")
    assert [r.reason for r in with_series(df).orderBy("response_id").collect()] == list(bodies.values())


def test_late_hits_revise_visits_across_restarts(spark, tmp_path):
    at = lambda minutes: dt.datetime(2024, 9, 2, 10) + dt.timedelta(minutes=minutes)
    deliveries = [[("s", 0), ("s", 30), ("s", 100), ("t", 5)], [("s", 131), ("u", 1), ("s", 100), ("s", None)], [("s", 60), ("s", 75), ("t", -20)]]
    expected = [{("s", 0, 30, 2), ("s", 100, 100, 1), ("t", 5, 5, 1)},
                {("s", 0, 30, 2), ("s", 100, 100, 2), ("s", 131, 131, 1), ("t", 5, 5, 1), ("u", 1, 1, 1)},
                {("s", 0, 100, 6), ("s", 131, 131, 1), ("t", -20, 5, 2), ("u", 1, 1, 1)}]
    for rows, want in zip(deliveries, expected, strict=True):
        hits = spark.createDataFrame([(s, None if m is None else at(m)) for s, m in rows], "sessionId string, ts timestamp_ntz")
        hits.coalesce(1).write.mode("append").parquet(str(tmp_path / "hits"))
        found = visits.stream_visits(spark, str(tmp_path / "hits"), str(tmp_path / "job"), "*.parquet", buckets=3)
        assert {tuple(r) for r in found.collect()} == {(s, at(a), at(b), n) for s, a, b, n in want}
    assert found.where(F.col("n_hits").isNull()).count() == 0


def test_visits_of_stored_hits_equal_sql(spark, small_dir):
    assert_same_rows(visits.stream_session_visits(spark, small_dir), duck(small_dir), visits.STREAM_SESSION_VISITS_SQL)


def test_sessions_share_state_entries():
    class Entries(dict):
        asked = 0

        def getValue(self, key):
            self.asked += 1
            return self.get(key)

        updateValue = dict.__setitem__

    keeper = visits.VisitKeeper()
    keeper.visits = Entries()
    rows = pd.DataFrame({"slot": [i % 4 for i in range(1000)], "sessionId": [f"s{i}" for i in range(1000)], "start": 0, "stop": 5, "n": 2})
    assert len(pd.concat(keeper.handleInputRows((0,), iter([rows]), None))) == 1000
    late = pd.concat(keeper.handleInputRows((0,), iter([rows[7:8].assign(start=9, stop=9, n=1)]), None))
    assert late.to_dict("records") == [{"sessionId": "s7", "start": 0, "stop": 9, "n": 3}]
    assert keeper.visits.asked == 5 and sum(len(entry[0]) for entry in keeper.visits.values()) == 1000

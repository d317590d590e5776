import datetime as dt
import json

from tidemark.sources import batches as b
from tidemark.sources import quotes as q


def _responses(spark, bodies):
    rows = [(i, "AAA", dt.datetime(2024, 10, 18, 9, i), 200, body) for i, body in enumerate(bodies)]
    return spark.createDataFrame(
        rows, "response_id bigint, symbol string, requested_at timestamp_ntz, status int, body string")


def test_response_summary_order_and_dates(spark):
    def body(keys):
        return json.dumps({"Time Series (Daily)": {k: {"4. close": "1"} for k in keys}})
    # Made-up payloads: newest first, oldest first, an impossible date, and no entries.
    responses = _responses(spark, [body(["2024-10-18", "2024-10-17"]), body(["2024-10-17", "2024-10-18"]),
                                   body(["2024-10-18", "2024-02-30"]), body([])])
    got = {r.response_id: (r.n_entries, r.first_date, r.last_date, r.newest_first)
           for r in q.response_summary(responses).collect()}
    d17, d18 = dt.date(2024, 10, 17), dt.date(2024, 10, 18)
    assert got == {0: (2, d17, d18, True), 1: (2, d17, d18, False), 2: (2, d18, d18, False),
                   3: (0, None, None, True)}


def test_empty_batches_and_weekends(spark):
    rows = [(1, "A", "2024-10-19T02:30:00+00:00", [], [], [], [], [], []),
            (2, "A", "2024-10-17T02:30:00+00:00", [1.0], [None], [1.0], [1.0], [1.0], [5]),
            (3, "A", "2024-10-16T02:30:00+00:00", [1.0], [2.0], [0.5], [1.5], [1.5], [5]),
            (4, "A", "2024-10-15T02:30:00+00:00", None, [2.0], [0.5], [1.5], [1.5], [5])]
    batches = spark.createDataFrame(
        [(i, s, ts, dt.datetime(2024, 10, 20), *vals) for i, s, ts, *vals in rows],
        "batch_id bigint, symbol string, logical_ts string, fetched_at timestamp_ntz, "
        "open array<double>, high array<double>, low array<double>, close array<double>, "
        "adj_close array<double>, volume array<bigint>")
    got = {r.batch_id: (r.run_date, r.is_weekend, r.reason) for r in b.empty_batches(batches).collect()}
    assert got == {1: (dt.date(2024, 10, 19), True, "empty"),
                   2: (dt.date(2024, 10, 17), False, "null_value"),
                   4: (dt.date(2024, 10, 15), False, "empty")}
    assert [r.batch_id for r in b.unpack(batches).collect()] == [3]
    windows = {r.batch_id: (r.start_text, r.end_text) for r in b.run_windows(batches).collect()}
    assert windows[1] == ("2024-10-19", "2024-10-20")

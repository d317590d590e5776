"""Forecast runs replayed day by day."""

import datetime as dt
import json

import pytest

from tests.compare import assert_same_rows, duck
from tidemark.plans import replay
from tidemark.sinks.tables import read_stored, table_location

MONDAY = dt.date(2024, 10, 14)


def body(closes):
    """A made-up quote answer with one bar per date."""
    bar = lambda c: {"1. open": "1", "2. high": "1", "3. low": "1", "4. close": c, "5. volume": "1"}
    return json.dumps({"Time Series (Daily)": {str(d): bar(str(c)) for d, c in closes.items()}})


def responses(spark, rows):
    return spark.createDataFrame(
        [(i, s, dt.datetime.combine(MONDAY + dt.timedelta(day), dt.time(hour)), status, text)
         for i, (s, day, hour, status, text) in enumerate(rows)],
        "response_id long, symbol string, requested_at timestamp_ntz, status int, body string")


def days(first, *closes):
    return {first + dt.timedelta(i): c for i, c in enumerate(closes)}


def test_runs_are_kept_and_only_repeated_ones_replaced(spark, tmp_path):
    root = f"file://{tmp_path}"
    before = MONDAY - dt.timedelta(5)
    rows = [("A", 0, 9, 200, body(days(before, 1, 2, 3))), ("B", 0, 9, 200, body(days(before, 5))),
            ("C", 0, 9, 500, None), ("B", 1, 9, 200, "no JSON"), ("A", 3, 8, 200, body(days(before, 9, 9, 9))),
            ("A", 3, 9, 200, body(days(before, 1, 2, 3) | days(MONDAY, 7)))]
    replay.store_runs(spark, responses(spark, rows), root)

    def stored():
        return read_stored(spark, table_location(root, replay.RUN_TABLE), replay.RUN_SCHEMA)

    def scored():
        closes = read_stored(spark, table_location(root, replay.CLOSE_TABLE), replay.CLOSE_SCHEMA)
        return {(r.run_date.day, r.symbol, r.step): r for r in replay.scored_runs(stored(), closes).collect()}

    first = scored()
    assert set(first) == {(day, "A", step) for day in (14, 15, 17) for step in range(1, 8)}
    # The series ends on Friday 11 October; its next weekday is the Monday whose close arrives on Thursday.
    for day in (14, 15):
        row = first[day, "A", 1]
        assert (row.date, row.forecast, float(row.actual), row.error) == (dt.datetime(2024, 10, 14), 4.0, 7.0, 3.0)
    assert first[17, "A", 1].date == dt.datetime(2024, 10, 15) and first[17, "A", 1].actual is None
    reasons = {(r.run_date.day, r.symbol, r.reason) for r in stored().where("step is null").collect()}
    assert reasons == {(14, "B", "too_short"), (15, "B", "not_json"), (17, "B", "not_json"),
                       *((day, "C", "status") for day in (14, 15, 17))}

    rows[0] = ("A", 0, 9, 500, None)  # Monday's answer turns out to have failed; only Monday is run again
    replay.store_runs(spark, responses(spark, rows), root, days=[MONDAY])
    assert scored() == {key: row for key, row in first.items() if key[0] != 14}


@pytest.mark.parametrize("tables", ["small_dir", "odd_dir"])
def test_replay_matches_sql(spark, request, tables):
    folder = request.getfixturevalue(tables)
    assert_same_rows(replay.replay_daily_forecasts(spark, folder), duck(folder), replay.REPLAY_DAILY_FORECASTS_SQL)

"""Small cases, worked out by hand, of the reports on growth, indexes, forecasts and loads."""

import datetime as dt
import json

import pytest

from tidemark.operators import bars, forecast, prices, sessions
from tidemark.plans import history as history_plans
from tidemark.plans import prices as price_plans
from tidemark.plans import sessions as session_plans
from tests.compare import assert_same_rows, duck

CASES = [
    (session_plans.weekly_user_growth, session_plans.WEEKLY_USER_GROWTH_SQL),
    (history_plans.sector_index, history_plans.SECTOR_INDEX_SQL),
    (price_plans.price_version_history, price_plans.PRICE_VERSION_HISTORY_SQL),
]


@pytest.mark.parametrize("fn,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, small_dir, odd_dir, fn, sql):
    for tables in (small_dir, odd_dir):
        assert_same_rows(fn(spark, tables), duck(tables), sql)


def day(n, hour=0):
    return dt.datetime(2024, 9, 2, hour) + dt.timedelta(days=n)


def test_weekly_user_growth(spark):
    rows = [(1, day(0)), (1, day(0)), (2, day(0)), (1, day(7)), (3, day(7)), (2, day(28)), (4, day(28))]
    summary = spark.createDataFrame(rows, "userId long, session_week timestamp_ntz")
    got = [tuple(r) for r in sessions.weekly_user_growth(summary).orderBy("session_week").collect()]
    assert got == [(day(0), 2, 2, 0, 0, 0), (day(7), 2, 1, 1, 0, 1), (day(14), 0, 0, 0, 0, 2),
                   (day(21), 0, 0, 0, 0, 0), (day(28), 2, 1, 0, 1, 0)]
    assert sessions.weekly_user_growth(summary.limit(0)).isEmpty()


def test_sector_index(spark):
    returns = spark.createDataFrame(
        [("A", day(0), 0.1), ("B", day(0), 0.3), ("A", day(1), -0.5), ("B", day(1), None), ("C", day(0), 0.5),
         ("X", day(0), 9.0)], "symbol string, date timestamp_ntz, ret double")
    listings = spark.createDataFrame([("A", "tech"), ("B", "tech"), ("C", None)], "symbol string, sector string")
    got = {(r.sector, r.date): tuple(r)[2:] for r in bars.sector_index(returns, listings).collect()}
    assert got == {("tech", day(0)): (2, pytest.approx(0.2), pytest.approx(120)),
                   ("tech", day(1)): (1, -0.5, pytest.approx(60)), (None, day(0)): (1, 0.5, pytest.approx(150))}


def test_forecast_beside_later_closes(spark):
    ahead = spark.createDataFrame([("A", day(n), 10.0, 8.0, 12.0) for n in range(3)],
                                  "series string, ts timestamp_ntz, forecast double, lower_bound double, upper_bound double")
    loaded = spark.createDataFrame([("A", day(0).date(), 12.0), ("A", day(2).date(), 7.0), ("B", day(0).date(), 1.0)],
                                   "symbol string, date date, close double")
    got = forecast.compare_with_actuals(ahead, loaded).orderBy("date").collect()
    assert [(r.step, r.actual, r.error, r.inside) for r in got] == [(1, 12.0, 2.0, True), (3, 7.0, -3.0, False)]


def answers(spark, rows):
    """Quote responses made up for the test: (id, symbol, request time, {date: close})."""
    def body(closes):
        fields = ("1. open", "2. high", "3. low", "4. close")
        return json.dumps({"Time Series (Daily)": {
            d: {**{f: close for f in fields}, "5. volume": "5"} for d, close in closes.items()}})
    return spark.createDataFrame([(i, s, at, 200, body(closes)) for i, s, at, closes in rows],
                                 "response_id long, symbol string, requested_at timestamp_ntz, status int, body string")


def test_versions_open_only_on_changed_values(spark):
    offered = answers(spark, [
        (1, "A", day(0), {"2024-01-02": "1"}), (2, "A", day(1), {"2024-01-02": "1.0", "2024-01-03": "5"}),
        (3, "A", day(2), {"2024-01-02": "9"}), (4, "A", day(2), {"2024-01-02": "2"}),
        (5, "A", day(3), {"2024-01-03": "5"}), (6, "A", day(4), {"2024-01-02": "1"})])
    got = prices.bar_versions(prices.upsert_selection(offered)[0]).orderBy("date", "version").collect()
    assert [(r.date.day, r.version, r.known_from, r.known_to, r.close) for r in got] == [
        (2, 1, day(0), day(2), 1.0), (2, 2, day(2), day(4), 2.0), (2, 3, day(4), None, 1.0), (3, 1, day(1), None, 5.0)]


def test_refresh_report_shows_the_refresh_before(spark):
    two = {"2024-01-02": "1", "2024-01-03": "1"}
    offered = answers(spark, [
        (1, "A", day(0, 9), {"2024-01-02": "1"}), (2, "A", day(1, 9), two),
        (3, "B", day(0, 9), two), (4, "C", day(1, 9), two), (5, "D", day(0, 9), two), (6, "D", day(1, 9), {"bad": "1"}),
        (7, "E", day(0, 9), {"2024-01-02": "none"}), (8, "E", day(1, 8), two)])
    got = prices.refresh_report(offered).orderBy("symbol").collect()
    assert [tuple(r) for r in got] == [
        ("A", 2, day(1, 9), 2, 1, day(0, 9), 1), ("B", 3, day(0, 9), 2, 3, day(0, 9), 2),
        ("C", 4, day(1, 9), 2, None, None, None), ("E", 8, day(1, 8), 2, None, None, None)]


def test_model_metrics_hold_out_the_last_seven_rows(spark, small_dir):
    refreshed = price_plans.refreshed_rows(spark, small_dir).groupBy("symbol").count().collect()
    metrics = price_plans.forecast_model_metrics(spark, small_dir).collect()
    assert {r.symbol: r.n_train for r in metrics} == {r.symbol: r["count"] - 7 for r in refreshed if r["count"] >= 10}

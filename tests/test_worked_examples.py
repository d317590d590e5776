"""Results worked out by hand over a few small tables made up for the test."""

import datetime as dt
import json
import math
from collections import Counter
from decimal import Decimal

import pytest

from tidemark.plans import batches, forecasting, history, prices, quotes, sessions, staging
from tidemark.streaming import loads as stream_loads
from tidemark.streaming import sessions as stream_sessions


def day(text):
    return dt.date.fromisoformat(text) if text else None


def at(text):
    return dt.datetime.fromisoformat(text) if text else None


def jan(n):
    return dt.date(2024, 1, n)


W1, W2, W14 = at("2024-09-02"), at("2024-09-09"), at("2024-12-02")
A_FIRST, C_FIRST, E_FIRST = at("2024-09-02 10:00"), at("2024-09-03 08:00"), at("2024-09-05 07:00")
HITS_FILE = "stage/session_timestamp/2024-12-03/upload-001.csv"
USERS_FILE = "stage/user_session_channel/2024-12-03/upload-001.csv"

CHANNELS = [(1, "a", "search"), (1, "b", "email"), (2, "c", None), (3, "d", "email"), (3, "d", "email"),
            (4, "d", "social"), (5, "x", "direct")]
HITS = [("a", A_FIRST), ("a", A_FIRST), ("a", None), ("b", at("2024-09-10 09:00")), ("c", at("2024-09-04 08:00")),
        ("c", C_FIRST), ("d", W2), ("e", None), ("e", E_FIRST), ("f", None)]
# The second delivery of the hits file comes too late to count.
LINES = [(HITS_FILE, 1, "sessionId,ts", 3), (HITS_FILE, 2, "a,2024-12-02 10:00:00", 3),
         (HITS_FILE, 3, "g,2024-12-03 09:00:00", 3), (HITS_FILE, 4, "g,soon", 3),
         (USERS_FILE, 1, "userId,sessionId,channel", 3), (USERS_FILE, 2, "9,g,email", 3), (USERS_FILE, 3, "n/a,h,email", 3),
         (HITS_FILE, 1, "sessionId,ts", 5), (HITS_FILE, 2, "b,2024-12-02 10:00:00", 5)]

BARS = [("A", jan(2), 10.0, 12.0, 9.0, 10.0, 100), ("A", jan(2), 10.0, 12.0, 9.0, 10.0, 100),
        ("A", jan(3), 11.0, 11.0, 11.0, 11.0, None),
        ("A", jan(4), 12.0, 12.0, 12.0, 12.0, 7), ("A", jan(4), 12.0, 13.0, 12.0, 13.0, 7),
        ("A", jan(5), None, 5.0, 5.0, None, 7),
        ("A", jan(8), 6.0, 6.0, 5.0, 5.5, 50), ("A", jan(9), 0.0, 0.0, 0.0, 0.0, 1),
        ("B", jan(3), 20.0, 20.0, 20.0, 20.0, 300), ("B", jan(5), 22.0, 21.0, 23.0, 22.0, 10),
        ("Z", None, 1.0, 1.0, 1.0, 1.0, 1)]
LISTINGS = [("A", "NYSE", jan(3), None), ("B", "TSX", day("2020-01-01"), jan(5)), ("C", "TSX", jan(1), None)]
ARRAYS = ("open", "high", "low", "close")
BATCHES = [(1, "A", "2024-01-04T02:30:00+00:00", at("2024-01-04 03:00"), [11.0], [12.0], [10.0], [11.5], [5]),
           (2, "A", "2024-01-04T08:40:44.720367+00:00", at("2024-01-06 03:00"), [12.0], [13.0], [9.0], [12.5], [6]),
           (3, "A", "2024-01-04T09:00:00+00:00", at("2024-01-07 03:00"), [], [], [], [], []),
           (4, "C", "2024-01-02T02:30:00+00:00", at("2024-01-02 03:00"), [3.0], [3.0], [3.0], [3.0], [1])]


def entry(close, volume="8", price="10"):
    fields = {"1. open": price, "2. high": price, "3. low": price, "4. close": close, "5. volume": volume}
    return {name: value for name, value in fields.items() if value is not None}


def body(entries):
    return json.dumps({"Meta Data": {}, "Time Series (Daily)": entries})


RESPONSES = [
    (1, "A", at("2024-01-11 08:00"), 200, body({"2024-01-02": entry("10.00005"), "2024-02-30": entry(None, "12.3")})),
    (2, "LONG.B", at("2024-01-11 08:00"), 200, body({"2024-01-02": entry("10")})),
    (3, "A", at("2024-01-11 09:00"), 500, "<html>"),
    (4, "A", at("2024-01-11 08:30"), 200, body({"2024-01-10": entry("6"), "2024-01-03": entry("11.5")}))]


def bar(close, volume=8):
    return (10.0, 10.0, 10.0, close, volume)


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("worked"))

    def store(name, rows, schema):
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{folder}/{name}.parquet")

    store("user_session_channel", CHANNELS, "userId long, sessionId string, channel string")
    store("session_timestamp", HITS, "sessionId string, ts timestamp_ntz")
    store("staged_csv_lines", [(i, name, no, line, at(f"2024-12-0{d} 12:00")) for i, (name, no, line, d) in enumerate(LINES)],
          "line_id long, file_name string, line_no long, line string, staged_at timestamp_ntz")
    store("price_history", BARS, BAR_SCHEMA)
    store("listings", LISTINGS, "symbol string, exchange string, listed_on date, delisted_on date")
    store("column_batches", [(*b[:8], b[7], b[8]) for b in BATCHES],
          "batch_id long, symbol string, logical_ts string, fetched_at timestamp_ntz, "
          + ", ".join(f"{c} array<double>" for c in (*ARRAYS, "adj_close")) + ", volume array<long>")
    store("quote_responses", RESPONSES,
          "response_id long, symbol string, requested_at timestamp_ntz, status int, body string")
    return folder


BAR_SCHEMA = "symbol string, date date, open double, high double, low double, close double, volume long"
SUMMARY = [(1, "a", "search", A_FIRST, W1), (1, "b", "email", at("2024-09-10 09:00"), W2), (2, "c", None, C_FIRST, W1),
           (3, "d", "email", W2, W2), (3, "d", "email", W2, W2), (4, "d", "social", W2, W2)]
NEW_SUMMARY = [*SUMMARY, (9, "g", "email", at("2024-12-03 09:00"), W14)]
DAY_BARS = [(jan(4), 12.0, 12.5, 13.0, 9.0, 6, "A"), (jan(2), 3.0, 3.0, 3.0, 3.0, 1, "C")]
STORED = {row[:2]: row for row in BARS}

CASES = {
    sessions.session_summary: SUMMARY,
    sessions.first_session_hit: [("a", A_FIRST, 2), ("b", at("2024-09-10 09:00"), 1), ("c", C_FIRST, 2), ("d", W2, 1),
                                 ("e", E_FIRST, 1)],
    sessions.sessions_without_channel: [("e", 2, E_FIRST), ("f", 1, None)],
    sessions.duplicate_channel_sessions: [("d", 3, 2, 2, 1)],
    sessions.repeated_hits: [("a", A_FIRST, 2)],
    sessions.weekly_channel_sessions: [(W1, "search", 1, 1, 1), (W1, None, 1, 1, 1), (W2, "email", 3, 2, 2),
                                       (W2, "social", 1, 1, 1)],
    sessions.channel_share_by_week: [(W1, "search", 1, 0.5), (W1, None, 1, 0.5), (W2, "email", 3, 0.75),
                                     (W2, "social", 1, 0.25)],
    sessions.user_first_touch_channel: [(1, "a", A_FIRST, "search", 2), (2, "c", C_FIRST, None, 1), (3, "d", W2, "email", 1),
                                        (4, "d", W2, "social", 1)],
    sessions.weekly_retention_cohorts: [(W1, 0, 2, 2), (W1, 1, 1, 2), (W2, 0, 2, 2)],
    staging.late_hits: [(HITS_FILE, 2, "a", at("2024-12-02 10:00"), 1)],
    staging.sessions_end_to_end: NEW_SUMMARY,
    stream_sessions.stream_session_summary: NEW_SUMMARY,
    stream_sessions.stream_daily_hit_counts: [(day("2024-12-02"), 1, 1), (day("2024-12-03"), 1, 1)],
    stream_loads.stream_session_file_loads: [
        ("channel", USERS_FILE, 2, 9, "g", "email", None),
        ("timestamp", HITS_FILE, 2, None, "a", None, at("2024-12-02 10:00")),
        ("timestamp", HITS_FILE, 3, None, "g", None, at("2024-12-03 09:00"))],
    history.clean_daily_bars: [STORED[key] for key in
                               [("A", jan(2)), ("A", jan(3)), ("A", jan(8)), ("A", jan(9)), ("B", jan(3)), ("B", jan(5))]],
    history.daily_returns: [("A", jan(3), jan(2), 11.0, 0.1, math.log(1.1)), ("A", jan(8), jan(3), 5.5, -0.5, math.log(0.5)),
                            ("A", jan(9), jan(8), 0.0, None, None), ("B", jan(5), jan(3), 22.0, 0.1, math.log(1.1))],
    history.weekly_bars: [("A", jan(1), 10.0, 12.0, 9.0, 11.0, 100, 2), ("A", jan(8), 6.0, 6.0, 0.0, 0.0, 51, 2),
                          ("B", jan(1), 20.0, 21.0, 20.0, 22.0, 310, 2)],
    history.monthly_bars: [("A", jan(1), 10.0, 12.0, 0.0, 0.0, 151, 4), ("B", jan(1), 20.0, 21.0, 20.0, 22.0, 310, 2)],
    history.top_movers_per_day: [(jan(3), 1, "A", 0.1), (jan(5), 1, "B", 0.1), (jan(8), 1, "A", -0.5)],
    history.weekly_volume_leaders: [(jan(1), 1, "B", 310), (jan(1), 2, "A", 100), (jan(8), 1, "A", 51)],
    history.missing_trading_days: [("B", jan(4))],
    history.symbol_coverage: [("A", "NYSE", jan(2), jan(9), 8, 6), ("B", "TSX", jan(3), jan(5), 2, 2),
                              ("C", "TSX", None, None, 0, 0)],
    history.latest_bars_per_symbol: [(*row, rank) for row, rank in zip(BARS, [6, 6, 5, 4, 4, 3, 2, 1, 2, 1], strict=False)],
    history.ohlc_inconsistencies: [
        (*BARS[2], ["null_volume"]), (*BARS[5], ["null_price"]), (*BARS[7], ["non_positive"]),
        (*BARS[9], ["high_below_low", "open_outside", "close_outside"])],
    history.listing_window_violations: [
        ("A", jan(2), 10.0, jan(3), None, "before_listing"), ("A", jan(2), 10.0, jan(3), None, "before_listing"),
        ("B", jan(5), 22.0, day("2020-01-01"), jan(5), "after_delisting"), ("Z", None, 1.0, None, None, "unlisted")],
    history.duplicate_bar_keys: [("A", jan(2), 2, 1, False), ("A", jan(4), 2, 2, True)],
    history.symbol_freshness: [("A", jan(9), jan(10), jan(4), 1), ("B", jan(5), None, None, None), ("C", None, None, jan(2), None)],
    history.max_drawdown: [("A", -0.5, jan(3), jan(8)), ("B", 0.0, jan(3), jan(3))],
    quotes.parse_daily_series: [
        (1, "A", 0, "2024-01-02", "10", "10", "10", "10.00005", "8"), (1, "A", 1, "2024-02-30", "10", "10", "10", None, "12.3"),
        (2, "LONG.B", 0, "2024-01-02", "10", "10", "10", "10", "8"),
        (4, "A", 0, "2024-01-10", "10", "10", "10", "6", "8"), (4, "A", 1, "2024-01-03", "10", "10", "10", "11.5", "8")],
    quotes.bar_record_rejects: [(1, 1, "A", "2024-02-30", ["bad_date", "missing_close", "bad_volume"]),
                                (2, 0, "LONG.B", "2024-01-02", ["symbol_too_long"])],
    quotes.normalize_bars: [(1, 0, "A", jan(2), *bar(10.00005)), (4, 0, "A", jan(10), *bar(6.0)), (4, 1, "A", jan(3), *bar(11.5))],
    quotes.normalize_bars_decimal: [
        (i, pos, symbol, at(f"2024-01-{d:02}"), *[Decimal(10)] * 3, Decimal(close), 8)
        for i, pos, symbol, d, close in [(1, 0, "A", 2, "10.0001"), (2, 0, "LONG.B", 2, "10"), (4, 0, "A", 10, "6"),
                                         (4, 1, "A", 3, "11.5")]],
    quotes.restated_bars: [("A", jan(2), [10.0], [10.00005]), ("A", jan(3), [11.0], [11.5])],
    prices.classify_price_changes: [("A", jan(10), *bar(6.0), "insert"), ("A", jan(3), *bar(11.5), "update")],
    prices.upsert_load_report: [("A", 2, 1, 1)],
    # The latest answer for A failed, so the refresh leaves A out.
    prices.training_frame: [(at("2024-01-02"), Decimal(10), "LONG.B")],
    prices.forecast_skipped_symbols: [("LONG.B", 1, "too_short")],
    batches.backfill_price_days: DAY_BARS,
    stream_loads.stream_price_day_loads: DAY_BARS,
    batches.previous_close_gap: [(1, "A", jan(4), 11.0, jan(3), 11.0, 0.0), (2, "A", jan(4), 12.0, jan(3), 11.0, 12 / 11 - 1),
                                 (4, "C", jan(2), 3.0, None, None, None)],
}


def counted(rows):
    def plain(value):
        if isinstance(value, list):
            return tuple(value)
        return round(value, 9) if isinstance(value, float) else value

    return Counter(tuple(map(plain, row)) for row in rows)


@pytest.mark.parametrize("query", CASES, ids=lambda query: query.__name__)
def test_result_worked_out_by_hand(spark, tables, query):
    assert counted(query(spark, tables).collect()) == counted(CASES[query])


def test_queries_with_parameters(spark, tables):
    assert [tuple(r) for r in sessions.high_volume_sessions(spark, tables, min_rows=2).collect()] == [
        ("a", 3, 1, A_FIRST, A_FIRST)]
    assert counted(history.read_price_day(spark, tables, "2024-01-03").collect()) == counted([BARS[2], BARS[8]])


def test_upserted_prices_keep_other_stored_rows(spark, tables):
    changed = [("A", jan(10), *bar(6.0)), ("A", jan(3), *bar(11.5))]
    expected = counted([*(row for row in BARS if row[:2] != ("A", jan(3))), *changed])
    for query in (prices.upsert_prices, stream_loads.stream_quote_upserts):
        found = query(spark, tables).select("symbol", "date", "open", "high", "low", "close", "volume")
        assert counted(found.collect()) == expected


@pytest.fixture(scope="module")
def long_tables(spark, tmp_path_factory):
    """Bars on consecutive days: a steady rise, two opposite zigzags and a flat line that jumps and falls."""
    folder = str(tmp_path_factory.mktemp("long"))
    closes = {"RISE": range(1, 24), "ZIG": [1, 2] * 30 + [1], "ZAG": [2, 1] * 30 + [2], "FLAT": [10] * 200 + [20, 1, 1]}
    rows = [(symbol, jan(1) + dt.timedelta(days=i), *[float(close)] * 4, 1) for symbol, series in closes.items()
            for i, close in enumerate(series)]
    spark.createDataFrame(rows, BAR_SCHEMA).write.parquet(f"{folder}/price_history.parquet")
    return folder


def test_rolling_volatility(spark, long_tables):
    rows = history.rolling_volatility_20d(spark, long_tables).where("symbol = 'ZIG'").orderBy("date").collect()
    deviation = math.log(2) * math.sqrt(20 / 19)
    assert [r.date for r in rows] == [jan(21) + dt.timedelta(days=i) for i in range(41)]
    assert all(r.vol_20 == pytest.approx(deviation) and r.ann_vol_20 == pytest.approx(deviation * math.sqrt(252)) for r in rows)


def test_moving_average_crossovers(spark, long_tables):
    rows = history.moving_average_crossovers(spark, long_tables).orderBy("date").collect()
    assert [(r.symbol, r.date, r.kind) for r in rows] == [
        ("FLAT", jan(1) + dt.timedelta(days=200), "golden"), ("FLAT", jan(1) + dt.timedelta(days=202), "death")]
    assert (rows[0].sma_50, rows[0].sma_200) == (pytest.approx(10.2), pytest.approx(10.05))


def test_latest_bars_end_at_the_ninetieth_date(spark, long_tables):
    ranks = history.latest_bars_per_symbol(spark, long_tables).where("symbol = 'FLAT'").orderBy("rank").collect()
    assert [r["rank"] for r in ranks] == list(range(1, 91))
    assert ranks[-1].date == jan(1) + dt.timedelta(days=202 - 89)


def test_correlations_need_common_dates_and_variance(spark, long_tables):
    rows = history.return_correlations(spark, long_tables).collect()
    assert [(r.symbol_a, r.symbol_b, r.n) for r in rows] == [("ZAG", "ZIG", 60)]
    assert rows[0]["corr"] == pytest.approx(-1)


def test_backtest_of_a_steady_rise_has_no_error(spark, long_tables):
    rows = forecasting.rolling_origin_backtest(spark, long_tables).where("symbol = 'RISE'").collect()
    assert [tuple(r) for r in rows] == [("RISE", 20, 0.0, 0.0, 0.0, 1.0)]


def store_answer(spark, folder, entries):
    spark.createDataFrame([(1, "A", at("2024-06-01"), 200, body(entries))],
                          "response_id long, symbol string, requested_at timestamp_ntz, status int, body string"
                          ).write.parquet(f"{folder}/quote_responses.parquet")


def test_forecast_continues_a_steady_rise_on_weekdays(spark, tmp_path):
    store_answer(spark, tmp_path, {f"2024-01-0{i}": entry(str(i)) for i in (5, 4, 3, 2, 1)})
    rows = prices.forecast_prices(spark, str(tmp_path)).orderBy("date").collect()
    assert [r.date.day for r in rows] == [1, 2, 3, 4, 5, 8, 9, 10, 11, 12, 15, 16]
    assert [r.actual for r in rows] == [1, 2, 3, 4, 5, *[None] * 7]
    assert [r.forecast for r in rows] == [*[None] * 5, 6, 7, 8, 9, 10, 11, 12]


def test_payload_slices_follow_the_document(spark, tmp_path):
    dates = [str(jan(1) + dt.timedelta(days=i)) for i in range(92)]
    store_answer(spark, tmp_path, {d: entry("1") for d in dates})
    whole = [(1, "A", i, d) for i, d in enumerate(dates)]
    for query, rows in ((quotes.payload_head_slice, whole[:90]), (quotes.payload_tail_slice, whole[2:])):
        found = query(spark, str(tmp_path)).select("response_id", "symbol", "pos", "date").collect()
        assert sorted(map(tuple, found)) == rows

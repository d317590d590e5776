import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from tidemark.operators.keyed import latest_per_key, merge_newer, upsert_rows
from tidemark.operators.prices import refresh_selection, upsert_selection, upsert_winners
from tidemark.plans import batches as day_plans
from tidemark.plans import prices
from tidemark.plans.prices import apply_refresh, apply_upsert, seed_price_table
from tidemark.sinks.tables import replace_table

D = dt.date(2024, 10, 1)


def _day(i):
    return D + dt.timedelta(days=i)


def _rows(df, cols=("symbol", "date", "close")):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def _target(spark):
    return spark.createDataFrame([("A", _day(1), 10.0), ("A", _day(2), 11.0), ("B", _day(2), 20.0)],
                                 "symbol string, date date, close double")


def test_upsert_last_record_wins(spark):
    batch = spark.createDataFrame([("A", _day(2), 12.0, 1), ("A", _day(3), 13.0, 2),
                                   ("A", _day(3), 14.0, 3)],
                                  "symbol string, date date, close double, seq int")
    winners = latest_per_key(batch, ["symbol", "date"], ["seq"]).drop("seq")
    once = upsert_rows(_target(spark), winners, ["symbol", "date"])
    assert _rows(once) == [("A", _day(1), 10.0), ("A", _day(2), 12.0), ("A", _day(3), 14.0),
                           ("B", _day(2), 20.0)]
    twice = upsert_rows(once, winners, ["symbol", "date"])
    assert _rows(twice) == _rows(once)


def test_merge_newer_ignores_older_rows(spark):
    cur = spark.createDataFrame([("A", _day(1), 10.0, None), ("A", _day(2), 11.0, 5)],
                                "symbol string, date date, close double, v int")
    inc = spark.createDataFrame([("A", _day(1), 1.0, 1), ("A", _day(2), 2.0, 4)],
                                "symbol string, date date, close double, v int")
    got = _rows(merge_newer(cur, inc, ["symbol", "date"], ["v"]))
    assert got == [("A", _day(1), 1.0), ("A", _day(2), 11.0)]


def _day_target(spark):
    return spark.createDataFrame(
        [(_day(1), 1.0, 10.0, 1.0, 1.0, 1, "A"), (_day(2), 1.0, 11.0, 1.0, 1.0, 1, "A"),
         (_day(2), 1.0, 20.0, 1.0, 1.0, 1, "B")],
        "date date, open double, close double, high double, low double, volume bigint, symbol string")


def test_replace_day_scopes(spark):
    day = spark.createDataFrame([(_day(2), 1.0, 12.0, 1.0, 1.0, 1, "A")], _day_target(spark).schema)
    whole = day_plans.replace_day(_day_target(spark), day, str(_day(2)))
    assert _rows(whole) == [("A", _day(1), 10.0), ("A", _day(2), 12.0)]
    per_symbol = day_plans.replace_day(_day_target(spark), day, str(_day(2)), ("date", "symbol"))
    assert _rows(per_symbol) == [("A", _day(1), 10.0), ("A", _day(2), 12.0), ("B", _day(2), 20.0)]


def _batches(spark, rows):
    return spark.createDataFrame(rows, "batch_id bigint, symbol string, logical_ts string, "
                                 "fetched_at timestamp_ntz, open array<double>, high array<double>, "
                                 "low array<double>, close array<double>, adj_close array<double>, "
                                 "volume array<bigint>")


def test_logged_bar_and_empty_day(spark, tmp_path):
    # The bar below is the one-element download of one run, as a column batch.
    logged = (1, "AAPL", "2024-10-17T08:40:44.720367+00:00", dt.datetime(2024, 10, 17, 8, 41),
              [231.6199951171875], [232.1199951171875], [229.85000610351562],
              [231.77999877929688], [231.77999877929688], [32657566])
    empty = (2, "MSFT", "2024-10-19T02:30:00+00:00", dt.datetime(2024, 10, 20, 2, 31),
             [], [], [], [], [], [])
    batches = _batches(spark, [logged, empty])
    target = str(tmp_path / "stock_price")
    (_day_target(spark).withColumn("month", F.date_format("date", "yyyy-MM"))
     .write.partitionBy("month").parquet(target))
    before = _rows(day_plans.apply_day(spark, batches, target, "2024-10-19"))
    assert before == _rows(_day_target(spark))
    after = _rows(day_plans.apply_day(spark, batches, target, "2024-10-17"))
    again = day_plans.apply_day(spark, batches, target, "2024-10-17")
    assert after == _rows(again)
    bar = [r for r in again.collect() if r.symbol == "AAPL"]
    assert len(bar) == 1
    assert (bar[0].date, bar[0].open, bar[0].high, bar[0].low, bar[0].close, bar[0].volume) == (
        dt.date(2024, 10, 17), 231.6199951171875, 232.1199951171875, 229.85000610351562,
        231.77999877929688, 32657566)


PAYLOAD = {"Time Series (Daily)": {
    "2024-10-18": {"1. open": "10.5", "2. high": "11.0", "3. low": "10.0", "4. close": "10.75",
                   "5. volume": "3000000000"},
    "2024-10-17": {"1. open": "9.5", "2. high": "10.6", "3. low": "9.25", "4. close": "10.00005",
                   "5. volume": "1200"}}}


def _responses(spark, rows):
    return spark.createDataFrame(
        [(i, s, dt.datetime(2024, 10, 18, 12, i), st, b) for i, (s, st, b) in enumerate(rows)],
        "response_id bigint, symbol string, requested_at timestamp_ntz, status int, body string")


def test_payload_types_and_rejects(spark):
    good = json.dumps(PAYLOAD)
    missing_close = json.loads(good)
    del missing_close["Time Series (Daily)"]["2024-10-17"]["4. close"]
    bad_volume = json.loads(good)
    bad_volume["Time Series (Daily)"]["2024-10-17"]["5. volume"] = "1.5"
    big = json.loads(good)
    big["Time Series (Daily)"]["2024-10-17"]["2. high"] = "1000000"
    responses = _responses(spark, [
        ("AAA", 200, good), ("BBB", 500, "<html></html>"), ("CCC", 200, '{"Information": "x"}'),
        ("DDD", 200, good[:40]), ("EEE", 200, json.dumps(missing_close)),
        ("FFF", 200, json.dumps(bad_volume)), ("GGG", 200, json.dumps(big)),
        ("HHHHHH", 200, good)])
    accepted, rejects = upsert_selection(responses)
    reasons = {r.symbol: r.reason for r in rejects.collect()}
    assert reasons == {"BBB": "status", "CCC": "no_series", "DDD": "not_json",
                       "EEE": "bad_record", "FFF": "bad_record", "HHHHHH": "symbol_too_long"}
    bars = {(r.symbol, r.date): r for r in upsert_winners(accepted).collect()}
    assert bars[("AAA", dt.date(2024, 10, 18))].volume == 3000000000
    assert ("GGG", dt.date(2024, 10, 17)) in bars
    rows, failed = refresh_selection(responses)
    failed = {r.symbol: r.reason for r in failed.collect()}
    assert failed["GGG"] == "bad_record" and "HHHHHH" not in failed
    dec = {(r.symbol, r.date.date()): r.close for r in rows.collect()}
    assert str(dec[("AAA", dt.date(2024, 10, 17))]) == "10.0001"


def test_refresh_refuses_empty_and_keeps_table(spark, tmp_path):
    root = str(tmp_path)
    good = _responses(spark, [("AAA", 200, json.dumps(PAYLOAD))])
    first = apply_refresh(good, root)
    assert first.count() == 2
    bad = _responses(spark, [("AAA", 500, "down")])
    with pytest.raises(ValueError):
        apply_refresh(bad, root)
    from tidemark.sinks.tables import table_location
    from tidemark.plans.prices import DECIMAL_PRICE_TABLE
    assert spark.read.parquet(table_location(root, DECIMAL_PRICE_TABLE)).count() == 2


def test_upsert_job_is_repeatable(spark, tmp_path):
    history = spark.createDataFrame(
        [("AAA", dt.date(2024, 10, 17), 1.0, 1.0, 1.0, 9.0, 5), ("AAA", dt.date(2024, 10, 17), 1.0, 1.0, 1.0, 9.0, 5),
         ("AAA", dt.date(2024, 9, 2), 1.0, 1.0, 1.0, 8.0, 5)],
        "symbol string, date date, open double, high double, low double, close double, volume bigint")
    target = str(tmp_path / "stock_data")
    seed_price_table(history, target)
    responses = _responses(spark, [("AAA", 200, json.dumps(PAYLOAD))])
    once = _rows(apply_upsert(spark, responses, target, str(tmp_path / "r1")))
    twice = _rows(apply_upsert(spark, responses, target, str(tmp_path / "r2")))
    assert once == twice == [("AAA", dt.date(2024, 9, 2), 8.0), ("AAA", dt.date(2024, 10, 17), 10.00005),
                             ("AAA", dt.date(2024, 10, 18), 10.75)]


def test_day_job_scope_keeps_other_symbols(spark, tmp_path):
    run = str(_day(2))
    batch = _batches(spark, [(7, "A", f"{run}T02:30:00+00:00", dt.datetime(2024, 10, 4, 2, 35),
                              [1.0], [1.0], [1.0], [12.0], [12.0], [1])])
    target = str(tmp_path / "stock_price")
    (_day_target(spark).withColumn("month", F.date_format("date", "yyyy-MM"))
     .write.partitionBy("month").parquet(target))
    got = _rows(day_plans.apply_day(spark, batch, target, run, ("date", "symbol")))
    assert got == [("A", _day(1), 10.0), ("A", _day(2), 12.0), ("B", _day(2), 20.0)]


def test_merge_newer_breaks_ties_on_the_second_column(spark):
    at = dt.datetime(2024, 10, 18, 9, 0)
    schema = "symbol string, date date, close double, t timestamp_ntz, id bigint"
    cur = spark.createDataFrame([("A", _day(1), 1.0, at, 5)], schema)
    older_id = spark.createDataFrame([("A", _day(1), 2.0, at, 4)], schema)
    newer_id = spark.createDataFrame([("A", _day(1), 3.0, at, 6)], schema)
    assert _rows(merge_newer(cur, older_id, ["symbol", "date"], ["t", "id"])) == [("A", _day(1), 1.0)]
    assert _rows(merge_newer(cur, newer_id, ["symbol", "date"], ["t", "id"])) == [("A", _day(1), 3.0)]


def test_backfill_applies_late_batches_and_resumes(spark, tmp_path):
    def batch(i, run, close, fetched, symbol="A"):
        return (i, symbol, f"{run}T02:30:00+00:00", dt.datetime(2024, 10, fetched), *[[close]] * 5, [1])

    schema = ("batch_id long, symbol string, logical_ts string, fetched_at timestamp_ntz, open array<double>, "
              "high array<double>, low array<double>, close array<double>, adj_close array<double>, volume array<long>")
    target = f"{tmp_path}/days"
    first = [batch(1, "2024-09-30", 9.0, 1), batch(2, "2024-10-01", 10.0, 2)]
    late = [*first, batch(3, "2024-10-01", 11.0, 5), batch(4, "2024-10-02", 12.0, 3)]
    other = [*late, batch(0, "2024-10-01", 7.0, 1, "B")]  # fetched before the bars already loaded for that day
    for rows, closes in ((first, [9.0, 10.0]), (late, [9.0, 11.0, 12.0]), (late, [9.0, 11.0, 12.0]),
                         (other, [9.0, 11.0, 7.0, 12.0])):
        got = day_plans.backfill(spark, spark.createDataFrame(rows, schema), target).orderBy("date", "symbol").collect()
        assert [r.close for r in got] == closes
    assert spark.read.parquet(f"{target}.__progress").count() == 5


def test_loads_create_and_change_standing_tables(spark, small_dir, tmp_path):
    warehouse = str(tmp_path)
    first = _rows(prices.load_quotes(spark, small_dir, warehouse))
    assert len(first) == prices.classify_price_changes(spark, small_dir).count()
    assert _rows(prices.load_quotes(spark, small_dir, warehouse)) == first
    for run_date, dates in (("2024-10-10", {"2024-10-10"}), ("2024-10-09", {"2024-10-09", "2024-10-10"})):
        loaded = day_plans.load_day(spark, small_dir, warehouse, run_date)
        assert {str(r.date) for r in loaded.collect()} == dates
    assert not list(tmp_path.rglob("*__staging*"))

"""Damped-trend smoothing, conformal intervals, sketches, table differences and keys."""

import datetime as dt
import math
import random
from itertools import combinations

import numpy as np
from pyspark.sql import functions as F

from tests.compare import assert_same_rows, duck
from tidemark.operators import audience, differences, forecast, levels, reconcile, smoothing
from tidemark.plans import forecasting, prices, sessions

DAY = dt.date(2024, 10, 11)  # a Friday


def bars(spark, series):
    rows = [(name, DAY - dt.timedelta(len(ys) - i - 1), float(y)) for name, ys in series.items() for i, y in enumerate(ys)]
    return spark.createDataFrame(rows, "symbol string, date date, close double")


def plain_sse(y, alpha, beta, phi):
    level, trend, sse = y[0], 0.0, 0.0
    for value in y[1:]:
        e = value - level - phi * trend
        level, trend, sse = level + phi * trend + alpha * e, phi * trend + beta * e, sse + e * e
    return sse, level, trend


def test_smoothing_follows_the_recursion_and_finds_the_least_error(spark):
    draw = np.random.default_rng(4)
    series = {"WALK": 50 + draw.normal(0, 1, 120).cumsum(), "NOISE": 50 + draw.normal(0, 1, 60), "FLAT": [7.0] * 5,
              "TREND": 10 + 0.5 * np.arange(80) + draw.normal(0, 0.3, 80), "SHORT": [1, 3, 2], "TWO": [1, 2], "BAD": [1, 2, float("inf"), 3]}
    models = {r.series: r for r in smoothing.fit_damped_trend(smoothing.packed_series(bars(spark, series))).collect()}
    assert set(models) == {"WALK", "NOISE", "FLAT", "TREND", "SHORT"}
    for name, m in models.items():
        assert 0 <= m.beta <= m.alpha <= 1 and 0.8 <= m.phi <= 0.98
        sse, level, trend = plain_sse(series[name], m.alpha, m.beta, m.phi)
        assert np.allclose([sse, level, trend], [m.sse, m.level, m.trend])
        tried = ((a, a * share, phi) for a in np.linspace(0, 1, 21) for share in np.linspace(0, 1, 11) for phi in np.linspace(0.8, 0.98, 5))
        assert m.sse <= 1.0001 * min(plain_sse(series[name], *point)[0] for point in tried) + 1e-12


def test_damped_forecast_by_hand(spark):
    model = spark.createDataFrame([("A", 11, DAY, 0.5, 0.2, 0.9, 40.0, 100.0, 2.0)],
                                  "series string, n long, last_ts date, alpha double, beta double, phi double, sse double, level double, trend double")
    second = smoothing.damped_forecast(model).where("step = 2").first()
    # The trend carries 0.9 + 0.81 steps; the variance is 40 / 10 times 1 + (0.5 + 0.2 * 0.9)^2.
    assert second.date == dt.date(2024, 10, 15)
    assert math.isclose(second.forecast, 103.42)
    assert math.isclose(second.upper_bound - second.forecast, 1.959963984540054 * math.sqrt(4 * 1.4624))


def test_conformal_intervals_equal_sql_and_hold(spark, small_dir):
    assert_same_rows(forecasting.conformal_price_intervals(spark, small_dir), duck(small_dir), forecasting.CONFORMAL_PRICE_INTERVALS_SQL)
    draw = np.random.default_rng(8)
    walks = {f"S{i}": 100 + draw.normal(0, 1, 400).cumsum() for i in range(30)}
    found = smoothing.conformal_intervals(smoothing.packed_series(bars(spark, walks))).where("step = 1")
    assert abs(found.agg(F.avg("coverage")).first()[0] - 0.95) < 0.02


def test_damped_forecast_job(spark, small_dir):
    found = forecasting.damped_trend_forecast(spark, small_dir)
    models = forecasting.drift_models(spark, small_dir)
    assert found.count() == 7 * models.count()
    errors = smoothing.holdout_errors(smoothing.packed_series(spark.read.parquet(f"{small_dir}/price_history.parquet")))
    drift = {r.symbol: (r.n_train, r.mae, r.mse) for r in forecasting.forecast_accuracy(spark, small_dir).collect()}
    for r in errors.collect():
        assert np.allclose((r.n_train, r.drift_mae, r.drift_mse), drift[r.series])


def test_rolling_users_stay_close_to_exact_numbers(spark, small_dir):
    found = {(r.day, r.channel): r[2:] for r in sessions.rolling_active_users(spark, small_dir).collect()}
    exact = {row[:2]: row[2:] for row in duck(small_dir).execute(sessions.ROLLING_ACTIVE_USERS_SQL).fetchall()}
    assert found.keys() == exact.keys()
    assert all(abs(a - b) <= 0.05 * b for key in exact for a, b in zip(found[key], exact[key], strict=True))


def test_stored_sketches_answer_any_range(spark):
    rows = [(u, f"s{u}-{d}", c, dt.datetime(2024, 9, d)) for u in range(3000) for d, c in ((u % 9 + 1, "a"), (u % 4 + 3, None if u % 2 else "b"))]
    df = spark.createDataFrame(rows, "userId long, sessionId string, channel string, ts timestamp_ntz")
    sketches = audience.daily_user_sketches(df.select("sessionId", "ts"), df.drop("ts"))
    for first, last, channels in ((1, 9, None), (2, 5, ["a"]), (3, 4, [None, "b"]), (20, 21, None)):
        exact = len({u for u, _, c, ts in rows if first <= ts.day <= last and (channels is None or c in channels)})
        found = audience.users_between(sketches, dt.date(2024, 9, first), dt.date(2024, 9, last), channels).first()[0]
        assert abs(found - exact) <= 0.05 * exact


def test_changed_rows_count_copies(spark):
    schema = "k string, part string, v double"
    nan = float("nan")
    before = spark.createDataFrame([("a", "1", 1.0), ("a", "1", 1.0), ("b", "1", nan), ("c", "2", None), ("d", None, 4.0), ("e", "3", 5.0)], schema)
    after = spark.createDataFrame([("e", "3", 5.0), ("a", "1", 1.0), ("b", "1", nan), ("c", "2", 0.0), ("d", None, 4.5), ("f", "4", 1.0)], schema)
    found = {tuple(r) for r in differences.changed_rows(before, after, F.col("part")).collect()}
    assert found == {("a", "1", 1.0, 2, 1), ("c", "2", None, 1, 0), ("c", "2", 0.0, 0, 1), ("d", None, 4.0, 1, 0), ("d", None, 4.5, 0, 1), ("f", "4", 1.0, 0, 1)}
    assert sorted(differences.changed_parts(before, after, F.col("part")), key=str) == ["1", "2", "4", None]
    assert differences.changed_rows(before, before.repartition(3), F.col("part")).count() == 0


def test_upsert_changes_equal_sql(spark, small_dir):
    assert_same_rows(prices.upsert_row_changes(spark, small_dir), duck(small_dir), prices.UPSERT_ROW_CHANGES_SQL)


def test_minimal_keys_equal_brute_force(spark):
    draw = random.Random(3)
    rows = [(draw.choice("ab"), draw.randint(0, 3), draw.choice([None, 0, 1]), draw.choice([[], [None], [1], [1, None], None])) for _ in range(30)]
    rows += rows[:4]
    names = ["a", "b", "c", "d"]
    found, repeats = differences.minimal_keys(spark.createDataFrame(rows, "a string, b int, c int, d array<int>"))
    one_each = {repr(r): r for r in rows}.values()
    keys = []
    for size in range(1, 5):
        for s in combinations(range(4), size):
            if not any(set(k) <= set(s) for k in keys) and len({repr([r[i] for i in s]) for r in one_each}) == len(one_each):
                keys.append(s)
    assert (sorted(found), repeats) == (sorted(tuple(names[i] for i in k) for k in keys), len(rows) - len(one_each))
    assert differences.minimal_keys(spark.createDataFrame([(1,), (1,)], "a int")) == ([], 1)


def test_level_shifts_have_the_least_cost(spark):
    split = [100.0] * 40 + [50.0] * 40
    rows = levels.level_shifts(bars(spark, {"SPLIT": split, "STEADY": [20.0, 20.1] * 50, "ZERO": [0.0]})).orderBy("symbol", "stretch").collect()
    assert [(r.symbol, r.stretch, r.n_bars) for r in rows] == [("SPLIT", 1, 40), ("SPLIT", 2, 40), ("STEADY", 1, 100)]
    assert rows[0].shift is None and math.isclose(rows[1].shift, -0.5) and math.isclose(rows[0].level, 100)
    assert rows[1].first_date - rows[0].last_date == dt.timedelta(1) and rows[1].last_date == DAY

    draw = np.random.default_rng(2)
    cost = lambda x: ((x - x.mean()) ** 2).sum()
    for penalty in (0.05, 0.5, 2.0):
        x = np.repeat(draw.normal(0, 1, 6), 8) + draw.normal(0, 0.3, 48)
        least = [0.0]
        for end in range(1, 49):
            least.append(min(least[start] + cost(x[start:end]) + penalty for start in range(end)))
        starts = [s - 1 for s in levels.stretch_starts(x, penalty)]
        found = sum(cost(x[lo:hi]) + penalty for lo, hi in zip(starts, [*starts[1:], 48], strict=True))
        assert math.isclose(found, least[-1], rel_tol=1e-9)


def test_reconciled_forecasts_add_up_and_stay_closest(spark):
    draw = random.Random(7)
    groups = {"A": "x", "B": "x", "C": None, "D": "y", "E": "y", "OLD": "x", "NEW": "y"}
    rows = [(m, g, DAY - dt.timedelta(d), draw.uniform(5, 50)) for m, g in groups.items() for d in range(12)
            if (m != "OLD" or d) and (m != "NEW" or not d) and draw.random() < (0.8 if d else 1)]
    df = spark.createDataFrame(rows, "member string, grp string, date date, value double")
    found = {(r.level, r.name, r.step): r for r in reconcile.reconciled_forecasts(df).collect()}
    members = sorted(m for m in groups if len(m) == 1)
    assert len(found) == 7 * (len(members) + 3 + 1)
    nodes = [("symbol", m, [m]) for m in members] + [("sector", g, [m for m in members if groups[m] == g]) for g in ("x", None, "y")]
    nodes.append(("market", None, members))
    for step in (1, 7):
        base, weight = [], []
        for _, _, parts in nodes:
            days = sorted({d for m, _, d, _ in rows if m in parts})
            y = [sum(v for m, _, at, v in rows if m in parts and at == d) for d in days]
            base.append(y[-1] + step * (y[-1] - y[0]) / (len(y) - 1))
            weight.append(1 / y[-1])
        sums = np.array([[float(m in parts) for m in members] for _, _, parts in nodes])
        root = np.sqrt(weight)
        best = sums @ np.linalg.lstsq(sums * root[:, None], np.array(base) * root, rcond=None)[0]
        got = [found[level, name, step] for level, name, _ in nodes]
        assert np.allclose([r.base_forecast for r in got], base) and np.allclose([r.forecast for r in got], best)


def test_only_fitted_rows_need_finite_values(spark):
    late, early = [1.0, 2, 3, 4, float("inf")], [1.0, float("nan"), 3, 4, 5]
    found = forecast.evaluate_holdout(bars(spark, {"LATE": late, "EARLY": early}), holdout=2).collect()
    assert [(r.symbol, r.n_train, r.mae) for r in found] == [("LATE", 3, float("inf"))]


def test_damped_search_ends_soon_and_finds_weak_trends(monkeypatch):
    passes, smooth = [], smoothing.smooth
    monkeypatch.setattr(smoothing, "smooth", lambda ys, points: passes.append(len(ys)) or smooth(ys, points))
    draw = np.random.default_rng(11)
    ys = [100 + draw.normal(0, 1, 300).cumsum() + drift * np.arange(300) for drift in np.linspace(0, 0.2, 24)]
    found = smoothing.fit_damped(ys)
    assert len(passes) <= 100
    weak = [(a, a * share, phi) for a in np.linspace(0.8, 1, 11) for share in (0, 0.002, 0.004, 0.01, 0.03) for phi in (0.8, 0.89, 0.98)]
    for y, row in list(zip(ys, found, strict=True))[::6]:
        assert row[3] <= 1.0001 * min(plain_sse(y, *point)[0] for point in weak)


def test_sets_with_repeats_are_not_counted_over_the_whole_table(spark, monkeypatch):
    counted, distinct = [], differences._distinct
    monkeypatch.setattr(differences, "_distinct", lambda rows, hashes, n: counted.append(len(hashes)) or distinct(rows, hashes, n))
    # Nine in ten values of each column differ; only both together tell all rows apart.
    df = spark.range(20000).selectExpr("id % 18000 as a", "(id * 7 + id div 18000) % 18000 as b")
    assert differences.minimal_keys(df) == ([("a", "b")], 0)
    assert counted == [1]

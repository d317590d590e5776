import datetime as dt
import math

import pytest
from pyspark.sql import types as T

from tidemark.operators import forecast as fc
from tidemark.plans import forecasting as plans
from tests.compare import assert_same_rows, duck

CASES = [
    (plans.fit_drift_models, plans.FIT_DRIFT_MODELS_SQL),
    (plans.unfittable_series, plans.UNFITTABLE_SERIES_SQL),
    (plans.price_forecast, plans.PRICE_FORECAST_SQL),
    (plans.price_forecast_calendar_days, plans.PRICE_FORECAST_CALENDAR_DAYS_SQL),
    (plans.forecast_accuracy, plans.FORECAST_ACCURACY_SQL),
    (plans.rolling_origin_backtest, plans.ROLLING_ORIGIN_BACKTEST_SQL),
]


@pytest.mark.parametrize("fn,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql_small(spark, small_dir, fn, sql):
    assert_same_rows(fn(spark, small_dir), duck(small_dir), sql)


@pytest.mark.parametrize("fn,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql_odd(spark, odd_dir, fn, sql):
    assert_same_rows(fn(spark, odd_dir), duck(odd_dir), sql)


SCHEMA = T.StructType([T.StructField("symbol", T.StringType()),
                       T.StructField("date", T.DateType()),
                       T.StructField("close", T.DoubleType())])


def _series(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


def test_worked_example(spark):
    start = dt.date(2024, 10, 14)
    rows = [("X", start + dt.timedelta(days=i), v) for i, v in enumerate([10, 12, 11, 15, 17])]
    df = _series(spark, [(s, d, float(v)) for s, d, v in rows])
    model = fc.fit_drift(df).collect()[0]
    assert model.drift == pytest.approx(1.75)
    assert model.sigma == pytest.approx(2.0616, abs=1e-4)
    got = {r.ts.date(): r for r in fc.forecast(fc.fit_drift(df), periods=7, freq="day").collect()}
    first = got[dt.date(2024, 10, 19)]
    assert (first.forecast, round(first.lower_bound, 4), round(first.upper_bound, 4)) == (
        18.75, 14.2325, 23.2675)
    seventh = got[dt.date(2024, 10, 25)]
    assert round(seventh.lower_bound, 4) == 11.5221
    metrics = fc.evaluate_holdout(df, holdout=2).collect()[0]
    assert metrics.mae == pytest.approx(4.25)
    assert metrics.mse == pytest.approx(18.625)
    assert round(metrics.mape, 4) == 0.2637
    assert round(metrics.smape, 4) == 0.3045
    assert metrics.coverage == 1.0


def test_weekday_steps_skip_weekends(spark):
    friday = dt.date(2024, 10, 18)
    rows = [("X", friday - dt.timedelta(days=i), 1.0 + i) for i in range(3)]
    days = sorted(r.ts.date() for r in fc.forecast(fc.fit_drift(_series(spark, rows))).collect())
    assert days == [dt.date(2024, 10, d) for d in (21, 22, 23, 24, 25, 28, 29)]


def test_skips_and_constant_series(spark):
    d0 = dt.date(2024, 1, 1)
    rows = ([("C", d0 + dt.timedelta(days=i), 5.0) for i in range(4)]
            + [("S", d0, 1.0), ("S", d0 + dt.timedelta(days=1), 2.0)]
            + [("R", d0, 1.0), ("R", d0, 2.0), ("R", d0 + dt.timedelta(days=1), 3.0),
               ("R", d0 + dt.timedelta(days=2), 3.0)]
            + [("N", d0 + dt.timedelta(days=i), v) for i, v in enumerate([1.0, math.inf, 2.0])])
    df = _series(spark, rows)
    assert [r.symbol for r in fc.fit_drift(df).collect()] == ["C"]
    bounds = fc.forecast(fc.fit_drift(df)).collect()
    assert all(r.lower_bound == r.forecast == r.upper_bound for r in bounds)
    skipped = {r.symbol: (r.n_rows, r.reason) for r in fc.skipped_series(df, df).collect()}
    assert skipped == {"S": (2, "too_short"), "R": (4, "repeated_date"), "N": (3, "not_finite")}


def test_add_weekdays_from_every_weekday(spark):
    from pyspark.sql import functions as F
    from tidemark.functions.dates import add_weekdays
    monday = dt.date(2024, 10, 14)
    starts = [monday + dt.timedelta(days=i) for i in range(7)]
    df = spark.createDataFrame([(d,) for d in starts], "d date")
    got = df.select("d", *[add_weekdays("d", h).alias(f"h{h}") for h in range(1, 8)]).collect()
    for row in got:
        want, day = [], row.d
        while len(want) < 7:
            day += dt.timedelta(days=1)
            if day.weekday() < 5:
                want.append(day)
        assert [row[f"h{h}"] for h in range(1, 8)] == want

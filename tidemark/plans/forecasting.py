"""Drift-model forecasting over the stored daily closes: fit, skip report,
forecasts with 95% bounds, hold-out scoring and a rolling-origin backtest."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators import forecast as fc
from tidemark.operators import smoothing
from tidemark.operators.bars import clean_daily_bars
from tidemark.operators.reconcile import reconciled_forecasts
from tidemark.plans.batches import latest_usable_bars
from tidemark.session import new_workspace
from tidemark.sinks.tables import replace_table, table_location
from tidemark.sources.tables import read_table

MODEL_TABLE = "models.drift_models"
FORECAST_TABLE = "analytics.price_forecast"
METRICS_TABLE = "analytics.forecast_metrics"
DAMPED_MODEL_TABLE = "models.damped_trend"
DAMPED_ERRORS_TABLE = "models.damped_trend_errors"


def _clean(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fc.clean_series(read_table(spark, tables_dir, "price_history"))


def drift_models(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Model rows per fitted symbol, lazily."""
    return (fc.fit_drift(_clean(spark, tables_dir))
            .withColumnRenamed("first_ts", "first_date").withColumnRenamed("last_ts", "last_date"))


def fit_drift_models(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fit a random walk with drift per symbol and replace the stored model table."""
    root = new_workspace(spark, "drift-models")
    return replace_table(drift_models(spark, tables_dir), table_location(root, MODEL_TABLE))


def unfittable_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    bars = read_table(spark, tables_dir, "price_history")
    return fc.skipped_series(bars, fc.clean_series(bars))


def _forecast(spark: SparkSession, tables_dir: str, freq: str) -> DataFrame:
    model = fc.fit_drift(_clean(spark, tables_dir))
    return fc.forecast(model, "symbol", periods=7, freq=freq)


def price_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Seven weekdays ahead with 95% bounds; replaces the stored forecast table."""
    root = new_workspace(spark, "price-forecast")
    return replace_table(_forecast(spark, tables_dir, "weekday"), table_location(root, FORECAST_TABLE))


def forecast_vs_actual(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each forecast close beside the close that a one-day batch later brought."""
    loaded = latest_usable_bars(read_table(spark, tables_dir, "column_batches"))
    return fc.compare_with_actuals(_forecast(spark, tables_dir, "weekday"), loaded)


def price_forecast_calendar_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Seven calendar days ahead with 95% bounds."""
    return _forecast(spark, tables_dir, "day")


def forecast_accuracy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score the drift model with the last seven observations held out; stores the metrics."""
    root = new_workspace(spark, "forecast-accuracy")
    metrics = fc.evaluate_holdout(_clean(spark, tables_dir), holdout=7)
    return replace_table(metrics, table_location(root, METRICS_TABLE))


def rolling_origin_backtest(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fc.rolling_origin_backtest(_clean(spark, tables_dir), origins=20)


def damped_trend_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Seven weekdays ahead by damped-trend smoothing, fitted per symbol.

    Stores the model rows, and the errors on the last seven held-out rows beside the drift model's.
    """
    root = new_workspace(spark, "damped-trend")
    packed = smoothing.packed_series(read_table(spark, tables_dir, "price_history"))
    models = replace_table(smoothing.fit_damped_trend(packed), table_location(root, DAMPED_MODEL_TABLE))
    replace_table(smoothing.holdout_errors(packed), table_location(root, DAMPED_ERRORS_TABLE))
    return smoothing.damped_forecast(models).withColumnRenamed("series", "symbol")


def conformal_price_intervals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Drift forecasts bounded by each symbol's own past errors, and how often such bounds held."""
    packed = smoothing.packed_series(read_table(spark, tables_dir, "price_history"))
    return smoothing.conformal_intervals(packed).withColumnRenamed("series", "symbol")


def reconciled_turnover_forecasts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Traded value of every symbol, sector and the market for seven steps, adding up at each."""
    sectors = read_table(spark, tables_dir, "listings").select("symbol", F.col("sector").alias("grp"))
    turnover = (F.col("close") * F.col("volume")).alias("value")
    traded = (clean_daily_bars(read_table(spark, tables_dir, "price_history")).join(sectors, "symbol")
              .select(F.col("symbol").alias("member"), "grp", "date", turnover))
    return reconciled_forecasts(traded.where((F.col("value") > 0) & (F.col("value") < float("inf"))))


# SQL (DuckDB) stating the expected result.

SERIES_CTE = """
WITH b AS (SELECT DISTINCT * FROM price_history WHERE date IS NOT NULL AND close IS NOT NULL),
s AS (SELECT symbol, date, close AS y,
             close - lag(close) OVER (PARTITION BY symbol ORDER BY date) AS d FROM b),
st AS (SELECT symbol, count(*) AS n, count(DISTINCT date) AS n_ts, min(date) AS first_date,
              max(date) AS last_date, arg_min(y, date) AS y1, arg_max(y, date) AS yn,
              stddev_samp(d) AS sigma,
              count(*) FILTER (WHERE isnan(y) OR isinf(y)) AS n_bad
       FROM s GROUP BY symbol),
models AS (SELECT symbol, n, first_date, last_date, yn AS last_value,
                  (yn - y1) / (n - 1) AS drift, sigma
           FROM st WHERE n >= 3 AND n = n_ts AND n_bad = 0)
"""

FIT_DRIFT_MODELS_SQL = SERIES_CTE + "SELECT * FROM models"

UNFITTABLE_SERIES_SQL = SERIES_CTE + """
SELECT p.symbol, coalesce(st.n, 0) AS n_rows,
       CASE WHEN st.n IS NOT NULL AND st.n <> st.n_ts THEN 'repeated_date'
            WHEN coalesce(st.n, 0) < 3 THEN 'too_short' ELSE 'not_finite' END AS reason
FROM (SELECT DISTINCT symbol FROM price_history) p LEFT JOIN st ON st.symbol = p.symbol
WHERE st.symbol IS NULL OR st.n < 3 OR st.n <> st.n_ts OR st.n_bad > 0
"""

_FORECAST_SELECT = """
SELECT symbol AS series, CAST(last_date + CAST({offset} AS INTEGER) AS TIMESTAMP) AS ts,
       last_value + h * drift AS forecast,
       last_value + h * drift - 1.959963984540054 * sigma * sqrt(h * (1 + h / (n - 1))) AS lower_bound,
       last_value + h * drift + 1.959963984540054 * sigma * sqrt(h * (1 + h / (n - 1))) AS upper_bound
FROM (SELECT *, isodow(last_date) - 1 AS w FROM models) m, range(1, 8) t(h)
"""

PRICE_FORECAST_SQL = SERIES_CTE + _FORECAST_SELECT.format(
    offset="h + 2 * ((least(w, 4) + h) // 5) - greatest(w - 4, 0)")

PRICE_FORECAST_CALENDAR_DAYS_SQL = SERIES_CTE + _FORECAST_SELECT.format(offset="h")

FORECAST_ACCURACY_SQL = SERIES_CTE + """,
v AS (SELECT symbol FROM st WHERE n = n_ts),
r AS (SELECT s.symbol, s.date, s.y, s.d,
             row_number() OVER (PARTITION BY s.symbol ORDER BY s.date DESC) AS rd
      FROM s JOIN v ON s.symbol = v.symbol),
tr AS (SELECT symbol, count(*) AS n_train, arg_min(y, date) AS y1, arg_max(y, date) AS yn,
              stddev_samp(d) AS sigma
       FROM r WHERE rd > 7 GROUP BY symbol HAVING count(*) >= 3 AND bool_and(isfinite(y))),
te AS (SELECT r.symbol, tr.n_train, r.y AS actual,
              tr.yn + (8 - r.rd) * (tr.yn - tr.y1) / (tr.n_train - 1) AS f,
              tr.sigma * sqrt((8 - r.rd) * (1 + (8 - r.rd) / (tr.n_train - 1))) AS se
       FROM r JOIN tr ON r.symbol = tr.symbol WHERE r.rd <= 7)
SELECT symbol, any_value(n_train) AS n_train, avg(abs(actual - f)) AS mae,
       avg((actual - f) * (actual - f)) AS mse,
       avg(CASE WHEN actual <> 0 THEN abs(actual - f) / abs(actual) END) AS mape,
       avg(CASE WHEN abs(actual) + abs(f) <> 0
                THEN 2 * abs(actual - f) / (abs(actual) + abs(f)) END) AS smape,
       avg(CASE WHEN actual BETWEEN f - 1.959963984540054 * se AND f + 1.959963984540054 * se
                THEN 1.0 ELSE 0.0 END) AS coverage
FROM te GROUP BY symbol
"""

ROLLING_ORIGIN_BACKTEST_SQL = SERIES_CTE + """,
v AS (SELECT symbol, n FROM st WHERE n = n_ts AND n_bad = 0 AND n >= 23),
r AS (SELECT s.symbol, s.y, v.n, row_number() OVER w AS k, first_value(s.y) OVER w AS y1,
             stddev_samp(s.d) OVER w AS sig, lead(s.y) OVER w AS nxt
      FROM s JOIN v ON s.symbol = v.symbol
      WINDOW w AS (PARTITION BY s.symbol ORDER BY s.date
                   ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)),
e AS (SELECT symbol, nxt, y + (y - y1) / (k - 1) AS f, sig * sqrt(1 + 1 / (k - 1)) AS se
      FROM r WHERE k BETWEEN n - 20 AND n - 1)
SELECT symbol, CAST(count(*) AS INTEGER) AS n_origins, avg(abs(nxt - f)) AS mae,
       sqrt(avg((nxt - f) * (nxt - f))) AS rmse, avg(nxt - f) AS bias,
       avg(CASE WHEN nxt BETWEEN f - 1.959963984540054 * se AND f + 1.959963984540054 * se
                THEN 1.0 ELSE 0.0 END) AS coverage
FROM e GROUP BY symbol
"""

CONFORMAL_PRICE_INTERVALS_SQL = SERIES_CTE + """,
y AS (SELECT s.symbol, s.y, m.n, m.last_date, row_number() OVER w AS k, first_value(s.y) OVER w AS y1,
             lead(s.y, 1) OVER w AS a1, lead(s.y, 2) OVER w AS a2, lead(s.y, 3) OVER w AS a3, lead(s.y, 4) OVER w AS a4,
             lead(s.y, 5) OVER w AS a5, lead(s.y, 6) OVER w AS a6, lead(s.y, 7) OVER w AS a7
      FROM s JOIN models m ON m.symbol = s.symbol WINDOW w AS (PARTITION BY s.symbol ORDER BY s.date)),
f AS (SELECT symbol, n, last_date, k, h, y + h * (y - y1) / (k - 1) AS f, [a1, a2, a3, a4, a5, a6, a7][h] AS actual
      FROM y, range(1, 8) t(h) WHERE k >= 3),
e AS (SELECT *, abs(actual - f) AS score FROM f WHERE k <= n - h),
known AS (SELECT e.symbol, e.h, e.k, any_value(e.score) AS score, count(p.k) AS m, list_sort(list(p.score)) AS scores
          FROM e JOIN e p ON p.symbol = e.symbol AND p.h = e.h AND p.k <= e.k - e.h GROUP BY ALL),
back AS (SELECT symbol, h, avg(CASE WHEN score <= scores[CAST((19 * (m + 1) + 19) // 20 AS INTEGER)] * (1 + 1e-12)
                                    THEN 1.0 ELSE 0.0 END) AS coverage
         FROM known WHERE m >= 19 GROUP BY ALL),
now AS (SELECT symbol, h, count(*) AS m, list_sort(list(score)) AS scores FROM e GROUP BY ALL HAVING count(*) >= 19),
w AS (SELECT symbol, h, m, scores[CAST((19 * (m + 1) + 19) // 20 AS INTEGER)] AS width FROM now)
SELECT f.symbol, CAST(f.h AS INTEGER) AS step,
       CAST(f.last_date + CAST(f.h + 2 * ((least(isodow(f.last_date) - 1, 4) + f.h) // 5)
                               - greatest(isodow(f.last_date) - 5, 0) AS INTEGER) AS DATE) AS date,
       f.f AS forecast, f.f - width AS lower_bound, f.f + width AS upper_bound, m AS n_scores, coverage
FROM f JOIN w ON w.symbol = f.symbol AND w.h = f.h LEFT JOIN back b ON b.symbol = f.symbol AND b.h = f.h
WHERE f.k = f.n
"""

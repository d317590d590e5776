"""Random walk with drift, fitted per series with one window and one aggregate.

For a series y[1..n] in time order:
  drift       = (y[n] - y[1]) / (n - 1)
  sigma       = sample standard deviation of y[t] - y[t-1]
  forecast(h) = y[n] + h * drift
  se(h)       = sigma * sqrt(h * (1 + h / (n - 1)))
  bounds      = forecast(h) -/+ z * se(h)
Steps count observations; date gaps are not filled.

A series is fitted when it has at least three rows, no timestamp holding two
different rows, and only finite values. All work is partitioned by series;
a series is bounded by its own history, so no task sees more than one
series' rows at a time.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.dates import add_weekdays

Z_95 = 1.959963984540054  # two-sided 95% quantile of the standard normal


def z_for_level(level: float) -> float:
    """Two-sided normal quantile for a prediction-interval level (0.95 -> 1.96)."""
    from statistics import NormalDist
    return NormalDist().inv_cdf(0.5 + level / 2)


def clean_series(df: DataFrame, series: str = "symbol", ts: str = "date",
                 target: str = "close") -> DataFrame:
    """Drop rows with a null timestamp or target; exact repeated rows count once.

    Rows are hash-partitioned by series first: the de-duplication, the
    series windows and the per-series aggregate then all reuse that one
    shuffle.
    """
    return (df.where(F.col(ts).isNotNull() & F.col(target).isNotNull())
            .repartition(series).dropDuplicates())


def _finite(c: Column) -> Column:
    return ~F.isnan(c) & (F.abs(c) != F.lit(float("inf")))


def _with_steps(df: DataFrame, series: str, ts: str, target: str) -> DataFrame:
    w = Window.partitionBy(series).orderBy(ts)
    y = F.col(target).cast("double")
    return (df.select(series, ts, y.alias("_y"))
            .withColumn("_d", F.col("_y") - F.lag("_y").over(w)))


def series_stats(df: DataFrame, series: str = "symbol", ts: str = "date",
                 target: str = "close") -> DataFrame:
    """Per series: n, distinct timestamps, span, first and last value, sigma
    of the steps and the number of non-finite values."""
    steps = _with_steps(df, series, ts, target)
    return (steps.groupBy(series)
            .agg(F.count(F.lit(1)).alias("n"), F.count_distinct(ts).alias("_n_ts"),
                 F.min(ts).alias("first_ts"), F.max(ts).alias("last_ts"),
                 F.min_by("_y", ts).alias("_y1"), F.max_by("_y", ts).alias("last_value"),
                 F.stddev_samp("_d").alias("sigma"),
                 F.count_if(~_finite(F.col("_y"))).alias("_n_bad")))


def _fittable(min_rows: int = 3) -> Column:
    return ((F.col("n") >= min_rows) & (F.col("n") == F.col("_n_ts")) & (F.col("_n_bad") == 0))


def fit_drift(df: DataFrame, series: str = "symbol", ts: str = "date", target: str = "close",
              min_rows: int = 3) -> DataFrame:
    """Model rows: series, n, first_ts, last_ts, last_value, drift, sigma."""
    stats = series_stats(df, series, ts, target)
    return (stats.where(_fittable(min_rows))
            .select(series, "n", "first_ts", "last_ts", "last_value",
                    ((F.col("last_value") - F.col("_y1")) / (F.col("n") - 1)).alias("drift"),
                    "sigma"))


def skipped_series(all_series: DataFrame, df: DataFrame, series: str = "symbol",
                   ts: str = "date", target: str = "close", min_rows: int = 3) -> DataFrame:
    """Series the fit skips: n_rows after cleaning and the first reason of
    'repeated_date', 'too_short', 'not_finite'. ``all_series`` lists every
    series, including those with no row left after cleaning."""
    stats = series_stats(df, series, ts, target)
    n = F.coalesce(F.col("n"), F.lit(0))
    reason = (F.when(F.col("n").isNotNull() & (F.col("n") != F.col("_n_ts")), F.lit("repeated_date"))
              .when(n < min_rows, F.lit("too_short"))
              .otherwise(F.lit("not_finite")))
    return (all_series.select(series).distinct().join(stats, series, "left")
            .where(F.col("n").isNull() | ~_fittable(min_rows))
            .select(series, n.cast("bigint").alias("n_rows"), reason.alias("reason")))


def _point(h: Column, level_z: float = Z_95):
    f = F.col("last_value") + h * F.col("drift")
    se = F.col("sigma") * F.sqrt(h * (F.lit(1.0) + h / (F.col("n") - 1)))
    return f, f - F.lit(level_z) * se, f + F.lit(level_z) * se


def forecast(model: DataFrame, series: str = "symbol", periods: int = 7, freq: str = "weekday",
             level_z: float = Z_95, series_out: str = "series", ts_out: str = "ts") -> DataFrame:
    """``periods`` future points per model row with bounds at ``level_z``
    standard errors (``z_for_level(0.9)`` for a 90% interval).

    ``freq='weekday'`` steps over Monday to Friday (holidays ignored);
    ``freq='day'`` steps over calendar days.
    """
    h = F.col("_h")
    if freq == "weekday":
        day = add_weekdays("last_ts", h)
    elif freq == "day":
        day = F.date_add(F.to_date("last_ts"), h)
    else:
        raise ValueError(f"unknown frequency {freq!r}")
    f, lo, hi = _point(h.cast("double"), level_z)
    return (model.withColumn("_h", F.explode(F.sequence(F.lit(1), F.lit(periods))))
            .select(F.col(series).alias(series_out), day.cast("timestamp_ntz").alias(ts_out),
                    f.alias("forecast"), lo.alias("lower_bound"), hi.alias("upper_bound")))


def _ranked(df: DataFrame, series: str, ts: str, target: str) -> DataFrame:
    """Rows with the step to the previous row, position from the end, and the
    series-level checks as columns (all windows share the series partitioning)."""
    part = Window.partitionBy(series)
    desc = part.orderBy(F.col(ts).desc())
    steps = _with_steps(df, series, ts, target)
    return (steps.withColumn("_rd", F.row_number().over(desc))
            .withColumn("_dr", F.dense_rank().over(desc))
            .withColumn("_n", F.max("_rd").over(part))
            .withColumn("_n_ts", F.max("_dr").over(part))
            .withColumn("_n_bad", F.sum((~_finite(F.col("_y"))).cast("int")).over(part)))


def evaluate_holdout(df: DataFrame, series: str = "symbol", ts: str = "date",
                     target: str = "close", holdout: int = 7, min_rows: int = 3,
                     level_z: float = Z_95) -> DataFrame:
    """Hold out the last ``holdout`` rows, refit on the rest, and score the
    forecasts against them: n_train, mae, mse, mape, smape and coverage.
    Percentage errors are fractions; zero denominators are left out. Only the
    rows the model is fitted on need finite values."""
    rows = _ranked(df, series, ts, target).where(F.col("_n") == F.col("_n_ts"))
    train = rows.where(F.col("_rd") > holdout)
    model = (train.groupBy(series)
             .agg(F.count(F.lit(1)).alias("n"), F.min_by("_y", ts).alias("_y1"),
                  F.max_by("_y", ts).alias("last_value"), F.stddev_samp("_d").alias("sigma"),
                  F.bool_and(_finite(F.col("_y"))).alias("_finite"))
             .where((F.col("n") >= min_rows) & F.col("_finite"))
             .withColumn("drift", (F.col("last_value") - F.col("_y1")) / (F.col("n") - 1)))
    test = (rows.where(F.col("_rd") <= holdout)
            .select(series, (F.lit(holdout + 1) - F.col("_rd")).cast("double").alias("_h"),
                    F.col("_y").alias("_actual")))
    f, lo, hi = _point(F.col("_h"), level_z)
    scored = (test.join(model, series)
              .select(series, "n", "_actual", f.alias("_f"), lo.alias("_lo"), hi.alias("_hi")))
    e = F.col("_actual") - F.col("_f")
    denom = F.abs("_actual") + F.abs("_f")
    return (scored.groupBy(series)
            .agg(F.first("n").alias("n_train"),
                 F.avg(F.abs(e)).alias("mae"), F.avg(e * e).alias("mse"),
                 F.avg(F.when(F.col("_actual") != 0, F.abs(e) / F.abs("_actual"))).alias("mape"),
                 F.avg(F.when(denom != 0, F.lit(2.0) * F.abs(e) / denom)).alias("smape"),
                 F.avg(F.when(F.col("_actual").between(F.col("_lo"), F.col("_hi")), 1.0)
                       .otherwise(0.0)).alias("coverage")))


def rolling_origin_backtest(df: DataFrame, series: str = "symbol", ts: str = "date",
                            target: str = "close", origins: int = 20, min_rows: int = 3,
                            level_z: float = Z_95) -> DataFrame:
    """One-step forecasts from each of the last ``origins`` origins.

    At origin k the model is fitted on rows 1..k; running windows give
    y[1], y[k] and the running sigma at every row in one ordered pass, and the
    forecast is compared with row k + 1.
    """
    rows = _ranked(df, series, ts, target).where(
        (F.col("_n") == F.col("_n_ts")) & (F.col("_n_bad") == 0)
        & (F.col("_n") >= origins + min_rows))
    w = Window.partitionBy(series).orderBy(ts)
    running = w.rowsBetween(Window.unboundedPreceding, 0)
    k = (F.col("_n") - F.col("_rd") + 1).cast("double")
    staged = rows.select(series, "_rd", "_y", k.alias("_k"),
                         F.first("_y").over(running).alias("_y1"),
                         F.stddev_samp("_d").over(running).alias("_sigma"),
                         F.lead("_y").over(w).alias("_next"))
    at_origin = staged.where((F.col("_rd") >= 2) & (F.col("_rd") <= origins + 1))
    f = F.col("_y") + (F.col("_y") - F.col("_y1")) / (F.col("_k") - 1)
    se = F.col("_sigma") * F.sqrt(F.lit(1.0) + F.lit(1.0) / (F.col("_k") - 1))
    e = F.col("_next") - f
    inside = F.col("_next").between(f - F.lit(level_z) * se, f + F.lit(level_z) * se)
    return (at_origin.groupBy(series)
            .agg(F.count(F.lit(1)).cast("int").alias("n_origins"),
                 F.avg(F.abs(e)).alias("mae"), F.sqrt(F.avg(e * e)).alias("rmse"),
                 F.avg(e).alias("bias"),
                 F.avg(F.when(inside, 1.0).otherwise(0.0)).alias("coverage")))


def compare_with_actuals(forecasts: DataFrame, bars: DataFrame) -> DataFrame:
    """Forecast rows whose day has a bar, with the actual close, the error and
    whether it lies within the bounds. ``step`` counts all days of a forecast,
    also those without a bar."""
    steps = forecasts.select(F.col("series").alias("symbol"), F.to_date("ts").alias("date"),
                             F.row_number().over(Window.partitionBy("series").orderBy("ts")).alias("step"),
                             "forecast", "lower_bound", "upper_bound")
    actual = F.col("actual")
    return (steps.join(bars.select("symbol", "date", F.col("close").alias("actual")), ["symbol", "date"])
            .withColumn("error", actual - F.col("forecast"))
            .withColumn("inside", actual.between(F.col("lower_bound"), F.col("upper_bound"))))

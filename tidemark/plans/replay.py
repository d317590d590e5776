"""Daily forecast runs: what was forecast on each day from the prices known
then, kept and scored against the closes that arrived later."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.functions.text import strip_quotes
from tidemark.operators import forecast as fc
from tidemark.operators.prices import checked_for_refresh, decimal_bars, rejected
from tidemark.plans.prices import REFRESH_CTE
from tidemark.session import new_workspace
from tidemark.sinks.tables import held, overwrite_partitions, read_stored, table_location
from tidemark.sources.tables import read_table

RUN = "run_date"
RUN_TABLE = "analytics.forecast_runs"
CLOSE_TABLE = "raw_data.forecast_run_closes"
RUN_SCHEMA = T.StructType([
    T.StructField("symbol", T.StringType()), T.StructField("reason", T.StringType()), T.StructField("step", T.IntegerType()),
    T.StructField("date", T.TimestampNTZType()), T.StructField("forecast", T.DoubleType()),
    T.StructField("lower_bound", T.DoubleType()), T.StructField("upper_bound", T.DoubleType()), T.StructField(RUN, T.DateType())])
CLOSE_SCHEMA = T.StructType([
    T.StructField("symbol", T.StringType()), T.StructField("date", T.TimestampNTZType()),
    T.StructField("close", T.DecimalType(10, 4)), T.StructField(RUN, T.DateType())])


def responses_per_run(responses: DataFrame) -> DataFrame:
    """run_date, symbol, response_id and whether the response ``is_new``: each
    symbol's latest response at the end of every day with requests.

    A response serves from its own day to the day before the symbol's next
    one, so one window over the narrow key columns finds all runs' choices.
    """
    day = F.to_date("requested_at")
    last_day = responses.agg(F.max(day)).scalar()
    by_day = (responses.groupBy("symbol", day.alias("day"))
              .agg(F.max(F.struct("requested_at", "response_id"))["response_id"].alias("response_id")))
    following = F.lead("day").over(Window.partitionBy("symbol").orderBy("day"))
    served = by_day.withColumn("until", F.coalesce(F.date_sub(following, 1), last_day))
    return (served.withColumn(RUN, F.explode(F.sequence("day", "until")))
            .join(responses.select(day.alias(RUN)).distinct(), RUN)
            .select(RUN, "symbol", "response_id", (F.col(RUN) == F.col("day")).alias("is_new")))


def store_runs(spark: SparkSession, responses: DataFrame, root: str, days: Iterable[date] | None = None) -> None:
    """Refresh and forecast as of each of ``days`` (all days with requests if
    none are given) and keep the results under ``root``.

    ``analytics.forecast_runs`` gets seven rows per run and forecast symbol,
    or one row with the ``reason`` where the refresh or the fit skips a
    symbol; ``raw_data.forecast_run_closes`` gets the closes that each day's
    new responses brought. Both are partitioned by run: a repeated run
    replaces its own rows and no others. A response that serves several runs
    is parsed and fitted once.
    """
    runs = responses_per_run(responses)
    if days is not None:
        runs = runs.where(F.col(RUN).isin(list(days)))
    target = table_location(root, RUN_TABLE)
    with held(runs, target) as runs, \
            held(checked_for_refresh(responses.join(runs, "response_id", "left_semi")), target) as checked:
        bars = decimal_bars(checked).select("response_id", "date", "close")
        ahead = fc.forecast(fc.fit_drift(bars, series="response_id"), "response_id", periods=7, freq="weekday")
        place = F.row_number().over(Window.partitionBy("series").orderBy("ts"))
        ahead = ahead.withColumn("step", place).withColumnsRenamed({"series": "response_id", "ts": "date"})
        accepted = checked.where(F.col("reason").isNull())
        skipped = (rejected(checked).select("response_id", "reason")
                   .unionByName(fc.skipped_series(accepted, bars, series="response_id").select("response_id", "reason")))
        outcome = ahead.unionByName(skipped, allowMissingColumns=True)
        overwrite_partitions(runs.join(outcome, "response_id").select(*RUN_SCHEMA.names), target, [RUN], staged=False)
        # A day whose responses brought no close keeps a row without one, so that repeating it clears earlier closes.
        brought = runs.where("is_new").join(bars, "response_id", "left")
        overwrite_partitions(brought.select(*CLOSE_SCHEMA.names), table_location(root, CLOSE_TABLE), [RUN], staged=False)


def scored_runs(runs: DataFrame, closes: DataFrame) -> DataFrame:
    """Every kept forecast beside its day's close in the latest run that knows one."""
    actual = (closes.where(F.col("date").isNotNull()).groupBy("symbol", "date")
              .agg(F.max_by("close", RUN).alias("actual")))
    return (runs.where(F.col("step").isNotNull()).join(actual, ["symbol", "date"], "left")
            .select(RUN, strip_quotes("symbol").alias("symbol"), "step", "date", "forecast", "lower_bound", "upper_bound",
                    "actual", (F.col("actual").cast("double") - F.col("forecast")).alias("error")))


def replay_daily_forecasts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The forecasts of one run per request day, scored with the closes known by now."""
    root = new_workspace(spark, "forecast-runs")
    store_runs(spark, read_table(spark, tables_dir, "quote_responses"), root)
    return scored_runs(read_stored(spark, table_location(root, RUN_TABLE), RUN_SCHEMA),
                       read_stored(spark, table_location(root, CLOSE_TABLE), CLOSE_SCHEMA))


# SQL (DuckDB) stating the expected result: the refresh's rules for the latest response of each symbol and day.

REPLAY_DAILY_FORECASTS_SQL = (
    REFRESH_CTE.replace("PARTITION BY symbol ORDER", "PARTITION BY symbol, CAST(requested_at AS DATE) ORDER")
    .replace("SELECT f.symbol,", "SELECT f.response_id, f.symbol,")) + """,
run AS (
  SELECT run_date, symbol, response_id
  FROM (SELECT DISTINCT CAST(requested_at AS DATE) AS run_date FROM quote_responses) d
  JOIN latest ON CAST(latest.requested_at AS DATE) <= run_date
  QUALIFY row_number() OVER (PARTITION BY run_date, symbol ORDER BY requested_at DESC, response_id DESC) = 1),
bar AS (SELECT run_date, r.symbol, date, r.close, CAST(r.close AS DOUBLE) AS y
        FROM run JOIN refreshed r ON r.response_id = run.response_id),
moved AS (SELECT *, y - lag(y) OVER (PARTITION BY run_date, symbol ORDER BY date) AS d FROM bar),
model AS (SELECT run_date, symbol, count(*) AS n, CAST(max(date) AS DATE) AS last_date, arg_max(y, date) AS yn,
                 (arg_max(y, date) - arg_min(y, date)) / (count(*) - 1) AS drift, stddev_samp(d) AS sigma,
                 isodow(CAST(max(date) AS DATE)) - 1 AS w
          FROM moved GROUP BY run_date, symbol HAVING count(*) >= 3),
ahead AS (SELECT run_date, symbol, h,
                 CAST(last_date + CAST(h + 2 * ((least(w, 4) + h) // 5) - greatest(w - 4, 0) AS INTEGER) AS TIMESTAMP) AS date,
                 yn + h * drift AS forecast, 1.959963984540054 * sigma * sqrt(h * (1 + h / (n - 1))) AS width
          FROM model, range(1, 8) t(h)),
known AS (SELECT symbol, date, arg_max(close, run_date) AS actual FROM bar GROUP BY symbol, date)
SELECT run_date, replace(a.symbol, '"', '') AS symbol, CAST(h AS INTEGER) AS step, a.date, forecast,
       forecast - width AS lower_bound, forecast + width AS upper_bound, actual, CAST(actual AS DOUBLE) - forecast AS error
FROM ahead a LEFT JOIN known k ON k.symbol = a.symbol AND k.date = a.date
"""

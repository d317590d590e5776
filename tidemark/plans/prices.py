"""Price loads from quote responses (keyed upsert and full refresh) and the
forecast job that runs on the refreshed table."""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.functions.text import strip_quotes
from tidemark.operators import forecast as fc
from tidemark.operators.differences import changed_rows
from tidemark.operators.keyed import classify_changes, load_report, upsert_rows
from tidemark.operators.shape import align_columns
from tidemark.operators.prices import (
    PRICE_COLUMNS, bar_versions, checked_for_refresh, checked_for_upsert, decimal_bars, float_bars, latest_responses,
    refresh_failures, refresh_report, refresh_selection, rejected, upsert_selection, upsert_winners,
)
from tidemark.session import new_workspace
from tidemark.sinks.tables import (
    ensure_table, held, overwrite_partitions, read_stored, replace_table, replace_view, table_location,
)
from tidemark.sources.tables import read_table

FLOAT_PRICE_TABLE = "raw_data.stock_data"
DECIMAL_PRICE_TABLE = "raw_data.alphavantage_stockprice"
TRAINING_VIEW = "training_view"
MONTH = "month"
LOAD = "load"
KEYS = ["symbol", "date"]
PRICE_SCHEMA = T.StructType(
    [T.StructField("symbol", T.StringType()), T.StructField("date", T.DateType())]
    + [T.StructField(c, T.DoubleType()) for c in ("open", "high", "low", "close")]
    + [T.StructField("volume", T.LongType()), T.StructField(MONTH, T.StringType())])


def _month(c) -> F.Column:
    return F.date_format(F.col(c) if isinstance(c, str) else c, "yyyy-MM")


def _responses(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "quote_responses")


def _history(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "price_history")


# Keyed upsert ---------------------------------------------------------------

def seed_price_table(history: DataFrame, path: str) -> None:
    """Write stored bars as a month-partitioned price table at ``path``."""
    (history.select(*PRICE_COLUMNS).withColumn(MONTH, _month("date")).hint("rebalance", MONTH)
     .write.mode("errorifexists").partitionBy(MONTH).parquet(path))


def apply_upsert(spark: SparkSession, responses: DataFrame, target_path: str,
                 root: str, load_id: str | None = None) -> DataFrame:
    """Merge the 90 latest bars of every accepted response into the
    month-partitioned price table at ``target_path``, which is created if missing.

    Rejected responses go to ``quarantine.quote_rejects`` and the per-symbol
    counts to ``audit.upsert_load_report`` under ``root``, each as partition
    ``load=<load_id>``. Only months holding a winning entry are rewritten.
    Spark moves them in once all are written, so a load that fails before
    leaves the table as it was, and a rerun writes the same rows.
    """
    load_id = load_id or uuid.uuid4().hex[:12]
    ensure_table(spark, target_path, PRICE_SCHEMA, [MONTH])
    with held(checked_for_upsert(responses), target_path) as checked, \
            held(upsert_winners(float_bars(checked)), target_path) as winners:
        # One value per month; as literals they prune the partitions of the target.
        touched = [row[0] for row in winners.select(_month("date")).distinct().collect()]
        current = (read_stored(spark, target_path, PRICE_SCHEMA).where(F.col(MONTH).isin(touched))
                   .select(*PRICE_COLUMNS))
        report = load_report(classify_changes(winners, current, KEYS), ["symbol"])
        for rows, table in ((rejected(checked), "quarantine.quote_rejects"), (report, "audit.upsert_load_report")):
            overwrite_partitions(rows.withColumn(LOAD, F.lit(load_id)), table_location(root, table), [LOAD],
                                 staged=False)
        merged = upsert_rows(current, winners, KEYS).withColumn(MONTH, _month("date"))
        overwrite_partitions(merged, target_path, [MONTH], staged=False)
    return read_stored(spark, target_path, PRICE_SCHEMA).select(*PRICE_COLUMNS)


def load_quotes(spark: SparkSession, tables_dir: str, warehouse: str) -> DataFrame:
    """Merge the quote responses into the standing price table of ``warehouse``."""
    return apply_upsert(spark, _responses(spark, tables_dir),
                        table_location(warehouse, FLOAT_PRICE_TABLE), warehouse)


def upsert_prices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge the quote responses into a copy of price_history and return the
    merged table."""
    root = new_workspace(spark, "upsert-prices")
    target = table_location(root, FLOAT_PRICE_TABLE)
    seed_price_table(_history(spark, tables_dir), target)
    return apply_upsert(spark, _responses(spark, tables_dir), target, root)


def classify_price_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The upsert's winning entries, each marked 'insert' or 'update'."""
    accepted, _ = upsert_selection(_responses(spark, tables_dir))
    return classify_changes(upsert_winners(accepted), _history(spark, tables_dir), KEYS)


def upsert_load_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load_report(classify_price_changes(spark, tables_dir), ["symbol"])


def upsert_row_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored rows that the upsert adds, removes or changes in number, with their copies before and after."""
    before = _history(spark, tables_dir).select(*PRICE_COLUMNS)
    return changed_rows(before, upsert_prices(spark, tables_dir), _month("date"))


# From request to table --------------------------------------------------------

ANSWERS_TABLE = "raw_data.quote_answers"


def fetch_and_load(spark: SparkSession, symbols: DataFrame, ask: Callable[[DataFrame], DataFrame],
                   root: str, load_id: str) -> DataFrame:
    """One run: ask for every symbol, store the raw answers and merge their
    bars into the price table under ``root``, which the first run creates.

    ``ask`` takes the distinct symbols and returns quote responses (response_id,
    symbol, requested_at, status, body), with status 0 for a failed request;
    it is called once. Failed requests and rejected answers change nothing
    and are listed in ``quarantine.quote_rejects``. A run repeated under its
    ``load_id`` leaves the same tables.
    """
    answers_path = table_location(root, ANSWERS_TABLE)
    answers = ask(symbols.select("symbol").distinct()).withColumn(LOAD, F.lit(load_id))
    overwrite_partitions(answers, answers_path, [LOAD], staged=False)
    stored = spark.read.schema(answers.schema).parquet(answers_path).where(F.col(LOAD) == load_id).drop(LOAD)
    return apply_upsert(spark, stored, table_location(root, FLOAT_PRICE_TABLE), root, load_id)


def recorded_answers(responses: DataFrame, day) -> Callable[[DataFrame], DataFrame]:
    """A transport that answers from stored responses: each symbol's latest of
    ``day``, or a failed request where there is none."""
    of_day = responses.where(F.to_date("requested_at") == F.lit(day))
    latest = (of_day.groupBy("symbol").agg(F.max(F.struct("requested_at", "response_id")).alias("_m"))
              .select("_m.response_id"))

    def ask(symbols: DataFrame) -> DataFrame:
        found = of_day.join(latest, "response_id", "left_semi")
        return (symbols.join(found, "symbol", "left")
                .select("response_id", "symbol",
                        F.coalesce("requested_at", F.lit(day).cast("timestamp_ntz")).alias("requested_at"),
                        F.coalesce("status", F.lit(0)).alias("status"), "body"))

    return ask


def fetch_and_load_prices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One run per request day, oldest first, asking for every listed symbol;
    the recorded responses stand in for the quote API."""
    root = new_workspace(spark, "fetch-and-load")
    responses = _responses(spark, tables_dir)
    symbols = read_table(spark, tables_dir, "listings")
    target = table_location(root, FLOAT_PRICE_TABLE)
    ensure_table(spark, target, PRICE_SCHEMA, [MONTH])
    days = responses.select(F.to_date("requested_at").alias("day")).distinct().orderBy("day").collect()
    for run in days:
        fetch_and_load(spark, symbols, recorded_answers(responses, run.day), root, str(run.day))
    return read_stored(spark, target, PRICE_SCHEMA).select(*PRICE_COLUMNS)


# Full refresh ---------------------------------------------------------------

def refreshed_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The rows a refresh builds, lazily."""
    return refresh_selection(_responses(spark, tables_dir))[0]


def apply_refresh(responses: DataFrame, root: str) -> DataFrame:
    """Rebuild the decimal price table under ``root`` from each symbol's latest
    response; failing symbols go to ``quarantine.refresh_failed_symbols``. An
    empty result raises and keeps the previous table."""
    target = table_location(root, DECIMAL_PRICE_TABLE)
    with held(checked_for_refresh(latest_responses(responses)), target) as checked:
        replace_table(refresh_failures(checked), table_location(root, "quarantine.refresh_failed_symbols"))
        return replace_table(decimal_bars(checked).select(*PRICE_COLUMNS), target, allow_empty=False)


def refresh_prices(spark: SparkSession, tables_dir: str) -> DataFrame:
    root = new_workspace(spark, "refresh-prices")
    return apply_refresh(_responses(spark, tables_dir), root)


def refresh_failed_symbols(spark: SparkSession, tables_dir: str) -> DataFrame:
    return refresh_selection(_responses(spark, tables_dir))[1]


def refresh_load_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per refreshed symbol, the response used and its bars, beside the refresh before."""
    return refresh_report(_responses(spark, tables_dir))


def price_version_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every version of each quoted bar with the span in which it was the latest known."""
    return bar_versions(upsert_selection(_responses(spark, tables_dir))[0])


def training_frame(spark: SparkSession, tables_dir: str) -> DataFrame:
    """date, close and symbol of the refreshed rows, registered as a view."""
    return replace_view(refreshed_rows(spark, tables_dir).select("date", "close", "symbol"),
                        TRAINING_VIEW)


# Forecast job ----------------------------------------------------------------

def stack_actuals_and_forecast(actuals: DataFrame, forecast: DataFrame) -> DataFrame:
    """History rows (actual set) followed by forecast rows (forecast and
    bounds set), aligned by name; double quotes removed from the symbol."""
    final = T.StructType([
        T.StructField("symbol", T.StringType()), T.StructField("date", T.TimestampNTZType()),
        T.StructField("actual", actuals.schema["close"].dataType)]
        + [T.StructField(c, T.DoubleType()) for c in ("forecast", "lower_bound", "upper_bound")])
    history = align_columns(actuals, final, {"close": "actual"})
    ahead = align_columns(forecast, final, {"series": "symbol", "ts": "date"})
    return (history.unionByName(ahead)
            .withColumn("symbol", strip_quotes("symbol")))


def store_model_metrics(training: DataFrame, root: str) -> DataFrame:
    """Score the drift model with each symbol's last seven rows held out and
    replace the stored metrics."""
    return replace_table(fc.evaluate_holdout(training, holdout=7),
                         table_location(root, "models.price_drift_metrics"))


def forecast_model_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The hold-out metrics of the refreshed table, as the forecast job stores them."""
    return store_model_metrics(refreshed_rows(spark, tables_dir).select("date", "close", "symbol"),
                               new_workspace(spark, "forecast-model-metrics"))


def run_forecast(spark: SparkSession, refreshed: DataFrame, root: str) -> DataFrame:
    """Train, evaluate, predict and stack, storing every step under ``root``."""
    view = replace_view(refreshed.select("date", "close", "symbol"), TRAINING_VIEW)
    model = replace_table(fc.fit_drift(view), table_location(root, "models.price_drift"))
    store_model_metrics(view, root)
    replace_table(fc.skipped_series(view, view), table_location(root, "models.price_drift_skipped"))
    ahead = replace_table(fc.forecast(model, "symbol", periods=7, freq="weekday"),
                          table_location(root, "adhoc.stockprice_forecast"))
    final = stack_actuals_and_forecast(refreshed, ahead)
    return replace_table(final, table_location(root, "analytics.stockprice_finalprediction"))


def forecast_prices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Refresh the decimal table, then forecast seven weekdays per symbol and
    stack history with forecasts."""
    root = new_workspace(spark, "forecast-prices")
    refreshed = apply_refresh(_responses(spark, tables_dir), root)
    return run_forecast(spark, refreshed, root)


# SQL (DuckDB) stating the expected result.

_TS = "'$.\"Time Series (Daily)\"'"
_DEC = "[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)"


def _field(name: str) -> str:
    return f"json_extract_string(ts, '$.\"' || date || '\".\"{name}\"')"


_FIELDS = ("open", "1. open"), ("high", "2. high"), ("low", "3. low"), ("close", "4. close"), \
    ("volume", "5. volume")
_FIELD_SQL = ", ".join(f"{_field(f)} AS {n}" for n, f in _FIELDS)
_DATE_OK = ("(regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') "
            "AND try_strptime(date, '%Y-%m-%d') IS NOT NULL)")
_INT_OK = "(regexp_full_match(volume, '[+-]?[0-9]+') AND TRY_CAST(volume AS BIGINT) IS NOT NULL)"
_FLOAT_OK = " AND ".join(
    [_DATE_OK, _INT_OK]
    + [f"regexp_full_match({p}, '{_DEC}') AND isfinite(TRY_CAST({p} AS DOUBLE))"
       for p in ("open", "high", "low", "close")])
_DECIMAL_OK = " AND ".join(
    [_DATE_OK, _INT_OK]
    + [f"regexp_full_match({p}, '{_DEC}') AND TRY_CAST({p} AS DECIMAL(10,4)) IS NOT NULL"
       for p in ("open", "high", "low", "close")])

UPSERT_WINNERS_CTE = f"""
WITH ok AS (
  SELECT response_id, symbol, requested_at, json_extract(body, {_TS}) AS ts FROM quote_responses
  WHERE status = 200 AND body IS NOT NULL AND json_valid(body) AND json_type(body, {_TS}) = 'OBJECT'),
k AS (SELECT *, list_slice(list_reverse_sort(json_keys(ts)), 1, 90) AS keys FROM ok),
e AS (SELECT response_id, symbol, requested_at, ts, unnest(keys) AS date FROM k),
f AS (SELECT response_id, symbol, requested_at, date, {_FIELD_SQL} FROM e),
bad AS (SELECT DISTINCT response_id FROM f WHERE NOT coalesce({_FLOAT_OK}, false)),
acc AS (SELECT * FROM f WHERE length(symbol) <= 5
        AND response_id NOT IN (SELECT response_id FROM bad)),
winners AS (
  SELECT symbol, CAST(date AS DATE) AS date, CAST(open AS DOUBLE) AS open,
         CAST(high AS DOUBLE) AS high, CAST(low AS DOUBLE) AS low, CAST(close AS DOUBLE) AS close,
         CAST(volume AS BIGINT) AS volume
  FROM acc
  QUALIFY row_number() OVER (PARTITION BY symbol, CAST(date AS DATE)
                             ORDER BY requested_at DESC, response_id DESC) = 1),
classified AS (
  SELECT w.*, CASE WHEN EXISTS (SELECT 1 FROM price_history p
                                WHERE p.symbol = w.symbol AND p.date = w.date)
                   THEN 'update' ELSE 'insert' END AS action
  FROM winners w)
"""

UPSERT_PRICES_SQL = UPSERT_WINNERS_CTE + """
SELECT p.* FROM price_history p
WHERE NOT EXISTS (SELECT 1 FROM winners w WHERE w.symbol = p.symbol AND w.date = p.date)
UNION ALL SELECT * FROM winners
"""

CLASSIFY_PRICE_CHANGES_SQL = UPSERT_WINNERS_CTE + "SELECT * FROM classified"

UPSERT_LOAD_REPORT_SQL = UPSERT_WINNERS_CTE + """
SELECT symbol, count(*) AS n_rows, count(*) FILTER (WHERE action = 'insert') AS n_inserted,
       count(*) FILTER (WHERE action = 'update') AS n_updated
FROM classified GROUP BY symbol
"""

REFRESH_CTE = f"""
WITH latest AS (
  SELECT * FROM quote_responses
  QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY requested_at DESC, response_id DESC) = 1),
c AS (
  SELECT response_id, symbol, body,
         CASE WHEN status <> 200 THEN 'status'
              WHEN body IS NULL OR NOT json_valid(body) THEN 'not_json'
              WHEN coalesce(json_type(body, {_TS}), '') <> 'OBJECT' THEN 'no_series' END AS r0
  FROM latest),
ok AS (SELECT response_id, symbol, json_extract(body, {_TS}) AS ts FROM c WHERE r0 IS NULL),
k AS (SELECT *, list_slice(list_reverse_sort(json_keys(ts)), 1, 90) AS keys FROM ok),
e AS (SELECT response_id, symbol, ts, unnest(keys) AS date FROM k),
f AS (SELECT response_id, symbol, date, {_FIELD_SQL} FROM e),
bad AS (SELECT DISTINCT response_id FROM f WHERE NOT coalesce({_DECIMAL_OK}, false)),
failed AS (
  SELECT symbol, response_id,
         coalesce(r0, CASE WHEN length(symbol) > 10 THEN 'symbol_too_long'
                           WHEN response_id IN (SELECT response_id FROM bad) THEN 'bad_record' END)
           AS reason
  FROM c),
refreshed AS (
  SELECT f.symbol, CAST(CAST(f.date AS DATE) AS TIMESTAMP) AS date,
         TRY_CAST(open AS DECIMAL(10,4)) AS open, TRY_CAST(high AS DECIMAL(10,4)) AS high,
         TRY_CAST(low AS DECIMAL(10,4)) AS low, TRY_CAST(close AS DECIMAL(10,4)) AS close,
         CAST(volume AS BIGINT) AS volume
  FROM f JOIN failed ON f.response_id = failed.response_id WHERE failed.reason IS NULL)
"""

REFRESH_PRICES_SQL = REFRESH_CTE + "SELECT * FROM refreshed"

REFRESH_FAILED_SYMBOLS_SQL = REFRESH_CTE + "SELECT * FROM failed WHERE reason IS NOT NULL"

TRAINING_FRAME_SQL = REFRESH_CTE + "SELECT date, close, symbol FROM refreshed"

FORECAST_PRICES_SQL = REFRESH_CTE + """,
s AS (SELECT symbol, date, CAST(close AS DOUBLE) AS y,
             CAST(close AS DOUBLE) - lag(CAST(close AS DOUBLE))
               OVER (PARTITION BY symbol ORDER BY date) AS d
      FROM refreshed),
st AS (SELECT symbol, count(*) AS n, CAST(max(date) AS DATE) AS last_date,
              arg_min(y, date) AS y1, arg_max(y, date) AS yn, stddev_samp(d) AS sigma
       FROM s GROUP BY symbol HAVING count(*) >= 3),
m AS (SELECT *, (yn - y1) / (n - 1) AS drift, isodow(last_date) - 1 AS w FROM st),
fc AS (
  SELECT symbol,
         CAST(last_date + CAST(h + 2 * ((least(w, 4) + h) // 5) - greatest(w - 4, 0) AS INTEGER)
              AS TIMESTAMP) AS date,
         yn + h * drift AS forecast,
         yn + h * drift - 1.959963984540054 * sigma * sqrt(h * (1 + h / (n - 1))) AS lower_bound,
         yn + h * drift + 1.959963984540054 * sigma * sqrt(h * (1 + h / (n - 1))) AS upper_bound
  FROM m, range(1, 8) t(h))
SELECT replace(symbol, '"', '') AS symbol, date, close AS actual, CAST(NULL AS DOUBLE) AS forecast,
       CAST(NULL AS DOUBLE) AS lower_bound, CAST(NULL AS DOUBLE) AS upper_bound
FROM refreshed
UNION ALL
SELECT replace(symbol, '"', ''), date, CAST(NULL AS DECIMAL(10,4)), forecast, lower_bound, upper_bound
FROM fc
"""


def upsert_rejected_responses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Responses the keyed upsert quarantines, with the first reason:
    'status', 'not_json', 'no_series', 'symbol_too_long' or 'bad_record'."""
    return upsert_selection(_responses(spark, tables_dir))[1]


def forecast_skipped_symbols(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Symbols of the refreshed table the forecast job cannot fit, with the
    rows they have and the reason."""
    view = refreshed_rows(spark, tables_dir).select("date", "close", "symbol")
    return fc.skipped_series(view, view)


UPSERT_REJECTED_RESPONSES_SQL = f"""
WITH c AS (
  SELECT response_id, symbol, body,
         CASE WHEN status <> 200 THEN 'status'
              WHEN body IS NULL OR NOT json_valid(body) THEN 'not_json'
              WHEN coalesce(json_type(body, {_TS}), '') <> 'OBJECT' THEN 'no_series' END AS r0
  FROM quote_responses),
ok AS (SELECT response_id, symbol, json_extract(body, {_TS}) AS ts FROM c WHERE r0 IS NULL),
k AS (SELECT *, list_slice(list_reverse_sort(json_keys(ts)), 1, 90) AS keys FROM ok),
e AS (SELECT response_id, symbol, ts, unnest(keys) AS date FROM k),
f AS (SELECT response_id, symbol, date, {_FIELD_SQL} FROM e),
bad AS (SELECT DISTINCT response_id FROM f WHERE NOT coalesce({_FLOAT_OK}, false))
SELECT * FROM (
  SELECT response_id, symbol,
         coalesce(r0, CASE WHEN length(symbol) > 5 THEN 'symbol_too_long'
                           WHEN response_id IN (SELECT response_id FROM bad) THEN 'bad_record' END)
           AS reason
  FROM c) x
WHERE reason IS NOT NULL
"""

FORECAST_SKIPPED_SYMBOLS_SQL = REFRESH_CTE + """
SELECT symbol, count(*) AS n_rows, 'too_short' AS reason
FROM refreshed GROUP BY symbol HAVING count(*) < 3
"""

PRICE_VERSION_HISTORY_SQL = UPSERT_WINNERS_CTE + """,
o AS (SELECT symbol, CAST(date AS DATE) AS date, requested_at, CAST(open AS DOUBLE) AS open,
             CAST(high AS DOUBLE) AS high, CAST(low AS DOUBLE) AS low, CAST(close AS DOUBLE) AS close,
             CAST(volume AS BIGINT) AS volume
      FROM acc QUALIFY row_number() OVER (PARTITION BY symbol, date, requested_at
                                          ORDER BY response_id DESC) = 1),
c AS (SELECT * FROM o
      QUALIFY lag((open, high, low, close, volume)) OVER (PARTITION BY symbol, date ORDER BY requested_at)
              IS DISTINCT FROM (open, high, low, close, volume))
SELECT symbol, date, row_number() OVER w AS version, requested_at AS known_from,
       lead(requested_at) OVER w AS known_to, open, high, low, close, volume
FROM c WINDOW w AS (PARTITION BY symbol, date ORDER BY requested_at)
"""

FETCH_AND_LOAD_PRICES_SQL = f"""
WITH ans AS (
  SELECT * FROM quote_responses WHERE symbol IN (SELECT symbol FROM listings)
  QUALIFY row_number() OVER (PARTITION BY symbol, CAST(requested_at AS DATE)
                             ORDER BY requested_at DESC, response_id DESC) = 1),
""" + UPSERT_WINNERS_CTE.replace("WITH ok AS", "ok AS", 1).replace("FROM quote_responses", "FROM ans") \
    + "SELECT * FROM winners"

UPSERT_ROW_CHANGES_SQL = UPSERT_WINNERS_CTE + """,
after AS (SELECT p.* FROM price_history p
          WHERE NOT EXISTS (SELECT 1 FROM winners w WHERE w.symbol = p.symbol AND w.date = p.date)
          UNION ALL SELECT * FROM winners),
both_tables AS (SELECT *, 1 AS b, 0 AS a FROM price_history UNION ALL SELECT *, 0, 1 FROM after)
SELECT symbol, date, open, high, low, close, volume, CAST(sum(b) AS BIGINT) AS n_before, CAST(sum(a) AS BIGINT) AS n_after
FROM both_tables GROUP BY ALL HAVING sum(b) <> sum(a)
"""

"""Quote-API responses: usability, parsing, typing and the payload slices."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.sources import quotes as q
from tidemark.sources.tables import read_table


def _responses(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "quote_responses")


def failed_responses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Responses that cannot be used at all, with the first failing check."""
    return q.failed_responses(_responses(spark, tables_dir))


def parse_daily_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One raw-text record per series entry of every usable response."""
    return q.parse_daily_series(_responses(spark, tables_dir))


def quote_response_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return q.response_summary(_responses(spark, tables_dir))


def bar_record_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Series entries breaking the floating-point price table's rules."""
    return q.bar_record_rejects(parse_daily_series(spark, tables_dir))


def normalize_bars(spark: SparkSession, tables_dir: str) -> DataFrame:
    return q.normalize_bars(parse_daily_series(spark, tables_dir))


def normalize_bars_decimal(spark: SparkSession, tables_dir: str) -> DataFrame:
    return q.normalize_bars_decimal(parse_daily_series(spark, tables_dir))


def payload_head_slice(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First 90 entries of each usable response in document order."""
    return q.head_slice(parse_daily_series(spark, tables_dir), 90)


def payload_tail_slice(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Last 90 entries of each usable response in document order."""
    return q.tail_slice(_responses(spark, tables_dir), 90)


def restated_bars(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keys whose close differs between stored history and quote responses,
    or between responses."""
    history = (read_table(spark, tables_dir, "price_history")
               .groupBy("symbol", "date")
               .agg(F.array_sort(F.collect_set("close")).alias("history_closes")))
    quoted = (normalize_bars(spark, tables_dir).groupBy("symbol", "date")
              .agg(F.array_sort(F.collect_set("close")).alias("quote_closes")))
    both = history.join(quoted, ["symbol", "date"])
    return both.where(F.size(F.array_distinct(F.concat("history_closes", "quote_closes"))) > 1)


# SQL (DuckDB) stating the expected result.

_SERIES_PATH = "'$.\"Time Series (Daily)\"'"
_DEC = "[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)"
_INT = "[+-]?[0-9]+"


def _is_date(x: str) -> str:
    return (f"(regexp_full_match({x}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') "
            f"AND try_strptime({x}, '%Y-%m-%d') IS NOT NULL)")


def _is_dec(x: str) -> str:
    return f"(regexp_full_match({x}, '{_DEC}') AND isfinite(TRY_CAST({x} AS DOUBLE)))"


def _is_int(x: str) -> str:
    return f"(regexp_full_match({x}, '{_INT}') AND TRY_CAST({x} AS BIGINT) IS NOT NULL)"


def _field(name: str) -> str:
    return f"json_extract_string(ts, '$.\"' || date || '\".\"{name}\"')"


FIELD_SQL = ", ".join(f"{_field(f)} AS {n}" for n, f in q.FIELDS)

PARSED_CTE = f"""
WITH u AS (
  SELECT response_id, symbol, requested_at, json_extract(body, {_SERIES_PATH}) AS ts
  FROM quote_responses
  WHERE status = 200 AND body IS NOT NULL AND json_valid(body)
    AND json_type(body, {_SERIES_PATH}) = 'OBJECT'),
k AS (SELECT *, json_keys(ts) AS keys FROM u),
e AS (SELECT response_id, symbol, requested_at, ts, unnest(keys) AS date,
             unnest(range(len(keys))) AS pos FROM k),
records AS (SELECT response_id, symbol, CAST(pos AS INTEGER) AS pos, date, {FIELD_SQL} FROM e),
rejects AS (
  SELECT * FROM (
    SELECT response_id, pos, symbol, date, list_filter([
      CASE WHEN NOT {_is_date('date')} THEN 'bad_date' END,
      {", ".join(
          f"CASE WHEN {n} IS NULL THEN 'missing_{n}' WHEN NOT "
          f"{_is_int(n) if n == 'volume' else _is_dec(n)} THEN 'bad_{n}' END"
          for n, _ in q.FIELDS)},
      CASE WHEN length(symbol) > 5 THEN 'symbol_too_long' END], lambda x: x IS NOT NULL) AS reasons
    FROM records) r
  WHERE len(reasons) > 0),
normalized AS (
  SELECT response_id, pos, symbol, CAST(date AS DATE) AS date,
         CAST(open AS DOUBLE) AS open, CAST(high AS DOUBLE) AS high, CAST(low AS DOUBLE) AS low,
         CAST(close AS DOUBLE) AS close, CAST(volume AS BIGINT) AS volume
  FROM records r
  WHERE NOT EXISTS (SELECT 1 FROM rejects j WHERE j.response_id = r.response_id AND j.pos = r.pos))
"""

FAILED_RESPONSES_SQL = f"""
SELECT * FROM (
  SELECT response_id, symbol, status,
         CASE WHEN status <> 200 THEN 'status'
              WHEN body IS NULL OR NOT json_valid(body) THEN 'not_json'
              WHEN coalesce(json_type(body, {_SERIES_PATH}), '') <> 'OBJECT' THEN 'no_series'
         END AS reason
  FROM quote_responses) x
WHERE reason IS NOT NULL
"""

PARSE_DAILY_SERIES_SQL = PARSED_CTE + "SELECT * FROM records"

BAR_RECORD_REJECTS_SQL = PARSED_CTE + "SELECT * FROM rejects"

NORMALIZE_BARS_SQL = PARSED_CTE + "SELECT * FROM normalized"

NORMALIZE_BARS_DECIMAL_SQL = PARSED_CTE + f"""
SELECT response_id, pos, symbol, CAST(CAST(date AS DATE) AS TIMESTAMP) AS date,
       TRY_CAST(open AS DECIMAL(10,4)) AS open, TRY_CAST(high AS DECIMAL(10,4)) AS high,
       TRY_CAST(low AS DECIMAL(10,4)) AS low, TRY_CAST(close AS DECIMAL(10,4)) AS close,
       CAST(volume AS BIGINT) AS volume
FROM records
WHERE {_is_date('date')} AND length(symbol) <= 10 AND {_is_int('volume')}
  AND regexp_full_match(open, '{_DEC}') AND TRY_CAST(open AS DECIMAL(10,4)) IS NOT NULL
  AND regexp_full_match(high, '{_DEC}') AND TRY_CAST(high AS DECIMAL(10,4)) IS NOT NULL
  AND regexp_full_match(low, '{_DEC}') AND TRY_CAST(low AS DECIMAL(10,4)) IS NOT NULL
  AND regexp_full_match(close, '{_DEC}') AND TRY_CAST(close AS DECIMAL(10,4)) IS NOT NULL
"""

PAYLOAD_HEAD_SLICE_SQL = PARSED_CTE + "SELECT response_id, pos, symbol, date FROM records WHERE pos < 90"

PAYLOAD_TAIL_SLICE_SQL = PARSED_CTE + """
SELECT response_id, pos, symbol, date FROM (
  SELECT *, count(*) OVER (PARTITION BY response_id) AS n FROM records) x
WHERE pos >= n - 90
"""

QUOTE_RESPONSE_SUMMARY_SQL = f"""
WITH u AS (
  SELECT response_id, symbol, requested_at, json_keys(json_extract(body, {_SERIES_PATH})) AS keys
  FROM quote_responses
  WHERE status = 200 AND body IS NOT NULL AND json_valid(body)
    AND json_type(body, {_SERIES_PATH}) = 'OBJECT'),
d AS (SELECT *, list_transform(keys, lambda k: CASE WHEN {_is_date('k')}
                                           THEN CAST(k AS DATE) END) AS dates FROM u)
SELECT response_id, symbol, requested_at, CAST(len(keys) AS INTEGER) AS n_entries,
       list_min(dates) AS first_date, list_max(dates) AS last_date,
       CASE WHEN len(keys) <= 1 THEN true
            ELSE list_bool_and(list_transform(range(2, len(keys) + 1),
                               lambda i: coalesce(dates[i] < dates[i - 1], false))) END AS newest_first
FROM d
"""

RESTATED_BARS_SQL = PARSED_CTE + """,
h AS (SELECT symbol, date, list_sort(list_distinct(list(close))) AS history_closes
      FROM price_history GROUP BY symbol, date),
qq AS (SELECT symbol, date, list_sort(list_distinct(list(close))) AS quote_closes
       FROM normalized GROUP BY symbol, date)
SELECT h.symbol, h.date, h.history_closes, qq.quote_closes
FROM h JOIN qq ON h.symbol = qq.symbol AND h.date = qq.date
WHERE len(list_distinct(list_concat(h.history_closes, qq.quote_closes))) > 1
"""

"""Analytics and audits over the stored daily price history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators import bars as ops
from tidemark.operators.correlation import return_correlations as correlate
from tidemark.operators.levels import level_shifts
from tidemark.session import new_workspace
from tidemark.sinks.tables import replace_table
from tidemark.sources import batches as b
from tidemark.sources import quotes as q
from tidemark.sources.tables import read_table


def _bars(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "price_history")


def _listings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "listings")


def clean_daily_bars(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One trusted bar per symbol and date; conflicting keys dropped."""
    return ops.clean_daily_bars(_bars(spark, tables_dir))


def daily_returns(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.daily_returns(clean_daily_bars(spark, tables_dir))


def rolling_volatility_20d(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.rolling_volatility(daily_returns(spark, tables_dir), 20)


def moving_average_crossovers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.moving_average_crossovers(clean_daily_bars(spark, tables_dir), 50, 200)


def weekly_bars(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.weekly_bars(clean_daily_bars(spark, tables_dir))


def monthly_bars(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.monthly_bars(clean_daily_bars(spark, tables_dir))


def top_movers_per_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.top_movers_per_day(daily_returns(spark, tables_dir), 10)


def weekly_volume_leaders(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.weekly_volume_leaders(weekly_bars(spark, tables_dir), 10)


def missing_trading_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.missing_trading_days(_bars(spark, tables_dir))


def symbol_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.symbol_coverage(_listings(spark, tables_dir), _bars(spark, tables_dir))


def latest_bars_per_symbol(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.latest_bars(_bars(spark, tables_dir), 90)


def read_price_day(spark: SparkSession, tables_dir: str, run_date: str = "2024-10-10",
                   symbols: DataFrame | None = None) -> DataFrame:
    """Stored bars of one run date for a list of symbols (default: every listed symbol)."""
    if symbols is None:
        symbols = _listings(spark, tables_dir).select("symbol")
    return ops.read_day(_bars(spark, tables_dir), run_date, symbols)


def ohlc_inconsistencies(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.ohlc_inconsistencies(_bars(spark, tables_dir))


def listing_window_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.listing_window_violations(_bars(spark, tables_dir), _listings(spark, tables_dir))


def duplicate_bar_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.duplicate_bar_keys(_bars(spark, tables_dir))


def approx_return_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.approx_return_quantiles(daily_returns(spark, tables_dir))


def ema_close_20(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.ema_close(clean_daily_bars(spark, tables_dir), 20)


def sector_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily return and chained index level of each listed sector."""
    return ops.sector_index(daily_returns(spark, tables_dir), _listings(spark, tables_dir))


def max_drawdown(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.max_drawdown(clean_daily_bars(spark, tables_dir))


def price_level_shifts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each symbol's stretches of steady price level, and the shift from one to the next."""
    return level_shifts(clean_daily_bars(spark, tables_dir))


# SQL (DuckDB) stating the expected result over the tables registered as views under their names.

CLEAN_BARS_CTE = """
WITH b AS (SELECT * FROM price_history WHERE date IS NOT NULL AND close IS NOT NULL),
d AS (SELECT DISTINCT * FROM b),
k AS (SELECT symbol, date FROM d GROUP BY symbol, date HAVING count(*) = 1),
clean AS (SELECT d.* FROM d JOIN k ON d.symbol = k.symbol AND d.date = k.date),
returns AS (
  SELECT symbol, date, prev_date, close,
         CASE WHEN close > 0 AND pc > 0 THEN close / pc - 1 END AS ret,
         CASE WHEN close > 0 AND pc > 0 THEN ln(close / pc) END AS log_ret
  FROM (SELECT symbol, date, close,
               lag(date) OVER (PARTITION BY symbol ORDER BY date) AS prev_date,
               lag(close) OVER (PARTITION BY symbol ORDER BY date) AS pc FROM clean) x
  WHERE prev_date IS NOT NULL),
weekly AS (
  SELECT symbol, CAST(date_trunc('week', date) AS DATE) AS week_start,
         min({'d': date, 'v': open}).v AS open, max(high) AS high, min(low) AS low,
         max({'d': date, 'v': close}).v AS close, CAST(sum(volume) AS BIGINT) AS volume,
         CAST(count(*) AS INTEGER) AS n_days
  FROM clean GROUP BY 1, 2)
"""

CLEAN_DAILY_BARS_SQL = CLEAN_BARS_CTE + "SELECT * FROM clean"

DAILY_RETURNS_SQL = CLEAN_BARS_CTE + "SELECT * FROM returns"

ROLLING_VOLATILITY_20D_SQL = CLEAN_BARS_CTE + """
SELECT symbol, date, vol_20, vol_20 * sqrt(252) AS ann_vol_20 FROM (
  SELECT symbol, date, count(log_ret) OVER w AS n, stddev_samp(log_ret) OVER w AS vol_20
  FROM returns WINDOW w AS (PARTITION BY symbol ORDER BY date
                            ROWS BETWEEN 19 PRECEDING AND CURRENT ROW)) x
WHERE n = 20
"""

MOVING_AVERAGE_CROSSOVERS_SQL = CLEAN_BARS_CTE + """,
s AS (
  SELECT symbol, date,
         CASE WHEN count(*) OVER w50 = 50 THEN avg(close) OVER w50 END AS sma_50,
         CASE WHEN count(*) OVER w200 = 200 THEN avg(close) OVER w200 END AS sma_200
  FROM clean
  WINDOW w50 AS (PARTITION BY symbol ORDER BY date ROWS BETWEEN 49 PRECEDING AND CURRENT ROW),
         w200 AS (PARTITION BY symbol ORDER BY date ROWS BETWEEN 199 PRECEDING AND CURRENT ROW)),
x AS (SELECT *, sma_50 - sma_200 AS dd,
             lag(sma_50 - sma_200) OVER (PARTITION BY symbol ORDER BY date) AS pd FROM s)
SELECT symbol, date, sma_50, sma_200,
       CASE WHEN pd <= 0 AND dd > 0 THEN 'golden' ELSE 'death' END AS kind
FROM x WHERE (pd <= 0 AND dd > 0) OR (pd >= 0 AND dd < 0)
"""

WEEKLY_BARS_SQL = CLEAN_BARS_CTE + "SELECT * FROM weekly"

MONTHLY_BARS_SQL = CLEAN_BARS_CTE + """
SELECT symbol, CAST(date_trunc('month', date) AS DATE) AS month_start,
       min({'d': date, 'v': open}).v AS open, max(high) AS high, min(low) AS low,
       max({'d': date, 'v': close}).v AS close, CAST(sum(volume) AS BIGINT) AS volume,
       CAST(count(*) AS INTEGER) AS n_days
FROM clean GROUP BY 1, 2
"""

TOP_MOVERS_PER_DAY_SQL = CLEAN_BARS_CTE + """
SELECT date, rank, symbol, ret FROM (
  SELECT date, CAST(row_number() OVER (PARTITION BY date ORDER BY abs(ret) DESC, symbol) AS INTEGER) AS rank,
         symbol, ret FROM returns WHERE ret IS NOT NULL) x
WHERE rank <= 10
"""

WEEKLY_VOLUME_LEADERS_SQL = CLEAN_BARS_CTE + """
SELECT week_start, rank, symbol, volume FROM (
  SELECT week_start,
         CAST(row_number() OVER (PARTITION BY week_start ORDER BY volume DESC, symbol) AS INTEGER) AS rank,
         symbol, volume FROM weekly WHERE volume IS NOT NULL) x
WHERE rank <= 10
"""

MISSING_TRADING_DAYS_SQL = """
WITH d AS (SELECT DISTINCT symbol, date FROM price_history WHERE date IS NOT NULL),
t AS (SELECT DISTINCT date FROM d),
r AS (SELECT symbol, min(date) AS lo, max(date) AS hi FROM d GROUP BY symbol)
SELECT r.symbol, t.date FROM r JOIN t ON t.date BETWEEN r.lo AND r.hi
WHERE NOT EXISTS (SELECT 1 FROM d WHERE d.symbol = r.symbol AND d.date = t.date)
"""

SYMBOL_COVERAGE_SQL = """
SELECT l.symbol, l.exchange, min(p.date) AS first_date, max(p.date) AS last_date,
       count(p.symbol) AS n_rows, count(DISTINCT p.date) AS n_dates
FROM listings l LEFT JOIN price_history p ON p.symbol = l.symbol
GROUP BY l.symbol, l.exchange
"""

LATEST_BARS_PER_SYMBOL_SQL = """
SELECT * FROM (
  SELECT *, CAST(dense_rank() OVER (PARTITION BY symbol ORDER BY date DESC) AS INTEGER) AS rank
  FROM price_history WHERE date IS NOT NULL) x
WHERE rank <= 90
"""

READ_PRICE_DAY_SQL = """
SELECT * FROM price_history
WHERE date >= DATE '2024-10-10' AND date < DATE '2024-10-11'
  AND symbol IN (SELECT symbol FROM listings)
"""

OHLC_INCONSISTENCIES_SQL = """
SELECT * FROM (
  SELECT *, list_filter([
    CASE WHEN open IS NULL OR high IS NULL OR low IS NULL OR close IS NULL THEN 'null_price' END,
    CASE WHEN high < low THEN 'high_below_low' END,
    CASE WHEN open < low OR open > high THEN 'open_outside' END,
    CASE WHEN close < low OR close > high THEN 'close_outside' END,
    CASE WHEN open <= 0 OR high <= 0 OR low <= 0 OR close <= 0 THEN 'non_positive' END,
    CASE WHEN volume IS NULL THEN 'null_volume' END,
    CASE WHEN volume < 0 THEN 'negative_volume' END], lambda x: x IS NOT NULL) AS reasons
  FROM price_history) y
WHERE len(reasons) > 0
"""

LISTING_WINDOW_VIOLATIONS_SQL = """
SELECT * FROM (
  SELECT p.symbol, p.date, p.close, l.listed_on, l.delisted_on,
         CASE WHEN l.symbol IS NULL THEN 'unlisted'
              WHEN p.date < l.listed_on THEN 'before_listing'
              WHEN l.delisted_on IS NOT NULL AND p.date >= l.delisted_on THEN 'after_delisting'
         END AS reason
  FROM price_history p LEFT JOIN listings l ON l.symbol = p.symbol) x
WHERE reason IS NOT NULL
"""

DUPLICATE_BAR_KEYS_SQL = """
WITH d AS (SELECT symbol, date, open, high, low, close, volume, count(*) AS n
           FROM price_history GROUP BY ALL)
SELECT symbol, date, CAST(sum(n) AS BIGINT) AS n_rows, count(*) AS n_distinct,
       count(DISTINCT close) > 1 AS closes_differ
FROM d GROUP BY symbol, date HAVING sum(n) > 1
"""

MAX_DRAWDOWN_SQL = CLEAN_BARS_CTE + """,
r AS (SELECT symbol, date, close,
             max(close) OVER (PARTITION BY symbol ORDER BY date ROWS UNBOUNDED PRECEDING) AS peak
      FROM clean WHERE close > 0),
dd AS (SELECT *, close / peak - 1 AS dd FROM r),
w AS (SELECT symbol, min(dd) AS mdd FROM dd GROUP BY symbol),
t AS (SELECT dd.symbol, min(dd.date) AS trough_date, any_value(w.mdd) AS mdd
      FROM dd JOIN w ON dd.symbol = w.symbol AND dd.dd = w.mdd GROUP BY dd.symbol)
SELECT t.symbol, t.mdd AS max_drawdown,
       (SELECT min(r2.date) FROM r r2 WHERE r2.symbol = t.symbol AND r2.date <= t.trough_date
          AND r2.close = (SELECT r3.peak FROM r r3 WHERE r3.symbol = t.symbol
                          AND r3.date = t.trough_date)) AS peak_date,
       t.trough_date
FROM t
"""


def return_correlations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pearson correlation of daily returns for symbol pairs with at least 60 common dates."""
    returns = daily_returns(spark, tables_dir).select("symbol", "date", "ret")
    returns = replace_table(returns, new_workspace(spark, "daily-returns"))
    return correlate(returns, min_common=60)


RETURN_CORRELATIONS_SQL = CLEAN_BARS_CTE + """,
r AS (SELECT symbol, date, ret FROM returns WHERE ret IS NOT NULL)
SELECT a.symbol AS symbol_a, b.symbol AS symbol_b, count(*) AS n, corr(a.ret, b.ret) AS corr
FROM r a JOIN r b ON a.date = b.date AND a.symbol < b.symbol
GROUP BY a.symbol, b.symbol
HAVING count(*) >= 60 AND var_pop(a.ret) > 0 AND var_pop(b.ret) > 0
"""


def symbol_freshness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per listed symbol: the latest stored bar date, the latest date offered
    by a usable quote response, the latest run date with a usable column
    batch, and how many days the stored history is behind the newest source."""
    stored = _bars(spark, tables_dir).groupBy("symbol").agg(F.max("date").alias("last_stored"))
    quoted = (q.response_summary(read_table(spark, tables_dir, "quote_responses"))
              .groupBy("symbol").agg(F.max("last_date").alias("last_quoted")))
    batched = (b.unpack(read_table(spark, tables_dir, "column_batches"))
               .groupBy("symbol").agg(F.max("run_date").alias("last_batch")))
    newest = F.greatest("last_quoted", "last_batch")
    return (_listings(spark, tables_dir).select("symbol")
            .join(stored, "symbol", "left").join(quoted, "symbol", "left")
            .join(batched, "symbol", "left")
            .select("symbol", "last_stored", "last_quoted", "last_batch",
                    F.when(newest > F.col("last_stored"), F.datediff(newest, "last_stored"))
                    .otherwise(F.when(newest.isNotNull() & F.col("last_stored").isNotNull(), 0))
                    .cast("int").alias("days_behind")))


SYMBOL_FRESHNESS_SQL = """
WITH s AS (SELECT symbol, max(date) AS last_stored FROM price_history GROUP BY symbol),
u AS (SELECT symbol, json_keys(json_extract(body, '$."Time Series (Daily)"')) AS keys
      FROM quote_responses
      WHERE status = 200 AND body IS NOT NULL AND json_valid(body)
        AND json_type(body, '$."Time Series (Daily)"') = 'OBJECT'),
q AS (SELECT symbol, max(list_max(list_transform(keys, lambda k:
        CASE WHEN regexp_full_match(k, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(k AS DATE) END)))
        AS last_quoted FROM u GROUP BY symbol),
c AS (SELECT symbol, max(TRY_CAST(substr(logical_ts, 1, 10) AS DATE)) AS last_batch
      FROM column_batches
      WHERE open[1] IS NOT NULL AND high[1] IS NOT NULL AND low[1] IS NOT NULL
        AND close[1] IS NOT NULL AND volume[1] IS NOT NULL GROUP BY symbol)
SELECT l.symbol, s.last_stored, q.last_quoted, c.last_batch,
       CAST(CASE WHEN greatest(q.last_quoted, c.last_batch) > s.last_stored
                 THEN date_diff('day', s.last_stored, greatest(q.last_quoted, c.last_batch))
                 WHEN greatest(q.last_quoted, c.last_batch) IS NOT NULL AND s.last_stored IS NOT NULL
                 THEN 0 END AS INTEGER) AS days_behind
FROM listings l LEFT JOIN s ON s.symbol = l.symbol LEFT JOIN q ON q.symbol = l.symbol
LEFT JOIN c ON c.symbol = l.symbol
"""

SECTOR_INDEX_SQL = CLEAN_BARS_CTE + """,
by_sector AS (SELECT l.sector, r.date, count(*) AS n_symbols, avg(r.ret) AS sector_return
      FROM returns r JOIN listings l ON l.symbol = r.symbol WHERE r.ret IS NOT NULL
      GROUP BY l.sector, r.date)
SELECT *, 100 * product(1 + sector_return) OVER (PARTITION BY sector ORDER BY date) AS index_level
FROM by_sector
"""

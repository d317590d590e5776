"""One-day price loads from column batches: windows, unpacking, the
replace-one-day load, the backfill and the opening gap."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.operators import bars
from tidemark.operators.keyed import latest_per_key
from tidemark.session import new_workspace
from tidemark.sinks.tables import (
    ensure_table, held, overwrite_partitions, read_stored, table_location,
)
from tidemark.sources import batches as b
from tidemark.sources.tables import read_table

DAY_TABLE = "raw_data.stock_price"
# Column order of the one-day price table.
DAY_COLUMNS = ["date", "open", "close", "high", "low", "volume", "symbol"]
MONTH = "month"
DAY_SCHEMA = T.StructType(
    [T.StructField("date", T.DateType())]
    + [T.StructField(c, T.DoubleType()) for c in ("open", "close", "high", "low")]
    + [T.StructField("volume", T.LongType()), T.StructField("symbol", T.StringType()),
       T.StructField(MONTH, T.StringType())])


def _month(c) -> F.Column:
    return F.date_format(c, "yyyy-MM")


def _batches(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "column_batches")


def batch_run_windows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return b.run_windows(_batches(spark, tables_dir))


def unpack_column_batches(spark: SparkSession, tables_dir: str) -> DataFrame:
    return b.unpack(_batches(spark, tables_dir))


def empty_column_batches(spark: SparkSession, tables_dir: str) -> DataFrame:
    return b.empty_batches(_batches(spark, tables_dir))


def day_bars(batches: DataFrame, run_date: str) -> DataFrame:
    """One bar per symbol for ``run_date``: the symbol's winning batch (latest
    fetched_at, then greatest batch_id) if it is usable."""
    of_day = (batches.withColumn("run_date", b.logical_date("logical_ts"))
              .where(F.col("run_date") == F.to_date(F.lit(run_date))))
    winners = latest_per_key(of_day, ["symbol"], ["fetched_at", "batch_id"])
    return b.unpack(winners).select(F.col("run_date").alias("date"), *b.VALUES[:-1],
                                    "volume", "symbol").select(*DAY_COLUMNS)


def replace_day(target: DataFrame, day: DataFrame, run_date: str,
                scope: tuple[str, ...] = ("date",)) -> DataFrame:
    """Next contents after replacing ``run_date``: every target row of another
    date (null dates kept) plus the day's bars.

    With ``scope=("date",)`` the delete covers the whole date, for every
    symbol; with ``scope=("date", "symbol")`` only the symbols in ``day`` are
    replaced and other symbols' rows of that date stay.
    """
    d = F.to_date(F.lit(run_date))
    other_day = ~F.col("date").eqNullSafe(d)
    if "symbol" in scope:
        same_day = target.where(~other_day).join(day.select("symbol").distinct(), "symbol", "left_anti")
        kept = target.where(other_day).unionByName(same_day.select(*target.columns))
    else:
        kept = target.where(other_day)
    return kept.select(*DAY_COLUMNS).unionByName(day.select(*DAY_COLUMNS))


def apply_day(spark: SparkSession, batches: DataFrame, target_path: str, run_date: str,
              scope: tuple[str, ...] = ("date",)) -> DataFrame:
    """Load one run date into the month-partitioned price table at
    ``target_path``, which is created if missing: only that date's month is
    rewritten. A day with no usable bar leaves the table as it was; a rerun
    writes the same rows. ``scope`` is passed to ``replace_day``."""
    ensure_table(spark, target_path, DAY_SCHEMA, [MONTH])
    with held(day_bars(batches, run_date), target_path) as day:
        if not day.isEmpty():
            current = read_stored(spark, target_path, DAY_SCHEMA).where(F.col(MONTH) == run_date[:7])
            overwrite_partitions(replace_day(current, day, run_date, scope).withColumn(MONTH, _month("date")),
                                 target_path, [MONTH], staged=False)
    return read_stored(spark, target_path, DAY_SCHEMA).select(*DAY_COLUMNS)


def load_day(spark: SparkSession, tables_dir: str, warehouse: str, run_date: str) -> DataFrame:
    """Replace one run date's bars in the standing one-day price table of ``warehouse``."""
    return apply_day(spark, _batches(spark, tables_dir), table_location(warehouse, DAY_TABLE), run_date)


def load_price_day(spark: SparkSession, tables_dir: str, run_date: str = "2024-10-10") -> DataFrame:
    """Replace one run date's bars in a copy of price_history with that date's batches."""
    root = new_workspace(spark, "load-price-day")
    target = table_location(root, DAY_TABLE)
    history = read_table(spark, tables_dir, "price_history")
    (history.select(*DAY_COLUMNS).withColumn(MONTH, _month("date"))
     .hint("rebalance", MONTH).write.partitionBy(MONTH).parquet(target))
    return apply_day(spark, _batches(spark, tables_dir), target, run_date)


def _latest_usable(batches: DataFrame) -> DataFrame:
    return latest_per_key(b.unpack(batches), ["symbol", "run_date"], ["fetched_at", "batch_id"])


def latest_usable_bars(batches: DataFrame) -> DataFrame:
    """One bar per (symbol, run date) from the usable batch with the latest
    fetched_at, then greatest batch_id."""
    return _latest_usable(batches).withColumnRenamed("run_date", "date").select(*DAY_COLUMNS)


def backfill(spark: SparkSession, batches: DataFrame, target_path: str) -> DataFrame:
    """Load every run date into the day table at ``target_path``, a month of
    run dates per write, oldest first.

    The batches are unpacked once. Each step replaces its (symbol, date) bars
    with the latest usable ones and can be repeated. The newest batch applied
    per symbol and run date is recorded under ``<target_path>.__progress``: a
    restarted backfill goes on where it stopped, and later runs load only bars
    whose batch is newer than the one applied, or whose symbol was missing.
    """
    progress_path = f"{target_path}.__progress"
    ensure_table(spark, target_path, DAY_SCHEMA, [MONTH])
    latest = (_latest_usable(batches).withColumnRenamed("run_date", "date").withColumn(MONTH, _month("date"))
              .withColumn("newest", F.struct("fetched_at", "batch_id")))
    applied = T.StructType([latest.schema[c] for c in ("symbol", "date", "newest")])
    done = (read_stored(spark, progress_path, applied).groupBy(F.col("symbol").alias("_symbol"), F.col("date").alias("_date"))
            .agg(F.max("newest").alias("_done")))
    pending = (latest.join(done, F.expr("symbol <=> _symbol and date = _date"), "left")
               .where(F.col("_done").isNull() | (F.col("newest") > F.col("_done"))))
    with held(pending.select(*DAY_SCHEMA.names, "newest"), target_path, [MONTH]) as bars_:
        months = [row[0] for row in bars_.select(MONTH).distinct().orderBy(MONTH).collect()]
        for month in months:
            new = bars_.where(F.col(MONTH) == month)
            current = read_stored(spark, target_path, DAY_SCHEMA).where(F.col(MONTH) == month)
            kept = current.join(new.select("symbol", "date"), ["symbol", "date"], "left_anti")
            overwrite_partitions(kept.select(*DAY_SCHEMA.names).unionByName(new.select(*DAY_SCHEMA.names)),
                                 target_path, [MONTH], staged=False)
            new.select(*applied.names).write.mode("append").parquet(progress_path)
    return read_stored(spark, target_path, DAY_SCHEMA).select(*DAY_COLUMNS)


def backfill_price_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Backfill every run date of the column batches into an empty day table."""
    root = new_workspace(spark, "backfill-price-days")
    return backfill(spark, _batches(spark, tables_dir), table_location(root, DAY_TABLE))


def previous_close_gap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each batch bar, the latest clean stored close before its run date
    and the opening gap.

    An as-of lookup written as one ordered pass per symbol: clean bars and
    batch bars are unioned, ordered by date with batch bars first on equal
    dates, and each batch bar takes the last clean close seen before it.
    """
    unpacked = b.unpack(_batches(spark, tables_dir))
    clean = bars.clean_daily_bars(read_table(spark, tables_dir, "price_history"))
    events = (clean.select("symbol", "date", F.lit(1).alias("_kind"),
                           F.col("date").alias("_bar_date"), F.col("close").alias("_bar_close"),
                           F.lit(None).cast("bigint").alias("batch_id"),
                           F.lit(None).cast("double").alias("open"))
              .unionByName(unpacked.select("symbol", F.col("run_date").alias("date"),
                                           F.lit(0).alias("_kind"),
                                           F.lit(None).cast("date").alias("_bar_date"),
                                           F.lit(None).cast("double").alias("_bar_close"),
                                           "batch_id", "open")))
    w = (Window.partitionBy("symbol").orderBy("date", "_kind")
         .rowsBetween(Window.unboundedPreceding, 0))
    last = F.last(F.struct(F.col("_bar_date").alias("d"), F.col("_bar_close").alias("c")),
                  ignorenulls=True)
    seen = (events.withColumn("_prev", F.when(F.col("_bar_date").isNotNull(),
                                              F.struct(F.col("_bar_date").alias("d"),
                                                       F.col("_bar_close").alias("c"))))
            .withColumn("_prev", F.last("_prev", ignorenulls=True).over(w)))
    gap = F.when(F.col("_prev.c") > 0, F.col("open") / F.col("_prev.c") - 1)
    return (seen.where(F.col("_kind") == 0)
            .select("batch_id", "symbol", F.col("date").alias("run_date"), "open",
                    F.col("_prev.d").alias("prev_date"), F.col("_prev.c").alias("prev_close"),
                    gap.alias("gap")))


# SQL (DuckDB) stating the expected result.

_RUN_DATE = "TRY_CAST(substr(logical_ts, 1, 10) AS DATE)"
_USABLE = " AND ".join(f"{v}[1] IS NOT NULL" for v in b.VALUES)

BATCH_RUN_WINDOWS_SQL = f"""
SELECT batch_id, {_RUN_DATE} AS run_date, strftime({_RUN_DATE}, '%Y-%m-%d') AS start_text,
       strftime({_RUN_DATE} + 1, '%Y-%m-%d') AS end_text
FROM column_batches
"""

UNPACK_COLUMN_BATCHES_SQL = f"""
SELECT batch_id, symbol, {_RUN_DATE} AS run_date, open[1] AS open, high[1] AS high, low[1] AS low,
       close[1] AS close, volume[1] AS volume, fetched_at
FROM column_batches WHERE {_USABLE}
"""

EMPTY_COLUMN_BATCHES_SQL = f"""
SELECT * FROM (
  SELECT batch_id, symbol, {_RUN_DATE} AS run_date, isodow({_RUN_DATE}) >= 6 AS is_weekend,
         CASE WHEN {" OR ".join(f"{v} IS NULL OR len({v}) = 0" for v in b.VALUES)} THEN 'empty'
              WHEN NOT ({_USABLE}) THEN 'null_value' END AS reason
  FROM column_batches) x
WHERE reason IS NOT NULL
"""

LOAD_PRICE_DAY_SQL = f"""
WITH w AS (
  SELECT * FROM column_batches WHERE {_RUN_DATE} = DATE '2024-10-10'
  QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY fetched_at DESC, batch_id DESC) = 1),
day AS (SELECT DATE '2024-10-10' AS date, open[1] AS open, close[1] AS close, high[1] AS high,
               low[1] AS low, volume[1] AS volume, symbol FROM w WHERE {_USABLE})
SELECT date, open, close, high, low, volume, symbol FROM price_history
WHERE (SELECT count(*) FROM day) = 0 OR date IS DISTINCT FROM DATE '2024-10-10'
UNION ALL SELECT * FROM day
"""

BACKFILL_PRICE_DAYS_SQL = f"""
SELECT run_date AS date, open[1] AS open, close[1] AS close, high[1] AS high, low[1] AS low,
       volume[1] AS volume, symbol
FROM (SELECT *, {_RUN_DATE} AS run_date FROM column_batches WHERE {_USABLE}) x
QUALIFY row_number() OVER (PARTITION BY symbol, run_date ORDER BY fetched_at DESC, batch_id DESC) = 1
"""

PREVIOUS_CLOSE_GAP_SQL = f"""
WITH b AS (SELECT * FROM price_history WHERE date IS NOT NULL AND close IS NOT NULL),
d AS (SELECT DISTINCT * FROM b),
k AS (SELECT symbol, date FROM d GROUP BY symbol, date HAVING count(*) = 1),
clean AS (SELECT d.* FROM d JOIN k ON d.symbol = k.symbol AND d.date = k.date),
u AS (SELECT batch_id, symbol, {_RUN_DATE} AS run_date, open[1] AS open
      FROM column_batches WHERE {_USABLE}),
p AS (SELECT u.batch_id, max(c.date) AS prev_date FROM u LEFT JOIN clean c
        ON c.symbol = u.symbol AND c.date < u.run_date GROUP BY u.batch_id)
SELECT u.batch_id, u.symbol, u.run_date, u.open, p.prev_date, c.close AS prev_close,
       CASE WHEN c.close > 0 THEN u.open / c.close - 1 END AS gap
FROM u JOIN p ON p.batch_id = u.batch_id
LEFT JOIN clean c ON c.symbol = u.symbol AND c.date = p.prev_date
"""

"""Daily bar analytics: cleaning, returns, rolling statistics, resampling,
rankings and audits of the stored price history.

Bars have the columns symbol, date, open, high, low, close, volume. Per-symbol
windows are bounded by the number of trading dates of one symbol, so a symbol
never grows with the data set; the cleaning step hash-partitions by symbol
once and the windows and aggregates that follow reuse that partitioning.
"""

from __future__ import annotations

import math

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.functions.dates import month_start, week_start

BAR_COLUMNS = ["symbol", "date", "open", "high", "low", "close", "volume"]
_VALUES = ["open", "high", "low", "close", "volume"]


def _by_symbol() -> Window:
    return Window.partitionBy("symbol").orderBy("date")


def clean_daily_bars(bars: DataFrame) -> DataFrame:
    """One trusted bar per symbol and date.

    Rows with a null date or close go first. A key whose rows are all equal
    (nulls equal) keeps that row once; a key with two different rows is
    dropped. Least and greatest row of each key are compared, which is one
    aggregate that combines map-side.
    """
    row = F.struct(*[F.col(c) for c in _VALUES])
    agg = (bars.where(F.col("date").isNotNull() & F.col("close").isNotNull())
           .repartition("symbol")
           .groupBy("symbol", "date")
           .agg(F.min(row).alias("_lo"), F.max(row).alias("_hi")))
    return (agg.where(F.col("_lo").eqNullSafe(F.col("_hi")))
            .select("symbol", "date", *[F.col(f"_lo.{c}").alias(c) for c in _VALUES]))


def daily_returns(clean: DataFrame) -> DataFrame:
    """Simple and log return from each clean bar to the next, per symbol."""
    w = _by_symbol()
    prev_close = F.lag("close").over(w)
    valid = (F.col("close") > 0) & (F.col("_prev_close") > 0)
    return (clean.select("symbol", "date", "close",
                         F.lag("date").over(w).alias("prev_date"),
                         prev_close.alias("_prev_close"))
            .where(F.col("prev_date").isNotNull())
            .select("symbol", "date", "prev_date", "close",
                    F.when(valid, F.col("close") / F.col("_prev_close") - 1).alias("ret"),
                    F.when(valid, F.log(F.col("close") / F.col("_prev_close"))).alias("log_ret")))


def rolling_volatility(returns: DataFrame, n: int = 20, periods_per_year: int = 252) -> DataFrame:
    """Sample standard deviation of the last ``n`` log returns, where all
    ``n`` are present, and its annualised value."""
    w = _by_symbol().rowsBetween(-(n - 1), 0)
    vol = F.stddev_samp("log_ret").over(w)
    return (returns.select("symbol", "date", F.count("log_ret").over(w).alias("_n"),
                           vol.alias(f"vol_{n}"))
            .where(F.col("_n") == n)
            .select("symbol", "date", f"vol_{n}",
                    (F.col(f"vol_{n}") * F.lit(math.sqrt(periods_per_year))).alias(f"ann_vol_{n}")))


def _sma(n: int):
    w = _by_symbol().rowsBetween(-(n - 1), 0)
    return F.when(F.count(F.lit(1)).over(w) == n, F.avg("close").over(w))


def moving_average_crossovers(clean: DataFrame, fast: int = 50, slow: int = 200) -> DataFrame:
    """Bars where the fast simple moving average crosses the slow one:
    'golden' when it moves above, 'death' when it moves below."""
    w = _by_symbol()
    d = F.col(f"sma_{fast}") - F.col(f"sma_{slow}")
    with_sma = clean.select("symbol", "date", _sma(fast).alias(f"sma_{fast}"),
                            _sma(slow).alias(f"sma_{slow}"))
    with_prev = with_sma.withColumn("_d", d).withColumn("_prev_d", F.lag("_d").over(w))
    kind = (F.when((F.col("_prev_d") <= 0) & (F.col("_d") > 0), F.lit("golden"))
            .when((F.col("_prev_d") >= 0) & (F.col("_d") < 0), F.lit("death")))
    return (with_prev.withColumn("kind", kind)
            .where(F.col("_d").isNotNull() & F.col("_prev_d").isNotNull() & F.col("kind").isNotNull())
            .select("symbol", "date", f"sma_{fast}", f"sma_{slow}", "kind"))


def resample_bars(clean: DataFrame, period, name: str) -> DataFrame:
    """Aggregate clean daily bars into one bar per symbol and period."""
    return (clean.groupBy("symbol", period.alias(name))
            .agg(F.min_by("open", "date").alias("open"), F.max("high").alias("high"),
                 F.min("low").alias("low"), F.max_by("close", "date").alias("close"),
                 F.sum("volume").cast("bigint").alias("volume"),
                 F.count(F.lit(1)).cast("int").alias("n_days")))


def weekly_bars(clean: DataFrame) -> DataFrame:
    return resample_bars(clean, week_start("date"), "week_start")


def monthly_bars(clean: DataFrame) -> DataFrame:
    return resample_bars(clean, month_start("date"), "month_start")


def top_per_group(df: DataFrame, group: str, order, n: int, cols: list[str]) -> DataFrame:
    """First ``n`` rows of each group; Catalyst applies the limit per
    partition before the shuffle (group limit)."""
    w = Window.partitionBy(group).orderBy(*order)
    return (df.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= n)
            .select(group, "rank", *cols))


def top_movers_per_day(returns: DataFrame, n: int = 10) -> DataFrame:
    """Symbols with the largest absolute daily return per date; ties by symbol."""
    return top_per_group(returns.where(F.col("ret").isNotNull()), "date",
                         [F.abs("ret").desc(), F.col("symbol").asc()], n, ["symbol", "ret"])


def weekly_volume_leaders(weekly: DataFrame, n: int = 10) -> DataFrame:
    """Symbols with the most traded shares per week; ties by symbol."""
    return top_per_group(weekly.where(F.col("volume").isNotNull()), "week_start",
                         [F.col("volume").desc(), F.col("symbol").asc()], n, ["symbol", "volume"])


def missing_trading_days(bars: DataFrame) -> DataFrame:
    """Trading dates (dates with any bar) inside a symbol's first-to-last range
    on which the symbol has no bar.

    Each symbol's range is expanded to calendar days (bounded by its own
    history), kept where it is a trading date, and anti-joined with its bars;
    all joins are equi-joins, so nothing is broadcast on faith.
    """
    dated = bars.where(F.col("date").isNotNull()).select("symbol", "date")
    trading = dated.select("date").distinct()
    ranges = dated.groupBy("symbol").agg(F.min("date").alias("_lo"), F.max("date").alias("_hi"))
    days = ranges.select("symbol", F.explode(F.sequence("_lo", "_hi")).alias("date"))
    return (days.join(trading, "date", "left_semi")
            .join(dated, ["symbol", "date"], "left_anti")
            .select("symbol", "date"))


def symbol_coverage(listings: DataFrame, bars: DataFrame) -> DataFrame:
    """History per listed symbol: date span, rows and distinct dates."""
    stats = (bars.groupBy("symbol")
             .agg(F.min("date").alias("first_date"), F.max("date").alias("last_date"),
                  F.count(F.lit(1)).alias("n_rows"), F.count_distinct("date").alias("n_dates")))
    return (listings.select("symbol", "exchange").join(stats, "symbol", "left")
            .select("symbol", "exchange", "first_date", "last_date",
                    F.coalesce("n_rows", F.lit(0)).cast("bigint").alias("n_rows"),
                    F.coalesce("n_dates", F.lit(0)).cast("bigint").alias("n_dates")))


def latest_bars(bars: DataFrame, n: int = 90) -> DataFrame:
    """Rows on each symbol's ``n`` latest distinct dates, with the date rank
    (1 = latest). Repeats and restated copies stay."""
    w = Window.partitionBy("symbol").orderBy(F.col("date").desc())
    return (bars.where(F.col("date").isNotNull())
            .withColumn("rank", F.dense_rank().over(w))
            .where(F.col("rank") <= n))


def read_day(bars: DataFrame, run_date: str, symbols: DataFrame) -> DataFrame:
    """Bars with run_date <= date < run_date + 1 day for the given symbols
    (exact match). The date range reaches the Parquet scan as a pushed filter."""
    d = F.to_date(F.lit(run_date))
    return (bars.where((F.col("date") >= d) & (F.col("date") < F.date_add(d, 1)))
            .join(symbols.select("symbol"), "symbol", "left_semi")
            .select(*bars.columns))


def ohlc_inconsistencies(bars: DataFrame) -> DataFrame:
    """Bars breaking basic bar rules, with every reason in a fixed order."""
    o, h, lo, c, v = (F.col(x) for x in _VALUES)
    checks = [
        (o.isNull() | h.isNull() | lo.isNull() | c.isNull(), "null_price"),
        (h < lo, "high_below_low"),
        ((o < lo) | (o > h), "open_outside"),
        ((c < lo) | (c > h), "close_outside"),
        ((o <= 0) | (h <= 0) | (lo <= 0) | (c <= 0), "non_positive"),
        (v.isNull(), "null_volume"),
        (v < 0, "negative_volume"),
    ]
    reasons = F.filter(F.array(*[F.when(cond, F.lit(r)) for cond, r in checks]),
                       lambda x: x.isNotNull())
    return bars.withColumn("reasons", reasons).where(F.size("reasons") > 0)


def listing_window_violations(bars: DataFrame, listings: DataFrame) -> DataFrame:
    """Bars of unlisted symbols or dated outside their listing window."""
    lst = listings.select("symbol", "listed_on", "delisted_on", F.lit(True).alias("_listed"))
    reason = (F.when(F.col("_listed").isNull(), F.lit("unlisted"))
              .when(F.col("date") < F.col("listed_on"), F.lit("before_listing"))
              .when(F.col("delisted_on").isNotNull() & (F.col("date") >= F.col("delisted_on")),
                    F.lit("after_delisting")))
    return (bars.select("symbol", "date", "close").join(lst, "symbol", "left")
            .withColumn("reason", reason).where(F.col("reason").isNotNull())
            .select("symbol", "date", "close", "listed_on", "delisted_on", "reason"))


def duplicate_bar_keys(bars: DataFrame) -> DataFrame:
    """Keys (symbol, date) stored more than once: rows, distinct rows (nulls
    equal) and whether two non-null closes differ."""
    distinct_rows = bars.groupBy(*BAR_COLUMNS).agg(F.count(F.lit(1)).alias("_n"))
    return (distinct_rows.groupBy("symbol", "date")
            .agg(F.sum("_n").cast("bigint").alias("n_rows"),
                 F.count(F.lit(1)).alias("n_distinct"),
                 (F.count_distinct("close") > 1).alias("closes_differ"))
            .where(F.col("n_rows") > 1))


def approx_return_quantiles(returns: DataFrame, accuracy: int = 10000) -> DataFrame:
    """5th, 50th and 95th percentile of each symbol's returns; the rank error
    is at most n / accuracy."""
    q = F.percentile_approx("ret", [0.05, 0.5, 0.95], accuracy)
    return (returns.where(F.col("ret").isNotNull()).groupBy("symbol")
            .agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
            .select("symbol", "n", F.col("_q")[0].alias("p05"), F.col("_q")[1].alias("p50"),
                    F.col("_q")[2].alias("p95")))


def max_drawdown(clean: DataFrame) -> DataFrame:
    """Largest peak-to-trough fall of close per symbol, with its dates.

    The running peak is a window maximum; the date on which a peak value was
    first reached is the earliest date of its (symbol, peak) run, found with a
    second window that reuses the symbol partitioning. One aggregate then picks
    the least drawdown and its earliest date.
    """
    w = _by_symbol().rowsBetween(Window.unboundedPreceding, 0)
    runs = (clean.where(F.col("close") > 0).select("symbol", "date", "close")
            .withColumn("_peak", F.max("close").over(w)))
    runs = runs.withColumn("_peak_date", F.min("date").over(Window.partitionBy("symbol", "_peak")))
    dd = F.col("close") / F.col("_peak") - 1
    worst = F.min(F.struct(dd.alias("dd"), F.col("date").alias("trough"), F.col("_peak_date").alias("peak")))
    return (runs.groupBy("symbol").agg(worst.alias("_w"))
            .select("symbol", F.col("_w.dd").alias("max_drawdown"),
                    F.col("_w.peak").alias("peak_date"), F.col("_w.trough").alias("trough_date")))


def _ema_group(span: int, out: str):
    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("date")
        ema = pdf["close"].ewm(span=span, adjust=False).mean()
        return pd.DataFrame({"symbol": pdf["symbol"], "date": pdf["date"],
                             "close": pdf["close"], out: ema})
    return run


def ema_close(clean: DataFrame, span: int = 20) -> DataFrame:
    """Recursive exponential moving average of close, a = 2 / (span + 1),
    seeded with the first close: ema1 = c1, emat = a*ct + (1 - a)*ema(t-1).

    Each symbol's bars go through pandas as one Arrow batch; a symbol is
    bounded by its own trading dates, not by the size of the data set.
    """
    out = f"ema_{span}"
    schema = T.StructType([
        T.StructField("symbol", T.StringType()), T.StructField("date", T.DateType()),
        T.StructField("close", T.DoubleType()), T.StructField(out, T.DoubleType())])
    return (clean.select("symbol", "date", "close")
            .groupBy("symbol").applyInPandas(_ema_group(span, out), schema))


def sector_index(returns: DataFrame, listings: DataFrame) -> DataFrame:
    """Equal-weighted mean return per sector and date, and the index that
    starts at 100 and follows it. Symbols without a sector form one group.

    Returns are averaged before the window, which then holds one row per
    trading date of a sector.
    """
    daily = (returns.where(F.col("ret").isNotNull())
             .join(listings.select("symbol", "sector"), "symbol")
             .groupBy("sector", "date")
             .agg(F.count(F.lit(1)).alias("n_symbols"), F.avg("ret").alias("sector_return")))
    so_far = (Window.partitionBy("sector").orderBy("date")
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    level = F.lit(100.0) * F.product(F.col("sector_return") + 1).over(so_far)
    return daily.withColumn("index_level", level)

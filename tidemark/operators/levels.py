"""Lasting shifts in a price level, such as splits that nobody marked."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def stretch_starts(x: np.ndarray, penalty: float) -> list[int]:
    """Where each stretch of steady level starts, counted from 1.

    The cut has the least possible sum of squared distances from the mean of
    each stretch plus ``penalty`` per stretch. A start that is already worse
    than the best cut up to a point can never win later and is pruned.
    """
    x = x - x.mean()
    sums, squares = np.r_[0, x.cumsum()], np.r_[0, (x * x).cumsum()]
    best, last = np.zeros(len(x) + 1), np.zeros(len(x) + 1, np.int64)
    starts = np.array([0])
    for end in range(1, len(x) + 1):
        total = sums[end] - sums[starts]
        costs = best[starts] + squares[end] - squares[starts] - total * total / (end - starts)
        pick = costs.argmin()
        best[end], last[end] = costs[pick] + penalty, starts[pick]
        starts = np.append(starts[costs <= best[end]], end)
    found, end = [], len(x)
    while end:
        end = int(last[end])
        found.append(end + 1)
    return found[::-1]


def level_shifts(clean: DataFrame, penalty: float = 1.0) -> DataFrame:
    """``symbol, stretch, first_date, last_date, n_bars, level, shift`` from clean
    daily bars with a finite close above 0.

    ``level`` is the geometric mean close of a stretch and ``shift`` its change
    from the stretch before. A symbol's history is one row while it is cut.
    """
    @F.pandas_udf("array<int>")
    def starts(series: pd.Series) -> pd.Series:
        return pd.Series([stretch_starts(x, penalty) for x in series], dtype=object)

    usable = clean.where((F.col("close") > 0) & (F.col("close") < float("inf")))
    bars = F.sort_array(F.collect_list(F.struct("date", F.log("close").alias("x"))))
    packed = usable.groupBy("symbol").agg(bars.alias("bars")).withColumn("starts", starts(F.col("bars.x")))
    size = F.coalesce(F.get("starts", F.col("at") + 1), F.size("bars") + 1) - F.col("start")
    mean = F.aggregate("own", F.lit(0.0), lambda total, bar: total + bar["x"]) / F.size("own")
    stretches = (packed.select("symbol", "bars", "starts", F.posexplode("starts").alias("at", "start"))
                 .select("symbol", (F.col("at") + 1).alias("stretch"), F.slice("bars", F.col("start"), size).alias("own"))
                 .select("symbol", "stretch", F.element_at("own", 1)["date"].alias("first_date"), F.element_at("own", -1)["date"].alias("last_date"),
                         F.size("own").cast("long").alias("n_bars"), F.exp(mean).alias("level")))
    before = F.lag("level").over(Window.partitionBy("symbol").orderBy("stretch"))
    return stretches.withColumn("shift", F.col("level") / before - 1)

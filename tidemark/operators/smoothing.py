"""Forecasts fitted to whole series at once: damped-trend smoothing and
intervals from past forecast errors.

A series becomes one row with its values in time order. Python then gets many
series in a batch; the work is spread by series, and a series is bounded by
its own trading dates.
"""

from __future__ import annotations

from bisect import insort
from collections.abc import Iterable, Iterator
from itertools import product

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.functions.dates import add_weekdays
from tidemark.operators.forecast import Z_95, clean_series

#: Bounds of the damping of a trend.
PHI = (0.80, 0.98)
#: Series that are fitted together.
TOGETHER = 256
#: Roots of beta's share of alpha that are tried first; small shares matter most. At zero the damping has no effect.
SHARES = (0.06, 0.15, 0.3, 0.5, 0.75, 1)
#: Dampings from which the search goes on, and its first and last step.
STARTS, FIRST_STEP, LAST_STEP = 4, 0.05, 5e-5
#: A search jumps at most so many steps, and a smaller share of the error is no gain.
REACH, LEAST_GAIN = 8, 1e-9
#: A conformal width needs this many scores: the 95% rank of fewer lies beyond them.
LEAST_SCORES = 19


def packed_series(df: DataFrame, series: str = "symbol", ts: str = "date", target: str = "close", min_rows: int = 3) -> DataFrame:
    """``series, last_ts, ys``: one row per series that can be fitted.

    Rows with a null date or value are left out and exact repeats count once.
    A series needs ``min_rows`` rows, one per date, and finite values.
    """
    y = F.col(target).cast("double")
    dates = (clean_series(df, series, ts, target).groupBy(series, ts)
             .agg(F.count("*").alias("n"), F.min(y).alias("y"), F.max(y).alias("top")))
    finite = (F.abs("top") < float("inf")) & (F.abs("y") < float("inf"))
    packed = dates.groupBy(series).agg(F.max("n").alias("n"), F.bool_and(finite).alias("finite"), F.max(ts).alias("last_ts"),
                                       F.sort_array(F.collect_list(F.struct(F.col(ts).alias("ts"), "y"))).alias("rows"))
    return (packed.where((F.col("n") == 1) & F.col("finite") & (F.size("rows") >= min_rows))
            .select(F.col(series).alias("series"), "last_ts", F.col("rows.y").alias("ys")))


# Damped trend ------------------------------------------------------------------

def smooth(ys: list[np.ndarray], points: np.ndarray) -> np.ndarray:
    """``sse, level, trend`` of every series for each of its own parameter points.

    ``points`` has the shape (series, points, 3): alpha, the root of beta's
    share of alpha, and phi. Series are ordered from the longest to the shortest, so
    those still running are always the first ones.
    """
    alpha, phi = points[..., 0], points[..., 2]
    beta = alpha * points[..., 1] ** 2
    sizes = np.array([len(y) for y in ys])
    values = np.zeros((sizes[0], len(ys)))
    for i, y in enumerate(ys):
        values[:len(y), i] = y
    level = np.repeat(values[0][:, None], points.shape[1], axis=1)
    trend, sse = np.zeros_like(level), np.zeros_like(level)
    running = np.searchsorted(-sizes, -np.arange(sizes[0]), side="left")
    for t in range(1, sizes[0]):
        on = slice(0, running[t])
        damped = phi[on] * trend[on]
        ahead = level[on] + damped
        error = values[t, on, None] - ahead
        level[on] = ahead + alpha[on] * error
        trend[on] = damped + beta[on] * error
        sse[on] += error * error
    return np.stack([sse, level, trend])


def _valley(errors: np.ndarray, step: np.ndarray, free: np.ndarray) -> np.ndarray:
    """The way to the lowest point of the parabola through the errors at the 27 neighbours of each point.

    ``errors`` has the shape (points, 3, 3, 3). Parameters that are not ``free`` lie at a bound and stay.
    """
    f = np.moveaxis(errors, 0, -1)
    mid = f[1, 1, 1]
    slope = np.stack([f[2, 1, 1] - f[0, 1, 1], f[1, 2, 1] - f[1, 0, 1], f[1, 1, 2] - f[1, 1, 0]], axis=-1) / 2
    bend = np.empty((len(errors), 3, 3))
    for i, (after, before) in enumerate(((f[2, 1, 1], f[0, 1, 1]), (f[1, 2, 1], f[1, 0, 1]), (f[1, 1, 2], f[1, 1, 0]))):
        bend[:, i, i] = after - 2 * mid + before
    for i, j, side in ((0, 1, f[:, :, 1]), (0, 2, f[:, 1, :]), (1, 2, f[1])):
        bend[:, i, j] = bend[:, j, i] = (side[2, 2] - side[2, 0] - side[0, 2] + side[0, 0]) / 4
    slope = np.where(free, slope, 0)
    bend = np.where(free[:, :, None] & free[:, None, :], bend, 0)
    size, axes = np.linalg.eigh(bend)
    along = np.einsum("pij,pi->pj", axes, slope)
    size = np.maximum(np.abs(size), 1e-9 * np.abs(size).max(axis=1, keepdims=True) + 1e-300)
    return -np.einsum("pij,pj->pi", axes, np.clip(along / size, -REACH, REACH)) * step[:, None]


def fit_damped(ys: list[np.ndarray]) -> np.ndarray:
    """``alpha, beta, phi, sse, level, trend`` with the least squared error of each series.

    A grid over all parameters finds the best point for each of several
    dampings, as the error can have a valley at either end. From each a search moves to the best neighbour, or to the lowest point of the parabola
    through all neighbours if that is better still, and shortens its step
    until no neighbour is better. Only unfinished searches go on.
    """
    low, high = np.array([0.0, 0.0, PHI[0]]), np.array([1.0, 1.0, PHI[1]])
    grid = np.array(list(product(np.linspace(*PHI, STARTS), np.linspace(0, 1, 11), SHARES)))
    errors = smooth(ys, np.broadcast_to(grid, (len(ys), *grid.shape[:1], 3))[..., [1, 2, 0]])[0]
    lowest = errors.reshape(len(ys), STARTS, -1).argmin(axis=2) + np.arange(STARTS) * (len(grid) // STARTS)
    best = grid[lowest.ravel()][:, [1, 2, 0]]
    owner = np.repeat(np.arange(len(ys)), STARTS)
    step = np.full(len(best), FIRST_STEP)
    moves = np.array(list(product((-1, 0, 1), repeat=3)))
    while len(on := np.flatnonzero(step > LAST_STEP)):
        own, at, wide = [ys[i] for i in owner[on]], best[on], step[on]
        around = np.clip(at[:, None] + wide[:, None, None] * moves, low, high)
        errors = smooth(own, around)[0]
        still, pick = errors[:, len(moves) // 2], errors.argmin(axis=1)
        free = (at - wide[:, None] >= low) & (at + wide[:, None] <= high)
        jump = np.clip(at + _valley(errors.reshape(-1, 3, 3, 3), wide, free), low, high)
        lowest = smooth(own, jump[:, None])[0][:, 0]
        near = errors[np.arange(len(on)), pick]
        jumps = lowest < near
        best[on] = np.where(jumps[:, None], jump, around[np.arange(len(on)), pick])
        # A jump within the neighbourhood, or hardly any gain, calls for a closer look.
        close = (np.abs(jump - at).max(axis=1) < wide) & jumps
        step[on] = np.where(close | (still - np.minimum(lowest, near) <= LEAST_GAIN * still), wide / 4, wide)
    best = best.reshape(len(ys), -1, 3)
    sse, level, trend = smooth(ys, best)
    rows = np.stack([best[..., 0], best[..., 0] * best[..., 1] ** 2, best[..., 2], sse, level, trend], axis=-1)
    return rows[np.arange(len(ys)), sse.argmin(axis=1)]


def fit_damped_trend(packed: DataFrame) -> DataFrame:
    """A model row per series: ``series, n, last_ts, alpha, beta, phi, sse, level, trend``."""
    names = ["alpha", "beta", "phi", "sse", "level", "trend"]

    def fit(frames: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            by_length = frame.iloc[np.argsort([-len(y) for y in frame["ys"]], kind="stable")]
            for at in range(0, len(frame), TOGETHER):
                rows = by_length.iloc[at:at + TOGETHER].reset_index(drop=True)
                found = pd.DataFrame(fit_damped(list(rows["ys"])), columns=names)
                yield pd.concat([rows[["series"]], rows["ys"].map(len).rename("n"), rows[["last_ts"]], found], axis=1)

    last_ts = packed.schema["last_ts"].dataType.simpleString()
    return packed.mapInPandas(fit, f"series string, n long, last_ts {last_ts}, " + ", ".join(f"{c} double" for c in names))


def damped_forecast(model: DataFrame, periods: int = 7, level_z: float = Z_95) -> DataFrame:
    """``periods`` weekdays ahead of every model row, with bounds at ``level_z`` standard errors."""
    phi, h = F.col("phi"), F.col("step")

    def reach(j: Column) -> Column:
        """How far the trend carries in j steps: phi + phi^2 + ... + phi^j."""
        return phi * (1 - F.pow(phi, j)) / (1 - phi)

    spread = F.aggregate(F.sequence(F.lit(0), h - 1), F.lit(0.0), lambda total, j: total + F.when(j == 0, F.lit(1.0)).otherwise(
        F.pow(F.col("alpha") + F.col("beta") * reach(j), F.lit(2))))
    width = level_z * F.sqrt(spread * F.col("sse") / (F.col("n") - 1))
    steps = model.withColumn("step", F.explode(F.sequence(F.lit(1), F.lit(periods))))
    ahead = steps.withColumn("forecast", F.col("level") + reach(h) * F.col("trend"))
    return ahead.select("series", "step", add_weekdays("last_ts", h).alias("date"), "forecast",
                        (F.col("forecast") - width).alias("lower_bound"), (F.col("forecast") + width).alias("upper_bound"),
                        "alpha", "beta", "phi", "sse")


def holdout_errors(packed: DataFrame, holdout: int = 7, min_rows: int = 3) -> DataFrame:
    """``series, n_train, mae, mse, drift_mae, drift_mse``: both models without
    the last ``holdout`` rows, scored against them."""
    n = F.size("ys") - holdout
    parts = packed.where(n >= min_rows).select("series", "last_ts", F.slice("ys", F.lit(1), n).alias("ys"),
                                               F.slice("ys", n + 1, F.lit(holdout)).alias("held"))
    ahead = damped_forecast(fit_damped_trend(parts.drop("held")), holdout).select("series", "step", "forecast")
    size, last = F.size("ys"), F.element_at("ys", -1)
    drift = (last - F.element_at("ys", 1)) / (size - 1)
    held = parts.select("series", size.cast("long").alias("n_train"), last.alias("last"), drift.alias("drift"),
                        F.posexplode("held").alias("at", "actual")).withColumn("step", F.col("at") + 1)
    own = F.col("actual") - F.col("forecast")
    other = F.col("actual") - F.col("last") - F.col("step") * F.col("drift")
    return (held.join(ahead, ["series", "step"]).groupBy("series").agg(
        F.first("n_train").alias("n_train"), F.avg(F.abs(own)).alias("mae"), F.avg(own * own).alias("mse"),
        F.avg(F.abs(other)).alias("drift_mae"), F.avg(other * other).alias("drift_mse")))


# Conformal intervals -------------------------------------------------------------

def _rank(m: int) -> int:
    """The least r with 20 r >= 19 (m + 1)."""
    return -(-19 * (m + 1) // 20)


def past_errors(y: np.ndarray, h: int, first: int = 3) -> np.ndarray:
    """Absolute errors of the drift forecasts ``h`` steps ahead from every origin, the first after ``first`` values."""
    k = np.arange(first, len(y) - h + 1)
    return np.abs(y[k + h - 1] - (y[k - 1] + h * (y[k - 1] - y[0]) / (k - 1)))


def conformal_width(scores: np.ndarray, h: int) -> tuple[float, float | None] | None:
    """The width that 95% of the scores keep, and how often such widths held.

    Looking back, each score is compared with the width from the scores that
    were known at its origin, which are those from ``h`` and more origins before.
    """
    if len(scores) < LEAST_SCORES:
        return None
    known: list[float] = []
    held = tried = 0
    for i, score in enumerate(scores):
        if i >= h:
            insort(known, scores[i - h])
        if len(known) >= LEAST_SCORES:
            width = known[_rank(len(known)) - 1]
            tried += 1
            held += score <= width * (1 + 1e-12)
    return float(np.sort(scores)[_rank(len(scores)) - 1]), held / tried if tried else None


def conformal_intervals(packed: DataFrame, periods: int = 7) -> DataFrame:
    """Drift forecasts with bounds from the series' own past errors.

    Returns ``series, step, date, forecast, lower_bound, upper_bound,
    n_scores, coverage``. No error distribution is assumed. A step without
    enough past forecasts gives no row.
    """
    def bound(frames: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            rows = []
            for name, last_ts, y in zip(frame["series"], frame["last_ts"], frame["ys"], strict=True):
                for h in range(1, periods + 1):
                    scores = past_errors(y, h)
                    if (found := conformal_width(scores, h)) is not None:
                        width, coverage = found
                        ahead = y[-1] + h * (y[-1] - y[0]) / (len(y) - 1)
                        rows.append((name, h, last_ts, ahead, ahead - width, ahead + width, len(scores), coverage))
            yield pd.DataFrame(rows, columns=["series", "step", "last_ts", "forecast", "lower_bound", "upper_bound", "n_scores", "coverage"])

    last_ts = packed.schema["last_ts"].dataType.simpleString()
    found = packed.mapInPandas(bound, f"series string, step int, last_ts {last_ts}, forecast double, lower_bound double, "
                                      "upper_bound double, n_scores long, coverage double")
    return found.select("series", "step", add_weekdays("last_ts", F.col("step")).alias("date"), "forecast", "lower_bound",
                        "upper_bound", "n_scores", "coverage")

"""Choice of a revenue forecast model per company by how well each predicted from many past dates.

Every month-end with enough history behind it is an origin: each model is
fitted on what was known then and predicts the year after. The linear trend of
all origins comes from running sums of its regression moments; the other two
models build on a series of at most one point a month, so a company's origins
are worked out together in one task however many subscriptions lie behind them.
"""

from __future__ import annotations

import sys

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from revplan.functions.shipping import ship_by_value
from revplan.operators.forecast import (
    BACKTEST_PERIODS, CHANGEPOINT_TIE, CUTOFF, FORECAST_PERIODS, MIN_TRAIN, clean_series,
)

# Simplest first: of equally good models the earlier one is chosen.
MODELS = ("trend", "seasonal", "bend")
MAPE_TIE = 1e-9


def running_trends(t: np.ndarray, y: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Intercept and slope of the least-squares line through the first 1, 2, ... points."""
    n = np.arange(1, len(t) + 1)
    t0, y0 = t.mean(), y.mean()
    dt, dy = t - t0, y - y0
    st, sy, stt, sty = (np.cumsum(v) for v in (dt, dy, dt * dt, dt * dy))
    spread = stt - st * st / n
    slope = np.divide(sty - st * sy / n, spread, out=np.zeros(len(t)), where=n > 1)
    return y0 + sy / n - slope * (t0 + st / n), slope


def seasonal_index(months: np.ndarray, y: np.ndarray, trend: np.ndarray) -> np.ndarray:
    """Index of each calendar month (1 to 12; place 0 is unused), averaging 1 over the months seen."""
    index, seen = np.ones(13), trend != 0
    known = np.unique(months[seen])
    raw = np.array([np.mean(y[seen & (months == m)] / trend[seen & (months == m)]) for m in known])
    if len(raw) and raw.mean() != 0:
        index[known] = raw / raw.mean()
    return index


def best_bend(t: np.ndarray, y: np.ndarray) -> tuple[float, np.ndarray]:
    """The bend time with the least squared error, and the level, slope and change of slope there."""
    bends = t[1:-1]
    design = np.stack([np.ones((len(bends), len(t))), np.broadcast_to(t, (len(bends), len(t))),
                       np.maximum(0.0, t - bends[:, None])], axis=2)
    q, r = np.linalg.qr(design)
    coef = np.linalg.solve(r, np.einsum("kni,n->ki", q, y)[..., None])[..., 0]
    errors = np.sum((y - np.einsum("kni,ki->kn", design, coef)) ** 2, axis=1)
    best = 0
    for k, error in enumerate(errors):
        if error < errors[best] * (1 - CHANGEPOINT_TIE):
            best = k
    return float(bends[best]), coef[best]


class PastFits:
    """All models of one company's series, each fitted on its first ``known`` points."""

    def __init__(self, series: pd.DataFrame):
        series = series.sort_values("ds")
        self.ds = pd.DatetimeIndex(pd.to_datetime(series["ds"]))
        self.y = series["y"].to_numpy(float)
        self.t = self.days(self.ds)
        self.level, self.slope = running_trends(self.t, self.y)

    def days(self, ds: pd.DatetimeIndex) -> np.ndarray:
        return (ds - self.ds[0]).days.to_numpy(float)

    def predict(self, model: str, known: int, ds: pd.DatetimeIndex) -> np.ndarray:
        """Predictions for ``ds``, not below 0."""
        t, level, slope = self.days(ds), self.level[known - 1], self.slope[known - 1]
        if model == "bend":
            at, (level, slope, change) = best_bend(self.t[:known], self.y[:known])
            return np.maximum(0.0, level + slope * t + change * np.maximum(0.0, t - at))
        found = level + slope * t
        if model == "seasonal":
            index = seasonal_index(self.ds.month.to_numpy()[:known], self.y[:known], level + slope * self.t[:known])
            found = found * index[ds.month.to_numpy()]
        return np.maximum(0.0, found)


def past_predictions(series: DataFrame, cutoff: str = CUTOFF, horizon: int = BACKTEST_PERIODS,
                     min_train: int = MIN_TRAIN) -> DataFrame:
    """What each model would have predicted from every past date, beside what came.

    A row per company, ``model``, ``origin`` and predicted ``ds`` with ``y``
    and ``yhat``. An origin has at least ``min_train`` points up to it and one
    or more in the ``horizon`` months after it. ``min_train`` is 4 or more.
    """

    def look_back(rows: pd.DataFrame) -> pd.DataFrame:
        fits, out = PastFits(rows), []
        months = (fits.ds.year * 12 + fits.ds.month).to_numpy()
        for known in range(min_train, len(months)):
            ahead = slice(known, int(np.searchsorted(months, months[known - 1] + horizon, side="right")))
            if ahead.stop > known:
                out += [pd.DataFrame({"model": model, "origin": fits.ds[known - 1].date(), "ds": fits.ds[ahead].date,
                                      "y": fits.y[ahead], "yhat": fits.predict(model, known, fits.ds[ahead])}) for model in MODELS]
        found = pd.concat(out) if out else pd.DataFrame(columns=["model", "origin", "ds", "y", "yhat"])
        found.insert(0, "company_id", rows["company_id"].iloc[0])
        return found

    known = clean_series(series).filter(F.col("ds") <= F.lit(cutoff).cast("date"))
    return known.groupBy("company_id").applyInPandas(
        look_back, "company_id bigint, model string, origin date, ds date, y double, yhat double")


def select_models(predictions: DataFrame) -> DataFrame:
    """Mean absolute percentage error of each model, and which one is ``chosen`` per company."""
    error = F.when(F.col("y") != 0, F.abs(F.col("y") - F.col("yhat")) / F.abs("y"))
    scores = predictions.withColumn("error", error).groupBy("company_id", "model").agg(
        F.count_distinct("origin").alias("origins"), F.count("error").alias("points"), F.avg("error").alias("mape"))
    company = Window.partitionBy("company_id")
    rank = F.array_position(F.array(*map(F.lit, MODELS)), F.col("model"))
    good = F.coalesce(F.col("mape") <= F.min("mape").over(company) + MAPE_TIE, F.min("mape").over(company).isNull())
    ranked = scores.withColumn("rank", F.when(good, rank))
    return ranked.select("company_id", "model", "origins", "points", "mape",
                         F.col("rank").eqNullSafe(F.min("rank").over(company)).alias("chosen"))


def chosen_forecast(series: DataFrame, selection: DataFrame, cutoff: str = CUTOFF,
                    periods: int = FORECAST_PERIODS) -> DataFrame:
    """The chosen model of each company, fitted on its whole series, for the ``periods`` month-ends after it."""

    def extend(rows: pd.DataFrame) -> pd.DataFrame:
        fits, model = PastFits(rows), rows["model"].iloc[0]
        ds = pd.DatetimeIndex([fits.ds[-1] + pd.offsets.MonthEnd(step) for step in range(1, periods + 1)])
        return pd.DataFrame({"company_id": rows["company_id"].iloc[0], "model": model, "month_end": ds.date,
                             "mrr": fits.predict(model, len(rows), ds)})

    known = clean_series(series).filter(F.col("ds") <= F.lit(cutoff).cast("date"))
    return known.join(selection.filter("chosen").select("company_id", "model"), "company_id").groupBy("company_id").applyInPandas(
        extend, "company_id bigint, model string, month_end date, mrr double")


ship_by_value(sys.modules[__name__])

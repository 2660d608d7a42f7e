"""Revenue forecasting over many companies at once.

Each company's series is its month-end actual MRR, so a series holds one point
per month however large the ledger behind it grows. Linear trends, intervals,
seasonal indices, MAPE and holiday effects are grouped aggregates and joins
(``count``, ``avg``, ``var_pop``, ``covar_pop``), evaluated for every company in
one pass. Only the models that need a per-series solver (the one-bend trend and
the penalised additive model) run in ``applyInPandas``, one monthly series per
call.
"""

from __future__ import annotations

import sys
import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from revplan.functions.shipping import ship_by_value

TRAIN_START = "2026-01-01"
CUTOFF = "2026-12-31"
SPLIT = "2026-01-01"
MIN_TRAIN = 24
FORECAST_PERIODS = 24
BACKTEST_PERIODS = 12
INTERVAL_Z_80 = 1.2815515655446004
CHANGEPOINT_TIE = 1e-9


def clean_series(series: DataFrame) -> DataFrame:
    """Series rows (company_id, ds, y) with a value."""
    return series.select("company_id", "ds", "y").filter(F.col("y").isNotNull())


def training_window(series: DataFrame, start: str = TRAIN_START, cutoff: str = CUTOFF) -> DataFrame:
    """Rows with start <= ds <= cutoff."""
    return clean_series(series).filter(
        F.col("ds").between(F.lit(start).cast("date"), F.lit(cutoff).cast("date"))
    )


def holdout_split(series: DataFrame, split: str = SPLIT, cutoff: str = CUTOFF, min_train: int = MIN_TRAIN) -> DataFrame:
    """Train rows before ``split``, test rows up to ``cutoff``; short histories dropped."""
    s = clean_series(series).filter(F.col("ds") <= F.lit(cutoff).cast("date"))
    s = s.withColumn("role", F.when(F.col("ds") < F.lit(split).cast("date"), F.lit("train")).otherwise(F.lit("test")))
    n_train = F.sum(F.when(F.col("role") == "train", 1).otherwise(0)).over(Window.partitionBy("company_id"))
    return s.withColumn("_n", n_train).filter(F.col("_n") >= min_train).drop("_n")


def future_periods(train: DataFrame, periods: int = FORECAST_PERIODS) -> DataFrame:
    """The ``periods`` month-ends after each company's last training date."""
    last = train.groupBy("company_id").agg(F.max("ds").alias("last"))
    steps = last.select("company_id", "last", F.explode(F.sequence(F.lit(1), F.lit(periods))).alias("step"))
    return steps.select(
        "company_id", F.col("step").cast("int").alias("step"),
        F.last_day(F.add_months(F.trunc("last", "month"), F.col("step"))).alias("ds"),
    )


def trend_fit(train: DataFrame) -> DataFrame:
    """Least-squares line y = a + b t per company, t in days from its first date."""
    w = Window.partitionBy("company_id")
    t = train.withColumn("first_ds", F.min("ds").over(w)).withColumn(
        "t", F.datediff("ds", "first_ds").cast("double")
    )
    agg = t.groupBy("company_id", "first_ds").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_distinct("ds").alias("n_dates"),
        F.avg("t").alias("mean_t"),
        F.avg("y").alias("mean_y"),
        (F.var_pop("t") * F.count(F.lit(1))).alias("sxx"),
        (F.covar_pop("t", "y") * F.count(F.lit(1))).alias("sxy"),
        (F.var_pop("y") * F.count(F.lit(1))).alias("syy"),
    ).filter(F.col("n_dates") >= 2)
    slope = F.col("sxy") / F.col("sxx")
    return agg.select(
        "company_id", "first_ds", F.col("n").cast("long").alias("n"),
        (F.col("mean_y") - slope * F.col("mean_t")).alias("intercept"),
        slope.alias("slope"),
        "mean_t", "sxx", "sxy", "syy",
    )


def trend_forecast(fit: DataFrame, future: DataFrame) -> DataFrame:
    """yhat = intercept + slope x days from first_ds, on each future month-end."""
    j = future.join(fit, "company_id")
    t = F.datediff("ds", "first_ds").cast("double")
    return j.select("company_id", "ds", (F.col("intercept") + F.col("slope") * t).alias("yhat"))


def forecast_intervals(fit: DataFrame, future: DataFrame, z: float = INTERVAL_Z_80) -> DataFrame:
    """Prediction interval of the linear trend at each future month-end."""
    j = future.join(fit, "company_id")
    t = F.datediff("ds", "first_ds").cast("double")
    yhat = F.col("intercept") + F.col("slope") * t
    s2 = F.greatest(F.lit(0.0), F.col("syy") - F.col("sxy") * F.col("sxy") / F.col("sxx")) / (F.col("n") - 2)
    half = F.lit(z) * F.sqrt(s2) * F.sqrt(1 + 1 / F.col("n") + (t - F.col("mean_t")) ** 2 / F.col("sxx"))
    ok = F.col("n") >= 3
    return j.select(
        "company_id", "ds", yhat.alias("yhat"),
        F.when(ok, yhat - half).alias("yhat_lower"),
        F.when(ok, yhat + half).alias("yhat_upper"),
    )


def seasonal_forecast(split_rows: DataFrame, periods: int = BACKTEST_PERIODS) -> DataFrame:
    """Trend times a monthly seasonal index, over the months after training."""
    train = split_rows.filter(F.col("role") == "train").select("company_id", "ds", "y")
    fit = trend_fit(train)
    tr = train.join(fit, "company_id").withColumn(
        "trend", F.col("intercept") + F.col("slope") * F.datediff("ds", "first_ds")
    )
    raw_idx = tr.filter(F.col("trend") != 0).groupBy("company_id", F.month("ds").alias("month")).agg(
        F.avg(F.col("y") / F.col("trend")).alias("raw")
    )
    scale = raw_idx.groupBy("company_id").agg(F.avg("raw").alias("scale"))
    idx = raw_idx.join(scale, "company_id").select("company_id", "month", (F.col("raw") / F.col("scale")).alias("index"))
    fut = future_periods(train, periods).join(fit, "company_id")
    fut = fut.withColumn("month", F.month("ds")).join(idx, ["company_id", "month"], "left")
    trend = F.col("intercept") + F.col("slope") * F.datediff("ds", "first_ds")
    return fut.select("company_id", "ds", (trend * F.coalesce("index", F.lit(1.0))).alias("yhat"))


def backtest_mape(split_rows: DataFrame, forecast: DataFrame) -> DataFrame:
    """Mean absolute percentage error of the backtest on each company's test rows."""
    test = split_rows.filter(F.col("role") == "test").select("company_id", "ds", "y")
    j = test.join(forecast, ["company_id", "ds"]).filter(F.col("y") != 0)
    yhat = F.greatest(F.col("yhat"), F.lit(0.0))
    agg = j.groupBy("company_id").agg(
        F.avg(F.abs(F.col("y") - yhat) / F.col("y")).alias("mape"), F.count(F.lit(1)).alias("rows_used")
    )
    companies = split_rows.select("company_id").distinct()
    return companies.join(agg, "company_id", "left").select(
        "company_id", "mape", F.coalesce("rows_used", F.lit(0)).cast("long").alias("rows_used")
    )


def company_holidays(companies: DataFrame, holidays: DataFrame) -> DataFrame:
    """Distinct (company_id, ds, name) of each company's calendar, names trimmed and upper-cased."""
    c = companies.select("company_id", F.col("holiday_calendar").alias("calendar_code")).filter(
        F.col("calendar_code").isNotNull()
    )
    h = holidays.select("calendar_code", "ds", F.upper(F.trim("holiday")).alias("name"))
    return c.join(h, "calendar_code").select("company_id", "ds", "name").distinct()


def holiday_effects(train: DataFrame, fit: DataFrame, future: DataFrame, hol: DataFrame) -> DataFrame:
    """Sum of learned holiday effects on each future month-end, with the holiday names."""
    res = train.join(fit, "company_id").select(
        "company_id", "ds",
        (F.col("y") - (F.col("intercept") + F.col("slope") * F.datediff("ds", "first_ds"))).alias("resid"),
    )
    effects = res.join(hol, ["company_id", "ds"]).groupBy("company_id", "name").agg(F.avg("resid").alias("effect"))
    on_future = future.select("company_id", "ds").join(hol, ["company_id", "ds"]).join(
        effects, ["company_id", "name"], "left"
    )
    per_day = on_future.groupBy("company_id", "ds").agg(
        F.array_sort(F.collect_set("name")).alias("holiday_names"),
        F.sum(F.coalesce("effect", F.lit(0.0))).alias("effect"),
    )
    out = future.select("company_id", "ds").join(per_day, ["company_id", "ds"], "left")
    return out.select(
        "company_id", "ds",
        F.coalesce("holiday_names", F.array().cast("array<string>")).alias("holiday_names"),
        F.coalesce("effect", F.lit(0.0)).alias("effect"),
    )


def forecast_rows(fit: DataFrame, future: DataFrame, effects: DataFrame, cutoff: str = CUTOFF) -> DataFrame:
    """FCT report rows: trend plus holiday effect after the cutoff, floored at 0."""
    j = future.join(fit, "company_id").join(effects.select("company_id", "ds", "effect"), ["company_id", "ds"], "left")
    j = j.filter(F.col("ds") > F.lit(cutoff).cast("date"))
    yhat = F.greatest(
        F.lit(0.0),
        F.col("intercept") + F.col("slope") * F.datediff("ds", "first_ds") + F.coalesce("effect", F.lit(0.0)),
    )
    return j.select(
        "company_id", F.col("ds").alias("month_end"), F.lit("FCT").alias("scenario"), F.lit(3).alias("scenario_id"),
        F.lit(0.0).alias("customers"), yhat.alias("mrr"), (yhat * 12).alias("arr"),
    )


CHANGEPOINT_SCHEMA = "company_id bigint, tau date, intercept double, slope double, slope_change double, sse double"


def _best_bend(pdf: pd.DataFrame, at=None) -> pd.DataFrame:
    pdf = pdf.sort_values("ds")
    ds = pd.to_datetime(pdf["ds"]).to_numpy()
    t = ((ds - ds[0]) / np.timedelta64(1, "D")).astype(float)
    y = pdf["y"].to_numpy(dtype=float)
    best = None
    if at is not None:
        fixed = np.where(ds == np.datetime64(at))[0]
        candidates = [int(fixed[0])] if len(fixed) else []
    else:
        candidates = range(1, len(t) - 1)
    if not candidates:
        return pd.DataFrame(columns=["company_id", "tau", "intercept", "slope", "slope_change", "sse"])
    for k in candidates:
        x = np.column_stack([np.ones_like(t), t, np.maximum(0.0, t - t[k])])
        coef, *_ = np.linalg.lstsq(x, y, rcond=None)
        sse = float(np.sum((y - x @ coef) ** 2))
        if best is None or sse < best[0] - CHANGEPOINT_TIE * max(abs(best[0]), 1e-300):
            best = (sse, k, coef)
    sse, k, coef = best
    return pd.DataFrame({
        "company_id": [int(pdf["company_id"].iloc[0])], "tau": [pd.Timestamp(ds[k]).date()],
        "intercept": [float(coef[0])], "slope": [float(coef[1])], "slope_change": [float(coef[2])], "sse": [sse],
    })


def changepoint_trend(series: DataFrame, cutoff: str = CUTOFF, min_rows: int = 4, at: str | None = None) -> DataFrame:
    """Trend with one bend per company, the bend date chosen by least squared error.

    ``at`` fixes the bend date instead (companies without that date give no
    row). Each call receives one company's monthly series, whose length is
    bounded by the calendar rather than by the ledger size.
    """
    s = clean_series(series).filter(F.col("ds") <= F.lit(cutoff).cast("date"))
    n = F.count(F.lit(1)).over(Window.partitionBy("company_id"))
    s = s.withColumn("_n", n).filter(F.col("_n") >= min_rows).drop("_n")
    return s.groupBy("company_id").applyInPandas(lambda pdf: _best_bend(pdf, at), CHANGEPOINT_SCHEMA)


ADDITIVE_SCHEMA = (
    "company_id bigint, ds date, yhat double, yhat_lower double, yhat_upper double, "
    "trend double, yearly double, holidays double"
)
N_CHANGEPOINTS = 25
CHANGEPOINT_RANGE = 0.8
CHANGEPOINT_PRIOR_SCALE = 0.05
SEASONALITY_PRIOR_SCALE = 10.0
HOLIDAY_PRIOR_SCALE = 10.0
YEARLY_ORDER = 10
YEAR_DAYS = 365.25


def _yearly_terms(days: np.ndarray) -> np.ndarray:
    angle = 2 * np.pi * np.outer(days, np.arange(1, YEARLY_ORDER + 1)) / YEAR_DAYS
    return np.hstack([np.sin(angle), np.cos(angle)])


def _additive_fit(pdf: pd.DataFrame, hol: pd.DataFrame, periods: int, z: float) -> pd.DataFrame:
    pdf = pdf.sort_values("ds")
    ds = pd.to_datetime(pdf["ds"]).to_numpy()
    y = pdf["y"].to_numpy(float)
    scale = float(np.max(np.abs(y))) or 1.0
    ys = y / scale
    epoch = np.datetime64("1970-01-01")
    day_abs = (ds - epoch) / np.timedelta64(1, "D")
    t0, t1 = day_abs[0], day_abs[-1]
    span = max(t1 - t0, 1.0)
    t = (day_abs - t0) / span
    cps = np.linspace(0, CHANGEPOINT_RANGE, N_CHANGEPOINTS + 1)[1:]
    names = sorted(set(hol["name"])) if len(hol) else []
    hol_days = {n: set(pd.to_datetime(hol.loc[hol["name"] == n, "ds"]).to_numpy()) for n in names}

    def design(tt, dd, dabs):
        cols = [np.ones_like(tt), tt] + [np.maximum(0.0, tt - c) for c in cps]
        trend = np.column_stack(cols)
        yearly = _yearly_terms(dabs)
        holm = np.column_stack([np.isin(dd, list(hol_days[n])).astype(float) for n in names]) if names \
            else np.zeros((len(tt), 0))
        return trend, yearly, holm

    tr, yr, hm = design(t, ds, day_abs)
    x = np.hstack([tr, yr, hm])
    n_tr, n_yr = tr.shape[1], yr.shape[1]
    # Penalties: Laplace prior on trend changes (solved by reweighted ridge),
    # Gaussian priors on seasonal and holiday terms, a flat prior on level and slope.
    base = np.zeros(x.shape[1])
    base[n_tr:n_tr + n_yr] = 1.0 / SEASONALITY_PRIOR_SCALE**2
    base[n_tr + n_yr:] = 1.0 / HOLIDAY_PRIOR_SCALE**2
    # Noise as left by a straight line, which short series can't fit too closely.
    coef = np.zeros(x.shape[1])
    coef[:2] = np.linalg.lstsq(x[:, :2], ys, rcond=None)[0]
    sigma2 = max(float(np.mean((ys - x @ coef) ** 2)), 1e-6)
    for _ in range(50):
        pen = base.copy()
        d = np.abs(coef[2:n_tr]) + 1e-8
        pen[2:n_tr] = 1.0 / (CHANGEPOINT_PRIOR_SCALE * d)
        a = x.T @ x / sigma2 + np.diag(pen)
        new = np.linalg.solve(a + 1e-10 * np.eye(len(pen)), x.T @ ys / sigma2)
        done = np.max(np.abs(new - coef)) < 1e-10
        coef = new
        if done:
            break
    resid = ys - x @ coef
    sd = float(np.sqrt(np.sum(resid**2) / max(len(ys) - 1, 1))) * scale
    last = pd.Timestamp(ds[-1])
    fut = np.array([(last + pd.offsets.MonthEnd(k)).to_datetime64() for k in range(1, periods + 1)])
    fabs = (fut - epoch) / np.timedelta64(1, "D")
    ft, fy, fh = design((fabs - t0) / span, fut, fabs)
    trend = ft @ coef[:n_tr] * scale
    yearly = fy @ coef[n_tr:n_tr + n_yr] * scale
    hols = fh @ coef[n_tr + n_yr:] * scale if fh.shape[1] else np.zeros(len(fut))
    yhat = trend + yearly + hols
    return pd.DataFrame({
        "company_id": int(pdf["company_id"].iloc[0]), "ds": [pd.Timestamp(v).date() for v in fut],
        "yhat": yhat, "yhat_lower": yhat - z * sd, "yhat_upper": yhat + z * sd,
        "trend": trend, "yearly": yearly, "holidays": hols,
    })


def additive_seasonal_forecast(series: DataFrame, hol: DataFrame, cutoff: str = CUTOFF,
                               periods: int = FORECAST_PERIODS, z: float = INTERVAL_Z_80) -> DataFrame:
    """Piecewise-linear trend + yearly Fourier seasonality + holidays, per company.

    Maximum a-posteriori fit: a Laplace prior on the trend's slope changes at
    evenly spread changepoints in the first 80% of the history and Gaussian
    priors on seasonal and holiday terms. Series and their holidays are
    co-grouped by company; each call fits one monthly series. The design is the
    same for every series: in short ones the priors keep unneeded terms at 0.
    """
    s = clean_series(series).filter(F.col("ds") <= F.lit(cutoff).cast("date"))
    h = hol.join(s.select("company_id").distinct(), "company_id", "left_semi")

    def fit(key, pdf, hdf):
        if pdf.empty:
            return pd.DataFrame(columns=[c.split()[0] for c in ADDITIVE_SCHEMA.split(", ")])
        return _additive_fit(pdf, hdf, periods, z)

    return s.groupBy("company_id").cogroup(h.groupBy("company_id")).applyInPandas(fit, ADDITIVE_SCHEMA)


ship_by_value(sys.modules[__name__])

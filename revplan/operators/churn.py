"""Churn: observed cancellations, survival, hazard scores and repricing.

A customer's cancellation is its earliest ``churn_date``. Taking it is a
grouped ``min`` (map-side partial aggregation), and every use of it is an equi
join on ``customer_id``; surviving customers are an anti join. Hot customers
(a reseller holding a large share of subscription rows) only ever appear on
the large side of these joins against one row per customer, so AQE's skew
handling can split their partitions without changing results.
"""

from __future__ import annotations

import sys
import datetime as dt

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from revplan.functions.shipping import ship_by_value

from revplan.functions.dates import parse_iso_date
from revplan.functions.joins import join_dimension
from revplan.functions.segments import KNOWN_SEGMENTS, normalise_segment
from revplan.operators.staging import current_subscribers, current_subscriptions, lenient_subscriptions, live_condition

ANNUAL_CHURN = 0.15


def monthly_churn_rate(annual: float) -> float:
    """Monthly probability equivalent to an annual churn rate: 1 - (1 - annual)^(1/12)."""
    return 1.0 - (1.0 - annual) ** (1.0 / 12.0)


MONTHLY_CHURN = monthly_churn_rate(ANNUAL_CHURN)
DAYS_PER_MONTH = 30.0
RISK_LIST_SIZE = 100


def earliest_churn(churn_events: DataFrame) -> DataFrame:
    """Per customer the earliest cancellation date: customer_id, churned_on."""
    return churn_events.groupBy("customer_id").agg(F.min("churn_date").alias("churned_on"))


def apply_churn(raw_subs: DataFrame, churn_events: DataFrame) -> DataFrame:
    """Close open current rows at the customer's earliest cancellation.

    The end date is text as delivered; closed rows keep their end.
    """
    cur = current_subscriptions(raw_subs)
    j = cur.join(earliest_churn(churn_events), "customer_id", "left")
    end = F.when(
        F.col("end_date").isNull() & F.col("churned_on").isNotNull(), F.date_format("churned_on", "yyyy-MM-dd")
    ).otherwise(F.col("end_date"))
    return j.select("subscription_id", "customer_id", "start_date", end.alias("end_date"), "churned_on")


def latest_customers(raw_subscribers: DataFrame) -> DataFrame:
    """Current record of every customer, acquisition date parsed leniently."""
    cur = current_subscribers(raw_subscribers)
    return cur.select(
        "customer_id", "company_id", parse_iso_date("acquisition_date").alias("acquisition_date"), "segment"
    )


def surviving_customers(raw_subscribers: DataFrame, churn_events: DataFrame,
                        day: str | dt.date = "2026-12-31") -> DataFrame:
    """Customers acquired by ``day`` with no cancellation on or before it."""
    d = F.lit(day).cast("date")
    cust = latest_customers(raw_subscribers).filter(F.col("acquisition_date") <= d)
    gone = churn_events.filter(F.col("churn_date") <= d).select("customer_id").distinct()
    return cust.join(gone, "customer_id", "left_anti").select("customer_id", "company_id", "acquisition_date")


def churn_hazard(survivors: DataFrame, params: DataFrame, day: str | dt.date = "2026-12-31") -> DataFrame:
    """Monthly churn probability from segment multiplier and tenure decay."""
    d = F.lit(day).cast("date")
    j = survivors.join(params.select("customer_id", "base_multiplier", "tenure_decay_beta"), "customer_id", "left")
    tenure = F.greatest(F.lit(1.0), F.datediff(d, F.col("acquisition_date")) / DAYS_PER_MONTH)
    bm = F.coalesce("base_multiplier", F.lit(1.0))
    beta = F.coalesce("tenure_decay_beta", F.lit(0.1))
    return j.select(
        "customer_id",
        "company_id",
        tenure.alias("tenure_months"),
        (F.lit(MONTHLY_CHURN) * bm * F.pow(tenure, -beta)).alias("probability"),
    )


def churn_risk_ranking(hazard: DataFrame, raw_subs: DataFrame, day: str | dt.date = "2026-12-31",
                       top: int = RISK_LIST_SIZE) -> DataFrame:
    """Per company the ``top`` paying customers most likely to churn next month.

    Live MRR per customer is pre-aggregated before the join, so the reseller's
    many seats reduce to one row. The ranking window is partitioned by company
    and, because the list is a fixed-size top-k, Spark plans it with a per-task
    group limit ahead of the shuffle.
    """
    d = F.lit(day).cast("date")
    cur = current_subscriptions(raw_subs)
    live = cur.filter(live_condition(F.col("start_date"), F.col("end_date"), d))
    at_risk = live.groupBy("customer_id").agg(F.sum("mrr").alias("mrr_at_risk"))
    j = hazard.join(at_risk, "customer_id")
    w = Window.partitionBy("company_id").orderBy(
        F.col("probability").desc(), F.col("mrr_at_risk").desc_nulls_last(), F.col("customer_id").asc()
    )
    ranked = j.withColumn("risk_rank", F.row_number().over(w)).filter(F.col("risk_rank") <= top)
    return ranked.select(
        "company_id", F.col("risk_rank").cast("int").alias("risk_rank"), "customer_id", "probability", "mrr_at_risk"
    )


def reprice_subscriptions(raw_subs: DataFrame, changes: DataFrame) -> DataFrame:
    """Close rows spanning the first regime step-up and open repriced successors.

    ``changes`` is the regime-change table (company_id, effective_date,
    target_arpu). A successor's id is the old id, '_' and the year of the date.
    """
    subs = lenient_subscriptions(raw_subs)
    first = changes.groupBy("company_id").agg(
        F.min_by(F.struct("effective_date", "target_arpu"), "effective_date").alias("c")
    ).select("company_id", F.col("c.effective_date").alias("D"), F.col("c.target_arpu").alias("arpu"))
    j = join_dimension(subs, first, "company_id", "left")
    spans = F.coalesce(
        (F.col("start_date") < F.col("D")) & (F.col("end_date").isNull() | (F.col("end_date") > F.col("D"))),
        F.lit(False),
    )
    j = j.withColumn("_spans", spans)
    cols = ["subscription_id", "customer_id", "company_id", "start_date", "end_date", "mrr", "currency"]
    kept = j.select(
        "subscription_id", "customer_id", "company_id", "start_date",
        F.when(F.col("_spans"), F.col("D")).otherwise(F.col("end_date")).alias("end_date"),
        "mrr", "currency",
    )
    successors = j.filter("_spans").select(
        F.concat(F.col("subscription_id"), F.lit("_"), F.year("D").cast("string")).alias("subscription_id"),
        "customer_id", "company_id",
        F.col("D").alias("start_date"),
        "end_date",
        F.col("arpu").alias("mrr"),
        "currency",
    )
    return kept.unionByName(successors).select(*cols)


def close_at_churn(subs: DataFrame, churn_events: DataFrame) -> DataFrame:
    """Typed rows: open rows of churned customers end at the earliest churn date."""
    j = subs.join(earliest_churn(churn_events), "customer_id", "left")
    return j.withColumn("end_date", F.coalesce(F.col("end_date"), F.col("churned_on"))).drop("churned_on")


HAZARD_SEGMENTS = KNOWN_SEGMENTS
HAZARD_LAST_MONTH_END = "2028-12-31"
BETA_BOUNDS = (0.0, 2.0)
HAZARD_FIT_SCHEMA = (
    "company_id bigint, segment string, base_multiplier double, tenure_decay_beta double, "
    "customer_months bigint, events bigint"
)


def hazard_exposures(raw_subscribers: DataFrame, churn_events: DataFrame,
                     last_month_end: str = HAZARD_LAST_MONTH_END) -> DataFrame:
    """Customer-months aggregated by company, segment and tenure in days.

    Each customer contributes the month-ends after its acquisition up to its
    churn month (or ``last_month_end``); the churn month carries the event.
    The expansion is aggregated right away, map-side, to one row per distinct
    (company, segment, tenure) — a size bounded by the calendar.
    """
    cust = latest_customers(raw_subscribers).withColumn("segment", normalise_segment(F.col("segment")))
    cust = cust.filter(F.col("acquisition_date").isNotNull() & F.col("segment").isin(HAZARD_SEGMENTS))
    j = cust.join(earliest_churn(churn_events), "customer_id", "left")
    first = F.last_day(F.date_add("acquisition_date", 1))
    churn_me = F.last_day("churned_on")
    last = F.least(F.coalesce(churn_me, F.lit(last_month_end).cast("date")), F.lit(last_month_end).cast("date"))
    j = j.withColumn("_first", first).withColumn("_last", last).filter(F.col("_first") <= F.col("_last"))
    n_months = F.months_between("_last", "_first").cast("int")
    months = j.select(
        "company_id", "segment", "acquisition_date", "_first", "churned_on",
        F.explode(F.sequence(F.lit(0), n_months)).alias("_k"),
    ).withColumn("month_end", F.last_day(F.add_months("_first", F.col("_k"))))
    event = F.coalesce(F.col("month_end") == F.last_day("churned_on"), F.lit(False)).cast("long")
    return months.groupBy(
        "company_id", "segment", F.datediff("month_end", "acquisition_date").alias("days")
    ).agg(F.count(F.lit(1)).alias("exposure"), F.sum(event).alias("events"))


def _segment_multiplier(x: np.ndarray, n: np.ndarray, e: np.ndarray) -> tuple[float, float]:
    """MLE of m for q = m x (x already holds p0 tenure^-beta) and its log-likelihood."""
    ev = float(e.sum())
    if ev == 0:
        return 0.0, 0.0
    hi = 1.0 / float(x.max()) * (1 - 1e-12)
    lo = 0.0
    m = min(ev / float((n * x).sum()), hi * 0.5)

    def grad(mm):
        q = mm * x
        return float((e / mm - (n - e) * x / (1 - q)).sum())

    # The score is decreasing in m on (0, 1/max x): Newton steps kept inside a
    # shrinking bracket, bisecting whenever a step would leave it.
    for _ in range(200):
        g = grad(m)
        if abs(g) * m <= 1e-12 * ev:
            break
        if g > 0:
            lo = m
        else:
            hi = m
        q = m * x
        h = float((-e / m**2 - (n - e) * x**2 / (1 - q) ** 2).sum())
        step = m - g / h if h < 0 else (lo + hi) / 2
        m = step if lo < step < hi else (lo + hi) / 2
        if hi - lo <= 1e-15 * m:
            break
    q = m * x
    ll = float((e * np.log(q) + (n - e) * np.log1p(-q)).sum())
    return m, ll


def _fit_company(pdf: pd.DataFrame) -> pd.DataFrame:
    segs = {s: g for s, g in pdf.groupby("segment")}
    tenure = {s: np.maximum(1.0, g["days"].to_numpy(float) / DAYS_PER_MONTH) for s, g in segs.items()}

    def profile(beta: float):
        total, ms = 0.0, {}
        for s, g in segs.items():
            x = MONTHLY_CHURN * tenure[s] ** (-beta)
            m, ll = _segment_multiplier(x, g["exposure"].to_numpy(float), g["events"].to_numpy(float))
            ms[s] = m
            total += ll
        return total, ms

    a, b = BETA_BOUNDS
    phi = (np.sqrt(5) - 1) / 2
    c, d = b - phi * (b - a), a + phi * (b - a)
    fc, fd = profile(c)[0], profile(d)[0]
    for _ in range(80):
        if fc > fd:
            b, d, fd = d, c, fc
            c = b - phi * (b - a)
            fc = profile(c)[0]
        else:
            a, c, fc = c, d, fd
            d = a + phi * (b - a)
            fd = profile(d)[0]
    cands = [BETA_BOUNDS[0], BETA_BOUNDS[1], (a + b) / 2]
    best = max(cands, key=lambda bt: profile(bt)[0])
    _, ms = profile(best)
    rows = []
    for s, g in segs.items():
        rows.append({
            "company_id": int(pdf["company_id"].iloc[0]), "segment": s, "base_multiplier": float(ms[s]),
            "tenure_decay_beta": float(best), "customer_months": int(g["exposure"].sum()),
            "events": int(g["events"].sum()),
        })
    return pd.DataFrame(rows, columns=["company_id", "segment", "base_multiplier", "tenure_decay_beta",
                                       "customer_months", "events"])


def churn_hazard_fit(raw_subscribers: DataFrame, churn_events: DataFrame) -> DataFrame:
    """Maximum-likelihood segment multipliers and one tenure decay per company.

    The Bernoulli log-likelihood is concave in (log m, beta), so the profile
    over beta is unimodal: golden-section search on beta in [0, 2], with each
    segment's multiplier solved exactly for the given beta. Each call gets one
    company's aggregated exposures (bounded by segments x tenure days).
    """
    exp = hazard_exposures(raw_subscribers, churn_events)
    return exp.groupBy("company_id").applyInPandas(_fit_company, HAZARD_FIT_SCHEMA)


ship_by_value(sys.modules[__name__])

"""Monte-Carlo simulation of operating plans, many runs of every company at once.

A run follows numbers of customers, not customers: those who joined in one
month with one segment leave by one probability, so a binomial draw stands for
all of them. Runs are dealt in batches over the cluster, and a month's range
comes from one figure per run.
"""

from __future__ import annotations

import datetime as dt
import sys

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from revplan.functions.shipping import ship_by_value
from revplan.operators.churn import DAYS_PER_MONTH, MONTHLY_CHURN
from revplan.operators.contracts import churn_params_by_segment, noise_params, regime_changes
from revplan.operators.workbook import implied_arpu

RUNS = 1000
RUNS_PER_TASK = 250
SEED = 20270101
DEFAULT_ARPU = 1000.0
FIRST_SEGMENT = "smb"
SIMULATED = "company_id bigint, month_end date, run int, customers bigint, mrr double"


def company_assumptions(plan: DataFrame, records: DataFrame, shares: DataFrame) -> DataFrame:
    """All that a company's simulation needs, in one row: plan years, month shares, churn segments and noise."""
    plan = plan.fillna(0.0, ["customers_end"])
    first = F.min("fiscal_year").over(Window.partitionBy("company_id"))
    years = plan.join(implied_arpu(plan, first), ["company_id", "fiscal_year"]).join(
        regime_changes(plan).select("company_id", "fiscal_year", F.lit(True).alias("reprices")), ["company_id", "fiscal_year"], "left")
    year = F.struct("fiscal_year", "customers_end", F.coalesce("arpu", F.lit(DEFAULT_ARPU)).alias("arpu"),
                    F.coalesce("reprices", F.lit(False)).alias("reprices"))
    churn = churn_params_by_segment(records.where("section = 'exp_churn'"))
    segment = F.struct("seg_key", F.coalesce("base_multiplier", F.lit(1.0)).alias("multiplier"),
                       F.coalesce("tenure_decay_beta", F.lit(0.1)).alias("decay"))
    return years.groupBy("company_id").agg(F.array_sort(F.collect_list(year)).alias("years")).join(
        shares.groupBy("company_id").agg(F.array_sort(F.collect_list(F.struct("month", "share"))).alias("shares")), "company_id").join(
        churn.groupBy("company_id").agg(F.array_sort(F.collect_list(segment)).alias("segments")), "company_id", "left").join(
        noise_params(records.where("section = 'exp_noise'"), plan), "company_id")


def simulate_company(company: pd.Series, first_run: int, runs: int, seed: int) -> pd.DataFrame:
    """Customers and MRR of ``runs`` runs at the end of every plan month."""
    draw = np.random.default_rng([seed, int(company["company_id"]) & (2**63 - 1), first_run])
    segments = {s["seg_key"]: (s["multiplier"], s["decay"]) for s in (company["segments"] if company["segments"] is not None else [])}
    joins_by = list(segments) or [FIRST_SEGMENT]
    names = list(dict.fromkeys([FIRST_SEGMENT, *joins_by]))
    multiplier, decay = np.array([segments.get(name, (1.0, 0.1)) for name in names]).T
    chance = np.array([name in joins_by for name in names]) / len(joins_by)
    years, share = company["years"], [s["share"] for s in company["shares"]]

    # Groups who joined together: their day, price and numbers by run and segment.
    days, price = np.zeros((2, 1 + 12 * len(years)))
    there = np.zeros((len(days), runs, len(names)), np.int64)
    days[0], price[0] = dt.date(years[0]["fiscal_year"] - 1, 1, 1).toordinal(), years[0]["arpu"]
    there[0, :, 0] = int(years[0]["customers_end"])
    customers, noise, groups = there[0].sum(axis=1), np.zeros(runs), 1
    ends, counts, revenue = [], [], []
    for year in years:
        if year["reprices"]:
            price[:groups] = year["arpu"]
        for month in range(1, 13):
            first = dt.date(year["fiscal_year"], month, 1)
            target = np.maximum(0.0, (year["customers_end"] - customers) * share[month - 1] + customers * MONTHLY_CHURN)
            noise = company["new_customers_rho"] * noise + draw.normal(0.0, company["new_customers_sigma"], runs)
            there[groups] = draw.multinomial(draw.poisson(target * np.exp(noise)), chance)
            days[groups], price[groups] = first.toordinal(), year["arpu"]
            groups += 1
            tenure = np.maximum(1.0, (first.toordinal() - days[:groups]) / DAYS_PER_MONTH)
            leaves = np.minimum(1.0, MONTHLY_CHURN * multiplier * tenure[:, None] ** -decay)
            there[:groups] -= draw.binomial(there[:groups], leaves[:, None, :])
            held = there[:groups] @ np.ones(len(names))
            customers = held.sum(axis=0).astype(np.int64)
            ends.append((pd.Timestamp(first) + pd.offsets.MonthEnd(0)).date())
            counts.append(customers)
            revenue.append(total_mrr(held, price[:groups], company["arpu_sigma"], draw))
    return pd.DataFrame({
        "company_id": company["company_id"], "month_end": np.repeat(np.array(ends, object), runs),
        "run": np.tile(first_run + np.arange(runs), len(ends)), "customers": np.concatenate(counts), "mrr": np.concatenate(revenue)})


def total_mrr(customers: np.ndarray, price: np.ndarray, sigma: float, draw: np.random.Generator) -> np.ndarray:
    """Summed lognormal MRR of each run, ``customers`` by group and run, each group around its price.

    The sum is drawn as a lognormal of the same mean and variance, which is
    exact for one customer and very close for more.
    """
    mean = price @ customers
    variance = (price**2 @ customers) * np.expm1(sigma**2)
    spread = np.log1p(np.divide(variance, mean**2, out=np.zeros_like(mean), where=mean > 0))
    return mean * np.exp(draw.normal(0.0, 1.0, len(mean)) * np.sqrt(spread) - spread / 2)


def plan_simulation(assumptions: DataFrame, runs: int = RUNS, seed: int = SEED) -> DataFrame:
    """Mean customers and the 10th, 50th and 90th percentile of MRR per company and plan month; equal seeds give equal rows."""

    def simulate(batch: pd.DataFrame) -> pd.DataFrame:
        first = int(batch["first_run"].iloc[0])
        return simulate_company(batch.iloc[0], first, min(RUNS_PER_TASK, runs - first), seed)

    batches = assumptions.withColumn("first_run", F.explode(F.sequence(F.lit(0), F.lit(runs - 1), F.lit(RUNS_PER_TASK))))
    # The assumptions are few bytes but much work. A given number of partitions keeps Spark from merging them into a task or two.
    partitions = int(assumptions.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    batches = batches.repartition(partitions, "company_id", "first_run")
    simulated = batches.groupBy("company_id", "first_run").applyInPandas(simulate, SIMULATED)
    return simulated.groupBy("company_id", "month_end").agg(
        F.avg("customers").alias("mean_customers"),
        *[F.percentile("mrr", F.lit(level / 100)).alias(f"mrr_p{level}") for level in (10, 50, 90)])


ship_by_value(sys.modules[__name__])

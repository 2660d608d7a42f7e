"""Customer acquisition: signups, targets, pacing, arrivals and price scores.

Signups are de-duplicated by ``signup_id`` (re-deliveries carry equal values).
Numbering customers in arrival order is done in two levels so no single task
sorts one company's whole history: per company and UTC day a count, a running
offset over the days (one small row per day), then a row number inside each
company-day.
"""

from __future__ import annotations

import math
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from revplan.operators.churn import MONTHLY_CHURN
from revplan.operators.ledger import running_totals
from revplan.operators.staging import current_subscriptions, lenient_subscriptions
from revplan.functions.dates import is_valid_iso_date, month_index, parse_iso_date
from revplan.functions.joins import join_dimension
from revplan.functions.segments import normalise_segment
from revplan.operators.workbook import implied_arpu
from revplan.sinks.tables import shared_root

FIRST_CUSTOMER_NUMBER = 1001
ARRIVAL_SPAN = ("2023-01-01", "2028-12-31")
PRICE_SIGMA = 0.05
CHURN_ALLOWANCE = 0.15
# Last live month of a subscription without an end; the month after it still is a number.
NO_LAST_MONTH = 2**31 - 2


SIGNUP_COLUMNS = ["signup_id", "company_id", "signup_ts", "segment", "channel_id", "plan_id", "mrr", "received_at"]


def first_delivery_order() -> Column:
    """Order of deliveries of one signup_id: earliest arrival first, then by values."""
    return F.struct("received_at", "signup_ts", "company_id", "segment", "channel_id", "plan_id", "mrr")


def unique_signups(signups: DataFrame) -> DataFrame:
    """One row per signup_id: its first delivery, with its UTC event day.

    Re-deliveries normally repeat the values; should they differ, the earliest
    arrival counts, so batch and streaming runs agree whatever the batching.
    """
    others = [c for c in SIGNUP_COLUMNS if c != "signup_id"]
    first = signups.groupBy("signup_id").agg(F.min_by(F.struct(*others), first_delivery_order()).alias("_r"))
    return first.select("signup_id", *[F.col(f"_r.{c}").alias(c) for c in others]).withColumn(
        "day", F.to_date("signup_ts")
    )


def onboard_signups(signups: DataFrame) -> DataFrame:
    """Customer numbers 1001, 1002, ... per company in (signup_ts, signup_id) order.

    A global sort range-partitions the signups on (company, time, id), so a
    company or a day holding a large share of all signups is split over many
    tasks instead of landing in one window partition. Each row's number is its
    position inside its sorted partition plus the count of the company's rows
    in earlier partitions, taken from a small (company, partition) count table.
    The positioned rows are checkpointed to the shared folder first, so the
    counts and the positions come from one fixed layout, also when a lost
    executor's work is recomputed.
    """
    s = unique_signups(signups)
    shared_root(s.sparkSession)
    placed = (
        s.orderBy("company_id", "signup_ts", "signup_id")
        .withColumn("_part", F.spark_partition_id())
        .withColumn("_pos", F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    per_part = placed.groupBy("company_id", "_part").agg(
        F.count(F.lit(1)).alias("n"), F.min("_pos").alias("_first_pos")
    )
    w_parts = Window.partitionBy("company_id").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_part.select(
        "company_id", "_part", "_first_pos", F.coalesce(F.sum("n").over(w_parts), F.lit(0)).alias("offset")
    )
    same = (placed["_part"] == offsets["_part"]) & placed["company_id"].eqNullSafe(offsets["company_id"])
    numbered = placed.join(offsets, same).select(
        placed["*"], offsets["offset"], (placed["_pos"] - offsets["_first_pos"] + 1).alias("_rn")
    )
    cid = (F.lit(FIRST_CUSTOMER_NUMBER - 1) + F.col("offset") + F.col("_rn")).cast("long")
    return numbered.select(
        "company_id",
        cid.alias("customer_id"),
        "signup_id",
        F.col("day").alias("acquisition_date"),
        normalise_segment(F.col("segment")).alias("segment"),
        F.concat(F.lit("sub_"), cid.cast("string")).alias("subscription_id"),
        "mrr",
        F.lit(None).cast("date").alias("end_date"),
    )


def opening_days(plan: DataFrame, months: Iterable[int] = range(1, 13)) -> DataFrame:
    """Per company, the days before the given months of its own plan years start, as an array ``days``."""
    first = F.make_date("fiscal_year", "month", F.lit(1))
    return plan.withColumn("month", F.explode(F.array(*[F.lit(m) for m in months]))).groupBy("company_id").agg(
        F.collect_set(F.date_sub(first, 1)).alias("days"))


def opening_customers(raw_subs: DataFrame, days: DataFrame) -> DataFrame:
    """Distinct live customers per company on the days its plan asks for (see :func:`opening_days`).

    These days end a month, so a subscription is followed by the numbers of the
    first and last month at whose end it is live. Months in which a customer is
    already live through an earlier row are cut off; what is left is added up
    by company, and only these sums meet the days.
    """
    # Prices don't matter here. Left empty, they are neither read nor sorted and moved with each row.
    unpriced = raw_subs.withColumns({"mrr": F.lit(None).cast("double"), "currency": F.lit(None).cast("string")})
    subs = lenient_subscriptions(unpriced)
    last = F.coalesce(month_index("end_date") - 1, F.lit(NO_LAST_MONTH))
    spans = subs.select("company_id", "customer_id", month_index("start_date").alias("first"), last.alias("last")).where("first <= last")
    # Of rows that begin in one month the longest says it all, which leaves a reseller's seats a row a month.
    longest = spans.groupBy("company_id", "customer_id", "first").agg(F.max("last").alias("last"))
    earlier = Window.partitionBy("company_id", "customer_id").orderBy("first").rowsBetween(Window.unboundedPreceding, -1)
    apart = longest.withColumn("first", F.greatest("first", F.max("last").over(earlier) + 1)).where("first <= last")
    customers = running_totals(apart.select(
        "company_id", "first", "last", F.lit(1).cast("long").alias("live"), F.lit(0).alias("priced"), F.lit(0).alias("mrr")), ["company_id"])
    asked = F.filter("days", lambda day: month_index(day).between(F.col("first"), F.col("last")))
    return join_dimension(customers, days, "company_id", "inner").select(
        "company_id", F.explode(asked).alias("month_end"), F.col("live").alias("opening"))


def annual_acquisition_goal(plan: DataFrame, openings: DataFrame) -> DataFrame:
    """Gross additions per plan year: close - opening + churn allowance on opening."""
    p = plan.select(
        "company_id", "fiscal_year", "customers_end",
        F.make_date(F.col("fiscal_year") - 1, F.lit(12), F.lit(31)).alias("month_end"),
    )
    j = p.join(openings, ["company_id", "month_end"], "left")
    opening = F.coalesce("opening", F.lit(0)).cast("long")
    goal = F.greatest(F.lit(0.0), F.col("customers_end") - opening + opening * CHURN_ALLOWANCE)
    return j.select(
        "company_id", F.col("fiscal_year").cast("int").alias("fiscal_year"), opening.alias("opening"),
        F.when(F.col("customers_end").isNotNull(), goal).alias("goal"),
    )


def monthly_pacing(plan: DataFrame, openings: DataFrame, shares: DataFrame) -> DataFrame:
    """Gross additions per plan month from the opening count and seasonality."""
    p = plan.select(
        "company_id", "fiscal_year", "customers_end", F.explode(F.sequence(F.lit(1), F.lit(12))).alias("month")
    ).withColumn(
        "month_end", F.date_sub(F.make_date(F.col("fiscal_year"), F.col("month"), F.lit(1)), 1)
    )
    j = p.join(openings, ["company_id", "month_end"], "left").join(
        shares.select("company_id", "month", "share"), ["company_id", "month"], "left"
    )
    opening = F.coalesce("opening", F.lit(0)).cast("long")
    target = F.greatest(
        F.lit(0.0), (F.col("customers_end") - opening) * F.col("share") + opening * F.lit(MONTHLY_CHURN)
    )
    return j.select(
        "company_id", F.col("fiscal_year").cast("int").alias("fiscal_year"), F.col("month").cast("int").alias("month"),
        opening.alias("opening"), target.alias("target"),
    )


def daily_quota(pacing: DataFrame) -> DataFrame:
    """Each monthly target spread evenly over the real days of its month."""
    first = F.make_date(F.col("fiscal_year"), F.col("month"), F.lit(1))
    days = pacing.select(
        "company_id", "target",
        F.dayofmonth(F.last_day(first)).alias("n_days"),
        F.explode(F.sequence(first, F.last_day(first))).alias("day"),
    )
    return days.select("company_id", "day", (F.col("target") / F.col("n_days")).alias("quota"))


def log_factorial(k: Column) -> Column:
    """ln k! by Stirling's series, taken eight places on, where four terms are exact to about 1e-12."""
    z = k + F.lit(9.0)
    series = 1 / (12 * z) - 1 / (360 * F.pow(z, 3)) + 1 / (1260 * F.pow(z, 5)) - 1 / (1680 * F.pow(z, 7))
    further = F.lit(1.0)
    for step in range(1, 9):
        further = further * (k + step)
    return (z - 0.5) * F.log(z) - z + math.log(2 * math.pi) / 2 + series - F.log(further)


def arrival_profile(signups: DataFrame, span: tuple[str, str] = ARRIVAL_SPAN) -> DataFrame:
    """Histogram of daily signup counts with the Poisson probability at their mean.

    Zero days are counted without generating them: a company's zero-day count
    is the span length minus its days with signups.
    """
    lo, hi = span
    n_days = (F.datediff(F.lit(hi).cast("date"), F.lit(lo).cast("date")) + 1).cast("long")
    s = unique_signups(signups).filter(F.col("day").between(F.lit(lo).cast("date"), F.lit(hi).cast("date")))
    daily = s.groupBy("company_id", "day").agg(F.count(F.lit(1)).alias("k"))
    hist = daily.groupBy("company_id", "k").agg(F.count(F.lit(1)).alias("days"))
    per_company = daily.groupBy("company_id").agg(
        F.sum("k").alias("total"), F.count(F.lit(1)).alias("busy_days")
    ).withColumn("mean", F.col("total") / n_days)
    zeros = per_company.filter(F.col("busy_days") < n_days).select(
        "company_id", F.lit(0).cast("long").alias("k"), (n_days - F.col("busy_days")).alias("days")
    )
    allk = hist.unionByName(zeros).join(per_company.select("company_id", "mean"), "company_id")
    logp = -F.col("mean") + F.col("k") * F.log("mean") - log_factorial(F.col("k"))
    return allk.select(
        "company_id", F.col("k").cast("long").alias("k"), F.col("days").cast("long").alias("days"), "mean",
        F.exp(logp).alias("poisson_prob"),
    )


def demand_momentum(signups: DataFrame, weights: DataFrame) -> DataFrame:
    """AR(1) persistence and size of log demand deviations from seasonal targets.

    A company whose earlier months never deviate has no persistence to
    measure: its ``rho`` and ``sigma`` are NULL.
    """
    s = unique_signups(signups)
    monthly = s.groupBy(
        "company_id", F.year("day").alias("year"), F.month("day").alias("month")
    ).agg(F.count(F.lit(1)).alias("actual"))
    w_year = Window.partitionBy("company_id", "year")
    monthly = monthly.withColumn("year_total", F.sum("actual").over(w_year))
    wsum = weights.groupBy("company_id").agg(F.sum("weight").alias("wsum"))
    j = monthly.join(weights, ["company_id", "month"], "left").join(wsum, "company_id", "left")
    weight = F.coalesce("weight", F.lit(1.0))
    total_w = F.coalesce("wsum", F.lit(12.0))
    target = F.try_divide(F.col("year_total") * weight, total_w)
    e = j.select(
        "company_id", (F.col("year") * 12 + F.col("month") - 1).alias("idx"),
        F.when((F.col("actual") > 0) & (target > 0), F.log(F.try_divide(F.col("actual"), target))).alias("e"),
    ).filter(F.col("e").isNotNull())
    w = Window.partitionBy("company_id").orderBy("idx")
    prev = F.lag(F.struct("idx", "e")).over(w)
    pairs = e.withColumn("_p", prev).filter(F.col("_p.idx") == F.col("idx") - 1).select(
        "company_id", "e", F.col("_p.e").alias("prev")
    )
    stats = pairs.groupBy("company_id").agg(
        F.count(F.lit(1)).alias("pairs"),
        F.sum(F.col("e") * F.col("prev")).alias("sxy"),
        F.sum(F.col("prev") * F.col("prev")).alias("sxx"),
        F.sum(F.col("e") * F.col("e")).alias("syy"),
    )
    rho = F.try_divide("sxy", "sxx")
    # mean of (e - rho prev)^2 expanded over the three sums.
    mse = (F.col("syy") - 2 * rho * F.col("sxy") + rho * rho * F.col("sxx")) / F.col("pairs")
    return stats.select(
        "company_id", F.col("pairs").cast("long").alias("pairs"), rho.alias("rho"),
        F.when(mse.isNotNull(), F.sqrt(F.greatest(mse, F.lit(0.0)))).alias("sigma"),
    )


def price_score(raw_subs: DataFrame, plan: DataFrame, sigma: float = PRICE_SIGMA) -> DataFrame:
    """Lognormal score of each subscription's MRR around its start year's ARPU."""
    cur = current_subscriptions(raw_subs).filter(is_valid_iso_date("start_date"))
    rows = cur.select(
        "subscription_id", "company_id", "mrr",
        F.year(parse_iso_date("start_date")).alias("fiscal_year"),
    )
    arpu = implied_arpu(plan)
    j = join_dimension(rows, arpu, ["company_id", "fiscal_year"], "left")
    ok = (F.col("mrr") > 0) & (F.col("arpu") > 0)
    mu = F.log("arpu") - F.lit(sigma * sigma / 2)
    z = (F.log("mrr") - mu) / F.lit(sigma)
    density = F.exp(-z * z / 2) / (F.col("mrr") * F.lit(sigma * math.sqrt(2 * math.pi)))
    return j.select(
        "subscription_id", "company_id", "arpu",
        F.when(ok, z).alias("z"), F.when(ok, density).alias("density"),
    )

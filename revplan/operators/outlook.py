"""Outlook: the customer base of today carried forward under other churn, acquisition and prices.

Customers who started in one month and leave at one rate share their future,
so only groups of them are carried forward: a few per company and month of the
past, however many customers there are. Figures are expected values.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from revplan.functions.dates import month_end_of_index, month_index
from revplan.functions.joins import join_dimension
from revplan.operators.churn import MONTHLY_CHURN
from revplan.operators.ledger import as_spans

LEVERS = (80, 100, 120)
START = "2026-12-31"
MONTHS_AHEAD = 24
# What customers without known churn parameters leave by.
DEFAULT_MULTIPLIER, DEFAULT_DECAY = 1.0, 0.1


def survival(month: Column, churn: Column) -> Column:
    """Share of a group still there at ``month``: the product of staying in every month since it ``entered``."""
    def leaves(at: Column) -> Column:
        tenure = (at - F.col("cohort")).cast("double")
        return F.least(F.lit(1.0), churn * MONTHLY_CHURN * F.col("base_multiplier") * F.pow(tenure, -F.col("tenure_decay_beta")))

    past = F.when(month > F.col("entered"), F.sequence(F.col("entered") + 1, month)).otherwise(F.array().cast("array<int>"))
    return F.aggregate(past, F.lit(1.0), lambda left, at: left * (1 - leaves(at)))


def what_if_outlook(customer_months: DataFrame, params: DataFrame, plan: DataFrame, start: str = START,
                    months: int = MONTHS_AHEAD) -> DataFrame:
    """Customers, MRR, ARR and value per company and month-end for each combination of levers (in percent).

    ``customer_months`` has the MRR of each live customer by month-end, or by
    stretches of months, and ``params`` the churn parameters by customer. Each month gains as many
    customers, and as much MRR, as started in that calendar month of the year
    before ``start``.
    """
    now = month_index(F.lit(start).cast("date"))
    customer = Window.partitionBy("company_id", "customer_id")
    seen = as_spans(customer_months).select("company_id", "customer_id", "mrr", "first", "last", F.min("first").over(customer).alias("cohort"))
    live = seen.where(now.between(F.col("first"), F.col("last"))).join(
        params.select("customer_id", "base_multiplier", "tenure_decay_beta"), "customer_id", "left")
    base = live.groupBy(
        "company_id", "cohort", F.coalesce("base_multiplier", F.lit(DEFAULT_MULTIPLIER)).alias("base_multiplier"),
        F.coalesce("tenure_decay_beta", F.lit(DEFAULT_DECAY)).alias("tenure_decay_beta")).agg(
        F.count("*").alias("customers"), F.sum("mrr").cast("double").alias("mrr")).select("*", now.alias("entered"), F.lit(False).alias("gained"))
    started = seen.where((F.col("first") == F.col("cohort")) & F.col("first").between(now - 11, now)).groupBy(
        "company_id", F.col("first").alias("month")).agg(
        F.count("*").alias("customers"), F.sum("mrr").cast("double").alias("mrr"))
    coming = started.withColumn("entered", F.explode(F.sequence(F.col("month") + 12, now + months, F.lit(12)))).select(
        "company_id", F.col("entered").alias("cohort"), F.lit(DEFAULT_MULTIPLIER).alias("base_multiplier"),
        F.lit(DEFAULT_DECAY).alias("tenure_decay_beta"), "customers", "mrr", "entered", F.lit(True).alias("gained"))

    groups = base.unionByName(coming)
    # An empty group from the start, so that months before a company's first customer have their row.
    nobody = groups.groupBy("company_id").agg(F.lit(0).cast("long").alias("customers"), F.lit(0.0).alias("mrr")).select(
        "*", (now - 1).alias("cohort"), F.lit(DEFAULT_MULTIPLIER).alias("base_multiplier"), F.lit(DEFAULT_DECAY).alias("tenure_decay_beta"),
        now.alias("entered"), F.lit(False).alias("gained"))
    levers = F.array(*map(F.lit, LEVERS))
    future = groups.unionByName(nobody).withColumn("churn", F.explode(levers)).withColumn(
        "month", F.explode(F.sequence(F.greatest(F.col("entered"), now + 1), now + months)))
    left = future.withColumn("left", survival(F.col("month"), F.col("churn") / 100))

    def total(value: str, gained: bool) -> Column:
        return F.sum(F.when(F.col("gained") == gained, F.col(value) * F.col("left")).otherwise(0.0))

    sums = left.groupBy("company_id", "churn", "month").agg(*[
        total(value, gained).alias(f"{value}_{gained}".lower()) for value in ("customers", "mrr") for gained in (False, True)])
    rows = sums.withColumn("acquisition", F.explode(levers)).withColumn("price", F.explode(levers))
    more = F.col("acquisition") / 100
    rows = rows.select(
        "company_id", "churn", "acquisition", "price", month_end_of_index("month").alias("month_end"),
        (F.col("customers_false") + more * F.col("customers_true")).alias("customers"),
        ((F.col("mrr_false") + more * F.col("mrr_true")) * F.col("price") / 100).alias("mrr"))
    rows = rows.withColumn("arr", F.col("mrr") * 12).withColumn("fiscal_year", F.year("month_end"))
    valued = join_dimension(rows, plan.select("company_id", "fiscal_year", "ev_multiple"), ["company_id", "fiscal_year"])
    return valued.select("company_id", "churn", "acquisition", "price", "month_end", "customers", "mrr", "arr",
                         (F.col("arr") * F.col("ev_multiple")).alias("valuation_ev"))

"""Customer cohorts: how many customers of a starting month stay, and what they pay later."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from revplan.functions.dates import month_end_of_index
from revplan.operators.churn import close_at_churn
from revplan.operators.ledger import SPAN_LAST_MONTH_END, collapse_seats, customer_stretches, live_spans

COHORTS_FROM = "2023-01-31"


def paying_stretches(subs: DataFrame, churn_events: DataFrame) -> DataFrame:
    """Stretches of months in which a customer's MRR stays the same, open rows ending at its cancellation."""
    return customer_stretches(live_spans(close_at_churn(collapse_seats(subs), churn_events), COHORTS_FROM))


def customer_months(subs: DataFrame, churn_events: DataFrame) -> DataFrame:
    """MRR of every customer at each month-end it is live, open rows ending at its cancellation."""
    months = F.explode(F.sequence("first", "last")).alias("month")
    return paying_stretches(subs, churn_events).select("company_id", "customer_id", "mrr", months).select(
        "company_id", "customer_id", month_end_of_index("month").alias("month_end"), "mrr")


def cohort_retention(subs: DataFrame, churn_events: DataFrame) -> DataFrame:
    """Customers and MRR of each company's cohorts, from their first month-end to the end of the span.

    A customer belongs to the cohort of its first live month-end. Months in
    which nobody of a cohort is left have 0 customers. Customers are placed
    before their months are expanded, so no task sorts or holds these, and only
    a cohort's sums meet in one group.
    """
    customer = Window.partitionBy("company_id", "customer_id")
    start = F.min(F.struct("first", "mrr")).over(customer)
    placed = paying_stretches(subs, churn_events).select("company_id", "first", "last", "mrr", start.alias("start")).select(
        "company_id", "mrr", F.least("mrr", "start.mrr").alias("kept_mrr"), F.col("start.first").alias("cohort"),
        F.explode(F.sequence("first", "last")).alias("month"))
    sums = placed.groupBy("company_id", "cohort", "month").agg(
        F.count("*").alias("customers"), F.sum("mrr").alias("mrr"), F.sum("kept_mrr").alias("kept_mrr")).withColumns(
        {"cohort": month_end_of_index("cohort"), "month_end": month_end_of_index("month")})
    by_month = F.map_from_entries(F.collect_list(F.struct("month_end", F.struct("customers", "mrr", "kept_mrr"))))
    cohorts = sums.groupBy("company_id", "cohort").agg(by_month.alias("months"))
    first_days = F.sequence(F.trunc("cohort", "month"), F.lit(SPAN_LAST_MONTH_END).cast("date"), F.expr("interval 1 month"))
    rows = cohorts.withColumn("month_end", F.explode(F.transform(first_days, F.last_day)))
    now, own = F.col("months")[F.col("month_end")], F.col("months")[F.col("cohort")]

    def amount(value):
        return F.coalesce(value.cast("double"), F.lit(0.0))

    rows = rows.select(
        "company_id", "cohort", "month_end", own["customers"].alias("cohort_customers"),
        F.coalesce(now["customers"], F.lit(0)).cast("long").alias("customers"), amount(own["mrr"]).alias("cohort_mrr"),
        amount(now["mrr"]).alias("mrr"), amount(now["kept_mrr"]).alias("kept_mrr"))
    return rows.select(
        "*", (F.col("customers") / F.col("cohort_customers")).alias("customer_retention"),
        F.try_divide("mrr", "cohort_mrr").alias("net_retention"), F.try_divide("kept_mrr", "cohort_mrr").alias("gross_retention"))


def unit_economics(subs: DataFrame, churn_events: DataFrame, plan: DataFrame) -> DataFrame:
    """What a new customer costs, earns and is worth, per company and plan year with live customers.

    Customers are observed; marketing spend and gross margin come from the
    plan. A ratio is null where an input is null or its divisor is 0.
    """
    customer = Window.partitionBy("company_id", "customer_id").orderBy("first")
    seen = paying_stretches(subs, churn_events).select(
        "company_id", "first", "last", "mrr", (F.row_number().over(customer) == 1).cast("long").alias("starts"),
        (~F.lead("first").over(customer).eqNullSafe(F.col("last") + 1)).cast("long").alias("leaves"))
    # A stretch counts in its first month and in the month after its last one, whatever its length.
    none, one, money = F.lit(0).cast("long"), F.lit(1).cast("long"), F.col("mrr").cast("decimal(38,8)")
    begins = F.struct(F.col("first").alias("month"), one.alias("live"), money.alias("mrr"), F.col("starts").alias("new"), none.alias("lost"))
    ends = F.struct((F.col("last") + 1).alias("month"), (-one).alias("live"), (-money).alias("mrr"), none.alias("new"), F.col("leaves").alias("lost"))
    steps = seen.select("company_id", F.inline(F.array(begins, ends))).groupBy("company_id", "month").agg(
        *[F.sum(c).alias(c) for c in ("live", "mrr", "new", "lost")])
    history = Window.partitionBy("company_id").orderBy("month")
    totals = steps.select(
        "company_id", "new", "lost", F.col("month").alias("first"), *[F.sum(c).over(history).alias(c) for c in ("live", "mrr")],
        F.coalesce(F.lead("month").over(history) - 1, "month").alias("last"))
    months = totals.withColumn("month", F.explode(F.sequence("first", "last")))
    # A month's customers count in its own year, and as those at risk in the year of the month after it.
    changes = [F.when(F.col("month") == F.col("first"), F.col(c)).otherwise(0).alias(c) for c in ("new", "lost")]
    own = F.struct(F.year(month_end_of_index("month")).alias("fiscal_year"), "live", "mrr", none.alias("at_risk"), *changes)
    after = F.struct(F.year(month_end_of_index(F.col("month") + 1)).alias("fiscal_year"), none.alias("live"),
                     F.lit(0).cast("decimal(38,8)").alias("mrr"), F.col("live").alias("at_risk"), none.alias("new"), none.alias("lost"))
    years = months.select("company_id", F.inline(F.array(own, after)))
    years = years.groupBy("company_id", "fiscal_year").agg(*[F.sum(c).alias(c) for c in ("live", "mrr", "new", "at_risk", "lost")])
    planned = plan.where(F.col("fiscal_year").between(2024, 2028)).select("company_id", "fiscal_year", "marketing_spend", "gross_margin")
    rows = years.where("live > 0").join(planned, ["company_id", "fiscal_year"]).select(
        "company_id", "fiscal_year", F.col("new").alias("new_customers"), F.col("lost").alias("lost_customers"),
        F.try_divide("lost", "at_risk").alias("churn_rate"), F.try_divide(F.col("mrr").cast("double"), "live").alias("arpu"),
        F.try_divide("marketing_spend", "new").alias("cac"), "gross_margin")
    earned = F.col("arpu") * F.col("gross_margin")
    return rows.select("*", F.try_divide("cac", earned).alias("payback_months"),
                       F.try_divide(earned, "churn_rate").alias("lifetime_value")).drop("gross_margin")

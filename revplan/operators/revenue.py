"""Revenue seen customer by customer: day-exact history, doubtful ledger rows and the gap to plan."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from revplan.functions.dates import month_end_of_index, month_index
from revplan.operators.acquisition import CHURN_ALLOWANCE
from revplan.operators.churn import close_at_churn, earliest_churn
from revplan.operators.ledger import MONEY_SUM_TYPE, SPAN_FIRST_MONTH_END, SPAN_LAST_MONTH_END, as_spans

# Findings on a ledger row, the gravest first; a row has the first that applies.
FINDINGS = ("cancelled", "unknown_customer", "superseded", "bad_price", "sound")
# Months whose bits fit one number.
ERA = 60
SUCCESSOR_ID = r"^(.*)_[0-9]{4}$"


def customer_revenue_history(subs: DataFrame, churn_events: DataFrame) -> DataFrame:
    """Stretches of time over which a customer's live subscriptions stay the same, with their number and MRR.

    Every start and end is a step up or down on its day. Steps of one day are
    added up before they are put in order, so a customer's history is as long
    as its days with changes, however many seats it holds.
    """
    owner = ["company_id", "customer_id"]
    seats = subs.groupBy(*owner, "start_date", "end_date").agg(
        F.count("*").alias("subscriptions"), F.coalesce(F.sum(F.col("mrr").cast(MONEY_SUM_TYPE)), F.lit(0)).alias("mrr"))
    live = close_at_churn(seats, churn_events).where("end_date is null or end_date > start_date")
    steps = live.select(*owner, F.inline(F.array(
        F.struct(F.col("start_date").alias("valid_from"), F.col("subscriptions"), F.col("mrr")),
        F.struct(F.col("end_date").alias("valid_from"), (-F.col("subscriptions")).alias("subscriptions"), (-F.col("mrr")).alias("mrr")),
    ))).where("valid_from is not null")
    days = steps.groupBy(*owner, "valid_from").agg(F.sum("subscriptions").alias("subscriptions"), F.sum("mrr").alias("mrr"))
    history = Window.partitionBy(*owner).orderBy("valid_from")
    return days.select(
        *owner, "valid_from", F.lead("valid_from").over(history).alias("valid_to"),
        F.sum("subscriptions").over(history).alias("subscriptions"),
        F.round(F.sum("mrr").over(history), 2).cast("double").alias("mrr")).where("subscriptions > 0")


def ledger_findings(subs: DataFrame, subscribers: DataFrame, churn_events: DataFrame, first_month_end: str = SPAN_FIRST_MONTH_END,
                    last_month_end: str = SPAN_LAST_MONTH_END) -> DataFrame:
    """Every month-end ledger row with its ``finding``: why its MRR is doubtful, or ``sound``.

    Facts that hold for a whole subscription are joined before it is expanded
    into months. Successors meet their predecessor as the few spans of months
    in which they are live.
    """
    lowest, highest = (month_index(F.lit(day).cast("date")) for day in (first_month_end, last_month_end))
    spans = subs.withColumn("first", F.greatest(month_index("start_date"), lowest)).withColumn(
        "last", F.least(month_index("end_date") - 1, highest)).where("first <= last")
    key = ["company_id", "customer_id", "subscription_id"]
    successors = spans.where(F.col("subscription_id").rlike(SUCCESSOR_ID)).groupBy(
        "company_id", "customer_id", F.regexp_extract("subscription_id", SUCCESSOR_ID, 1).alias("subscription_id")).agg(
        F.collect_set(F.struct("first", "last")).alias("successors"))
    known = subscribers.select("customer_id").distinct().withColumn("known", F.lit(True))
    rows = spans.join(successors, key, "left").join(known, "customer_id", "left").join(earliest_churn(churn_events), "customer_id", "left")
    months = rows.withColumn("month", F.explode(F.sequence("first", "last"))).withColumn("month_end", month_end_of_index("month"))
    replaced = F.exists("successors", lambda span: F.col("month").between(span["first"], span["last"]))
    failed = (F.col("churned_on") <= F.col("month_end"), F.col("known").isNull(), replaced,
              F.col("mrr").isNull() | (F.col("mrr") <= 0), F.lit(True))
    finding = F.coalesce(*[F.when(test, F.lit(name)) for test, name in zip(failed, FINDINGS, strict=True)])
    return months.select("company_id", "month_end", "subscription_id", "customer_id", "mrr", "currency", finding.alias("finding"))


def revenue_assurance(findings: DataFrame) -> DataFrame:
    """Ledger rows, customers and MRR per company, month-end and finding.

    A customer's months under a finding are the bits of one number, so it takes
    a row per finding and five years, and not one per month.
    """
    group, month = ["company_id", "finding", "era"], month_index("month_end")
    rows = findings.select("company_id", "finding", "customer_id", "mrr", month.alias("month"), F.floor(month / ERA).alias("era"))
    sums = rows.groupingSets([[*group, "month"], [*group, "customer_id"]], *group, "month", "customer_id").agg(
        F.grouping("month").alias("customers"), F.count("*").alias("subscriptions"),
        F.coalesce(F.sum(F.col("mrr").cast(MONEY_SUM_TYPE)), F.lit(0)).alias("mrr"),
        F.bit_or(F.expr(f"shiftleft(1L, month % {ERA})")).alias("months"))
    of_customer, begins = F.col("customers") == 1, (F.col("era") * ERA).cast("int")
    at = F.explode(F.when(of_customer, F.sequence(begins, begins + ERA - 1)).otherwise(F.array("month")))
    months = sums.withColumn("at", at).where(~of_customer | F.expr(f"getbit(months, at % {ERA}) = 1"))
    return months.groupBy("company_id", month_end_of_index("at").alias("month_end"), "finding").agg(
        F.sum(F.when(of_customer, 0).otherwise(F.col("subscriptions"))).alias("subscriptions"),
        F.sum(F.col("customers").cast("long")).alias("customers"),
        F.sum(F.when(~of_customer, F.col("mrr"))).cast("double").alias("mrr"))


def plan_gap_drivers(customer_months: DataFrame, plan: DataFrame, first_year: int = 2024, last_year: int = 2028) -> DataFrame:
    """Year-end MRR less planned MRR, split by opening base, customers gained, customers lost and price.

    ``customer_months`` has the MRR of each live customer by month-end, or by
    stretches of months. A plan
    without the year before is taken to open with the customers that were
    there. The four effects add up to the gap.
    """
    # A December is the twelfth month of its year, and months are counted from year 0.
    decembers = F.sequence(F.floor(F.col("first") / 12), F.floor((F.col("last") + 1) / 12) - 1)
    spans = as_spans(customer_months).select("company_id", "customer_id", "mrr", F.when(
        F.floor(F.col("first") / 12) < F.floor((F.col("last") + 1) / 12), decembers).alias("decembers")).where("decembers is not null")
    customer = Window.partitionBy("company_id", "customer_id")
    ends = spans.select("company_id", "mrr", F.flatten(F.collect_list("decembers").over(customer)).alias("all"), F.explode("decembers").alias("year"))
    # A year-end is the close of its own year and the opening of the next.
    here, away = F.lit(1), F.lit(0)
    closing = F.struct(F.col("year").alias("fiscal_year"), away.alias("opening"), here.alias("closing"),
                       (~F.array_contains("all", F.col("year") - 1)).cast("int").alias("gained"), away.alias("lost"), F.col("mrr"))
    opening = F.struct((F.col("year") + 1).alias("fiscal_year"), here.alias("opening"), away.alias("closing"), away.alias("gained"),
                       (~F.array_contains("all", F.col("year") + 1)).cast("int").alias("lost"), F.lit(0).cast("decimal(38,8)").alias("mrr"))
    actual = ends.select("company_id", F.inline(F.array(closing, opening))).groupBy("company_id", "fiscal_year").agg(
        *[F.sum(c).alias(c) for c in ("opening", "closing", "gained", "lost")], F.sum("mrr").cast("double").alias("actual_mrr"))

    before = plan.select("company_id", (F.col("fiscal_year") + 1).alias("fiscal_year"), F.struct("customers_end").alias("before"))
    years = plan.where(F.col("fiscal_year").between(first_year, last_year)).join(before, ["company_id", "fiscal_year"], "left")
    rows = years.join(actual, ["company_id", "fiscal_year"], "left").fillna(0, ["opening", "closing", "gained", "lost", "actual_mrr"])
    rows = rows.withColumn("planned_mrr", F.col("revenue_target") / 12).withColumn(
        "unit", F.try_divide("planned_mrr", "customers_end")).withColumn(
        "planned_opening", F.when(F.col("before").isNotNull(), F.col("before.customers_end")).otherwise(F.col("opening"))).withColumn(
        "planned_lost", CHURN_ALLOWANCE * F.col("planned_opening"))
    planned_gained = F.col("customers_end") - F.col("planned_opening") + F.col("planned_lost")
    return rows.select(
        "company_id", F.col("fiscal_year").cast("int").alias("fiscal_year"), "actual_mrr", "planned_mrr",
        ((F.col("opening") - F.col("planned_opening")) * F.col("unit")).alias("opening_effect"),
        ((F.col("gained") - planned_gained) * F.col("unit")).alias("gained_effect"),
        ((F.col("planned_lost") - F.col("lost")) * F.col("unit")).alias("lost_effect"),
        (F.col("actual_mrr") - F.col("unit") * F.col("closing")).alias("price_effect"))

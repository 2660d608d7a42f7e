"""Month-end close: what was known of a month when it closed, beside what is known today.

A delivered version of a subscription counts from the first month that closes
after it arrives until the next version takes over. Each version is therefore
expanded only into the months it was reported for, and the whole history of
closings comes from one pass over the feed instead of one snapshot per month.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from revplan.functions.dates import is_valid_iso_date, month_index, parse_iso_date
from revplan.operators.ledger import SPAN_FIRST_MONTH_END, SPAN_LAST_MONTH_END, monthly_snapshot

GRACE_DAYS = 5
VERSION_COLUMNS = ["customer_id", "company_id", "start_date", "end_date", "mrr"]


def subscription_versions(raw_subs: DataFrame, grace: int = GRACE_DAYS) -> DataFrame:
    """Versions of each subscription that some closing relied on.

    ``row`` is the version, ``known`` and ``until`` the month numbers between
    which (the last one not included) closings used it, and ``final`` the
    version of today. Of all rows that arrive between two closings only the
    latest stays, picked before the shuffle, so a subscription has at most one
    version a month however often it was delivered.
    """
    closes = month_index(F.date_sub(F.to_date("ingested_at"), grace))
    kept = raw_subs.groupBy("subscription_id", closes.alias("known")).agg(
        F.max_by(F.struct(*VERSION_COLUMNS), "ingested_at").alias("row"))
    history = Window.partitionBy("subscription_id").orderBy("known")
    return kept.select("subscription_id", "row", "known", F.lead("known").over(history).alias("until"),
                       F.last("row").over(history.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)).alias("final"))


def live_months(row: Column, first: Column, last: Column) -> tuple[Column, Column]:
    """First and last month number at whose end a version is live, within ``first`` and ``last``; null if it never is."""
    start, end = row["start_date"], row["end_date"]
    usable = is_valid_iso_date(start) & (end.isNull() | is_valid_iso_date(end))
    begin = F.greatest(month_index(parse_iso_date(start)), first)
    return F.when(usable, begin), F.least(month_index(parse_iso_date(end)) - 1, last)


def compare_closings(raw_subs: DataFrame, grace: int = GRACE_DAYS, first_month_end: str = SPAN_FIRST_MONTH_END,
                     last_month_end: str = SPAN_LAST_MONTH_END) -> DataFrame:
    """Customers and MRR of each company and month-end as reported at its close and as known today.

    ``changed_subscriptions`` counts subscriptions that are live on one side
    only, or on both at another price.
    """
    versions = subscription_versions(raw_subs, grace)
    lowest, highest = (month_index(F.lit(day).cast("date")) for day in (first_month_end, last_month_end))
    row, final = F.col("row"), F.col("final")
    begin, end = live_months(row, F.greatest("known", lowest), F.least(F.col("until") - 1, highest))
    final_begin, final_end = live_months(final, lowest, highest)

    def span(side: str, version: Column, customer: Column, amount: Column, first: Column, last: Column) -> Column:
        return F.struct(version["company_id"].alias("company_id"), F.lit(side).alias("side"), customer.alias("customer_id"),
                        amount.cast("double").alias("mrr"), first.alias("first"), last.alias("last"))

    # Changed are all reported and all present rows, less one for each that is on both sides and one for each equal pair.
    # Their number is added up like MRR, under no customer.
    nobody, today = F.lit(None).cast("bigint"), F.when(F.col("until").isNull(), final_end)
    on_both = begin.isNotNull() & final_begin.isNotNull() & row["company_id"].eqNullSafe(final["company_id"])
    twice = F.when(row["mrr"].eqNullSafe(final["mrr"]), -2).otherwise(-1)
    spans = versions.select(F.inline(F.array(
        span("reported", row, row["customer_id"], row["mrr"], begin, end),
        span("final", final, final["customer_id"], final["mrr"], final_begin, today),
        span("changed", row, nobody, F.lit(1), begin, end),
        span("changed", final, nobody, F.lit(1), final_begin, today),
        span("changed", row, nobody, twice, F.when(on_both, F.greatest(begin, final_begin)), F.least(end, final_end)),
    ))).where("first <= last")

    def of(side: str, figure: str) -> Column:
        return F.max(F.when(F.col("side") == side, F.col(figure)))

    none = F.lit(0)
    return monthly_snapshot(spans, keys=["side"]).groupBy("company_id", "month_end").agg(
        F.coalesce(of("reported", "active_customers"), none).alias("reported_customers"), of("reported", "total_mrr").alias("reported_mrr"),
        F.coalesce(of("final", "active_customers"), none).alias("final_customers"), of("final", "total_mrr").alias("final_mrr"),
        of("changed", "total_mrr").cast("long").alias("changed_subscriptions"))


def last_closed_before(raw_subs: DataFrame, grace: int = GRACE_DAYS) -> dt.date | None:
    """The day before which months have closed: the feed already holds deliveries made after their closing day."""
    return raw_subs.agg(F.date_sub(F.to_date(F.max("ingested_at")), grace)).first()[0]


def with_frozen_figures(compared: DataFrame, frozen: DataFrame, last: dt.date | None) -> DataFrame:
    """``compared`` with the reported figures of months up to ``last`` taken from ``frozen``.

    ``frozen`` has company_id, month_end, reported_customers and reported_mrr;
    a company that is missing in a frozen month had no customers then.
    """
    kept = frozen.select("company_id", "month_end", F.struct("reported_customers", "reported_mrr").alias("kept"))
    closed = F.coalesce(F.col("month_end") <= F.lit(last).cast("date"), F.lit(False))
    return compared.join(kept, ["company_id", "month_end"], "left").select(
        "company_id", "month_end",
        F.when(closed, F.coalesce("kept.reported_customers", F.lit(0))).otherwise(F.col("reported_customers")).alias("reported_customers"),
        F.when(closed, F.col("kept.reported_mrr")).otherwise(F.col("reported_mrr")).alias("reported_mrr"),
        "final_customers", "final_mrr", "changed_subscriptions")

"""Staging of the raw customer and subscription feeds.

The subscription feed is a change feed: a version may arrive open-ended and
again later with its end date, and some rows repeat exactly. The current row
of a subscription is the one with the latest ``ingested_at``. It is chosen
with a grouped ``max_by``, which aggregates map-side before the shuffle, so a
subscription delivered many times never lands as one large group.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from revplan.functions.dates import assert_valid_iso_date, is_valid_iso_date, parse_iso_date, strict_iso_date

SUBSCRIPTION_COLUMNS = [
    "subscription_id", "customer_id", "company_id", "start_date", "end_date",
    "mrr", "currency", "ingested_at",
]
SUBSCRIBER_COLUMNS = ["customer_id", "company_id", "acquisition_date", "segment", "updated_at"]


def latest_by(df: DataFrame, key: str, order_col: str, columns: list[str]) -> DataFrame:
    """One row per ``key``: the values of its row with the greatest ``order_col``.

    Rows sharing ``key`` and ``order_col`` must be copies of each other, so the
    pick is deterministic.
    """
    others = [c for c in columns if c != key]
    picked = df.groupBy(key).agg(
        F.max_by(F.struct(*[F.col(c) for c in others]), F.col(order_col)).alias("_row")
    )
    return picked.select(key, *[F.col(f"_row.{c}").alias(c) for c in others])


def current_subscriptions(raw_subs: DataFrame) -> DataFrame:
    """Current row of every subscription, columns as delivered."""
    return latest_by(raw_subs, "subscription_id", "ingested_at", SUBSCRIPTION_COLUMNS)


def current_subscribers(raw_subscribers: DataFrame) -> DataFrame:
    """Current record of every customer: its latest delivery, as delivered."""
    return latest_by(raw_subscribers, "customer_id", "updated_at", SUBSCRIBER_COLUMNS)


def stage_subscribers(raw_subscribers: DataFrame) -> DataFrame:
    """All delivered customer rows with a strictly typed acquisition date.

    Any non-NULL date that is not a valid ISO day fails the job.
    """
    checked = raw_subscribers.filter(assert_valid_iso_date("acquisition_date", "acquisition_date"))
    return checked.select(
        "customer_id",
        "company_id",
        strict_iso_date("acquisition_date", "acquisition_date").alias("acquisition_date"),
        "segment",
    )


def stage_subscriptions(raw_subs: DataFrame) -> DataFrame:
    """Current subscription rows with strictly typed dates; bad dates fail the job."""
    cur = current_subscriptions(raw_subs)
    start_ok = F.when(F.col("start_date").isNull(), F.raise_error(F.lit("missing start_date"))).isNull()
    checked = cur.filter(
        start_ok
        & assert_valid_iso_date("start_date", "start_date")
        & assert_valid_iso_date("end_date", "end_date")
    )
    return checked.select(
        "subscription_id",
        "customer_id",
        "company_id",
        strict_iso_date("start_date", "start_date").alias("start_date"),
        strict_iso_date("end_date", "end_date").alias("end_date"),
        "mrr",
        "currency",
    )


def quarantine_reason(start_text: Column, end_text: Column, mrr: Column, known_customer: Column) -> Column:
    """First failed rule of a subscription row, NULL when every rule passes."""
    start = parse_iso_date(start_text)
    end = parse_iso_date(end_text)
    return (
        F.when(start.isNull(), F.lit("bad_start"))
        .when(end_text.isNotNull() & end.isNull(), F.lit("bad_end"))
        .when(end.isNotNull() & (end <= start), F.lit("inverted"))
        .when(mrr.isNull(), F.lit("null_mrr"))
        .when(~known_customer, F.lit("unknown_customer"))
    )


def subscription_quarantine(raw_subs: DataFrame, raw_subscribers: DataFrame) -> DataFrame:
    """Every current subscription row with parsed dates and its first failed rule."""
    return check_rules(current_subscriptions(raw_subs), raw_subscribers)


def check_rules(cur: DataFrame, raw_subscribers: DataFrame) -> DataFrame:
    """Current subscription rows with parsed dates and their first failed rule.

    The customer check is a left join to the distinct known customer ids; the
    id list is one narrow column, hash-partitioned like the subscriptions.
    """
    known = raw_subscribers.select("customer_id").distinct().withColumn("_known", F.lit(True))
    j = cur.join(known, "customer_id", "left")
    return j.select(
        "subscription_id",
        "customer_id",
        "company_id",
        parse_iso_date("start_date").alias("start_date"),
        parse_iso_date("end_date").alias("end_date"),
        quarantine_reason(
            F.col("start_date"), F.col("end_date"), F.col("mrr"), F.coalesce(F.col("_known"), F.lit(False))
        ).alias("reason"),
    )


def live_condition(start_text: Column, end_text: Column, day: Column) -> Column:
    """A row is live on ``day`` when its start is valid and <= day and its end
    is NULL, or valid and after the day. An invalid end is never live."""
    start = parse_iso_date(start_text)
    end = parse_iso_date(end_text)
    return (
        start.isNotNull()
        & (start <= day)
        & (end_text.isNull() | (end.isNotNull() & (end > day)))
    )


def active_as_of(raw_subs: DataFrame, day: str | dt.date = "2026-12-31") -> DataFrame:
    """Current subscription rows live on ``day``, dates parsed leniently."""
    d = F.lit(day).cast("date")
    cur = current_subscriptions(raw_subs)
    return cur.filter(live_condition(F.col("start_date"), F.col("end_date"), d)).select(
        "subscription_id",
        "customer_id",
        "company_id",
        parse_iso_date("start_date").alias("start_date"),
        parse_iso_date("end_date").alias("end_date"),
        "mrr",
    )


def lenient_subscriptions(raw_subs: DataFrame) -> DataFrame:
    """Current rows with parsed dates, dropping rows that can never be live.

    A row with an invalid start, or an invalid non-NULL end, is never live, so
    it is dropped here; everything else keeps its dates as ``DateType``.
    """
    return lenient_from_current(current_subscriptions(raw_subs))


def lenient_from_current(cur: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Parse the dates of current rows, dropping rows that can never be live; ``keep`` names further columns to keep."""
    return cur.filter(
        is_valid_iso_date("start_date") & (F.col("end_date").isNull() | is_valid_iso_date("end_date"))
    ).select(
        "subscription_id",
        "customer_id",
        "company_id",
        parse_iso_date("start_date").alias("start_date"),
        parse_iso_date("end_date").alias("end_date"),
        "mrr",
        "currency",
        *keep,
    )


BUDGET_COLUMNS = [
    "company_id", "scenario_id", "month_end", "fiscal_year",
    "budget_mrr", "budget_customers", "budget_arr", "ev_multiple",
]


def current_budget(raw_budget: DataFrame, scenario_id: int = 1) -> DataFrame:
    """Current delivered budget: per company and month-end the row with the latest delivery.

    Rows whose month-end isn't a valid date are left out (see
    :func:`budget_quarantine`). Of rows delivered at one time the one with the
    greatest month-end text counts, and a later row replaces the earlier one
    whole, NULLs included.
    """
    rows = raw_budget.filter(F.col("scenario_id") == scenario_id).withColumn("day", parse_iso_date("month_end"))
    others = [c for c in BUDGET_COLUMNS if c not in ("company_id", "month_end")]
    latest = rows.filter(F.col("day").isNotNull()).groupBy("company_id", "day").agg(
        F.max_by(F.struct(*others), F.struct("delivered_at", "month_end", *others)).alias("row"))
    return latest.select("company_id", F.col("day").alias("month_end"), "row.*").select(*BUDGET_COLUMNS)


def budget_quarantine(raw_budget: DataFrame) -> DataFrame:
    """Delivered budget rows whose month-end isn't a valid date, as delivered."""
    return raw_budget.filter(parse_iso_date("month_end").isNull())


def stage_budget(raw_budget: DataFrame) -> DataFrame:
    """Monthly budget rows as delivered, with a strictly typed month-end.

    Keeps the company, scenario, month-end, fiscal year, budget MRR, customers
    and ARR, and the EV multiple. A month-end that is not a valid ISO day fails
    the job; a NULL month-end stays NULL. Rows are neither merged nor dropped.
    """
    checked = raw_budget.filter(assert_valid_iso_date("month_end", "month_end"))
    return checked.select(
        *[
            strict_iso_date("month_end", "month_end").alias("month_end") if c == "month_end" else F.col(c)
            for c in BUDGET_COLUMNS
        ]
    )

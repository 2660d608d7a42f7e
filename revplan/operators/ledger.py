"""Month-end ledger: subscriptions expanded into one row per live month-end.

The interval join "subscription live at month-end" is written as a bounded
``explode(sequence(first, last))`` over month numbers instead of a theta join:
each row generates exactly the month-ends it is live, with no shuffle and no
nested-loop join. A subscription is live at month-end ``m`` when
``start <= m < end``, so its first month-end is the end of its start month and
its last one is the month-end before its end date, clamped to the reporting
span. Rows whose first month is after the last generate nothing.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from revplan.functions.dates import month_end_of_index, month_index
from revplan.operators.staging import lenient_subscriptions

SPAN_FIRST_MONTH_END = "2024-01-31"
SPAN_LAST_MONTH_END = "2028-12-31"

# Money sums run over decimals so totals do not depend on row order.
MONEY_SUM_TYPE = "decimal(28,8)"

# What spans of live months add up: rows, those with an MRR, and their MRR.
HELD = ["live", "priced", "mrr"]


def dim_calendar(spark: SparkSession, start: str = "2024-01-01", end: str = "2028-12-31") -> DataFrame:
    """One row per day from ``start`` to ``end`` inclusive."""
    days = spark.range(1).select(
        F.explode(F.sequence(F.lit(start).cast("date"), F.lit(end).cast("date"))).alias("date_key")
    )
    return days.select(
        "date_key",
        F.year("date_key").alias("year"),
        F.month("date_key").alias("month"),
        F.last_day("date_key").alias("month_end"),
    )


def month_end_spine(calendar: DataFrame) -> DataFrame:
    """Month-ends of a calendar that reaches the last day of their month."""
    return calendar.filter(F.col("date_key") == F.col("month_end")).select("month_end").distinct()


def _idx_of(day: str) -> int:
    d = dt.date.fromisoformat(day)
    return d.year * 12 + d.month - 1


def live_spans(subs: DataFrame, first_month_end: str = SPAN_FIRST_MONTH_END,
               last_month_end: str = SPAN_LAST_MONTH_END) -> DataFrame:
    """Rows with the numbers of the ``first`` and ``last`` month at whose end they are live; others are dropped.

    Inputs must already have valid dates (see :func:`lenient_subscriptions`).
    """
    lo, hi = F.lit(_idx_of(first_month_end)), F.lit(_idx_of(last_month_end))
    return subs.withColumns({
        "first": F.greatest(month_index("start_date"), lo),
        "last": F.least(F.coalesce(month_index("end_date") - 1, hi), hi),
    }).filter(F.col("first") <= F.col("last"))


def expand_months(subs: DataFrame, first_month_end: str = SPAN_FIRST_MONTH_END,
                  last_month_end: str = SPAN_LAST_MONTH_END) -> DataFrame:
    """Expand rows with ``start_date``/``end_date`` (dates) into live month-ends.

    Adds ``month_end`` and keeps every other column.
    """
    months = F.explode(F.sequence("first", "last")).alias("_m")
    return live_spans(subs, first_month_end, last_month_end).select(*subs.columns, months).select(
        *subs.columns, month_end_of_index("_m").alias("month_end"))


def subscription_months(raw_subs: DataFrame, first_month_end: str = SPAN_FIRST_MONTH_END,
                        last_month_end: str = SPAN_LAST_MONTH_END) -> DataFrame:
    """Month-end ledger of the current subscription rows (lenient dates)."""
    return ledger_rows(lenient_subscriptions(raw_subs), first_month_end, last_month_end)


def ledger_rows(subs: DataFrame, first_month_end: str = SPAN_FIRST_MONTH_END,
                last_month_end: str = SPAN_LAST_MONTH_END) -> DataFrame:
    """Month-end ledger of staged subscriptions."""
    led = expand_months(subs, first_month_end, last_month_end)
    return led.select("company_id", "month_end", "subscription_id", "customer_id", "mrr", "currency")


def collapse_seats(subs: DataFrame) -> DataFrame:
    """Staged rows of one customer that are live at the same month-ends as one row with their summed MRR.

    Moving both dates to the end of their month doesn't change at which
    month-ends a row is live. A reseller with very many seats is left with a
    row for each pair of months at most, so later joins and expansions by
    customer stay small.
    """
    return subs.groupBy(
        "company_id", "customer_id", F.last_day("start_date").alias("start_date"), F.last_day("end_date").alias("end_date")
    ).agg(F.sum(F.col("mrr").cast(MONEY_SUM_TYPE)).alias("mrr"))


def as_spans(ledger: DataFrame) -> DataFrame:
    """Rows of :func:`live_spans` as they are; rows with a ``month_end`` as spans of that month."""
    if "month_end" not in ledger.columns:
        return ledger
    return ledger.withColumns({side: month_index("month_end") for side in ("first", "last")})


def customer_stretches(ledger: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Stretches of months in which a customer's live rows stay the same, with their summed ``mrr``.

    ``ledger`` holds rows of :func:`live_spans`, or of the ledger itself, which
    are spans of one month. Every span is a step up in its first month and a
    step down after its last one, so a customer takes a few rows however many
    months it stays. Equal spans are added up first, which leaves a reseller
    with very many seats a row for each pair of months at most. Returns
    ``company_id`` (and extra ``keys``), ``customer_id``, ``first``, ``last``,
    ``priced`` (live rows that have an MRR) and ``mrr`` (0 without any).
    """
    owner = ["company_id", *(keys or []), "customer_id"]
    return stretches_of_seats(as_spans(ledger).groupBy(*owner, "first", "last").agg(
        F.count("*").alias("live"), F.count("mrr").alias("priced"),
        F.coalesce(F.sum(F.col("mrr").cast(MONEY_SUM_TYPE)), F.lit(0)).cast("decimal(38,8)").alias("mrr")), keys)


def stretches_of_seats(seats: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """:func:`customer_stretches` from spans that are added up already.

    ``seats`` has the number of ``live`` and ``priced`` rows and the summed
    ``mrr`` of each span. Negative figures take away rows of other spans.
    """
    owner = ["company_id", *(keys or []), "customer_id"]
    # Each span becomes two steps, so spans are moved to their customer before that.
    return _lasting(_steps(seats.repartition(*owner), owner), owner).drop("live")


def _steps(spans: DataFrame, keys: list[str]) -> DataFrame:
    """Each span as a step up in its first month and a step down in the month after its last one."""
    return spans.select(*keys, F.inline(F.array(
        F.struct(F.col("first").alias("month"), *HELD),
        F.struct((F.col("last") + 1).alias("month"), *[F.negative(c).alias(c) for c in HELD]))))


def _lasting(steps: DataFrame, keys: list[str]) -> DataFrame:
    """Sums of all steps so far, from each month with a step to the month before the next one, while any row is live."""
    # Steps of one month are peers: each has the sums after all of them, and only the last one lasts.
    history = Window.partitionBy(*keys).orderBy("month")
    return steps.select(
        *keys, F.col("month").alias("first"), (F.lead("month").over(history) - 1).alias("last"),
        *[F.sum(c).over(history).alias(c) for c in HELD]).where("live > 0 and first <= last")


def running_totals(spans: DataFrame, keys: list[str]) -> DataFrame:
    """Figures of all ``spans`` of each of the ``keys`` together, by the stretches of months in which they stay the same.

    ``spans`` has ``first``, ``last`` and what it adds to ``live``, ``priced``
    and ``mrr``. A span counts where it begins and ends, whatever its length.
    """
    steps = _steps(spans, keys).groupBy(*keys, "month").agg(*[F.sum(c).alias(c) for c in HELD])
    return _lasting(steps, keys)


def monthly_snapshot(ledger: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Per company (and extra ``keys``) and month-end: distinct customers, MRR, ARR.

    ``ledger`` is as in :func:`customer_stretches`. A customer's stretches don't
    overlap, so a month's customers are those that have begun less those that
    have ended. Only a company's sums are expanded into months.
    """
    keys = ["company_id"] + list(keys or [])
    months = running_totals(customer_stretches(ledger, keys[1:]).withColumn("live", F.lit(1).cast("long")), keys)
    snap = months.select(*keys, F.explode(F.sequence("first", "last")).alias("month"), F.col("live").alias("active_customers"),
                         F.when(F.col("priced") > 0, F.col("mrr")).alias("total_mrr"))
    return snap.select(
        *keys,
        F.lit(2).alias("scenario_id"),
        month_end_of_index("month").alias("month_end"),
        F.col("active_customers").cast("long").alias("active_customers"),
        F.col("total_mrr").cast("double").alias("total_mrr"),
        (F.col("total_mrr") * 12).cast("double").alias("total_arr"),
    )


def forecast_input(snapshot: DataFrame) -> DataFrame:
    """Actual MRR series: ``ds = month_end``, ``y = total_mrr``, ordered by date."""
    return snapshot.select("company_id", F.col("month_end").alias("ds"), F.col("total_mrr").alias("y")).orderBy(
        "company_id", "ds"
    )


# Base-2 logarithm of the customers a sketch holds: counts up to 4,096 are exact, larger ones within about 1.6%.
SKETCH_LOG_SIZE = 12
QUANTILE_ACCURACY = 10000


def approx_active_customers(ledger: DataFrame, log_size: int = SKETCH_LOG_SIZE) -> DataFrame:
    """Distinct customers per company and month-end from theta sketches.

    One grouped aggregation with map-side partial sketches replaces the
    (company, month, customer) shuffle of the exact count: what is shuffled
    grows with companies and months, not with customers. A sketch that isn't
    full holds every customer, so small counts are exact.
    """
    return ledger.groupBy("company_id", "month_end").agg(
        F.theta_sketch_estimate(F.theta_sketch_agg("customer_id", log_size)).cast("long").alias("approx_customers"),
        F.sum(F.col("mrr").cast(MONEY_SUM_TYPE)).cast("double").alias("total_mrr"),
    )


def live_mrr_quantiles(ledger: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Approximate median, p90 and p99 of live MRR per company and month-end.

    ``percentile_approx`` keeps a bounded summary per group and merges the
    partial summaries after the shuffle; the rank error is about 1/accuracy.
    """
    q = ledger.filter(F.col("mrr").isNotNull()).groupBy("company_id", "month_end").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("mrr", [0.5, 0.9, 0.99], accuracy).alias("q"),
    )
    return q.select(
        "company_id", "month_end", F.col("n").cast("long").alias("n"),
        F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99"),
    )


def mrr_movements(ledger: DataFrame, first_month_end: str = SPAN_FIRST_MONTH_END,
                  last_month_end: str = SPAN_LAST_MONTH_END) -> DataFrame:
    """Monthly MRR bridge per company: new, expansion, contraction and churned MRR.

    ``ledger`` is as in :func:`customer_stretches`. Each customer's MRR at a
    month-end is compared with the previous month-end (NULL MRR counts as 0).
    A customer is new in a month if it was not live the month before, and
    churned if it is no longer, whatever it pays. A customer's MRR can only
    move where one of its stretches begins or ends. The first month-end of the
    span has no previous month and is left out.
    """
    history = Window.partitionBy("company_id", "customer_id").orderBy("first")
    zero = F.lit(0).cast(MONEY_SUM_TYPE)
    stretches = customer_stretches(ledger).select(
        "company_id", "first", "last", "mrr",
        F.coalesce(F.lag("last").over(history) == F.col("first") - 1, F.lit(False)).alias("follows"),
        F.coalesce(F.lead("first").over(history) == F.col("last") + 1, F.lit(False)).alias("goes_on"),
        F.lag("mrr").over(history).alias("before"))
    # The month after a stretch is its customer's month of leaving, unless another stretch begins there.
    months = stretches.withColumn("month", F.explode(F.sequence("first", F.col("last") + F.when(F.col("goes_on"), 0).otherwise(1)))).where(
        F.col("month").between(_idx_of(first_month_end) + 1, _idx_of(last_month_end)))
    begins, is_live = F.col("month") == F.col("first"), F.col("month") <= F.col("last")
    delta = F.when(~is_live, -F.col("mrr")).when(~begins, zero).when(F.col("follows"), F.col("mrr") - F.col("before")).otherwise(F.col("mrr"))
    kind = (
        F.when(begins & ~F.col("follows"), F.lit("new"))
        .when(~is_live, F.lit("churned"))
        .when(F.col("delta") == 0, F.lit("flat"))
        .when(F.col("delta") > 0, F.lit("expansion"))
        .otherwise(F.lit("contraction"))
    )
    p = months.withColumn("delta", delta).withColumn("kind", kind)

    def part(k: str):
        return F.sum(F.when(F.col("kind") == k, F.col("delta")).otherwise(zero)).cast("double")

    def count(k: str):
        return F.count(F.when(F.col("kind") == k, F.lit(1))).cast("long")

    return p.groupBy("company_id", "month").agg(
        part("new").alias("new_mrr"),
        part("expansion").alias("expansion_mrr"),
        part("contraction").alias("contraction_mrr"),
        part("churned").alias("churned_mrr"),
        F.sum("delta").cast("double").alias("net_change"),
        count("new").alias("new_customers"),
        count("churned").alias("churned_customers"),
    ).withColumn("month", month_end_of_index("month")).withColumnRenamed("month", "month_end")

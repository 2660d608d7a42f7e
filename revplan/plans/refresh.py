"""Publishing flows: ledger refresh, warehouse build and the full refresh.

Each flow writes its tables through a :class:`TableStore`, reading every
published table back before the next step uses it, so later steps start from
files instead of recomputing (and re-shuffling) the lineage. The full refresh
runs every step in dependency order under one run id: a rerun with a new id
replaces every table; a restart with the same id skips the steps whose
versions it already committed.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revplan.operators import closing, contracts, forecast, ledger, reporting, staging, valuation, workbook
from revplan.sinks.tables import TableStore
from revplan.sources.tables import Sources

CALENDAR_SPAN = ("2024-01-01", "2028-12-31")


def publish_contracts(src: Sources, store: TableStore) -> DataFrame:
    """Ingested plan contracts: plan, record sections and quarantine."""
    tables = contracts.contract_tables(src.plan_contracts)
    for name, df in tables.items():
        if name != "plan":
            store.write(f"contract_{name}", df)
    return store.write("contract_plan", tables["plan"])


def publish_extracted_contracts(src: Sources, store: TableStore) -> DataFrame:
    """One JSON document per company from the workbooks."""
    return store.write("extracted_contracts", workbook.contract_extraction(src.plan_cells), fmt="json")


def publish_rule_check(current: DataFrame, subscribers: DataFrame, store: TableStore) -> DataFrame:
    """Current subscription rows with their first failed rule, clean and quarantined rows in folders of their own."""
    rows = staging.check_rules(current, subscribers).withColumn("quarantined", F.col("reason").isNotNull())
    return store.write("subscription_quarantine", rows, partition_by=["quarantined"]).drop("quarantined")


def publish_ledger(src: Sources, store: TableStore, plan: DataFrame | None = None) -> DataFrame:
    """Staged feeds, ledger (partitioned by year), finance mart and forecast input."""
    store.write("stg_customers", staging.current_subscribers(src.subscribers))
    current = store.write("current_subscriptions", staging.current_subscriptions(src.subscriptions))
    subs = store.write("stg_subscriptions", staging.lenient_from_current(current))
    publish_rule_check(current, src.subscribers, store)
    led = ledger.ledger_rows(subs).withColumn("year", F.year("month_end"))
    store.write("ledger", led, partition_by=["year"])
    plan = plan if plan is not None else contracts.contract_ingest(src.plan_contracts)
    budget = store.write("budget", contracts.budget_phasing(plan))
    snap = store.write("snapshot", ledger.monthly_snapshot(ledger.live_spans(subs)))
    store.write("forecast_input", ledger.forecast_input(snap))
    return store.write("finance", reporting.finance_monthly(snap, budget))


def publish_warehouse(src: Sources, store: TableStore, plan: DataFrame | None = None) -> DataFrame:
    """Calendar, monthly budget, actual snapshot and valuation tables."""
    calendar = store.write("calendar", ledger.dim_calendar(src.spark, *CALENDAR_SPAN))
    store.write("month_ends", ledger.month_end_spine(calendar))
    plan = plan if plan is not None else contracts.contract_ingest(src.plan_contracts)
    budget = store.write("budget", contracts.budget_phasing(plan))
    spans = ledger.live_spans(staging.lenient_subscriptions(src.subscriptions))
    snap = store.write("snapshot", ledger.monthly_snapshot(spans))
    return store.write("valuation", valuation.valuation_monthly(snap, budget))


def publish_close(src: Sources, store: TableStore, grace: int) -> DataFrame:
    """Month-end figures at their close and today; each month's reported figures are written once, when it has closed.

    The closed months of one feed and grace period form a table that only
    grows: a run adds the months that no run before it has written, and reads
    all others from there. Should two runs close a month at the same time, the
    one with the smaller run id counts.
    """
    scope = f"grace={grace}/feed={hashlib.sha256(src.root.rstrip('/').encode()).hexdigest()[:16]}"
    compared = store.write(f"month_comparison/{scope}", closing.compare_closings(src.subscriptions, grace))
    name, figures = f"closed_months/{scope}", ["reported_customers", "reported_mrr"]
    schema = "company_id bigint, month_end date, reported_customers bigint, reported_mrr double"
    if not store.is_committed(name):
        written = store.read_appended(name, schema).agg(F.max("month_end")).first()[0]
        new = compared.filter(F.col("month_end") < F.lit(closing.last_closed_before(src.subscriptions, grace)).cast("date"))
        if written:
            new = new.filter(F.col("month_end") > F.lit(written))
        store.write(name, new.select("company_id", "month_end", *figures))
    frozen = store.read_appended(name, schema).groupBy("company_id", "month_end").agg(F.min_by(F.struct(*figures), "run").alias("first"))
    frozen = frozen.select("company_id", "month_end", "first.*")
    return closing.with_frozen_figures(compared, frozen, frozen.agg(F.max("month_end")).first()[0])


def publish_forecast(src: Sources, store: TableStore) -> DataFrame:
    """Backtest MAPE and the forecast rows, from the published forecast input."""
    series = store.read("forecast_input")
    split = forecast.holdout_split(series)
    store.write("backtest_mape", forecast.backtest_mape(split, forecast.seasonal_forecast(split)))
    train = forecast.training_window(series)
    fit = forecast.trend_fit(train)
    fut = forecast.future_periods(train)
    eff = forecast.holiday_effects(train, fit, fut, forecast.company_holidays(src.companies, src.holidays))
    return store.write("forecast", forecast.forecast_rows(fit, fut, eff))


def publish_report(store: TableStore) -> DataFrame:
    """The reporting table; without a forecast table it holds ACT and BUD only."""
    return store.write("reporting", reporting.consolidated_reporting(store.read("finance"), store.read_or_none("forecast")))


def publish_validation(store: TableStore, companies: DataFrame) -> DataFrame:
    snap, budget = store.read("snapshot"), store.read("budget")
    cust = valuation.customer_variance(snap, budget)
    rev = valuation.revenue_variance(valuation.annual_revenue(snap, budget))
    report = store.write("validation_report", valuation.budget_validation_report(cust, rev))
    store.write("validation_lines", valuation.validation_lines(report))
    return store.write("validation_verdict", valuation.validation_verdict(companies, cust))


def full_refresh(src: Sources, store: TableStore) -> DataFrame:
    """Every step from raw tables to the reporting table; returns the report."""
    publish_extracted_contracts(src, store)
    plan = publish_contracts(src, store)
    # The ledger comes first: the warehouse then finds its snapshot and budget published.
    publish_ledger(src, store, plan)
    publish_warehouse(src, store, plan)
    publish_forecast(src, store)
    report = publish_report(store)
    publish_validation(store, src.companies)
    return report

"""Jobs over a folder of raw tables: each takes (spark, root) and returns a DataFrame.

``root`` holds the raw tables as ``<root>/<name>.parquet``. The jobs compose
the operators of :mod:`revplan.operators`; the jobs that publish tables do so
through :class:`revplan.sinks.tables.TableStore` and return what they wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revplan.operators import acquisition as acq
from revplan.operators import (
    calibration, churn, closing, cohorts, contracts, forecast, ledger, model_selection, outlook, reporting, revenue, simulation,
    staging, valuation, workbook,
)
from revplan.functions.joins import tune_session
from revplan.plans.refresh import (
    full_refresh, publish_close, publish_contracts, publish_ledger, publish_rule_check, publish_warehouse,
)
from revplan.sinks.tables import TableStore, shared_root
from revplan.sources.tables import Sources

DAY = "2026-12-31"


def use_utc(spark: SparkSession) -> None:
    """Event days are UTC days; adaptive execution splits skewed join partitions."""
    tune_session(spark)


def _src(spark: SparkSession, root: str) -> Sources:
    use_utc(spark)
    return Sources(spark, root)


# Staging and the month-end ledger ------------------------------------------------------------

def stage_subscribers(spark: SparkSession, root: str) -> DataFrame:
    return staging.stage_subscribers(_src(spark, root).subscribers)


def stage_subscriptions(spark: SparkSession, root: str) -> DataFrame:
    return staging.stage_subscriptions(_src(spark, root).subscriptions)


def stage_budget(spark: SparkSession, root: str) -> DataFrame:
    """Delivered budget rows with a typed month-end."""
    return staging.stage_budget(_src(spark, root).budget_feed)


def subscription_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Every current row with its first failed rule; clean and quarantined rows are published apart."""
    s = _src(spark, root)
    return publish_rule_check(staging.current_subscriptions(s.subscriptions), s.subscribers, TableStore(spark))


def active_as_of(spark: SparkSession, root: str, day: str = DAY) -> DataFrame:
    return staging.active_as_of(_src(spark, root).subscriptions, day)


def subscription_months(spark: SparkSession, root: str) -> DataFrame:
    """The month-end ledger, published partitioned by year."""
    led = ledger.subscription_months(_src(spark, root).subscriptions).withColumn("year", F.year("month_end"))
    return TableStore(spark).write("ledger", led, partition_by=["year"]).drop("year")


def _once(s: Sources, name: str, build) -> DataFrame:
    """Build a result a job uses more than once, checkpointed to the shared folder.

    The checkpoint cuts the lineage: later steps read the small stored result
    instead of re-running the ledger expansion and its shuffles for each use.
    """
    if name not in s.derived:
        shared_root(s.spark)
        s.derived[name] = build().checkpoint(eager=True)
    return s.derived[name]


def _live_spans(s: Sources) -> DataFrame:
    """The month-end ledger before its expansion: current subscriptions and the months in which they are live."""
    return ledger.live_spans(staging.lenient_subscriptions(s.subscriptions))


def _snapshot(s: Sources) -> DataFrame:
    return _once(s, "snapshot", lambda: ledger.monthly_snapshot(_live_spans(s)))


def monthly_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """The monthly actual snapshot, published."""
    return TableStore(spark).write("snapshot", _snapshot(_src(spark, root)))


def forecast_input(spark: SparkSession, root: str) -> DataFrame:
    return ledger.forecast_input(_snapshot(_src(spark, root)))


def monthly_snapshot_by_currency(spark: SparkSession, root: str) -> DataFrame:
    spans = _live_spans(_src(spark, root)).withColumn("currency", F.upper(F.trim("currency")))
    snap = ledger.monthly_snapshot(spans, keys=["currency"])
    return snap.select("company_id", "currency", "month_end", "active_customers", "total_mrr")


def approx_active_customers(spark: SparkSession, root: str) -> DataFrame:
    return ledger.approx_active_customers(ledger.subscription_months(_src(spark, root).subscriptions))


def mrr_movements(spark: SparkSession, root: str) -> DataFrame:
    return ledger.mrr_movements(_live_spans(_src(spark, root)))


def live_mrr_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return ledger.live_mrr_quantiles(ledger.subscription_months(_src(spark, root).subscriptions))


def month_end_close(spark: SparkSession, root: str, grace: int = closing.GRACE_DAYS, run_id: str | None = None,
                    warehouse: str | None = None) -> DataFrame:
    """Each month as reported at its close and as known today; closed months are published for good.

    Passing the ``run_id`` of a stopped run resumes it from what it had compared.
    """
    return publish_close(_src(spark, root), TableStore(spark, root=warehouse, run_id=run_id), grace)


# Plans from contracts and workbooks ----------------------------------------------------------

def _plan(s: Sources) -> DataFrame:
    return contracts.contract_ingest(s.plan_contracts)


def _budget(s: Sources) -> DataFrame:
    return contracts.budget_phasing(_plan(s))


def contract_ingest(spark: SparkSession, root: str) -> DataFrame:
    """The typed plan; plan, record and quarantine tables are published."""
    return publish_contracts(_src(spark, root), TableStore(spark))


def budget_phasing(spark: SparkSession, root: str) -> DataFrame:
    """The monthly budget, published."""
    return TableStore(spark).write("budget", _budget(_src(spark, root)))


def regime_changes(spark: SparkSession, root: str) -> DataFrame:
    return contracts.regime_changes(_plan(_src(spark, root)))


def _weights(s: Sources) -> DataFrame:
    """Month weights of every company with a usable contract, also one whose plan lists no years."""
    chosen = contracts.chosen_contracts(s.plan_contracts)
    seas = contracts.records_from_contracts(chosen).filter(F.col("section") == "export_seas")
    return contracts.seasonality_weights(seas, chosen)


def seasonal_share(spark: SparkSession, root: str) -> DataFrame:
    return contracts.seasonal_share(_weights(_src(spark, root)))


def segment_churn_params(spark: SparkSession, root: str) -> DataFrame:
    s = _src(spark, root)
    return contracts.segment_churn_params(
        staging.current_subscribers(s.subscribers), contracts.section_records(s.plan_contracts, "exp_churn")
    )


def noise_params(spark: SparkSession, root: str) -> DataFrame:
    s = _src(spark, root)
    return contracts.noise_params(contracts.section_records(s.plan_contracts, "exp_noise"), _plan(s))


def _exported(s: Sources) -> DataFrame:
    """Exported contracts as published: JSON lines with the columns of delivered contracts."""
    chosen = contracts.chosen_contracts(s.plan_contracts)
    docs = contracts.contract_export(contracts.plan_from_contracts(chosen), contracts.sections_from_contracts(chosen))
    out = docs.select("company_id", F.lit(1).alias("revision"), F.current_timestamp().alias("received_at"),
                      F.col("contract").alias("body"))
    return TableStore(s.spark).write("exported_contracts", out, fmt="json")


def contract_export(spark: SparkSession, root: str) -> DataFrame:
    """One JSON contract per company, published as JSON lines that contract ingest reads back."""
    return _exported(_src(spark, root)).select("company_id", F.col("body").alias("contract"))


def contract_roundtrip(spark: SparkSession, root: str) -> DataFrame:
    """The plan as loaded from the exported documents alone; its parameter tables are published too."""
    return publish_contracts(Sources(spark, root, plan_contracts=_exported(_src(spark, root))), TableStore(spark)).drop("revision")


def plan_header(spark: SparkSession, root: str) -> DataFrame:
    return workbook.plan_header(_src(spark, root).plan_cells)


def plan_pivot(spark: SparkSession, root: str) -> DataFrame:
    return workbook.plan_pivot(_src(spark, root).plan_cells)


def scale_plan_units(spark: SparkSession, root: str) -> DataFrame:
    return workbook.workbook_plan(_src(spark, root).plan_cells)


def implied_arpu(spark: SparkSession, root: str) -> DataFrame:
    return workbook.implied_arpu(workbook.workbook_plan(_src(spark, root).plan_cells))


def regime_switch_year(spark: SparkSession, root: str) -> DataFrame:
    return workbook.regime_switch_year(_src(spark, root).plan_cells)


def sheet_records(spark: SparkSession, root: str) -> DataFrame:
    return workbook.sheet_records(_src(spark, root).plan_cells)


def workbook_budget(spark: SparkSession, root: str) -> DataFrame:
    return contracts.budget_phasing(workbook.workbook_plan(_src(spark, root).plan_cells))


def contract_extraction(spark: SparkSession, root: str) -> DataFrame:
    """One JSON contract per workbook, published as a folder of JSON lines."""
    docs = workbook.contract_extraction(_src(spark, root).plan_cells)
    TableStore(spark).write("extracted_contracts", docs, fmt="json")
    return docs


# Valuation and validation ---------------------------------------------------------------------

def actual_valuation(spark: SparkSession, root: str) -> DataFrame:
    s = _src(spark, root)
    return valuation.actual_valuation(_snapshot(s), _budget(s))


def budget_valuation(spark: SparkSession, root: str) -> DataFrame:
    return valuation.budget_valuation(_budget(_src(spark, root)))


def _annual(s: Sources) -> DataFrame:
    return valuation.annual_revenue(_snapshot(s), _budget(s))


def annual_revenue(spark: SparkSession, root: str) -> DataFrame:
    return _annual(_src(spark, root))


def _cust_var(s: Sources) -> DataFrame:
    return valuation.customer_variance(_snapshot(s), _budget(s))


def customer_variance(spark: SparkSession, root: str) -> DataFrame:
    return _cust_var(_src(spark, root))


def revenue_variance(spark: SparkSession, root: str) -> DataFrame:
    return valuation.revenue_variance(_annual(_src(spark, root)))


def validation_verdict(spark: SparkSession, root: str) -> DataFrame:
    s = _src(spark, root)
    return valuation.validation_verdict(s.companies, _cust_var(s))


def _validation(s: Sources) -> DataFrame:
    return valuation.budget_validation_report(_cust_var(s), valuation.revenue_variance(_annual(s)))


def budget_validation_report(spark: SparkSession, root: str) -> DataFrame:
    """The checks, published with the per-company verdict and one text line per check."""
    s = _src(spark, root)
    store = TableStore(spark)
    report = store.write("validation_report", _validation(s))
    store.write("validation_lines", valuation.validation_lines(report))
    store.write("validation_verdict", valuation.validation_verdict(s.companies, _cust_var(s)))
    return report


def validation_lines(spark: SparkSession, root: str) -> DataFrame:
    return valuation.validation_lines(_validation(_src(spark, root)))


def budget_vs_actual_monthly(spark: SparkSession, root: str) -> DataFrame:
    s = _src(spark, root)
    return reporting.budget_vs_actual_monthly(_snapshot(s), _budget(s))


def delivered_budget_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Delivered budgets against the phased plans; current and quarantined budget rows are published."""
    s = _src(spark, root)
    store = TableStore(spark)
    store.write("delivered_budget_quarantine", staging.budget_quarantine(s.budget_feed))
    current = store.write("delivered_budget", staging.current_budget(s.budget_feed))
    return valuation.delivered_budget_reconciliation(current, _budget(s))


# Churn, repricing and acquisition -------------------------------------------------------------

def apply_churn(spark: SparkSession, root: str) -> DataFrame:
    s = _src(spark, root)
    return churn.apply_churn(s.subscriptions, s.churn_events)


def cohort_retention(spark: SparkSession, root: str) -> DataFrame:
    s = _src(spark, root)
    return cohorts.cohort_retention(staging.lenient_subscriptions(s.subscriptions), s.churn_events)


def unit_economics(spark: SparkSession, root: str) -> DataFrame:
    s = _src(spark, root)
    return cohorts.unit_economics(staging.lenient_subscriptions(s.subscriptions), s.churn_events, _plan(s))


def _paying_stretches(s: Sources) -> DataFrame:
    return cohorts.paying_stretches(staging.lenient_subscriptions(s.subscriptions), s.churn_events)


def customer_revenue_history(spark: SparkSession, root: str) -> DataFrame:
    """Day-exact revenue history of every customer, published."""
    s = _src(spark, root)
    history = revenue.customer_revenue_history(staging.lenient_subscriptions(s.subscriptions), s.churn_events)
    return TableStore(spark).write("customer_revenue_history", history)


def revenue_assurance(spark: SparkSession, root: str) -> DataFrame:
    """Sound and doubtful MRR per company and month; the doubtful ledger rows are published."""
    s = _src(spark, root)
    findings = revenue.ledger_findings(staging.lenient_subscriptions(s.subscriptions), s.subscribers, s.churn_events)
    TableStore(spark).write("doubtful_revenue", findings.filter(F.col("finding") != "sound"))
    return revenue.revenue_assurance(findings)


def plan_gap_drivers(spark: SparkSession, root: str) -> DataFrame:
    s = _src(spark, root)
    return revenue.plan_gap_drivers(_paying_stretches(s), _plan(s))


def what_if_outlook(spark: SparkSession, root: str) -> DataFrame:
    s = _src(spark, root)
    params = contracts.segment_churn_params(
        staging.current_subscribers(s.subscribers), contracts.section_records(s.plan_contracts, "exp_churn"))
    return outlook.what_if_outlook(_paying_stretches(s), params, _plan(s))


def surviving_customers(spark: SparkSession, root: str, day: str = DAY) -> DataFrame:
    s = _src(spark, root)
    return churn.surviving_customers(s.subscribers, s.churn_events, day)


def _hazard(s: Sources, day: str = DAY) -> DataFrame:
    surv = churn.surviving_customers(s.subscribers, s.churn_events, day)
    params = contracts.segment_churn_params(
        staging.current_subscribers(s.subscribers), contracts.section_records(s.plan_contracts, "exp_churn")
    )
    return churn.churn_hazard(surv, params, day)


def churn_hazard(spark: SparkSession, root: str, day: str = DAY) -> DataFrame:
    return _hazard(_src(spark, root), day)


def churn_risk_ranking(spark: SparkSession, root: str, day: str = DAY) -> DataFrame:
    s = _src(spark, root)
    return churn.churn_risk_ranking(_hazard(s, day), s.subscriptions, day)


def churn_hazard_fit(spark: SparkSession, root: str) -> DataFrame:
    s = _src(spark, root)
    return churn.churn_hazard_fit(s.subscribers, s.churn_events)


def _repriced(s: Sources) -> DataFrame:
    return churn.reprice_subscriptions(s.subscriptions, contracts.regime_changes(_plan(s)))


def reprice_subscriptions(spark: SparkSession, root: str) -> DataFrame:
    return _repriced(_src(spark, root))


def repriced_churned_snapshot(spark: SparkSession, root: str) -> DataFrame:
    s = _src(spark, root)
    closed = churn.close_at_churn(ledger.collapse_seats(_repriced(s)), s.churn_events)
    snap = ledger.monthly_snapshot(ledger.live_spans(closed))
    return snap.select("company_id", "month_end", "active_customers", "total_mrr", "total_arr")


def onboard_signups(spark: SparkSession, root: str) -> DataFrame:
    return acq.onboard_signups(_src(spark, root).signups)


def annual_acquisition_goal(spark: SparkSession, root: str) -> DataFrame:
    s = _src(spark, root)
    openings = acq.opening_customers(s.subscriptions, acq.opening_days(_plan(s), months=[1]))
    return acq.annual_acquisition_goal(_plan(s), openings)


def _pacing(s: Sources) -> DataFrame:
    openings = acq.opening_customers(s.subscriptions, acq.opening_days(_plan(s)))
    return acq.monthly_pacing(_plan(s), openings, contracts.seasonal_share(_weights(s)))


def monthly_pacing(spark: SparkSession, root: str) -> DataFrame:
    return _pacing(_src(spark, root))


def plan_simulation(spark: SparkSession, root: str, runs: int = simulation.RUNS, seed: int = simulation.SEED) -> DataFrame:
    """Range of customers and MRR that each company's plan may lead to."""
    s = _src(spark, root)
    chosen = contracts.chosen_contracts(s.plan_contracts)
    shares = contracts.seasonal_share(_weights(s))
    return simulation.plan_simulation(simulation.company_assumptions(
        contracts.plan_from_contracts(chosen), contracts.records_from_contracts(chosen), shares), runs, seed)


def daily_quota(spark: SparkSession, root: str) -> DataFrame:
    return acq.daily_quota(_pacing(_src(spark, root)))


def arrival_profile(spark: SparkSession, root: str) -> DataFrame:
    return acq.arrival_profile(_src(spark, root).signups)


def demand_momentum(spark: SparkSession, root: str) -> DataFrame:
    s = _src(spark, root)
    return acq.demand_momentum(s.signups, _weights(s))


def contract_calibration(spark: SparkSession, root: str) -> DataFrame:
    """Planned and observed assumptions; contracts that hold the observed values are published as JSON lines."""
    s = _src(spark, root)
    store = TableStore(spark)
    chosen = contracts.chosen_contracts(s.plan_contracts)
    plan, sections = contracts.plan_from_contracts(chosen), contracts.sections_from_contracts(chosen)
    records, weights = sections.filter(F.col("pos").isNotNull()), _weights(s)
    compared = store.write("contract_calibration", calibration.contract_calibration(
        plan, records, weights, churn.churn_hazard_fit(s.subscribers, s.churn_events), acq.demand_momentum(s.signups, weights), s.signups))
    empty = sections.filter(F.col("pos").isNull()).withColumn("record", F.to_json("record"))
    kept = empty.join(compared.select("company_id", "section"), ["company_id", "section"], "left_anti")
    written = contracts.contract_export(plan, calibration.calibrated_records(records, compared).unionByName(kept.drop("revision")))
    store.write("calibrated_contracts", written.select(
        "company_id", F.lit(1).alias("revision"), F.current_timestamp().alias("received_at"), F.col("contract").alias("body")), fmt="json")
    return compared


def price_score(spark: SparkSession, root: str) -> DataFrame:
    s = _src(spark, root)
    return acq.price_score(s.subscriptions, _plan(s))


# Forecasting ---------------------------------------------------------------------------------------

def _series(s: Sources) -> DataFrame:
    return ledger.forecast_input(_snapshot(s))


def training_window(spark: SparkSession, root: str) -> DataFrame:
    return forecast.training_window(_series(_src(spark, root)))


def holdout_split(spark: SparkSession, root: str) -> DataFrame:
    return forecast.holdout_split(_series(_src(spark, root)))


def future_periods(spark: SparkSession, root: str) -> DataFrame:
    return forecast.future_periods(forecast.training_window(_series(_src(spark, root))))


def trend_fit(spark: SparkSession, root: str) -> DataFrame:
    return forecast.trend_fit(forecast.training_window(_series(_src(spark, root))))


def _fit_and_future(s: Sources):
    train = forecast.training_window(_series(s))
    return train, forecast.trend_fit(train), forecast.future_periods(train)


def trend_forecast(spark: SparkSession, root: str) -> DataFrame:
    _, fit, fut = _fit_and_future(_src(spark, root))
    return forecast.trend_forecast(fit, fut)


def forecast_intervals(spark: SparkSession, root: str) -> DataFrame:
    _, fit, fut = _fit_and_future(_src(spark, root))
    return forecast.forecast_intervals(fit, fut)


def seasonal_forecast(spark: SparkSession, root: str) -> DataFrame:
    return forecast.seasonal_forecast(forecast.holdout_split(_series(_src(spark, root))))


def _mape(s: Sources) -> DataFrame:
    split = forecast.holdout_split(_series(s))
    return forecast.backtest_mape(split, forecast.seasonal_forecast(split))


def backtest_mape(spark: SparkSession, root: str) -> DataFrame:
    return _mape(_src(spark, root))


def changepoint_trend(spark: SparkSession, root: str) -> DataFrame:
    return forecast.changepoint_trend(_series(_src(spark, root)))


def _holiday_effects(s: Sources) -> DataFrame:
    train, fit, fut = _fit_and_future(s)
    return forecast.holiday_effects(train, fit, fut, forecast.company_holidays(s.companies, s.holidays))


def holiday_effects(spark: SparkSession, root: str) -> DataFrame:
    return _holiday_effects(_src(spark, root))


def additive_seasonal_forecast(spark: SparkSession, root: str) -> DataFrame:
    s = _src(spark, root)
    hol = forecast.company_holidays(s.companies, s.holidays)
    return forecast.additive_seasonal_forecast(_series(s), hol)


def forecast_model_selection(spark: SparkSession, root: str) -> DataFrame:
    """Backtest error of each model per company; the chosen model's forecast is published."""
    s = _src(spark, root)
    store = TableStore(spark)
    selection = store.write("forecast_models", model_selection.select_models(model_selection.past_predictions(_series(s))))
    store.write("chosen_forecast", model_selection.chosen_forecast(_series(s), selection))
    return selection


def _forecast_rows(s: Sources) -> DataFrame:
    train, fit, fut = _fit_and_future(s)
    eff = forecast.holiday_effects(train, fit, fut, forecast.company_holidays(s.companies, s.holidays))
    return forecast.forecast_rows(fit, fut, eff)


def revenue_forecast_writeback(spark: SparkSession, root: str) -> DataFrame:
    """Backtest MAPE and the 24-month forecast, both published; returns the forecast."""
    s = _src(spark, root)
    store = TableStore(spark)
    store.write("backtest_mape", _mape(s))
    return store.write("forecast", _forecast_rows(s))


# Reporting -----------------------------------------------------------------------------------------

def _finance(s: Sources) -> DataFrame:
    return reporting.finance_monthly(_snapshot(s), _budget(s))


def _report(s: Sources) -> DataFrame:
    return _once(s, "report", lambda: reporting.consolidated_reporting(_finance(s), _forecast_rows(s)))


def ledger_refresh(spark: SparkSession, root: str) -> DataFrame:
    """Publish staged feeds, the ledger, the finance mart and the forecast input."""
    return publish_ledger(_src(spark, root), TableStore(spark))


def warehouse_build(spark: SparkSession, root: str) -> DataFrame:
    """Publish calendar, budget, actual snapshot and valuation tables."""
    return publish_warehouse(_src(spark, root), TableStore(spark))


def consolidated_reporting_refresh(spark: SparkSession, root: str) -> DataFrame:
    """Publish the reporting table from finance rows and the forecast."""
    store = TableStore(spark)
    return store.write("reporting", _report(_src(spark, root)))


def full_refresh_run(spark: SparkSession, root: str, run_id: str | None = None,
                     warehouse: str | None = None) -> DataFrame:
    """Every step from raw tables to the reporting table.

    Passing the ``run_id`` of a stopped run resumes it: steps it committed are
    kept, the rest are redone.
    """
    return full_refresh(_src(spark, root), TableStore(spark, root=warehouse, run_id=run_id))


def latest_period(spark: SparkSession, root: str) -> DataFrame:
    return reporting.latest_period(_report(_src(spark, root)))


def scenario_series(spark: SparkSession, root: str) -> DataFrame:
    return reporting.scenario_series(_report(_src(spark, root)))


def executive_kpi_report(spark: SparkSession, root: str) -> DataFrame:
    return reporting.executive_kpi_report(_report(_src(spark, root)))


def kpi_labels(spark: SparkSession, root: str) -> DataFrame:
    return reporting.kpi_labels(reporting.executive_kpi_report(_report(_src(spark, root))))


def end_of_plan_forecast(spark: SparkSession, root: str) -> DataFrame:
    return reporting.end_of_plan_forecast(_report(_src(spark, root)))


def year_filter(spark: SparkSession, root: str, years: tuple[int, ...] = (2025, 2026)) -> DataFrame:
    return reporting.year_filter(_report(_src(spark, root)), years)


def report_years(spark: SparkSession, root: str) -> DataFrame:
    return reporting.report_years(_report(_src(spark, root)))


def ordered_report(spark: SparkSession, root: str) -> DataFrame:
    return reporting.ordered_report(_report(_src(spark, root)))


def scenario_lookup(spark: SparkSession, root: str, day: str = DAY, scenario: str = "BUD") -> DataFrame:
    return reporting.scenario_lookup(_report(_src(spark, root)), day, scenario)


def group_consolidation(spark: SparkSession, root: str) -> DataFrame:
    return reporting.group_consolidation(_report(_src(spark, root)))

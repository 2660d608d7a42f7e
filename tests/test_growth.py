"""What jobs hold and move grows with their rows, not with months, files or batches."""

from __future__ import annotations

import re
from pathlib import Path

import pytest

from revplan.plans import jobs, refresh
from revplan.sinks.tables import TableStore

BY_CUSTOMER = [
    "mrr_movements",
    "cohort_retention",
    "unit_economics",
    "what_if_outlook",
    "revenue_assurance",
    "repriced_churned_snapshot",
    "full_refresh_run",
    "ledger_refresh",
    "plan_gap_drivers",
    "month_end_close",
    "warehouse_build",
    "customer_variance",
    "year_filter",
    "kpi_labels",
    "monthly_snapshot",
    "forecast_input",
    "seasonal_forecast",
    "budget_validation_report",
    "daily_quota",
    "monthly_pacing",
    "annual_acquisition_goal",
]


@pytest.fixture
def plans(monkeypatch):
    """Plans of all tables that a job would publish or keep, with nothing stored in between."""
    tables = {}

    def keep(store, name, df, **options):
        return tables.setdefault(name, df)

    monkeypatch.setattr(TableStore, "write", keep)
    monkeypatch.setattr(TableStore, "read", lambda store, name: tables[name])
    monkeypatch.setattr(TableStore, "read_or_none", lambda store, name: tables.get(name))
    monkeypatch.setattr(jobs, "_once", lambda sources, name, build: build())
    monkeypatch.setattr(refresh, "publish_forecast", lambda *given: None)
    return lambda result: [df._jdf.queryExecution().executedPlan().toString() for df in [*tables.values(), result]]


@pytest.mark.parametrize("job", BY_CUSTOMER)
def test_customers_are_not_grouped_month_by_month(spark, sample_dirs, plans, job):
    """A customer that stays for years would otherwise take a row for each month in memory and in shuffles."""
    for plan in plans(getattr(jobs, job)(spark, sample_dirs["sf0.001"])):
        for keys in re.findall(r"(?:keys=\[|hashpartitioning\()([^\])]*)", plan):
            by_both = "customer_id#" in keys and re.search(r"month(_end)?#", keys)
            assert not by_both or "spark_grouping_id" in keys, keys


@pytest.mark.parametrize("job", ["daily_quota", "monthly_pacing", "annual_acquisition_goal"])
def test_customers_are_counted_without_reading_prices(spark, sample_dirs, plans, job):
    """Every column of a subscription would be sorted and moved to find its current row."""
    *_, plan = plans(getattr(jobs, job)(spark, sample_dirs["sf0.001"]))
    read = [columns for columns in re.findall(r"FileScan parquet \[([^\]]*)\]", plan) if "subscription_id" in columns]
    assert read and not any("mrr" in columns or "currency" in columns for columns in read)


@pytest.mark.parametrize("job", ["warehouse_build", "unit_economics"])
def test_only_sums_are_expanded_into_months(spark, sample_dirs, plans, job):
    """Customers are added up by month where their stretches begin and end, not in each month between."""
    for plan in plans(getattr(jobs, job)(spark, sample_dirs["sf0.001"])):
        by_month = re.search(r"keys=\[company_id#\d+L, month#\d+\]", plan)
        # Operators stand above those that feed them.
        assert not by_month or 0 < plan.find("explode(sequence(") < by_month.start()


def test_shuffles_are_cut_finer_than_a_small_setting(spark, sample_dirs):
    """With a fixed few partitions a task would hold more the larger the tables are."""
    plan = jobs.unit_economics(spark, sample_dirs["sf0.001"])._jdf.queryExecution().executedPlan().toString()
    assert min(map(int, re.findall(r"hashpartitioning\([^)]*, (\d+)\)", plan))) >= 400


def test_partitioned_tables_are_written_unsorted(spark, tmp_path):
    """Sorting the whole ledger by year would hold or spill all of its rows."""
    jobs.use_utc(spark)
    spark.sql(f"CREATE TABLE unsorted_ledger (id LONG, year LONG) USING parquet PARTITIONED BY (year) LOCATION '{tmp_path}/ledger'")
    try:
        plan = spark.sql("EXPLAIN INSERT INTO unsorted_ledger SELECT id, id % 5 FROM range(99)").first()[0]
    finally:
        spark.sql("DROP TABLE unsorted_ledger")
    assert "InsertIntoHadoopFsRelationCommand" in plan and "Sort" not in plan


def test_plans_are_simulated_side_by_side(spark, sample_dirs):
    """Few bytes stand for much work here, so Spark mustn't merge them into a single task."""
    plan = jobs.plan_simulation(spark, sample_dirs["sf0.001"])._jdf.queryExecution().executedPlan().toString()
    assert re.search(r"hashpartitioning\(company_id#\d+L, first_run#\d+, 8\), REPARTITION_BY_NUM", plan)

"""Publishing: reruns replace tables, restarts resume without duplicates."""

from __future__ import annotations

from compare import assert_same_rows
from revplan.plans import jobs
from revplan.plans.refresh import publish_contracts, publish_ledger, publish_warehouse
from revplan.sinks.tables import TableStore
from revplan.sources.tables import Sources

TABLES = ["contract_plan", "calendar", "budget", "snapshot", "valuation", "ledger", "finance", "forecast_input",
          "backtest_mape", "forecast", "reporting", "validation_report", "validation_lines", "validation_verdict"]


def _same_tables(spark, a: TableStore, b: TableStore):
    for t in TABLES:
        x, y = a.read(t), b.read(t)
        cols = sorted(x.columns)
        assert sorted(y.columns) == cols, t
        assert_same_rows(x.toPandas(), y.toPandas(), cols)


def test_restart_after_a_stop_equals_a_clean_run(spark, sample_dirs, tmp_path):
    root = sample_dirs["odd"]
    clean_wh, resumed_wh = str(tmp_path / "clean"), str(tmp_path / "resumed")
    jobs.full_refresh_run(spark, root, run_id="r1", warehouse=clean_wh)
    # A run stopped after its first steps, then restarted under the same id.
    partial = TableStore(spark, root=resumed_wh, run_id="r2")
    plan = publish_contracts(Sources(spark, root), partial)
    publish_warehouse(Sources(spark, root), partial, plan)
    report = jobs.full_refresh_run(spark, root, run_id="r2", warehouse=resumed_wh)
    _same_tables(spark, TableStore(spark, root=clean_wh), TableStore(spark, root=resumed_wh))
    assert report.count() == TableStore(spark, root=clean_wh).read("reporting").count()


def test_rerun_replaces_every_table(spark, sample_dirs, tmp_path):
    root = sample_dirs["sf0.001"]
    wh = str(tmp_path / "wh")
    first = jobs.full_refresh_run(spark, root, run_id="a", warehouse=wh).toPandas()
    second = jobs.full_refresh_run(spark, root, run_id="b", warehouse=wh).toPandas()
    store = TableStore(spark, root=wh)
    assert store.committed_versions("reporting") == ["a", "b"]
    assert_same_rows(second, first, list(first.columns))
    assert len(store.read("reporting").toPandas()) == len(first)


def test_resumed_run_keeps_to_its_own_tables(spark, sample_dirs, tmp_path):
    """Run a stops after its ledger, run b finishes on other data, and a goes on as if b had never been."""
    clean, shared = str(tmp_path / "clean"), str(tmp_path / "shared")
    jobs.full_refresh_run(spark, sample_dirs["odd"], run_id="a", warehouse=clean)
    publish_ledger(Sources(spark, sample_dirs["odd"]), TableStore(spark, root=shared, run_id="a"))
    jobs.full_refresh_run(spark, sample_dirs["sf0.001"], run_id="b", warehouse=shared)
    jobs.full_refresh_run(spark, sample_dirs["odd"], run_id="a", warehouse=shared)
    _same_tables(spark, TableStore(spark, root=clean, run_id="a"), TableStore(spark, root=shared, run_id="a"))

"""Month-end closes and forecast model selection against plain loops over the sample feeds."""

from __future__ import annotations

import datetime as dt
import math

import numpy as np
import pandas as pd
import pytest

from compare import assert_same_rows
from revplan.operators import closing, ledger, model_selection, staging
from revplan.plans import jobs
from revplan.sources.tables import source_scan

SCHEMA = ("subscription_id string, customer_id bigint, company_id bigint, start_date string, end_date string, mrr double, "
          "currency string, ingested_at timestamp")


def month_ends(first: dt.date, last: dt.date) -> list[dt.date]:
    return [d.date() for d in pd.date_range(first, last, freq="ME")]


def snapshots(spark, root: str, until: dt.date | None) -> pd.DataFrame:
    raw = source_scan(spark, root, "subscriptions")
    if until:
        raw = raw.filter(f"to_date(ingested_at) <= date '{until}'")
    return ledger.monthly_snapshot(ledger.subscription_months(raw)).toPandas()


@pytest.mark.parametrize("sample", ["sf0.001", "odd"])
def test_closed_figures_equal_a_snapshot_taken_on_closing_day(spark, sample_dirs, sample):
    root = sample_dirs[sample]
    got = jobs.month_end_close(spark, root).toPandas()
    final = snapshots(spark, root, None)
    now = got[got["final_customers"] > 0]
    assert_same_rows(now, final.rename(columns={"active_customers": "final_customers", "total_mrr": "final_mrr"}),
                     ["company_id", "month_end", "final_customers", "final_mrr"])
    for day in (dt.date(2024, 1, 31), dt.date(2025, 6, 30), dt.date(2026, 12, 31), dt.date(2028, 12, 31)):
        known = snapshots(spark, root, day + dt.timedelta(days=closing.GRACE_DAYS))
        known = known[known["month_end"] == day].rename(columns={"active_customers": "reported_customers", "total_mrr": "reported_mrr"})
        then = got[(got["month_end"] == day) & (got["reported_customers"] > 0)]
        assert_same_rows(then, known, ["company_id", "month_end", "reported_customers", "reported_mrr"])


def test_changed_subscriptions_equal_a_comparison_row_by_row(spark, sample_dirs):
    root = sample_dirs["odd"]
    raw = source_scan(spark, root, "subscriptions")
    got = {(r.company_id, r.month_end): r.changed_subscriptions for r in jobs.month_end_close(spark, root).collect()}
    live = [{(r.company_id, r.subscription_id): r.mrr for r in ledger.subscription_months(rows).collect() if r.month_end == day}
            for day in (dt.date(2025, 3, 31),) for rows in (raw.filter("to_date(ingested_at) <= date '2025-04-05'"), raw)]
    before, after = live
    missing = object()
    changed: dict[int, int] = {}
    for key in before.keys() | after.keys():
        changed[key[0]] = changed.get(key[0], 0) + (before.get(key, missing) != after.get(key, missing))
    assert {company: got[company, dt.date(2025, 3, 31)] for company in changed} == changed and any(changed.values())


def test_grace_beyond_every_delay_changes_nothing(spark, sample_dirs):
    got = jobs.month_end_close(spark, sample_dirs["sf0.001"], grace=10_000).toPandas()
    assert len(got) and not got["changed_subscriptions"].any()
    assert (got["reported_customers"] == got["final_customers"]).all()
    assert np.allclose(got["reported_mrr"].astype(float), got["final_mrr"].astype(float), equal_nan=True)


def test_closed_months_stay_and_stopped_runs_resume(spark, tmp_path):
    """Deliveries made up here: a price comes late, then somebody rewrites history."""
    feed, warehouse = str(tmp_path), str(tmp_path / "warehouse")

    def deliver(*rows: tuple[str, float, str]) -> None:
        out = [(name, 7, 1, "2025-01-10", None, mrr, "EUR", dt.datetime.fromisoformat(at)) for name, mrr, at in rows]
        spark.createDataFrame(out, SCHEMA).write.mode("append").parquet(f"{feed}/subscriptions.parquet")

    def close(run: str) -> dict[dt.date, tuple]:
        rows = jobs.month_end_close(spark, feed, run_id=run, warehouse=warehouse).collect()
        return {r.month_end: (r.reported_mrr, r.final_mrr, r.changed_subscriptions) for r in rows}

    january, february = dt.date(2025, 1, 31), dt.date(2025, 2, 28)
    deliver(("a", 10.0, "2025-01-11"), ("a", 12.0, "2025-02-20"))
    first = close("run-1")
    assert first[january] == (10.0, 12.0, 1) and first[february] == (12.0, 12.0, 0)
    deliver(("b", 5.0, "2025-01-20"), ("a", 15.0, "2025-04-20"))
    second = close("run-2")
    assert second[january] == (10.0, 20.0, 1)  # closed before b appeared, whatever arrival b claims
    assert second[february] == (17.0, 20.0, 1)  # was still open
    assert close("run-1")[january] == first[january]  # a resumed run goes on from what it had compared
    assert close("run-3") == second


def plain_errors(rows: pd.DataFrame) -> dict[str, list[float]]:
    """Errors of each model from every origin, each fit done anew with numpy's own solver."""
    ds, y = pd.to_datetime(rows["ds"]), rows["y"].to_numpy()
    t = (ds - ds.iloc[0]).dt.days.to_numpy(float)
    found: dict[str, list[float]] = {model: [] for model in model_selection.MODELS}
    for n in range(24, len(y)):
        ahead = [i for i in range(n, len(y)) if (ds.iloc[i].year - ds.iloc[n - 1].year) * 12 + ds.iloc[i].month - ds.iloc[n - 1].month <= 12]
        slope, level = np.polyfit(t[:n], y[:n], 1)
        ratio = pd.Series(y[:n] / (level + slope * t[:n])).groupby(ds[:n].dt.month.to_numpy()).mean()
        ratio /= ratio.mean()
        best = None
        for k in range(1, n - 1):
            x = np.column_stack([np.ones(n), t[:n], np.maximum(0, t[:n] - t[k])])
            coef = np.linalg.lstsq(x, y[:n], rcond=None)[0]
            error = ((y[:n] - x @ coef) ** 2).sum()
            if best is None or error < best[0] * (1 - 1e-9):
                best = error, t[k], coef
        for i in ahead:
            line = level + slope * t[i]
            bend = best[2] @ [1, t[i], max(0, t[i] - best[1])]
            for model, value in (("trend", line), ("seasonal", line * ratio.get(ds.iloc[i].month, 1.0)), ("bend", bend)):
                if y[i]:
                    found[model].append(abs(y[i] - max(0.0, value)) / abs(y[i]))
    return found


def test_model_errors_and_choice_equal_plain_fits(spark, sample_dirs):
    root = sample_dirs["sf0.01"]
    got = jobs.forecast_model_selection(spark, root).toPandas()
    series = jobs.forecast_input(spark, root).toPandas().dropna().sort_values("ds")
    series = series[series["ds"] <= dt.date(2026, 12, 31)]
    long = {company: rows for company, rows in series.groupby("company_id") if len(rows) > 24}
    assert set(got["company_id"]) == set(long) and len(got) == 3 * len(long)
    for company, rows in long.items():
        mine = got[got["company_id"] == company].set_index("model")
        errors = plain_errors(rows.reset_index(drop=True))
        for model, values in errors.items():
            assert mine.loc[model, "points"] == len(values)
            assert math.isclose(mine.loc[model, "mape"], np.mean(values), rel_tol=1e-7)
        assert mine["chosen"].sum() == 1 and mine.index[mine["chosen"]][0] == min(errors, key=lambda m: np.mean(errors[m]))


def test_ties_and_empty_series_choose_the_simplest_model(spark):
    months = month_ends(dt.date(2024, 1, 1), dt.date(2026, 12, 31))
    rows = [(1, d, 0.0) for d in months] + [(2, d, 100.0) for d in months] + [(3, d, 5.0) for d in months[:24]] + [(4, months[0], None)]
    series = spark.createDataFrame(rows, "company_id bigint, ds date, y double")
    selection = model_selection.select_models(model_selection.past_predictions(series))
    got = {(r.company_id, r.model): r for r in selection.collect()}
    assert {company for company, _ in got} == {1, 2}
    assert got[1, "trend"].chosen and got[1, "trend"].mape is None and got[1, "trend"].points == 0 and got[1, "trend"].origins == 12
    assert got[2, "trend"].chosen and got[2, "bend"].mape < 1e-9 and not got[2, "bend"].chosen
    ahead = model_selection.chosen_forecast(series, selection).filter("company_id = 2").orderBy("month_end").collect()
    assert len(ahead) == 24 and ahead[0].month_end == dt.date(2027, 1, 31) and all(abs(r.mrr - 100) < 1e-6 for r in ahead)
    assert model_selection.select_models(model_selection.past_predictions(series.limit(0))).count() == 0

"""Checks of jobs whose results are not fixed by one SQL statement.

Strict staging must fail on bad dates, sketches must stay within their error
bounds, the bend search must equal a brute-force search, contracts must round
trip and the churn fit must be a maximum of its likelihood.
"""

from __future__ import annotations

import datetime as dt
import json
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from revplan.operators import churn, contracts, forecast, ledger, staging
from revplan.plans import jobs
from revplan.sources.tables import SCHEMAS, source_scan


def test_strict_staging_fails_on_bad_dates(spark, sample_dirs):
    with pytest.raises(Exception, match="invalid"):
        jobs.stage_subscribers(spark, sample_dirs["odd"]).collect()
    with pytest.raises(Exception, match="invalid"):
        jobs.stage_subscriptions(spark, sample_dirs["odd"]).collect()


def test_strict_staging_fails_even_when_only_counted(spark):
    rows = [(1, 10, "2024-01-05", "SMB", dt.datetime(2024, 1, 1)), (2, 10, "2024-02-30", "Mid", dt.datetime(2024, 1, 1))]
    df = spark.createDataFrame(rows, SCHEMAS["subscribers"])
    with pytest.raises(Exception, match="invalid acquisition_date"):
        staging.stage_subscribers(df).count()


def test_strict_staging_parses_clean_rows(spark):
    rows = [
        (1, 10, "2024-01-05", "SMB", dt.datetime(2024, 1, 1)),
        (2, 10, " 2024-02-29T00:00:00", "Mid", dt.datetime(2024, 1, 1)),
        (3, 10, None, None, dt.datetime(2024, 1, 1)),
    ]
    got = staging.stage_subscribers(spark.createDataFrame(rows, SCHEMAS["subscribers"])).orderBy("customer_id").collect()
    assert [r.acquisition_date for r in got] == [dt.date(2024, 1, 5), dt.date(2024, 2, 29), None]


BUDGET_TEXT_SCHEMA = (
    "company_id long, scenario_id int, month_end string, fiscal_year int, budget_mrr double, "
    "budget_customers double, budget_arr double, ev_multiple double, note string"
)


def test_budget_staging_types_month_end_and_keeps_rows(spark):
    rows = [
        (1, 1, "2025-01-31", 2025, 100.0, 10.0, 1200.0, 5.0, "x"),
        (1, 1, "2025-01-31", 2025, 100.0, 10.0, 1200.0, 5.0, "x"),  # exact repeat stays
        (2, 1, " 2024-02-29T00:00:00 ", 2024, None, None, None, None, "y"),
        (3, 1, None, 2026, 1.0, 2.0, 12.0, None, "z"),
    ]
    got = staging.stage_budget(spark.createDataFrame(rows, BUDGET_TEXT_SCHEMA))
    assert got.columns == staging.BUDGET_COLUMNS
    assert dict(got.dtypes)["month_end"] == "date"
    out = sorted(got.collect(), key=lambda r: (r.company_id, r.month_end or dt.date.max))
    assert [(r.company_id, r.month_end) for r in out] == [
        (1, dt.date(2025, 1, 31)), (1, dt.date(2025, 1, 31)), (2, dt.date(2024, 2, 29)), (3, None)
    ]
    assert out[2].budget_mrr is None and out[3].budget_arr == 12.0


def test_budget_staging_fails_on_bad_month_end(spark):
    rows = [(1, 1, "2025-01-31", 2025, 1.0, 1.0, 12.0, 5.0, "ok"), (1, 1, "2025-02-30", 2025, 1.0, 1.0, 12.0, 5.0, "bad")]
    df = spark.createDataFrame(rows, BUDGET_TEXT_SCHEMA)
    with pytest.raises(Exception, match="invalid month_end"):
        staging.stage_budget(df).count()


@pytest.mark.parametrize("sample", ["sf0.01", "odd"])
def test_approx_customers_within_bounds(spark, sample_dirs, sample):
    root = sample_dirs[sample]
    led = ledger.subscription_months(source_scan(spark, root, "subscriptions"))
    approx = ledger.approx_active_customers(led)
    exact = ledger.monthly_snapshot(led).select("company_id", "month_end", "active_customers", "total_mrr")
    rows = approx.join(exact, ["company_id", "month_end"], "full").collect()
    assert rows and all(r.approx_customers is not None and r.active_customers is not None for r in rows)
    errs = []
    for r in rows:
        err = abs(r.approx_customers - r.active_customers) / r.active_customers
        if r.active_customers <= 100:
            assert r.approx_customers == r.active_customers
        assert err <= 0.1
        errs.append(err)
        assert (r.total_mrr is None and r[3] is None) or math.isclose(r[3], r.total_mrr, rel_tol=1e-9)
    assert sum(e <= 0.05 for e in errs) >= 0.99 * len(errs)


def test_mrr_quantiles_within_rank_bounds(spark, sample_dirs):
    led = ledger.subscription_months(source_scan(spark, sample_dirs["sf0.01"], "subscriptions"))
    q = {(r.company_id, r.month_end): r for r in ledger.live_mrr_quantiles(led).collect()}
    groups = led.filter(F.col("mrr").isNotNull()).groupBy("company_id", "month_end").agg(
        F.sort_array(F.collect_list("mrr")).alias("v")
    ).collect()
    assert len(groups) == len(q)
    for g in groups:
        v, r = g.v, q[(g.company_id, g.month_end)]
        n = len(v)
        assert r.n == n
        for level, got in [(0.5, r.p50), (0.9, r.p90), (0.99, r.p99)]:
            lo = min(max(math.floor((level - 0.01) * n), 1), n)
            hi = min(max(math.ceil((level + 0.01) * n), 1), n)
            assert v[lo - 1] <= got <= v[hi - 1]


def _brute_bend(t, y):
    best = None
    for k in range(1, len(t) - 1):
        x = np.column_stack([np.ones_like(t), t, np.maximum(0, t - t[k])])
        coef = np.linalg.lstsq(x, y, rcond=None)[0]
        sse = float(((y - x @ coef) ** 2).sum())
        if best is None or sse < best[0] * (1 - 1e-9):
            best = (sse, k, coef)
    return best


def test_changepoint_equals_brute_force(spark):
    # Made-up series with a bend at the 7th month-end, and one flat series with ties.
    ds = [dt.date(2025, m, 28) for m in range(1, 13)]
    bent = [100 + 3 * i if i < 6 else 118 + 10 * (i - 6) for i in range(12)]
    flat = [50.0] * 5
    rows = [(1, d, float(v)) for d, v in zip(ds, bent)] + [(2, d, v) for d, v in zip(ds[:5], flat)]
    df = spark.createDataFrame(rows, "company_id bigint, ds date, y double")
    got = {r.company_id: r for r in forecast.changepoint_trend(df, cutoff="2026-12-31").collect()}
    for cid, series in [(1, bent), (2, flat)]:
        d = ds[: len(series)]
        t = np.array([(x - d[0]).days for x in d], float)
        sse, k, coef = _brute_bend(t, np.array(series, float))
        assert got[cid].tau == d[k]
        assert math.isclose(got[cid].sse, sse, abs_tol=1e-6)
        assert math.isclose(got[cid].slope, coef[1], rel_tol=1e-6, abs_tol=1e-9)


def test_contract_export_round_trips_through_ingest(spark, sample_dirs, tmp_path):
    raw = source_scan(spark, sample_dirs["sf0.01"], "plan_contracts")
    chosen = contracts.chosen_contracts(raw)
    plan = contracts.plan_from_contracts(chosen)
    exported = contracts.contract_export(plan, contracts.records_from_contracts(chosen))
    again = exported.join(plan.select("company_id", "revision").distinct(), "company_id").select(
        "company_id", "revision", F.current_timestamp().alias("received_at"), F.col("contract").alias("body")
    )
    path = str(tmp_path / "contracts")
    again.write.json(path)
    back = contracts.contract_ingest(spark.read.schema(SCHEMAS["plan_contracts"]).json(path))
    cols = plan.columns
    a = sorted(tuple(r) for r in plan.select(*cols).collect())
    b = sorted(tuple(r) for r in back.select(*cols).collect())
    assert a == b
    # The exported arrays equal the delivered ones, in order.
    bodies = {r.company_id: json.loads(r.body) for r in chosen.select("company_id", "body").collect()}
    for r in exported.collect():
        doc = json.loads(r.contract)
        for key in ["meta", "exp_noise", "exp_churn", "exp_mix", "exp_channel", "export_seas"]:
            assert doc.get(key) == bodies[r.company_id].get(key)


def _loglik(pdf, m_by_seg, beta):
    ll = 0.0
    for seg, g in pdf.groupby("segment"):
        x = churn.MONTHLY_CHURN * m_by_seg[seg] * np.maximum(1.0, g["days"].to_numpy(float) / 30.0) ** (-beta)
        n, e = g["exposure"].to_numpy(float), g["events"].to_numpy(float)
        if np.any(x >= 1):
            return -np.inf
        ll += float((e * np.log(np.where(e > 0, x, 1.0)) + (n - e) * np.log1p(-x)).sum())
    return ll


def test_churn_fit_is_a_likelihood_maximum(spark, sample_dirs):
    root = sample_dirs["sf0.01"]
    subs, ev = source_scan(spark, root, "subscribers"), source_scan(spark, root, "churn_events")
    fit = churn.churn_hazard_fit(subs, ev).collect()
    exp = churn.hazard_exposures(subs, ev).toPandas()
    assert fit
    for cid in {r.company_id for r in fit}:
        rows = [r for r in fit if r.company_id == cid]
        pdf = exp[exp.company_id == cid]
        m = {r.segment: r.base_multiplier for r in rows}
        beta = rows[0].tenure_decay_beta
        best = _loglik(pdf, m, beta)
        for r in rows:
            assert r.customer_months == int(pdf[pdf.segment == r.segment]["exposure"].sum())
            assert r.events == int(pdf[pdf.segment == r.segment]["events"].sum())
        for d_beta in [-0.001, 0.001]:
            b2 = min(max(beta + d_beta, 0.0), 2.0)
            assert _loglik(pdf, m, b2) <= best + 1e-9
        for seg in m:
            for f in [0.999, 1.001]:
                m2 = dict(m)
                m2[seg] = m[seg] * f
                assert _loglik(pdf, m2, beta) <= best + 1e-9


def test_additive_forecast_recovers_trend_and_season(spark):
    # Made-up monthly series: linear growth times a yearly cycle, five years of history;
    # the last year is held out and must be predicted from the first four.
    months = [dt.date(2021 + i // 12, i % 12 + 1, 1) for i in range(60)]
    ends = [(d.replace(day=28) + dt.timedelta(days=4)).replace(day=1) - dt.timedelta(days=1) for d in months]
    y = [1000 + 20 * i + 80 * math.sin(2 * math.pi * (e.month - 1) / 12) for i, e in enumerate(ends)]
    train = [(7, e, float(v)) for e, v in zip(ends[:48], y[:48])]
    df = spark.createDataFrame(train, "company_id bigint, ds date, y double")
    hol = spark.createDataFrame([], "company_id bigint, ds date, name string")
    got = forecast.additive_seasonal_forecast(df, hol, cutoff="2030-12-31", periods=12).orderBy("ds").collect()
    assert [r.ds for r in got] == ends[48:]
    ape = [abs(r.yhat - v) / v for r, v in zip(got, y[48:])]
    assert max(ape) < 0.03
    assert all(r.yhat_lower <= r.yhat <= r.yhat_upper for r in got)


def test_signup_numbering_splits_a_hot_day_and_matches_brute_force(spark):
    # Made-up signups: company 7 has most rows on one day, with tied timestamps,
    # so the sort spreads that day over several partitions.
    from revplan.operators import acquisition

    day = dt.datetime(2025, 3, 1)
    rows = []
    for i in range(3000):
        ts = day + dt.timedelta(seconds=(i * 7919) % 600)
        rows.append((10_000 + i, 7, ts, "SMB", "web", "basic", 10.0, ts))
    for i in range(200):
        ts = dt.datetime(2025, 1, 1) + dt.timedelta(days=i % 40, seconds=i)
        rows.append((20_000 + i, 3 + i % 3, ts, " mid ", None, "pro", None, ts))
    rows.append((10_005, 7, day, "SMB", "web", "basic", 10.0, day + dt.timedelta(days=3)))  # later re-delivery
    df = spark.createDataFrame(rows, SCHEMAS["signups"])
    old = spark.conf.get("spark.sql.adaptive.coalescePartitions.enabled")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        got = acquisition.onboard_signups(df).collect()
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", old)
    first = {}
    for r in rows:
        if r[0] not in first or r[7] < first[r[0]][7]:
            first[r[0]] = r
    expected = {}
    for company in {r[1] for r in first.values()}:
        ordered = sorted((r for r in first.values() if r[1] == company), key=lambda r: (r[2], r[0]))
        for n, r in enumerate(ordered):
            expected[r[0]] = (company, 1001 + n)
    assert len(got) == len(expected) == 3200
    assert {r.signup_id: (r.company_id, r.customer_id) for r in got} == expected
    assert all(r.subscription_id == f"sub_{r.customer_id}" for r in got)

"""Plan simulation against a run that follows single customers; calibrated contracts read back."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd

from revplan.operators import contracts, simulation
from revplan.plans import jobs
from revplan.sinks.tables import TableStore
from revplan.sources.tables import Sources

RATE = 1 - 0.85 ** (1 / 12)


def one_by_one(company, runs: int) -> pd.DataFrame:
    """The same plan with every customer drawn on its own."""
    draw, out = np.random.default_rng(99), []
    known = {s.seg_key: (s.multiplier, s.decay) for s in company.segments or []}
    for run in range(runs):
        years, noise = company.years, 0.0
        start = pd.Timestamp(years[0].fiscal_year - 1, 1, 1)

        def price(year):
            return year.arpu * math.exp(draw.normal(0, company.arpu_sigma) - company.arpu_sigma**2 / 2)

        customers = [("smb", start, price(years[0])) for _ in range(int(years[0].customers_end))]
        for year in years:
            if year.reprices:
                customers = [(segment, since, price(year)) for segment, since, _ in customers]
            for month in range(1, 13):
                now, opening = pd.Timestamp(year.fiscal_year, month, 1), len(customers)
                target = max(0.0, (year.customers_end - opening) * company.shares[month - 1].share + opening * RATE)
                noise = company.new_customers_rho * noise + draw.normal(0, company.new_customers_sigma)
                for _ in range(draw.poisson(target * math.exp(noise))):
                    customers.append((draw.choice(list(known) or ["smb"]), now, price(year)))
                staying = []
                for segment, since, mrr in customers:
                    multiplier, decay = known.get(segment, (1.0, 0.1))
                    if draw.random() >= RATE * multiplier * max(1.0, (now - since).days / 30) ** -decay:
                        staying.append((segment, since, mrr))
                customers = staying
                out.append((now + pd.offsets.MonthEnd(0), len(customers), sum(c[2] for c in customers)))
    return pd.DataFrame(out, columns=["month_end", "customers", "mrr"])


def test_simulation_agrees_with_single_customers(spark, sample_dirs):
    src = Sources(spark, sample_dirs["sf0.001"])
    chosen = contracts.chosen_contracts(src.plan_contracts)
    plan = contracts.plan_from_contracts(chosen)
    weights = contracts.seasonality_weights(contracts.section_records(src.plan_contracts, "export_seas"), plan)
    assumptions = simulation.company_assumptions(plan, contracts.records_from_contracts(chosen), contracts.seasonal_share(weights))
    got = jobs.plan_simulation(spark, sample_dirs["sf0.001"]).toPandas()
    assert got.equals(jobs.plan_simulation(spark, sample_dirs["sf0.001"]).toPandas().set_index(["company_id", "month_end"]).loc[
        list(zip(got["company_id"], got["month_end"], strict=True))].reset_index())
    assert len(got) == 12 * plan.count()
    company = min(assumptions.collect(), key=lambda c: sum(y.customers_end for y in c.years))
    want = one_by_one(company, 300)
    mine = got[got["company_id"] == company.company_id].set_index("month_end")
    for day, rows in want.groupby("month_end"):
        row = mine.loc[day.date()]
        error = 4 * rows["customers"].std() * (1 / 300 + 1 / 1000) ** 0.5
        assert abs(row["mean_customers"] - rows["customers"].mean()) < max(error, 0.3)
        for level in (10, 50, 90):
            low, high = (np.quantile(rows["mrr"], min(1, max(0, level / 100 + step))) for step in (-0.1, 0.1))
            assert low * 0.999 <= row[f"mrr_p{level}"] <= high * 1.001


def test_summed_prices_have_the_right_mean_and_spread():
    draw = np.random.default_rng(3)
    customers = np.full((2, 200_000), 3)
    got = simulation.total_mrr(customers, np.array([10.0, 100.0]), 0.5, draw)
    single = np.array([10.0, 100.0])[:, None, None] * np.exp(draw.normal(-0.125, 0.5, (2, 3, 200_000)))
    want = single.sum(axis=(0, 1))
    assert math.isclose(got.mean(), want.mean(), rel_tol=0.01) and math.isclose(got.std(), want.std(), rel_tol=0.02)
    assert (simulation.total_mrr(np.zeros((1, 5)), np.array([10.0]), 0.5, draw) == 0).all()


def test_calibrated_contracts_hold_the_observed_values(spark, sample_dirs):
    root = sample_dirs["odd"]
    compared = jobs.contract_calibration(spark, root).toPandas()
    key = ["company_id", "section", "item", "parameter"]
    assert not compared.duplicated(key).any()
    parts = compared[compared["section"].isin(["exp_channel", "exp_mix", "export_seas"])].groupby(["company_id", "section"])["observed"].sum(min_count=1)
    for (_, section), total in parts.dropna().items():
        assert math.isclose(total, 12 if section == "export_seas" else 1, rel_tol=1e-9)

    store = TableStore(spark)
    store.run_id = store.committed_versions("calibrated_contracts")[-1]
    written = spark.read.schema("company_id bigint, revision int, received_at timestamp, body string").json(store.version_path("calibrated_contracts"))
    old, new = (contracts.contract_ingest(raw).drop("revision").toPandas().sort_values(["company_id", "fiscal_year"], ignore_index=True)
                for raw in (Sources(spark, root).plan_contracts, written))
    pd.testing.assert_frame_equal(old, new)
    # Seen as plans, the written contracts state what was observed, and the old value where nothing was.
    written.write.parquet(f"{store.root}/feeds/{store.run_id}/plan_contracts.parquet")
    for name in ("signups", "subscribers", "churn_events"):
        getattr(Sources(spark, root), name).write.parquet(f"{store.root}/feeds/{store.run_id}/{name}.parquet")
    again = jobs.contract_calibration(spark, f"{store.root}/feeds/{store.run_id}").toPandas().merge(compared, on=key, suffixes=("", "_before"))
    assert len(again) == len(compared)
    assert np.allclose(again["planned"].astype(float), again["observed_before"].fillna(again["planned_before"]).astype(float), rtol=1e-9, equal_nan=True)

"""The what-if outlook against a loop that carries every customer forward on its own."""

from __future__ import annotations

import datetime as dt
import math
from collections import defaultdict

import pytest

from revplan.operators import cohorts, contracts, outlook, staging
from revplan.plans import jobs
from revplan.sources.tables import Sources

RATE = 1 - 0.85 ** (1 / 12)


def leaving(churn: float, multiplier: float, decay: float, tenure: int) -> float:
    return min(1.0, churn * RATE * multiplier * tenure ** -decay)


@pytest.mark.parametrize("sample", ["sf0.001", "odd"])
def test_outlook_equals_a_loop_over_customers(spark, sample_dirs, sample):
    src = Sources(spark, sample_dirs[sample])
    got = jobs.what_if_outlook(spark, sample_dirs[sample]).collect()
    months = cohorts.customer_months(staging.lenient_subscriptions(src.subscriptions), src.churn_events).collect()
    known = {r.customer_id: (r.base_multiplier, r.tenure_decay_beta) for r in contracts.segment_churn_params(
        staging.current_subscribers(src.subscribers), contracts.section_records(src.plan_contracts, "exp_churn")).collect()}
    multiple = {(r.company_id, r.fiscal_year): r.ev_multiple for r in contracts.contract_ingest(src.plan_contracts).collect()}

    first: dict[tuple, dt.date] = {}
    for r in months:
        key = r.company_id, r.customer_id
        first[key] = min(first.get(key, r.month_end), r.month_end)
    start = dt.date(2026, 12, 31)
    want: dict[tuple, list[float]] = defaultdict(lambda: [0.0] * 4)
    for r in months:
        since = first[r.company_id, r.customer_id]
        for churn in (80, 100, 120):
            if r.month_end == start:
                left, born = 1.0, 12 * (2026 - since.year) + 12 - since.month
                multiplier, decay = (d if v is None else v for v, d in zip(known.get(r.customer_id, (None, None)), (1.0, 0.1), strict=True))
                for ahead in range(1, 25):
                    left *= 1 - leaving(churn / 100, multiplier, decay, born + ahead)
                    sums = want[r.company_id, churn, ahead]
                    sums[0] += left
                    sums[1] += left * float(r.mrr)
            if r.month_end == since and since.year == 2026:
                for entry in (since.month, since.month + 12):
                    left = 1.0
                    for ahead in range(entry, 25):
                        left *= 1 - leaving(churn / 100, 1.0, 0.1, ahead - entry) if ahead > entry else 1.0
                        sums = want[r.company_id, churn, ahead]
                        sums[2] += left
                        sums[3] += left * float(r.mrr)
    companies = {company for company, _, _ in want}
    assert len(got) == len(companies) * 27 * 24
    for r in got:
        ahead = 12 * (r.month_end.year - 2027) + r.month_end.month
        stay, stay_mrr, new, new_mrr = want[r.company_id, r.churn, ahead]
        customers, mrr = stay + r.acquisition / 100 * new, (stay_mrr + r.acquisition / 100 * new_mrr) * r.price / 100
        assert math.isclose(r.customers, customers, rel_tol=1e-9, abs_tol=1e-9) and math.isclose(r.mrr, mrr, rel_tol=1e-9, abs_tol=1e-6)
        ev = multiple.get((r.company_id, r.month_end.year))
        assert r.valuation_ev is None if ev is None else math.isclose(r.valuation_ev, mrr * 12 * ev, rel_tol=1e-9, abs_tol=1e-4)


def test_company_that_only_gains_has_a_row_for_every_month(spark):
    gained = spark.createDataFrame([(1, 5, dt.date(2026, 3, 31), 10)], "company_id bigint, customer_id bigint, month_end date, mrr int")
    nothing = spark.createDataFrame([], "customer_id bigint, base_multiplier double, tenure_decay_beta double")
    plan = spark.createDataFrame([], "company_id bigint, fiscal_year int, ev_multiple double")
    rows = outlook.what_if_outlook(gained, nothing, plan).where("churn = 100 and acquisition = 100 and price = 100").orderBy("month_end").collect()
    assert len(rows) == 24 and [r.customers for r in rows[:3]] == [0.0, 0.0, 1.0] and rows[3].customers < 1 < rows[14].customers

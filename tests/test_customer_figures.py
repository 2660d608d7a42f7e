"""Movements, retention and unit economics against plain loops over each customer's months."""

from __future__ import annotations

import datetime as dt
import math
from collections import defaultdict

import pytest

from revplan.operators import cohorts, contracts, ledger, staging
from revplan.plans import jobs
from revplan.sources.tables import Sources


def month(day: dt.date) -> int:
    return 12 * day.year + day.month - 1


def paid_months(rows) -> dict[tuple, dict[int, float]]:
    """MRR of every customer by month number."""
    found: dict[tuple, dict[int, float]] = defaultdict(dict)
    for r in rows.collect():
        own = found[r.company_id, r.customer_id]
        own[month(r.month_end)] = own.get(month(r.month_end), 0.0) + float(r.mrr or 0)
    return found


@pytest.fixture(scope="module")
def sources(spark, sample_dirs):
    return Sources(spark, sample_dirs["sf0.001"])


@pytest.fixture(scope="module")
def customers(sources):
    return paid_months(cohorts.customer_months(staging.lenient_subscriptions(sources.subscriptions), sources.churn_events))


def close(a, b) -> bool:
    return a is b if a is None or b is None else math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-6)


def test_movements(spark, sources):
    kinds = ("new", "expansion", "contraction", "churned")
    want: dict[tuple, dict] = defaultdict(lambda: dict.fromkeys([*kinds, "n_new", "n_churned"], 0.0))
    for (company, _), paid in paid_months(ledger.subscription_months(sources.subscriptions)).items():
        for at in {*paid, *(m + 1 for m in paid)}:
            before, now = paid.get(at - 1), paid.get(at)
            if not 12 * 2024 + 1 <= at <= 12 * 2028 + 11:
                continue
            change = (now or 0) - (before or 0)
            kind = "new" if before is None else "churned" if now is None else "expansion" if change > 0 else "contraction"
            row = want[company, at]
            row[kind] += change
            row["n_new"] += before is None
            row["n_churned"] += now is None
    got = jobs.mrr_movements(spark, sources.root).collect()
    assert len(got) == len(want)
    for r in got:
        row = want[r.company_id, month(r.month_end)]
        assert all(close(r[f"{kind}_mrr"], row[kind]) for kind in kinds)
        assert (r.new_customers, r.churned_customers) == (row["n_new"], row["n_churned"])


def test_customer_paying_nothing_is_still_new(spark):
    days = [dt.date(2025, 1, 31), dt.date(2025, 2, 28), dt.date(2025, 3, 31)]
    rows = [(1, 7, days[0], 0.0), (1, 7, days[1], 5.0), (1, 8, days[1], None)]
    got = ledger.mrr_movements(spark.createDataFrame(rows, "company_id bigint, customer_id bigint, month_end date, mrr double"))
    found = {r.month_end: (r.new_customers, r.new_mrr, r.expansion_mrr, r.churned_customers) for r in got.collect()}
    assert found == {days[0]: (1, 0.0, 0.0, 0), days[1]: (1, 0.0, 5.0, 0), days[2]: (0, 0.0, 0.0, 2)}


def test_retention(spark, sources, customers):
    cohort: dict[tuple, list[dict[int, float]]] = defaultdict(list)
    for (company, _), paid in customers.items():
        cohort[company, min(paid)].append(paid)
    got = jobs.cohort_retention(spark, sources.root).collect()
    assert len(got) == sum(12 * 2028 + 12 - first for _, first in cohort)
    for r in got:
        first, at = month(r.cohort), month(r.month_end)
        members = cohort[r.company_id, first]
        stay = [paid for paid in members if at in paid]
        started = sum(paid[first] for paid in members)
        assert (r.cohort_customers, r.customers) == (len(members), len(stay)) and close(r.mrr, sum(paid[at] for paid in stay))
        assert close(r.gross_retention, sum(min(paid[at], paid[first]) for paid in stay) / started if started else None)


def test_unit_economics(spark, sources, customers):
    plan = {(r.company_id, r.fiscal_year): r for r in contracts.contract_ingest(sources.plan_contracts).collect()}
    for r in jobs.unit_economics(spark, sources.root).collect():
        months = range(12 * r.fiscal_year, 12 * r.fiscal_year + 12)
        own = [paid for (company, _), paid in customers.items() if company == r.company_id]
        live = sum(at in paid for paid in own for at in months)
        new = sum(min(paid) in months for paid in own)
        at_risk = sum(at - 1 in paid for paid in own for at in months)
        lost = sum(at - 1 in paid and at not in paid for paid in own for at in months)
        arpu = sum(paid.get(at, 0) for paid in own for at in months) / live
        assert (r.new_customers, r.lost_customers) == (new, lost) and close(r.arpu, arpu)
        assert close(r.churn_rate, lost / at_risk if at_risk else None)
        spend = plan[r.company_id, r.fiscal_year].marketing_spend
        assert close(r.cac, spend / new if new and spend is not None else None)

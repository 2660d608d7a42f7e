"""Rules for odd deliveries, on small rows made up for the tests."""

from __future__ import annotations

import datetime as dt
import json
import math

from pyspark.sql import functions as F

from revplan.functions.dates import parse_iso_date
from revplan.operators import acquisition, churn, contracts, ledger
from revplan.plans import jobs

AT = dt.datetime(2026, 1, 1)
SUBSCRIPTIONS = ("subscription_id string, customer_id bigint, company_id bigint, start_date string, end_date string, "
                 "mrr double, currency string, ingested_at timestamp")


def deliveries(spark, *bodies):
    rows = [(company, 1, AT, json.dumps(body)) for company, body in enumerate(bodies, 1)]
    return spark.createDataFrame(rows, "company_id bigint, revision int, received_at timestamp, body string")


def test_exported_contract_keeps_absent_and_empty_sections_apart(spark):
    years = {"2025": {"fiscal_year": 2025, "regime": 1.5}}
    raw = deliveries(spark, {"operating_plan": years, "exp_mix": [], "exp_churn": [{"segment": " é\n"}, {"segment": "b"}]})
    chosen = contracts.chosen_contracts(raw)
    exported = contracts.contract_export(contracts.plan_from_contracts(chosen), contracts.sections_from_contracts(chosen))
    got = json.loads(exported.first().contract)
    assert got == {"operating_plan": {"2025": {"fiscal_year": 2025, "regime": 1.5}}, "exp_mix": [],
                   "exp_churn": [{"segment": " é\n"}, {"segment": "b"}]}


def test_impossible_plan_year_leaves_other_years_and_companies(spark):
    raw = deliveries(spark, {"operating_plan": {"2025": {"regime": 1}, "99999999999": {"regime": 2}}},
                     {"operating_plan": {"2026": {"regime": 1}}})
    assert {(r.company_id, r.fiscal_year) for r in contracts.contract_ingest(raw).collect()} == {(1, 2025), (2, 2026)}
    assert [(r.company_id, r.reason) for r in contracts.contract_quarantine(raw).collect()] == [(1, "impossible_year")]


def test_company_without_plan_years_keeps_its_month_weights(spark, tmp_path):
    deliveries(spark, {"operating_plan": {}, "export_seas": [{"month": 12, "seasonality_weight": 3.0}]},
               {"export_seas": []}).write.parquet(f"{tmp_path}/plan_contracts.parquet")
    got = {r.month: (r.weight, r.share) for r in jobs.seasonal_share(spark, str(tmp_path)).collect() if r.company_id == 1}
    assert len(got) == 12 and got[12] == (3.0, 1.0) and got[1] == (1.0, 1 / 14)
    rows = [(month * 100 + n, 1, dt.datetime(2025, month, 3)) for month in range(1, 13) for n in range(3 if month == 12 else 1)]
    signups(spark, rows).write.parquet(f"{tmp_path}/signups.parquet")
    assert jobs.demand_momentum(spark, str(tmp_path)).first().rho is None  # signups follow the company's own weights exactly


def signups(spark, rows):
    """(signup_id, company_id, time) rows as a signup table."""
    df = spark.createDataFrame(rows, "signup_id bigint, company_id bigint, signup_ts timestamp")
    return df.select("*", *[F.lit("x").alias(c) for c in ("segment", "channel_id", "plan_id")],
                     F.lit(1.0).alias("mrr"), F.col("signup_ts").alias("received_at"))


def test_momentum_of_equal_months_and_zero_weights_spares_other_companies(spark):
    days = [dt.datetime(2025, month, 3) for month in range(1, 13)]
    rows = [(company * 1000 + n, company, day) for company in (1, 2, 3) for n, day in enumerate(days)]
    rows += [(3900 + n, 3, days[n]) for n in (1, 2, 7)]
    weights = spark.createDataFrame([(c, m, 0.0 if c == 2 else 1.0) for c in (1, 2, 3) for m in range(1, 13)],
                                    "company_id bigint, month int, weight double")
    got = {r.company_id: r for r in acquisition.demand_momentum(signups(spark, rows), weights).collect()}
    assert set(got) == {1, 3} and got[1].rho is None and got[1].sigma is None and got[1].pairs == 11
    assert math.isfinite(got[3].rho) and got[3].sigma > 0


def test_log_factorial_for_small_and_very_large_counts(spark):
    counts = [0, 1, 2, 10, 170, 1_000_000]
    df = spark.createDataFrame([(k,) for k in counts], "k bigint").select("k", acquisition.log_factorial(F.col("k")).alias("v"))
    for k, v in df.collect():
        assert math.isclose(v, math.lgamma(k + 1), rel_tol=1e-12, abs_tol=1e-10)


def test_stray_plan_year_asks_for_its_own_days_only(spark):
    plan = spark.createDataFrame([(1, 2925), (2, 2025)], "company_id bigint, fiscal_year int")
    days = {r.company_id: sorted(r.days) for r in acquisition.opening_days(plan, months=[1]).collect()}
    assert days == {1: [dt.date(2924, 12, 31)], 2: [dt.date(2024, 12, 31)]}
    subs = spark.createDataFrame([("a", 7, 2, "2024-03-01", None, 1.0, "EUR", AT), ("b", 7, 2, "2024-04-01", None, 1.0, "EUR", AT),
                                  ("c", 8, 1, "2024-03-01", "2024-12-31", 1.0, "EUR", AT)], SUBSCRIPTIONS)
    got = acquisition.opening_customers(subs, acquisition.opening_days(plan)).collect()
    assert {r.company_id for r in got} == {2} and len(got) == 12 and {r.opening for r in got} == {1}


def test_opening_customers_of_odd_rows_equal_a_plain_count(spark):
    """Rows made up here: overlapping seats, gaps, repeats, missing ids, unusable dates and a plan year far ahead."""
    rows = [("a", 1, 1, "2024-12-31", "2025-03-31"), ("b", 1, 1, "2025-01-15", "2025-02-10"), ("c", 1, 1, "2025-06-01", None),
            ("d", None, 1, "2025-02-01", "2025-05-01"), ("e", None, 1, "2025-02-28", None), ("e", None, 1, "2025-02-28", None),
            ("f", 2, None, "2025-01-01", None), ("g", 3, 1, "soon", None), ("h", 3, 1, "2025-01-01", "never"),
            ("i", 4, 1, "2025-05-01", "2025-04-01"), ("j", 5, 2, "2025-04-02", "2025-04-30"), ("k", 6, 3, "2020-01-01", None)]
    subs = spark.createDataFrame([(*r, None, "EUR", AT) for r in rows], SUBSCRIPTIONS)
    plan = spark.createDataFrame([(1, 2025), (1, 12025), (2, 2025), (None, 2025)], "company_id bigint, fiscal_year int")
    got = acquisition.opening_customers(subs, acquisition.opening_days(plan)).selectExpr("company_id", "cast(month_end as string) as day", "opening")

    live = {}
    for day in [f"{y}-{m:02}-{d}" for y, m, d in [(2024, 12, 31), *[(2025, m, (dt.date(2025, m + 1, 1) - dt.timedelta(1)).day) for m in range(1, 12)]]]:
        for _, customer, company, start, end in rows:
            if company in (1, 2) and start != "soon" and end != "never" and start <= day and (end is None or end > day):
                live.setdefault((company, day), set()).add(customer)
    found = {(r.company_id, r.day): r.opening for r in got.collect()}
    assert {key: n for key, n in found.items() if key[1][0] != "+"} == {key: len(customers) for key, customers in live.items()}
    assert [n for key, n in found.items() if key[1][0] == "+"] == [2] * 12  # those without an end


def test_seats_of_one_customer_collapse_before_the_churn_join(spark):
    seats = spark.range(5000).select(
        F.lit(1).cast("long").alias("company_id"), F.lit(7).cast("long").alias("customer_id"),
        F.date_add(F.lit("2025-01-01").cast("date"), (F.col("id") % 59).cast("int")).alias("start_date"),
        F.when(F.col("id") % 2 == 0, F.lit("2025-06-15").cast("date")).alias("end_date"), F.lit(0.25).alias("mrr"))
    few = ledger.collapse_seats(seats)
    assert few.count() == 4
    events = spark.createDataFrame([(7, dt.date(2025, 9, 30))], "customer_id bigint, churn_date date")
    want, got = (sorted(ledger.monthly_snapshot(ledger.expand_months(churn.close_at_churn(rows, events))).collect())
                 for rows in (seats, few))
    assert got == want and len(got) == 8


def test_text_dates_take_a_time_only(spark):
    texts = ["2025-01-31T00:00:00", "2025-01-31T09:30:00.5Z", "2025-01-31Tomorrow", "2025-01-31T25:00", "2025-02-30"]
    df = spark.createDataFrame([(t,) for t in texts], "t string").select(parse_iso_date("t").alias("d"))
    assert [r.d is not None for r in df.collect()] == [True, True, False, False, False]


def test_month_end_spine_leaves_out_an_unfinished_month(spark):
    got = ledger.month_end_spine(ledger.dim_calendar(spark, "2024-01-15", "2024-03-30")).collect()
    assert sorted(r.month_end for r in got) == [dt.date(2024, 1, 31), dt.date(2024, 2, 29)]


def test_latest_budget_delivery_replaces_the_whole_row(spark, tmp_path):
    early, late = AT, AT + dt.timedelta(days=1)
    feed = spark.createDataFrame(
        [(1, 1, "2025-01-31", 2025, 10.0, 5.0, 120.0, 2.0, early), (1, 1, "2025-01-31T00:00:00", 2025, None, 6.0, 130.0, 2.0, late),
         (1, 2, "2025-01-31", 2025, 99.0, 99.0, 99.0, 9.0, late), (1, 1, "soon", 2025, 1.0, 1.0, 1.0, 1.0, late)],
        "company_id bigint, scenario_id int, month_end string, fiscal_year int, budget_mrr double, budget_customers double, "
        "budget_arr double, ev_multiple double, delivered_at timestamp")
    feed.write.parquet(f"{tmp_path}/budget_feed.parquet")
    deliveries(spark, {"operating_plan": {"2025": {"revenue_target": 240, "customers_end": 12}}}).write.parquet(
        f"{tmp_path}/plan_contracts.parquet")
    got = {r.month_end: r for r in jobs.delivered_budget_reconciliation(spark, str(tmp_path)).collect()}
    january = got[dt.date(2025, 1, 31)]
    assert len(got) == 12 and january.delivered_mrr is None and january.mrr_gap is None and january.customer_gap == 5.0

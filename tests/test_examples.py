"""Worked examples of the job rules on small made-up inputs."""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import functions as F

from revplan.operators import acquisition, churn, forecast


def test_interval_example(spark):
    d0 = dt.date(2026, 1, 1)
    rows = [(1, d0 + dt.timedelta(days=i), y) for i, y in enumerate([10.0, 12.0, 13.0, 17.0])]
    train = spark.createDataFrame(rows, "company_id bigint, ds date, y double")
    fit = forecast.trend_fit(train)
    fut = spark.createDataFrame([(1, 1, d0 + dt.timedelta(days=4))], "company_id bigint, step int, ds date")
    r = forecast.forecast_intervals(fit, fut).collect()[0]
    assert math.isclose(r.yhat, 18.5, rel_tol=1e-12)
    assert math.isclose(r.yhat_lower, 16.577673, abs_tol=1e-6)
    assert math.isclose(r.yhat_upper, 20.422327, abs_tol=1e-6)


def test_intervals_absent_below_three_points(spark):
    d0 = dt.date(2026, 1, 31)
    train = spark.createDataFrame([(1, d0, 1.0), (1, dt.date(2026, 2, 28), 2.0)], "company_id bigint, ds date, y double")
    fit = forecast.trend_fit(train)
    r = forecast.forecast_intervals(fit, forecast.future_periods(train, 1)).collect()[0]
    assert r.yhat_lower is None and r.yhat_upper is None


def test_mape_example(spark):
    split = spark.createDataFrame(
        [(1, dt.date(2026, 1, 31), 100.0, "test"), (1, dt.date(2026, 2, 28), 200.0, "test"),
         (1, dt.date(2026, 3, 31), 0.0, "test"), (2, dt.date(2026, 1, 31), 5.0, "train")],
        "company_id bigint, ds date, y double, role string",
    )
    fc = spark.createDataFrame(
        [(1, dt.date(2026, 1, 31), 110.0), (1, dt.date(2026, 2, 28), -5.0), (1, dt.date(2026, 3, 31), 3.0)],
        "company_id bigint, ds date, yhat double",
    )
    got = {r.company_id: r for r in forecast.backtest_mape(split, fc).collect()}
    assert math.isclose(got[1].mape, 0.55) and got[1].rows_used == 2
    assert got[2].mape is None and got[2].rows_used == 0


def test_acquisition_goal_and_pacing_examples(spark):
    plan = spark.createDataFrame([(1, 2025, 50.4)], "company_id bigint, fiscal_year int, customers_end double")
    openings = spark.createDataFrame(
        [(1, dt.date(2024, 12, 31), 32), (1, dt.date(2025, 1, 31), 32)], "company_id bigint, month_end date, opening bigint"
    )
    g = acquisition.annual_acquisition_goal(plan, openings).collect()[0]
    assert g.opening == 32 and math.isclose(g.goal, 23.2, rel_tol=1e-12)
    shares = spark.createDataFrame([(1, 1, 0.0743801653)], "company_id bigint, month int, share double")
    p = [r for r in acquisition.monthly_pacing(plan, openings, shares).collect() if r.month == 1][0]
    assert math.isclose(p.target, 1.7990573457, rel_tol=1e-9)
    quota = acquisition.daily_quota(acquisition.monthly_pacing(plan, openings, shares).filter("month = 2")).collect()
    assert len(quota) == 28


def test_poisson_example(spark):
    # Made-up signups: ten per day on every day of the span gives mean 10 and k 10.
    days = spark.range(0, 2192).select(F.date_add(F.lit("2023-01-01").cast("date"), F.col("id").cast("int")).alias("d"))
    sig = days.select("d", F.explode(F.sequence(F.lit(0), F.lit(9))).alias("j")).select(
        (F.datediff("d", F.lit("2023-01-01")) * 10 + F.col("j")).cast("long").alias("signup_id"),
        F.lit(5).cast("long").alias("company_id"),
        F.col("d").cast("timestamp").alias("signup_ts"),
        F.lit("SMB").alias("segment"), F.lit("CH1").alias("channel_id"), F.lit("P1").alias("plan_id"),
        F.lit(1.0).alias("mrr"), F.col("d").cast("timestamp").alias("received_at"),
    )
    r = acquisition.arrival_profile(sig).collect()
    assert len(r) == 1 and r[0].k == 10 and r[0].days == 2192
    assert math.isclose(r[0].mean, 10.0) and math.isclose(r[0].poisson_prob, 0.1251100357, rel_tol=1e-9)


def test_hazard_example(spark):
    surv = spark.createDataFrame(
        [(1, 9, dt.date(2026, 12, 21)), (2, 9, dt.date(2026, 1, 5))], "customer_id bigint, company_id bigint, acquisition_date date"
    )
    params = spark.createDataFrame([(1, 1.2, 0.12), (2, 1.2, 0.12)], "customer_id bigint, base_multiplier double, tenure_decay_beta double")
    got = {r.customer_id: r.probability for r in churn.churn_hazard(surv, params).collect()}
    assert math.isclose(got[1], 0.0161423364, rel_tol=1e-8)
    assert math.isclose(got[2], 0.0119802159, rel_tol=1e-8)

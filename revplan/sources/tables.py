"""Declared schemas of the raw source tables and a reader for them.

Every raw table is read with an explicit schema, so an all-NULL column (for
example ``end_date`` in a small delivery) keeps its type, and Parquet column
pruning and filter pushdown apply to the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

SCHEMAS: dict[str, T.StructType] = {
    "companies": T.StructType([
        T.StructField("company_id", T.LongType()),
        T.StructField("company_code", T.StringType()),
        T.StructField("company_name", T.StringType()),
        T.StructField("reporting_currency", T.StringType()),
        T.StructField("holiday_calendar", T.StringType()),
        T.StructField("created_at", T.TimestampType()),
    ]),
    "subscribers": T.StructType([
        T.StructField("customer_id", T.LongType()),
        T.StructField("company_id", T.LongType()),
        T.StructField("acquisition_date", T.StringType()),
        T.StructField("segment", T.StringType()),
        T.StructField("updated_at", T.TimestampType()),
    ]),
    "subscriptions": T.StructType([
        T.StructField("subscription_id", T.StringType()),
        T.StructField("customer_id", T.LongType()),
        T.StructField("company_id", T.LongType()),
        T.StructField("start_date", T.StringType()),
        T.StructField("end_date", T.StringType()),
        T.StructField("mrr", T.DoubleType()),
        T.StructField("currency", T.StringType()),
        T.StructField("ingested_at", T.TimestampType()),
    ]),
    "churn_events": T.StructType([
        T.StructField("event_id", T.LongType()),
        T.StructField("customer_id", T.LongType()),
        T.StructField("churn_date", T.DateType()),
        T.StructField("reason", T.StringType()),
        T.StructField("recorded_at", T.TimestampType()),
    ]),
    "signups": T.StructType([
        T.StructField("signup_id", T.LongType()),
        T.StructField("company_id", T.LongType()),
        T.StructField("signup_ts", T.TimestampType()),
        T.StructField("segment", T.StringType()),
        T.StructField("channel_id", T.StringType()),
        T.StructField("plan_id", T.StringType()),
        T.StructField("mrr", T.DoubleType()),
        T.StructField("received_at", T.TimestampType()),
    ]),
    "plan_cells": T.StructType([
        T.StructField("company_id", T.LongType()),
        T.StructField("sheet", T.StringType()),
        T.StructField("row_idx", T.IntegerType()),
        T.StructField("col_idx", T.IntegerType()),
        T.StructField("value", T.StringType()),
    ]),
    "plan_contracts": T.StructType([
        T.StructField("company_id", T.LongType()),
        T.StructField("revision", T.IntegerType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("body", T.StringType()),
    ]),
    "budget_feed": T.StructType([
        T.StructField("company_id", T.LongType()),
        T.StructField("scenario_id", T.IntegerType()),
        T.StructField("month_end", T.StringType()),
        T.StructField("fiscal_year", T.IntegerType()),
        T.StructField("budget_mrr", T.DoubleType()),
        T.StructField("budget_customers", T.DoubleType()),
        T.StructField("budget_arr", T.DoubleType()),
        T.StructField("ev_multiple", T.DoubleType()),
        T.StructField("delivered_at", T.TimestampType()),
    ]),
    "holidays": T.StructType([
        T.StructField("calendar_code", T.StringType()),
        T.StructField("ds", T.DateType()),
        T.StructField("holiday", T.StringType()),
    ]),
}


def source_scan(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read raw table ``name`` stored as ``<root>/<name>.parquet``."""
    if name not in SCHEMAS:
        raise ValueError(f"unknown source table {name!r}; known: {sorted(SCHEMAS)}")
    return spark.read.schema(SCHEMAS[name]).parquet(f"{root.rstrip('/')}/{name}.parquet")


class Sources:
    """Lazy accessor for the raw tables under one root folder; ``given`` tables stand in for those of their names."""

    def __init__(self, spark: SparkSession, root: str, **given: DataFrame):
        self.spark = spark
        self.root = root
        vars(self).update(given)
        # Results derived once per job and reused by its later steps.
        self.derived: dict[str, DataFrame] = {}

    def __getattr__(self, name: str) -> DataFrame:
        if name in SCHEMAS and name != "derived":
            return source_scan(self.spark, self.root, name)
        raise AttributeError(name)

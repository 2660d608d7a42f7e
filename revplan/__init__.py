"""Subscription-finance analytics on Spark.

From subscription feeds, customer records, churn notices, signups and
operating plans of many companies, the package builds month-end recurring
revenue ledgers, monthly budgets, valuations, budget checks, churn scores,
acquisition targets and backtested revenue forecasts, and stacks actuals,
budget and forecast in one reporting table. Every operator is a function of
DataFrames built from Spark's built-in expressions.
"""

__version__ = "0.1.0"

"""Each job against its reference SQL over the sample tables."""

from __future__ import annotations

import duckdb
import pytest

from compare import assert_same_rows
from revplan.operators.reference_sql import REFERENCE_SQL
from revplan.plans import jobs

TABLES = ["companies", "subscribers", "subscriptions", "churn_events", "signups", "plan_cells", "plan_contracts",
          "budget_feed", "holidays"]


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("set TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"create view {t} as select * from read_parquet('{root}/{t}.parquet')")
    return con


@pytest.mark.parametrize("sample", ["sf0.001", "odd", "sf0.01"])
@pytest.mark.parametrize("name", sorted(REFERENCE_SQL))
def test_job_matches_reference_sql(spark, sample_dirs, name, sample):
    root = sample_dirs[sample]
    got = getattr(jobs, name)(spark, root)
    cols = got.columns
    actual = got.toPandas()
    expected = duck(root).execute(REFERENCE_SQL[name]).df()
    assert list(expected.columns) == cols or set(expected.columns) == set(cols), (list(expected.columns), cols)
    assert_same_rows(actual, expected, cols)

"""Joins of large fact tables to dimension-sized tables.

Plan-derived tables (one row per company, company-year or company-segment)
grow with the number of companies, not with the feeds. Joining them by
``company_id`` as a shuffle join would send each company's rows to one task —
and one company (a marketplace with a reseller) holds a large share of rows.
:func:`join_dimension` therefore computes the small side once, stores it, and
broadcasts it when its row count is within a fixed bound; beyond the bound it
leaves the join to adaptive execution, which splits skewed partitions at run
time. The result is the same either way.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revplan.sinks.tables import shared_root

# Largest dimension table broadcast to every task, in rows.
BROADCAST_MAX_ROWS = 2_000_000
# Shuffles start with at least so many partitions, which adaptive execution merges up to its advisory size.
SHUFFLE_PARTITIONS = 400
# A task that writes a partitioned table keeps up to so many files open instead of sorting its rows.
OPEN_FILES = 16


def join_dimension(fact: DataFrame, dim: DataFrame, on: list[str] | str, how: str = "left",
                   max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """``fact.join(dim, on, how)``, broadcasting ``dim`` when it has at most ``max_rows`` rows."""
    shared_root(dim.sparkSession)
    dim = dim.checkpoint()
    if dim.count() <= max_rows:
        return fact.join(F.broadcast(dim), on, how)
    return fact.join(dim, on, how)


def tune_session(spark) -> None:
    """Session settings the jobs rely on: UTC days, adaptive execution with skew splitting, and tasks bounded in memory."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    spark.conf.set("spark.sql.adaptive.enabled", "true")
    spark.conf.set("spark.sql.adaptive.skewJoin.enabled", "true")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    partitions = max(SHUFFLE_PARTITIONS, int(spark.conf.get("spark.sql.shuffle.partitions")))
    spark.conf.set("spark.sql.adaptive.coalescePartitions.initialPartitionNum", str(partitions))
    spark.conf.set("spark.sql.maxConcurrentOutputFileWriters", str(OPEN_FILES))

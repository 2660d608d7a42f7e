"""Session settings and stored intermediate tables of the corpus jobs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from revplan.sinks.tables import shared_root

# Documents sent to Python at once. A document may hold several hundred
# kilobytes, so batches stay far below a worker's memory.
DOCUMENTS_PER_BATCH = 512


def prepare(spark: SparkSession) -> None:
    """Settings the corpus jobs rely on: small Arrow batches and adaptive joins."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(DOCUMENTS_PER_BATCH))
    spark.conf.set("spark.sql.adaptive.enabled", "true")
    spark.conf.set("spark.sql.adaptive.skewJoin.enabled", "true")


def stored(df: DataFrame) -> DataFrame:
    """``df`` computed once and kept in the shared checkpoint folder.

    Later reads survive the loss of the executors that computed it.
    """
    shared_root(df.sparkSession)
    return df.checkpoint()


ROW_IDENTITY = ["row_hash", "row_check"]


def row_identity(key: Column, text: Column) -> list[Column]:
    """Two hashes that together name a row by its key and text, never null.

    They join a text with what was found out about it even where keys are null
    or repeated. Rows equal in both share an identity.
    """
    return [F.xxhash64(key, text).alias(ROW_IDENTITY[0]), F.xxhash64(F.lit(1), text, key).alias(ROW_IDENTITY[1])]

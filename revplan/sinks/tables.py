"""Versioned table store for the warehouse the jobs publish.

A table ``name`` lives under ``<root>/<name>/`` as one folder per run,
``run=<run_id>``. A version is committed when Spark's job commit wrote its
``_SUCCESS`` marker. A run reads its own versions, and the greatest committed
run id of tables it hasn't written. A failed
or stopped write therefore never shows under the table's name, a rerun with a
new run id replaces the table as a whole, and a restart with the same run id
finds the versions it already committed and skips them. Nothing is deleted:
superseded versions stay for the operator's retention policy.

The root is the cluster's shared ``spark.checkpoint.dir`` unless a root is
given. Only a local session without one gets a fresh folder of its own; on a
cluster the setting is required, since executors share no local disk.
"""

from __future__ import annotations

import datetime as dt
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"
WAREHOUSE_FOLDER = "revplan-warehouse"


def shared_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session, set to a fresh one if unset."""
    root = spark.conf.get(CHECKPOINT_CONF, None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError(f"set {CHECKPOINT_CONF} to a folder every executor shares")
        root = tempfile.mkdtemp(prefix="revplan-")
        spark.conf.set(CHECKPOINT_CONF, root)
    spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def new_run_id() -> str:
    """Sortable run id: UTC time then a random suffix."""
    return dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f") + "-" + uuid.uuid4().hex[:8]


class TableStore:
    """Publish and read versioned tables under one root folder."""

    def __init__(self, spark: SparkSession, root: str | None = None, run_id: str | None = None):
        self.spark = spark
        self.root = (root or f"{shared_root(spark)}/{WAREHOUSE_FOLDER}").rstrip("/")
        self.run_id = run_id or new_run_id()
        jvm = spark.sparkContext._jvm
        self._Path = jvm.org.apache.hadoop.fs.Path
        self._conf = spark._jsparkSession.sessionState().newHadoopConf()

    def _fs(self, path: str):
        p = self._Path(path)
        return p.getFileSystem(self._conf), p

    def _exists(self, path: str) -> bool:
        fs, p = self._fs(path)
        return bool(fs.exists(p))

    def version_path(self, name: str, run_id: str | None = None) -> str:
        return f"{self.root}/{name}/run={run_id or self.run_id}"

    def committed_versions(self, name: str) -> list[str]:
        """Committed run ids of a table, oldest first."""
        base = f"{self.root}/{name}"
        if not self._exists(base):
            return []
        fs, p = self._fs(base)
        runs = []
        for st in fs.listStatus(p):
            n = st.getPath().getName()
            if st.isDirectory() and n.startswith("run=") and self._exists(f"{base}/{n}/_SUCCESS"):
                runs.append(n[len("run="):])
        return sorted(runs)

    def exists(self, name: str) -> bool:
        return bool(self.committed_versions(name))

    def is_committed(self, name: str) -> bool:
        """Whether this run already committed ``name``."""
        return self._exists(f"{self.version_path(name)}/_SUCCESS")

    def write(self, name: str, df: DataFrame, partition_by: list[str] | None = None,
              fmt: str = "parquet") -> DataFrame:
        """Publish ``df`` as this run's version of ``name`` and return it read back.

        A version this run already committed is kept as it is (restart).
        ``fmt`` is ``parquet`` or ``json`` (one JSON object per line).
        """
        path = self.version_path(name)
        if not self.is_committed(name):
            w = df.write.mode("overwrite").format(fmt)
            if partition_by:
                w = w.partitionBy(*partition_by)
            w.save(path)
        return self.spark.read.schema(df.schema).format(fmt).load(path) if fmt != "parquet" else self.spark.read.parquet(path)

    def read(self, name: str) -> DataFrame:
        """This run's version of ``name``; the latest committed one if this run has none.

        A run that is resumed after newer ones have finished therefore goes on
        from its own tables.
        """
        if self.is_committed(name):
            return self.spark.read.parquet(self.version_path(name))
        runs = self.committed_versions(name)
        if not runs:
            raise FileNotFoundError(f"table {name!r} has no committed version under {self.root}")
        return self.spark.read.parquet(self.version_path(name, runs[-1]))

    def read_appended(self, name: str, schema: str) -> DataFrame:
        """All committed versions of ``name`` together, each row with its ``run``, for tables that only grow."""
        paths = [self.version_path(name, run) for run in self.committed_versions(name)]
        if not paths:
            return self.spark.createDataFrame([], f"{schema}, run string")
        return self.spark.read.schema(f"{schema}, run string").option("basePath", f"{self.root}/{name}").parquet(*paths)

    def read_or_none(self, name: str) -> DataFrame | None:
        return self.read(name) if self.exists(name) else None

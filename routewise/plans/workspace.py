"""Shared, materialized tables of one data folder.

Several jobs start from the same clean lines, feature table and scored
candidates.  A :class:`Workspace` builds each of them once per Spark
application and writes it as Parquet under the folder named by
``spark.checkpoint.dir`` (a shared folder on a cluster), so later jobs read a
short plan instead of recomputing a long lineage, and a lost executor costs
a re-read rather than a recomputation of everything before it.
"""

from __future__ import annotations

import os
import tempfile
import threading
import uuid

from pyspark.sql import DataFrame, SparkSession

from routewise.sources.tables import Dimensions, read_dimensions, read_order_lines, read_table, table_path


_LOCK = threading.Lock()


class ScratchNotConfigured(RuntimeError):
    """No shared folder for intermediate tables is configured."""


def scratch_root(spark: SparkSession) -> str:
    """The shared folder for intermediate tables: ``spark.checkpoint.dir``.

    A session running in local mode without that setting gets a fresh
    folder of its own; on a cluster the setting is required, since a
    machine-local folder is not visible to every executor.
    """
    path = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if path:
        return path
    if not spark.sparkContext.master.startswith("local"):
        raise ScratchNotConfigured("set spark.checkpoint.dir to a folder every executor can reach")
    with _LOCK:
        path = spark.conf.get("spark.checkpoint.dir", None)
        if not path:
            path = tempfile.mkdtemp(prefix="routewise-")
            spark.conf.set("spark.checkpoint.dir", path)
            spark.sparkContext.setCheckpointDir(path)
    return path


def materialize(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as Parquet at ``path`` and return the table read back."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


_WORKSPACES: dict[tuple[str, str], "Workspace"] = {}


class Workspace:
    """Tables derived from the order lines and dimensions in ``base_dir``."""

    def __init__(self, spark: SparkSession, base_dir: str):
        self.spark = spark
        self.base_dir = base_dir
        self.root = os.path.join(scratch_root(spark), f"routewise-{uuid.uuid4().hex[:12]}")
        self._tables: dict[str, DataFrame] = {}
        self._values: dict[str, object] = {}
        # One lock per entry: building an entry may start threads that
        # build other entries.
        self._locks: dict[str, threading.RLock] = {}
        self._meta = threading.Lock()

    def _lock_for(self, name: str) -> threading.RLock:
        with self._meta:
            return self._locks.setdefault(name, threading.RLock())

    @classmethod
    def of(cls, spark: SparkSession, base_dir: str) -> "Workspace":
        """The workspace of ``base_dir`` in this Spark application."""
        key = (spark.sparkContext.applicationId, os.path.abspath(base_dir))
        with _LOCK:
            ws = _WORKSPACES.get(key)
            if ws is None:
                ws = _WORKSPACES[key] = cls(spark, base_dir)
            return ws

    def path(self, name: str) -> str:
        return os.path.join(self.root, name)

    def table(self, name: str, build) -> DataFrame:
        """Build, write and read back table ``name`` once."""
        with self._lock_for("table:" + name):
            if name not in self._tables:
                self._tables[name] = materialize(build(), self.path(name))
            return self._tables[name]

    def value(self, name: str, build):
        with self._lock_for("value:" + name):
            if name not in self._values:
                self._values[name] = build()
            return self._values[name]

    # Inputs -------------------------------------------------------------
    def raw_lines(self) -> DataFrame:
        return read_order_lines(self.spark, table_path(self.base_dir, "order_lines"))

    def dims(self) -> Dimensions:
        return self.value("dims", lambda: read_dimensions(self.spark, self.base_dir))

    def input(self, name: str) -> DataFrame:
        return read_table(self.spark, self.base_dir, name)

    # Derived tables -----------------------------------------------------
    def clean_lines(self) -> DataFrame:
        from routewise.operators.clean import clean_order_lines
        return self.table("clean_lines", lambda: clean_order_lines(self.raw_lines()))

    def features(self) -> DataFrame:
        from routewise.operators.features import build_feature_table
        return self.table("features", lambda: build_feature_table(self.clean_lines(), self.dims()))

    def scored_lines(self) -> DataFrame:
        """One row per line with coordinates, its candidates ranked best first."""
        from routewise.operators.candidates import score_lines
        # Written at once, so the faster unrolled scorer is safe here.
        return self.table("scored_lines", lambda: score_lines(self.features(), self.dims(), unrolled=True))

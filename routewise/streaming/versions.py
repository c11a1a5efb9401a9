"""The stored clean table as bucketed changes, one version per delivery.

Lines are hashed on ``row_id`` into a fixed number of buckets.  Applying a
delivery as version ``v`` looks up which of its lines are stored already,
reduces those and the new records to the latest version per line
(:func:`routewise.operators.clean.reduce_versions`), and writes only these
lines under ``data/v=<v>``.  What they replace is kept under
``replaced/v=<v>``, so that readers can leave it out.  A manifest entry
``manifest/v=<v>`` is written last; readers take the versions that have one.

Consequences:

* a merge writes as much as the delivery holds, whatever the size of the
  table.  Only a delivery that replaces a large share of the stored lines, or
  finds many versions of a bucket, writes its buckets anew as a whole;
* applying a delivery again, or replaying version ``v`` after a stop, reads
  the state *before* ``v`` and rewrites the same content, so replays and
  restarts neither lose nor duplicate lines;
* the state keeps the latest version of every line even when it is invalid
  or conflicted, so a later correction can bring the line back.

Monthly sales are kept alongside: each version stores the month totals after
applying the change of the touched lines (new surviving minus old surviving),
so corrections replace their earlier contribution.  Money is summed as
decimals, so adding and removing contributions is exact.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.errors import AnalysisException

from routewise.operators.clean import (CONFLICTED, prepare_versions, reduce_versions,
                                       surviving_lines)
from routewise.schema import CLEAN_NAMES, CLEAN_SCHEMA

BUCKETS = 64
BUCKET_PARTS = 4  # tasks over which the lines of one bucket are spread
MOST_VERSIONS = 16  # versions of a bucket after which it is written as a whole
LARGE_SHARE = 0.25  # so it is if a delivery replaces more than this share of the stored lines
MONEY = T.DecimalType(38, 10)

STATE_SCHEMA = T.StructType(CLEAN_SCHEMA.fields + [T.StructField(CONFLICTED, T.BooleanType())])
MONTHLY_SCHEMA = T.StructType([
    T.StructField("order_month", T.StringType()), T.StructField("lines", T.LongType()),
    T.StructField("sales", MONEY), T.StructField("gross_profit", MONEY),
    T.StructField("units", T.LongType())])


def bucket_of(row_id: F.Column, buckets: int) -> F.Column:
    return F.pmod(F.xxhash64(row_id), F.lit(buckets)).cast("int")


def month_contributions(lines: DataFrame, sign: int) -> DataFrame:
    """Signed per-month totals of surviving lines (null order dates left out)."""
    s = F.lit(sign)
    return (lines.where(F.col("order_date").isNotNull())
            .groupBy(F.date_format("order_date", "yyyy-MM").alias("order_month"))
            .agg((F.count("*") * s).alias("lines"),
                 (F.sum(F.col("sales").cast(MONEY)) * s).cast(MONEY).alias("sales"),
                 (F.sum(F.col("gross_profit").cast(MONEY)) * s).cast(MONEY).alias("gross_profit"),
                 (F.sum("units") * s).alias("units")))


class VersionStore:
    """Latest line versions under ``root``, updated one delivery at a time."""

    def __init__(self, spark: SparkSession, root: str, buckets: int = BUCKETS):
        self.spark = spark
        self.root = root
        self.buckets = self._layout(buckets)

    def _layout(self, buckets: int) -> int:
        """The bucket count the store was created with; a new store records ``buckets``.

        A row's bucket depends on it, so it must not change between sessions.
        """
        path = os.path.join(self.root, "layout")
        try:
            return self.spark.read.schema("buckets int").json(path).first()["buckets"]
        except AnalysisException as missing:
            if missing.getCondition() != "PATH_NOT_FOUND":
                raise
        self.spark.createDataFrame([(buckets,)], "buckets int").coalesce(1).write.json(path)
        return buckets

    # Layout -------------------------------------------------------------
    def _data(self, v: int, b: int | None = None) -> str:
        p = os.path.join(self.root, "data", f"v={v}")
        return p if b is None else os.path.join(p, f"bucket={b}")

    def _replaced(self, v: int) -> str:
        return os.path.join(self.root, "replaced", f"v={v}")

    def _monthly(self, v: int) -> str:
        return os.path.join(self.root, "monthly", f"v={v}")

    def _manifest(self, v: int) -> str:
        return os.path.join(self.root, "manifest", f"v={v}")

    def _entries(self, below: int | None = None) -> list[tuple[int, int, bool]]:
        """(version, bucket, whether it holds the whole bucket) of committed versions, oldest first."""
        try:
            # Entries that don't say so were written when every version held whole buckets.
            m = self.spark.read.schema("bucket int, whole boolean, v int").parquet(os.path.join(self.root, "manifest"))
            rows = m.select("v", "bucket", F.coalesce("whole", F.lit(True))).collect()
        except AnalysisException as missing:
            if missing.getCondition() != "PATH_NOT_FOUND":
                raise
            return []
        return sorted(tuple(r) for r in rows if below is None or r["v"] < below)

    def versions(self, below: int | None = None) -> list[tuple[int, list[int]]]:
        """Committed versions (oldest first) with the buckets each changed."""
        out: dict[int, list[int]] = {}
        for v, b, _ in self._entries(below):
            out.setdefault(v, []).append(b)
        return list(out.items())

    def _live(self, below: int | None = None) -> dict[int, list[int]]:
        """The versions that together hold each bucket, oldest first."""
        live: dict[int, list[int]] = {}
        for v, b, whole in self._entries(below):
            live[b] = [v] if whole else [*live.get(b, []), v]
        return live

    # Reads --------------------------------------------------------------
    def _stored(self, live: dict[int, list[int]]) -> DataFrame:
        """The lines of ``live`` versions with their version ``v``, replaced ones included."""
        paths = [self._data(v, b) for b, own in sorted(live.items()) for v in own]
        return (self.spark.read.schema(T.StructType(STATE_SCHEMA.fields + [T.StructField("v", T.IntegerType())]))
                .option("basePath", os.path.join(self.root, "data")).parquet(*paths))

    def state(self, below: int | None = None, buckets: set[int] | None = None) -> DataFrame:
        """Latest state rows (clean columns and ``conflicted``)."""
        live = {b: own for b, own in self._live(below).items() if buckets is None or b in buckets}
        if not live:
            return self.spark.createDataFrame([], STATE_SCHEMA)
        stored = self._stored(live)
        later = sorted({v for own in live.values() for v in own[1:]})
        if later:
            replaced = (self.spark.read.schema("row_id long, v int").option("basePath", os.path.join(self.root, "replaced"))
                        .parquet(*[self._replaced(v) for v in later]).select(F.col("row_id").alias("_id"), F.col("v").alias("_by")))
            stored = stored.join(replaced, (F.col("row_id") == F.col("_id")) & (F.col("v") < F.col("_by")), "left_anti")
        return stored.select(*STATE_SCHEMA.fieldNames())

    def clean_lines(self) -> DataFrame:
        """The clean table: surviving latest versions, one row per row_id."""
        return surviving_lines(self.state())

    def monthly(self, below: int | None = None) -> DataFrame:
        committed = [v for v, _ in self.versions(below)]
        if not committed:
            return self.spark.createDataFrame([], MONTHLY_SCHEMA)
        return self.spark.read.schema(MONTHLY_SCHEMA).parquet(self._monthly(committed[-1]))

    def monthly_sales(self) -> DataFrame:
        """Monthly lines, sales, gross profit and units of the clean table."""
        return self.monthly().select(
            "order_month", "lines", F.col("sales").cast("double"),
            F.col("gross_profit").cast("double"), "units")

    # Writes -------------------------------------------------------------
    def _replaced_by(self, new: DataFrame, version: int, touched: set[int]) -> tuple[DataFrame, set[int]]:
        """The stored lines that ``version`` writes anew, and the buckets that it writes as a whole."""
        live = {b: own for b, own in self._live(version).items() if b in touched}
        if not live:
            return self.spark.createDataFrame([], STATE_SCHEMA), touched
        old = self.state(below=version, buckets=touched)
        # Ids are compared first: they are small, and the few that return pick their lines without a shuffle.
        again = old.select("row_id").join(new.select("row_id"), "row_id", "left_semi").persist()
        if max(map(len, live.values())) >= MOST_VERSIONS or again.count() > LARGE_SHARE * self._stored(live).count():
            again.unpersist()
            return old, touched
        old.join(again, "row_id", "left_semi").write.mode("overwrite").parquet(self._replaced(version))
        again.unpersist()
        return self.spark.read.schema(STATE_SCHEMA).parquet(self._replaced(version)), touched - live.keys()

    def apply(self, records: DataFrame, version: int) -> None:
        """Merge a delivery of raw records as ``version``."""
        new = prepare_versions(records).withColumn("bucket", bucket_of(F.col("row_id"), self.buckets))
        new = new.persist()
        # The touched bucket ids are at most ``buckets`` small integers.
        touched = {r["bucket"] for r in new.select("bucket").distinct().collect()}
        whole = set()
        if touched:
            old, whole = self._replaced_by(new, version, touched)
            versions = old.unionByName(new.drop("bucket").withColumn(CONFLICTED, F.lit(False)))
            # Lines of a bucket share a few tasks, so that it gets a few files and not one from every task.
            dealt = versions.withColumns({"bucket": bucket_of(F.col("row_id"), self.buckets),
                                          "part": F.pmod(F.hash("row_id"), F.lit(BUCKET_PARTS))}).repartition("bucket", "part")
            merged = reduce_versions(dealt, "bucket", "part").drop("part")
            merged.write.mode("overwrite").partitionBy("bucket").parquet(self._data(version))
            written = self.spark.read.schema(STATE_SCHEMA).parquet(
                *[self._data(version, b) for b in sorted(touched)])
            change = month_contributions(surviving_lines(written), 1).unionByName(
                month_contributions(surviving_lines(old), -1))
        else:
            change = self.spark.createDataFrame([], MONTHLY_SCHEMA)
        months = (self.monthly(below=version).unionByName(change)
                  .groupBy("order_month")
                  .agg(F.sum("lines").alias("lines"), F.sum("sales").cast(MONEY).alias("sales"),
                       F.sum("gross_profit").cast(MONEY).alias("gross_profit"),
                       F.sum("units").alias("units"))
                  .where(F.col("lines") > 0))
        months.coalesce(1).write.mode("overwrite").parquet(self._monthly(version))
        manifest = self.spark.createDataFrame([(b, b in whole) for b in sorted(touched)], "bucket int, whole boolean")
        manifest.coalesce(1).write.mode("overwrite").parquet(self._manifest(version))
        new.unpersist()

    def next_version(self) -> int:
        done = self.versions()
        return done[-1][0] + 1 if done else 0


__all__ = ["VersionStore", "BUCKETS", "CLEAN_NAMES"]

"""Consecutive ranks over a global order without a single-task window.

``row_number()`` over an unpartitioned window moves every row into one
task.  For a bounded ``k`` a distributed top-k (``orderBy().limit(k)``) is
used instead; to rank *all* rows, the rows are range-partitioned and sorted,
each row takes its partition id and position inside the partition, the
result is written once (so the positions are fixed), and a per-partition
offset table (one row per partition) turns positions into global ranks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Above this many rows a top-k is ranked with the distributed method.
TOP_K_LIMIT = 100_000


def global_rank(df: DataFrame, order: list[Column], path: str, rank_col: str = "rank") -> DataFrame:
    """All rows of ``df`` numbered 1..n in ``order`` (which must be total).

    ``path`` is a scratch location for the positioned rows.
    """
    spark = df.sparkSession
    sorted_ = df.orderBy(*order)
    positioned = sorted_.select("*", F.spark_partition_id().alias("_part"),
                                F.monotonically_increasing_id().alias("_pos"))
    positioned.write.mode("overwrite").parquet(path)
    fixed = spark.read.parquet(path)
    parts = fixed.groupBy("_part").agg(F.count("*").alias("_n"), F.min("_pos").alias("_first"))
    # One row per partition: a window over it is small by construction.
    offsets = parts.select("_part", "_first", (F.sum("_n").over(
        Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))).alias("_before"))
    ranked = fixed.join(F.broadcast(offsets), "_part").withColumn(
        rank_col, (F.coalesce(F.col("_before"), F.lit(0)) + F.col("_pos") - F.col("_first") + 1).cast("long"))
    return ranked.drop("_part", "_pos", "_first", "_before")


def first_k(df: DataFrame, order: list[Column], k: int | None, path: str | None = None,
            rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows in ``order`` numbered from 1; all rows when ``k``
    is None or 0.  Large ``k`` needs a scratch ``path``."""
    if k and k <= TOP_K_LIMIT:
        head = df.orderBy(*order).limit(k)
        return head.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)).cast("int"))
    if path is None:
        raise ValueError("ranking more than a bounded number of rows needs a scratch path")
    ranked = global_rank(df, order, path, rank_col).withColumn(rank_col, F.col(rank_col).cast("int"))
    return ranked.where(F.col(rank_col) <= k) if k else ranked

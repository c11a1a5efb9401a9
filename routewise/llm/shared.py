"""Helpers the text operators share."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from bisect import bisect_right
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from routewise.plans.workspace import scratch_root


SCALE = 256  # steps per unit of a vector's component
LARGEST = 1 << 22  # integer components are held within this size, so that products and distances are exact


def settled(df: DataFrame) -> DataFrame:
    """``df`` computed once and kept in the shared checkpoint folder.

    Later steps read the files instead of recomputing what led to them, also
    after an executor is lost.
    """
    root = scratch_root(df.sparkSession)
    if df.sparkSession.sparkContext.getCheckpointDir() is None:
        df.sparkSession.sparkContext.setCheckpointDir(root)
    return df.checkpoint()


def stored(df: DataFrame) -> DataFrame:
    """``df`` written once as compressed columns to the shared checkpoint folder.

    Like :func:`settled`, but smaller on disk: for tables that grow with the texts.
    """
    path = f"{scratch_root(df.sparkSession)}/table-{uuid.uuid4().hex}"
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def read_documents(spark: SparkSession, base_dir: str, *columns: str) -> DataFrame:
    """The ``documents`` table of a data folder, all columns or those named."""
    documents = spark.read.parquet(f"{base_dir}/documents.parquet")
    return documents.select(*columns) if columns else documents


def text_bytes(column: pa.ChunkedArray | pa.Array) -> list[bytes]:
    """The UTF-8 bytes of an Arrow text column; null counts as empty."""
    return [value or b"" for value in column.cast(pa.binary()).to_pylist()]


def slices(batches: Iterator[pa.RecordBatch], column: str, limit: int = 8 << 20) -> Iterator[pa.RecordBatch]:
    """Cut Arrow batches so that each holds about ``limit`` bytes of text.

    Working memory then follows the limit and the longest single text, not
    the number of rows Spark puts in a batch.
    """
    for batch in batches:
        if not batch.num_rows:
            continue
        rows = max(1, int(batch.num_rows * limit / max(batch.column(column).nbytes, 1)))
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)


def finite_vectors(rows: DataFrame, column: str) -> DataFrame:
    """``rows`` without those whose vector is null or holds null, infinite or undefined components."""
    odd = F.exists(column, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return rows.where(F.col(column).isNotNull() & ~odd)


def integer_vectors(vectors: pa.Array, length: int) -> np.ndarray:
    """Rows of integer components as doubles; shorter vectors end in zeros."""
    sizes = vectors.value_lengths().to_numpy(zero_copy_only=False).astype(np.int64)
    flat = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    out = np.zeros((len(sizes), length))
    out[np.arange(length) < sizes[:, None]] = np.clip(np.floor(SCALE * flat), -LARGEST, LARGEST)
    return out


def whole_groups(frames: Iterator[pd.DataFrame], key: str) -> Iterator[pd.DataFrame]:
    """Cut a stream of rows sorted by ``key`` anew, so that rows of equal keys come together."""
    waiting: list[pd.DataFrame] = []
    for frame in frames:
        if len(frame):
            values = frame[key].to_numpy()
            if waiting and waiting[-1][key].iloc[-1] != values[0]:
                yield pd.concat(waiting, ignore_index=True)
                waiting = []
            cut = int((values != values[-1]).sum())
            if cut:
                yield pd.concat([*waiting, frame.iloc[:cut]], ignore_index=True)
                waiting = []
            waiting.append(frame.iloc[cut:])
    if waiting:
        yield pd.concat(waiting, ignore_index=True)


def union_all(parts: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, parts)


def dealt_in_order(rows: DataFrame, key: str, range_rows: int, *ties: str, both_sides: bool = False) -> DataFrame:
    """Deal ``rows`` into ranges of the non-null column ``key`` so that neighbours meet.

    Adds ``part`` (the range) and ``ahead``.  Each range lies sorted by ``key``
    and ``ties`` in one partition and ends with the rows of the next range's
    first key, marked ``ahead``; after the last range comes the first.  With
    ``both_sides`` it also begins with the rows of the last key before it,
    marked ``behind``.  Ranges begin at about every ``range_rows``-th key,
    chosen by hash; only those keys and the last ones of the ranges visit the driver.
    """
    keys = rows.select(F.col(key).alias("key"))
    begins = settled(keys.where(F.pmod(F.xxhash64("key"), F.lit(range_rows)) == 0)
                     .unionByName(keys.agg(F.min("key").alias("key")).where("key is not null")).distinct())
    context = rows.sparkSession.sparkContext
    shared = context.broadcast(sorted(row[0] for row in begins.collect()))

    @pandas_udf("int")
    def range_of(values: pd.Series) -> pd.Series:
        return pd.Series([bisect_right(shared.value, value) - 1 for value in values])

    ends = keys.groupBy(range_of("key").alias("part")).agg(F.max("key")).collect() if both_sides else []
    last = context.broadcast({row[0]: row[1] for row in ends})

    @pandas_udf("array<int>")
    def ranges(values: pd.Series) -> pd.Series:
        """The range that holds a key, the range before it if the key begins its own, and the range after it if it ends its own."""
        starts, found = shared.value, []
        for value in values:
            own = bisect_right(starts, value) - 1
            found.append([own, (own - 1) % len(starts) if starts[own] == value else None,
                          (own + 1) % len(starts) if last.value.get(own) == value else None])
        return pd.Series(found)

    dealt = rows.select("*", F.posexplode(ranges(key)).alias("_copy", "part")).where("part is not null")
    dealt = dealt.withColumns({"ahead": F.col("_copy") == 1, "behind": F.col("_copy") == 2}).drop("_copy")
    dealt = dealt.repartition("part").sortWithinPartitions("part", F.desc("behind"), "ahead", key, *ties)
    return dealt if both_sides else dealt.drop("behind")


def connected_components(links: DataFrame) -> DataFrame:
    """Label every node of an undirected graph with its component.

    ``links`` has integer columns ``a`` and ``b``.  Returns ``node`` and
    ``root`` (the smallest node of its component), one row per linked node; an
    empty graph gives no rows.  Each pass hangs every node under its smallest
    neighbour and contracts the graph accordingly, so the number of live
    nodes at least halves; only grouped minima and joins on unique keys run,
    so a node with very many links needs no group in memory.
    """
    both = links.select("a", "b").where("a <> b")
    links = settled(both.unionByName(both.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct())
    labels = None
    while not links.isEmpty():
        parents = settled(links.groupBy(F.col("a").alias("node"))
                          .agg(F.min("b").alias("low")).select("node", F.least("node", "low").alias("root")))
        if labels is None:
            labels = parents
        else:
            above = parents.select(F.col("node").alias("root"), F.col("root").alias("top"))
            labels = settled(labels.join(above, "root", "left")
                             .select("node", F.coalesce("top", "root").alias("root")))
        left = parents.select(F.col("node").alias("a"), F.col("root").alias("x"))
        right = parents.select(F.col("node").alias("b"), F.col("root").alias("y"))
        links = settled(links.join(left, "a").join(right, "b").where("x <> y")
                        .select(F.col("x").alias("a"), F.col("y").alias("b")).distinct())
    if labels is None:
        return links.select(F.col("a").alias("node"), F.col("b").alias("root"))
    return labels

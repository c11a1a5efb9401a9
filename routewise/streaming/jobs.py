"""Structured Streaming jobs over delivered files.

* :func:`start_line_ingest` reads order-line deliveries as they land, in
  arrival order, and applies each micro-batch to a
  :class:`~routewise.streaming.versions.VersionStore` (clean table and
  monthly sales).  The micro-batch id is the store version, so a batch that
  is replayed after a restart rewrites exactly what it wrote before.
* :func:`start_what_if_reviews` answers what-if requests as they arrive;
  each micro-batch's answers are written under their batch id, so a
  replayed batch overwrites its own answers and no request is answered
  twice.

No watermark is set: late records are never dropped.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from routewise.schema import RAW_SCHEMA
from routewise.streaming.versions import VersionStore


def _file_stream(spark: SparkSession, source: str, schema: T.StructType, files_per_batch: int) -> DataFrame:
    return (spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch)
            .parquet(source))


def start_line_ingest(spark: SparkSession, source: str, store: VersionStore, checkpoint: str,
                      files_per_batch: int = 1) -> StreamingQuery:
    """Apply every delivery file under ``source`` (a path or glob) to ``store``;
    processes what is available and stops (restartable from ``checkpoint``)."""
    stream = _file_stream(spark, source, RAW_SCHEMA, files_per_batch)
    return (stream.writeStream
            .foreachBatch(lambda df, batch_id: store.apply(df, batch_id))
            .option("checkpointLocation", checkpoint)
            .trigger(availableNow=True)
            .start())


WHAT_IF_REQUEST_SCHEMA = T.StructType([
    T.StructField("request_id", T.LongType()), T.StructField("order_id", T.StringType()),
    T.StructField("requested_at", T.TimestampType())])


def start_what_if_reviews(spark: SparkSession, source: str, answer: Callable[[DataFrame], DataFrame],
                          out_dir: str, checkpoint: str, files_per_batch: int = 1) -> StreamingQuery:
    """Answer request files under ``source`` with ``answer`` and store the
    answers of each micro-batch under ``out_dir/batch=<id>``."""
    stream = _file_stream(spark, source, WHAT_IF_REQUEST_SCHEMA, files_per_batch)

    def batch(df: DataFrame, batch_id: int) -> None:
        answer(df).write.mode("overwrite").parquet(os.path.join(out_dir, f"batch={batch_id}"))

    return (stream.writeStream.foreachBatch(batch)
            .option("checkpointLocation", checkpoint)
            .trigger(availableNow=True)
            .start())


def read_answers(spark: SparkSession, out_dir: str, schema: T.StructType) -> DataFrame:
    """All stored answers (the batch partition column dropped)."""
    try:
        return spark.read.schema(schema).parquet(out_dir).select(*schema.fieldNames())
    except Exception as exc:
        if "PATH_NOT_FOUND" in str(exc):
            return spark.createDataFrame([], schema)
        raise

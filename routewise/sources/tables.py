"""Readers for the order-line extract and the dimension tables.

Every reader binds columns by name: a source whose columns come in another
order gives the same rows, and a source that lacks a required column fails
with an error naming it before anything is written.
"""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from routewise.schema import FACTORY_COLUMNS, RAW_COLUMNS, SOURCE_COLUMNS


class MissingColumnsError(ValueError):
    """A source lacks columns that the declared schema requires."""


class DimensionKeyError(ValueError):
    """A dimension table has a null or repeated key."""


def table_path(base_dir: str, name: str) -> str:
    """Location of table ``name`` stored as ``<base_dir>/<name>.parquet``."""
    return os.path.join(base_dir, f"{name}.parquet")


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(base_dir, name))


def bind_by_name(df: DataFrame, columns: list[tuple[str, T.DataType]],
                 required: list[str] | None = None) -> DataFrame:
    """Select ``columns`` by name and cast each to its declared type.

    Columns absent from ``df`` fail if they are in ``required`` (default: all)
    and are added as nulls otherwise.
    """
    present = set(df.columns)
    required = [n for n, _ in columns] if required is None else required
    missing = [n for n in required if n not in present]
    if missing:
        raise MissingColumnsError(f"missing required column(s): {', '.join(missing)}")
    return df.select([
        (F.col(n) if n in present else F.lit(None)).cast(t).alias(n) for n, t in columns
    ])


def read_order_lines(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Order lines as delivered, bound by name to the raw schema.

    Parquet keeps its own types; CSV is read with every column as text (so
    postal codes keep their leading zeros) and cast by name.  The 18 source
    columns are required; ``ingested_at`` is added by the loader and may be
    absent from a hand-made extract, in which case it is null.
    """
    if fmt == "csv":
        df = (spark.read.option("header", True).option("escape", '"')
              .option("multiLine", True).option("encoding", "UTF-8")
              .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
              .csv(path))
    else:
        df = spark.read.format(fmt).load(path)
    return bind_by_name(df, RAW_COLUMNS, required=[n for n, _ in SOURCE_COLUMNS])


def store_raw_order_lines(lines: DataFrame, path: str) -> DataFrame:
    """Write the raw table unchanged and return it read back."""
    lines.write.mode("overwrite").parquet(path)
    return lines.sparkSession.read.parquet(path)


@dataclass
class Dimensions:
    """The factory network and the state centroids, validated.

    ``factory_rows`` and ``location_rows`` are the checked row counts; they
    bound what later joins broadcast.
    """

    factories: DataFrame
    locations: DataFrame
    factory_rows: int
    location_rows: int


def _check_keys(df: DataFrame, table: str, keys: list[str]) -> int:
    aggs = [F.count("*").alias("n")]
    for k in keys:
        aggs += [F.count_distinct(k).alias(f"d_{k}"),
                 F.count_if(F.col(k).isNull()).alias(f"z_{k}")]
    row = df.agg(*aggs).first()
    n = row["n"]
    for k in keys:
        if row[f"z_{k}"]:
            raise DimensionKeyError(f"{table}.{k} has {row[f'z_{k}']} null value(s)")
        if row[f"d_{k}"] != n:
            raise DimensionKeyError(f"{table}.{k} repeats a value")
    return n


def load_dimensions(factories: DataFrame, locations: DataFrame) -> Dimensions:
    """Validate both dimensions and mark the default (first declared) factory."""
    factories = bind_by_name(factories, [
        ("factory_ord", T.IntegerType()), ("factory_id", T.StringType()),
        ("factory_name", T.StringType()), ("division", T.StringType()),
        ("lat", T.DoubleType()), ("lon", T.DoubleType()), ("city", T.StringType()),
        ("capacity_per_day", T.LongType())])
    locations = bind_by_name(locations, [
        ("state_province", T.StringType()), ("lat", T.DoubleType()), ("lon", T.DoubleType())])
    nf = _check_keys(factories, "factories", ["factory_id", "factory_ord"])
    nl = _check_keys(locations, "locations", ["state_province"])
    if nf == 0:
        raise DimensionKeyError("factories is empty; at least the default factory is required")
    first = factories.agg(F.min("factory_ord").alias("m"))
    marked = (factories.crossJoin(F.broadcast(first))
              .withColumn("is_default", F.col("factory_ord") == F.col("m"))
              .select(*FACTORY_COLUMNS, "is_default"))
    return Dimensions(_local(marked, nf), _local(locations, nl), nf, nl)


# Dimensions up to this many rows are held as local relations once checked,
# so later plans broadcast them without scanning their files again.
LOCAL_DIMENSION_ROWS = 10_000


def _local(df: DataFrame, rows: int) -> DataFrame:
    if rows > LOCAL_DIMENSION_ROWS:
        return df
    return df.sparkSession.createDataFrame(df.collect(), df.schema)


def read_dimensions(spark: SparkSession, base_dir: str) -> Dimensions:
    return load_dimensions(read_table(spark, base_dir, "factories"),
                           read_table(spark, base_dir, "locations"))

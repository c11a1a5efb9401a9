"""Cleaning of delivered order lines.

Order matters: trimming can turn two records into exact repeats, so strings
are stripped and dates parsed before versions are compared.

Versions of a line are reduced with one shuffle on ``row_id``: a single
window sorted by ``ingested_at`` descending gives, for the first row of each
line, the min and max (as structs over every column) of all records that
share the latest arrival time.  Equal min and max means those records are
copies of one version; different means the source delivered two conflicting
versions at once, and the line is dropped.  Exact repeats therefore collapse
without a separate de-duplication shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from routewise.functions.columns import parse_day_month_year, strip_space
from routewise.schema import CLEAN_NAMES

CONFLICTED = "conflicted"


def trim_strings(df: DataFrame) -> DataFrame:
    """Strip leading and trailing Unicode white space from every string column."""
    return df.select([
        strip_space(f.name).alias(f.name) if isinstance(f.dataType, T.StringType) else F.col(f.name)
        for f in df.schema.fields
    ])


def parse_dates(df: DataFrame, columns=("order_date", "ship_date")) -> DataFrame:
    """Parse day-month-year text; failures become null and the row stays."""
    return df.withColumns({c: parse_day_month_year(c) for c in columns})


def prepare_versions(raw: DataFrame) -> DataFrame:
    """Trimmed, typed records: one per delivered record, repeats included."""
    return parse_dates(trim_strings(raw.select(*CLEAN_NAMES))).where(F.col("row_id").isNotNull())


def reduce_versions(versions: DataFrame, *within: str) -> DataFrame:
    """One row per ``row_id``: its latest version and whether it is conflicted.

    With further columns ``within``: one row for each of their values, too.

    ``versions`` holds the clean columns and optionally a boolean
    ``conflicted`` column (a previously reduced state); records without it
    count as unconflicted.  Reducing a union of states and new records gives
    the same result as reducing all records at once, which is what makes
    incremental merges and replays exact.
    """
    if CONFLICTED not in versions.columns:
        versions = versions.withColumn(CONFLICTED, F.lit(False))
    w = Window.partitionBy("row_id", *within).orderBy(F.col("ingested_at").desc_nulls_last())
    # The record travels once, as a struct; only what the window sorts by stands beside it.
    records = versions.select("row_id", "ingested_at", *within, CONFLICTED, F.struct(*CLEAN_NAMES).alias("_record"))
    ranked = records.select(
        *within,
        F.row_number().over(w).alias("_rn"),
        F.max("_record").over(w).alias("_hi"),
        F.min("_record").over(w).alias("_lo"),
        F.max(CONFLICTED).over(w).alias("_any_conflict"),
    )
    return (ranked.where(F.col("_rn") == 1)
            .select(*[F.col("_hi")[c].alias(c) for c in CLEAN_NAMES], *within,
                    (F.col("_any_conflict") | ~F.col("_hi").eqNullSafe(F.col("_lo")))
                    .alias(CONFLICTED)))


def is_valid_line() -> F.Column:
    """sales > 0 and units > 0; a null in either fails."""
    return F.coalesce((F.col("sales") > 0) & (F.col("units") > 0), F.lit(False))


def surviving_lines(state: DataFrame) -> DataFrame:
    """Lines whose latest version is unconflicted and valid."""
    return state.where(~F.col(CONFLICTED) & is_valid_line()).select(*CLEAN_NAMES)


def clean_order_lines(raw: DataFrame) -> DataFrame:
    """Raw order lines to one typed, trimmed, valid row per ``row_id``."""
    return surviving_lines(reduce_versions(prepare_versions(raw)))

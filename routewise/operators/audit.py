"""Audit and profiling of raw order lines, before any cleaning.

The audit reports and never drops or fails on bad rows; checks that need a
column the extract lacks are skipped and the column is reported missing.
Counts for all columns come from one aggregate pass; quantiles use the exact
distributed order statistics of :mod:`routewise.functions.quantiles`.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from routewise.functions.columns import parse_day_month_year, strip_space
from routewise.functions.quantiles import exact_quantiles
from routewise.schema import MONEY_COLUMNS, SOURCE_COLUMNS

REPORT_SCHEMA = T.StructType([
    T.StructField("check_name", T.StringType()), T.StructField("col", T.StringType()),
    T.StructField("value", T.DoubleType()), T.StructField("detail", T.StringType())])

CATEGORY_COLUMNS = ["division", "region", "ship_mode", "country_region"]
GAP_RANGE_DAYS = (0, 30)
IQR_FACTOR = 1.5


def _row(check, col=None, value=None, detail=None):
    return F.struct(F.lit(check).cast("string").alias("check_name"),
                    F.lit(col).cast("string").alias("col"),
                    (value if value is not None else F.lit(None)).cast("double").alias("value"),
                    (detail if detail is not None else F.lit(None)).cast("string").alias("detail"))


def date_gaps(raw: DataFrame) -> DataFrame:
    """Parsed dates and ship minus order in days (null unless both parse)."""
    od = parse_day_month_year(strip_space("order_date"))
    sd = parse_day_month_year(strip_space("ship_date"))
    return raw.select(od.alias("od"), sd.alias("sd")).withColumn("gap", F.datediff("sd", "od"))


def _money(raw: DataFrame, c: str):
    return F.col(c).cast("double") if c in raw.columns else None


def data_quality_audit(raw: DataFrame) -> DataFrame:
    """One long report: (check_name, col, value, detail)."""
    cols = raw.columns
    required = [n for n, _ in SOURCE_COLUMNS]
    rows = [_row("n_rows", value=F.count("*")), _row("n_cols", value=F.lit(len(cols)))]
    rows += [_row("missing_column", n, F.lit(1)) for n in required if n not in cols]
    rows += [_row("nulls", c, F.count_if(F.col(c).isNull())) for c in cols]
    s, u, g, k = (_money(raw, c) for c in MONEY_COLUMNS)
    if s is not None and g is not None and k is not None:
        rows.append(_row("financial_inconsistent", value=F.count_if(F.abs(k + g - s) > 0.01)))
    if s is not None:
        rows.append(_row("non_positive_sales", value=F.count_if(s <= 0)))
    if u is not None:
        rows.append(_row("non_positive_units", value=F.count_if(u <= 0)))
    if k is not None:
        rows.append(_row("negative_cost", value=F.count_if(k < 0)))
    have_dates = "order_date" in cols and "ship_date" in cols
    base = raw
    if have_dates:
        od = parse_day_month_year(strip_space("order_date"))
        sd = parse_day_month_year(strip_space("ship_date"))
        base = raw.withColumns({"_od": od, "_sd": sd}).withColumn("_gap", F.datediff("_sd", "_od"))
        lo, hi = GAP_RANGE_DAYS
        for name, c in (("order_date", "_od"), ("ship_date", "_sd")):
            rows.append(_row("date_min", name, detail=F.date_format(F.min(c), "yyyy-MM-dd")))
            rows.append(_row("date_max", name, detail=F.date_format(F.max(c), "yyyy-MM-dd")))
        rows += [_row("gap_min", value=F.min("_gap")), _row("gap_max", value=F.max("_gap")),
                 _row("gap_mean", value=F.avg("_gap")),
                 _row("gap_anomaly", value=F.when(
                     F.count_if((F.col("_gap") < lo) | (F.col("_gap") > hi)) > 0, 1).otherwise(0))]
    # One pass for every count above.
    counts = base.agg(F.array(*rows).alias("r")).select(F.explode("r").alias("r")).select("r.*")
    parts = [counts]
    # Distinct values of the category columns, as delivered, in one pass.
    present = [c for c in CATEGORY_COLUMNS if c in cols]
    if present:
        pairs = raw.select(F.explode(F.array(*[
            F.struct(F.lit(c).alias("col"), F.col(c).cast("string").alias("detail")) for c in present
        ])).alias("p")).select("p.*").where(F.col("detail").isNotNull()).distinct()
        parts.append(pairs.select(F.lit("category").alias("check_name"), "col",
                                  F.lit(None).cast("double").alias("value"), "detail"))
    parts.append(iqr_report(raw))
    parts.append(duplicate_report(raw))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select(*[F.col(f.name).cast(f.dataType) for f in REPORT_SCHEMA.fields])


def duplicate_report(raw: DataFrame) -> DataFrame:
    """Rows equal to an earlier row in every column (nulls equal).

    Rows travel as 128 bits of hashes, which also cover where the nulls stand.
    """
    parts = [*raw.columns, *[F.col(c).isNull() for c in raw.columns]]
    repeats = raw.groupBy(F.xxhash64(*parts).alias("a"), F.xxhash64(F.lit(1), *parts).alias("b")).count().agg(F.sum(F.col("count") - 1).alias("v"))
    return repeats.select(F.lit("duplicate_rows").alias("check_name"), F.lit(None).cast("string").alias("col"),
                          F.coalesce(F.col("v"), F.lit(0)).cast("double").alias("value"),
                          F.lit(None).cast("string").alias("detail"))


def iqr_fences(raw: DataFrame, columns=MONEY_COLUMNS) -> list[tuple[str, float, float, float, float]]:
    """(col, q1, q3, lower fence, upper fence) with exact quartiles, all columns at once."""
    out, columns = [], [c for c in columns if c in raw.columns]
    with ThreadPoolExecutor(max_workers=max(1, len(columns))) as pool:
        quartiles = list(pool.map(lambda c: exact_quantiles(raw, c, [0.25, 0.75]), columns))
    for c, q in zip(columns, quartiles):
        q1, q3 = q[0.25], q[0.75]
        if q1 is None:
            out.append((c, None, None, None, None))
            continue
        iqr = q3 - q1
        out.append((c, q1, q3, q1 - IQR_FACTOR * iqr, q3 + IQR_FACTOR * iqr))
    return out


def outlier_counts(raw: DataFrame, fences) -> DataFrame:
    """One row per measure: q1, q3, fences and the count strictly outside."""
    aggs = []
    for c, q1, q3, lo, hi in fences:
        x = F.col(c).cast("double")
        cnt = (F.count_if((x < F.lit(lo)) | (x > F.lit(hi))) if lo is not None else F.lit(0))
        aggs.append(F.struct(F.lit(c).alias("col"), F.lit(q1).cast("double").alias("q1"),
                             F.lit(q3).cast("double").alias("q3"),
                             F.lit(lo).cast("double").alias("lower_fence"),
                             F.lit(hi).cast("double").alias("upper_fence"),
                             cnt.cast("long").alias("outliers")))
    if not aggs:
        return raw.sparkSession.createDataFrame(
            [], "col string, q1 double, q3 double, lower_fence double, upper_fence double, outliers long")
    return raw.agg(F.array(*aggs).alias("a")).select(F.explode("a").alias("a")).select("a.*")


def iqr_report(raw: DataFrame) -> DataFrame:
    per = outlier_counts(raw, iqr_fences(raw))
    names = ("q1", "q3", "lower_fence", "upper_fence", "outliers")
    rows = F.array(*[F.struct(F.lit(n).alias("check_name"), F.col("col"),
                              F.col(n).cast("double").alias("value"),
                              F.lit(None).cast("string").alias("detail")) for n in names])
    return per.select(F.explode(rows).alias("r")).select("r.*")


# Profiles -----------------------------------------------------------------

def profile_date_gap(raw: DataFrame) -> DataFrame:
    gaps = date_gaps(raw).where(F.col("gap").isNotNull())
    q = exact_quantiles(gaps, "gap", [0.25, 0.5, 0.75])
    return gaps.agg(
        F.count("*").alias("n"), F.avg("gap").alias("mean"),
        F.when(F.count("*") >= 2, F.stddev_samp("gap")).alias("std"),
        F.min("gap").cast("long").alias("gap_min"),
        F.lit(q[0.25]).cast("double").alias("p25"), F.lit(q[0.5]).cast("double").alias("p50"),
        F.lit(q[0.75]).cast("double").alias("p75"), F.max("gap").cast("long").alias("gap_max"))


def profile_year_crosstab(raw: DataFrame) -> DataFrame:
    """Lines per (order year, ship year) over the full grid of years that occur."""
    both = date_gaps(raw).where(F.col("gap").isNotNull()).select(
        F.year("od").alias("order_year"), F.year("sd").alias("ship_year"))
    counts = both.groupBy("order_year", "ship_year").count()
    # Pivoting on ship year builds the grid from the small count table;
    # absent cells become 0 and the table is turned back to long form.
    wide = counts.groupBy("order_year").pivot("ship_year").agg(F.first("count")).na.fill(0)
    years = [c for c in wide.columns if c != "order_year"]
    if not years:
        return counts.select("order_year", "ship_year", F.col("count").cast("long").alias("lines"))
    long = wide.unpivot("order_year", years, "ship_year", "lines")
    return long.select(F.col("order_year").cast("int"), F.col("ship_year").cast("int"),
                       F.col("lines").cast("long"))


def profile_value_counts(raw: DataFrame, column: str = "division") -> DataFrame:
    return (raw.where(F.col(column).isNotNull()).groupBy(column)
            .agg(F.count("*").alias("lines"))
            .orderBy(F.col("lines").desc(), F.col(column)))


def profile_correlations(raw: DataFrame, columns=MONEY_COLUMNS) -> DataFrame:
    """Pearson correlation for every ordered pair, on pairwise-complete rows."""
    aggs = []
    for a in columns:
        for b in columns:
            x, y = F.col(a).cast("double"), F.col(b).cast("double")
            both = x.isNotNull() & y.isNotNull()
            xm, ym = F.when(both, x), F.when(both, y)
            corr = F.try_divide(F.covar_samp(xm, ym), F.sqrt(F.var_samp(xm) * F.var_samp(ym)))
            corr = F.when(F.count_if(both) >= 2, F.least(F.lit(1.0), F.greatest(F.lit(-1.0), corr)))
            aggs.append(F.struct(F.lit(a).alias("col_a"), F.lit(b).alias("col_b"), corr.alias("corr")))
    return raw.agg(F.array(*aggs).alias("p")).select(F.explode("p").alias("p")).select("p.*")


def profile_geo_cardinality(raw: DataFrame) -> DataFrame:
    return raw.agg(
        F.count_distinct(F.struct("city", "state_province", "country_region")).alias("places"),
        F.count_distinct("state_province").alias("states"))


"""Business reports over the whole feature table.

Scores come from the whole table and are never rescaled by a report.  Every
report is a partial aggregate per task, one exchange of group rows and a
final aggregate; top-k reports end with a unique tie-breaker and a bounded
``limit``.  Groups with a null key are left out.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from routewise.functions.columns import r1, r2
from routewise.functions.quantiles import exact_quantiles


def top_k(df: DataFrame, order: list[Column], k: int, rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows in ``order`` (which must end with a unique key),
    numbered 1..k.  The sort is a distributed top-k; the numbering window
    sees at most ``k`` rows."""
    head = df.orderBy(*order).limit(k)
    return head.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)).cast("int"))


def order_month(c: str = "order_date") -> Column:
    return F.date_format(F.col(c), "yyyy-MM")


def factory_summary(features: DataFrame) -> DataFrame:
    f = features.where(F.col("assigned_factory_name").isNotNull())
    out = f.groupBy(F.col("assigned_factory_name").alias("factory_name")).agg(
        F.count_distinct("order_id").alias("orders"),
        r2(F.sum("sales")).alias("sales"),
        r2(F.sum("gross_profit")).alias("profit"),
        r2(F.avg("simulated_lead_time_days")).alias("avg_lead_time"),
        r2(F.avg("shipping_distance_km")).alias("avg_distance_km"),
        r2(F.avg("shipping_efficiency_score")).alias("avg_efficiency"),
        r2(F.avg("operational_risk_score")).alias("avg_risk"),
        F.max("factory_utilization_score").alias("utilization"),
    )
    return out.orderBy(F.col("avg_efficiency").desc_nulls_last(), "factory_name")


def regional_summary(features: DataFrame) -> DataFrame:
    f = features.where(F.col("region").isNotNull())
    out = f.groupBy("region").agg(
        F.count_distinct("order_id").alias("orders"),
        r2(F.sum("sales")).alias("sales"),
        r2(F.sum("gross_profit")).alias("profit"),
        r2(F.avg("simulated_lead_time_days")).alias("avg_lead_time"),
        r2(F.avg("operational_risk_score")).alias("avg_risk"),
    )
    return out.orderBy(F.col("sales").desc_nulls_last(), "region")


def monthly_sales(features: DataFrame) -> DataFrame:
    return (features.where(F.col("order_date").isNotNull())
            .groupBy(order_month().alias("order_month"))
            .agg(F.sum("sales").alias("sales"), F.sum("gross_profit").alias("gross_profit"))
            .orderBy("order_month"))


def monthly_lead_time(features: DataFrame) -> DataFrame:
    return (features.where(F.col("order_date").isNotNull())
            .groupBy(order_month().alias("order_month"))
            .agg(F.avg("simulated_lead_time_days").alias("avg_lead_time"))
            .orderBy("order_month"))


def flow_edges(features: DataFrame) -> DataFrame:
    """Division -> factory and factory -> region line counts in one pass."""
    div, fac, reg = F.col("division"), F.col("assigned_factory_name"), F.col("region")
    counted = features.groupingSets([[div, fac], [fac, reg]], div, fac, reg).agg(
        F.grouping("division").alias("g_div"), F.count("*").alias("lines"))
    first = counted.where((F.col("g_div") == 0) & div.isNotNull() & fac.isNotNull()).select(
        F.lit("division_factory").alias("stage"), div.alias("source"), fac.alias("target"), "lines")
    second = counted.where((F.col("g_div") == 1) & fac.isNotNull() & reg.isNotNull()).select(
        F.lit("factory_region").alias("stage"), fac.alias("source"), reg.alias("target"), "lines")
    return first.unionByName(second)


def business_leaders(features: DataFrame) -> DataFrame:
    region = regional_summary(features).limit(1).select(F.col("region").alias("top_sales_region"))
    factory = factory_summary(features).limit(1).select(F.col("factory_name").alias("top_efficiency_factory"))
    means = features.agg(F.avg("simulated_lead_time_days").alias("avg_lead_time"),
                         F.avg("shipping_distance_km").alias("avg_distance_km"))
    # Each side has at most one row; outer joins keep the means when a
    # leader is missing.
    return (means.join(F.broadcast(region), how="left").join(F.broadcast(factory), how="left")
            .select("top_sales_region", "top_efficiency_factory", "avg_lead_time", "avg_distance_km"))


def risk_overview(features: DataFrame) -> DataFrame:
    return features.agg(
        F.avg("operational_risk_score").alias("avg_risk"),
        F.avg("recommendation_confidence").alias("avg_confidence"),
        F.try_divide(F.lit(100.0) * F.count_if(F.col("operational_risk_score") > 65), F.count("*")).alias("pct_high_risk"),
    )


def riskiest_products(features: DataFrame, k: int = 8) -> DataFrame:
    per = (features.where(F.col("product_name").isNotNull())
           .groupBy("product_name").agg(F.avg("operational_risk_score").alias("avg_risk")))
    return top_k(per, [F.col("avg_risk").desc_nulls_last(), F.col("product_name")], k).select(
        "rank", "product_name", "avg_risk")


def region_risk(features: DataFrame) -> DataFrame:
    return (features.where(F.col("region").isNotNull()).groupBy("region")
            .agg(F.avg("operational_risk_score").alias("avg_risk"))
            .orderBy(F.col("avg_risk").desc_nulls_last(), "region"))


def factory_bottlenecks(features: DataFrame) -> DataFrame:
    return (features.where(F.col("assigned_factory_name").isNotNull())
            .groupBy(F.col("assigned_factory_name").alias("factory_name"))
            .agg(F.max("factory_utilization_score").alias("utilization"),
                 F.avg("operational_risk_score").alias("avg_risk"),
                 F.count_distinct("order_id").alias("orders")))


def low_margin_threshold(features: DataFrame, p: float = 0.1) -> float | None:
    """Exact ``p`` quantile of profit_margin (linear interpolation)."""
    return exact_quantiles(features, "profit_margin", [p])[p]


def lines_below(features: DataFrame, threshold: float | None) -> DataFrame:
    """One row: threshold, lines strictly below it and their share of all lines."""
    t = F.lit(threshold).cast("double")
    return features.agg(
        t.alias("threshold"),
        F.count_if(F.col("profit_margin") < t).cast("long").alias("lines_below"),
        F.count("*").alias("_n"),
    ).select("threshold", "lines_below",
             F.try_divide(F.lit(100.0) * F.col("lines_below"), F.col("_n")).alias("pct_below"))


def low_margin_summary(features: DataFrame, p: float = 0.1) -> DataFrame:
    return lines_below(features, low_margin_threshold(features, p))


def low_margin_lines(features: DataFrame, k: int = 20, p: float = 0.1,
                     threshold: float | None = None) -> DataFrame:
    if threshold is None:
        threshold = low_margin_threshold(features, p)
    cols = ["row_id", "order_id", "product_name", "region", "sales", "gross_profit", "profit_margin"]
    below = features.where(F.col("profit_margin") < F.lit(threshold).cast("double")).select(*cols)
    return top_k(below, [F.col("profit_margin"), F.col("row_id")], k).select("rank", *cols)


def state_summary(features: DataFrame) -> DataFrame:
    known = features.where(F.col("state_province").isNotNull() & F.col("customer_lat").isNotNull()
                           & F.col("customer_lon").isNotNull())
    per = known.groupBy("state_province", "customer_lat", "customer_lon").agg(
        F.count_distinct("order_id").alias("orders"), F.sum("sales").alias("sales"),
        F.avg("operational_risk_score").alias("avg_risk"))
    # States with a centroid are bounded by the location table, so the
    # largest-sales row is a one-row aggregate of a small result.
    top = per.agg(F.max("sales").alias("_top"))
    return (per.crossJoin(F.broadcast(top))
            .withColumn("sales_share", F.try_divide(F.col("sales"), F.col("_top"))).drop("_top"))


def top_states(features: DataFrame, k: int = 10) -> DataFrame:
    per = state_summary(features)
    return top_k(per, [F.col("orders").desc(), F.col("state_province")], k).select(
        "rank", "state_province", "orders", "sales")


def top_routes(features: DataFrame, k: int = 40) -> DataFrame:
    pts = ["customer_lat", "customer_lon", "factory_lat", "factory_lon"]
    cond = F.lit(True)
    for c in pts:
        cond = cond & F.col(c).isNotNull()
    per = features.where(cond).groupBy(*pts).agg(F.count("*").alias("lines"))
    return top_k(per, [F.col("lines").desc()] + [F.col(c) for c in pts], k).select("rank", *pts, "lines")


def factory_coverage(features: DataFrame) -> DataFrame:
    return (features.where(F.col("assigned_factory_name").isNotNull())
            .groupBy(F.col("assigned_factory_name").alias("factory_name"))
            .agg(F.count_distinct("state_province").alias("states"),
                 F.count_distinct("order_id").alias("orders"),
                 r1(F.avg("shipping_distance_km")).alias("avg_distance_km")))


# Saved report filters ---------------------------------------------------

FILTER_LISTS = {
    "regions": "region",
    "divisions": "division",
    "product_names": "product_name",
    "factory_names": "assigned_factory_name",
    "ship_modes": "ship_mode",
}


def filters_by_group(lines: DataFrame, filters: DataFrame) -> DataFrame:
    """For each combination of the filtered columns in ``lines`` the filters that keep it.

    Returns ``group`` (a struct of the five values) and ``filter_ids``.  Filters are
    found by their values: a combination passes a filter if it meets as many of
    its lists as the filter has.  A filter without lists keeps everything.
    """
    everything = F.struct(F.lit("").alias("col"), F.lit("").alias("value"))
    values = F.array(*[F.struct(F.lit(col).alias("col"), F.col(col).alias("value")) for col in FILTER_LISTS.values()], everything)
    groups = lines.select(*FILTER_LISTS.values()).distinct()
    groups = groups.select(_group(), F.explode(values).alias("x")).select("group", "x.*")

    def entries(name: str, col: str) -> Column:
        values = F.array_distinct(F.coalesce(F.col(name), F.array().cast("array<string>")))
        return F.transform(values, lambda value: F.struct(F.lit(col).alias("col"), value.alias("value")))

    needed = sum((F.coalesce((F.size(name) > 0).cast("int"), F.lit(0)) for name in FILTER_LISTS), F.lit(0))
    wanted = filters.select("filter_id", F.greatest(needed, F.lit(1)).alias("needed"), F.explode(F.concat(
        *[entries(name, col) for name, col in FILTER_LISTS.items()], F.when(needed == 0, F.array(everything)).otherwise(F.array().cast("array<struct<col:string,value:string>>")))).alias("x"))
    met = groups.join(wanted.select("filter_id", "needed", "x.*"), ["col", "value"]).groupBy("group", "filter_id", "needed").count()
    return met.where(F.col("count") == F.col("needed")).groupBy("group").agg(F.collect_list("filter_id").alias("filter_ids"))


def _group() -> Column:
    return F.struct(*FILTER_LISTS.values()).alias("group")


def filter_order_lines(features: DataFrame, filters: DataFrame) -> DataFrame:
    """(filter_id, row_id) for every line a saved filter keeps."""
    lines = features.select("row_id", _group()).join(filters_by_group(features, filters), "group")
    return lines.select(F.explode("filter_ids").alias("filter_id"), "row_id")


_MEANS = {"avg_lead_time": "simulated_lead_time_days", "avg_distance_km": "shipping_distance_km",
          "avg_margin": "profit_margin", "avg_efficiency": "shipping_efficiency_score",
          "avg_risk": "operational_risk_score", "avg_confidence": "recommendation_confidence"}
_SUMS = {"total_sales": "sales", "total_profit": "gross_profit", "total_cost": "cost", "total_units": "units"}


def executive_dashboard(features: DataFrame, filters: DataFrame) -> DataFrame:
    """Executive KPIs per saved filter; a filter selecting nothing keeps its row.

    Lines are added up once by the filtered columns, and orders by the
    combinations their lines have; filters meet only these small tables.
    """
    found = filters_by_group(features, filters)
    sums = features.groupBy(_group()).agg(
        F.count("*").alias("lines"), *[F.sum(col).alias(name) for name, col in _SUMS.items()],
        *[F.sum(col).alias(name) for name, col in _MEANS.items()], *[F.count(col).alias(f"n_{name}") for name, col in _MEANS.items()])
    kpis = sums.join(found, "group").withColumn("filter_id", F.explode("filter_ids")).groupBy("filter_id").agg(
        F.sum("lines").alias("lines"), *[F.sum(name).alias(name) for name in _SUMS],
        *[F.try_divide(F.sum(name), F.sum(f"n_{name}")).alias(name) for name in _MEANS])
    alike = (features.where(F.col("order_id").isNotNull()).groupBy("order_id").agg(F.sort_array(F.collect_set(_group())).alias("groups"))
             .groupBy("groups").agg(F.count("*").alias("orders")))
    orders = (alike.select("groups", "orders", F.explode("groups").alias("group")).join(found, "group")
              .select("groups", "orders", F.explode("filter_ids").alias("filter_id")).distinct()
              .groupBy("filter_id").agg(F.sum("orders").alias("orders")))
    out = filters.select("filter_id").join(kpis, "filter_id", "left").join(orders, "filter_id", "left")
    return out.select("filter_id", *[F.coalesce(name, F.lit(0)).cast("long").alias(name) for name in ("lines", "orders")],
                      "total_sales", "total_profit", "total_cost", F.col("total_units").cast("long").alias("total_units"), *_MEANS)

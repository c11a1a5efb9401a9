"""Line-level features: geography, assigned factory, distance, ratios,
simulated lead time, demand, group means and five 0-100 scores.

Dimension lookups are broadcast joins against validated, size-checked
tables.  Per-group values (regional demand, product popularity, the three
group lead-time means, factory units) and every whole-table statistic the
scores need come from ONE grouping-sets aggregate: a partial aggregate per
task, one small exchange, and a result whose size is bounded by the number
of groups, which is then broadcast back.  A window partitioned by region or
factory would instead put a whole region in one task.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from routewise.functions.columns import (base_days, haversine_km, keyed_normal, r2, ratio)
from routewise.functions.quantiles import exact_quantiles
from routewise.functions.sizing import BROADCAST_ROW_LIMIT, bounded_broadcast
from routewise.plans.workspace import scratch_root
from routewise.schema import CLEAN_NAMES, FEATURE_COLUMNS
from routewise.sources.tables import Dimensions

NOISE_STD = 0.6
NOISE_SEED = 42
MIN_LEAD_DAYS = 0.25
KM_PER_DAY = 1500.0
MAX_DISTANCE_DAYS = 4.0


def geocode_customers(lines: DataFrame, dims: Dimensions) -> DataFrame:
    """Add customer_lat / customer_lon of the line's state (exact match)."""
    loc = dims.locations.select("state_province", F.col("lat").alias("customer_lat"),
                                F.col("lon").alias("customer_lon"))
    return lines.join(bounded_broadcast(loc, dims.location_rows), "state_province", "left")


def factory_lookup(dims: Dimensions) -> tuple[DataFrame, DataFrame]:
    """(division -> latest-declared factory, the default factory) as small tables."""
    attrs = F.struct("factory_ord", "factory_id", "factory_name", "lat", "lon", "capacity_per_day")
    by_division = (dims.factories.groupBy("division")
                   .agg(F.max_by(attrs, F.col("factory_ord")).alias("f"))
                   .select(F.col("division").alias("_div"), "f"))
    default = dims.factories.where("is_default").select(attrs.alias("d"))
    return by_division, default


def assign_factories(lines: DataFrame, dims: Dimensions) -> DataFrame:
    """Add the current factory: among factories making the line's division the
    one declared last; the default factory when none does."""
    by_division, default = factory_lookup(dims)
    joined = (lines
              .join(bounded_broadcast(by_division, dims.factory_rows),
                    F.col("division") == F.col("_div"), "left")
              .crossJoin(F.broadcast(default)))
    pick = F.coalesce(F.col("f"), F.col("d"))
    return joined.select(
        *lines.columns,
        pick["factory_id"].alias("assigned_factory_id"),
        pick["factory_name"].alias("assigned_factory_name"),
        pick["lat"].alias("factory_lat"),
        pick["lon"].alias("factory_lon"),
        pick["capacity_per_day"].alias("_capacity"),
    )


def add_shipping_distance(lines: DataFrame) -> DataFrame:
    """Great-circle km from customer point to current factory (not imputed)."""
    return lines.withColumn("shipping_distance_km", haversine_km(
        "customer_lat", "customer_lon", "factory_lat", "factory_lon"))


def median_distance(lines: DataFrame) -> float | None:
    """Exact median of the non-null distances (linear interpolation)."""
    return exact_quantiles(lines, "shipping_distance_km", [0.5])[0.5]


def impute_distance(lines: DataFrame, median_km: float | None) -> DataFrame:
    """Fill null km with the whole-table median."""
    if median_km is None:
        return lines
    return lines.withColumn("shipping_distance_km",
                            F.coalesce(F.col("shipping_distance_km"), F.lit(float(median_km))))


def add_financial_ratios(lines: DataFrame) -> DataFrame:
    return lines.withColumns({
        "sales_per_unit": ratio("sales", "units"),
        "profit_margin": ratio("gross_profit", "sales"),
        "cost_ratio": ratio("cost", "sales"),
        "profit_per_unit": ratio("gross_profit", "units"),
    })


def lead_time_expr(km="shipping_distance_km", ship_mode="ship_mode", key="row_id",
                   std: float = NOISE_STD, seed: int = NOISE_SEED) -> F.Column:
    """r2(max(0.25, base + clip(km / 1500, 0, 4) + noise)); null without km."""
    km = F.col(km) if isinstance(km, str) else km
    days = F.least(F.greatest(km / F.lit(KM_PER_DAY), F.lit(0.0)), F.lit(MAX_DISTANCE_DAYS))
    lead = F.greatest(F.lit(MIN_LEAD_DAYS), base_days(ship_mode) + days + keyed_normal(key, std, seed))
    return F.when(km.isNotNull(), r2(lead))


def add_lead_time(lines: DataFrame, **kw) -> DataFrame:
    return lines.withColumn("simulated_lead_time_days", lead_time_expr(**kw))


@dataclass
class GroupStatistics:
    """Small tables of per-group values, plus one row of whole-table ranges."""

    region: DataFrame      # region, regional_demand, avg_region_lead_time
    product: DataFrame     # product_id, product_popularity
    factory: DataFrame     # assigned_factory_id, avg_factory_lead_time, factory_utilization_score
    ship_mode: DataFrame   # ship_mode, avg_shipmode_lead_time
    ranges: DataFrame      # one row: min/max of lead, km, margin, ppu and congestion
    rows: dict[str, int]   # size of each group table, by its key


def group_statistics(lines: DataFrame) -> GroupStatistics:
    """Every per-group and whole-table statistic of the feature table in one pass.

    The lines are added up once by all keys together; the groups are rolled up
    from that small table.

    ``lines`` must carry region, product_id, assigned_factory_id, _capacity,
    ship_mode, units, simulated_lead_time_days, shipping_distance_km,
    profit_margin and profit_per_unit.
    """
    keys = ["region", "product_id", "assigned_factory_id", "ship_mode", "_capacity"]
    sets = [["region"], ["product_id"], ["assigned_factory_id", "_capacity"], ["ship_mode"],
            ["region", "assigned_factory_id", "_capacity"], []]
    lead = F.col("simulated_lead_time_days")
    spans = {"lead": lead, "km": "shipping_distance_km", "margin": "profit_margin", "ppu": "profit_per_unit"}
    cells = lines.groupBy(*keys).agg(
        F.sum("units").alias("units"), F.sum(lead).alias("lead_sum"), F.count(lead).alias("lead_count"),
        *[F.min(c).alias(f"{name}_min") for name, c in spans.items()], *[F.max(c).alias(f"{name}_max") for name, c in spans.items()])
    stats = (cells.groupingSets(sets, *keys).agg(
        *[F.grouping(k).alias(f"g_{k}") for k in keys[:4]],
        F.sum("units").alias("units"),
        F.try_divide(F.sum("lead_sum"), F.sum("lead_count")).alias("lead_mean"),
        *[F.min(f"{name}_min").alias(f"{name}_min") for name in spans], *[F.max(f"{name}_max").alias(f"{name}_max") for name in spans],
    ))
    # Stored, not cached: the group tables are joined with each other and with
    # ``lines``, and a cached plan is not found again behind such joins.
    scratch_root(lines.sparkSession)
    stats = stats.checkpoint()
    # The counts bound every table derived from the stored one.
    counted = stats.groupBy(*[f"g_{k}" for k in keys[:4]]).count().collect()
    rows = {k: sum(row["count"] for row in counted if row[f"g_{k}"] == 0) for k in keys[:4]}

    def only(*in_set):
        cond = F.lit(True)
        for k in keys[:4]:
            cond = cond & (F.col(f"g_{k}") == (0 if k in in_set else 1))
        return stats.where(cond)

    total = only().select(F.col("units").alias("_total_units"))
    region = only("region").where(F.col("region").isNotNull()).select(
        "region", F.col("units").alias("regional_demand"),
        F.col("lead_mean").alias("avg_region_lead_time"))
    product = only("product_id").where(F.col("product_id").isNotNull()).select(
        "product_id", F.col("units").alias("product_popularity"))
    factory = (only("assigned_factory_id").crossJoin(total).select(
        "assigned_factory_id", F.col("lead_mean").alias("avg_factory_lead_time"),
        r2(F.lit(100.0) * F.col("units") / F.col("_total_units")).alias("factory_utilization_score")))
    ship_mode = only("ship_mode").where(F.col("ship_mode").isNotNull()).select(
        "ship_mode", F.col("lead_mean").alias("avg_shipmode_lead_time"))
    # Congestion is regional demand over the assigned factory's capacity; its
    # whole-table range is the range over the (region, factory) pairs present.
    pairs = (only("region", "assigned_factory_id").where(F.col("region").isNotNull())
             .select("region", "_capacity")
             .join(region.select("region", "regional_demand"), "region")
             .select((F.col("regional_demand") / F.col("_capacity")).alias("c")))
    congestion = pairs.agg(F.min("c").alias("cong_min"), F.max("c").alias("cong_max"))
    ranges = only().select("lead_min", "lead_max", "km_min", "km_max", "margin_min",
                           "margin_max", "ppu_min", "ppu_max").crossJoin(congestion)
    return GroupStatistics(region, product, factory, ship_mode, ranges, rows)


def minmax(x: str | F.Column, lo: str, hi: str) -> F.Column:
    """Whole-table 0-100 scaling: 50 everywhere on a zero range, null when the
    column has no values, otherwise null stays null."""
    x = F.col(x) if isinstance(x, str) else x
    lo, hi = F.col(lo), F.col(hi)
    return (F.when(lo.isNull(), F.lit(None).cast("double"))
            .when(hi == lo, F.lit(50.0))
            .otherwise((x - lo) / (hi - lo) * F.lit(100.0)))


SCALED = {
    "n_lead": ("simulated_lead_time_days", "lead_min", "lead_max"),
    "n_km": ("shipping_distance_km", "km_min", "km_max"),
    "n_margin": ("profit_margin", "margin_min", "margin_max"),
    "n_ppu": ("profit_per_unit", "ppu_min", "ppu_max"),
}


def scaled_columns(capacity: str = "_capacity") -> dict[str, F.Column]:
    out = {n: minmax(c, lo, hi) for n, (c, lo, hi) in SCALED.items()}
    out["n_congestion"] = minmax(F.col("regional_demand") / F.col(capacity), "cong_min", "cong_max")
    return out


def score_columns() -> dict[str, F.Column]:
    """The five line scores from the scaled measures (evaluated in order)."""
    completeness = F.lit(25.0) * sum(
        F.col(c).isNotNull().cast("int") for c in ("sales", "units", "gross_profit", "cost"))
    return {
        "shipping_efficiency_score": r2(F.lit(0.6) * (F.lit(100.0) - F.col("n_lead"))
                                        + F.lit(0.4) * (F.lit(100.0) - F.col("n_km"))),
        "profitability_score": r2(F.lit(0.5) * F.col("n_margin") + F.lit(0.5) * F.col("n_ppu")),
        "route_congestion_score": r2(F.col("n_congestion")),
        "operational_risk_score": r2(F.lit(0.4) * F.col("route_congestion_score")
                                     + F.lit(0.35) * F.col("n_lead") + F.lit(0.25) * F.col("n_km")),
        "recommendation_confidence": r2(F.lit(0.7) * (F.lit(100.0) - F.col("operational_risk_score"))
                                        + F.lit(0.3) * completeness),
    }


def base_features(clean: DataFrame, dims: Dimensions) -> DataFrame:
    """Geography, factory, raw distance and ratios: narrow, broadcast joins only."""
    lines = clean.select(*CLEAN_NAMES)
    return add_financial_ratios(add_shipping_distance(assign_factories(geocode_customers(lines, dims), dims)))


def join_statistics(lines: DataFrame, g: GroupStatistics) -> DataFrame:
    """``lines`` with the values of their groups and the whole-table ranges.

    Each group table was counted by itself: broadcast within the bound, a
    shuffle join beyond it.
    """
    for key, table in (("region", g.region), ("product_id", g.product), ("assigned_factory_id", g.factory), ("ship_mode", g.ship_mode)):
        lines = lines.join(bounded_broadcast(table, g.rows[key], BROADCAST_ROW_LIMIT), key, "left")
    # One row of numbers: as constants they keep the code generated for the
    # scores small enough for the JVM to compile it.
    return lines.withColumns({name: F.lit(value).cast("double") for name, value in g.ranges.first().asDict().items()})


def add_scores(lines: DataFrame) -> DataFrame:
    """The columns of the feature table from lines that carry their statistics."""
    scored = lines.withColumns(scaled_columns())
    for name, expr in score_columns().items():  # later scores use earlier ones
        scored = scored.withColumn(name, expr)
    return scored.select(*FEATURE_COLUMNS)


def build_feature_table(clean: DataFrame, dims: Dimensions, *, median_km: float | None = None) -> DataFrame:
    """The 42-column feature table of ``clean`` lines (one row per line).

    ``clean`` should be materialized: the median and group statistics each
    scan it once before the final projection.
    """
    base = base_features(clean, dims)
    if median_km is None:
        median_km = median_distance(base)
    lines = add_lead_time(impute_distance(base, median_km))
    return add_scores(join_statistics(lines, group_statistics(lines)))

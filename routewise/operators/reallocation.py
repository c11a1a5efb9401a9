"""Reports and screens built on the scored candidates.

All of them start from the per-line scored table of
:func:`routewise.operators.candidates.score_lines`, which is computed once
and shared.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from routewise.functions.columns import r1, r2, strip_space
from routewise.functions.ranking import first_k
from routewise.functions.sizing import broadcast_if_small
from routewise.operators.candidates import (
    CANDIDATE_FIELDS, RECOMMENDATION_COLUMNS, UNROLL_LIMIT, factory_array, formula_candidates,
    rank_candidate_array, score_unrolled)
from routewise.operators.reports import top_k
from routewise.sources.tables import Dimensions


def recommendation_coverage(features: DataFrame, scored: DataFrame) -> DataFrame:
    lines = features.agg(F.count("*").alias("lines"))
    moves = scored.agg(
        F.count("*").alias("lines_scored"),
        F.count_if(F.col("best")["factory_id"] != F.col("current")["factory_id"]).cast("long").alias("moves"))
    both = lines.crossJoin(moves)
    scored_n = F.col("lines_scored")
    return both.select(
        "lines", "lines_scored", (F.col("lines") - scored_n).alias("lines_unscored"), "moves",
        F.when(scored_n > 0, r1(F.lit(100.0) * (scored_n - F.col("moves")) / scored_n)).alias("pct_optimal"),
        F.when(scored_n > 0, r1(F.lit(100.0) * F.col("moves") / scored_n)).alias("pct_to_change"))


def top_recommendations(recs: DataFrame, top_n: int | None = 5, sample: DataFrame | None = None,
                        path: str | None = None) -> DataFrame:
    """The first ``top_n`` recommendations by score gain, then row_id; all when
    ``top_n`` is None or 0.  ``sample`` (row ids) restricts the lines."""
    if sample is not None:
        recs = recs.join(sample.select("row_id"), "row_id", "left_semi")
    order = [F.col("score_improvement_points").desc(), F.col("row_id")]
    return first_k(recs, order, top_n, path).select(*RECOMMENDATION_COLUMNS, "rank")


def top_reallocated_products(recs: DataFrame, k: int = 10) -> DataFrame:
    per = (recs.where(F.col("product_name").isNotNull()).groupBy("product_name")
           .agg(F.count("*").alias("recommendations")))
    return top_k(per, [F.col("recommendations").desc(), F.col("product_name")], k).select(
        "rank", "product_name", "recommendations")


def factory_gains(recs: DataFrame) -> DataFrame:
    return recs.groupBy("recommended_factory").agg(
        F.count("*").alias("lines"),
        r2(F.avg("lead_time_improvement_days")).alias("avg_lead_time_gain"),
        r2(F.sum("expected_profit_impact")).alias("total_profit_impact"))


# Scenarios ----------------------------------------------------------------

SEED_COLUMNS = ["customer_lat", "customer_lon", "gross_profit", "sales", "assigned_factory_id"]


def score_scenarios(features: DataFrame, dims: Dimensions, scenarios: DataFrame) -> DataFrame:
    """Rank factories for each requested (product, region, ship mode).

    The seed is the lowest-row_id line matching all three, else the
    lowest-row_id line of the product.  Only lines of requested products are
    aggregated (hash aggregates of the minimum row_id), and the seed lines
    are fetched with a join bounded by the number of scenarios.
    """
    req = scenarios.select(
        "scenario_id",
        strip_space("product_name").alias("s_product"),
        strip_space("region").alias("s_region"),
        strip_space("ship_mode").alias("s_mode"))
    products = broadcast_if_small(req.select(F.col("s_product").alias("product_name"))
                                  .where(F.col("product_name").isNotNull()).distinct())
    candidates = features.join(products, "product_name", "left_semi")
    exact = (candidates.groupBy("product_name", "region", "ship_mode").agg(F.min("row_id").alias("e_row"))
             .select(F.col("product_name").alias("e_p"), F.col("region").alias("e_r"),
                     F.col("ship_mode").alias("e_m"), "e_row"))
    by_product = (candidates.groupBy("product_name").agg(F.min("row_id").alias("f_row"))
                  .select(F.col("product_name").alias("f_p"), "f_row"))
    seeded = (req
              .join(exact, (req.s_product == exact.e_p) & (req.s_region == exact.e_r)
                    & (req.s_mode == exact.e_m), "left")
              .join(by_product, req.s_product == by_product.f_p, "left")
              .where(F.col("e_row").isNotNull() | F.col("f_row").isNotNull())
              .select("scenario_id", "s_region", "s_mode",
                      F.coalesce("e_row", "f_row").alias("seed_row_id"),
                      F.when(F.col("e_row").isNotNull(), F.lit("exact")).otherwise(F.lit("product"))
                      .alias("match_level")))
    seed_ids = broadcast_if_small(seeded.select(F.col("seed_row_id").alias("row_id")).distinct())
    seed_lines = features.join(seed_ids, "row_id", "left_semi").select(
        F.col("row_id").alias("seed_row_id"), *SEED_COLUMNS)
    lines = (seeded.join(seed_lines, "seed_row_id")
             .select("scenario_id", "seed_row_id", "match_level", F.col("s_mode").alias("ship_mode"),
                     F.col("s_region").alias("region"), *SEED_COLUMNS)
             .where(F.col("customer_lat").isNotNull() & F.col("customer_lon").isNotNull()))
    keep = ["scenario_id", "seed_row_id", "match_level"]
    if dims.factory_rows <= UNROLL_LIMIT:
        ranked = score_unrolled(lines, dims.factories.orderBy("factory_ord").collect(), keep)
    else:
        with_f = lines.crossJoin(F.broadcast(factory_array(dims)))
        raw = with_f.select(*keep, formula_candidates(with_f).alias("_raw"))
        ranked = rank_candidate_array(raw, "_raw")
    # One scored row per scenario.  Cutting the lineage (into the shared
    # checkpoint folder) before exploding keeps the optimizer from inlining
    # every per-factory expression into each extracted field.
    ranked = ranked.checkpoint()
    exploded = ranked.select(*keep, F.explode("candidates").alias("c"))
    return exploded.select(
        *keep, *[F.col("c")[f].alias(f) for f in CANDIDATE_FIELDS if f != "factory_ord"],
        F.col("c")["rank"].alias("rank"))


# What-if reviews ------------------------------------------------------------

WHAT_IF_COLUMNS = ["request_id", "order_id", "row_id", "current_factory", "best_factory",
                   "current_lead_time", "best_lead_time", "current_profit", "best_profit",
                   "current_risk", "best_risk", "current_score", "best_score", "already_optimal",
                   "lead_time_change", "profit_change", "score_change"]


def order_what_if(features: DataFrame, scored: DataFrame, requests: DataFrame) -> DataFrame:
    """Current versus best factory for the first line of each requested order."""
    req = requests.select("request_id", "order_id", strip_space("order_id").alias("_key"))
    keys = broadcast_if_small(req.select(F.col("_key").alias("order_id"))
                              .where(F.col("order_id").isNotNull()).distinct())
    first_line = (features.join(keys, "order_id", "left_semi")
                  .groupBy("order_id").agg(F.min("row_id").alias("row_id"))
                  .withColumnRenamed("order_id", "_key"))
    with_line = req.join(first_line, "_key", "left")
    line_ids = broadcast_if_small(with_line.select("row_id").where(F.col("row_id").isNotNull()).distinct())
    picked = scored.join(line_ids, "row_id", "inner").select("row_id", "best", "current")
    joined = with_line.join(picked, "row_id", "left")
    b, c = F.col("best"), F.col("current")
    return joined.select(
        "request_id", "order_id", "row_id",
        c["factory_name"].alias("current_factory"), b["factory_name"].alias("best_factory"),
        c["predicted_lead_time_days"].alias("current_lead_time"),
        b["predicted_lead_time_days"].alias("best_lead_time"),
        c["adjusted_profit"].alias("current_profit"), b["adjusted_profit"].alias("best_profit"),
        c["risk_score"].alias("current_risk"), b["risk_score"].alias("best_risk"),
        c["recommendation_score"].alias("current_score"), b["recommendation_score"].alias("best_score"),
        (b["factory_id"] == c["factory_id"]).alias("already_optimal"),
        r2(c["predicted_lead_time_days"] - b["predicted_lead_time_days"]).alias("lead_time_change"),
        r2(b["adjusted_profit"] - c["adjusted_profit"]).alias("profit_change"),
        r1(b["recommendation_score"] - c["recommendation_score"]).alias("score_change"))

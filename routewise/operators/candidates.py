"""Reallocation scoring: every line against every factory.

A line's candidates are built as an array of structs next to the line (the
factory list is a validated, size-checked dimension joined by broadcast),
normalized within the array and sorted best first.  Per-line min-max scaling
and ranking therefore need no shuffle at all.  With a trained model instead
of the formula stand-in, candidates are exploded, scored by the model and
gathered back per line on a ``row_id`` partitioning established on the lines
(not on the larger candidate rows).

Scores: within one line's candidates ``G(x) = (x - min)/(max - min) * 100``
(50 on a zero range or a null ``x``); efficiency ``100 - G(prediction)``,
risk ``G(0.5 * prediction + 0.5 * km)``, profit ``G(adjusted_profit)`` and
``r2(0.3 eff + 0.3 profit + 0.2 (100 - risk) + 0.2 eff)``.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.ml import Transformer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from routewise.functions.columns import base_days, haversine_km, r1, r2, r4
from routewise.functions.sizing import bounded_broadcast
from routewise.operators.features import KM_PER_DAY, MAX_DISTANCE_DAYS
from routewise.schema import REGRESSION_CATEGORICALS, REGRESSION_NUMERICS
from routewise.sources.tables import Dimensions

COST_PER_KM = 0.0008
WEIGHTS = (0.3, 0.3, 0.2, 0.2)  # efficiency, profit, inverse risk, efficiency again

LINE_COLUMNS = ["row_id", "order_id", "product_name", "region", "ship_mode", "customer_lat",
                "customer_lon", "gross_profit", "sales", "assigned_factory_id", "units", "order_date"]

CANDIDATE_FIELDS = ["factory_ord", "factory_id", "factory_name", "predicted_lead_time_days",
                    "shipping_distance_km", "adjusted_profit", "adjusted_margin",
                    "is_current_factory", "efficiency_score", "risk_score", "profit_score",
                    "recommendation_score"]


def factory_array(dims: Dimensions) -> DataFrame:
    """One row: the factories as an array of structs in declared order."""
    f = F.struct("factory_ord", "factory_id", "factory_name", "lat", "lon")
    return dims.factories.agg(F.array_sort(F.collect_list(f)).alias("_factories"))


def formula_lead_time(ship_mode: Column, km: Column) -> Column:
    """Stand-in predictor: r2(base days + min(km / 1500, 4))."""
    return r2(base_days(ship_mode) + F.least(km / F.lit(KM_PER_DAY), F.lit(MAX_DISTANCE_DAYS)))


def min_max_score(v: Column, lo: Column, hi: Column) -> Column:
    """``v`` on a scale of 0 to 100 between ``lo`` and ``hi``; 50 without a range or a value."""
    return (F.when(v.isNull() | lo.isNull() | (hi == lo), F.lit(50.0))
            .otherwise((v - lo) / (hi - lo) * F.lit(100.0)))


def rank_candidate_array(df: DataFrame, raw: str, out: str = "candidates") -> DataFrame:
    """Score and sort the array of raw candidates in column ``raw``.

    Each element needs factory_ord, factory_id, factory_name,
    predicted_lead_time_days, shipping_distance_km, adjusted_profit,
    adjusted_margin and is_current_factory.  Ranges are computed in their own
    projection so the candidate array is evaluated once per line.
    """
    cands = F.col(raw)

    def risk_input(c):
        return F.lit(0.5) * c["predicted_lead_time_days"] + F.lit(0.5) * c["shipping_distance_km"]

    def vals(fn):
        return F.transform(cands, fn)

    keep = [c for c in df.columns if c != raw]
    ranged = df.select(
        *keep, cands.alias("_c"),
        F.array_min(vals(lambda c: c["predicted_lead_time_days"])).alias("_p_lo"),
        F.array_max(vals(lambda c: c["predicted_lead_time_days"])).alias("_p_hi"),
        F.array_min(vals(risk_input)).alias("_k_lo"),
        F.array_max(vals(risk_input)).alias("_k_hi"),
        F.array_min(vals(lambda c: c["adjusted_profit"])).alias("_a_lo"),
        F.array_max(vals(lambda c: c["adjusted_profit"])).alias("_a_hi"),
    )
    w_eff, w_profit, w_risk, w_eff2 = (F.lit(w) for w in WEIGHTS)

    def normalized(c):
        return F.struct(
            c["factory_ord"].alias("factory_ord"), c["factory_id"].alias("factory_id"),
            c["factory_name"].alias("factory_name"),
            c["predicted_lead_time_days"].alias("predicted_lead_time_days"),
            c["shipping_distance_km"].alias("shipping_distance_km"),
            c["adjusted_profit"].alias("adjusted_profit"), c["adjusted_margin"].alias("adjusted_margin"),
            c["is_current_factory"].alias("is_current_factory"),
            (F.lit(100.0) - min_max_score(c["predicted_lead_time_days"], F.col("_p_lo"), F.col("_p_hi")))
            .alias("efficiency_score"),
            min_max_score(risk_input(c), F.col("_k_lo"), F.col("_k_hi")).alias("risk_score"),
            min_max_score(c["adjusted_profit"], F.col("_a_lo"), F.col("_a_hi")).alias("profit_score"))

    def scored(c):
        eff = c["efficiency_score"]
        total = r2(w_eff * eff + w_profit * c["profit_score"]
                   + w_risk * (F.lit(100.0) - c["risk_score"]) + w_eff2 * eff)
        return c.withField("recommendation_score", total)

    def best_first(a, b):
        sa, sb = a["recommendation_score"], b["recommendation_score"]
        return (F.when(sa > sb, F.lit(-1)).when(sa < sb, F.lit(1))
                .when(a["factory_ord"] < b["factory_ord"], F.lit(-1))
                .when(a["factory_ord"] > b["factory_ord"], F.lit(1)).otherwise(F.lit(0)))

    step1 = ranged.select(*keep, F.transform("_c", normalized).alias("_n"))
    step2 = step1.select(*keep, F.transform("_n", scored).alias("_s"))
    step3 = step2.select(*keep, F.array_sort("_s", best_first).alias("_sorted"))
    return step3.select(*keep, F.transform(
        "_sorted", lambda c, i: c.withField("rank", (i + 1).cast("int"))).alias(out))


def _money(c: Column, km: Column):
    adjusted = r2(F.col("gross_profit") - F.lit(COST_PER_KM) * km)
    return adjusted, r4(F.try_divide(adjusted, F.col("sales")))


def formula_candidates(lines_with_factories: DataFrame) -> Column:
    """Raw candidates of each line, predicted by the formula stand-in."""
    def build(f):
        km = haversine_km(F.col("customer_lat"), F.col("customer_lon"), f["lat"], f["lon"])
        adjusted, margin = _money(f, km)
        return F.struct(
            f["factory_ord"].alias("factory_ord"), f["factory_id"].alias("factory_id"),
            f["factory_name"].alias("factory_name"),
            formula_lead_time(F.col("ship_mode"), km).alias("predicted_lead_time_days"),
            km.alias("shipping_distance_km"), adjusted.alias("adjusted_profit"),
            margin.alias("adjusted_margin"),
            (f["factory_id"] == F.col("assigned_factory_id")).alias("is_current_factory"))
    return F.transform(F.col("_factories"), build)


# Up to this many factories, candidates are unrolled into per-factory columns.
UNROLL_LIMIT = 32


def score_unrolled(lines: DataFrame, factories: list, keep: list[str]) -> DataFrame:
    """Score every line of ``lines`` against each factory row of ``factories``
    (sorted by factory_ord) with plain column expressions.

    Each projection only refers to columns of the one before it, so shared
    terms are computed once, and the whole computation stays in one
    code-generated stage.  rank_i = 1 + #(j: score_j > score_i) +
    #(j < i: score_j = score_i), which is best-first with ties to the
    earlier-declared factory.  ``lines`` needs ship_mode, customer_lat,
    customer_lon, gross_profit, sales and assigned_factory_id.
    """
    n = len(factories)
    idx = range(n)
    col = F.col

    def add(df, cols):
        return df.select("*", *[v.alias(k) for k, v in cols.items()])

    df = add(lines, {f"_km{i}": haversine_km("customer_lat", "customer_lon", F.lit(f["lat"]), F.lit(f["lon"]))
                     for i, f in enumerate(factories)})
    df = add(df, {**{f"_p{i}": formula_lead_time(col("ship_mode"), col(f"_km{i}")) for i in idx},
                  **{f"_a{i}": r2(col("gross_profit") - F.lit(COST_PER_KM) * col(f"_km{i}")) for i in idx}})
    df = add(df, {**{f"_m{i}": r4(F.try_divide(col(f"_a{i}"), col("sales"))) for i in idx},
                  **{f"_k{i}": F.lit(0.5) * col(f"_p{i}") + F.lit(0.5) * col(f"_km{i}") for i in idx}})

    def lo_hi(prefix):
        cols = [col(f"{prefix}{i}") for i in idx]
        if n == 1:
            return cols[0], cols[0]
        return F.least(*cols), F.greatest(*cols)

    ranges = {}
    for prefix in ("_p", "_k", "_a"):
        ranges[f"{prefix}lo"], ranges[f"{prefix}hi"] = lo_hi(prefix)
    df = add(df, ranges)
    df = add(df, {**{f"_e{i}": F.lit(100.0) - min_max_score(col(f"_p{i}"), col("_plo"), col("_phi")) for i in idx},
                  **{f"_r{i}": min_max_score(col(f"_k{i}"), col("_klo"), col("_khi")) for i in idx},
                  **{f"_g{i}": min_max_score(col(f"_a{i}"), col("_alo"), col("_ahi")) for i in idx}})
    w_eff, w_profit, w_risk, w_eff2 = (F.lit(w) for w in WEIGHTS)
    df = add(df, {f"_s{i}": r2(w_eff * col(f"_e{i}") + w_profit * col(f"_g{i}")
                               + w_risk * (F.lit(100.0) - col(f"_r{i}")) + w_eff2 * col(f"_e{i}"))
                  for i in idx})

    def rank(i):
        ahead = [(col(f"_s{j}") > col(f"_s{i}")).cast("int") for j in idx if j != i]
        ahead += [(col(f"_s{j}") == col(f"_s{i}")).cast("int") for j in idx if j < i]
        return (F.lit(1) + sum(ahead, F.lit(0))).cast("int")

    df = add(df, {f"_rank{i}": rank(i) for i in idx})

    def cand(i, f):
        return F.struct(
            F.lit(f["factory_ord"]).alias("factory_ord"), F.lit(f["factory_id"]).alias("factory_id"),
            F.lit(f["factory_name"]).alias("factory_name"),
            col(f"_p{i}").alias("predicted_lead_time_days"), col(f"_km{i}").alias("shipping_distance_km"),
            col(f"_a{i}").alias("adjusted_profit"), col(f"_m{i}").alias("adjusted_margin"),
            (F.lit(f["factory_id"]) == col("assigned_factory_id")).alias("is_current_factory"),
            col(f"_e{i}").alias("efficiency_score"), col(f"_r{i}").alias("risk_score"),
            col(f"_g{i}").alias("profit_score"), col(f"_s{i}").alias("recommendation_score"),
            col(f"_rank{i}").alias("rank"))

    structs = [cand(i, f) for i, f in enumerate(factories)]
    df = df.select(*keep, *[s.alias(f"_c{i}") for i, s in enumerate(structs)])
    best = F.coalesce(*[F.when(col(f"_c{i}")["rank"] == 1, col(f"_c{i}")) for i in idx])
    current = F.coalesce(*[F.when(col(f"_c{i}")["is_current_factory"], col(f"_c{i}")) for i in idx])
    return df.select(*keep, F.array(*[col(f"_c{i}") for i in idx]).alias("candidates"),
                     best.alias("best"), current.alias("current"))


def with_best_and_current(df: DataFrame) -> DataFrame:
    return df.withColumns({
        "best": F.filter("candidates", lambda c: c["rank"] == 1)[0],
        "current": F.filter("candidates", lambda c: c["is_current_factory"])[0],
    })


def scorable(features: DataFrame) -> DataFrame:
    return features.where(F.col("customer_lat").isNotNull() & F.col("customer_lon").isNotNull())


def score_lines(features: DataFrame, dims: Dimensions, model: Transformer | None = None,
                unrolled: bool = False) -> DataFrame:
    """One row per line with customer coordinates: ``candidates`` (each with
    its rank, 1 = best), plus ``best`` and ``current`` candidate structs.

    ``model`` is any fitted transformer that reads the regression columns and
    adds ``prediction``; without it the formula stand-in predicts lead time.
    ``unrolled`` scores with per-factory columns in one code-generated stage
    (faster); its long chain of projections should be written or
    checkpointed before it is filtered, since predicate pushdown would
    substitute the whole chain into the filter.
    """
    if model is not None:
        return _score_lines_with_model(features, dims, model)
    lines = scorable(features).select(*LINE_COLUMNS)
    if unrolled and dims.factory_rows <= UNROLL_LIMIT:
        # A validated factory list of at most UNROLL_LIMIT rows.
        factories = dims.factories.orderBy("factory_ord").collect()
        return score_unrolled(lines, factories, LINE_COLUMNS)
    facs = bounded_broadcast(factory_array(dims), 1)
    with_f = lines.crossJoin(facs)
    raw = with_f.select(*LINE_COLUMNS, formula_candidates(with_f).alias("_raw"))
    return with_best_and_current(rank_candidate_array(raw, "_raw"))


def explode_candidates(features: DataFrame, dims: Dimensions) -> DataFrame:
    """Line x factory rows with the candidate factory and its distance
    substituted into the model inputs; ``_assigned`` keeps the actual factory."""
    cols = list(dict.fromkeys(LINE_COLUMNS + REGRESSION_NUMERICS + REGRESSION_CATEGORICALS))
    lines = scorable(features).select(*cols).repartition("row_id")
    facs = dims.factories.select(F.col("factory_ord").alias("_ord"), F.col("factory_id").alias("_fid"),
                                 F.col("factory_name").alias("_fname"), F.col("lat").alias("_flat"),
                                 F.col("lon").alias("_flon"))
    pairs = lines.crossJoin(bounded_broadcast(facs, dims.factory_rows))
    km = haversine_km("customer_lat", "customer_lon", "_flat", "_flon")
    return pairs.withColumns({
        "_assigned": F.col("assigned_factory_id"),
        "assigned_factory_id": F.col("_fid"),
        "shipping_distance_km": km,
    })


def _score_lines_with_model(features: DataFrame, dims: Dimensions, model: Transformer) -> DataFrame:
    exploded = explode_candidates(features, dims)
    # Without one of its inputs a line has no prediction, but keeps its candidates.
    complete = reduce(and_, [F.col(c).isNotNull() & ~F.isnan(F.col(c).cast("double")) for c in REGRESSION_NUMERICS])
    predicted = model.transform(exploded.withColumn("_complete", complete).fillna(0, REGRESSION_NUMERICS))
    km = F.col("shipping_distance_km")
    adjusted, margin = _money(None, km)
    cand = F.struct(
        F.col("_ord").alias("factory_ord"), F.col("_fid").alias("factory_id"),
        F.col("_fname").alias("factory_name"),
        r2(F.when(F.col("_complete"), F.col("prediction"))).alias("predicted_lead_time_days"),
        km.alias("shipping_distance_km"), adjusted.alias("adjusted_profit"),
        margin.alias("adjusted_margin"), (F.col("_fid") == F.col("_assigned")).alias("is_current_factory"))
    # The exchange on row_id happened before the explode, so this aggregate
    # and the lines' attributes need no further shuffle.
    attrs = [c for c in LINE_COLUMNS if c not in ("row_id", "assigned_factory_id", "shipping_distance_km")]
    gathered = predicted.groupBy("row_id").agg(
        *[F.first(c).alias(c) for c in attrs],
        F.first("_assigned").alias("assigned_factory_id"),
        F.collect_list(cand).alias("_raw"))
    return with_best_and_current(rank_candidate_array(gathered.select(*LINE_COLUMNS, "_raw"), "_raw"))


def rank_candidates(scored: DataFrame) -> DataFrame:
    """One row per (line, factory), rank 1 = best."""
    exploded = scored.select("row_id", F.explode("candidates").alias("c"))
    return exploded.select(
        "row_id", *[F.col("c")[f].alias(f) for f in CANDIDATE_FIELDS if f != "factory_ord"],
        F.col("c")["rank"].alias("rank"))


def risk_band(risk: Column) -> Column:
    """(-1, 35] Low, (35, 65] Medium, (65, 101] High."""
    return (F.when((risk > -1) & (risk <= 35), F.lit("Low"))
            .when((risk > 35) & (risk <= 65), F.lit("Medium"))
            .when((risk > 65) & (risk <= 101), F.lit("High")))


def _plain_number(x: Column, places: int) -> Column:
    return F.regexp_replace(F.format_number(F.abs(x), places), ",", "")


def explanation(factory: Column, lead_gain: Column, profit: Column, score_gain: Column) -> Column:
    """One sentence: new factory, lead change by sign, signed profit, score gain."""
    lead_part = (F.when(lead_gain >= 0, F.lit("cuts lead time by "))
                 .otherwise(F.lit("adds to lead time ")))
    lead_txt = F.concat(lead_part, _plain_number(lead_gain, 1), F.lit(" days"))
    sign = F.when(profit < 0, F.lit("-")).otherwise(F.lit("+"))
    profit_txt = F.coalesce(F.concat(F.lit("changes profit by "), sign, _plain_number(profit, 2)),
                            F.lit("leaves profit unknown"))
    return F.concat(F.lit("Moving to "), factory, F.lit(" "), lead_txt, F.lit(", "), profit_txt,
                    F.lit(" and raises the score by "), _plain_number(score_gain, 1), F.lit(" points."))


RECOMMENDATION_COLUMNS = [
    "row_id", "order_id", "product_name", "region", "current_factory", "recommended_factory",
    "expected_lead_time_days", "lead_time_improvement_days", "score_improvement_points",
    "expected_profit_impact", "confidence_score", "risk_level", "business_explanation"]


def recommendations(scored: DataFrame) -> DataFrame:
    """Lines whose best candidate is not the current one, with the gains."""
    best, cur = F.col("best"), F.col("current")
    moves = scored.where(best["factory_id"] != cur["factory_id"])
    lead_gain = r2(cur["predicted_lead_time_days"] - best["predicted_lead_time_days"])
    score_gain = r1(best["recommendation_score"] - cur["recommendation_score"])
    profit = r2(best["adjusted_profit"] - cur["adjusted_profit"])
    out = moves.select(
        "row_id", "order_id", "product_name", "region",
        cur["factory_name"].alias("current_factory"),
        best["factory_name"].alias("recommended_factory"),
        best["predicted_lead_time_days"].alias("expected_lead_time_days"),
        lead_gain.alias("lead_time_improvement_days"),
        score_gain.alias("score_improvement_points"),
        profit.alias("expected_profit_impact"),
        best["recommendation_score"].alias("confidence_score"),
        risk_band(best["risk_score"]).alias("risk_level"),
    )
    return out.withColumn("business_explanation", explanation(
        F.col("recommended_factory"), F.col("lead_time_improvement_days"),
        F.col("expected_profit_impact"), F.col("score_improvement_points")))

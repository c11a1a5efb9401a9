"""Laws every result must obey, approximation bounds and plan shape."""

import os

import pytest
from pyspark.sql import functions as F

from routewise.plans import jobs
from routewise.plans.workspace import Workspace

SCALE = "sf0.01"


@pytest.fixture(scope="module")
def base(data_root):
    return os.path.join(data_root, SCALE)


def test_scores_lie_in_range(spark, base):
    f = jobs.build_feature_table(spark, base)
    for c in ["shipping_efficiency_score", "profitability_score", "route_congestion_score",
              "operational_risk_score", "recommendation_confidence"]:
        lo, hi = f.agg(F.min(c), F.max(c)).first()
        assert 0 <= lo <= hi <= 100, c


def test_candidates_cover_every_scorable_line(spark, base):
    ws = Workspace.of(spark, base)
    f = ws.features()
    scorable = f.where(F.col("customer_lat").isNotNull() & F.col("customer_lon").isNotNull()).count()
    ranked = jobs.rank_candidates(spark, base)
    assert ranked.count() == scorable * ws.dims().factory_rows
    per_line = ranked.groupBy("row_id").agg(F.count_if("is_current_factory").alias("cur"),
                                            F.count_if(F.col("rank") == 1).alias("best"))
    assert per_line.where((F.col("cur") != 1) | (F.col("best") != 1)).count() == 0


def test_score_gain_never_negative(spark, base):
    recs = jobs.recommend_reallocations(spark, base)
    assert recs.where(F.col("score_improvement_points") < 0).count() == 0


def test_flow_stages_sum_to_lines(spark, base):
    f = jobs.build_feature_table(spark, base)
    edges = jobs.flow_edges(spark, base)
    got = {r.stage: r.n for r in edges.groupBy("stage").agg(F.sum("lines").alias("n")).collect()}
    first = f.where(F.col("division").isNotNull() & F.col("assigned_factory_name").isNotNull()).count()
    second = f.where(F.col("assigned_factory_name").isNotNull() & F.col("region").isNotNull()).count()
    assert got == {"division_factory": first, "factory_region": second}


def test_approximate_quantiles_within_rank_bounds(spark, base):
    raw = Workspace.of(spark, base).input("order_lines")
    for r in jobs.approx_iqr_fences(spark, base).collect():
        x = raw.where(F.col(r.col).isNotNull()).select(F.col(r.col).cast("double").alias("x"))
        n = x.count()
        for q, p in ((r.q1, 0.25), (r.q3, 0.75)):
            below = x.where(F.col("x") < q).count()
            at_or_below = x.where(F.col("x") <= q).count()
            assert below - 0.01 * n <= p * n <= at_or_below + 0.01 * n
        exact_out = x.where((F.col("x") < r.lower_fence) | (F.col("x") > r.upper_fence)).count()
        assert exact_out == r.outliers


def test_approximate_distinct_orders_within_five_percent(spark, base):
    clean = jobs.clean_order_lines(spark, base).where(F.col("order_date").isNotNull())
    exact = {r.m: r.n for r in clean.groupBy(F.date_format("order_date", "yyyy-MM").alias("m"))
             .agg(F.count_distinct("order_id").alias("n")).collect()}
    for r in jobs.approx_distinct_orders(spark, base).collect():
        assert abs(r.orders_estimate - exact[r.order_month]) <= 0.05 * exact[r.order_month]


def test_approximate_low_margin_threshold(spark, base):
    f = jobs.build_feature_table(spark, base)
    r = jobs.approx_low_margin_threshold(spark, base).first()
    m = f.where(F.col("profit_margin").isNotNull())
    n = m.count()
    below = m.where(F.col("profit_margin") < r.threshold).count()
    at = m.where(F.col("profit_margin") <= r.threshold).count()
    assert below - 0.005 * n <= 0.1 * n <= at + 0.005 * n
    assert r.lines_below == below


def test_approximate_median_distance(spark, base):
    km = jobs.shipping_distance(spark, base)
    r = jobs.approx_median_distance(spark, base).first()
    v = km.where(F.col("shipping_distance_km").isNotNull())
    n = v.count()
    below = v.where(F.col("shipping_distance_km") < r.median_km).count()
    at = v.where(F.col("shipping_distance_km") <= r.median_km).count()
    assert below - 0.01 * n <= 0.5 * n <= at + 0.01 * n
    assert r.lines_filled == km.where(F.col("shipping_distance_km").isNull()).count()


def test_store_feature_table_round_trips_as_text(spark, base):
    f = jobs.build_feature_table(spark, base)
    back = jobs.store_feature_table(spark, base, fmt="csv")
    assert back.schema == f.schema
    assert back.exceptAll(f).count() == 0 and f.exceptAll(back).count() == 0


def test_export_keeps_rank_order(spark, base):
    back = jobs.export_recommendations(spark, base)
    rows = back.select("score_improvement_points", "row_id").collect()
    assert rows == sorted(rows, key=lambda r: (-r[0], r[1]))


def test_results_survive_repartitioning(spark, base):
    from routewise.operators.candidates import recommendations, score_lines
    ws = Workspace.of(spark, base)
    f = ws.features()
    a = recommendations(score_lines(f.repartition(3), ws.dims()))
    b = recommendations(score_lines(f.repartition(11, "region"), ws.dims()))
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", ["build_feature_table", "recommend_reallocations", "rank_candidates",
                                  "executive_dashboard", "factory_summary", "order_what_if"])
def test_plans_have_no_python_udf(spark, base, name):
    plan = _plan(getattr(jobs, name)(spark, base))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_feature_plan_has_no_unpartitioned_window(spark, base):
    from routewise.operators.features import build_feature_table
    ws = Workspace.of(spark, base)
    plan = _plan(build_feature_table(ws.clean_lines(), ws.dims(), median_km=1000.0))
    assert "Window [" not in plan or "SinglePartition" not in plan


@pytest.mark.parametrize("unrolled", [False, True])
def test_scoring_needs_no_shuffle(spark, base, unrolled):
    from routewise.operators.candidates import score_lines
    ws = Workspace.of(spark, base)
    plan = _plan(score_lines(ws.features(), ws.dims(), unrolled=unrolled))
    assert "Exchange hashpartitioning" not in plan and "Exchange rangepartitioning" not in plan


def test_unrolled_and_array_scoring_agree(spark, base):
    from routewise.operators.candidates import rank_candidates, score_lines
    ws = Workspace.of(spark, base)
    a = rank_candidates(score_lines(ws.features(), ws.dims()))
    b = rank_candidates(ws.scored_lines())
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0

"""Model laws: the linear fit recovers the lead-time formula, selection
rules, reload identity and the trained-model scoring path."""

import os

import pytest
from pyspark.sql import functions as F

from routewise.operators import models
from routewise.plans import jobs
from routewise.plans.workspace import Workspace


@pytest.fixture(scope="module")
def base(data_root):
    return os.path.join(data_root, "sf0.01")


def test_linear_fit_reaches_noise_floor(spark, base):
    pred = jobs.fit_linear(spark, base)
    m = models.regression_metrics(pred).first()
    assert 0.5 <= m.rmse <= 0.7 and m.r2 > 0.8


def test_linear_importances_name_distance_and_ship_mode(spark, base):
    ws = Workspace.of(spark, base)
    lin = jobs._fitted(ws, "linear")
    fitted = models.FittedCandidate("linear", lin, 0.0, 0.0, 0.0)
    top = [n for n, _ in sorted(models.importances(fitted), key=lambda t: (-t[1], t[0]))[:12]]
    assert "shipping_distance_km" in top and any(n.startswith("ship_mode_") for n in top)


def test_selection_rule(spark):
    def c(name, r2, rmse):
        return models.FittedCandidate(name, None, rmse, 0.0, r2)
    assert models.select_best([c("linear", 0.9, 0.6), c("random_forest", 0.9, 0.5)]).name == "random_forest"
    assert models.select_best([c("linear", 0.9, 0.6), c("random_forest", 0.9, 0.6)]).name == "linear"
    table = spark.createDataFrame([("linear", 0.6, 0.5, 0.9, None, None), ("random_forest", 0.5, 0.4, 0.9, None, None),
                                   ("gradient_boosting", 0.7, 0.5, 0.8, None, None)],
                                  "model string, rmse double, mae double, r2 double, cv_r2_mean double, "
                                  "cv_r2_std double")
    row = models.best_model_summary(table).first()
    assert row.best_model == "random_forest" and row.others_mean_r2 == pytest.approx(0.85)


def test_saved_model_reloads_identically(spark, base, tmp_path):
    ws = Workspace.of(spark, base)
    model = jobs._fitted(ws, "linear")
    path = str(tmp_path / "m")
    assert models.load_model(spark, path) is None
    models.save_model(model, "linear", path)
    name, loaded = models.load_model(spark, path)
    rows = models.design_rows(ws.features())
    a = model.transform(rows).select("row_id", F.col("prediction").alias("a"))
    b = loaded.transform(rows).select("row_id", F.col("prediction").alias("b"))
    assert name == "linear"
    assert a.join(b, "row_id").where(F.abs(F.col("a") - F.col("b")) > 1e-9 * F.abs(F.col("a"))).count() == 0


def test_trained_model_scores_every_candidate(spark, base):
    from routewise.operators.candidates import rank_candidates, recommendations, score_lines
    ws = Workspace.of(spark, base)
    scored = score_lines(ws.features(), ws.dims(), jobs._fitted(ws, "linear"))
    ranked = rank_candidates(scored)
    located = ws.features().where(F.col("customer_lat").isNotNull() & F.col("customer_lon").isNotNull())
    assert ranked.count() == located.count() * ws.dims().factory_rows
    # Lines without a model input keep their candidates, without a prediction.
    incomplete = located.where(" or ".join(f"{c} is null" for c in models.REGRESSION_NUMERICS if c != "shipping_distance_km")).select("row_id")
    assert not incomplete.isEmpty()
    unpredicted = ranked.where("predicted_lead_time_days is null").select("row_id").distinct()
    assert unpredicted.exceptAll(incomplete).isEmpty() and incomplete.exceptAll(unpredicted).isEmpty()
    assert recommendations(scored).where(F.col("score_improvement_points") < 0).count() == 0

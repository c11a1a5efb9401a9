"""Tree ensembles against exhaustive splits, and the laws of the model comparison."""

import os

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from routewise.operators import models
from routewise.plans import jobs

SCHEMA = "row_id long, fold int, y double, a double, b double, c string"


def lines(count=600):
    pick = np.random.default_rng(5)
    a, b = pick.normal(size=(2, count))
    c = pick.choice(["x", "y", "z"], count)
    y = 3.0 * (a > 0.2) + 2.0 * (c == "y") + pick.normal(scale=0.1, size=count)
    return [(i, i % 5, *map(float, row), None if i % 50 == 0 else str(level)) for i, (row, level) in enumerate(zip(zip(y, a, b), c))]


def test_comparison_keeps_its_laws(spark, data_root):
    base = os.path.join(data_root, "sf0.01")
    rows = {row.model: row for row in jobs.train_and_select_model(spark, base).collect()}
    assert list(rows) == models.CANDIDATE_ORDER
    assert 0.5 < rows["linear"].rmse < 0.7 and all(row.r2 > 0.8 for row in rows.values())
    assert [name for name, row in rows.items() if row.is_selected] == [max(rows, key=lambda name: rows[name].r2)]
    folds = jobs.cross_validate(spark, base).toPandas()
    assert len(folds) == 15 and folds["r2"].min() > 0.8
    spread = folds.groupby("model")["r2"].agg(["min", "max", "mean"])
    assert (spread["max"] - spread["min"]).max() < 0.05
    assert all(spread["mean"][name] == pytest.approx(row.cv_r2_mean) for name, row in rows.items())
    assert jobs.select_best_model(spark, base).first().best_model == max(rows, key=lambda name: rows[name].r2)
    top = jobs.feature_importance(spark, base).toPandas()
    assert len(top) == 36 and (top["importance"] >= 0).all()
    for _, own in top.groupby("model"):
        assert "shipping_distance_km" in set(own["feature"]) and own["feature"].str.startswith("ship_mode_").any()
    forest = jobs.fit_random_forest(spark, base)
    labels = jobs._design(jobs._ws(spark, base)).where("not is_test").agg(F.min(models.LEAD_TIME), F.max(models.LEAD_TIME)).first()
    assert forest.where(~F.col("prediction").between(*labels)).count() == 0

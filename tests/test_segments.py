"""Route segmentation laws and planted-cluster recovery."""

import inspect
import os

import numpy as np
import pytest
from pyspark.sql import functions as F
from routewise.plans import jobs


def test_k_search_and_assignment_laws(spark, data_root):
    base = os.path.join(data_root, "sf0.001")
    table = jobs.cluster_k_search(spark, base).collect()
    assert [r.k for r in table] == list(range(2, 9))
    assert sum(r.is_best for r in table) == 1
    best = max(table, key=lambda r: (r.silhouette, -r.k))
    assert best.is_best
    assert all(-1 <= r.silhouette <= 1 and r.inertia >= 0 for r in table)
    routes = jobs.cluster_routes(spark, base)
    k = best.k
    clusters = routes.where(F.col("route_cluster").isNotNull()).select("route_cluster").distinct().count()
    assert clusters == k
    labels = routes.groupBy("route_cluster").agg(F.count_distinct("route_cluster_label").alias("n"))
    assert labels.where(F.col("n") > 1).count() == 0


def test_points_are_nearest_their_own_mean(spark, data_root):
    base = os.path.join(data_root, "sf0.001")
    routes = jobs.cluster_routes(spark, base, k=4)
    ws = jobs._ws(spark, base)
    pts = jobs._points(ws).join(routes, "row_id").where(F.col("route_cluster").isNotNull())
    data = pts.select("route_cluster", *[f"z{i}" for i in range(5)]).toPandas()
    x = data[[f"z{i}" for i in range(5)]].to_numpy()
    lab = data["route_cluster"].to_numpy()
    means = {c: x[lab == c].mean(axis=0) for c in np.unique(lab)}
    d = np.stack([np.linalg.norm(x - means[c], axis=1) for c in sorted(means)], axis=1)
    own = d[np.arange(len(lab)), [sorted(means).index(c) for c in lab]]
    assert np.all(own <= d.min(axis=1) + 1e-6)

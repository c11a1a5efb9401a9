"""Output folders: what one session publishes, a later one reads; a stopped refresh resumes."""

import os

import pytest
from pyspark.sql import functions as F
from routewise.plans import jobs


@pytest.fixture(scope="module")
def base(data_root):
    return os.path.join(data_root, "sf0.001")


def test_clustered_features_add_two_columns_and_no_rows(spark, base, tmp_path):
    features = jobs.build_feature_table(spark, base)
    for _ in range(2):
        stored = jobs.store_clustered_features(spark, base, str(tmp_path / "out"))
    path = str(tmp_path / "plain")
    stored.write.parquet(path)
    stored = spark.read.parquet(path)
    assert stored.columns == features.columns + ["route_cluster", "route_cluster_label"]
    plain = stored.drop("route_cluster", "route_cluster_label")
    assert plain.dtypes == features.dtypes
    assert plain.exceptAll(features).isEmpty() and features.exceptAll(plain).isEmpty()
    assert stored.groupBy("route_cluster").agg(F.count_distinct("route_cluster_label").alias("n")).where("n > 1").isEmpty()

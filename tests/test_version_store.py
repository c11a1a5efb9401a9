"""The merge store keeps the layout it was created with."""

from routewise.schema import RAW_SCHEMA
from routewise.streaming.versions import BUCKET_PARTS, VersionStore


def test_bucket_count_survives_reopening(spark, tmp_path):
    root = str(tmp_path / "store")
    assert VersionStore(spark, root, buckets=16).buckets == 16
    assert VersionStore(spark, root, buckets=8).buckets == 16
    assert VersionStore(spark, root).versions() == []


def test_buckets_have_few_files(spark, tmp_path):
    """A bucket is written by the tasks that hold its lines, not by every task."""
    given = {"row_id": "id", "order_id": "'a'", "sales": "1", "units": "1", "ingested_at": "timestamp_seconds(id)"}
    lines = spark.range(800).selectExpr(*[f"cast({given.get(field.name, 'null')} as {field.dataType.simpleString()}) as {field.name}"
                                          for field in RAW_SCHEMA])
    store = VersionStore(spark, str(tmp_path / "store"), buckets=2)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    spark.conf.set("spark.sql.shuffle.partitions", "16")
    try:
        store.apply(lines, 0)
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert len(store.state().inputFiles()) <= 2 * BUCKET_PARTS
    assert store.clean_lines().count() == 800


def _lines(spark, first: int, last: int, sales: int):
    """Made-up records of the lines ``first`` to ``last`` - 1, which arrive ``sales`` seconds after the epoch."""
    given = {"row_id": "id", "order_id": "'a'", "order_date": "'05-01-2024'", "sales": f"{sales}", "units": "1", "ingested_at": f"timestamp_seconds({sales})"}
    return spark.range(first, last).selectExpr(*[f"cast({given.get(field.name, 'null')} as {field.dataType.simpleString()}) as {field.name}"
                                                 for field in RAW_SCHEMA])


def test_a_delivery_writes_its_own_lines_only(spark, tmp_path):
    store = VersionStore(spark, str(tmp_path / "store"), buckets=2)
    store.apply(_lines(spark, 0, 400, 1), 0)
    for _ in range(2):  # the second time as after a stop
        store.apply(_lines(spark, 390, 440, 2), 1)
        assert spark.read.parquet(store._data(1)).count() == 50
        assert store.clean_lines().groupBy("sales").count().sort("sales").collect() == [(1.0, 390), (2.0, 50)]
        assert [tuple(row)[1:3] for row in store.monthly_sales().collect()] == [(440, 490.0)]

from routewise.operators.features import build_feature_table
from routewise.schema import CLEAN_SCHEMA
from routewise.sources.tables import load_dimensions


def test_final_pass_reads_the_lines_once(spark, tmp_path, capsys):
    """Group statistics are stored, not worked out again for each table joined with the lines."""
    given = {"row_id": "id", "order_id": "'a'", "ship_mode": "'First Class'", "division": "'Sugar'", "state_province": "'Nord'",
             "region": "concat('r', id % 2)", "product_id": "concat('p', id % 3)", "sales": "id + 1.0", "units": "id + 1",
             "gross_profit": "id / 2", "cost": "1.0"}
    path = str(tmp_path / "lines")
    spark.range(12).selectExpr(*[f"cast({given.get(field.name, 'null')} as {field.dataType.simpleString()}) as {field.name}"
                                 for field in CLEAN_SCHEMA]).write.parquet(path)
    factories = spark.createDataFrame([(1, "f", "F", "Sugar", 1.0, 2.0, "c", 10)],
                                      "factory_ord int, factory_id string, factory_name string, division string, lat double, lon double, "
                                      "city string, capacity_per_day long")
    locations = spark.createDataFrame([("Nord", 5.0, 6.0)], "state_province string, lat double, lon double")
    features = build_feature_table(spark.read.parquet(path), load_dimensions(factories, locations))
    features.explain()
    assert capsys.readouterr().out.count("FileScan") == 1
    rows = {row["row_id"]: row for row in features.collect()}
    assert rows[0]["regional_demand"] == 1 + 3 + 5 + 7 + 9 + 11
    assert rows[0]["product_popularity"] == 1 + 4 + 7 + 10

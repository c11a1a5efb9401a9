"""Small cases with answers worked out by hand from the formulas.

All rows here are made up for the tests.
"""

import datetime as dt
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from routewise.functions.columns import haversine_km, keyed_normal, keyed_uniform, parse_day_month_year, r2
from routewise.functions.quantiles import exact_quantiles
from routewise.functions.ranking import global_rank
from routewise.operators import audit
from routewise.operators.candidates import rank_candidate_array, risk_band
from routewise.operators.clean import clean_order_lines, prepare_versions, reduce_versions
from routewise.operators.features import lead_time_expr, minmax, score_columns
from routewise.schema import RAW_SCHEMA
from routewise.sources.tables import DimensionKeyError, MissingColumnsError, bind_by_name, load_dimensions


def one(df):
    return df.collect()


def test_round_half_even(spark):
    df = spark.createDataFrame([(0.125,), (0.545,), (0.575,), (1.015,)], "x double")
    assert [r[0] for r in df.select(r2("x")).collect()] == [0.12, 0.55, 0.57, 1.01]


def test_keyed_noise(spark):
    row = spark.range(1, 2).select(
        keyed_uniform("n1", "id").alias("u1"), keyed_uniform("n2", "id").alias("u2"),
        keyed_normal("id").alias("e")).first()
    assert row.u1 == pytest.approx(0.684849, abs=1e-6)
    assert row.u2 == pytest.approx(0.199983, abs=1e-6)
    assert row.e == pytest.approx(0.161383, abs=1e-6)


def test_day_month_year_parsing(spark):
    df = spark.createDataFrame([("3-1-2024",), ("31-02-2024",), ("2024-01-03",), ("N/A",), (None,)], "s string")
    got = [r[0] for r in df.select(parse_day_month_year("s")).collect()]
    assert got == [dt.date(2024, 1, 3), None, None, None, None]


def test_haversine(spark):
    df = spark.createDataFrame([(0.0, 0.0, 0.0, 1.0), (0.0, 0.0, 0.0, 180.0), (None, 0.0, 0.0, 1.0)],
                               "a double, b double, c double, d double")
    got = [r[0] for r in df.select(haversine_km("a", "b", "c", "d")).collect()]
    assert got[0] == pytest.approx(111.195, abs=1e-3)
    assert got[1] == pytest.approx(20015.087, abs=1e-3)
    assert got[2] is None


def test_median_of_distances(spark):
    df = spark.createDataFrame([(100.0,), (200.0,), (None,)], "km double")
    assert exact_quantiles(df, "km", [0.5])[0.5] == 150.0


def test_lead_time_without_noise(spark):
    df = spark.createDataFrame([(1, "Same Day", 750.0), (2, "Teleport", 9000.0), (3, "Same Day", None)],
                               "row_id long, ship_mode string, km double")
    got = [r[0] for r in df.select(lead_time_expr(km="km", std=0.0)).collect()]
    assert got == [1.0, 8.0, None]


def test_minmax_scaling(spark):
    df = spark.createDataFrame([(2.0,), (4.0,), (6.0,), (None,)], "x double")
    r = df.agg(F.min("x").alias("lo"), F.max("x").alias("hi"))
    got = [x[0] for x in df.crossJoin(r).select(minmax("x", "lo", "hi")).collect()]
    assert got == [0.0, 50.0, 100.0, None]
    flat = spark.createDataFrame([(7.0,), (7.0,), (None,)], "x double")
    r = flat.agg(F.min("x").alias("lo"), F.max("x").alias("hi"))
    assert [x[0] for x in flat.crossJoin(r).select(minmax("x", "lo", "hi")).collect()] == [50.0] * 3


def test_confidence_with_one_missing_measure(spark):
    df = spark.createDataFrame([(40.0, 10.0, 2, 3.0, None)],
                               "operational_risk_score double, sales double, units long, "
                               "gross_profit double, cost double")
    expr = score_columns()["recommendation_confidence"]
    assert df.select(expr).first()[0] == 64.5


def _candidates(spark, gross_profit, cands):
    """A one-line table with a raw candidate array (made up for the test)."""
    structs = ", ".join(
        f"named_struct('factory_ord', {i}, 'factory_id', 'F{i}', 'factory_name', 'Factory {i}', "
        f"'predicted_lead_time_days', {p}D, 'shipping_distance_km', {km}D, "
        f"'adjusted_profit', round({gross_profit}D - 0.0008D * {km}D, 2), 'adjusted_margin', CAST(NULL AS DOUBLE), "
        f"'is_current_factory', {str(cur).lower()})"
        for i, (p, km, cur) in enumerate(cands))
    df = spark.sql(f"SELECT 1L AS row_id, array({structs}) AS raw")
    return rank_candidate_array(df, "raw").select(F.explode("candidates").alias("c")).select("c.*")


def test_candidate_scores(spark):
    got = {r.factory_id: r for r in _candidates(spark, 10.0, [(5, 1000, True), (4, 500, False), (6, 2000, False)])
           .collect()}
    assert [got[f].adjusted_profit for f in ("F0", "F1", "F2")] == [9.2, 9.6, 8.4]
    assert got["F0"].risk_score == pytest.approx(33.3555, abs=1e-4)
    assert (got["F1"].risk_score, got["F2"].risk_score) == (0.0, 100.0)
    assert [got[f].recommendation_score for f in ("F0", "F1", "F2")] == [58.33, 100.0, 0.0]


def test_single_factory_scores_fifty(spark):
    got = _candidates(spark, 10.0, [(5, 1000, True)]).first()
    assert got.recommendation_score == 50.0


def test_tie_goes_to_earlier_factory(spark):
    ranked = _candidates(spark, 10.0, [(4, 2000, False), (5, 500, True)]).collect()
    assert [r.recommendation_score for r in ranked] == [50.0, 50.0]
    best, cur = ranked[0], ranked[1]
    assert best.factory_id == "F0" and cur.is_current_factory
    assert cur.predicted_lead_time_days - best.predicted_lead_time_days == 1
    assert round(best.adjusted_profit - cur.adjusted_profit, 2) == -1.2
    df = spark.createDataFrame([(best.risk_score,)], "r double")
    assert df.select(risk_band(F.col("r"))).first()[0] == "High"


def test_risk_bands(spark):
    df = spark.createDataFrame([(0.0,), (35.0,), (35.01,), (65.0,), (65.01,)], "r double")
    assert [r[0] for r in df.select(risk_band(F.col("r"))).collect()] == ["Low", "Low", "Medium", "Medium", "High"]


@pytest.mark.parametrize("max_collect", [5, 1_000_000])
def test_exact_quantiles_match_numpy(spark, max_collect):
    random.seed(3)
    vals = [round(random.lognormvariate(2, 1.5), 2) for _ in range(3000)] + [7.0] * 500
    df = spark.createDataFrame([(v,) for v in vals] + [(None,)], "x double")
    got = exact_quantiles(df, "x", [0.1, 0.25, 0.5, 0.75, 0.999], buckets=8, max_collect=max_collect)
    for p, v in got.items():
        assert v == pytest.approx(float(np.quantile(np.array(vals), p)), rel=1e-12)


def test_global_rank_is_consecutive(spark, tmp_path):
    df = spark.range(5000).select(((F.col("id") * 7919) % 5000).alias("v"), F.col("id"))
    ranked = global_rank(df.repartition(7), [F.col("v"), F.col("id")], str(tmp_path / "r"))
    rows = ranked.orderBy("rank").collect()
    assert [r["rank"] for r in rows] == list(range(1, 5001))
    assert [r["v"] for r in rows] == sorted(r["v"] for r in rows)


def _raw(spark, rows):
    """Raw order lines made up for the test: (row_id, region, sales, units, ingested second)."""
    base = dt.datetime(2025, 1, 1)
    data = [(rid, "SO-1", "01-02-2024", "05-02-2024", "Same Day", "C", "N", "X", "S", "1", "Chocolate", reg,
             "P", "Prod", sales, units, 1.0, sales - 1.0 if sales is not None else None,
             base + dt.timedelta(seconds=sec))
            for rid, reg, sales, units, sec in rows]
    return spark.createDataFrame(data, RAW_SCHEMA)


def test_cleaning_versions(spark):
    raw = _raw(spark, [
        (1, "Lakes", 5.0, 1, 0), (1, "Lakes", 5.0, 1, 0),          # exact repeat collapses
        (2, "Lakes", 5.0, 1, 0), (2, " Lakes\t", 5.0, 1, 0),       # repeat once trimmed
        (3, "Lakes", 5.0, 1, 0), (3, "Lakes", 6.0, 2, 9),          # correction wins
        (4, "Lakes", 5.0, 1, 3), (4, "Coastal", 5.0, 1, 3),        # conflicting versions drop the line
        (5, "Lakes", 5.0, 1, 0), (5, "Lakes", 5.0, 0, 4),          # invalid winner drops the line
        (6, "Lakes", 0.0, 1, 0),                                   # invalid
        (7, "Lakes", 5.0, 1, 5), (7, "Plains", 5.0, 1, 2),         # older version ignored
    ])
    got = {r.row_id: r for r in clean_order_lines(raw).collect()}
    assert sorted(got) == [1, 2, 3, 7]
    assert got[2].region == "Lakes" and got[3].sales == 6.0 and got[7].region == "Lakes"
    assert got[1].order_date == dt.date(2024, 2, 1)


def test_versions_are_dealt_out_once(spark):
    reduced = reduce_versions(prepare_versions(_raw(spark, [(1, "Lakes", 5.0, 1, 0)])))
    node = reduced._jdf.queryExecution().optimizedPlan()
    while node.nodeName() != "Window":
        node = node.children().head()
    # The record, what it is sorted by and whether it is conflicted; not each column beside the record.
    assert node.children().head().output().size() <= 4


def test_missing_column_is_named(spark):
    df = spark.createDataFrame([(1, "a")], "row_id long, order_id string")
    with pytest.raises(MissingColumnsError, match="order_date"):
        bind_by_name(df, [(n, t) for n, t in [(f.name, f.dataType) for f in RAW_SCHEMA.fields]])


def test_columns_bind_by_name(spark):
    raw = _raw(spark, [(1, "Lakes", 5.0, 1, 0)])
    shuffled = raw.select(*reversed(raw.columns))
    cols = [(f.name, f.dataType) for f in RAW_SCHEMA.fields]
    assert bind_by_name(shuffled, cols).collect() == raw.collect()


def test_repeated_factory_key_is_rejected(spark):
    f = spark.createDataFrame([(0, "A", "a", "Chocolate", 1.0, 1.0, "x", 1), (1, "A", "b", "Gummies", 1.0, 1.0, "y", 1)],
                              "factory_ord int, factory_id string, factory_name string, division string, "
                              "lat double, lon double, city string, capacity_per_day long")
    loc = spark.createDataFrame([("S", 1.0, 1.0)], "state_province string, lat double, lon double")
    with pytest.raises(DimensionKeyError):
        load_dimensions(f, loc)


def test_repeats_tell_nulls_apart(spark):
    rows = [("a", None, 0.0), (None, "a", 0.0), ("a", None, -0.0), ("a", None, 0.0), (None, None, None), (None, None, None), ("a", "a", 0.0)]
    table = spark.createDataFrame(rows, "x string, y string, z double")
    assert audit.duplicate_report(table).first()["value"] == 3.0

"""Saved report filters against a plain evaluation, for few and many filters.

Lines and filters here are made up for the tests.
"""

import random

import pytest

from routewise.operators import reports

LISTS = list(reports.FILTER_LISTS)
COLUMNS = list(reports.FILTER_LISTS.values())


@pytest.mark.parametrize("count", [0, 3, 300])
def test_filters_equal_plain_evaluation(spark, count):
    pick = random.Random(count)
    lines = [(i, f"O{i // 3}" if i % 10 else None, float(i), *[pick.choice(["a", "b", "c", "", None]) for _ in COLUMNS]) for i in range(200)]
    filters = [(i, *[pick.choice([None, [], ["a"], ["a", "b", "a"], ["c", None], ["z"], [""]]) for _ in LISTS]) for i in range(count)]
    extra = [c for c in ["gross_profit", "cost", "units", *reports._MEANS.values()]]
    table = spark.createDataFrame(lines, "row_id long, order_id string, sales double, " + ", ".join(f"{c} string" for c in COLUMNS))
    table = table.selectExpr("*", *[f"nullif(sales, 7.0) as {c}" for c in extra])
    saved = spark.createDataFrame(filters, "filter_id long, " + ", ".join(f"{c} array<string>" for c in LISTS))

    def passes(line, own):
        return all(not values or (value is not None and value in values) for value, values in zip(line[3:], own[1:]))

    kept = {own[0]: [line for line in lines if passes(line, own)] for own in filters}
    found = sorted(map(tuple, reports.filter_order_lines(table, saved).collect()))
    assert found == sorted((own, line[0]) for own, passing in kept.items() for line in passing)
    for row in reports.executive_dashboard(table, saved).collect():
        passing = kept.pop(row.filter_id)
        assert row.lines == len(passing) and row.orders == len({line[1] for line in passing} - {None})
        assert row.total_sales == (pytest.approx(sum(line[2] for line in passing)) if passing else None)
        known = [line[2] for line in passing if line[2] != 7.0]
        assert row.avg_risk == (pytest.approx(sum(known) / len(known)) if known else None)
    assert not kept

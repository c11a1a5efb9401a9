"""Planning within daily capacity: laws of the plan, and small days against all possible plans.

Scores, units and capacities here are made up for the tests.
"""

import datetime as dt
import os
from itertools import product

import numpy as np
import pytest
from pyspark.sql import functions as F
from routewise.plans import jobs
from routewise.sources.tables import Dimensions


def total(scores, chosen):
    return sum(scores[line, at] for line, at in enumerate(chosen) if at >= 0)


def check_laws(scores, units, capacity, chosen):
    free = capacity - np.array([units[chosen == at].sum() for at in range(len(capacity))])
    assert (free >= 0).all()
    own = np.where(chosen >= 0, scores[np.arange(len(units)), chosen], -1)
    assert not ((units[:, None] <= free) & (scores > own[:, None])).any()
    return free


def scored_lines(spark, days):
    """Lines with candidates A and B."""
    rows = []
    for day, lines in days.items():
        for units, a, b in lines:
            both = [("A", a), ("B", b)]
            rows.append((len(rows), day, units, "A", both, max(both, key=lambda x: x[1])))
    return spark.createDataFrame(rows, "row_id long, order_date date, units long, assigned_factory_id string, "
                                       "candidates array<struct<factory_id:string,recommendation_score:double>>, "
                                       "best struct<factory_id:string,recommendation_score:double>")


def dims(spark, a=10, b=5):
    table = spark.createDataFrame([(0, "A", a), (1, "B", b)], "factory_ord int, factory_id string, capacity_per_day long")
    return Dimensions(table, None, 2, 0)


def test_uncrowded_network_uses_the_best_factories(spark, data_root):
    base = os.path.join(data_root, "sf0.01")
    plan, ranked = jobs.capacity_reallocation(spark, base), jobs.rank_candidates(spark, base)
    capacity = jobs.load_dimensions(spark, base).select(F.col("factory_id").alias("planned_factory_id"), "capacity_per_day")
    used = plan.groupBy("order_date", "planned_factory_id").agg(F.sum("units").alias("units")).join(capacity, "planned_factory_id")
    assert used.where("units > capacity_per_day").isEmpty()
    best = ranked.where("rank = 1").select("row_id", F.col("recommendation_score").alias("best"))
    demand = plan.join(ranked.where("rank = 1"), "row_id").groupBy("order_date", F.col("factory_id").alias("planned_factory_id")).agg(F.sum("units").alias("units"))
    crowded = demand.join(capacity, "planned_factory_id").where("units > capacity_per_day").select("order_date").distinct()
    assert plan.join(crowded, "order_date", "left_anti").join(best, "row_id").where("planned_score is null or planned_score <> best").isEmpty()

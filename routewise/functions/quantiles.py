"""Exact quantiles without funnelling a column into one task.

``percentile`` holds every distinct value of a group in one buffer, and a
global quantile puts that buffer in a single task.  Here an order statistic
is found by histogram refinement instead: each pass counts the values of the
current interval in ``buckets`` equal-width buckets (a partial aggregate, so
only ``buckets`` rows per interval cross the shuffle), keeps the bucket that
holds the wanted rank and narrows the interval to its observed min and max.
Once an interval holds at most ``max_collect`` values they are fetched and
the rank is read off directly.  Only scalars and bounded lists reach the
driver.

A first pass counts the values and estimates their number of distinct
values; when that is small (distance to a fixed set of factories, day gaps,
cents), a second pass fetches the value histogram -- one row per distinct
value -- and every quantile is read from it.

Quantiles interpolate linearly at position ``p * (n - 1)`` of the sorted
non-null values, like pandas and DuckDB ``quantile_cont``.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _clean(df: DataFrame, column: str) -> DataFrame:
    x = F.col(column).cast("double")
    return df.select(x.alias("x")).where(x.isNotNull() & ~F.isnan(x))


def _first_pass(values: DataFrame):
    return values.agg(F.count("*").alias("n"), F.min("x").alias("lo"), F.max("x").alias("hi"),
                      F.approx_count_distinct("x", 0.05).alias("d")).first()


def order_statistics(values: DataFrame, ranks: Sequence[int], *, buckets: int = 4096,
                     max_collect: int = 100_000, stats=None) -> dict[int, float]:
    """Exact k-th smallest values (0-based ranks) of column ``x`` of ``values``.

    ``values`` must hold only non-null, non-NaN doubles in column ``x``.
    """
    ranks = sorted(set(int(k) for k in ranks))
    if not ranks:
        return {}
    stats = stats or _first_pass(values)
    n, lo, hi = stats["n"], stats["lo"], stats["hi"]
    for k in ranks:
        if not 0 <= k < n:
            raise ValueError(f"rank {k} outside 0..{n - 1}")
    # Each open search: (lo, hi, values below lo, values in [lo, hi], ranks).
    result: dict[int, float] = {}
    open_searches = [(lo, hi, 0, n, ranks)]
    while open_searches:
        next_searches = []
        for lo, hi, below, inside, wanted in open_searches:
            if lo == hi:
                result.update({k: lo for k in wanted})
                continue
            band = values.where((F.col("x") >= lo) & (F.col("x") <= hi))
            if inside <= max_collect:
                got = [r["x"] for r in band.orderBy("x").collect()]
                result.update({k: got[k - below] for k in wanted})
                continue
            width = (hi - lo) / buckets
            b = F.least(F.floor((F.col("x") - F.lit(lo)) / F.lit(width)),
                        F.lit(buckets - 1)).cast("int")
            hist = (band.groupBy(b.alias("b"))
                    .agg(F.count("*").alias("c"), F.min("x").alias("mn"), F.max("x").alias("mx"))
                    .orderBy("b").collect())
            seen = below
            groups: dict[int, list[int]] = {}
            bounds = {}
            for row in hist:
                for k in wanted:
                    if seen <= k < seen + row["c"]:
                        groups.setdefault(row["b"], []).append(k)
                        bounds[row["b"]] = (row["mn"], row["mx"], seen, row["c"])
                seen += row["c"]
            for bkt, ks in groups.items():
                mn, mx, bel, c = bounds[bkt]
                next_searches.append((mn, mx, bel, c, ks))
        open_searches = next_searches
    return result


def _from_histogram(values: DataFrame, ranks) -> dict[int, float]:
    """Order statistics from the (small) table of distinct values and counts."""
    hist = values.groupBy("x").agg(F.count("*").alias("c")).orderBy("x").collect()
    out, seen, wanted = {}, 0, sorted(ranks)
    i = 0
    for row in hist:
        seen += row["c"]
        while i < len(wanted) and wanted[i] < seen:
            out[wanted[i]] = row["x"]
            i += 1
    return out


def exact_quantiles(df: DataFrame, column: str, probs: Sequence[float], **kw) -> dict[float, float | None]:
    """Linearly interpolated quantiles of a column; None when it has no values."""
    values = _clean(df, column)
    stats = _first_pass(values)
    n = stats["n"]
    if n == 0:
        return {p: None for p in probs}
    positions = {p: p * (n - 1) for p in probs}
    needed = set()
    for pos in positions.values():
        needed.add(math.floor(pos))
        needed.add(min(math.ceil(pos), n - 1))
    max_collect = kw.get("max_collect", 100_000)
    if stats["d"] * 1.2 <= max_collect:
        stats = _from_histogram(values, needed)
    else:
        stats = order_statistics(values, needed, stats=stats, **kw)
    out = {}
    for p, pos in positions.items():
        k = math.floor(pos)
        k1 = min(math.ceil(pos), n - 1)
        lo, hi = stats[k], stats[k1]
        out[p] = lo + (pos - k) * (hi - lo) if k1 != k else lo
    return out

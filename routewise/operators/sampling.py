"""Reproducible samples and the train/test split.

Every draw is a keyed uniform of the row's own key, so a sample or split
does not depend on partitioning, input order or later appends.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from routewise.functions.columns import keyed_uniform
from routewise.functions.ranking import first_k

TEST_SHARE = 0.2
FOLDS = 5
SPLIT_SEED = 42


def split_columns(test_share: float = TEST_SHARE, folds: int = FOLDS,
                  seed: int = SPLIT_SEED) -> dict[str, F.Column]:
    """is_test and, for training lines, a fold in 0..folds-1, from row_id."""
    is_test = keyed_uniform("split", "row_id", seed) < F.lit(test_share)
    fold = F.floor(F.lit(float(folds)) * keyed_uniform("fold", "row_id", seed)).cast("int")
    return {"is_test": is_test, "fold": F.when(~is_test, fold)}


def holdout_split(lines: DataFrame, **kw) -> DataFrame:
    """row_id, is_test and fold of every line."""
    cols = split_columns(**kw)
    return lines.select("row_id", cols["is_test"].alias("is_test"), cols["fold"].alias("fold"))


def sample_lines(lines: DataFrame, n: int = 2000, seed: int = 42, path: str | None = None) -> DataFrame:
    """The min(n, lines) lines with the smallest keyed uniform, ties by row_id."""
    u = keyed_uniform("sample", "row_id", seed)
    keyed = lines.select("row_id", u.alias("_u"))
    out = first_k(keyed, [F.col("_u"), F.col("row_id")], n, path, rank_col="sample_rank")
    return out.select("row_id", "sample_rank")


def sample_order_ids(lines: DataFrame, n: int = 500, seed: int = 1, path: str | None = None) -> DataFrame:
    """Up to ``n`` distinct order ids with the smallest keyed uniform, sorted."""
    ids = lines.where(F.col("order_id").isNotNull()).select("order_id").distinct()
    keyed = ids.select("order_id", keyed_uniform("sample", "order_id", seed).alias("_v"))
    picked = first_k(keyed, [F.col("_v"), F.col("order_id")], n, path)
    return picked.select("order_id").orderBy("order_id")

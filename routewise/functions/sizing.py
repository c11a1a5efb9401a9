"""Broadcast only what has a proven size bound."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest row count a lookup side may have to be broadcast.  Group tables
# (regions, products, factories, ship modes) stay far below it; anything
# larger is joined with a shuffle and left to adaptive execution.
BROADCAST_ROW_LIMIT = 200_000


def bounded_broadcast(df: DataFrame, rows: int, limit: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Mark ``df`` for broadcast when its known row count is within ``limit``."""
    return F.broadcast(df) if rows <= limit else df


def broadcast_if_small(df: DataFrame, limit: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Count ``df`` (it must be cheap: a materialized, small result) and
    broadcast it only if the count is within ``limit``."""
    return bounded_broadcast(df, df.count(), limit)

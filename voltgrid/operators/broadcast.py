"""Broadcast joins guarded by a size check."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest number of rows a dimension may have to be shipped to every task.
DEFAULT_MAX_BROADCAST_ROWS = 2_000_000


def checked_broadcast(df: DataFrame, max_rows: int = DEFAULT_MAX_BROADCAST_ROWS) -> DataFrame:
    """Mark ``df`` for broadcast only when it has at most ``max_rows`` rows.

    Larger inputs are returned unmarked, so Spark plans a shuffle join (with
    AQE's skew splitting) instead of shipping an unbounded table to every task.
    The count runs over ``df``'s own lineage, which for a dimension is cheap.
    """
    n = df.count()
    return F.broadcast(df) if n <= max_rows else df

"""Join helpers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest dimension table that a join may broadcast to every executor.
MAX_BROADCAST_ROWS = 1_000_000


def bounded_broadcast(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """``df`` marked for broadcast when its row count is at most ``max_rows``.

    Larger inputs are returned unmarked, so Spark plans a shuffle join instead.
    Counting runs a job, so this is meant for small stored tables (rules,
    codes); a derived table is better left to adaptive execution, which sizes
    the materialised shuffle stage and broadcasts it only when it is small.
    """
    return F.broadcast(df) if df.count() <= max_rows else df

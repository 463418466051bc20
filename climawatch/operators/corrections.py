"""Differences between two results over the same keys, and tables brought up to date with them."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def differences(before: DataFrame, after: DataFrame, keys: Sequence[str], values: Sequence[str]) -> DataFrame:
    """One row per key on which two results differ; null keys and values are equal to each other.

    ``status`` is ``missed`` for a key that only ``after`` has, ``withdrawn`` for one that only ``before`` has,
    and ``revised`` if their values differ. The columns are the keys, status, ``before`` and ``after``, two structs
    of the values. Equal keys within a result must have equal values. Both results meet in one shuffle.
    """
    sides = before.select(*keys, F.struct(*values).alias("before"), F.lit(None).alias("after")).unionByName(
        after.select(*keys, F.lit(None).alias("before"), F.struct(*values).alias("after")))
    both = sides.groupBy(*keys).agg(F.first("before", ignorenulls=True).alias("before"),
                                    F.first("after", ignorenulls=True).alias("after"))
    status = F.when(F.col("before").isNull(), "missed").when(F.col("after").isNull(), "withdrawn").otherwise("revised")
    return both.where(~F.col("before").eqNullSafe(F.col("after"))).select(*keys, status.alias("status"), "before", "after")

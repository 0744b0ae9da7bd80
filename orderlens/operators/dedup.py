"""First-seen rows per key."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def first_per_key(df: DataFrame, keys: list[str], order_col: str, columns: list[str]) -> DataFrame:
    """One row per key: the ``columns`` of the row with the smallest ``order_col``.

    Planned as a partial then final aggregate of ``min_by`` over a struct, so a hot key is
    reduced on the map side before any shuffle and never gathers its rows in one task.
    ``order_col`` must be unique within a key for the choice to be deterministic.
    """
    picked = F.min_by(F.struct(*[F.col(c) for c in [order_col, *columns]]), F.col(order_col))
    return df.groupBy(*keys).agg(picked.alias("_first")).select(
        *keys, *[F.col(f"_first.{c}").alias(c) for c in [order_col, *columns]]
    )

"""Connected components by star contraction over DataFrames."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.sources.storage import ensure_checkpoint_dir


def _contract(edges: DataFrame) -> DataFrame:
    """One round over edges from a higher to a lower id.

    Each node hangs its higher neighbours on the least of its neighbours and itself, then itself and its
    other lower neighbours on the lowest. The least comes from an aggregate that combines before the
    shuffle and is joined back to the edges, so no task has to hold all edges of a hub.
    """
    lower = edges.groupBy("high").agg(F.min("low").alias("least"))
    hung = edges.join(lower.withColumnRenamed("high", "low"), "low", "left").select(
        "high", F.coalesce("least", "low").alias("low")
    ).distinct()
    lowest = hung.groupBy("high").agg(F.min("low").alias("least"))
    others = hung.join(lowest, "high").where("low > least").select(F.col("low").alias("high"), F.col("least").alias("low"))
    return others.unionByName(lowest.select("high", F.col("least").alias("low"))).distinct()


def min_label_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Label every node with the smallest initial label in its connected component.

    ``nodes`` has ``id`` and ``label``; ``edges`` has ``src`` and ``dst`` (either direction) among them.
    The edges are contracted to stars around each component's smallest id by alternating large-star and
    small-star steps (Kiveris et al., 2014), which takes a number of rounds that grows with the logarithm
    of the graph's size. Each round is checkpointed to the session's shared checkpoint folder, so a lost
    executor costs one round rather than the whole loop.
    """
    ensure_checkpoint_dir(nodes.sparkSession)
    high, low = F.greatest("src", "dst").alias("high"), F.least("src", "dst").alias("low")
    stars = edges.select(high, low).where("high > low").distinct().checkpoint()
    state = F.count(F.lit(1)), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))
    before, now = None, stars.agg(*state).first()
    while now != before:
        stars = _contract(stars).checkpoint()
        before, now = now, stars.agg(*state).first()
    centred = nodes.select("id", "label").join(stars, F.col("id") == F.col("high"), "left").select(
        "id", "label", F.coalesce("low", "id").alias("centre")
    )
    least = centred.groupBy("centre").agg(F.min("label").alias("label"))
    return centred.drop("label").join(least, "centre").select("id", "label")

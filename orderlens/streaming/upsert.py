"""Keep the member dimension current by merging batches of new lines into a stored table.

The stored table holds, per member, the raw attributes of the member's line with the
smallest ``row_order`` seen so far. Merging keeps the smaller position, so the result does
not depend on how lines are cut into batches, and applying a batch twice changes nothing.
Each micro-batch writes a new version from the version before it. A stream goes on to the next
batch only when the last is complete, and after a stop it repeats the batch that was cut off,
which then replaces its own unfinished version.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.operators.dedup import first_per_key
from orderlens.plans.ingest import accepted_lines
from orderlens.plans.normalize import USER_COLUMNS, normalize_users
from orderlens.sources.storage import read_if_present

STORED_SCHEMA = "user_id string, row_order bigint, user_created_at string, user_tier_level string, user_gender string"


def merge_batch(stored: DataFrame, batch_lines: DataFrame) -> DataFrame:
    """Merge one batch of raw lines into the stored first-seen member attributes."""
    incoming = first_per_key(accepted_lines(batch_lines), ["user_id"], "row_order", USER_COLUMNS)
    both = stored.unionByName(incoming)
    return first_per_key(both, ["user_id"], "row_order", USER_COLUMNS)


def _stored(spark: SparkSession, root: str, before: int | None = None) -> DataFrame:
    """The newest version, or the newest of those before a batch."""
    versions = read_if_present(spark, os.path.join(root, "versions"), f"{STORED_SCHEMA}, batch_id int")
    if before is not None:
        versions = versions.where(F.col("batch_id") < before)
    newest = versions.agg(F.max("batch_id")).first()[0]
    if newest is None and before:
        raise FileNotFoundError(f"the stream has reached batch {before}, but {root} holds no earlier version")
    return versions.where(F.col("batch_id") == newest).drop("batch_id")


def upsert_stream(spark: SparkSession, stream: DataFrame, root: str) -> None:
    """Merge every micro-batch of a stream of raw lines into the table under ``root``."""

    def merge(batch: DataFrame, batch_id: int) -> None:
        version = os.path.join(root, "versions", f"batch_id={batch_id}")
        merge_batch(_stored(spark, root, batch_id), batch).write.mode("overwrite").parquet(version)

    q = (
        stream.writeStream.foreachBatch(merge)
        .option("checkpointLocation", os.path.join(root, "_checkpoint"))
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()


def members_from_store(spark: SparkSession, root: str, tier_levels: DataFrame, as_of_us: int) -> DataFrame:
    """The member dimension from the stored attributes, derived as in a full rebuild."""
    stored = _stored(spark, root)
    lines = stored.select("user_id", "row_order", *USER_COLUMNS)
    users = normalize_users(lines, tier_levels, as_of_us)
    return users.join(stored.select("user_id", F.col("row_order").alias("first_row_order")), "user_id")

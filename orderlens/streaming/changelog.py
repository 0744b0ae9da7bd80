"""Keyed running totals kept by Spark's state store, published as an idempotent changelog.

A streaming aggregation in update mode emits the new totals of the keys a micro-batch
touched. Each micro-batch's output is written to its own ``batch_id=N`` folder, replacing
that folder on a replay after a restart, so the log never holds a batch twice. The current
table is, per key, the row of the latest batch.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from orderlens.sources.storage import read_if_present


def publish_updates(updates: DataFrame, log_path: str, checkpoint: str, name: str | None = None) -> StreamingQuery:
    """Run an update-mode streaming aggregation to the end of the available input."""

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(os.path.join(log_path, f"batch_id={batch_id}"))

    writer = updates.writeStream.outputMode("update").foreachBatch(write_batch)
    if name:
        writer = writer.queryName(name)
    return writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()


def current_state(spark: SparkSession, log_path: str, keys: list[str], values: list[str], schema: str) -> DataFrame:
    """Per key, the values written by the latest batch of a changelog."""
    log = read_if_present(spark, log_path, f"{schema}, batch_id int")
    latest = F.max_by(F.struct(*values), F.col("batch_id"))
    return log.groupBy(*keys).agg(latest.alias("_v")).select(*keys, *[F.col(f"_v.{v}").alias(v) for v in values])

"""Streaming jobs: ingest with quarantine, member activity, outlet-hour counts, hourly
counts with a lateness limit, and the member dimension kept by merges.

Every job checkpoints its progress; started again with the same checkpoint folder it
resumes after the last committed micro-batch and writes nothing twice.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.functions.text import piece
from orderlens.functions.time import hour_start
from orderlens.plans.ingest import accepted_lines, rejected_lines
from orderlens.sources.storage import read_if_present
from orderlens.streaming.changelog import current_state, publish_updates
from orderlens.streaming.sources import with_line_instant


def ingest_stream(stream: DataFrame, accepted_path: str, rejected_path: str, checkpoints: str) -> None:
    """Append accepted lines to one table and quarantine the rest in another.

    The file sinks commit each micro-batch in their own log, so a restart never duplicates
    or loses rows; readers of the tables see committed batches only.
    """
    queries = []
    for name, df, path in (
        ("accepted", accepted_lines(stream), accepted_path),
        ("rejected", rejected_lines(stream), rejected_path),
    ):
        queries.append(
            df.writeStream.format("parquet")
            .option("path", path)
            .option("checkpointLocation", os.path.join(checkpoints, name))
            .outputMode("append")
            .trigger(availableNow=True)
            .start()
        )
    for q in queries:
        q.awaitTermination()


def member_activity_stream(spark: SparkSession, stream: DataFrame, root: str) -> DataFrame:
    """Running per-member totals: lines, distinct bills, units and first and last sale.

    Distinct bills come from a deduplicated (member, bill) stream whose keys live in the
    state store; the other totals from a plain aggregation. Late lines update like any other.
    """
    lines = with_line_instant(accepted_lines(stream))
    totals = lines.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.sum("quantity").alias("total_quantity"),
        F.min("line_utc").alias("first_utc"),
        F.max("line_utc").alias("last_utc"),
    )
    bills = lines.select("user_id", "sales_id").dropDuplicates(["user_id", "sales_id"]).groupBy("user_id").agg(
        F.count(F.lit(1)).alias("n_bills")
    )
    _run_all(
        [
            publish_updates(totals, os.path.join(root, "totals"), os.path.join(root, "_ck_totals"), None),
            publish_updates(bills, os.path.join(root, "bills"), os.path.join(root, "_ck_bills"), None),
        ]
    )
    t = current_state(
        spark, os.path.join(root, "totals"), ["user_id"], ["n_lines", "total_quantity", "first_utc", "last_utc"],
        "user_id string, n_lines bigint, total_quantity bigint, first_utc timestamp, last_utc timestamp",
    )
    b = current_state(spark, os.path.join(root, "bills"), ["user_id"], ["n_bills"], "user_id string, n_bills bigint")
    return t.join(b, "user_id", "left").select(
        "user_id", "n_lines", F.coalesce("n_bills", F.lit(0)).cast("long").alias("n_bills"), "total_quantity", "first_utc", "last_utc"
    )


def outlet_hourly_stream(spark: SparkSession, stream: DataFrame, root: str) -> DataFrame:
    """Lines and distinct bills per outlet and UTC hour of sale; late lines update old hours."""
    lines = with_line_instant(accepted_lines(stream)).select(
        piece(F.col("outlet"), 0).alias("outlet"),
        hour_start(F.col("line_utc")).alias("hour_start"),
        "sales_id",
    )
    n_lines = lines.groupBy("outlet", "hour_start").agg(F.count(F.lit(1)).alias("n_lines"))
    n_bills = lines.dropDuplicates(["outlet", "hour_start", "sales_id"]).groupBy("outlet", "hour_start").agg(
        F.count(F.lit(1)).alias("n_bills")
    )
    _run_all(
        [
            publish_updates(n_lines, os.path.join(root, "lines"), os.path.join(root, "_ck_lines"), None),
            publish_updates(n_bills, os.path.join(root, "bills"), os.path.join(root, "_ck_bills"), None),
        ]
    )
    keys = ["outlet", "hour_start"]
    lines_t = current_state(spark, os.path.join(root, "lines"), keys, ["n_lines"], "outlet string, hour_start timestamp, n_lines bigint")
    bills_t = current_state(spark, os.path.join(root, "bills"), keys, ["n_bills"], "outlet string, hour_start timestamp, n_bills bigint")
    return lines_t.join(bills_t, keys, "left").select(
        "outlet", "hour_start", "n_lines", F.coalesce("n_bills", F.lit(0)).cast("long").alias("n_bills")
    )


def hourly_counts_with_watermark(spark: SparkSession, stream: DataFrame, root: str, lateness: str = "1 day") -> DataFrame:
    """Lines per UTC hour of sale, each hour closed once the watermark passes it.

    The watermark trails the latest sale instant seen by ``lateness``; lines for an hour
    that has closed are dropped, and closed hours are appended to the output once, final.
    """
    lines = with_line_instant(accepted_lines(stream)).filter(F.col("line_utc").isNotNull())
    counts = (
        lines.withWatermark("line_utc", lateness)
        .groupBy(F.window("line_utc", "1 hour"))
        .agg(F.count(F.lit(1)).alias("n_lines"))
        .select(F.col("window.start").alias("hour_start"), F.col("window.end").alias("hour_end"), "n_lines")
    )
    out = os.path.join(root, "hours")
    q = (
        counts.writeStream.format("parquet")
        .option("path", out)
        .option("checkpointLocation", os.path.join(root, "_ck_hours"))
        .outputMode("append")
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()
    return read_if_present(spark, out, "hour_start timestamp, hour_end timestamp, n_lines bigint")


def _run_all(queries) -> None:
    for q in queries:
        q.awaitTermination()

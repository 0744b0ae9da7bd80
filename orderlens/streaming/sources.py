"""Reading order lines as a stream from a landing folder of arriving files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.functions.time import parse_instant
from orderlens.sources.order_lines import ORDER_LINE_COLUMNS, ORDER_LINES_SCHEMA


def read_arrivals(
    spark: SparkSession, landing: str, files_per_trigger: int = 1, state_partitions: int | None = None
) -> DataFrame:
    """Order lines as a stream: files of ``landing`` in arrival order, ``files_per_trigger``
    files per micro-batch, under the declared schema (no inference).

    A stateful query fixes its number of state partitions when it first starts, from
    ``spark.sql.shuffle.partitions``, and keeps it for the life of its checkpoint; every
    micro-batch then runs that many tasks per stateful step. ``state_partitions`` sets it
    for queries over this stream only, leaving the caller's session as it is.
    """
    if state_partitions:
        spark = stream_session(spark, state_partitions)
    return (
        spark.readStream.schema(ORDER_LINES_SCHEMA)
        .option("maxFilesPerTrigger", files_per_trigger)
        .option("latestFirst", False)
        .option("recursiveFileLookup", True)
        .parquet(landing)
        .select(*ORDER_LINE_COLUMNS)
    )


def stream_session(spark: SparkSession, state_partitions: int) -> SparkSession:
    """A session on the same cluster with the caller's SQL settings and its own shuffle width."""
    session = spark.newSession()
    for key, value in spark.conf.getAll.items():
        if key.startswith("spark.sql.") and spark.conf.isModifiable(key):
            session.conf.set(key, value)
    session.conf.set("spark.sql.shuffle.partitions", str(state_partitions))
    return session


def with_line_instant(lines: DataFrame) -> DataFrame:
    """Add ``line_utc``: the line's own sale instant from its local time text."""
    return lines.withColumn("line_utc", parse_instant(F.col("trx_date_detail")))

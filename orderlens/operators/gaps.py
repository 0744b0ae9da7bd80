"""Time between consecutive events of one entity, and its mean, without skewed windows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlens.config import MICROS_PER_HOUR


def event_gaps(
    events: DataFrame,
    key: str,
    ts_col: str,
    tie_col: str,
    bucket_us: int = MICROS_PER_HOUR,
) -> DataFrame:
    """Add ``gap_us``: microseconds since the entity's previous event, NULL for its first.

    Events are ordered by ``ts_col`` then ``tie_col`` within ``key``. A plain window over
    ``key`` would sort every event of a popular entity in one task, so the window runs per
    (key, time bucket) instead; the first event of a bucket takes its predecessor from the
    last instant of the entity's previous non-empty bucket, found on the small table of
    per-bucket maxima. The default bucket is an hour: a typical entity has about one event
    per bucket either way, and a busy one is spread over up to 24 times more tasks than
    with day buckets.
    """
    us = F.unix_micros(F.col(ts_col))
    with_bucket = events.withColumn("_us", us).withColumn(
        "_bucket", F.floor(F.col("_us") / F.lit(bucket_us))
    )
    in_bucket = Window.partitionBy(key, "_bucket").orderBy(F.col(ts_col), F.col(tie_col))
    local = with_bucket.withColumn("_prev", F.lag("_us").over(in_bucket))

    bucket_last = with_bucket.groupBy(key, "_bucket").agg(F.max("_us").alias("_last"))
    over_buckets = Window.partitionBy(key).orderBy("_bucket")
    carry = bucket_last.withColumn("_carry", F.lag("_last").over(over_buckets)).select(
        key, "_bucket", "_carry"
    )
    return (
        local.join(carry, [key, "_bucket"], "left")
        .withColumn("gap_us", F.col("_us") - F.coalesce(F.col("_prev"), F.col("_carry")))
        .drop("_us", "_bucket", "_prev", "_carry")
    )


def span_stats(events: DataFrame, key: str, ts_col: str) -> DataFrame:
    """Per key: event count, first and last instant, and the floor of the mean gap.

    The mean of consecutive gaps telescopes to ``(last - first) / (n - 1)``, so it needs no
    sort and aggregates partially on the map side. NULL when the key has one event.
    """
    us = F.unix_micros(F.col(ts_col))
    return (
        events.groupBy(key)
        .agg(
            F.count(F.lit(1)).alias("n_events"),
            F.min(ts_col).alias("first_ts"),
            F.max(ts_col).alias("last_ts"),
            F.min(us).alias("_first_us"),
            F.max(us).alias("_last_us"),
        )
        .withColumn(
            "own_interval_us",
            F.when(
                F.col("n_events") > 1,
                floor_div(F.col("_last_us") - F.col("_first_us"), F.col("n_events") - 1),
            ),
        )
        .drop("_first_us", "_last_us")
    )


def floor_div(a: Column, b: Column) -> Column:
    """Whole-number division rounding down, for a positive divisor; NULL for a divisor of 0.

    The remainder is taken off first, since a decimal quotient is itself rounded.
    """
    a, b = a.cast("decimal(38,0)"), F.nullif(b.cast("decimal(38,0)"), F.lit(0).cast("decimal(38,0)"))
    return ((a - F.pmod(a, b)) / b).cast("long")


def floor_mean(c: Column) -> Column:
    """Exact floor of the mean of a long column, NULLs skipped; NULL when all are NULL.

    Summed as a 38-digit decimal, which cannot overflow where a long sum of durations would.
    """
    return floor_div(F.sum(c.cast("decimal(38,0)")), F.count(c))

"""Rule tables supplied by the business: tier order, label recoding, exclusions, offers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

TIER_LEVELS_SCHEMA = T.StructType(
    [T.StructField("tier_level", T.StringType()), T.StructField("tier_rank", T.IntegerType())]
)
DETAIL_MAP_SCHEMA = T.StructType(
    [T.StructField("raw_label", T.StringType()), T.StructField("label", T.StringType())]
)
EXCLUSIONS_SCHEMA = T.StructType(
    [T.StructField("column_name", T.StringType()), T.StructField("label", T.StringType())]
)
TREATMENT_RULES_SCHEMA = T.StructType(
    [
        T.StructField("tier_level", T.StringType()),
        T.StructField("user_gender", T.StringType()),
        T.StructField("treatment", T.StringType()),
    ]
)
SAVED_SCORES_SCHEMA = T.StructType(
    [
        T.StructField("user_id", T.StringType()),
        T.StructField("menu_id", T.LongType()),
        T.StructField("rating", T.DoubleType()),
    ]
)
REC_REQUESTS_SCHEMA = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("user_id", T.StringType()),
        T.StructField("n", T.StringType()),
        T.StructField("channel", T.StringType()),
        T.StructField("requested_at", T.TimestampType()),
    ]
)

# Sample rules for a five-tier programme, used when a caller brings no rule tables.
SAMPLE_TIER_ORDER = ["Basic", "Silver", "Gold", "Diamond", "Black"]


def sample_tier_levels(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame(
        [(t, i) for i, t in enumerate(SAMPLE_TIER_ORDER)], TIER_LEVELS_SCHEMA
    )


def read_rule_table(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a Parquet rule table and conform it to its schema, failing on missing columns."""
    from orderlens.sources.order_lines import conform

    return conform(spark.read.parquet(path), schema)


def excluded_labels(exclusions: DataFrame, column_name: str) -> DataFrame:
    """The distinct labels excluded for one column of the item catalogue."""
    return (
        exclusions.filter(F.col("column_name") == column_name)
        .select(F.col("label").alias("excluded_label"))
        .distinct()
    )

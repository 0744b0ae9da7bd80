"""The raw order-line input: declared schema, required columns and typed reading."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderlens.sources.csv_records import MissingColumnsError, read_csv_records

ORDER_LINES_SCHEMA = T.StructType(
    [
        T.StructField("row_order", T.LongType()),
        T.StructField("sales_id", T.LongType()),
        T.StructField("user_id", T.StringType()),
        T.StructField("user_created_at", T.StringType()),
        T.StructField("user_tier_level", T.StringType()),
        T.StructField("user_gender", T.StringType()),
        T.StructField("menu_id", T.LongType()),
        T.StructField("concept", T.StringType()),
        T.StructField("brand", T.StringType()),
        T.StructField("menu_category", T.StringType()),
        T.StructField("menu_category_detail", T.StringType()),
        T.StructField("menu_name", T.StringType()),
        T.StructField("trx_date", T.StringType()),
        T.StructField("trx_date_detail", T.StringType()),
        T.StructField("outlet", T.StringType()),
        T.StructField("district", T.StringType()),
        T.StructField("city", T.StringType()),
        T.StructField("menu_type", T.StringType()),
        T.StructField("quantity", T.LongType()),
        T.StructField("ingested_at", T.TimestampType()),
    ]
)

ORDER_LINE_COLUMNS = [f.name for f in ORDER_LINES_SCHEMA.fields]
ID_COLUMNS = ["user_id", "menu_id", "sales_id"]

# Columns that together describe a line; two lines equal on these are copies of one another.
CONTENT_COLUMNS = [c for c in ORDER_LINE_COLUMNS if c not in ("row_order", "ingested_at")]


def conform(df: DataFrame, schema: T.StructType = ORDER_LINES_SCHEMA) -> DataFrame:
    """Check that every declared column exists, then select and cast them in declared order.

    A missing column is an error rather than a column of NULLs, so a truncated export can
    never pass as an empty one.
    """
    present = set(df.columns)
    missing = [f.name for f in schema.fields if f.name not in present]
    if missing:
        raise MissingColumnsError(f"input lacks required columns: {', '.join(missing)}")
    return df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def read_order_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read order lines from Parquet and conform them to the declared schema."""
    return conform(spark.read.parquet(path))


def read_order_lines_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read order lines from CSV files with headers, which may hold line breaks inside quotes.

    Every field is read as text and cast by name. Without a ``row_order`` column, a line's number is
    its place in the whole export, from 1 and without gaps. Without ``ingested_at``, a line has its
    file's modification time.
    """
    filled = {"row_order": "position", "ingested_at": "modified"}
    records = read_csv_records(spark, path, [c for c in ORDER_LINE_COLUMNS if c not in filled], list(filled))
    own = {c: F.coalesce(F.col(c).cast(ORDER_LINES_SCHEMA[c].dataType), F.col(place)) for c, place in filled.items()}
    return conform(records.withColumns(own))

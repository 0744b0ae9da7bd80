"""Accept or set aside raw order lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.functions.text import null_reason_list
from orderlens.sources.csv_records import read_csv_records
from orderlens.sources.order_lines import ID_COLUMNS, ORDER_LINE_COLUMNS, ORDER_LINES_SCHEMA


def has_all_ids() -> F.Column:
    return F.col("user_id").isNotNull() & F.col("menu_id").isNotNull() & F.col("sales_id").isNotNull()


def accepted_lines(raw: DataFrame) -> DataFrame:
    """Lines with a member, an item and a bill; all 20 columns unchanged, repeats kept."""
    return raw.filter(has_all_ids()).select(*ORDER_LINE_COLUMNS)


def rejected_lines(raw: DataFrame) -> DataFrame:
    """Lines missing a member, item or bill id, with the names of the missing ids as reason."""
    reason = null_reason_list([(c, F.col(c)) for c in ID_COLUMNS])
    return raw.filter(~has_all_ids()).select(
        "row_order", reason.alias("reason"), "user_id", "menu_id", "sales_id", "ingested_at"
    )


def ingest(raw: DataFrame, accepted_path: str, rejected_path: str) -> None:
    """Store accepted lines and quarantine the rest, replacing earlier runs.

    Each output is a filtered scan of the input; the rejected table is the audit trail that makes
    accepted plus rejected rows equal the input.
    """
    accepted_lines(raw).write.mode("overwrite").parquet(accepted_path)
    rejected_lines(raw).write.mode("overwrite").parquet(rejected_path)


def ingest_csv_export(spark: SparkSession, export: str, accepted_path: str, rejected_path: str) -> DataFrame:
    """Store the lines of an original CSV export, which has no line numbers, in its own order.

    ``row_order`` is a line's place in the whole export, so lines that are set aside leave their
    numbers free. The result is the accepted table, the same however the export is cut into files.
    """
    columns = [c for c in ORDER_LINE_COLUMNS if c != "ingested_at"]
    records = read_csv_records(spark, export, [c for c in columns if c != "row_order"])
    lines = records.select(
        F.col("position").alias("row_order"),
        *(F.col(f.name).cast(f.dataType) for f in ORDER_LINES_SCHEMA if f.name in columns[1:]),
    )
    lines.where(has_all_ids()).write.mode("overwrite").parquet(accepted_path)
    reason = null_reason_list([(c, F.col(c)) for c in ID_COLUMNS])
    lines.where(~has_all_ids()).withColumn("reason", reason).write.mode("overwrite").parquet(rejected_path)
    return spark.read.parquet(accepted_path)


# Reference SQL (DuckDB) for the lines set aside.
REJECTED_LINES_SQL = """
SELECT row_order,
       concat_ws(',', CASE WHEN user_id IS NULL THEN 'user_id' END,
                      CASE WHEN menu_id IS NULL THEN 'menu_id' END,
                      CASE WHEN sales_id IS NULL THEN 'sales_id' END) AS reason,
       user_id, menu_id, sales_id, ingested_at
FROM order_lines
WHERE user_id IS NULL OR menu_id IS NULL OR sales_id IS NULL
"""

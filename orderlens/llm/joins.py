"""Joins of text tables with short lists of ids, and tables stored between the steps of an operator."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.sources.storage import fresh_folder

BROADCAST_IDS = 2_000_000


def stored(table: DataFrame) -> DataFrame:
    """The table, written once under the shared folder and read back; this cuts its lineage as a checkpoint does.

    Compressed columns take far less room than a checkpoint's rows, and later steps read only those they need.
    """
    path = fresh_folder(table.sparkSession, "steps")
    table.write.option("compression", "zstd").parquet(path)
    return table.sparkSession.read.parquet(path)


def short(table: DataFrame) -> DataFrame:
    """A stored table, marked to be sent to the other side of a join if its row count allows that."""
    return F.broadcast(table) if table.count() <= BROADCAST_IDS else table


def only_ids(df: DataFrame, column: str, ids: DataFrame) -> DataFrame:
    """Rows whose id is among ``ids``; a short list of ids is sent to the rows instead of the other way round."""
    return df.join(short(ids.toDF(column).distinct().checkpoint()), column, "left_semi")


def without_ids(df: DataFrame, column: str, ids: DataFrame) -> DataFrame:
    """Rows whose id is not among ``ids``, joined as in ``only_ids``."""
    return df.join(short(ids.toDF(column).distinct().checkpoint()), column, "left_anti")

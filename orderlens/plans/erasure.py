"""Erase members from every stored table, without touching anybody else's rows."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Stored tables whose rows belong to one member each.
MEMBER_TABLES = ["order_lines", "saved_scores", "users", "lines"]
#: Stored tables that are laid out in folders by column.
LAYOUT = {"sales": ["trx_year", "trx_month"]}


def member_key(user_id: Column) -> Column:
    """A member id without outer white space, in lower case, so that all spellings of one id are equal."""
    return F.lower(F.regexp_replace(user_id, r"^\s+|\s+$", ""))


def _write(table: DataFrame, path: str, parts: list[str]) -> None:
    """One file set per partition folder; a large folder is split among several tasks."""
    if parts:
        table.hint("rebalance", *[F.col(c) for c in parts]).write.partitionBy(*parts).parquet(path)
    else:
        table.write.parquet(path)


def erase_members(spark: SparkSession, source: str, target: str, listed: DataFrame) -> DataFrame:
    """Write the tables stored under ``source`` anew under ``target``, without the ``listed`` members.

    ``listed`` has ``user_id``; case, outer white space, repeats and NULLs in it don't matter. Rows
    without a member stay. Of ``sales`` go the bills whose ``lines`` all go; a bill that another member
    shares stays. ``items`` stays whole. ``source`` isn't changed, so a run that stops midway loses
    nothing and can be repeated with a new ``target``; remove ``source`` once ``target`` is complete.

    Returns ``table_name, rows_before, rows_erased, rows_left``, counted from what is stored.
    """

    def stored(folder: str, name: str) -> DataFrame:
        return spark.read.parquet(os.path.join(folder, name))

    gone = listed.select(member_key(F.col("user_id")).alias("_member")).where("_member IS NOT NULL").distinct()
    for name in MEMBER_TABLES:
        table = stored(source, name)
        kept = table.join(gone, member_key(F.col("user_id")) == F.col("_member"), "left_anti")
        _write(kept, os.path.join(target, name), LAYOUT.get(name, []))
    bills = stored(source, "lines").select("sales_id").distinct()
    emptied = bills.join(stored(target, "lines").select("sales_id"), "sales_id", "left_anti")
    _write(stored(source, "sales").join(emptied, "sales_id", "left_anti"), os.path.join(target, "sales"), LAYOUT["sales"])
    _write(stored(source, "items"), os.path.join(target, "items"), [])
    names = [*MEMBER_TABLES, "sales", "items"]
    counts = [(name, stored(source, name).count(), stored(target, name).count()) for name in names]
    rows = [(name, before, before - left, left) for name, before, left in counts]
    return spark.createDataFrame(rows, "table_name string, rows_before long, rows_erased long, rows_left long")

"""Normalize accepted order lines into members, items, bills and the line bridge.

Each dimension keeps the attributes of its first line in export order (smallest
``row_order``), so a later tier change or item rename does not rewrite history.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.functions.text import clean_name, piece
from orderlens.functions.time import (
    age_micros,
    hour_as_written,
    parse_instant,
    parse_day,
    parse_naive_as_utc,
    weekday_monday_zero,
)
from orderlens.operators.dedup import first_per_key
from orderlens.plans.ingest import accepted_lines
from orderlens.plans.reference_sql import with_tables
from orderlens.sources.rules import excluded_labels

USER_COLUMNS = ["user_created_at", "user_tier_level", "user_gender"]
ITEM_COLUMNS = ["concept", "brand", "menu_category", "menu_category_detail", "menu_name"]
SALE_COLUMNS = ["trx_date", "trx_date_detail", "outlet", "district", "city"]
LINE_COLUMNS = ["row_order", "sales_id", "user_id", "menu_id", "menu_type", "quantity"]


def normalize_users(lines: DataFrame, tier_levels: DataFrame, as_of_us: int) -> DataFrame:
    """One row per member from its first accepted line.

    The tier is kept only when it equals a listed tier exactly; its rank comes with it.
    Sign-up text without a zone is read as UTC; tenure is measured to ``as_of_us``.
    """
    first = first_per_key(lines, ["user_id"], "row_order", USER_COLUMNS)
    tiers = tier_levels.select(
        F.col("tier_level").alias("_tier"), F.col("tier_rank").cast("int").alias("tier_rank")
    ).dropDuplicates(["_tier"])
    created = parse_naive_as_utc(F.col("user_created_at"))
    return (
        first.join(tiers, F.col("user_tier_level") == F.col("_tier"), "left")
        .select(
            "user_id",
            created.alias("user_created_at"),
            F.col("_tier").alias("user_tier_level"),
            "tier_rank",
            "user_gender",
            age_micros(as_of_us, created).alias("tenure_us"),
        )
    )


def normalize_items(lines: DataFrame, detail_map: DataFrame, exclusions: DataFrame) -> DataFrame:
    """The item catalogue: first-seen attributes, excluded labels removed, detail recoded.

    Exclusion runs on the raw labels of the first line; a NULL label is never excluded.
    Recoding is an exact match, trailing spaces included; an unlisted label becomes NULL.
    """
    first = first_per_key(lines, ["menu_id"], "row_order", ITEM_COLUMNS)
    bad_detail = excluded_labels(exclusions, "menu_category_detail")
    bad_category = excluded_labels(exclusions, "menu_category")
    labels = detail_map.select(F.col("raw_label").alias("_raw"), F.col("label").alias("_label")).dropDuplicates(["_raw"])
    kept = first.join(
        bad_detail, F.col("menu_category_detail") == F.col("excluded_label"), "left_anti"
    ).join(bad_category, F.col("menu_category") == F.col("excluded_label"), "left_anti")
    return kept.join(
        labels, F.col("menu_category_detail") == F.col("_raw"), "left"
    ).select(
        "menu_id",
        "concept",
        "brand",
        "menu_category",
        F.col("_label").alias("menu_category_detail"),
        clean_name(F.col("menu_name")).alias("menu_name"),
    )


def normalize_sales(lines: DataFrame) -> DataFrame:
    """One row per bill from its first line: UTC instant, local calendar parts and place."""
    first = first_per_key(lines, ["sales_id"], "row_order", SALE_COLUMNS)
    day = parse_day(F.col("trx_date"))
    return first.select(
        "sales_id",
        day.alias("trx_date"),
        parse_instant(F.col("trx_date_detail")).alias("trx_utc"),
        F.year(day).alias("trx_year"),
        F.month(day).alias("trx_month"),
        F.dayofmonth(day).alias("trx_day"),
        weekday_monday_zero(day).alias("trx_dayofweek"),
        hour_as_written(F.col("trx_date_detail")).alias("trx_hour"),
        piece(F.col("outlet"), 0).alias("outlet"),
        piece(F.col("outlet"), 1).alias("mall"),
        "district",
        "city",
    )


def bill_instants(lines: DataFrame) -> DataFrame:
    """``sales_id`` and ``trx_utc`` only, as in ``normalize_sales``.

    Plans that need just the instant use this narrow table: the first-line struct then
    carries one text column through the shuffle instead of every bill attribute.
    """
    first = first_per_key(lines, ["sales_id"], "row_order", ["trx_date_detail"])
    return first.select("sales_id", parse_instant(F.col("trx_date_detail")).alias("trx_utc"))


def normalize_lines(lines: DataFrame) -> DataFrame:
    """The line bridge between bills, members and items; repeats and excluded items stay."""
    return lines.select(*LINE_COLUMNS)


class Normalized:
    """The normalized tables of one input, each built on first use as a lazy DataFrame.

    Rule tables may be given as DataFrames or as functions returning them, so a plan that
    needs only bills never reads the tier or label rules.
    """

    def __init__(self, accepted: DataFrame, tier_levels, detail_map, exclusions, as_of_us: int):
        self.accepted = accepted
        self._rules = {"tier_levels": tier_levels, "detail_map": detail_map, "exclusions": exclusions}
        self.as_of_us = as_of_us

    def _rule(self, name: str) -> DataFrame:
        r = self._rules[name]
        return r() if callable(r) else r

    @cached_property
    def users(self) -> DataFrame:
        return normalize_users(self.accepted, self._rule("tier_levels"), self.as_of_us)

    @cached_property
    def items(self) -> DataFrame:
        return normalize_items(self.accepted, self._rule("detail_map"), self._rule("exclusions"))

    @cached_property
    def sales(self) -> DataFrame:
        return normalize_sales(self.accepted)

    @cached_property
    def lines(self) -> DataFrame:
        return normalize_lines(self.accepted)

    @cached_property
    def bill_times(self) -> DataFrame:
        return bill_instants(self.accepted)


def normalize(raw: DataFrame, tier_levels, detail_map, exclusions, as_of_us: int) -> Normalized:
    """Normalize raw order lines; lines missing an id are left out of every table."""
    return Normalized(accepted_lines(raw), tier_levels, detail_map, exclusions, as_of_us)


# Reference SQL (DuckDB) for the normalized tables.
NORMALIZE_USERS_SQL = with_tables(["users"], "SELECT * FROM users")
NORMALIZE_ITEMS_SQL = with_tables(["items"], "SELECT * FROM items")
NORMALIZE_SALES_SQL = with_tables(["sales"], "SELECT * FROM sales")
NORMALIZE_LINES_SQL = with_tables(
    ["acc"], "SELECT row_order, sales_id, user_id, menu_id, menu_type, quantity FROM acc"
)

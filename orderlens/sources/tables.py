"""Named inputs in one folder of Parquet files, read lazily under declared schemas."""

from __future__ import annotations

import os
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from orderlens.sources import rules
from orderlens.sources.order_lines import read_order_lines


class InputFolder:
    """The order data of one folder: ``order_lines.parquet`` plus the rule and score tables.

    Each table is read on first use. Reading is lazy, so only the columns and rows a plan
    needs leave the files.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def path(self, name: str) -> str:
        return os.path.join(self.folder, f"{name}.parquet")

    @cached_property
    def order_lines(self) -> DataFrame:
        return read_order_lines(self.spark, self.path("order_lines"))

    @cached_property
    def tier_levels(self) -> DataFrame:
        return rules.read_rule_table(self.spark, self.path("tier_levels"), rules.TIER_LEVELS_SCHEMA)

    @cached_property
    def detail_map(self) -> DataFrame:
        return rules.read_rule_table(self.spark, self.path("detail_map"), rules.DETAIL_MAP_SCHEMA)

    @cached_property
    def exclusions(self) -> DataFrame:
        return rules.read_rule_table(self.spark, self.path("exclusions"), rules.EXCLUSIONS_SCHEMA)

    @cached_property
    def treatment_rules(self) -> DataFrame:
        return rules.read_rule_table(
            self.spark, self.path("treatment_rules"), rules.TREATMENT_RULES_SCHEMA
        )

    @cached_property
    def saved_scores(self) -> DataFrame:
        return rules.read_rule_table(self.spark, self.path("saved_scores"), rules.SAVED_SCORES_SCHEMA)

    @cached_property
    def rec_requests(self) -> DataFrame:
        return rules.read_rule_table(self.spark, self.path("rec_requests"), rules.REC_REQUESTS_SCHEMA)

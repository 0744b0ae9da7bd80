"""Small inputs built by the tests: an 11-line golden fixture and rule tables.

The lines are invented for the tests. Every sale is at 07:00 +07:00, midnight UTC, so gaps
are whole days and a local/UTC mix-up shows.
"""

from __future__ import annotations

import datetime as dt

from orderlens.sources.order_lines import ORDER_LINES_SCHEMA
from orderlens.sources.rules import DETAIL_MAP_SCHEMA, EXCLUSIONS_SCHEMA, TIER_LEVELS_SCHEMA, TREATMENT_RULES_SCHEMA

AS_OF_US = 1_680_307_200_000_000  # 2023-04-01 00:00:00 UTC
DAY_US = 86_400_000_000

_G = [
    # row, sale, user, created, tier, gender, item, concept, brand, category, detail, name, date, outlet, qty
    (1, 1, "u1", "2023-01-07", "Gold", "F", 1, "Resto", "A", "FOOD", "MAINS", ' "Chef\'s" Rice ', "2023-03-01", "Cafe, North", 1),
    (2, 1, "u1", "2023-01-07", "Gold", "F", 1, "Resto", "A", "FOOD", "MAINS", ' "Chef\'s" Rice ', "2023-03-01", "Cafe, North", 1),
    (3, 1, "u1", "2023-01-07", "Gold", "F", 4, "Resto", "A", "FOOD", "FOOD MODIFIER", "No Salt", "2023-03-01", "Cafe, North", 1),
    (4, 2, "u1", "2023-01-07", "Black", "F", 1, "Resto", "A", "FOOD", "MAINS", "Renamed Rice", "2023-03-11", "Cafe, North, L2", 1),
    (5, 3, "u1", "2023-01-07", "Black", "F", 2, "Resto", "A", "BEVERAGE", "TEA", '" Iced Tea"', "2023-03-21", "Cafe, North", 1),
    (6, 4, "u2", "2023-02-04", "Gold", "F", 1, "Resto", "A", "FOOD", "MAINS", "Rice", "2023-03-20", "Cafe, North", 1),
    (7, 5, "u2", "2023-02-04", "Gold", "F", 3, "Lifestyle", "B", "WINE", "ROSE WINE", "Rose", "2023-03-26", "Bar, South", 1),
    (8, 6, "u3", "2023-03-04", "Gold", "F", 1, "Resto", "A", "FOOD", "MAINS", "Rice", "2023-03-28", "Cafe, North", 1),
    (9, 7, "u4", "2023-03-18", "Basic", "M", 5, "Lifestyle", "B", "OTHER", "SIDES", "Bag", "2023-03-31", "Bar, South", 2),
    (10, 7, "u4", "2023-03-18", "Basic", "M", 1, "Resto", "A", "FOOD", "MAINS", "Rice", "2023-03-31", "Bar, South", 1),
    (11, 8, "u5", "2023-01-07", "Platinum", "M", 1, "Resto", "A", "FOOD", "MAINS", "Rice", "2023-03-30", "Cafe, North", 3),
]


def golden_lines(spark):
    rows = []
    for r, s, u, c, tier, g, m, concept, brand, cat, det, name, day, outlet, q in _G:
        ingested = dt.datetime.fromisoformat(day) + dt.timedelta(hours=1)
        district = "D1" if outlet.startswith("Cafe") else "D2"
        rows.append(
            (r, s, u, c, tier, g, m, concept, brand, cat, det, name, day, f"{day} 07:00:00+07:00",
             outlet, district, "C1", "T", q, ingested)
        )
    return spark.createDataFrame(rows, ORDER_LINES_SCHEMA)


def tier_levels(spark):
    return spark.createDataFrame(
        [("Basic", 0), ("Silver", 1), ("Gold", 2), ("Diamond", 3), ("Black", 4)], TIER_LEVELS_SCHEMA
    )


def detail_map(spark):
    pairs = [("MAINS", "MAIN"), ("RICE", "MAIN"), ("CAKE", "DESSERT"), ("DESSERTS", "DESSERT"),
             ("TEA", "TEA & COFFEE"), ("RED WINE", "WINE"), ("VODKA", "LIQUOR")]
    return spark.createDataFrame(pairs, DETAIL_MAP_SCHEMA)


def exclusions(spark):
    rows = [("menu_category_detail", x) for x in
            ["BEVERAGE MODIFIER", "FOOD MODIFIER", "FOOD ADDITIONAL", "BEVERAGE ADDITIONAL"]]
    rows.append(("menu_category", "OTHER"))
    return spark.createDataFrame(rows, EXCLUSIONS_SCHEMA)


def treatment_rules(spark):
    rows = []
    for tier in ["Basic", "Silver", "Gold", "Diamond", "Black"]:
        for g in ["F", "M"]:
            high = tier in ("Gold", "Diamond", "Black")
            rows.append((tier, g, ("lifestyle voucher" if g == "F" else "restaurant voucher") if high else "discovery voucher"))
    return spark.createDataFrame(rows, TREATMENT_RULES_SCHEMA)


def normalized(spark, lines=None):
    from orderlens.plans.normalize import normalize

    return normalize(
        lines if lines is not None else golden_lines(spark),
        tier_levels(spark), detail_map(spark), exclusions(spark), AS_OF_US,
    )

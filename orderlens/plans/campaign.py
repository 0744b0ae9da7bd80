"""Which item, and so which brand, each member's voucher should promote."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.plans.normalize import Normalized
from orderlens.plans.recommend import positive_scores
from orderlens.plans.reference_sql import with_tables

CONCEPT_OF_VOUCHER = {"lifestyle voucher": "Lifestyle", "restaurant voucher": "Resto"}
NEW_BRAND_VOUCHER = "discovery voucher"


def brands_bought(t: Normalized) -> DataFrame:
    """Per member, the brands of all catalogue items on any of their lines; brands are few."""
    branded = t.items.where("brand IS NOT NULL").select("menu_id", "brand")
    pairs = t.lines.select("user_id", "menu_id").distinct().join(branded, "menu_id")
    return pairs.groupBy("user_id").agg(F.collect_set("brand").alias("bought"))


def plan_voucher_campaign(t: Normalized, treatments: DataFrame, scores: DataFrame) -> DataFrame:
    """Each treated member's best scored item that fits their voucher; nulls where none does.

    A lifestyle or restaurant voucher needs an item of that concept, a discovery voucher one of a brand
    the member never bought. Any other offer takes every item with a brand. Equal ratings go to the
    smaller item id.
    """
    offers = treatments.where("treatment IS NOT NULL").select("user_id", "treatment").join(brands_bought(t), "user_id", "left")
    branded = t.items.where("brand IS NOT NULL").select("menu_id", "menu_name", "brand", "concept")
    candidates = positive_scores(scores).join(branded, "menu_id").join(offers, "user_id")
    fits = F.lit(True)
    for voucher, concept in CONCEPT_OF_VOUCHER.items():
        fits = F.when(F.col("treatment") == voucher, F.col("concept") == concept).otherwise(fits)
    unknown = ~F.coalesce(F.array_contains("bought", F.col("brand")), F.lit(False))
    fits = F.when(F.col("treatment") == NEW_BRAND_VOUCHER, unknown).otherwise(fits)
    best = candidates.where(fits).groupBy("user_id").agg(
        F.max(F.struct("rating", (-F.col("menu_id")).alias("order"), "menu_id", "menu_name", "brand")).alias("best")
    )
    return offers.join(best, "user_id", "left").select(
        "user_id", "treatment", "best.menu_id", "best.menu_name", "best.brand", "best.rating"
    )


# Reference SQL (DuckDB).
PLAN_VOUCHER_CAMPAIGN_SQL = with_tables(
    ["users", "items"],
    """, offers AS (
  SELECT u.user_id, r.treatment FROM users u
  JOIN (SELECT DISTINCT tier_level, user_gender, treatment FROM treatment_rules) r
    ON u.user_tier_level = r.tier_level AND u.user_gender = r.user_gender),
fitting AS (
  SELECT o.user_id, s.menu_id, i.menu_name, i.brand, s.rating,
         row_number() OVER (PARTITION BY o.user_id ORDER BY s.rating DESC, s.menu_id) AS place
  FROM offers o JOIN saved_scores s USING (user_id) JOIN items i USING (menu_id)
  WHERE s.rating > 0 AND NOT isnan(s.rating) AND i.brand IS NOT NULL AND CASE o.treatment
    WHEN 'lifestyle voucher' THEN coalesce(i.concept = 'Lifestyle', false)
    WHEN 'restaurant voucher' THEN coalesce(i.concept = 'Resto', false)
    WHEN 'discovery voucher' THEN NOT EXISTS (
      SELECT 1 FROM acc l JOIN items b ON b.menu_id = l.menu_id WHERE l.user_id = o.user_id AND b.brand = i.brand)
    ELSE true END)
SELECT o.user_id, o.treatment, f.menu_id, f.menu_name, f.brand, f.rating
FROM offers o LEFT JOIN fitting f ON f.user_id = o.user_id AND f.place = 1""",
)

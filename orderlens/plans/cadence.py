"""Purchase cadence: time between bills per member and per item, with group fills."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.operators.gaps import event_gaps, floor_mean, span_stats
from orderlens.plans.normalize import Normalized
from orderlens.plans.reference_sql import AS_OF_US, with_tables


def member_bills(t: Normalized) -> DataFrame:
    """Distinct (member, bill) with the bill's UTC instant; repeated lines add no bill.

    Lines are shuffled once, by bill, which serves both finding the repeats and meeting the instant.
    """
    pairs = t.lines.select("user_id", "sales_id").repartition("sales_id").distinct()
    return pairs.join(t.bill_times, "sales_id")


def item_bills(t: Normalized) -> DataFrame:
    """Distinct (catalogue item, bill) with the bill's UTC instant, any member.

    The catalogue goes to the lines, since lines dealt out by item would put a popular item's into one task.
    """
    sold = t.lines.select("menu_id", "sales_id").join(F.broadcast(t.items.select("menu_id")), "menu_id", "left_semi")
    pairs = sold.repartition("sales_id").distinct()
    return pairs.join(t.bill_times, "sales_id")


def user_bill_gaps(t: Normalized) -> DataFrame:
    """Per member and bill, microseconds since the member's previous bill (NULL for the first)."""
    return event_gaps(member_bills(t), "user_id", "trx_utc", "sales_id").select(
        "user_id", "sales_id", "trx_utc", "gap_us"
    )


def item_sale_gaps(t: Normalized) -> DataFrame:
    """Per catalogue item and bill, microseconds since the previous bill holding the item."""
    return event_gaps(item_bills(t), "menu_id", "trx_utc", "sales_id").select(
        "menu_id", "sales_id", "trx_utc", "gap_us"
    )


def user_cadence(t: Normalized, keep_unmatched: bool = False) -> DataFrame:
    """Mean time between a member's bills, filled from the tier and gender cohort mean.

    Members without a listed tier or a gender form no cohort. They are left out, or with
    ``keep_unmatched`` have their own mean only and enter no cohort's. The cohort mean is the floor of the plain mean of members' own means, NULL when none has one.
    """
    has_cohort = F.col("user_tier_level").isNotNull() & F.col("user_gender").isNotNull()
    members = t.users if keep_unmatched else t.users.filter(has_cohort)
    stats = span_stats(member_bills(t), "user_id", "trx_utc").select(
        "user_id", F.col("n_events").alias("n_bills"), "own_interval_us"
    )
    own = members.select("user_id", "user_tier_level", "user_gender", "tenure_us").join(stats, "user_id", "left")
    cohorts = own.groupBy("user_tier_level", "user_gender").agg(
        floor_mean(F.col("own_interval_us")).alias("cohort_interval_us")
    )
    return (
        own.join(F.broadcast(cohorts), ["user_tier_level", "user_gender"], "left")
        .withColumn("avg_interval_us", F.coalesce("own_interval_us", "cohort_interval_us"))
        .select(
            "user_id",
            "user_tier_level",
            "user_gender",
            "tenure_us",
            F.coalesce(F.col("n_bills"), F.lit(0)).cast("long").alias("n_bills"),
            "own_interval_us",
            "cohort_interval_us",
            "avg_interval_us",
        )
    )


def cohort_cadence_means(cadence: DataFrame) -> DataFrame:
    """Per tier and gender cohort: members, members with an own mean, and the cohort mean."""
    return cadence.groupBy("user_tier_level", "user_gender").agg(
        F.count(F.lit(1)).alias("members"),
        F.count("own_interval_us").alias("members_with_interval"),
        floor_mean(F.col("own_interval_us")).alias("cohort_interval_us"),
    )


def item_activity(t: Normalized, keep_unmatched: bool = False) -> DataFrame:
    """Per catalogue item with a brand: time since last sold and mean time between sales.

    Items sold on one bill take the floor of the plain mean of their brand's own means. With
    ``keep_unmatched``, items without a brand stay and have their own mean only.
    """
    stats = span_stats(item_bills(t), "menu_id", "trx_utc")
    own = (
        (t.items if keep_unmatched else t.items.filter(F.col("brand").isNotNull()))
        .select("menu_id", "brand")
        .join(stats, "menu_id")
        .select(
            "menu_id",
            "brand",
            F.col("n_events").alias("n_bills"),
            (F.lit(t.as_of_us) - F.unix_micros("last_ts")).alias("last_sold_us"),
            "own_interval_us",
        )
    )
    brands = own.groupBy("brand").agg(floor_mean(F.col("own_interval_us")).alias("brand_interval_us"))
    return (
        own.join(F.broadcast(brands), "brand", "left")
        .withColumn("avg_sales_interval_us", F.coalesce("own_interval_us", "brand_interval_us"))
        .select(
            "menu_id",
            "brand",
            "n_bills",
            "last_sold_us",
            "own_interval_us",
            "brand_interval_us",
            "avg_sales_interval_us",
        )
    )


def brand_interval_means(activity: DataFrame) -> DataFrame:
    """Per brand: items, items with an own mean, and the brand mean used for filling."""
    return activity.groupBy("brand").agg(
        F.count(F.lit(1)).alias("items"),
        F.count("own_interval_us").alias("items_with_interval"),
        floor_mean(F.col("own_interval_us")).alias("brand_interval_us"),
    )


# Reference SQL (DuckDB). Gaps use a window with lag, an independent route to the means.
USER_BILL_GAPS_SQL = with_tables(["gaps"], "SELECT user_id, sales_id, trx_utc, gap_us FROM gaps")
USER_CADENCE_SQL = with_tables(
    ["cadence"],
    "SELECT user_id, user_tier_level, user_gender, tenure_us, n_bills, own_interval_us,"
    " cohort_interval_us, avg_interval_us FROM cadence",
)
COHORT_CADENCE_MEANS_SQL = with_tables(
    ["cadence"],
    """SELECT user_tier_level, user_gender, count(*) AS members, count(own_interval_us) AS members_with_interval,
       CAST(sum(own_interval_us) // count(own_interval_us) AS BIGINT) AS cohort_interval_us
FROM cadence GROUP BY 1, 2""",
)
_ITEM_GAPS = """,
ib AS (SELECT DISTINCT l.menu_id, l.sales_id, s.trx_utc FROM acc l JOIN sales s USING (sales_id)
       WHERE l.menu_id IN (SELECT menu_id FROM items)),
ig AS (SELECT menu_id, sales_id, trx_utc,
              epoch_us(trx_utc) - epoch_us(lag(trx_utc) OVER (PARTITION BY menu_id ORDER BY trx_utc, sales_id)) AS gap_us
       FROM ib)"""
ITEM_SALE_GAPS_SQL = with_tables(["items", "sales"], _ITEM_GAPS + "\nSELECT menu_id, sales_id, trx_utc, gap_us FROM ig")
_ITEM_ACTIVITY = _ITEM_GAPS + f""",
own AS (SELECT i.menu_id, i.brand, count(*) AS n_bills, {AS_OF_US} - epoch_us(max(g.trx_utc)) AS last_sold_us,
               CAST(sum(g.gap_us) // count(g.gap_us) AS BIGINT) AS own_interval_us
        FROM items i JOIN ig g USING (menu_id) WHERE i.brand IS NOT NULL GROUP BY 1, 2),
br AS (SELECT brand, CAST(sum(own_interval_us) // count(own_interval_us) AS BIGINT) AS brand_interval_us
       FROM own GROUP BY 1)"""
ITEM_ACTIVITY_SQL = with_tables(
    ["items", "sales"],
    _ITEM_ACTIVITY
    + """
SELECT o.menu_id, o.brand, o.n_bills, o.last_sold_us, o.own_interval_us, br.brand_interval_us,
       coalesce(o.own_interval_us, br.brand_interval_us) AS avg_sales_interval_us
FROM own o LEFT JOIN br USING (brand)""",
)
BRAND_INTERVAL_MEANS_SQL = with_tables(
    ["items", "sales"],
    _ITEM_ACTIVITY
    + """
SELECT brand, count(*) AS items, count(own_interval_us) AS items_with_interval,
       CAST(sum(own_interval_us) // count(own_interval_us) AS BIGINT) AS brand_interval_us
FROM own GROUP BY 1""",
)

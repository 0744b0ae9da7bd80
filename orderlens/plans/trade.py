"""Trading reports: outlets by day, hours by city, brand shares, retention, basket sizes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.operators.ranking import share_of_group
from orderlens.plans.normalize import Normalized
from orderlens.plans.reference_sql import with_tables


def _lines_with_bill(t: Normalized, bill_cols: list[str]) -> DataFrame:
    return t.lines.join(t.sales.select("sales_id", *bill_cols), "sales_id")


def _catalogue_lines(t: Normalized, item_cols: list[str]) -> DataFrame:
    """Lines of items in the catalogue, with the chosen item attributes."""
    return t.lines.join(t.items.select("menu_id", *item_cols), "menu_id")


def outlet_daily_trade(t: Normalized) -> DataFrame:
    """Bills, lines, units and distinct members per outlet, mall and local trading day.

    Lines are first reduced to one row per (bill, member), which keeps the two distinct
    counts cheap: a bill belongs to exactly one outlet and day.
    """
    per_bill = t.lines.groupBy("sales_id", "user_id").agg(
        F.count(F.lit(1)).alias("_lines"), F.sum("quantity").alias("_units")
    )
    return (
        per_bill.join(t.sales.select("sales_id", "outlet", "mall", "trx_date"), "sales_id")
        .groupBy("outlet", "mall", "trx_date")
        .agg(
            F.countDistinct("sales_id").alias("n_bills"),
            F.sum("_lines").cast("long").alias("n_lines"),
            F.sum("_units").cast("long").alias("units"),
            F.countDistinct("user_id").alias("n_members"),
        )
    )


def hourly_trade_pattern(t: Normalized) -> DataFrame:
    """Bills per city, local weekday and local hour, with the share of the city's bills."""
    counts = t.sales.groupBy("city", "trx_dayofweek", "trx_hour").agg(
        F.count(F.lit(1)).alias("n_bills")
    )
    return counts.withColumn("share", share_of_group("n_bills", ["city"]))


def brand_monthly_share(t: Normalized) -> DataFrame:
    """Each brand's share of catalogue-item lines per calendar month; NULL brand is a group."""
    lines = _catalogue_lines(t, ["brand"]).join(
        t.sales.select("sales_id", "trx_year", "trx_month"), "sales_id"
    )
    counts = lines.groupBy("trx_year", "trx_month", "brand").agg(F.count(F.lit(1)).alias("n_lines"))
    return counts.withColumn("share", share_of_group("n_lines", ["trx_year", "trx_month"]))


def member_monthly_cohorts(t: Normalized) -> DataFrame:
    """Retention: members by month of first bill, and how many bill in each later month."""
    months = (
        t.lines.select("user_id", "sales_id")
        .distinct()
        .join(t.sales.select("sales_id", "trx_date"), "sales_id")
        .select("user_id", F.trunc("trx_date", "month").alias("month"))
        .filter(F.col("month").isNotNull())
        .distinct()
    )
    cohorts = months.groupBy("user_id").agg(F.min("month").alias("cohort_month"))
    active = months.join(cohorts, "user_id").withColumn(
        "months_since",
        (
            (F.year("month") - F.year("cohort_month")) * 12 + F.month("month") - F.month("cohort_month")
        ).cast("int"),
    )
    sizes = cohorts.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("cohort_size"))
    return (
        active.groupBy("cohort_month", "months_since")
        .agg(F.count(F.lit(1)).alias("active_members"))
        .join(sizes, "cohort_month")
        .select("cohort_month", "months_since", "active_members", "cohort_size")
    )


def basket_size_by_segment(t: Normalized, cadence: DataFrame) -> DataFrame:
    """Average lines and units per bill for each tier and gender segment of cadence members."""
    seg = cadence.select("user_id", "user_tier_level", "user_gender")
    return (
        t.lines.join(seg, "user_id")
        .groupBy("user_tier_level", "user_gender")
        .agg(
            F.countDistinct("sales_id").alias("n_bills"),
            F.count(F.lit(1)).alias("_lines"),
            F.sum("quantity").alias("_units"),
        )
        .select(
            "user_tier_level",
            "user_gender",
            "n_bills",
            (F.col("_lines") / F.col("n_bills")).alias("mean_lines"),
            (F.col("_units") / F.col("n_bills")).alias("mean_units"),
        )
    )


def approx_members_by_brand_month(t: Normalized, log_entries: int = 14) -> DataFrame:
    """Approximate distinct members per brand and month.

    Theta sketches merge on the map side, so no member list is shuffled. A sketch of 2^14
    entries is exact below that many members and has a standard error near 0.8% above.
    """
    keys = ["trx_year", "trx_month", "brand"]
    lines = (
        _catalogue_lines(t, ["brand"])
        .filter(F.col("brand").isNotNull())
        .join(t.sales.select("sales_id", "trx_year", "trx_month"), "sales_id")
    )
    sketch = F.theta_sketch_agg("user_id", log_entries)
    return lines.groupBy(*keys).agg(F.theta_sketch_estimate(sketch).alias("approx_members"))


def approx_bill_size_quantiles(t: Normalized, accuracy: int = 10_000) -> DataFrame:
    """Approximate 50th, 90th and 99th percentile of lines per bill, per city.

    ``percentile_approx`` keeps a mergeable summary per city with rank error of about
    ``n / accuracy``, well inside one percent of the bills.
    """
    sizes = t.lines.groupBy("sales_id").agg(F.count(F.lit(1)).alias("size"))
    q = F.percentile_approx("size", [0.5, 0.9, 0.99], accuracy)
    return (
        sizes.join(t.sales.select("sales_id", "city"), "sales_id")
        .groupBy("city")
        .agg(F.count(F.lit(1)).alias("n_bills"), q.alias("_q"))
        .select(
            "city",
            "n_bills",
            F.col("_q")[0].cast("long").alias("p50"),
            F.col("_q")[1].cast("long").alias("p90"),
            F.col("_q")[2].cast("long").alias("p99"),
        )
    )


def approx_top_items_by_city(t: Normalized, min_share: float = 0.01) -> DataFrame:
    """Items that make up at least ``min_share`` of each city's lines, with their line counts.

    Counting (city, item) pairs combines on the map side and the number of pairs is bounded
    by cities times items, so exact counts cost no more than a sketch; they are reported.
    """
    counts = _lines_with_bill(t, ["city"]).groupBy("city", "menu_id").agg(
        F.count(F.lit(1)).alias("approx_lines")
    )
    shares = counts.withColumn("_share", share_of_group("approx_lines", ["city"]))
    return shares.filter(F.col("_share") >= min_share).select("city", "menu_id", "approx_lines")


# Reference SQL (DuckDB).
OUTLET_DAILY_TRADE_SQL = with_tables(
    ["acc", "sales"],
    """SELECT s.outlet, s.mall, s.trx_date, count(DISTINCT l.sales_id) AS n_bills, count(*) AS n_lines,
       CAST(sum(l.quantity) AS BIGINT) AS units, count(DISTINCT l.user_id) AS n_members
FROM acc l JOIN sales s USING (sales_id) GROUP BY 1, 2, 3""",
)
HOURLY_TRADE_PATTERN_SQL = with_tables(
    ["sales"],
    """SELECT city, trx_dayofweek, trx_hour, count(*) AS n_bills,
       count(*) / sum(count(*)) OVER (PARTITION BY city) AS share
FROM sales GROUP BY 1, 2, 3""",
)
BRAND_MONTHLY_SHARE_SQL = with_tables(
    ["acc", "items", "sales"],
    """SELECT s.trx_year, s.trx_month, i.brand, count(*) AS n_lines,
       count(*) / sum(count(*)) OVER (PARTITION BY s.trx_year, s.trx_month) AS share
FROM acc l JOIN items i USING (menu_id) JOIN sales s USING (sales_id) GROUP BY 1, 2, 3""",
)
MEMBER_MONTHLY_COHORTS_SQL = with_tables(
    ["acc", "sales"],
    """, m AS (SELECT DISTINCT l.user_id, date_trunc('month', s.trx_date) AS month
           FROM acc l JOIN sales s USING (sales_id) WHERE s.trx_date IS NOT NULL),
c AS (SELECT user_id, min(month) AS cohort_month FROM m GROUP BY 1),
sz AS (SELECT cohort_month, count(*) AS cohort_size FROM c GROUP BY 1),
a AS (SELECT c.cohort_month, CAST(date_diff('month', c.cohort_month, m.month) AS INTEGER) AS months_since,
             count(*) AS active_members
      FROM m JOIN c USING (user_id) GROUP BY 1, 2)
SELECT CAST(a.cohort_month AS DATE) AS cohort_month, a.months_since, a.active_members, sz.cohort_size
FROM a JOIN sz USING (cohort_month)""",
)
BASKET_SIZE_BY_SEGMENT_SQL = with_tables(
    ["acc", "cadence"],
    """SELECT c.user_tier_level, c.user_gender, count(DISTINCT l.sales_id) AS n_bills,
       count(*) / count(DISTINCT l.sales_id) AS mean_lines,
       sum(l.quantity) / count(DISTINCT l.sales_id) AS mean_units
FROM acc l JOIN cadence c USING (user_id) GROUP BY 1, 2""",
)

"""Data profiling of raw order lines and audits of how attributes change over time."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderlens.functions.hashing import content_digest
from orderlens.functions.time import midnight_after, parse_instant
from orderlens.operators.dedup import first_per_key
from orderlens.plans.normalize import Normalized
from orderlens.plans.reference_sql import INSTANT_SQL as _INSTANT_SQL
from orderlens.plans.reference_sql import with_tables
from orderlens.sources.order_lines import CONTENT_COLUMNS

_WEEK_US = 604_800_000_000


def column_summary(raw: DataFrame) -> DataFrame:
    """Per column: its type name, the table's row count and the column's non-NULL count.

    One scan computes every count; the result is reshaped to one row per column.
    """
    fields = raw.schema.fields
    counts = raw.agg(
        F.count(F.lit(1)).alias("_n"), *[F.count(F.col(f.name)).alias(f"_c{i}") for i, f in enumerate(fields)]
    )
    rows = F.array(
        *[
            F.struct(
                F.lit(f.name).alias("column_name"),
                F.lit(f.dataType.simpleString()).alias("data_type"),
                F.col("_n").alias("n_rows"),
                F.col(f"_c{i}").alias("n_non_null"),
            )
            for i, f in enumerate(fields)
        ]
    )
    return counts.select(F.explode(rows).alias("r")).select("r.*")


def value_frequencies(raw: DataFrame) -> DataFrame:
    """How many rows hold each exact text value, per text column; NULLs left out.

    The text columns are unpivoted into (column, value) and counted in one aggregate, which
    combines on the map side, so a value held by a third of the rows costs no more than any other.
    """
    text_cols = [f.name for f in raw.schema.fields if isinstance(f.dataType, T.StringType)]
    long = raw.select(*text_cols).unpivot([], text_cols, "column_name", "value")
    return long.filter(F.col("value").isNotNull()).groupBy("column_name", "value").agg(
        F.count(F.lit(1)).alias("count")
    )


def _copy_groups(raw: DataFrame) -> DataFrame:
    """Raw lines grouped by content (every column but position and arrival), NULLs equal.

    The key is a digest of the content: nearly every line is a group of its own, so whole lines as keys
    would all be held in memory and shuffled.
    """
    return raw.withColumn("_content", content_digest(CONTENT_COLUMNS)).groupBy("_content")


def duplicate_rate(raw: DataFrame) -> DataFrame:
    """Share of lines that repeat an earlier line: every copy after the first is a repeat."""
    sizes = _copy_groups(raw).agg(F.count(F.lit(1)).alias("_k"))
    totals = sizes.agg(
        F.coalesce(F.sum("_k"), F.lit(0)).cast("long").alias("n_rows"),
        F.coalesce(F.sum(F.col("_k") - 1), F.lit(0)).cast("long").alias("n_repeats"),
    )
    return totals.withColumn(
        "duplicate_pct",
        F.when(F.col("n_rows") > 0, 100.0 * F.col("n_repeats") / F.col("n_rows")),
    )


def duplicate_line_groups(raw: DataFrame) -> DataFrame:
    """Each set of two or more identical lines with all positions and the arrival spread."""
    ing = F.unix_micros("ingested_at")
    return (
        _copy_groups(raw)
        .agg(
            F.min("row_order").alias("first_row_order"),
            F.count(F.lit(1)).alias("copies"),
            F.sort_array(F.collect_list("row_order")).alias("row_orders"),
            (F.max(ing) - F.min(ing)).alias("ingested_at_spread_us"),
        )
        .filter(F.col("copies") >= 2)
        .select("first_row_order", "copies", "row_orders", "ingested_at_spread_us")
    )


def infer_as_of(t: Normalized) -> DataFrame:
    """Latest sale instant and day, and the clock taken from them: midnight after that day."""
    return t.sales.agg(
        F.max("trx_utc").alias("latest_utc"), F.max("trx_date").alias("latest_date")
    ).withColumn("as_of", midnight_after(F.col("latest_date")))


def data_quality_report(
    raw: DataFrame, tier_levels: DataFrame, detail_map: DataFrame, exclusions: DataFrame
) -> DataFrame:
    """Rows failing each defect check, every check listed even when none fail."""
    tiers = tier_levels.select(F.col("tier_level").alias("_tier")).distinct()
    known = (
        detail_map.select(F.col("raw_label").alias("_label"))
        .union(exclusions.select(F.col("label").alias("_label")))
        .distinct()
    )
    flagged = (
        raw.join(tiers, F.col("user_tier_level") == F.col("_tier"), "left")
        .join(known, F.col("menu_category_detail") == F.col("_label"), "left")
    )
    checks = {
        "missing_id": F.col("user_id").isNull() | F.col("menu_id").isNull() | F.col("sales_id").isNull(),
        "null_quantity": F.col("quantity").isNull(),
        "non_positive_quantity": F.col("quantity") <= 0,
        "unknown_tier": F.col("user_tier_level").isNotNull() & F.col("_tier").isNull(),
        "null_tier": F.col("user_tier_level").isNull(),
        "null_gender": F.col("user_gender").isNull(),
        "no_offset": ~F.col("trx_date_detail").rlike(r"([+-][0-9]{2}:[0-9]{2}|Z)$"),
        "no_mall": ~F.col("outlet").contains(", "),
        "unmapped_detail": F.col("menu_category_detail").isNotNull() & F.col("_label").isNull(),
    }
    counts = flagged.agg(
        *[F.count_if(F.coalesce(c, F.lit(False))).alias(n) for n, c in checks.items()]
    )
    rows = F.array(
        *[F.struct(F.lit(n).alias("check_name"), F.col(n).cast("long").alias("n_rows")) for n in checks]
    )
    simple = counts.select(F.explode(rows).alias("r")).select("r.*")
    repeats = duplicate_rate(raw).select(F.lit("repeat").alias("check_name"), F.col("n_repeats").alias("n_rows"))
    return simple.unionByName(repeats)


def detail_examples(lines: DataFrame) -> DataFrame:
    """One example line per raw detail label (NULL included) and distinct items per label."""
    first = first_per_key(
        lines, ["menu_category_detail"], "row_order", ["menu_id", "menu_category", "menu_name"]
    )
    items = lines.groupBy("menu_category_detail").agg(F.countDistinct("menu_id").alias("n_items"))
    return first.join(items, first["menu_category_detail"].eqNullSafe(items["menu_category_detail"])).select(
        first["menu_category_detail"], "menu_id", "menu_category", "menu_name", "n_items"
    )


def _with_line_instant(lines: DataFrame) -> DataFrame:
    return lines.withColumn("_utc", parse_instant(F.col("trx_date_detail")))


def item_rename_history(lines: DataFrame) -> DataFrame:
    """Items sold under two or more raw names, with the use period of each name."""
    per_name = (
        _with_line_instant(lines)
        .groupBy("menu_id", "menu_name")
        .agg(
            F.count(F.lit(1)).alias("n_lines"),
            F.min("row_order").alias("first_row_order"),
            F.min("_utc").alias("first_utc"),
            F.max("_utc").alias("last_utc"),
        )
    )
    multi = per_name.groupBy("menu_id").agg(F.count(F.lit(1)).alias("_names")).filter("_names >= 2")
    return per_name.join(multi.select("menu_id"), "menu_id", "left_semi")


def tier_change_history(lines: DataFrame, tier_levels: DataFrame) -> DataFrame:
    """Members seen with two or more listed tiers, with the period each tier was seen."""
    tiers = tier_levels.select(
        F.col("tier_level").alias("user_tier_level"), F.col("tier_rank").cast("int").alias("tier_rank")
    ).dropDuplicates(["user_tier_level"])
    per_tier = (
        _with_line_instant(lines)
        .join(tiers, "user_tier_level")
        .groupBy("user_id", "user_tier_level", "tier_rank")
        .agg(
            F.min("_utc").alias("first_utc"),
            F.max("_utc").alias("last_utc"),
            F.count(F.lit(1)).alias("n_lines"),
        )
    )
    multi = per_tier.groupBy("user_id").agg(F.count(F.lit(1)).alias("_tiers")).filter("_tiers >= 2")
    return per_tier.join(multi.select("user_id"), "user_id", "left_semi").select(
        "user_id", "user_tier_level", "tier_rank", "first_utc", "last_utc", "n_lines"
    )


def label_vocabularies(t: Normalized) -> DataFrame:
    """Counts of each non-NULL categorical value of the normalized tables."""

    def counted(df: DataFrame, cols: list[str]) -> DataFrame:
        return (
            df.select(*cols)
            .unpivot([], cols, "column_name", "value")
            .filter(F.col("value").isNotNull())
            .groupBy("column_name", "value")
            .agg(F.count(F.lit(1)).alias("n_rows"))
        )

    return (
        counted(t.items, ["concept", "brand", "menu_category", "menu_category_detail"])
        .unionByName(counted(t.sales, ["district", "city", "mall", "outlet"]))
        .unionByName(counted(t.users, ["user_tier_level", "user_gender"]))
    )


def late_lines_report(lines: DataFrame, max_lag_us: int = _WEEK_US) -> DataFrame:
    """Accepted lines that reached the store more than ``max_lag_us`` after their sale."""
    utc = parse_instant(F.col("trx_date_detail"))
    return (
        lines.select(
            "row_order",
            "sales_id",
            "menu_id",
            utc.alias("trx_utc"),
            "ingested_at",
            (F.unix_micros("ingested_at") - F.unix_micros(utc)).alias("lag_us"),
        )
        .filter(F.col("lag_us") > max_lag_us)
    )


# Reference SQL (DuckDB).
_CONTENT = ", ".join(CONTENT_COLUMNS)
DUPLICATE_RATE_SQL = f"""
SELECT count(*) AS n_rows, count(*) - count(DISTINCT ({_CONTENT})) AS n_repeats,
       CASE WHEN count(*) > 0 THEN 100.0 * (count(*) - count(DISTINCT ({_CONTENT}))) / count(*) END AS duplicate_pct
FROM order_lines
"""
DUPLICATE_LINE_GROUPS_SQL = f"""
SELECT min(row_order) AS first_row_order, count(*) AS copies, list_sort(list(row_order)) AS row_orders,
       epoch_us(max(ingested_at)) - epoch_us(min(ingested_at)) AS ingested_at_spread_us
FROM order_lines GROUP BY {_CONTENT} HAVING count(*) >= 2
"""
VALUE_FREQUENCIES_SQL = """
SELECT column_name, value, count(*) AS count
FROM (UNPIVOT (SELECT user_id, user_created_at, user_tier_level, user_gender, concept, brand, menu_category,
                      menu_category_detail, menu_name, trx_date, trx_date_detail, outlet, district, city, menu_type
               FROM order_lines)
      ON COLUMNS(*) INTO NAME column_name VALUE value)
GROUP BY 1, 2
"""
DATA_QUALITY_REPORT_SQL = """
SELECT 'missing_id' AS check_name, count(*) FILTER (WHERE user_id IS NULL OR menu_id IS NULL OR sales_id IS NULL) AS n_rows FROM order_lines
UNION ALL SELECT 'null_quantity', count(*) FILTER (WHERE quantity IS NULL) FROM order_lines
UNION ALL SELECT 'non_positive_quantity', count(*) FILTER (WHERE quantity <= 0) FROM order_lines
UNION ALL SELECT 'unknown_tier', count(*) FILTER (WHERE user_tier_level IS NOT NULL
    AND user_tier_level NOT IN (SELECT tier_level FROM tier_levels)) FROM order_lines
UNION ALL SELECT 'null_tier', count(*) FILTER (WHERE user_tier_level IS NULL) FROM order_lines
UNION ALL SELECT 'null_gender', count(*) FILTER (WHERE user_gender IS NULL) FROM order_lines
UNION ALL SELECT 'no_offset', count(*) FILTER (WHERE NOT regexp_matches(trx_date_detail, '([+-][0-9][0-9]:[0-9][0-9]|Z)$')) FROM order_lines
UNION ALL SELECT 'no_mall', count(*) FILTER (WHERE strpos(outlet, ', ') = 0) FROM order_lines
UNION ALL SELECT 'unmapped_detail', count(*) FILTER (WHERE menu_category_detail IS NOT NULL
    AND menu_category_detail NOT IN (SELECT raw_label FROM detail_map)
    AND menu_category_detail NOT IN (SELECT label FROM exclusions)) FROM order_lines
UNION ALL SELECT 'repeat', (SELECT count(*) - count(DISTINCT (""" + _CONTENT + """)) FROM order_lines)
"""
DETAIL_EXAMPLES_SQL = with_tables(
    ["acc"],
    """SELECT f.menu_category_detail, f.menu_id, f.menu_category, f.menu_name, n.n_items
FROM (SELECT *, row_number() OVER (PARTITION BY menu_category_detail ORDER BY row_order) AS rn FROM acc) f
JOIN (SELECT menu_category_detail, count(DISTINCT menu_id) AS n_items FROM acc GROUP BY 1) n
  ON f.menu_category_detail IS NOT DISTINCT FROM n.menu_category_detail
WHERE f.rn = 1""",
)
LATE_LINES_REPORT_SQL = with_tables(
    ["acc"],
    """, t AS (SELECT row_order, sales_id, menu_id, """
    + _INSTANT_SQL
    + """ AS trx_utc, ingested_at FROM acc)
SELECT row_order, sales_id, menu_id, trx_utc, ingested_at, epoch_us(ingested_at) - epoch_us(trx_utc) AS lag_us
FROM t WHERE epoch_us(ingested_at) - epoch_us(trx_utc) > 604800000000""",
)
ITEM_RENAME_HISTORY_SQL = with_tables(
    ["acc"],
    """, t AS (SELECT *, """
    + _INSTANT_SQL
    + """ AS utc FROM acc),
g AS (SELECT menu_id, menu_name, count(*) AS n_lines, min(row_order) AS first_row_order,
             min(utc) AS first_utc, max(utc) AS last_utc FROM t GROUP BY 1, 2)
SELECT * FROM g WHERE menu_id IN (SELECT menu_id FROM g GROUP BY 1 HAVING count(*) >= 2)""",
)
TIER_CHANGE_HISTORY_SQL = with_tables(
    ["acc"],
    """, t AS (SELECT a.user_id, a.user_tier_level, tl.tier_rank, """
    + _INSTANT_SQL.replace("trx_date_detail", "a.trx_date_detail")
    + """ AS utc
           FROM acc a JOIN tier_levels tl ON a.user_tier_level = tl.tier_level),
g AS (SELECT user_id, user_tier_level, tier_rank, min(utc) AS first_utc, max(utc) AS last_utc, count(*) AS n_lines
      FROM t GROUP BY 1, 2, 3)
SELECT * FROM g WHERE user_id IN (SELECT user_id FROM g GROUP BY 1 HAVING count(*) >= 2)""",
)

"""Ranked recommendations from stored scores, request answering and score quality."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.functions.metrics import huber, is_positive_score
from orderlens.operators.ranking import top_n_per_group
from orderlens.plans.reference_sql import with_tables
from orderlens.sources.storage import read_manifest, write_manifest

NO_DATA_MESSAGE = "Insufficient data to make prediction."
MAX_REQUEST_N = 100
DEFAULT_REQUEST_N = 10


def positive_scores(scores: DataFrame) -> DataFrame:
    """Scores above zero; NULL and NaN are left out."""
    return scores.filter(is_positive_score(F.col("rating"))).select("user_id", "menu_id", "rating")


def rank_scores(scores: DataFrame, n: int) -> DataFrame:
    """Rank each member's scores by rating descending then item ascending; keep ranks <= n."""
    ranked = top_n_per_group(scores, ["user_id"], [F.col("rating").desc(), F.col("menu_id").asc()], n)
    return ranked.withColumn("rank", F.col("rank").cast("int"))


def recommend_top_n(scores: DataFrame, items: DataFrame, n: int = 10) -> DataFrame:
    """Each member's ``n`` best positive scores, then catalogue items only, with details.

    Ranking comes before the catalogue filter, so ranks may have gaps.
    """
    return describe_items(rank_scores(positive_scores(scores), n), items)


def describe_items(ranked: DataFrame, items: DataFrame) -> DataFrame:
    """Ranked items of the catalogue with their details; others are left out."""
    details = ["menu_name", "brand", "menu_category", "menu_category_detail"]
    return ranked.join(items.select("menu_id", *details), "menu_id").select(
        "user_id", "rank", "menu_id", "rating", *details
    )


def recommend_one_per_family(scores: DataFrame, items: DataFrame, families: DataFrame, n: int = 10) -> DataFrame:
    """Each member's ``n`` best positive scores with one item per family of near-identical names.

    ``families`` holds ``menu_id`` and ``family_name``, unique within a category; an item without a
    family stands alone. A family is represented by the member's best item of it, the smaller id on a
    tie. Only catalogue items are ranked, so ranks have no gaps.
    """
    alone = F.when(F.col("family_name").isNull(), F.col("menu_id"))
    known = items.select("menu_id", "menu_name", "brand", "menu_category").join(
        families.select("menu_id", "family_name"), "menu_id"
    )
    candidates = positive_scores(scores).join(known.withColumn("alone", alone), "menu_id")
    item = F.struct("rating", (-F.col("menu_id")).alias("order"), "menu_id", "menu_name", "brand")
    best = candidates.groupBy("user_id", "menu_category", "family_name", "alone").agg(F.max(item).alias("best"))
    return rank_scores(best.select("user_id", "menu_category", "best.*"), n).select(
        "user_id", "rank", "menu_id", "rating", "menu_name", "brand", "menu_category"
    )


def recommend_filtered(scores: DataFrame, items: DataFrame, where: F.Column, n: int = 10) -> DataFrame:
    """Each member's ``n`` best positive scores among catalogue items matching ``where``.

    The item filter runs before ranking, so ranks have no gaps.
    """
    allowed = items.filter(where).select("menu_id", "menu_name", "brand", "menu_category_detail")
    candidates = positive_scores(scores).join(allowed, "menu_id")
    return rank_scores(candidates, n).select(
        "user_id", "rank", "menu_id", "rating", "menu_name", "brand", "menu_category_detail"
    )


def recommend_excluding_disliked(scores: DataFrame, items: DataFrame, ratings: DataFrame, n: int = 10) -> DataFrame:
    """As ``recommend_top_n``, after removing pairs the member's own history marks as disliked."""
    disliked = ratings.filter(F.col("rating") < 0).select("user_id", "menu_id")
    kept = positive_scores(scores).join(disliked, ["user_id", "menu_id"], "left_anti")
    return rank_scores(kept, n).join(items.select("menu_id", "menu_name", "brand"), "menu_id").select(
        "user_id", "rank", "menu_id", "rating", "menu_name", "brand"
    )


def parse_request_n(n_text: F.Column) -> F.Column:
    """Requested list length: NULL or empty means the default; a whole number from 1 to 100
    after trimming spaces is used; anything else is NULL (a bad request)."""
    t = F.trim(n_text)
    parsed = F.when(t.rlike("^[0-9]+$"), t.try_cast("int"))
    return (
        F.when(n_text.isNull() | (n_text == ""), F.lit(DEFAULT_REQUEST_N))
        .when((parsed >= 1) & (parsed <= MAX_REQUEST_N), parsed)
        .otherwise(F.lit(None).cast("int"))
    )


def answer_rec_requests(requests: DataFrame, scores: DataFrame, items: DataFrame) -> DataFrame:
    """Answer each request with the member's top ``n`` items as a nested list.

    Only members named in requests are ranked, and at most ``MAX_REQUEST_N`` items each, so
    the nested lists stay bounded. A member with no listed item gets a message instead.
    """
    asked = requests.filter(F.col("user_id").isNotNull()).select("user_id").distinct()
    ranked = recommend_top_n(scores.join(asked, "user_id", "left_semi"), items, MAX_REQUEST_N)
    lists = ranked.groupBy("user_id").agg(
        F.sort_array(
            F.collect_list(
                F.struct(
                    "rank", "menu_id", "menu_name", "brand", "menu_category", "menu_category_detail"
                )
            )
        ).alias("_items")
    )
    req = requests.select("request_id", "user_id", parse_request_n(F.col("n")).alias("_n"))
    joined = req.join(lists, "user_id", "left")
    items_col = F.when(
        F.col("_n").isNull() | F.col("_items").isNull(), F.array().cast(lists.schema["_items"].dataType)
    ).otherwise(F.filter(F.col("_items"), lambda x: x["rank"] <= F.col("_n")))
    out = joined.withColumn("items", items_col)
    status = (
        F.when(F.col("_n").isNull(), F.lit("bad_request"))
        .when(F.size("items") > 0, F.lit("ok"))
        .otherwise(F.lit("no_data"))
    )
    return out.select(
        "request_id",
        "user_id",
        status.alias("status"),
        F.when(status == "no_data", F.lit(NO_DATA_MESSAGE)).alias("message"),
        "items",
    )


def score_huber_loss(scores: DataFrame, ratings: DataFrame) -> DataFrame:
    """Mean Huber loss of stored scores against the signed ratings they should reproduce."""
    valid = scores.filter(F.col("rating").isNotNull() & ~F.isnan("rating")).select(
        "user_id", "menu_id", F.col("rating").alias("_score")
    )
    pairs = ratings.filter(F.col("rating").isNotNull()).join(valid, ["user_id", "menu_id"], "left")
    err = F.col("_score") - F.col("rating")
    return pairs.agg(
        F.count(F.lit(1)).alias("n_ratings"),
        F.count("_score").alias("n_scored"),
        F.avg(F.when(F.col("_score").isNotNull(), huber(err))).alias("mean_huber"),
    )


# Reference SQL (DuckDB).
_RANKED = """, pos AS (SELECT user_id, menu_id, rating FROM saved_scores
            WHERE rating IS NOT NULL AND NOT isnan(rating) AND rating > 0),
ranked AS (SELECT *, CAST(row_number() OVER (PARTITION BY user_id ORDER BY rating DESC, menu_id) AS INTEGER) AS rank FROM pos)"""
RECOMMEND_TOP_N_SQL = with_tables(
    ["items"],
    _RANKED
    + """
SELECT r.user_id, r.rank, r.menu_id, r.rating, i.menu_name, i.brand, i.menu_category, i.menu_category_detail
FROM ranked r JOIN items i USING (menu_id) WHERE r.rank <= 10""",
)
RECOMMEND_FILTERED_SQL = with_tables(
    ["items"],
    """, pos AS (SELECT s.user_id, s.menu_id, s.rating, i.menu_name, i.brand, i.menu_category_detail
            FROM saved_scores s JOIN items i USING (menu_id)
            WHERE s.rating IS NOT NULL AND NOT isnan(s.rating) AND s.rating > 0 AND i.menu_category = 'FOOD'),
ranked AS (SELECT *, CAST(row_number() OVER (PARTITION BY user_id ORDER BY rating DESC, menu_id) AS INTEGER) AS rank FROM pos)
SELECT user_id, rank, menu_id, rating, menu_name, brand, menu_category_detail FROM ranked WHERE rank <= 10""",
)
RECOMMEND_EXCLUDING_DISLIKED_SQL = with_tables(
    ["items", "ratings"],
    """, pos AS (SELECT s.user_id, s.menu_id, s.rating FROM saved_scores s
            WHERE s.rating IS NOT NULL AND NOT isnan(s.rating) AND s.rating > 0
              AND NOT EXISTS (SELECT 1 FROM ratings d WHERE d.user_id = s.user_id AND d.menu_id = s.menu_id AND d.rating < 0)),
ranked AS (SELECT *, CAST(row_number() OVER (PARTITION BY user_id ORDER BY rating DESC, menu_id) AS INTEGER) AS rank FROM pos)
SELECT r.user_id, r.rank, r.menu_id, r.rating, i.menu_name, i.brand
FROM ranked r JOIN items i USING (menu_id) WHERE r.rank <= 10""",
)
SCORE_HUBER_LOSS_SQL = with_tables(
    ["ratings"],
    """, j AS (SELECT r.rating, s.rating AS score FROM ratings r
          LEFT JOIN (SELECT * FROM saved_scores WHERE rating IS NOT NULL AND NOT isnan(rating)) s USING (user_id, menu_id)
          WHERE r.rating IS NOT NULL)
SELECT count(*) AS n_ratings, count(score) AS n_scored,
       avg(CASE WHEN abs(score - rating) <= 1 THEN 0.5 * (score - rating) * (score - rating)
                ELSE abs(score - rating) - 0.5 END) AS mean_huber
FROM j""",
)


def store_scores_by_member(scores: DataFrame, path: str, buckets: int = 64) -> None:
    """Store predictions so that one member's lie in one folder, sorted by member within it."""
    bucketed = scores.withColumn("bucket", F.pmod(F.xxhash64("user_id"), F.lit(buckets)))
    spread = F.pmod(F.xxhash64("user_id", F.lit(1)), F.lit(8))
    bucketed.repartition("bucket", spread).sortWithinPartitions("bucket", "user_id").write.partitionBy("bucket").parquet(path)


def scores_by_member(spark: SparkSession, scores: DataFrame, store: str, version: str) -> str:
    """The folder with ``scores`` arranged by member, written at the first request for a version and then reused."""
    manifest = os.path.join(store, "_manifest")
    found = read_manifest(spark, manifest)
    if not found or found["version"] != version:
        found = {"version": version, "path": os.path.join(store, uuid.uuid4().hex)}
        store_scores_by_member(scores, found["path"])
        write_manifest(spark, manifest, found)
    return found["path"]


def recommend_for_member(stored: DataFrame, items: DataFrame, user_id: str, n: int = 10, buckets: int = 64) -> DataFrame:
    """One member's ``n`` best items as a nested list, or a message when there are none.

    ``stored`` is what ``store_scores_by_member`` wrote with the same number of buckets; only
    the member's own folder is read. Ranking comes before the catalogue filter.
    """
    asked = stored.sparkSession.createDataFrame([(user_id,)], "user_id string")
    bucket = asked.select(F.pmod(F.xxhash64("user_id"), F.lit(buckets))).first()[0]
    own = stored.where((F.col("bucket") == bucket) & (F.col("user_id") == user_id)).drop("bucket")
    entry = F.struct(*(F.col(c) for c in ["rank", "menu_id", "menu_name", "brand", "menu_category", "menu_category_detail"]))
    found = recommend_top_n(own, items, n).groupBy("user_id").agg(F.array_sort(F.collect_list(entry)).alias("items"))
    message = F.when(F.col("items").isNull(), "Insufficient data to make prediction.")
    none = F.array().cast(found.schema["items"].dataType)
    return asked.join(found, "user_id", "left").select(
        "user_id", F.coalesce("items", none).alias("items"), message.alias("message")
    )

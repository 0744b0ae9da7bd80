"""Runnable jobs: each takes a session and a folder of input tables and returns a DataFrame.

These are the entry points a scheduler calls. Each reads ``order_lines.parquet`` and the rule
tables from ``folder`` and composes plans; nothing is collected unless a job says so. Jobs that
store tables write under the session's shared checkpoint folder (``spark.checkpoint.dir``).
"""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.config import DEFAULT_AS_OF, as_of_micros
from orderlens.model.estimator import TwoTowerRegressor
from orderlens.plans import (
    backtest,
    cadence,
    campaign,
    encoding,
    export,
    ingest,
    items,
    normalize,
    profiling,
    ratings,
    recommend,
    recommender,
    segments,
    trade,
)
from orderlens.sources.storage import job_folder
from orderlens.sources.tables import InputFolder


def load(spark: SparkSession, folder: str, as_of: str = DEFAULT_AS_OF) -> tuple[InputFolder, normalize.Normalized]:
    """Read one input folder and build its normalized tables lazily."""
    src = InputFolder(spark, folder)
    t = normalize.normalize(
        src.order_lines,
        lambda: src.tier_levels,
        lambda: src.detail_map,
        lambda: src.exclusions,
        as_of_micros(as_of),
    )
    return src, t


def store_for(spark: SparkSession, job: str, folder: str) -> str:
    """The job's folder for one input under the shared root, distinct per input folder."""
    key = hashlib.sha1(os.path.abspath(folder).encode()).hexdigest()[:12]
    return job_folder(spark, job, key)


# Ingestion and normalized tables ---------------------------------------------------------


def ingest_order_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Store accepted lines and quarantine the rest; return the stored accepted table."""
    store = store_for(spark, "ingest", folder)
    raw = InputFolder(spark, folder).order_lines
    accepted, rejected = os.path.join(store, "accepted"), os.path.join(store, "rejected")
    ingest.ingest(raw, accepted, rejected)
    return spark.read.parquet(accepted)


def rejected_lines(spark: SparkSession, folder: str) -> DataFrame:
    return ingest.rejected_lines(InputFolder(spark, folder).order_lines)


def normalize_users(spark: SparkSession, folder: str) -> DataFrame:
    return load(spark, folder)[1].users


def normalize_items(spark: SparkSession, folder: str) -> DataFrame:
    return load(spark, folder)[1].items


def normalize_sales(spark: SparkSession, folder: str) -> DataFrame:
    return load(spark, folder)[1].sales


def normalize_lines(spark: SparkSession, folder: str) -> DataFrame:
    return load(spark, folder)[1].lines


# Cadence and ratings ---------------------------------------------------------------------


def user_bill_gaps(spark: SparkSession, folder: str) -> DataFrame:
    return cadence.user_bill_gaps(load(spark, folder)[1])


def user_cadence(spark: SparkSession, folder: str) -> DataFrame:
    return cadence.user_cadence(load(spark, folder)[1])


def cohort_cadence_means(spark: SparkSession, folder: str) -> DataFrame:
    return cadence.cohort_cadence_means(cadence.user_cadence(load(spark, folder)[1]))


def item_sale_gaps(spark: SparkSession, folder: str) -> DataFrame:
    return cadence.item_sale_gaps(load(spark, folder)[1])


def item_activity(spark: SparkSession, folder: str) -> DataFrame:
    return cadence.item_activity(load(spark, folder)[1])


def brand_interval_means(spark: SparkSession, folder: str) -> DataFrame:
    return cadence.brand_interval_means(cadence.item_activity(load(spark, folder)[1]))


def pair_quantity_recency(spark: SparkSession, folder: str) -> DataFrame:
    return ratings.pair_quantity_recency(load(spark, folder)[1])


def signed_ratings(spark: SparkSession, folder: str) -> DataFrame:
    t = load(spark, folder)[1]
    return ratings.signed_ratings(ratings.pair_quantity_recency(t), cadence.user_cadence(t))


def lapsed_members(spark: SparkSession, folder: str) -> DataFrame:
    t = load(spark, folder)[1]
    return ratings.lapsed_members(t, cadence.user_cadence(t), cadence.member_bills(t))


def tried_once_abandoned(spark: SparkSession, folder: str) -> DataFrame:
    t = load(spark, folder)[1]
    pairs = ratings.pair_quantity_recency(t)
    cad = cadence.user_cadence(t)
    return ratings.tried_once_abandoned(ratings.signed_ratings(pairs, cad), pairs, cad)


# Profiling and audits --------------------------------------------------------------------


def column_summary(spark: SparkSession, folder: str) -> DataFrame:
    return profiling.column_summary(InputFolder(spark, folder).order_lines)


def value_frequencies(spark: SparkSession, folder: str) -> DataFrame:
    return profiling.value_frequencies(InputFolder(spark, folder).order_lines)


def duplicate_rate(spark: SparkSession, folder: str) -> DataFrame:
    return profiling.duplicate_rate(InputFolder(spark, folder).order_lines)


def duplicate_line_groups(spark: SparkSession, folder: str) -> DataFrame:
    return profiling.duplicate_line_groups(InputFolder(spark, folder).order_lines)


def infer_as_of(spark: SparkSession, folder: str) -> DataFrame:
    return profiling.infer_as_of(load(spark, folder)[1])


def data_quality_report(spark: SparkSession, folder: str) -> DataFrame:
    src = InputFolder(spark, folder)
    return profiling.data_quality_report(src.order_lines, src.tier_levels, src.detail_map, src.exclusions)


def detail_examples(spark: SparkSession, folder: str) -> DataFrame:
    return profiling.detail_examples(ingest.accepted_lines(InputFolder(spark, folder).order_lines))


def item_rename_history(spark: SparkSession, folder: str) -> DataFrame:
    return profiling.item_rename_history(ingest.accepted_lines(InputFolder(spark, folder).order_lines))


def tier_change_history(spark: SparkSession, folder: str) -> DataFrame:
    src = InputFolder(spark, folder)
    return profiling.tier_change_history(ingest.accepted_lines(src.order_lines), src.tier_levels)


def label_vocabularies(spark: SparkSession, folder: str) -> DataFrame:
    return profiling.label_vocabularies(load(spark, folder)[1])


def late_lines_report(spark: SparkSession, folder: str) -> DataFrame:
    return profiling.late_lines_report(ingest.accepted_lines(InputFolder(spark, folder).order_lines))


def export_normalized_tables(spark: SparkSession, folder: str) -> DataFrame:
    t = load(spark, folder)[1]
    return export.export_normalized_tables(spark, t, store_for(spark, "normalized", folder))


# Trading reports -------------------------------------------------------------------------


def outlet_daily_trade(spark: SparkSession, folder: str) -> DataFrame:
    return trade.outlet_daily_trade(load(spark, folder)[1])


def hourly_trade_pattern(spark: SparkSession, folder: str) -> DataFrame:
    return trade.hourly_trade_pattern(load(spark, folder)[1])


def brand_monthly_share(spark: SparkSession, folder: str) -> DataFrame:
    return trade.brand_monthly_share(load(spark, folder)[1])


def member_monthly_cohorts(spark: SparkSession, folder: str) -> DataFrame:
    return trade.member_monthly_cohorts(load(spark, folder)[1])


def basket_size_by_segment(spark: SparkSession, folder: str) -> DataFrame:
    t = load(spark, folder)[1]
    return trade.basket_size_by_segment(t, cadence.user_cadence(t))


def approx_members_by_brand_month(spark: SparkSession, folder: str) -> DataFrame:
    return trade.approx_members_by_brand_month(load(spark, folder)[1])


def approx_bill_size_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return trade.approx_bill_size_quantiles(load(spark, folder)[1])


def approx_top_items_by_city(spark: SparkSession, folder: str) -> DataFrame:
    return trade.approx_top_items_by_city(load(spark, folder)[1])


# Segments --------------------------------------------------------------------------------


def taste_profiles(spark: SparkSession, folder: str) -> DataFrame:
    t = load(spark, folder)[1]
    return segments.taste_profiles(t, cadence.user_cadence(t))


def profile_rates_long(spark: SparkSession, folder: str) -> DataFrame:
    return segments.profile_rates_long(taste_profiles(spark, folder))


def segment_summary(spark: SparkSession, folder: str) -> DataFrame:
    return segments.segment_summary(taste_profiles(spark, folder))


def segment_metric_by_facet(spark: SparkSession, folder: str) -> DataFrame:
    return segments.segment_metric_by_facet(profile_rates_long(spark, folder))


def assign_treatments(spark: SparkSession, folder: str) -> DataFrame:
    src, t = load(spark, folder)
    return segments.assign_treatments(t.users, src.treatment_rules)


def brand_affinity(spark: SparkSession, folder: str) -> DataFrame:
    return segments.brand_affinity(load(spark, folder)[1])


def user_brand_matrix(spark: SparkSession, folder: str) -> DataFrame:
    return segments.user_brand_matrix(load(spark, folder)[1])


def user_brand_line_counts(spark: SparkSession, folder: str) -> DataFrame:
    t = load(spark, folder)[1]
    return segments.user_brand_line_counts(t, segments.taste_profiles(t, cadence.user_cadence(t)))


def segment_brand_preference(spark: SparkSession, folder: str) -> DataFrame:
    t = load(spark, folder)[1]
    return segments.segment_brand_preference(t, cadence.user_cadence(t))


def customer_segments_kmeans(spark: SparkSession, folder: str) -> DataFrame:
    return segments.customer_segments_kmeans(taste_profiles(spark, folder))


def similar_users_by_brand(spark: SparkSession, folder: str) -> DataFrame:
    src, t = load(spark, folder)
    return segments.similar_users_by_brand(segments.brand_affinity(t), segments.request_members(src.rec_requests))


def purchase_history(spark: SparkSession, folder: str) -> DataFrame:
    src, t = load(spark, folder)
    return segments.purchase_history(t, segments.request_members(src.rec_requests))


# Item relationships ----------------------------------------------------------------------


def item_cooccurrence(spark: SparkSession, folder: str) -> DataFrame:
    return items.item_cooccurrence(load(spark, folder)[1])


def frequently_bought_together(spark: SparkSession, folder: str) -> DataFrame:
    return items.frequently_bought_together(items.item_cooccurrence(load(spark, folder)[1]))


def item_similarity_by_buyers(spark: SparkSession, folder: str) -> DataFrame:
    return items.item_similarity_by_buyers(load(spark, folder)[1])


def repeat_purchase_rate(spark: SparkSession, folder: str) -> DataFrame:
    return items.repeat_purchase_rate(load(spark, folder)[1])


def item_name_distances(spark: SparkSession, folder: str) -> DataFrame:
    return items.item_name_distances(load(spark, folder)[1].items)


def group_similar_items(spark: SparkSession, folder: str) -> DataFrame:
    cat = load(spark, folder)[1].items
    return items.group_similar_items(cat, items.item_name_distances(cat))


# Recommendations from stored scores ------------------------------------------------------


def recommend_top_n(spark: SparkSession, folder: str) -> DataFrame:
    src, t = load(spark, folder)
    return recommend.recommend_top_n(src.saved_scores, t.items)


def recommend_filtered(spark: SparkSession, folder: str, menu_category: str = "FOOD") -> DataFrame:
    src, t = load(spark, folder)
    return recommend.recommend_filtered(src.saved_scores, t.items, F.col("menu_category") == menu_category)


def recommend_excluding_disliked(spark: SparkSession, folder: str) -> DataFrame:
    src, t = load(spark, folder)
    signed = ratings.signed_ratings(ratings.pair_quantity_recency(t), cadence.user_cadence(t))
    return recommend.recommend_excluding_disliked(src.saved_scores, t.items, signed)


def item_family_recommendations(spark: SparkSession, folder: str) -> DataFrame:
    src, t = load(spark, folder)
    families = items.group_similar_items(t.items, items.item_name_distances(t.items), min_size=1)
    return recommend.recommend_one_per_family(src.saved_scores, t.items, families)


def plan_voucher_campaign(spark: SparkSession, folder: str) -> DataFrame:
    src, t = load(spark, folder)
    return campaign.plan_voucher_campaign(t, segments.assign_treatments(t.users, src.treatment_rules), src.saved_scores)


def answer_rec_requests(spark: SparkSession, folder: str) -> DataFrame:
    src, t = load(spark, folder)
    return recommend.answer_rec_requests(src.rec_requests, src.saved_scores, t.items)


def score_huber_loss(spark: SparkSession, folder: str) -> DataFrame:
    src, t = load(spark, folder)
    signed = ratings.signed_ratings(ratings.pair_quantity_recency(t), cadence.user_cadence(t))
    return recommend.score_huber_loss(src.saved_scores, signed)


# Recommender features, training and scoring ----------------------------------------------


def user_features(spark: SparkSession, folder: str) -> DataFrame:
    t = load(spark, folder)[1]
    return encoding.user_features(cadence.user_cadence(t), t.users)


def item_features(spark: SparkSession, folder: str) -> DataFrame:
    t = load(spark, folder)[1]
    return encoding.item_features(cadence.item_activity(t), t.items)[0]


def training_examples(spark: SparkSession, folder: str) -> DataFrame:
    data = recommender.recommender_data(load(spark, folder)[1])
    return data.examples.drop("split")


def training_examples_keep_unmatched(spark: SparkSession, folder: str) -> DataFrame:
    """Examples that also cover members without a tier or gender and items without a brand."""
    data = recommender.recommender_data(load(spark, folder)[1], keep_unmatched=True)
    return data.examples.drop("split")


def rating_split(spark: SparkSession, folder: str) -> DataFrame:
    return recommender.recommender_data(load(spark, folder)[1]).rated.select("user_id", "menu_id", "split")


def _fingerprint(src: InputFolder) -> str:
    tables = ("order_lines", "tier_levels", "detail_map", "exclusions")
    return recommender.input_fingerprint(src.spark, {name: src.path(name) for name in tables})


def _model(spark: SparkSession, folder: str, estimator: TwoTowerRegressor | None = None):
    src, t = load(spark, folder)
    estimator = estimator or TwoTowerRegressor()
    signature = recommender.model_signature(t, estimator, _fingerprint(src))
    store = os.path.join(store_for(spark, "recommender", folder), "model")
    return recommender.trained_model(spark, t, store, signature, estimator)


def fit_recommender(spark: SparkSession, folder: str) -> DataFrame:
    """Train (or reuse a matching stored) model; report train and held-out losses."""
    _, manifest = _model(spark, folder)
    return spark.read.parquet(manifest["loss_report"]).select("split", "n_rows", "model_loss", "constant_loss")


def score_all_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Every member against every catalogue item, scored by the stored model's embeddings."""
    _, manifest = _model(spark, folder)
    return recommender.score_all_pairs(spark, manifest)


def build_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """Positive predictions for all pairs, stored by member and reused when inputs match."""
    src, t = load(spark, folder)
    preds, _ = recommender.build_predictions(
        spark, t, _fingerprint(src), store_for(spark, "recommender", folder)
    )
    return preds


def recommend_from_model(spark: SparkSession, folder: str, n: int = 10) -> DataFrame:
    """Each member's ``n`` best items by the stored model's own positive ratings."""
    _, t = load(spark, folder)
    _, manifest = _model(spark, folder)
    return recommend.describe_items(recommender.best_items_per_member(spark, manifest, n), t.items)


def recommend_for_member(spark: SparkSession, folder: str, user_id: str | None = None, n: int = 10) -> DataFrame:
    """One member's ``n`` best items; by default the member of the first line that names one."""
    src, t = load(spark, folder)
    if user_id is None:
        named = src.order_lines.where("user_id IS NOT NULL")
        user_id = named.agg(F.min_by("user_id", "row_order")).first()[0]
    version = recommender.input_fingerprint(spark, {"saved_scores": src.path("saved_scores")})
    path = recommend.scores_by_member(spark, src.saved_scores, store_for(spark, "scores_by_member", folder), version)
    return recommend.recommend_for_member(spark.read.parquet(path), t.items, user_id, n)


def backtest_recommender(spark: SparkSession, folder: str, cutoff: str = "2023-03-01T00:00:00+00:00") -> DataFrame:
    """Train as of ``cutoff`` and compare each member's ten best items with later purchases."""
    src = InputFolder(spark, folder)
    past, later = backtest.split_by_sale(ingest.accepted_lines(src.order_lines), as_of_micros(cutoff))
    rules = (lambda: src.tier_levels), (lambda: src.detail_map), (lambda: src.exclusions)
    t = normalize.Normalized(past, *rules, as_of_micros(cutoff))
    return backtest.backtest_recommender(spark, t, later, _fingerprint(src), store_for(spark, "backtest", folder))

"""Train the two-tower recommender, score member and item pairs, and store predictions.

Stored outputs carry a manifest of the clock, the training parameters and a fingerprint of
the input files; a later run reuses them only when all three match, and rebuilds otherwise.
"""

from __future__ import annotations

import hashlib
import json
import logging
import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.functions.metrics import huber
from orderlens.model.estimator import Catalogue, TwoTowerModel, TwoTowerRegressor
from orderlens.model.scoring import best_items, score_pairs
from orderlens.plans import cadence, encoding, ratings
from orderlens.plans.export import StoredTables, store_normalized
from orderlens.plans.normalize import Normalized
from orderlens.sources.storage import read_manifest, write_manifest

log = logging.getLogger(__name__)

PAIRS_PER_TASK = 2_000_000
PREDICTION_SCHEMA = "user_id string, menu_id long, rating double"


class NoStoredModelError(RuntimeError):
    """Raised when a job needs the result of an earlier model run and finds none."""


@dataclass
class RecommenderData:
    """Feature tables and rated pairs derived from one input."""

    user_features: DataFrame
    item_features: DataFrame
    vocabulary: dict
    rated: DataFrame  # rated pairs with ``user_vec`` and ``split``

    @property
    def examples(self) -> DataFrame:
        """The rated pairs with item vectors, as other tools may want them."""
        split = encoding.split_of(F.col("user_id"), F.col("menu_id"))
        return encoding.training_examples(self.rated, self.item_features).withColumn("split", split)


def recommender_data(t: Normalized | StoredTables, keep_unmatched: bool = False) -> RecommenderData:
    """Features and rated pairs of one input.

    ``keep_unmatched`` also covers members without a tier (code -1) or gender and items without a brand
    (zeros in the brand's block), whose intervals are their own or NULL.
    """
    cad = cadence.user_cadence(t, keep_unmatched)
    members = t.users.withColumn("tier_rank", F.coalesce("tier_rank", F.lit(-1))) if keep_unmatched else t.users
    users = encoding.user_features(cad, members)
    items, vocab = encoding.item_features(cadence.item_activity(t, keep_unmatched), t.items)
    signed = ratings.signed_ratings(ratings.pair_quantity_recency(t), cad)
    rated = encoding.rated_pairs(signed, users, items)
    split = encoding.split_of(F.col("user_id"), F.col("menu_id"))
    return RecommenderData(users, items, vocab, rated.withColumn("split", split))


def loss_report(model: TwoTowerModel, rated: DataFrame, items: Catalogue) -> DataFrame:
    """Per split: examples, mean Huber loss of the model and of the mean train label."""
    mean_label = rated.filter(F.col("split") == "train").agg(F.avg("label")).first()[0]
    constant = F.lit(float(mean_label) if mean_label is not None else 0.0)
    return model.predict(rated, items).groupBy("split").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.avg(huber(F.col("prediction") - F.col("label"), model.delta)).alias("model_loss"),
        F.avg(huber(constant - F.col("label"), model.delta)).alias("constant_loss"),
    )


def input_fingerprint(spark: SparkSession, paths: dict[str, str]) -> str:
    """A fingerprint of input tables from their files' paths, sizes and times; no row is read."""
    parts = {}
    for name, path in sorted(paths.items()):
        files = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(path)
        state = F.xxhash64("path", "length", "modificationTime").cast("decimal(38,0)")
        parts[name] = [str(x) for x in files.agg(F.count(F.lit(1)), F.sum(state)).first()]
    return hashlib.sha256(json.dumps(parts, sort_keys=True).encode()).hexdigest()


def _signature(as_of_us: int, estimator: TwoTowerRegressor, fingerprint: str) -> dict:
    return {"as_of_us": as_of_us, "params": estimator.params_dict(), "input_version": fingerprint}


def _run_folder(store: str, kind: str, signature: dict) -> str:
    return os.path.join(store, kind, hashlib.sha256(json.dumps(signature, sort_keys=True).encode()).hexdigest()[:16])


def trained_model(
    spark: SparkSession,
    t: Normalized,
    store: str,
    signature: dict,
    estimator: TwoTowerRegressor,
) -> tuple[TwoTowerModel, dict]:
    """Load the model stored under ``store`` if its manifest matches, else train and store it.

    Training first stores the normalized tables of ``t`` in the run's folder and derives
    features and rated pairs from them. Also stores member and item embedding tables
    and the held-out loss report.
    """
    manifest_path = os.path.join(store, "_manifest")
    found = read_manifest(spark, manifest_path)
    if found and found.get("signature") == signature and found.get("state") == "complete":
        return TwoTowerModel.load(spark, found["model"]), found
    run = _run_folder(store, "runs", signature)
    places = {
        name: os.path.join(run, name)
        for name in ("normalized", "model", "item_features", "user_embeddings", "item_embeddings", "loss_report")
    }
    stored = store_normalized(spark, t, places["normalized"])
    data = recommender_data(stored)
    data.item_features.write.mode("overwrite").parquet(places["item_features"])
    items = Catalogue.of(spark.read.parquet(places["item_features"]), "features")
    # There are at most as many rated pairs as lines, whose number the stored files tell.
    shards = estimator.store_shards(data.rated, stored.lines.count())
    model = estimator.fit(shards.filter(F.col("split") == "train"), items)
    model.save(spark, places["model"])
    model.embed(encoding.user_vectors(data.user_features), "user_id", "user_vec", "u").write.mode("overwrite").parquet(
        places["user_embeddings"]
    )
    features = spark.read.parquet(places["item_features"])
    model.embed(features, "menu_id", "features", "i").write.mode("overwrite").parquet(places["item_embeddings"])
    loss_report(model, shards, items).write.mode("overwrite").parquet(places["loss_report"])
    report = spark.read.parquet(places["loss_report"]).collect()
    losses = {r["split"]: [r["n_rows"], r["model_loss"], r["constant_loss"]] for r in report}
    log.info("held-out loss: %s", losses.get("test"))
    manifest = {"state": "complete", "signature": signature, "losses": losses, **places}
    write_manifest(spark, manifest_path, manifest)
    return model, manifest


def stored_tables(spark: SparkSession, manifest: dict) -> StoredTables:
    """The normalized tables that a model run was trained on."""
    return StoredTables(spark, manifest["normalized"], manifest["signature"]["as_of_us"])


def _embedded_items(spark: SparkSession, manifest: dict) -> Catalogue:
    return Catalogue.of(spark.read.parquet(manifest["item_embeddings"]), "embedding")


def _scoring_tasks(users: DataFrame, items: Catalogue) -> int:
    """How many tasks keep the pairs of one task bounded; the members' vectors alone are too small to tell."""
    return max(1, -(-users.count() * len(items.ids) // PAIRS_PER_TASK))


def _dealt_members(spark: SparkSession, manifest: dict, items: Catalogue) -> DataFrame:
    """The members' vectors in as many parts as their pairs with the items need."""
    users = spark.read.parquet(manifest["user_embeddings"])
    return users.repartition(_scoring_tasks(users, items), "user_id")


def score_all_pairs(spark: SparkSession, manifest: dict) -> DataFrame:
    """Score every member against every item from the stored embedding tables."""
    items = _embedded_items(spark, manifest)
    return score_pairs(_dealt_members(spark, manifest, items), items)


def best_items_per_member(spark: SparkSession, manifest: dict, n: int) -> DataFrame:
    """Each member's ``n`` best items by the stored model, found without storing any other pair."""
    items = _embedded_items(spark, manifest)
    return best_items(_dealt_members(spark, manifest, items), items, n)


def _store_positive(users: DataFrame, items: Catalogue, path: str) -> None:
    """Store the members' positive scores in ranges of members, each member scored once.

    The members are dealt out before they are scored, so neither sampling nor sorting touches a pair.
    """
    dealt = users.repartitionByRange(_scoring_tasks(users, items), "user_id").sortWithinPartitions("user_id")
    score_pairs(dealt, items, positive_only=True).write.mode("overwrite").parquet(path)


def build_predictions(
    spark: SparkSession,
    t: Normalized,
    fingerprint: str,
    store: str,
    estimator: TwoTowerRegressor | None = None,
) -> tuple[DataFrame, dict]:
    """The main job: train (or reuse) the model and store every positive prediction.

    Each file holds a range of members, so a lookup of one member reads few files. The stored table
    is reused when the manifest matches the clock, the parameters and the input fingerprint.
    """
    estimator = estimator or TwoTowerRegressor()
    signature = _signature(t.as_of_us, estimator, fingerprint)
    manifest_path = os.path.join(store, "_predictions_manifest")
    found = read_manifest(spark, manifest_path)
    if found and found.get("signature") == signature and found.get("state") == "complete":
        return spark.read.parquet(found["predictions"]), found
    _, model_manifest = trained_model(spark, t, os.path.join(store, "model"), signature, estimator)
    run = _run_folder(store, "predictions", signature)
    users = spark.read.parquet(model_manifest["user_embeddings"])
    _store_positive(users, _embedded_items(spark, model_manifest), run)
    manifest = {
        "state": "complete",
        "signature": signature,
        "predictions": run,
        "added": [],
        "run": model_manifest,
        "held_out_loss": model_manifest["losses"].get("test"),
    }
    write_manifest(spark, manifest_path, manifest)
    return spark.read.parquet(run), manifest


def stored_predictions(spark: SparkSession, store: str) -> DataFrame:
    """The predictions of the last run together with those added since."""
    found = _last_run(spark, store)
    return spark.read.schema(PREDICTION_SCHEMA).parquet(found["predictions"], *(x["predictions"] for x in found["added"]))


def _last_run(spark: SparkSession, store: str) -> dict:
    found = read_manifest(spark, os.path.join(store, "_predictions_manifest"))
    if not found or found.get("state") != "complete":
        raise NoStoredModelError(f"no complete predictions under {store}")
    return found


def score_new_members(spark: SparkSession, t: Normalized, store: str) -> DataFrame:
    """Add the predictions of members who joined after the last model run, without training again.

    New are the members of ``t`` that the run's own lines don't name and that no earlier call has added.
    The stored model scores each with every item of the run. Their positive ratings go into a folder
    of their own beside the stored predictions, whose files stay as they are; a repeated call finds
    nobody new. Returns all predictions added since the run.
    """
    found = _last_run(spark, store)
    known = spark.read.parquet(os.path.join(found["run"]["normalized"], "users")).select("user_id")
    for earlier in found["added"]:
        known = known.unionByName(spark.read.parquet(earlier["members"]).select("user_id"))
    features = encoding.user_features(cadence.user_cadence(t), t.users)
    fresh = encoding.user_vectors(features).join(known, "user_id", "left_anti")
    folder = f"{found['predictions']}-added-{len(found['added'])}"  # written anew if an earlier call was cut off
    places = {name: os.path.join(folder, name) for name in ("members", "predictions")}
    model = TwoTowerModel.load(spark, found["run"]["model"])
    model.embed(fresh, "user_id", "user_vec", "u").write.mode("overwrite").parquet(places["members"])
    members = spark.read.schema("user_id string, embedding array<double>").parquet(places["members"])
    if members.take(1):
        _store_positive(members, _embedded_items(spark, found["run"]), places["predictions"])
        found["added"].append(places)
        write_manifest(spark, os.path.join(store, "_predictions_manifest"), found)
    if not found["added"]:
        return spark.createDataFrame([], PREDICTION_SCHEMA)
    return spark.read.schema(PREDICTION_SCHEMA).parquet(*(x["predictions"] for x in found["added"]))


def model_signature(t: Normalized, estimator: TwoTowerRegressor, fingerprint: str) -> dict:
    return _signature(t.as_of_us, estimator, fingerprint)

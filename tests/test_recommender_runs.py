"""Backtests and later members: what a stored model run may and may not change."""

import os
import shutil

import pytest
from pyspark.sql import functions as F
from orderlens.config import as_of_micros
from orderlens.plans import ingest, normalize, recommender

CUTOFF = as_of_micros("2023-01-01")


def tables_of(src, lines, as_of_us):
    return normalize.Normalized(lines, src.tier_levels, src.detail_map, src.exclusions, as_of_us)


def test_stored_predictions_are_found_again_without_reading_rows(spark, sf0001, tmp_path):
    path = tmp_path / "order_lines.parquet"
    shutil.copyfile(f"{sf0001}/order_lines.parquet", path)
    first = recommender.input_fingerprint(spark, {"order_lines": str(path)})
    assert first == recommender.input_fingerprint(spark, {"order_lines": str(path)})
    size = path.stat().st_size
    path.write_bytes(b"x" * size)  # no table any more: a reader of rows would fail
    os.utime(path, (1, 1))
    assert recommender.input_fingerprint(spark, {"order_lines": str(path)}) != first


def test_pairs_are_scored_in_parts_of_bounded_size(spark, tmp_path, monkeypatch):
    places = {name: str(tmp_path / name) for name in ("user_embeddings", "item_embeddings")}
    users = [(f"u{i}", [float(i), 1.0]) for i in range(200)]
    items = [(i, [1.0, float(-i)]) for i in range(10)]
    for rows, schema, place in ((users, "user_id string", "user_embeddings"), (items, "menu_id long", "item_embeddings")):
        spark.createDataFrame(rows, f"{schema}, embedding array<double>").coalesce(1).write.parquet(places[place])
    monkeypatch.setattr(recommender, "PAIRS_PER_TASK", 250)
    pairs = recommender.score_all_pairs(spark, places)
    assert {tuple(r) for r in pairs.collect()} == {(u, i, v[0] - i) for u, v in users for i, _ in items}
    parts = pairs.groupBy(F.spark_partition_id()).count().collect()
    assert max(r["count"] for r in parts) < 1000  # one stored file holds all 2000 pairs' members

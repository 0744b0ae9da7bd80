import shutil

from orderlens import jobs
from orderlens.operators.gaps import floor_mean, span_stats
from orderlens.plans.recommend import recommend_for_member, scores_by_member, store_scores_by_member
from orderlens.streaming.upsert import _stored, merge_batch
from pyspark.sql import functions as F


def test_replaced_input_gives_new_rows(spark, sf0001, sf001, tmp_path):
    """Results follow the files, also within one session."""
    folder = tmp_path / "orders"
    shutil.copytree(sf0001, folder, copy_function=shutil.copyfile)
    folder.chmod(0o755)
    names = ["user_cadence", "item_activity", "signed_ratings"]
    before = [getattr(jobs, name)(spark, str(folder)).count() for name in names]
    shutil.copyfile(f"{sf001}/order_lines.parquet", folder / "new.parquet")
    (folder / "new.parquet").replace(folder / "order_lines.parquet")
    after = [getattr(jobs, name)(spark, str(folder)).count() for name in names]
    assert after == [getattr(jobs, name)(spark, sf001).count() for name in names]
    assert all(a > b for a, b in zip(after, before))


def test_mean_gap_is_a_floor_for_millions_of_events(spark):
    """14,999,999 microseconds over 3,000,000 gaps are 4 whole ones each."""
    micros = F.when(F.col("id") == 3_000_000, 14_999_999).otherwise(F.col("id"))
    events = spark.range(3_000_001).select(F.lit(1).alias("key"), F.timestamp_micros(micros).alias("at"))
    assert span_stats(events, "key", "at").first()["own_interval_us"] == 4
    values = spark.range(3_000_000).select(F.when(F.col("id") == 0, 4).otherwise(5).cast("long").alias("v"))
    assert values.agg(floor_mean(F.col("v"))).first()[0] == 4


def test_repeated_batch_merges_into_the_version_before_it(spark, sf0001, tmp_path):
    """A batch that was cut off leaves a version that its repetition must not build on."""
    lines = spark.read.parquet(f"{sf0001}/order_lines.parquet")
    halves = [lines.where(f"row_order % 2 = {i}") for i in (0, 1)]
    versions = str(tmp_path / "versions")
    merge_batch(_stored(spark, str(tmp_path), 0), halves[0]).write.parquet(f"{versions}/batch_id=0")
    merge_batch(_stored(spark, str(tmp_path), 1), halves[1].limit(5)).limit(1).write.parquet(f"{versions}/batch_id=1")
    again = merge_batch(_stored(spark, str(tmp_path), 1), halves[1])
    whole = merge_batch(_stored(spark, str(tmp_path / "none"), 0), lines)
    assert sorted(map(str, again.collect())) == sorted(map(str, whole.collect()))


def test_one_member_gets_own_best_items(spark, tmp_path):
    scores = spark.createDataFrame(
        [("a", 1, 0.5), ("a", 2, 0.9), ("a", 3, -1.0), ("a", 4, float("nan")), ("b", 1, 9.0)],
        "user_id string, menu_id long, rating double",
    )
    items = spark.createDataFrame(
        [(1, "x", "B", "FOOD", None), (2, "y", "B", "FOOD", None)],
        "menu_id long, menu_name string, brand string, menu_category string, menu_category_detail string",
    )
    store_scores_by_member(scores, str(tmp_path / "scores"))
    stored = spark.read.parquet(str(tmp_path / "scores"))
    known = recommend_for_member(stored, items, "a").first()
    assert [(i.rank, i.menu_id) for i in known["items"]] == [(1, 2), (2, 1)] and known["message"] is None
    unknown = recommend_for_member(stored, items, "A").first()
    assert unknown["items"] == [] and unknown["message"] == "Insufficient data to make prediction."


def test_scores_are_arranged_once_per_version(spark, tmp_path):
    scores = spark.createDataFrame([("a", 1, 0.5)], "user_id string, menu_id long, rating double")
    first = scores_by_member(spark, scores, str(tmp_path), "v1")
    assert scores_by_member(spark, None, str(tmp_path), "v1") == first
    second = scores_by_member(spark, scores.limit(0), str(tmp_path), "v2")
    assert second != first and spark.read.parquet(first).count() == 1

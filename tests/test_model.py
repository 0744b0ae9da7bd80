"""The two-tower model: gradients, planted tastes, distributed training, storage and reuse."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from orderlens import jobs


def test_fit_beats_constant_and_predictions_are_reused(spark, sf001):
    report = {r.split: r for r in jobs.fit_recommender(spark, sf001).collect()}
    test = report["test"]
    assert np.isfinite(test.model_loss) and np.isfinite(test.constant_loss)
    assert test.model_loss < test.constant_loss
    first = jobs.build_predictions(spark, sf001)
    assert first.filter(~(F.col("rating") > 0) | F.isnan("rating")).count() == 0
    files = sorted(first.inputFiles())
    again = jobs.build_predictions(spark, sf001)
    assert sorted(again.inputFiles()) == files
    users = {r.user_id for r in jobs.user_features(spark, sf001).select("user_id").collect()}
    items = {r.menu_id for r in jobs.item_features(spark, sf001).select("menu_id").collect()}
    sample = first.limit(2000).collect()
    assert all(r.user_id in users and r.menu_id in items for r in sample)

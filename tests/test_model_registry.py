"""Saved models: the better one is promoted, and scoring jobs load it instead of training."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from cardwatch import jobs
from cardwatch.operators import model, rules
from cardwatch.session import scratch_path
from cardwatch.sources.transactions import read_labels, read_transactions

from .conftest import tables_dir


def test_scoring_loads_the_promoted_model(spark, monkeypatch):
    path = tables_dir("sf0.1")
    spark.conf.set("spark.cardwatch.tables", scratch_path(spark, "tables"))
    try:
        report = {r["model"]: r for r in jobs.attack_model_promotion(spark, path).collect()}
        assert report["candidate"]["train_rows"] > report["current"]["train_rows"] > 0
        assert report["candidate"]["test_rows"] == report["current"]["test_rows"] > 0
        areas = [report[name]["auc"] for name in ("current", "candidate")]
        assert [report[name]["promoted"] for name in ("current", "candidate")] == [areas[1] <= areas[0], areas[1] > areas[0]]
        assert max(areas) >= 0.9

        def trained_again(*_):
            raise AssertionError("a scoring job trained a model")

        monkeypatch.setattr(model, "fit_forest", trained_again)
        scores = jobs.attack_model_scores(spark, path)
        assert scores.where("score is not null").count() > 0
    finally:
        spark.conf.unset("spark.cardwatch.tables")


@pytest.mark.parametrize("scores,area", [([(0.1, False), (0.9, True)], 1.0), ([(0.5, False), (0.5, True)], 0.5), ([(0.5, True)], None)])
def test_area_under_the_curve(spark, scores, area):
    assert model.roc_area(spark.createDataFrame(scores, "score double, is_attack boolean")) == area


def test_area_needs_each_score_once(spark):
    # Made-up scores, counted as they are computed.
    computed = spark.sparkContext.accumulator(0)

    def score(i: int) -> float:
        computed.add(1)
        return i % 10 / 10

    scored = spark.range(100).select(F.udf(score, "double")("id").alias("score"), (F.col("id") % 10 >= 5).alias("is_attack"))
    assert model.roc_area(scored) == 1.0
    assert computed.value == 100

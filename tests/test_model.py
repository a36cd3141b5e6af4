"""The attack model: exact time split, reproducible fit, held-out quality and the hybrid verdict."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from cardwatch import jobs
from cardwatch.operators import model, rules
from cardwatch.sources.transactions import read_labels, read_transactions

from .conftest import tables_dir

EPOCH = dt.datetime(1970, 1, 1)


def test_split_time_matches_sorting(spark):
    # made-up times with ties around the 70% point
    times = [dt.datetime(2024, 5, 6, 0, 0) + dt.timedelta(seconds=s) for s in
             [0, 1, 1, 2, 3, 3, 3, 4, 5, 5, 7, 7, 7, 7, 9, 60, 61, 61, 125, 200]]
    df = spark.createDataFrame([(t,) for t in times], "timestamp timestamp")
    cut = model.split_time(df, 0.7)
    m = math.ceil(0.7 * len(times))
    kth = sorted(times)[m - 1]
    assert cut == (kth - EPOCH) // dt.timedelta(microseconds=1) + 1
    assert sum(1 for t in times if (t - EPOCH) // dt.timedelta(microseconds=1) < cut) >= m


@pytest.fixture(scope="module")
def trained(spark):
    path = tables_dir("sf0.1")
    frame = rules.event_features(read_transactions(spark, path + "/payment_txns.parquet"),
                                 read_labels(spark, path + "/attack_labels.parquet"),
                                 with_verdicts=True).checkpoint(eager=True)
    fitted, test, cut = model.train_and_test(frame, model.ForestSettings(seed=7))
    return frame, fitted, test, cut


def test_held_out_quality(trained):
    _, _, test, _ = trained
    metrics = {r["metric"]: r["value"] for r in model.evaluation(test).collect()}
    assert metrics["test_attacks"] > 0
    assert metrics["auc"] >= 0.90


def test_same_seed_same_model(trained):
    frame, fitted, test, _ = trained
    again = model.train_and_test(frame, model.ForestSettings(seed=7))[0]
    a = {r["transaction_id"]: r["score"] for r in model.score(frame, fitted).where("score is not null").limit(500).collect()}
    b = {r["transaction_id"]: r["score"] for r in model.score(frame, again).where(
        F.col("transaction_id").isin(list(a))).collect()}
    assert all(abs(a[k] - b[k]) < 1e-12 for k in a)


def test_rows_that_are_alike_are_trained_on_together(spark):
    """The forest's rows grow with the different inputs, not with the table, and stand for every training row."""
    # Made-up inputs: 30,000 rows of six kinds, and a single one.
    kinds = spark.range(30_000).select(*[(F.col("id") % 3).cast("double").alias(x) for x in model.INPUTS],
                                       (F.col("id") % 2).cast("double").alias("_label"))
    single = spark.createDataFrame([(float("nan"), -0.02, 0.0, 1.0, 1234.5, 23.0, 1.0)], kinds.schema)
    rows = model.weighted_rows(kinds.unionByName(single), 600).collect()
    assert 600 <= len(rows) <= 607
    assert sum(r["_weight"] for r in rows) == pytest.approx(30_001)
    assert [r["_weight"] for r in rows if r["_x_amount"] == 1200.0] == [1.0]
    few = model.weighted_rows(kinds, 30_000)
    assert few.count() == 30_000 and few.where("_weight != 1").isEmpty()


def test_forest_of_weighted_rows_is_as_good_and_repeatable(trained):
    frame, _, _, _ = trained
    settings = model.ForestSettings(seed=7, single_rows=10_000)
    (_, first, _), (_, second, _) = (model.train_and_test(frame, settings) for _ in range(2))
    assert model.roc_area(first) >= 0.97
    columns = ["transaction_id", "score"]
    assert first.select(*columns).exceptAll(second.select(*columns)).isEmpty()


def test_hybrid_keeps_rule_recall_with_precision(trained):
    frame, fitted, test, cut = trained
    hybrid = model.hybrid_verdicts(model.score(frame, fitted))
    t = F.unix_micros("timestamp")
    labelled = (frame.where(F.col("is_attack").isNotNull() & F.col("window_count").isNotNull()
                            & (t >= F.lit(cut)))
                .select("transaction_id", "is_attack", F.col("is_fraud").alias("rule_fraud"))
                .dropDuplicates(["transaction_id"]))
    joined = labelled.join(hybrid.select("transaction_id", "is_fraud").dropDuplicates(["transaction_id"]),
                           "transaction_id")
    added = F.col("is_fraud") & ~F.col("rule_fraud")
    c = joined.agg(F.count_if(F.col("is_attack") & F.col("is_fraud")).alias("tp"),
                   F.count_if(F.col("is_attack") & F.col("rule_fraud")).alias("rule_tp"),
                   F.count_if(added & F.col("is_attack")).alias("added_tp"),
                   F.count_if(added & ~F.col("is_attack")).alias("added_fp")).first()
    assert c["tp"] >= c["rule_tp"]
    # rule hits are kept as they are; what the model adds must be mostly right
    if c["added_tp"] + c["added_fp"]:
        assert c["added_tp"] / (c["added_tp"] + c["added_fp"]) >= 0.5


def test_first_scoring_uses_the_frame_of_its_training(spark, monkeypatch):
    """Where no model is saved yet, the features of all transactions are computed once for training and scoring."""
    made, features = [], jobs.rules.event_features
    monkeypatch.setattr(jobs.rules, "event_features", lambda *args, **kwargs: made.append(1) or features(*args, **kwargs))
    scored = jobs.attack_model_scores(spark, tables_dir("odd"))
    assert len(made) == 1 and scored.count() == jobs.transactions(spark, tables_dir("odd")).count()

"""The attack model: a random forest over trailing-minute features.

Rules catch the obvious bursts; the model scores borderline transactions from
the same features (frame volume, decline rate, distinct cards, low-value share,
amount, hour of day).  It is trained on the producer's labels, split by time so
that one burst never lands in both training and test data.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardwatch.functions.columns import MICROS_PER_MINUTE, unix_micros

FEATURES = ("window_count", "decline_rate", "distinct_cards", "low_share", "amount", "hour_of_day")
MISSING = -1.0  # stands for an unknown amount or rate; every real value is >= 0 or a refund
INPUTS = tuple(f"_x_{c}" for c in FEATURES)
TRAINING_PARTITIONS = 64  # fixed, because the forest draws its rows partition by partition


@dataclass(frozen=True)
class ForestSettings:
    num_trees: int = 60
    max_depth: int = 8
    seed: int = 42
    train_share: float = 0.7
    single_rows: int = 500_000  # with more training rows, rows that are alike are drawn together


def _prepared(features: DataFrame) -> DataFrame:
    return features.select("*", *[F.coalesce(F.col(c).cast("double"), F.lit(MISSING)).alias(x)
                                  for c, x in zip(FEATURES, INPUTS)])


def training_rows(features: DataFrame) -> DataFrame:
    """Labelled rows with a known frame and time."""
    return features.where(F.col("is_attack").isNotNull() & F.col("window_count").isNotNull()
                          & F.col("timestamp").isNotNull())


def split_time(rows: DataFrame, share: float = 0.7):
    """Smallest instant s with at least `share` of the rows strictly before it.

    With m = ceil(share * n), s is the m-th smallest timestamp plus one
    microsecond.  It is found without sorting all rows: counts per minute (one
    row per minute) locate the minute holding the m-th row, and only that
    minute's rows are ranked.
    """
    t = unix_micros("timestamp")
    per_minute = (rows.select(F.floor(t / MICROS_PER_MINUTE).alias("_m"))
                  .groupBy("_m").agg(F.count(F.lit(1)).alias("_n")))
    running = per_minute.select("_m", "_n", F.sum("_n").over(
        Window.orderBy("_m").rowsBetween(Window.unboundedPreceding, 0)).alias("_cum"))
    total = running.agg(F.max("_cum")).first()[0]
    if not total:
        return None
    m = -(-int(total * share * 1_000_000) // 1_000_000)
    m = max(1, min(int(total), m))
    hit = running.where(F.col("_cum") >= m).orderBy("_m").first()
    before = hit["_cum"] - hit["_n"]
    in_minute = rows.select(t.alias("_t")).where(F.floor(F.col("_t") / MICROS_PER_MINUTE) == hit["_m"])
    kth = (in_minute.select("_t", F.row_number().over(Window.orderBy("_t")).alias("_r"))
           .where(F.col("_r") == m - before).first()["_t"])
    return kth + 1


def _two_digits(column: str) -> Column:
    """The value rounded to two significant digits; zero, infinity and NaN as they are."""
    x = F.col(column)
    step = F.pow(F.lit(10.0), F.floor(F.log10(F.abs(x))) - 1)
    return F.when((x == 0) | F.isnan(x) | (F.abs(x) == float("inf")), x).otherwise(F.round(x / step) * step)


def weighted_rows(labelled: DataFrame, single_rows: int) -> DataFrame:
    """The model's inputs, _label and _weight, the number of training rows that a row stands for.

    A forest passes over its rows once for each level and tree, yet tells apart only 32 ranges of each input.  So in large
    tables, rows with the same label and the same inputs to two digits are counted first.  Each count is then dealt to rows
    of nearly equal weight, about single_rows in all and at least one for each count, so that every tree still draws its own.
    The weights add up to the number of training rows; none is left out.
    """
    columns = [*INPUTS, "_label"]
    total = labelled.count()
    if total <= single_rows:
        return labelled.select(*columns, F.lit(1.0).alias("_weight"))
    alike = labelled.select(*[_two_digits(c).alias(c) for c in INPUTS], "_label").groupBy(*columns).agg(F.count(F.lit(1)).alias("_n"))
    parts = F.ceil(F.col("_n") * single_rows / total).cast("int")
    dealt = alike.select(*columns, F.posexplode(F.array_repeat(F.col("_n") / parts, parts)).alias("_part", "_weight"))
    # The same rows in the same order give the same model.
    return dealt.repartition(TRAINING_PARTITIONS, *columns, "_part").sortWithinPartitions(*columns, "_part").drop("_part")


def fit_forest(train: DataFrame, settings: ForestSettings = ForestSettings()) -> PipelineModel:
    """Fit the random forest; the same seed and rows give the same model."""
    assembler = VectorAssembler(inputCols=list(INPUTS), outputCol="_features")
    forest = RandomForestClassifier(featuresCol="_features", labelCol="_label", weightCol="_weight", numTrees=settings.num_trees,
                                    maxDepth=settings.max_depth, seed=settings.seed,
                                    probabilityCol="_probability", rawPredictionCol="_raw",
                                    predictionCol="_prediction")
    labelled = _prepared(train).withColumn("_label", F.col("is_attack").cast("double"))
    rows = weighted_rows(labelled, settings.single_rows).persist()
    try:
        return Pipeline(stages=[assembler, forest]).fit(rows)
    finally:
        rows.unpersist()


def score(features: DataFrame, model: PipelineModel) -> DataFrame:
    """Add score, the predicted attack probability; NULL when the frame is unknown."""
    scored = model.transform(_prepared(features))
    # A model that has only seen genuine rows knows no second class.
    prob = F.coalesce(F.get(vector_to_array(F.col("_probability")), F.lit(1)), F.lit(0.0))
    keep = [c for c in features.columns]
    return scored.select(*keep, F.when(F.col("window_count").isNotNull(), prob).alias("score"))


def train_and_test(features: DataFrame, settings: ForestSettings = ForestSettings(),
                   model_path: str | None = None):
    """Split labelled rows by time, fit on the earlier part, score the later part.

    Returns (model, test rows scored, split instant in epoch microseconds).
    The model is saved to model_path when given.
    """
    rows = training_rows(features)
    cut = split_time(rows, settings.train_share)
    t = unix_micros("timestamp")
    train = rows.where(t < F.lit(cut))
    test = rows.where(t >= F.lit(cut))
    model = fit_forest(train, settings)
    if model_path:
        model.save(model_path)
    return model, score(test, model), cut


def hybrid_verdicts(scored: DataFrame, cutoff: float = 0.5) -> DataFrame:
    """Rules first (score 1.0 and their reasons), the model's score otherwise.

    scored must carry the rule columns is_fraud and reasons next to the model's
    score, i.e. both computed from one features frame.
    """
    rule_hit = F.col("is_fraud")
    model_score = F.coalesce(F.col("score"), F.lit(0.0))
    final = F.when(rule_hit, F.lit(1.0)).otherwise(model_score)
    reasons = F.when(rule_hit, F.col("reasons")).otherwise(
        F.when(model_score >= cutoff, F.array(F.lit("model"))).otherwise(F.array().cast("array<string>")))
    return scored.select("transaction_id", "timestamp", final.alias("score"),
                         (final >= cutoff).alias("is_fraud"), reasons.cast("array<string>").alias("reasons"))


def roc_area(scored: DataFrame) -> float | None:
    """Area under the ROC curve of score against is_attack; None unless there are rows of both classes.

    Rows are counted by score first, so that they are scored once and not for every pass of the evaluation.
    """
    counts = (scored.groupBy("score", F.col("is_attack").cast("double").alias("_label"))
              .agg(F.count(F.lit(1)).cast("double").alias("_rows")).persist())
    try:
        if counts.select("_label").distinct().count() < 2:
            return None
        evaluator = BinaryClassificationEvaluator(rawPredictionCol="score", labelCol="_label", weightCol="_rows",
                                                  metricName="areaUnderROC", numBins=0)
        return float(evaluator.evaluate(counts))
    finally:
        counts.unpersist()


def evaluation(test_scored: DataFrame, cutoff: float = 0.5) -> DataFrame:
    """test_rows, test_attacks, auc, precision and recall on the held-out rows."""
    spark = test_scored.sparkSession
    labelled = test_scored.select(F.col("score").alias("_s"),
                                  F.col("is_attack").cast("double").alias("_label"))
    flag = F.col("_s") >= cutoff
    truth = F.col("_label") == 1.0
    c = labelled.agg(F.count(F.lit(1)).alias("n"), F.count_if(truth).alias("p"),
                     F.count_if(flag & truth).alias("tp"), F.count_if(flag & ~truth).alias("fp")).first()
    auc = None
    if 0 < c["p"] < c["n"]:  # the ROC area is undefined without both classes
        auc = float(BinaryClassificationEvaluator(rawPredictionCol="_s", labelCol="_label",
                                                  metricName="areaUnderROC").evaluate(labelled))
    precision = c["tp"] / (c["tp"] + c["fp"]) if (c["tp"] + c["fp"]) else None
    recall = c["tp"] / c["p"] if c["p"] else None
    rows = [("test_rows", float(c["n"])), ("test_attacks", float(c["p"])), ("auc", auc),
            ("precision", precision), ("recall", recall)]
    return spark.createDataFrame(rows, "metric string, value double")

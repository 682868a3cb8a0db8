"""Overdue-risk models over the sparse feature tables.

Features stay sparse text on disk; models read them as 115 dense values (absent entries
0) through a map lookup in Spark, so no Python touches a row. Fitted models are Spark ML
pipelines saved to a folder and loaded by separate scoring jobs.
"""

from __future__ import annotations

from pyspark.ml import Estimator, Model, Pipeline, PipelineModel
from pyspark.ml.classification import GBTClassifier, RandomForestClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskweave.functions.arrays import binary_log_loss, threshold
from riskweave.operators.assemble import FEATURE_WIDTH, dense_features
from riskweave.operators.ranking import first_share_split, global_positions, md5_order_key
from riskweave.session import stored
from riskweave.sources.scores import write_scores
from riskweave.sources.sparse_text import read_sparse_text

# Two rounds of depth-2 trees at learning rate 0.1: the small boosted model of the job.
BOOST_ROUNDS = 2
BOOST_DEPTH = 2
BOOST_RATE = 0.1


def with_vector(df: DataFrame, features: str = "features", width: int = FEATURE_WIDTH) -> DataFrame:
    """Adds ``vector``: the sparse entries as a dense ML vector of ``width`` values."""
    return df.withColumn("vector", array_to_vector(dense_features(F.col(features), width)))


def boosted_trees(rounds: int = BOOST_ROUNDS, depth: int = BOOST_DEPTH) -> Pipeline:
    gbt = GBTClassifier(
        featuresCol="vector", labelCol="label", maxIter=rounds, maxDepth=depth, stepSize=BOOST_RATE, seed=7
    )
    return Pipeline(stages=[gbt])


def random_forest(trees: int = 50, depth: int = 5) -> Pipeline:
    rf = RandomForestClassifier(featuresCol="vector", labelCol="label", numTrees=trees, maxDepth=depth, seed=7)
    return Pipeline(stages=[rf])


def probability_of_one(scored: DataFrame, name: str = "probability") -> DataFrame:
    return scored.withColumn(name, vector_to_array("probability")[1])


def read_labelled_vectors(spark: SparkSession, path: str) -> DataFrame:
    """(label double, features, vector) from a labelled sparse text file."""
    return with_vector(read_sparse_text(spark, path).select(F.col("head").cast("double").alias("label"), "features"))


def fit_persisted(pipeline: Estimator, data: DataFrame) -> Model:
    """Fits on ``data`` held in memory (spilling to disk) for the iterative passes only."""
    data = data.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return pipeline.fit(data)
    finally:
        data.unpersist()


def train_boosted_trees(spark: SparkSession, lines_path: str, model_path: str) -> DataFrame:
    """Fits the boosted model on a labelled sparse file; returns (label, probability) per line."""
    data = read_labelled_vectors(spark, lines_path)
    model = fit_persisted(boosted_trees(), data)
    model.save(model_path)
    return probability_of_one(model.transform(data)).select("label", "probability")


def score_feature_rows(spark: SparkSession, rows: DataFrame, model_path: str, output: str | None = None) -> DataFrame:
    """(user_id, loan_ts, probability) for every feature row, with a saved model.

    With ``output``, its folder ``rows`` holds them as a table and ``lines`` as text.
    """
    model = PipelineModel.load(model_path)
    scored = probability_of_one(model.transform(with_vector(rows))).select("user_id", "loan_ts", "probability")
    if output:
        scored = stored(scored, f"{output}/rows")
        write_scores(scored, f"{output}/lines", score="probability")
    return scored


def baseline_split(rows: DataFrame, seed: int = 7) -> DataFrame:
    """Labelled rows with ``position`` by seeded MD5 order, ``split``, ``vector`` and a double label."""
    ordered = global_positions(
        rows, [md5_order_key(seed, "user_id"), F.col("loan_ts").asc_nulls_first(), F.col("label")]
    )
    return with_vector(first_share_split(ordered)).withColumn("label", F.col("label").cast("double"))


def train_baseline(
    rows: DataFrame, model_path: str, algorithm: str = "rf", seed: int = 7
) -> DataFrame:
    """Splits labelled feature rows by seeded MD5 order, fits rf or gbt on the train part.

    Returns every row with its split and the probability of label 1.
    """
    split = baseline_split(rows, seed)
    pipeline = random_forest() if algorithm == "rf" else boosted_trees()
    model = fit_persisted(pipeline, split.where(F.col("split") == "train"))
    model.save(model_path)
    return probability_of_one(model.transform(split)).select(
        "user_id", "loan_ts", F.col("label").cast("int").alias("label"), "split", "probability"
    )


def roundtrip_scores(spark: SparkSession, rows: DataFrame, lines_path: str, model_path: str) -> DataFrame:
    """Fits the boosted model, saves it, reloads it and scores ``rows`` with both."""
    data = read_labelled_vectors(spark, lines_path)
    model = fit_persisted(boosted_trees(), data)
    model.save(model_path)
    reloaded = PipelineModel.load(model_path)
    first = model.transform(with_vector(rows))
    first = probability_of_one(first, "score_before").drop("probability", "rawPrediction", "prediction")
    both = probability_of_one(reloaded.transform(first), "score_after")
    return both.select("user_id", "loan_ts", "label", "score_before", "score_after")


def threshold_scores(scores: DataFrame, t: float = 0.5) -> DataFrame:
    return scores.select("user_id", "score", threshold("score", t).alias("prediction"))


def evaluate_scores(scores: DataFrame, labels: DataFrame) -> DataFrame:
    """n, accuracy at 0.5 and clipped binary cross-entropy of scores against labels."""
    rows = labels.join(scores, "user_id", "inner")
    return rows.agg(
        F.count(F.lit(1)).alias("n"),
        F.avg((threshold("score") == F.col("label")).cast("double")).alias("accuracy"),
        F.avg(binary_log_loss("label", "score")).alias("log_loss"),
    )

"""Overdue probabilities that can be taken at face value.

Scores of tree ensembles put applicants in order but aren't probabilities. Isotonic regression on
loans that the classifier has not seen turns them into overdue rates without changing the order.
"""

from __future__ import annotations

from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskweave.plans.models import baseline_split, fit_persisted, probability_of_one, random_forest, with_vector
from riskweave.plans.risk_job import labelled_rows
from riskweave.session import stored
from riskweave.sources.scores import write_scores

_COLUMNS = "user_id string, loan_ts bigint, part string, label int, score double, probability double"


def calibrated_scores(rows: DataFrame, labels: DataFrame, output: str, seed: int = 7) -> DataFrame:
    """Scores and probabilities of the test split of the labelled rows ('calibration') and of users without a label ('scoring').

    ``output`` gets ``model``, ``calibration``, the result as ``rows``, and ``lines`` with the scoring
    rows' user ids and probabilities. Without both labels among the train rows, or without test rows,
    nothing can be learned: the result is empty and nothing is written.
    """
    split = baseline_split(labelled_rows(rows, labels), seed)
    train, held_out = (split.where(F.col("split") == x) for x in ("train", "test"))
    if train.select("label").distinct().count() < 2 or held_out.isEmpty():
        return rows.sparkSession.createDataFrame([], _COLUMNS)
    model = fit_persisted(random_forest(), train)
    model.save(f"{output}/model")
    unknown = with_vector(rows.join(labels, "user_id", "left_anti")).withColumn("label", F.lit(None).cast("double"))
    both = held_out.select("user_id", "loan_ts", F.lit("calibration").alias("part"), "label", "vector").union(
        unknown.select("user_id", "loan_ts", F.lit("scoring").alias("part"), "label", "vector")
    )
    scored = probability_of_one(model.transform(both), "score").select("user_id", "loan_ts", "part", "label", "score")
    scored = stored(scored, f"{output}/scores")
    isotonic = IsotonicRegression(featuresCol="score", labelCol="label", predictionCol="probability")
    calibration = isotonic.fit(scored.where("part = 'calibration'"))
    calibration.save(f"{output}/calibration")
    result = calibration.transform(scored).withColumn("label", F.col("label").cast("int"))
    result = stored(result.select("user_id", "loan_ts", "part", "label", "score", "probability"), f"{output}/rows")
    write_scores(result.where("part = 'scoring'"), f"{output}/lines", score="probability")
    return result

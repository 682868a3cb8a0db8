"""Choosing an overdue model and testing it on later loans."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.ml import Pipeline
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskweave.operators.ranking import global_positions
from riskweave.plans.models import baseline_split, boosted_trees, fit_persisted, probability_of_one, random_forest, with_vector

# One in so many train rows is kept out of the fits to judge the candidates.
VALIDATION_EVERY = 4
BANDS = 10


def candidates() -> list[tuple[str, str, Pipeline]]:
    """(algorithm, parameters, pipeline) of every setting that is tried."""
    forests = [("rf", f"trees={t} depth={d}", random_forest(t, d)) for t, d in ((20, 4), (50, 6))]
    boosted = [("gbdt", f"rounds={r} depth={d}", boosted_trees(r, d)) for r, d in ((2, 2), (10, 3))]
    return forests + boosted


def binary_label(rows: DataFrame) -> DataFrame:
    """``label`` marked as having two classes, also where the rows hold only one of them."""
    return rows.withMetadata("label", {"ml_attr": {"type": "nominal", "vals": ["0", "1"]}})


def area_under_roc(scored: DataFrame) -> float | None:
    """Exact area under the ROC curve; null where a label is missing."""
    if scored.select("label").distinct().count() < 2:
        return None
    return BinaryClassificationEvaluator(rawPredictionCol="probability", numBins=0).evaluate(scored)


def grid_search(rows: DataFrame, model_path: str, seed: int = 7) -> DataFrame:
    """Judges every candidate on the same kept-out train rows; saves the best, fitted on all of them.

    Test rows only judge the chosen model. Without train rows there is no model, and all areas are null.
    """
    tried = candidates()
    data = binary_label(baseline_split(rows, seed)).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        train, test = data.where("split = 'train'"), data.where("split = 'test'")
        kept_out = F.col("position") % VALIDATION_EVERY == 0
        fit_rows = train.where(~kept_out)
        areas = [None] * len(tried)
        if not fit_rows.isEmpty():
            areas = [area_under_roc(p.fit(fit_rows).transform(train.where(kept_out))) for _, _, p in tried]
        best = max(range(len(tried)), key=lambda i: -1.0 if areas[i] is None else areas[i])
        test_area = None
        if not train.isEmpty():
            model = tried[best][2].fit(train)
            model.save(model_path)
            test_area = area_under_roc(model.transform(test))
    finally:
        data.unpersist()
    return rows.sparkSession.createDataFrame(
        [(a, p, areas[i], i == best, test_area if i == best else None) for i, (a, p, _) in enumerate(tried)],
        "algorithm string, parameters string, validation_auc double, best boolean, test_auc double",
    )


def backtest(rows: DataFrame, model_path: str) -> DataFrame:
    """Trains on the earlier three quarters of the loans and reports the later ones in ten risk bands.

    Loans of the same time as the last training loan are training loans too. With fewer than four
    loans, or none later, the result is empty and no model is saved.
    """
    ordered = global_positions(rows.where("loan_ts is not null"), [F.col("loan_ts"), F.col("user_id"), F.col("label")])
    place = ordered.count() // 4 * 3
    last = ordered.where(F.col("position") == place).select("loan_ts").first()
    until = last.loan_ts if last else None
    later = ordered.where(F.col("loan_ts") > F.lit(until).cast("long")).drop("position")
    n_later = later.count()
    if n_later:
        train = with_vector(ordered.where(F.col("loan_ts") <= until)).withColumn("label", F.col("label").cast("double"))
        model = fit_persisted(random_forest(), binary_label(train))
        model.save(model_path)
        later = probability_of_one(model.transform(with_vector(later)))
    else:
        later = later.withColumn("probability", F.lit(0.0))
    ranked = global_positions(
        later.select("user_id", "loan_ts", "label", "probability"),
        [F.col("probability").desc(), F.col("user_id"), F.col("loan_ts"), F.col("label")],
    )
    # The first bands take one row more where the rows do not divide by ten.
    size, larger = divmod(n_later, BANDS)
    in_larger = larger * (size + 1)
    band = F.when(F.col("position") <= in_larger, F.ceil(F.col("position") / (size + 1))).otherwise(
        larger + F.ceil((F.col("position") - in_larger) / max(size, 1))
    )
    return ranked.groupBy(band.cast("int").alias("band")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("label") == 1).alias("overdue"),
        F.avg((F.col("label") == 1).cast("int")).alias("overdue_rate"),
        F.min("probability").alias("min_probability"),
        F.max("probability").alias("max_probability"),
    )

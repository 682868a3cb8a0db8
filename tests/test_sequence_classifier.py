"""The sequence classifier's terms are counted before its settings are tried."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression

from riskweave.plans import sequence_job


def test_only_the_regression_is_fitted_for_every_setting(spark):
    assert isinstance(sequence_job.sequence_classifier().getEstimator(), LogisticRegression)
    rows = spark.createDataFrame([([0, 3, 4, 3],)], "ids array<int>")
    counted = sequence_job.term_counts().transform(rows).first().features
    assert sum(counted.values) == 6  # three ids, two pairs and one triple; padding doesn't count

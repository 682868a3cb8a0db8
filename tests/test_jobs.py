"""Job-level properties: restart safety, model laws and prediction shapes at sf0.01."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from riskweave import jobs
from riskweave.plans import models, risk_job
from riskweave.session import scratch_path
from tests.compare import assert_same_rows


@pytest.fixture(scope="module")
def base(data_root):
    return os.path.join(data_root, "sf0.01")


def _files(root):
    return sorted(
        os.path.relpath(os.path.join(d, f), root) for d, _, fs in os.walk(root) for f in fs if not f.startswith(".")
    )


def test_restart_after_stopped_attempt_equals_one_run(spark, base, monkeypatch):
    out = scratch_path(spark, "restart").replace("file:", "")
    # What a killed attempt leaves: a partial stage beside the output.
    os.makedirs(f"{out}-attempt-killed/rows/_temporary/0")
    with open(f"{out}-attempt-killed/rows/_temporary/0/part-00000.parquet", "w") as fh:
        fh.write("partial")

    def stop_halfway(rows, path, head):
        rows.limit(3).select("user_id").write.text(path)
        raise InterruptedError

    with monkeypatch.context() as stopped, pytest.raises(InterruptedError):
        stopped.setattr(risk_job, "write_sparse_text", stop_halfway)
        jobs.risk_features_restart(spark, base, out)
    assert os.path.exists(f"{out}/rows/_SUCCESS") and not os.path.exists(f"{out}/lines")
    assert [f for f in os.listdir(os.path.dirname(out)) if f.startswith(os.path.basename(out) + "-attempt")] == [
        os.path.basename(out) + "-attempt-killed"
    ]
    first = jobs.risk_features_restart(spark, base, out).collect()
    expected = jobs.assemble_features(spark, base).collect()
    assert_same_rows(first, expected)
    assert not any("_temporary" in f for f in _files(out))
    lines = spark.read.text(f"{out}/lines").count()
    assert lines == len(expected)
    before = _files(out)
    again = jobs.risk_features_restart(spark, base, out).collect()
    assert _files(out) == before
    assert_same_rows(again, expected)
    with pytest.raises(ValueError):
        risk_job.run_feature_job(spark, base, out, mode="train", resume=True)


def test_training_lines_parse_back(spark, base):
    result = risk_job.run_feature_job(spark, base, scratch_path(spark, "train"), mode="train")
    scanned = models.read_labelled_vectors(spark, result.lines_path)
    got = [(r.label, [tuple(e) for e in r.features]) for r in scanned.collect()]
    want = [(float(r.label), [tuple(e) for e in r.features]) for r in result.rows.collect()]
    assert sorted(got) == sorted(want)
    assert result.n_rows == len(want)


def test_boosted_trees_laws(spark, base):
    scored = jobs.boosted_tree_training(spark, base).collect()
    probs = [r.probability for r in scored]
    assert all(0 < p < 1 for p in probs)
    assert len(set(probs)) <= 16


def test_model_roundtrip_scores_equal(spark, base):
    rows = jobs.model_roundtrip(spark, base).collect()
    assert rows and all(r.score_before == r.score_after for r in rows)


def test_baseline_split_and_probabilities(spark, base):
    rows = jobs.baseline_training(spark, base).collect()
    n = len(rows)
    assert sum(r.split == "train" for r in rows) == 3 * (n // 4)
    assert all(0.0 <= r.probability <= 1.0 for r in rows)


def test_sequence_scoring_covers_model_inputs(spark, base):
    scored = jobs.sequence_batch_scoring(spark, base)
    keys = {r.user_id for r in scored.collect()}
    inputs = {r.user_id for r in jobs.sequence_model_inputs(spark, base).collect()}
    assert keys == inputs
    assert scored.where((F.col("score") < 0) | (F.col("score") > 1)).count() == 0


def test_sequence_classifier_splits(spark, base):
    rows = {r.split: r for r in jobs.sequence_classifier_training(spark, base).collect()}
    n = rows["train"].rows + rows["test"].rows
    assert rows["train"].rows == 3 * (n // 4)
    assert 0 <= rows["test"].accuracy <= 1


def test_image_classifier_probabilities(spark, base):
    rows = jobs.image_classifier_training(spark, base).collect()
    for r in rows:
        assert len(r.probabilities) == 10 and abs(sum(r.probabilities) - 1) < 1e-6
        assert r.prediction == r.probabilities.index(max(r.probabilities))


def test_image_scoring_covers_decodable_files(spark, base):
    scored = {r.path for r in jobs.image_batch_scoring(spark, base).collect()}
    assert scored == {r.path for r in jobs.scan_images(spark, base).collect()}


def test_token_embeddings_cover_frequent_tokens(spark, base):
    vectors = jobs.token_embeddings(spark, base).collect()
    tokens = [r.token for r in vectors]
    assert sorted(tokens) == sorted(r.token for r in jobs.frequency_vocabulary(spark, base).collect())
    assert all(len(r.vector) == 100 for r in vectors)


def test_image_dataset_split_is_complete(spark, base):
    rows = jobs.image_dataset(spark, base).collect()
    assert len({r.path for r in rows}) == len(rows)
    assert sum(r.split == "train" for r in rows) == 3 * (len(rows) // 4)

"""The patch classifier learns shapes wherever they stand."""

from __future__ import annotations

import numpy as np

from riskweave.plans import image_job, patch_classifier
from riskweave.session import scratch_path


def shape_image(rng, kind: int) -> list[int]:
    """A bright cross (0) or ring (1) of 9 by 9 pixels at a random place on a dark, noisy ground."""
    image = rng.integers(20, 60, (32, 32, 3))
    y, x = rng.integers(0, 23, 2)
    shape = np.zeros((9, 9), dtype=bool)
    if kind == 0:
        shape[3:6], shape[:, 3:6] = True, True
    else:
        shape[:], shape[2:7, 2:7] = True, False
    image[y : y + 9, x : x + 9][shape] += 150
    return image.ravel().tolist()


def accuracy(predictions) -> float:
    rows = predictions.collect()
    return sum(r.prediction == r.sales_class for r in rows) / len(rows)


def test_learns_shapes_at_shifted_places(spark):
    rng = np.random.default_rng(11)
    rows = [(f"image-{i}", i % 2, "train" if i < 300 else "test", shape_image(rng, i % 2)) for i in range(400)]
    dataset = spark.createDataFrame(rows, "path string, sales_class int, split string, pixels array<int>").repartition(8).persist()
    path = scratch_path(spark, "patches")
    predictions = patch_classifier.train_patch_classifier(dataset, path)
    by_patches = accuracy(predictions)
    by_pixels = accuracy(image_job.train_image_classifier(dataset, scratch_path(spark, "pixels"))[0])
    assert by_patches >= 0.95
    assert by_patches >= by_pixels + 0.1
    scored = patch_classifier.score_by_patches(spark, dataset.where("split = 'test'"), path)
    assert {(r.path, r.prediction) for r in scored.collect()} == {(r.path, r.prediction) for r in predictions.collect()}
    dataset.unpersist()


def test_description_of_a_plain_image_has_no_place():
    centres = np.eye(4, patch_classifier.PATCH**2 * 3)
    values = patch_classifier.describe(np.full(32 * 32 * 3, 128), centres)
    assert len(values) == 5 * 4 + 3
    np.testing.assert_allclose(values, [0] * 20 + [0.5] * 3)

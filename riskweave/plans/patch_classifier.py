"""Image classes from learned patches: what an image shows counts, not where it shows it.

A dictionary of small patches is learned from the training images by k-means. An image is then
described by how strongly each dictionary patch responds anywhere in it and on average in each
quarter, with its mean colour, and a multinomial logistic regression reads that description. A shape
that moves by some pixels keeps its description, which a model of single pixels can't offer.

Every training image gives the same number of patches, busy places being likelier. The dictionary
has a fixed size, so it travels with the tasks that describe images.
"""

from __future__ import annotations

from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.ml import PipelineModel
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskweave.operators.images import CHANNELS, SIZE
from riskweave.plans.image_job import image_classifier, predict_classes
from riskweave.plans.models import fit_persisted
from riskweave.session import stored

PATCH = 6
DICTIONARY = 64
PATCHES_PER_IMAGE = 20
_PLACES = SIZE - PATCH + 1
_FLAT = 10.0  # added to a patch's contrast, so that noise in flat places stays small


def image_patches(pixels: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All patches of one 32 by 32 image, row by row, each with mean 0 and evened contrast; and the contrasts."""
    image = np.asarray(pixels, dtype=float).reshape(SIZE, SIZE, CHANNELS)
    windows = np.lib.stride_tricks.sliding_window_view(image, (PATCH, PATCH), axis=(0, 1))
    patches = windows.reshape(_PLACES * _PLACES, -1)
    patches = patches - patches.mean(axis=1, keepdims=True)
    contrast = patches.std(axis=1)
    return patches / (contrast + _FLAT)[:, None], contrast


def _drawn_patches(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for frame in frames:
        for path, pixels in zip(frame["path"], frame["pixels"]):
            patches, contrast = image_patches(pixels)
            weight = contrast + 1e-3
            drawn = np.random.default_rng(crc32(path.encode())).choice(len(patches), PATCHES_PER_IMAGE, False, weight / weight.sum())
            yield pd.DataFrame({"patch": list(patches[drawn])})


def learn_patches(train: DataFrame, size: int = DICTIONARY, seed: int = 8) -> np.ndarray:
    """The dictionary: up to ``size`` centres of patches drawn from every image of ``train`` (``path, pixels``)."""
    drawn = train.select("path", "pixels").mapInPandas(_drawn_patches, "patch array<double>")
    model = fit_persisted(KMeans(k=size, seed=seed, maxIter=20), drawn.select(array_to_vector("patch").alias("features")))
    return np.array(model.clusterCenters())


def describe(pixels: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Response of each dictionary patch: the strongest of all places, then the mean of each quarter; mean colour.

    A patch responds where it is nearer than the dictionary is on average.
    """
    patches, _ = image_patches(pixels)
    squares = (patches**2).sum(axis=1)[:, None] - 2 * patches @ centres.T + (centres**2).sum(axis=1)
    distance = np.sqrt(np.maximum(squares, 0))
    response = np.maximum(distance.mean(axis=1, keepdims=True) - distance, 0).reshape(_PLACES, _PLACES, -1)
    half = _PLACES // 2
    quarters = [response[rows, columns].mean(axis=(0, 1)) for rows in (slice(half), slice(half, None)) for columns in (slice(half), slice(half, None))]
    colour = np.asarray(pixels, dtype=float).reshape(-1, CHANNELS).mean(axis=0) / 256
    return np.concatenate([response.max(axis=(0, 1)), *quarters, colour])


def described(images: DataFrame, centres: np.ndarray) -> DataFrame:
    """``images`` with the description of ``pixels`` as ``values``."""

    @F.pandas_udf("array<double>")
    def values(pixels: pd.Series) -> pd.Series:
        return pixels.map(lambda p: describe(p, centres))

    return images.withColumn("values", values("pixels"))


def train_patch_classifier(dataset: DataFrame, model_path: str) -> DataFrame:
    """Fits on the train rows of ``dataset`` (``path, pixels, sales_class, split``); returns test predictions.

    ``model_path`` gets the classifier (``model``) and its dictionary (``patches``).
    """
    spark = dataset.sparkSession
    train = dataset.where("split = 'train'")
    centres = learn_patches(train)
    stored(spark.createDataFrame([(i, c.tolist()) for i, c in enumerate(centres)], "id int, patch array<double>"), f"{model_path}/patches")
    labelled = described(train, centres).select(array_to_vector("values").alias("features"), F.col("sales_class").cast("double"))
    model = fit_persisted(image_classifier(), labelled)
    model.save(f"{model_path}/model")
    test = described(dataset.where("split = 'test'"), centres)
    return predict_classes(model, test).select("path", "sales_class", "probabilities", "prediction")


def score_by_patches(spark: SparkSession, images: DataFrame, model_path: str) -> DataFrame:
    """(path, prediction, confidence) of resized ``images`` by the classifier saved in ``model_path``."""
    rows = spark.read.parquet(f"{model_path}/patches").orderBy("id").collect()
    values = described(images, np.array([row.patch for row in rows]))
    return predict_classes(PipelineModel.load(f"{model_path}/model"), values).select("path", "prediction", "confidence")

"""Product-image jobs: labelled 32x32 datasets, classifier training and batch scoring.

The crawl gives listings (sales per image name) and image files. Preparation decodes and
resizes every image, joins the log-binned sales class, and splits the rows by a seeded
MD5 order into train (first three quarters) and test. Training centres pixels on the train
mean image, fits a 10-class classifier and saves the model with the mean image beside it;
scoring applies that same mean, never raw pixels.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskweave.functions.arrays import one_hot, top_class
from riskweave.plans.models import fit_persisted
from riskweave.operators.images import (
    N_CLASSES,
    apply_mean,
    dedupe_listing_labels,
    log_bin_labels,
    mean_image,
    resize_images,
    resize_pixels,
)
from riskweave.operators.ranking import first_share_split, global_positions, md5_order_key
from riskweave.session import stored
from riskweave.sources.images import decode_image, file_name, scan_images
from riskweave.sources.listings import scan_listing_json
from riskweave.sources.scores import write_class_scores

SPLIT_SEED = 8


def sales_classes(listing_lines: DataFrame) -> DataFrame:
    """(image_name, view_sales, sales_class) from raw listing lines."""
    return log_bin_labels(dedupe_listing_labels(scan_listing_json(listing_lines)))


def labelled_images(listing_lines: DataFrame, image_files: DataFrame) -> DataFrame:
    """Resized images that have a sales class; only those are decoded."""
    classes = sales_classes(listing_lines).select("image_name", "sales_class")
    files = image_files.withColumn("image_name", file_name("path")).join(classes, "image_name")
    return resize_images(scan_images(files, ("sales_class",)), keep=("sales_class",))


def images_to_recrawl(listing_lines: DataFrame, image_files: DataFrame) -> DataFrame:
    """(image_name, view_sales, reason) of listed images without a decodable file.

    The reason is 'missing' where no file has the name and 'unreadable' where none of them decodes.
    Only files that a listing names are decoded.
    """
    listed = dedupe_listing_labels(scan_listing_json(listing_lines))
    files = image_files.select(file_name("path").alias("image_name"), "content").join(listed.select("image_name"), "image_name")
    decoded = files.select("image_name", decode_image("content").alias("img"))
    readable = decoded.groupBy("image_name").agg(F.max(F.col("img.pixels").isNotNull()).alias("readable"))
    reason = F.when(F.col("readable").isNull(), "missing").otherwise("unreadable")
    return listed.join(readable, "image_name", "left").where("readable is null or not readable").select(
        "image_name", "view_sales", reason.alias("reason")
    )


def scan_image_folders(image_files: DataFrame, output: str) -> DataFrame:
    """Every decodable file's size and its pixels at 32 by 32.

    ``output/decoded=true`` holds these rows, ``output/decoded=false`` the paths of the other files.
    """
    images = image_files.select("path", file_name("path").alias("file_name"), decode_image("content").alias("img"))
    decoded = F.col("img.pixels").isNotNull()
    pixels = resize_pixels(*[F.col(f"img.{c}") for c in ("pixels", "height", "width", "channels")])
    rows = images.select("path", "file_name", "img.height", "img.width", F.when(decoded, pixels).alias("pixels"), decoded.alias("decoded"))
    rows.write.partitionBy("decoded").parquet(output)
    return image_files.sparkSession.read.schema(rows.schema).parquet(output).where("decoded").drop("decoded")


def split_images(labelled: DataFrame, seed: int = SPLIT_SEED) -> DataFrame:
    """Adds ``split``: by MD5 of '<seed>:<path>' (ties by path, then ``row``), first 3/4 train.

    Only these three columns are sorted. Every image then compares itself with the last train row.
    """
    place = F.struct(md5_order_key(seed, "path").alias("key"), "path", "row")
    split = first_share_split(global_positions(labelled.select(place.alias("place")), [F.col("place")]))
    last = split.where("split = 'train'").agg(F.max("place").alias("last"))
    in_train = F.coalesce(place <= F.col("last"), F.lit(False))
    rows = labelled.crossJoin(F.broadcast(last)).withColumn("split", F.when(in_train, "train").otherwise("test"))
    return rows.select("path", "file_name", "sales_class", "split", "pixels")


def image_dataset(
    spark: SparkSession, listing_lines: DataFrame, image_files: DataFrame, output: str, seed: int = SPLIT_SEED
) -> DataFrame:
    """Writes ``output/train`` and ``output/test`` tables; returns both, with ``split``.

    ``output/images`` holds the decoded images as they were before the split.
    """
    labelled = labelled_images(listing_lines, image_files).withColumn("row", F.monotonically_increasing_id())
    rows = split_images(stored(labelled, f"{output}/images"), seed)
    parts = [
        stored(rows.where(F.col("split") == part).drop("split"), f"{output}/{part}").withColumn("split", F.lit(part))
        for part in ("train", "test")
    ]
    return parts[0].unionByName(parts[1]).select("path", "file_name", "sales_class", "split", "pixels")


def normalized_images(dataset: DataFrame, mean_path: str | None = None) -> tuple[DataFrame, DataFrame]:
    """(rows with ``values``, mean image) with the mean taken over the train rows only.

    Without any train row, as in a very small crawl, all rows give the mean.
    """
    train = dataset.where(F.col("split") == "train")
    mean = mean_image(dataset if train.isEmpty() else train)
    if mean_path:
        mean = stored(mean, mean_path)
    return apply_mean(dataset, mean), mean


def model_inputs(dataset: DataFrame, mean_path: str | None = None) -> DataFrame:
    rows, _ = normalized_images(dataset, mean_path)
    return rows.select("path", "split", "sales_class", "values", one_hot("sales_class", N_CLASSES).alias("one_hot"))


@dataclass
class ImageModel:
    model: PipelineModel
    mean: DataFrame


def image_classifier(max_iter: int = 100, reg: float = 0.01) -> Pipeline:
    """Multinomial logistic regression over the 3,072 normalised pixel values."""
    lr = LogisticRegression(
        featuresCol="features", labelCol="sales_class", family="multinomial", maxIter=max_iter, regParam=reg
    )
    return Pipeline(stages=[lr])


def _features(df: DataFrame) -> DataFrame:
    return df.withColumn("features", array_to_vector("values"))


def train_image_classifier(
    dataset: DataFrame, model_path: str, train_extra: DataFrame | None = None
) -> tuple[DataFrame, ImageModel]:
    """Fits on train rows (plus optional augmented copies); returns test predictions.

    The model is saved at ``model_path/model`` and the training mean image at
    ``model_path/mean``.
    """
    rows = model_inputs(dataset, f"{model_path}/mean")
    train = rows.where(F.col("split") == "train").select("values", F.col("sales_class").cast("double"))
    if train_extra is not None:
        train = train.unionByName(train_extra.select("values", F.col("sales_class").cast("double")))
    model = fit_persisted(image_classifier(), _features(train))
    model.save(f"{model_path}/model")
    spark = dataset.sparkSession
    mean = spark.read.parquet(f"{model_path}/mean")
    test = rows.where(F.col("split") == "test")
    return predict_classes(model, test).select("path", "sales_class", "probabilities", "prediction"), ImageModel(
        model, mean
    )


def predict_classes(model: PipelineModel, rows: DataFrame) -> DataFrame:
    scored = model.transform(_features(rows))
    # Classes above the largest one in training have no value of their own: probability 0.
    known = vector_to_array("probability")
    probs = F.concat(known, F.array_repeat(F.lit(0.0), F.lit(N_CLASSES) - F.size(known)))
    out = scored.select(*[c for c in rows.columns if c != "features"], probs.alias("probabilities"))
    pred, conf = top_class("probabilities")
    return out.withColumn("prediction", pred).withColumn("confidence", conf)


def load_image_model(spark: SparkSession, model_path: str) -> ImageModel:
    return ImageModel(PipelineModel.load(f"{model_path}/model"), spark.read.parquet(f"{model_path}/mean"))


def score_images(spark: SparkSession, image_files: DataFrame, model_path: str, output: str | None = None) -> DataFrame:
    """(path, prediction, confidence) for every decodable image, normalised with the saved mean.

    With ``output``, its folder ``rows`` holds them as a table and ``lines`` as text.
    """
    saved = load_image_model(spark, model_path)
    resized = resize_images(scan_images(image_files))
    rows = apply_mean(resized, saved.mean)
    scored = predict_classes(saved.model, rows).select("path", "prediction", "confidence")
    if output:
        scored = stored(scored, f"{output}/rows")
        write_class_scores(scored, f"{output}/lines")
    return scored

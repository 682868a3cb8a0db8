"""Score text files: ``id,score`` lines, one format for every line."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def write_scores(scores: DataFrame, path: str, key: str = "user_id", score: str = "score", sep: str = ",") -> None:
    """One ``key<sep>score`` line per row, in the new folder ``path``."""
    scores.select(F.concat(F.col(key).cast("string"), F.lit(sep), F.col(score).cast("string")).alias("value")).write.text(path)


def read_scores(spark: SparkSession, path: str, key: str = "user_id", score: str = "score", sep: str = ",") -> DataFrame:
    fields = F.split(F.col("value"), sep)
    return spark.read.text(path).select(
        F.element_at(fields, 1).alias(key), F.element_at(fields, 2).cast("double").alias(score)
    )


def write_class_scores(rows: DataFrame, path: str, key: str = "path") -> None:
    """``key<TAB>class<TAB>confidence`` lines for multi-class predictions."""
    rows.select(
        F.concat_ws("\t", F.col(key), F.col("prediction").cast("string"), F.col("confidence").cast("string")).alias(
            "value"
        )
    ).write.text(path)

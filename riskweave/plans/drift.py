"""How far the users to be scored differ from those the model learned from, feature by feature."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskweave.operators.assemble import feature_indices
from riskweave.operators.ranking import running_totals

DECIMALS = 6


def population_drift(rows: DataFrame, labels: DataFrame) -> DataFrame:
    """Mean of every feature among labelled and unlabelled users, and the distance between both.

    The distance is the largest gap between the two cumulative distributions (Kolmogorov-Smirnov)
    of the values rounded to six decimals. Rows are counted per distinct value first; absent
    entries are zeros and are counted without being made. An empty population gives nulls.
    """
    known = labels.select("user_id").distinct().withColumn("_labelled", F.lit(True))
    tagged = rows.join(known, "user_id", "left").select(F.col("_labelled").isNotNull().alias("labelled"), "features")
    sizes = tagged.agg(F.count_if("labelled").alias("n_l"), F.count_if(~F.col("labelled")).alias("n_u"))

    entry = tagged.select("labelled", F.explode("features").alias("e")).select("labelled", "e.index", "e.value")
    counts = entry.groupBy("index", F.round("value", DECIMALS).alias("x")).agg(
        F.count_if("labelled").alias("c_l"),
        F.count_if(~F.col("labelled")).alias("c_u"),
        F.sum(F.when(F.col("labelled"), F.col("value")).otherwise(0.0)).alias("s_l"),
        F.sum(F.when(F.col("labelled"), 0.0).otherwise(F.col("value"))).alias("s_u"),
    ).checkpoint()
    totals = counts.groupBy("index").agg(*[F.sum(c).alias(c) for c in ("c_l", "c_u", "s_l", "s_u")])
    indices = rows.sparkSession.createDataFrame([(i,) for i in feature_indices()], "index int")
    features = indices.join(totals, "index", "left").fillna(0).crossJoin(F.broadcast(sizes)).checkpoint()

    absent = features.select("index", F.lit(0.0).alias("x"), (F.col("n_l") - F.col("c_l")).alias("c_l"), (F.col("n_u") - F.col("c_u")).alias("c_u"))
    values = counts.select("index", "x", "c_l", "c_u").unionByName(absent).groupBy("index", "x").agg(F.sum("c_l").alias("c_l"), F.sum("c_u").alias("c_u"))
    below = running_totals(values, "index", "x", ["c_l", "c_u"]).join(F.broadcast(features.select("index", "n_l", "n_u")), "index")
    gap = F.abs(F.try_divide("c_l", "n_l") - F.try_divide("c_u", "n_u"))
    distance = below.groupBy("index").agg(F.max(gap).alias("distance"))
    return features.join(distance, "index", "left").select(
        "index",
        F.try_divide("s_l", "n_l").alias("labelled_mean"),
        F.try_divide("s_u", "n_u").alias("unlabelled_mean"),
        "distance",
    )

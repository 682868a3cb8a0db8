"""How well each feature alone separates overdue from repaid loans."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskweave.operators.ranking import running_totals
from riskweave.plans.drift import DECIMALS


def overdue_signal(rows: DataFrame) -> DataFrame:
    """``index, nonzero_rows, auc`` for every feature that occurs in ``rows`` (``label``, ``features``).

    The area under the ROC curve is the share of pairs of an overdue and a repaid loan in which the
    overdue one has the larger value, ties counting half. Rows are counted per distinct value of a
    feature, so each value meets the running count below it and no pair is ever made. Absent entries
    are zeros and are counted without being made.
    """
    sizes = rows.agg(F.count_if(F.col("label") == 1).alias("n_1"), F.count_if(F.col("label") == 0).alias("n_0"))
    entries = rows.select("label", F.inline("features"))
    counts = [F.count_if(F.col("label") == x).alias(f"c_{x}") for x in (1, 0)]
    met = entries.groupBy("index", F.round("value", DECIMALS).alias("x")).agg(*counts).checkpoint()
    absent = met.groupBy("index").agg(F.sum("c_1").alias("s_1"), F.sum("c_0").alias("s_0")).crossJoin(F.broadcast(sizes)).select(
        "index", F.lit(0.0).alias("x"), (F.col("n_1") - F.col("s_1")).alias("c_1"), (F.col("n_0") - F.col("s_0")).alias("c_0")
    )
    values = met.unionByName(absent).groupBy("index", "x").agg(F.sum("c_1").alias("c_1"), F.sum("c_0").alias("c_0"))
    below = running_totals(values.withColumn("upto", F.col("c_0")), "index", "x", ["upto"])
    won = F.sum(F.col("c_1") * (F.col("upto") - F.col("c_0") / 2))
    summed = below.groupBy("index").agg(
        F.sum(F.when(F.col("x") != 0, F.col("c_1") + F.col("c_0")).otherwise(0)).alias("nonzero_rows"), won.alias("won")
    )
    pairs = F.col("n_1").cast("double") * F.col("n_0")
    return summed.crossJoin(F.broadcast(sizes)).select(F.col("index").cast("int").alias("index"), "nonzero_rows", F.try_divide("won", pairs).alias("auc"))

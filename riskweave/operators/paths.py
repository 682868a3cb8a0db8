"""What browsing behaviours have to do with each other: paths that users took, and shared surroundings."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskweave.operators.ranking import running_totals, tasks_for
from riskweave.operators.sequences import MIN_COUNT, events_of, order_key, token_column
from riskweave.sources.risk_tables import BEHAVIOR_CODES

REACH = 5  # places of a sequence that count as surroundings
_PIECE = 10_000  # places that are looked at together


def overdue_paths(browse: DataFrame, labels: DataFrame) -> DataFrame:
    """Per ordered pair of behaviours: labelled users who took it, those overdue among them, and their share.

    A user took a path when the first behaviour's earliest event is older than the later one's latest.
    That needs two times per user and behaviour, whatever the number of events. Each task adds up
    the paths of its users in one table of all pairs of codes. Unknown times have no order.
    """
    times = events_of(browse.where("ts > 0"), labels).groupBy("user_id", "behavior").agg(F.min("ts").alias("first"), F.max("ts").alias("last"))
    users = times.groupBy("user_id").agg(F.collect_list(F.struct("behavior", "first", "last")).alias("met"))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        paths = np.zeros((2, BEHAVIOR_CODES, BEHAVIOR_CODES), np.int64)
        for batch in batches:
            met = batch.column("met")
            behavior, first, last = (x.to_numpy() for x in met.flatten().flatten())
            edges = np.cumsum([0, *met.value_lengths().to_pylist()])
            for i, label in enumerate(batch.column("label").to_pylist()):
                mine = slice(edges[i], edges[i + 1])
                paths[label][np.ix_(behavior[mine], behavior[mine])] += first[mine, None] < last[None, mine]
        one, other = np.nonzero(paths.sum(0))
        columns = [one.astype(np.int32), other.astype(np.int32), paths.sum(0)[one, other], paths[1][one, other]]
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["first_behavior", "later_behavior", "users", "overdue_users"])

    counted = users.join(labels, "user_id").select("label", "met").mapInArrow(
        count, "first_behavior int, later_behavior int, users long, overdue_users long"
    )
    summed = counted.groupBy("first_behavior", "later_behavior").agg(F.sum("users").alias("users"), F.sum("overdue_users").alias("overdue_users"))
    return summed.withColumn("overdue_rate", F.col("overdue_users") / F.col("users"))


def neighbour_counts(browse: DataFrame, reach: int = REACH) -> DataFrame:
    """``a, b, n``: how often behaviour ``b`` stands within ``reach`` places of ``a``, on either side, in a user's sequence.

    Codes seen less than five times are left out first. A long sequence is cut into pieces that
    begin with the last places of the one before, so it is never in one task.
    """
    tasks = tasks_for(browse)
    kept = browse.groupBy("behavior").agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") >= MIN_COUNT).select("behavior")
    runs = browse.join(F.broadcast(kept), "behavior").groupBy(
        "user_id", F.struct(order_key().alias("ord"), token_column().alias("token"), "behavior").alias("place")
    ).agg(F.count(F.lit(1)).alias("n"))
    placed = running_totals(runs.withColumn("upto", F.col("n")), "user_id", "place", ["upto"], tasks)
    at = F.explode(F.sequence(F.col("upto") - F.col("n"), F.col("upto") - 1)).alias("at")
    events = placed.select("user_id", F.col("place.behavior").alias("b"), at)
    pieces = F.array_distinct(F.array(F.floor(F.col("at") / _PIECE), F.floor((F.col("at") + reach) / _PIECE)))
    cut = events.select("user_id", "b", "at", F.explode(pieces).alias("piece")).repartition(tasks, "user_id", "piece")
    before = [F.lag("b", k).over(Window.partitionBy("user_id", "piece").orderBy("at")) for k in range(1, reach + 1)]
    pairs = cut.select("b", "at", "piece", F.array(*before).alias("a")).where(F.floor(F.col("at") / _PIECE) == F.col("piece"))
    ahead = pairs.select(F.explode("a").alias("a"), "b").where("a is not null").groupBy("a", "b").agg(F.count(F.lit(1)).alias("n"))
    both = ahead.union(ahead.select("b", "a", "n"))
    return both.groupBy("a", "b").agg(F.sum("n").alias("n"))


def similar_behaviors(browse: DataFrame) -> DataFrame:
    """Cosine similarity of every two behaviours' surroundings, weighed by positive pointwise mutual information.

    Everything after the counts is a table of at most 300 by 300 codes.
    """
    kept = browse.groupBy("behavior").agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") >= MIN_COUNT)
    counts = neighbour_counts(browse).checkpoint()
    sums = counts.groupBy("a").agg(F.sum("n").alias("n_a"))
    total = counts.agg(F.sum("n").alias("total"))
    weight = F.greatest(F.lit(0.0), F.log(F.col("n") * F.col("total") / (F.col("n_a") * F.col("n_b"))))
    weighed = counts.join(F.broadcast(sums), "a").join(F.broadcast(sums.select(F.col("a").alias("b"), F.col("n_a").alias("n_b"))), "b")
    weighed = weighed.crossJoin(F.broadcast(total)).select("a", "b", weight.alias("w")).where("w > 0").checkpoint()
    length = weighed.groupBy("a").agg(F.sqrt(F.sum(F.col("w") * F.col("w"))).alias("length"))
    unit = weighed.join(F.broadcast(length), "a").select("a", "b", (F.col("w") / F.col("length")).alias("w"))
    other = unit.select(F.col("a").alias("other"), "b", F.col("w").alias("v"))
    alike = unit.join(other, "b").where("a < other").groupBy("a", "other").agg(F.sum(F.col("w") * F.col("v")).alias("similarity"))
    codes = kept.select(F.col("behavior").alias("a"))
    every = codes.join(F.broadcast(codes.select(F.col("a").alias("other"))), F.expr("a < other"))
    return every.join(alike, ["a", "other"], "left").select(
        F.col("a").alias("behavior_a"), F.col("other").alias("behavior_b"), F.least(F.coalesce("similarity", F.lit(0.0)), F.lit(1.0)).alias("similarity")
    )

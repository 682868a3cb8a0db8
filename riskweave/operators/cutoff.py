"""Point-in-time joins of event logs with per-user cutoffs, safe against hot keys.

An event counts for a cutoff (a user's loan time) when it does not follow it; time 0 means
unknown and always counts. A single shared account can hold a large share of all events, so
a plain shuffle join on ``user_id`` would send that account's rows to one task. The join
here salts the hottest keys: their events are spread over several salt buckets and their
(few) cutoff rows are replicated into every bucket. Results are identical to the plain join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A key above this many rows gets its events spread over several tasks.
DEFAULT_ROWS_PER_TASK = 2_000_000


def before_cutoff(ts: Column | str = "ts", cutoff: Column | str = "loan_ts") -> Column:
    """True when an event at ``ts`` counts for ``cutoff``: ts <= cutoff, or ts unknown (0)."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    cutoff = F.col(cutoff) if isinstance(cutoff, str) else cutoff
    return (ts <= cutoff) | (ts == 0)


def hot_keys(
    events: DataFrame,
    key: str = "user_id",
    rows_per_task: int = DEFAULT_ROWS_PER_TASK,
) -> DataFrame:
    """(key, n_salts) for every key with more than ``rows_per_task`` events.

    The per-key count is a map-side combined aggregate over the key column alone. There is at
    most one hot key for every ``rows_per_task`` events, so the list is short enough to broadcast.
    """
    counts = events.groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
    hot = counts.where(F.col("_n") > rows_per_task)
    return hot.select(key, F.ceil(F.col("_n") / F.lit(rows_per_task)).cast("int").alias("_n_salts"))


def fits_broadcast(small: DataFrame, max_bytes: int | None = None) -> bool:
    """True when Spark expects ``small`` to take at most ``max_bytes``; runs no job.

    Without ``max_bytes`` the session's ``spark.sql.autoBroadcastJoinThreshold`` holds.
    """
    if max_bytes is None:
        max_bytes = small.sparkSession._jsparkSession.sessionState().conf().autoBroadcastJoinThreshold()
    return small._jdf.queryExecution().optimizedPlan().stats().sizeInBytes() <= max_bytes


def salted_join(
    events: DataFrame,
    small: DataFrame,
    key: str = "user_id",
    how: str = "inner",
    rows_per_task: int = DEFAULT_ROWS_PER_TASK,
    max_broadcast_bytes: int | None = None,
) -> DataFrame:
    """Equi-join ``events`` with a per-key table ``small`` on ``key``, safe for hot keys.

    ``how`` is ``inner`` or ``left`` (events kept). When ``small`` is expected to take at most
    ``max_broadcast_bytes`` it is broadcast: events never move, so a hot key costs
    nothing extra. Beyond that, the hottest keys are salted: the salt of an event is a hash
    of the whole row, so a retried task puts every row in the same bucket again.
    """
    if how not in ("inner", "left"):
        raise ValueError("salted_join supports inner and left joins")
    if fits_broadcast(small, max_broadcast_bytes):
        return events.join(F.broadcast(small), key, how)
    hot = F.broadcast(hot_keys(events, key, rows_per_task))
    event_cols = events.columns
    salted_events = events.join(hot, key, "left").withColumn(
        "_salt",
        F.when(F.col("_n_salts").isNull(), F.lit(0)).otherwise(
            F.pmod(F.xxhash64(*[F.col(c) for c in event_cols]), F.col("_n_salts")).cast("int")
        ),
    ).drop("_n_salts")
    salted_small = small.join(hot, key, "left").withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), F.coalesce(F.col("_n_salts"), F.lit(1)) - 1))
    ).drop("_n_salts")
    return salted_events.join(salted_small, [key, "_salt"], how).drop("_salt")


def point_in_time_join(
    events: DataFrame,
    cutoffs: DataFrame,
    key: str = "user_id",
    ts: str = "ts",
    cutoff: str = "loan_ts",
    **salting,
) -> DataFrame:
    """Every event paired with each cutoff of its key that it does not follow.

    All qualifying events are kept, not only the latest; keys without a cutoff drop out,
    and a key with two cutoffs yields an event once per cutoff it precedes.
    """
    joined = salted_join(events, cutoffs.select(key, cutoff), key, "inner", **salting)
    return joined.where(before_cutoff(ts, cutoff))

"""Exact global positions (1..N) in a total order, without a single-task window.

A range-partitioned sort puts rows in global order across partitions. Within each sorted
partition ``monotonically_increasing_id`` counts rows in order, and a tiny table of
per-partition sizes gives each partition's starting offset. The sorted rows are
checkpointed first so the positions are computed from one fixed materialisation, even if
executors are lost and tasks rerun.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskweave.session import checkpoint_root, shuffle_partitions

# A task that sorts more rows than this would need memory in proportion to the input.
ROWS_PER_TASK = 300_000


def md5_order_key(seed: int | str, key: Column | str) -> Column:
    """Lowercase hex MD5 of the UTF-8 string ``'<seed>:<key>'``, a seeded shuffle key."""
    key = F.col(key) if isinstance(key, str) else key
    return F.md5(F.concat(F.lit(f"{seed}:"), key.cast("string")))


def global_positions(df: DataFrame, order: list[Column], name: str = "position") -> DataFrame:
    """``df`` with a bigint column ``name`` numbering the rows 1..N in ``order``.

    ``order`` must be a total order (ties broken down to unique keys) for positions to
    be reproducible.
    """
    checkpoint_root(df.sparkSession)
    sorted_rows = (
        df.orderBy(*order)
        .withColumn("_part", F.spark_partition_id())
        .withColumn("_mid", F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    local = F.col("_mid") - F.shiftleft(F.col("_part").cast("long"), 33)
    sizes = sorted_rows.groupBy("_part").agg(F.count(F.lit(1)).alias("_size"))
    # One row per partition: a window over this table never sees data rows.
    offsets = sizes.select(
        "_part",
        (F.sum("_size").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))).alias("_offset"),
    ).fillna(0, subset=["_offset"])
    return (
        sorted_rows.join(F.broadcast(offsets), "_part")
        .withColumn(name, (F.col("_offset") + local + 1).cast("long"))
        .drop("_part", "_mid", "_offset")
    )


def first_share_split(
    df: DataFrame, position: str = "position", train: str = "train", test: str = "test"
) -> DataFrame:
    """Adds ``split``: positions 1..3*floor(N/4) are ``train``, the rest ``test``."""
    n = df.agg(F.count(F.lit(1)).alias("_n"))
    return (
        df.crossJoin(F.broadcast(n))
        .withColumn(
            "split",
            F.when(F.col(position) <= F.floor(F.col("_n") / 4) * 3, F.lit(train)).otherwise(F.lit(test)),
        )
        .drop("_n")
    )


def tasks_for(rows: DataFrame) -> int:
    """How many tasks to deal ``rows`` to: as many as the session says, or more where there are more rows than these should sort."""
    usual = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return max(usual, -(-rows.count() // ROWS_PER_TASK))


def running_totals(df: DataFrame, group: str, order: str, values: list[str], tasks: int | None = None) -> DataFrame:
    """``df`` with each of ``values`` replaced by its running total within ``group``, by ``order``.

    A group may hold any number of rows: it is cut into ranges, each summed on its own and started
    at the totals of the ranges before it. ``order`` must be unique within a group. ``tasks`` is the
    number of ranges, see :func:`tasks_for`; by default the session's.
    """
    checkpoint_root(df.sparkSession)
    tasks = tasks or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    with shuffle_partitions(df.sparkSession, tasks):  # also for what leads to df, as it is computed here
        ranged = df.repartitionByRange(tasks, group, order).withColumn("_part", F.spark_partition_id()).checkpoint(eager=True)
    sizes = ranged.groupBy(group, "_part").agg(*[F.sum(v).alias(f"_before_{v}") for v in values])
    earlier = Window.partitionBy(group).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select(group, "_part", *[F.coalesce(F.sum(f"_before_{v}").over(earlier), F.lit(0)).alias(f"_before_{v}") for v in values])
    within = Window.partitionBy(group, "_part").orderBy(order).rowsBetween(Window.unboundedPreceding, 0)
    kept = [c for c in df.columns if c not in values]
    return ranged.repartition(tasks, group, "_part").join(starts, [group, "_part"]).select(
        *kept, *[(F.sum(v).over(within) + F.col(f"_before_{v}")).alias(v) for v in values]
    )

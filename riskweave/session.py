"""Session helpers: where jobs put intermediate and scratch output."""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Jobs write progress tables and scratch output below it, never to a machine-local
    folder, so that a lost executor or a restarted driver still finds them. With all tasks in one process, an unset
    folder falls back to one in the warehouse.
    """
    context = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if not root:
        if not re.fullmatch(r"local(\[.*\])?", context.master):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        root = f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/_checkpoints"
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(root)
    return root.rstrip("/")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder name below the checkpoint root for one run's output."""
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def stored(rows: DataFrame, path: str) -> DataFrame:
    """Writes ``rows`` as Parquet to the new folder ``path`` and returns them as read from there.

    Whatever is derived from the result starts at the files, not at the work behind them.
    """
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


@contextmanager
def _setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    before = spark.conf.get(name)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        spark.conf.set(name, before)


def shuffle_partitions(spark: SparkSession, n: int) -> AbstractContextManager[None]:
    """Jobs that start within the block shuffle to ``n`` partitions; the session's setting is put back afterwards."""
    return _setting(spark, "spark.sql.shuffle.partitions", str(n))


@contextmanager
def planned_once(spark: SparkSession, n_keys: int) -> Iterator[None]:
    """Jobs that start within the block keep their first plan; the session's settings are put back afterwards.

    Planning anew after every shuffle costs the driver memory. It gains nothing where all joins are
    with tables known to be small and shuffles are by some ``n_keys`` keys, which need no more partitions.
    """
    partitions = min(int(spark.conf.get("spark.sql.shuffle.partitions")), max(n_keys, 1))
    with shuffle_partitions(spark, partitions), _setting(spark, "spark.sql.adaptive.enabled", "false"):
        yield


def move_folder(spark: SparkSession, path: str, into: str) -> None:
    """Moves the folder ``path`` into the folder ``into``, which is made if it isn't there."""
    jvm = spark.sparkContext._jvm
    source, target = jvm.org.apache.hadoop.fs.Path(path), jvm.org.apache.hadoop.fs.Path(into)
    fs = source.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    fs.mkdirs(target)
    if not fs.rename(source, jvm.org.apache.hadoop.fs.Path(target, source.getName())):
        raise OSError(f"cannot move {path} to {into}")


def remove_own_folder(spark: SparkSession, path: str) -> None:
    """Removes a folder that the caller made in this run."""
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` exists, asked through the Hadoop file system the session uses."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))

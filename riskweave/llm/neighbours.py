"""Approximate nearest neighbours: inverted lists, scanned with an adaptive number of dimensions.

Vectors are rotated at random, so that a few leading dimensions already estimate a distance, and
put into the list of their nearest centre. A query probes the lists of its nearest centres. Within
a list the dimensions are read in blocks: after each block a hypothesis test compares the distance
so far, scaled up, with the query's tenth best, and candidates that are farther with high
confidence are abandoned. Survivors get their exact distance on the original vectors.

The rotation, the centres and the number of lists to probe are fitted on a bounded sample; every
vector is indexed. Long lists are cut into blocks that meet the queries in tasks of their own.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskweave.llm.words import mix
from riskweave.session import checkpoint_root

SAMPLE = 10_000
MOST_LISTS = 256
RECALL = 0.97  # aimed at on the sample
STEP = 16  # dimensions read between two tests
CONFIDENCE = 3.0  # of the test, in standard deviations of a projected distance
BLOCK, QUERY_BLOCK = 8_192, 1_024


class Index(NamedTuple):
    rotation: np.ndarray
    centres: np.ndarray
    probes: int


def usable(vectors: DataFrame) -> DataFrame:
    """``vec_id, embedding`` of the vectors that can be compared.

    Left out are vectors that are null, empty, all zero, or hold a null or a non-finite value, and
    those whose length isn't the most common one (the smaller of two equally common).
    """
    sound = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("embedding")).where(
        "exists(embedding, x -> x <> 0)"
        " and forall(embedding, x -> x is not null and not isnan(x) and abs(x) < double('infinity'))"
    )
    sizes = sound.groupBy(F.size("embedding").alias("n")).agg(F.count(F.lit(1)).alias("rows"))
    most = sizes.orderBy(F.desc("rows"), "n").limit(1).select("n")
    return sound.join(F.broadcast(most), F.size("embedding") == F.col("n")).drop("n").dropDuplicates(["vec_id"])


def _squares(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.maximum((a * a).sum(1)[:, None] + (b * b).sum(1) - 2 * a @ b.T, 0)


def fit(vectors: DataFrame, k: int) -> Index | None:
    """Fits rotation, centres and probes on at most ``SAMPLE`` vectors; None without any."""
    rows = vectors.orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE).toArrow()
    if rows.num_rows == 0:
        return None
    sample = np.array(rows["embedding"].to_pylist())
    draw = np.random.default_rng(3)
    rotation = np.linalg.qr(draw.normal(size=(sample.shape[1],) * 2))[0]
    n_lists = max(1, min(MOST_LISTS, len(sample) // 150))
    centres = sample[draw.choice(len(sample), n_lists, replace=False)]
    for _ in range(10):
        nearest = _squares(sample, centres).argmin(1)
        sizes = np.bincount(nearest, minlength=n_lists)
        sums = np.zeros_like(centres)
        np.add.at(sums, nearest, sample)
        centres = np.where(sizes[:, None] > 0, sums / np.maximum(sizes, 1)[:, None], centres)
    nearest = _squares(sample, centres).argmin(1)
    queries = sample[:300]
    order = np.argsort(np.argsort(_squares(queries, centres), axis=1), axis=1)
    true = np.argsort(_squares(queries, sample), axis=1)[:, 1 : k + 1]
    ranks = np.take_along_axis(order, nearest[true], axis=1)
    probes = 1 + int(np.quantile(ranks, RECALL, method="higher")) if ranks.size else n_lists
    return Index(rotation, centres, probes)


def nearest_in_block(
    query: np.ndarray, turned_query: np.ndarray, vectors: np.ndarray, turned: np.ndarray, own: np.ndarray, ids: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """The ``k`` nearest of a block as ids and exact distances; ``own`` marks rows that don't count."""
    dims = len(query)
    alive = np.flatnonzero(~own)
    first = alive[: 4 * k]  # a first bound from a few full distances
    bound = np.partition(((vectors[first] - query) ** 2).sum(1), k - 1)[k - 1] if len(first) >= k else np.inf
    so_far = np.zeros(len(alive))
    for low in range(0, dims, STEP):
        high = min(low + STEP, dims)
        so_far += ((turned[alive, low:high] - turned_query[low:high]) ** 2).sum(1)
        # The last test sees all dimensions; it only allows for rounding.
        margin = 1 + CONFIDENCE / np.sqrt(high) if high < dims else 1 + 1e-9
        near = so_far * (dims / high) <= bound * margin**2
        alive, so_far = alive[near], so_far[near]
    exact = np.sqrt(((vectors[alive] - query) ** 2).sum(1))
    best = np.lexsort((ids[alive], exact))[:k]
    return ids[alive][best], exact[best]


def search(vectors: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """``query_id, rank, vec_id, score``: the ``k`` nearest found of every query, nearest first.

    Both tables have ``vec_id`` and ``embedding``; a vector isn't a neighbour of the query of its own
    id. ``score`` is the Euclidean distance; ties go to the smaller id. With fewer candidates than
    ``k`` all are returned. Repeated rows count once.
    """
    spark = vectors.sparkSession
    checkpoint_root(spark)
    vectors = usable(vectors).checkpoint()
    index = fit(vectors, k)
    if index is None:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    shared = spark.sparkContext.broadcast(index)
    dims = index.rotation.shape[0]

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = batch.column("embedding").flatten().to_numpy().reshape(-1, dims)
            nearest = _squares(values, shared.value.centres).argmin(1) if len(values) else np.zeros(0, int)
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(nearest.astype(np.int32))], ["vec_id", "embedding", "list"])

    row = "vec_id long, embedding array<double>"
    indexed = vectors.mapInArrow(assign, f"{row}, list int").checkpoint()
    sizes = {r["list"]: r["n"] for r in indexed.groupBy("list").agg(F.count(F.lit(1)).alias("n")).collect()}
    sizes = np.array([sizes.get(i, 0) for i in range(len(index.centres))])
    asked = usable(queries).where(F.size("embedding") == dims)
    # Queries that probe one list are dealt to parts too: each pair of parts is a task.
    n_queries = asked.count()
    blocks = np.maximum(1, -(-sizes // BLOCK))
    parts = max(1, -(-n_queries // QUERY_BLOCK))

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, whole.num_rows, 256):
                batch = whole.slice(at, 256)
                values = batch.column("embedding").flatten().to_numpy().reshape(-1, dims)
                order = np.argsort(_squares(values, shared.value.centres), axis=1, kind="stable")
                part = mix(batch.column("vec_id").to_numpy().view(np.uint64)) % np.uint64(parts)
                rows = []
                for i, lists in enumerate(order):
                    enough = int(np.searchsorted(np.cumsum(sizes[lists]), k + 1)) + 1
                    for x in lists[: max(shared.value.probes, enough)]:
                        rows += [(i, x, b, part[i]) for b in range(blocks[x])]
                i, *keys = np.array(rows, np.int64).reshape(-1, 4).T
                taken = batch.take(pa.array(i))
                yield pa.RecordBatch.from_arrays([*taken.columns, *(pa.array(x.astype(np.int32)) for x in keys)], ["vec_id", "embedding", "list", "block", "part"])

    probing = asked.mapInArrow(deal, f"{row}, list int, block int, part int")
    n_blocks = F.element_at(F.array(*(F.lit(int(b)) for b in blocks)), F.col("list") + 1)
    stored = indexed.withColumn("block", F.pmod(F.xxhash64("vec_id"), n_blocks).cast("int"))
    stored = stored.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(parts - 1))))

    def scan(group: pa.Table, probes: pa.Table) -> pa.Table:
        found = []
        if group.num_rows and probes.num_rows:
            ids, query_ids = group["vec_id"].to_numpy(), probes["vec_id"].to_numpy()
            values, asked_for = (
                t["embedding"].combine_chunks().flatten().to_numpy().reshape(-1, dims) for t in (group, probes)
            )
            turned, turned_queries = values @ shared.value.rotation, asked_for @ shared.value.rotation
            for q, query, turned_query in zip(query_ids, asked_for, turned_queries, strict=True):
                near, scores = nearest_in_block(query, turned_query, values, turned, ids == q, ids, k)
                found.append((np.full(len(near), q), near, scores))
        columns = [np.concatenate(x) for x in zip(*found, strict=True)] if found else [[], [], []]
        kinds = [pa.int64(), pa.int64(), pa.float64()]
        return pa.table([pa.array(c, t) for c, t in zip(columns, kinds, strict=True)], ["query_id", "vec_id", "score"])

    keys = ["list", "block", "part"]
    near = stored.groupBy(*keys).cogroup(probing.groupBy(*keys)).applyInArrow(scan, "query_id long, vec_id long, score double")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    return near.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_neighbours(spark: SparkSession, base: str) -> DataFrame:
    """The ten nearest neighbours of every hundredth vector among all vectors."""
    vectors = spark.read.parquet(f"{base}/embeddings.parquet")
    return search(vectors, vectors.where("vec_id % 100 = 0"), 10)

"""Near-duplicate documents: MinHash candidates, pruned by sequential Bayesian tests, then verified.

A document is the set of its five-word shingles. Documents with equal sets are one text from here
on. MinHash signatures are cut into bands; texts that agree in a band share a bucket. Within a
bucket signatures are compared a batch of hashes at a time, and a pair is given up as soon as the
posterior probability that it is similar enough falls below ``MISS``. Pairs that survive are
verified on their full sets. Pairs already linked through others are skipped, so a bucket returns at
most one link per text, however many copies it holds.

A large bucket is cut into blocks, and every two blocks meet in a task of their own, so no task
holds more than two blocks and no pair is left out.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskweave.llm.components import connected_components
from riskweave.llm.words import mix, run_hashes, slices, split_words
from riskweave.session import checkpoint_root

SHINGLE = 5
BANDS, ROWS = 36, 7  # a pair of similarity 0.85 shares no band once in a million, one of 0.8 once in 5,000
MISS = 1e-6
BATCH = 28  # hashes compared between two tests
BLOCK_TEXTS, BLOCK_SHINGLES = 250, 1_000_000

_HASHES = BANDS * ROWS
_DRAW = np.random.default_rng(5)
_FLIP = _DRAW.integers(0, 2**32, _HASHES, dtype=np.uint32)
_TIMES = _DRAW.integers(0, 2**31, _HASHES, dtype=np.uint32) * np.uint32(2) + np.uint32(1)


def shingle_sets(texts: pa.Array) -> list[np.ndarray]:
    """The sorted distinct shingle hashes of each text; a shorter text is one shingle, no words are none."""
    words = split_words(texts, lower=True)
    out = []
    for a, b in zip(words.first[:-1], words.first[1:], strict=True):
        out.append(np.unique(run_hashes(words.hash[a:b], min(SHINGLE, b - a))) if b > a else words.hash[:0])
    return out


def signatures(sets: list[np.ndarray]) -> np.ndarray:
    """MinHash signatures, a row per set; the sets must not be empty."""
    out = np.empty((len(sets), _HASHES), np.uint32)
    if sets:
        begins = np.cumsum([0, *(len(x) for x in sets[:-1])])
        values = (np.concatenate(sets) >> np.uint64(32)).astype(np.uint32)
        for k in range(_HASHES):
            out[:, k] = np.minimum.reduceat((values ^ _FLIP[k]) * _TIMES[k], begins)
    return out


def _band_keys(found: np.ndarray) -> np.ndarray:
    keys = np.tile(np.arange(BANDS, dtype=np.uint64), (len(found), 1))
    for r in range(ROWS):
        keys = mix(keys ^ found[:, r::ROWS]) + np.uint64(r)
    return keys.view(np.int64)


def _summaries(docs: DataFrame) -> DataFrame:
    """``doc_id, n_shingles, same_set, bands``; documents without words have no set and no bands."""

    def summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            sets = shingle_sets(batch.column("text"))
            full = [i for i, x in enumerate(sets) if len(x)]
            same, bands = [None] * len(sets), [None] * len(sets)
            keys = _band_keys(signatures([sets[i] for i in full]))
            for i, k in zip(full, keys, strict=True):
                same[i] = int(mix(sets[i] + np.uint64(len(sets[i]))).sum(dtype=np.uint64).view(np.int64))
                bands[i] = k
            columns = [pa.array([len(x) for x in sets], pa.int64()), pa.array(same, pa.int64()), pa.array(bands, pa.list_(pa.int64()))]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *columns], ["doc_id", "n_shingles", "same_set", "bands"])

    return docs.mapInArrow(summarise, "doc_id long, n_shingles long, same_set long, bands array<long>")


def _least_matches(percent: int) -> dict[int, int]:
    """For each number of compared hashes the fewest matches that keep a pair.

    With every similarity as likely beforehand, the similarity given ``m`` matches among ``n`` reaches
    ``t`` with the probability that ``n + 1`` draws of chance ``t`` succeed at most ``m`` times.
    """
    t, out = percent / 100, {}
    for n in range(BATCH, _HASHES + 1, BATCH):
        reached, m = (1 - t) ** (n + 1), 0
        while reached < MISS:
            m += 1
            reached += comb(n + 1, m) * t**m * (1 - t) ** (n + 1 - m)
        out[n] = m
    return out


def _similar(a: np.ndarray, b: np.ndarray, percent: int) -> bool:
    both = len(np.intersect1d(a, b, assume_unique=True))
    return 100 * both >= percent * (len(a) + len(b) - both)


def links_within(ids: np.ndarray, sides: np.ndarray, sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Verified links that connect all similar texts of a bucket, or of its blocks 0 and 1.

    With both sides present only pairs across them are compared.
    """
    found, sizes = signatures(sets), np.array([len(x) for x in sets])
    least, across = _least_matches(percent), sides.min() != sides.max()
    group, links = np.arange(len(ids)), []
    for i in range(len(ids)):
        near = np.flatnonzero(group != group[i])
        near = near[(sides[near] > sides[i]) if across else (near > i)]
        low, high = np.minimum(sizes[near], sizes[i]), np.maximum(sizes[near], sizes[i])
        near = near[100 * low >= percent * high]
        matches = np.zeros(len(near), int)
        for n, fewest in least.items():
            matches += (found[near, n - BATCH : n] == found[i, n - BATCH : n]).sum(axis=1)
            near, matches = near[matches >= fewest], matches[matches >= fewest]
            if not len(near):
                break
        for j in near[np.argsort(-matches, kind="stable")]:
            if group[j] != group[i] and _similar(sets[i], sets[j], percent):
                links.append((int(ids[i]), int(ids[j])))
                group[group == group[j]] = group[i]
    return links


def _verified_links(docs: DataFrame, texts: DataFrame, percent: int) -> DataFrame:
    """``a, b``: links between different texts; ``texts`` has ``doc_id, n_shingles, bands`` of each."""
    banded = texts.select("doc_id", "n_shingles", F.explode("bands").alias("bucket"))
    buckets = banded.groupBy("bucket").agg(
        F.count(F.lit(1)).alias("n"), F.sum("n_shingles").alias("size"), F.bit_xor(F.xxhash64("doc_id")).alias("members")
    ).where("n > 1")
    # Close texts share many bands; buckets with the same members are compared once.
    buckets = buckets.groupBy("members", "n", "size").agg(F.min("bucket").alias("bucket"))
    blocks = F.ceil(F.greatest(F.col("n") / BLOCK_TEXTS, F.col("size") / BLOCK_SHINGLES)).cast("int")
    of_text = (
        banded.join(buckets.select("bucket", blocks.alias("blocks")), "bucket")
        .groupBy("doc_id").agg(F.collect_list(F.struct("bucket", "blocks")).alias("buckets"))
    )
    met = docs.join(of_text, "doc_id")

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", 1 << 20):
            rows = []
            sets = shingle_sets(batch.column("text"))
            for doc_id, buckets, found in zip(batch["doc_id"].to_pylist(), batch["buckets"].to_pylist(), sets, strict=True):
                value = found.tobytes()
                for x in buckets:
                    own = int(mix(np.array([doc_id], np.int64).view(np.uint64))[0] % np.uint64(x["blocks"]))
                    for other in range(x["blocks"]):
                        rows.append((x["bucket"], min(own, other), max(own, other), int(own > other), doc_id, value))
            for at in range(0, len(rows), 1000):
                part = zip(*rows[at : at + 1000], strict=True)
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(part, kinds, strict=True)], names)

    names = ["bucket", "block", "other", "side", "doc_id", "shingles"]
    kinds = [pa.int64(), pa.int32(), pa.int32(), pa.int32(), pa.int64(), pa.binary()]
    dealt = met.mapInArrow(deal, "bucket long, block int, other int, side int, doc_id long, shingles binary")

    def verify(group: pa.Table) -> pa.Table:
        ids, sides = group["doc_id"].to_numpy(), group["side"].to_numpy()
        if group["block"][0] != group["other"][0] and sides.min() == sides.max():
            return pa.table({"a": pa.array([], pa.int64()), "b": pa.array([], pa.int64())})
        sets = [np.frombuffer(x, np.uint64) for x in group["shingles"].to_pylist()]
        links = np.array(links_within(ids, sides, sets, percent), np.int64).reshape(-1, 2)
        return pa.table({"a": links[:, 0], "b": links[:, 1]})

    return dealt.groupBy("bucket", "block", "other").applyInArrow(verify, "a long, b long")


def find_near_duplicates(docs: DataFrame, percent: int = 80) -> DataFrame:
    """``doc_id, n_shingles, component_id, kept`` for every document.

    Two documents are linked if their shingle sets' intersection is at least ``percent`` % of the
    union. ``component_id`` is the smallest id reachable by links, and that document is kept. ASCII
    capitals count as small letters. Null and empty texts are linked with nothing. ``docs`` has
    unique ``doc_id`` and ``text``; rows repeated whole come back repeated, with equal results.
    """
    checkpoint_root(docs.sparkSession)
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    found = _summaries(docs).checkpoint()
    texts = found.where("n_shingles > 0").groupBy("same_set", "n_shingles").agg(
        F.min("doc_id").alias("doc_id"), F.any_value("bands").alias("bands")
    )
    links = _verified_links(docs, texts, percent)
    linked = connected_components(links).withColumnRenamed("node", "doc_id")
    labels = texts.select("same_set", "doc_id").join(linked, "doc_id", "left").select(
        "same_set", F.coalesce("component", "doc_id").alias("component")
    )
    component = F.coalesce("component", "doc_id")
    return found.join(labels, "same_set", "left").select(
        "doc_id", "n_shingles", component.alias("component_id"), (F.col("doc_id") == component).alias("kept")
    )


def near_duplicates(spark: SparkSession, base: str) -> DataFrame:
    """Near-duplicate groups of all documents at a similarity of 0.85."""
    return find_near_duplicates(spark.read.parquet(f"{base}/documents.parquet"), 85)

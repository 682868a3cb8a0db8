"""Removes passages that an earlier document, or an earlier place of the same one, already has.

A passage is a run of ``WINDOW`` words. Finding repeated runs is a question to the suffix tree of
all texts: which nodes of that depth have more than one leaf. The tree is grown from the top,
level by level, and a level is a Spark grouping by the prefix that its nodes stand for:

1. The first level has five-word prefixes. Of the suffixes that begin inside a window only the one
   with the least prefix is entered, so a text enters about an eighth of its suffixes, and equal
   windows enter equal ones. A node with leaves of one text only is a dead end.
2. Below the other nodes all windows continue to their full depth. The node of a window keeps its
   earliest text, and every later text drops the window's words.

Adjoining windows make up the maximal repeats. Groups hold hashes of prefixes, not texts, and are
counted before they are shuffled, so a passage that most documents share needs no large task. Texts
that are equal as a whole are settled before the tree is built.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from riskweave.llm.words import mix, run_hashes, slices, split_words
from riskweave.session import checkpoint_root

WINDOW = 20
PREFIX = 5
_NO_ID = -(2**63)


def _least_prefixes(words: np.ndarray) -> np.ndarray:
    """For each window the least hash among the five-word prefixes of the suffixes that begin in it."""
    least, width = run_hashes(words, PREFIX), 1
    while width < WINDOW - PREFIX + 1:
        step = min(width, WINDOW - PREFIX + 1 - width)
        least = np.minimum(least[:-step], least[step:])
        width += step
    return least


def _first_level(docs: DataFrame) -> DataFrame:
    """``doc_id, same_text, prefixes`` of texts with at least one window."""

    def enter(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            words, ids, same, prefixes = split_words(batch.column("text")), [], [], []
            for doc_id, a, b in zip(batch.column("doc_id").to_pylist(), words.first[:-1], words.first[1:], strict=True):
                if b - a >= WINDOW:
                    ids.append(doc_id)
                    place = np.arange(b - a, dtype=np.uint64)
                    same.append(int(mix(words.hash[a:b] + mix(place)).sum(dtype=np.uint64).view(np.int64)))
                    prefixes.append(np.unique(_least_prefixes(words.hash[a:b])).view(np.int64))
            lengths = np.cumsum([0, *map(len, prefixes)]).astype(np.int32)
            values = np.concatenate(prefixes) if prefixes else np.zeros(0, np.int64)
            columns = [pa.array(ids, pa.int64()), pa.array(same, pa.int64()), pa.ListArray.from_arrays(lengths, pa.array(values))]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "same_text", "prefixes"])

    return docs.mapInArrow(enter, "doc_id long, same_text long, prefixes array<long>")


def _windows_below(docs: DataFrame) -> DataFrame:
    """``node, doc_id``: the distinct windows whose least prefix is among the text's ``prefixes``."""

    def descend(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            words, nodes, ids = split_words(batch.column("text")), [], []
            rows = zip(batch.column("doc_id").to_pylist(), batch.column("prefixes"), words.first[:-1], words.first[1:], strict=True)
            for doc_id, prefixes, a, b in rows:
                own = words.hash[a:b]
                shared = np.isin(_least_prefixes(own), prefixes.values.to_numpy().view(np.uint64))
                nodes.append(np.unique(run_hashes(own, WINDOW)[shared]).view(np.int64))
                ids.append(np.full(len(nodes[-1]), doc_id, np.int64))
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(x)) for x in (nodes, ids)], ["node", "doc_id"])

    return docs.mapInArrow(descend, "node long, doc_id long")


def _cut(docs: DataFrame) -> DataFrame:
    """Cuts out the words of windows that are in ``seen`` or come a second time, and all words of copies.

    The columns that say nothing about the text or its repeats are handed on.
    """
    others = [c for c in docs.columns if c not in ("doc_id", "text", "seen", "is_copy")]
    schema = StructType.fromDDL("doc_id long, n_words long, n_removed long, text string")
    schema = StructType([*schema, *(docs.schema[c] for c in others)])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            words = split_words(batch.column("text"))
            removed = np.zeros(len(words.hash), bool)
            rows = zip(batch.column("seen"), batch.column("is_copy").to_pylist(), words.first[:-1], words.first[1:], strict=True)
            for seen, is_copy, a, b in rows:
                if is_copy:
                    removed[a:b] = True
                elif b - a >= WINDOW:
                    nodes = run_hashes(words.hash[a:b], WINDOW)
                    again = np.ones(len(nodes), bool)
                    again[np.unique(nodes, return_index=True)[1]] = False
                    if seen.is_valid:
                        again |= np.isin(nodes, seen.values.to_numpy().view(np.uint64))
                    covers = np.zeros(b - a + 1, np.int64)
                    covers[:-WINDOW] += again
                    covers[WINDOW:] -= again
                    removed[a:b] = np.cumsum(covers)[:-1] > 0
            # A removed word goes with the blanks up to the next word of its text.
            text = np.repeat(np.arange(batch.num_rows), np.diff(words.first))
            upto = np.append(words.start[1:], len(words.data))
            upto = np.minimum(upto[: len(text)], words.text_start[text + 1])
            gone = np.zeros(len(words.data) + 1, np.int8)
            gone[words.start[removed]] += 1
            np.subtract.at(gone, upto[removed], 1)
            kept = np.cumsum(gone[:-1], dtype=np.int8) == 0
            offsets = np.concatenate([[0], np.cumsum(kept)])[words.text_start]
            buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(words.data[kept])]
            texts = pa.Array.from_buffers(pa.large_string(), batch.num_rows, buffers).cast(pa.string())
            n_removed = np.bincount(text, removed, batch.num_rows).astype(np.int64)
            columns = [batch.column("doc_id"), pa.array(np.diff(words.first)), pa.array(n_removed), texts]
            yield pa.RecordBatch.from_arrays([*columns, *map(batch.column, others)], schema.names)

    return docs.mapInArrow(cut, schema)


def remove_repeated_passages(docs: DataFrame, others: tuple[str, ...] = ()) -> DataFrame:
    """``doc_id, n_words, n_removed, text`` and the columns ``others``: every document without its repeated passages.

    A word goes if it lies in a run of ``WINDOW`` words that also begins earlier: in a document of a
    smaller id or further up in the same one. Runs are judged on the texts given, not on what is
    left of them. Null texts come back empty, texts under ``WINDOW`` words unchanged. ``docs`` has
    unique ``doc_id`` and ``text``; a row repeated whole comes back as often, with the same result.
    """
    checkpoint_root(docs.sparkSession)
    # An id that can't be null and the same columns on both sides let both joins below read one shuffle of the texts.
    docs = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(_NO_ID)).alias("doc_id"), "text", *others)
    entered = _first_level(docs.select("doc_id", "text")).checkpoint()
    texts = entered.groupBy("same_text").agg(F.min("doc_id").alias("first_id"), F.max("doc_id").alias("last_id"))
    leaves = entered.select("same_text", F.explode("prefixes").alias("prefix"))
    inner = leaves.groupBy("prefix").agg(F.min("same_text").alias("a"), F.max("same_text").alias("b")).where("a < b")
    shared = leaves.join(inner.select("prefix"), "prefix").groupBy("same_text").agg(F.collect_set("prefix").alias("prefixes"))
    shared = shared.join(texts, "same_text").select(F.col("first_id").alias("doc_id"), "prefixes")
    by_id = docs.repartition("doc_id")
    windows = _windows_below(by_id.join(shared, "doc_id"))
    earliest = windows.groupBy("node").agg(F.min("doc_id").alias("first_id"), F.max("doc_id").alias("last_id"))
    earliest = earliest.where("first_id < last_id").select("node", "first_id")
    seen = windows.join(earliest, "node").where("doc_id > first_id").groupBy("doc_id").agg(F.collect_set("node").alias("seen"))
    copies = entered.select("doc_id", "same_text").join(texts.where("first_id < last_id"), "same_text")
    copies = copies.where("doc_id > first_id").select("doc_id", F.lit(True).alias("is_copy")).distinct()
    known = seen.join(copies, "doc_id", "full")
    cut = _cut(by_id.join(known, "doc_id", "left"))
    return cut.withColumn("doc_id", F.nullif("doc_id", F.lit(_NO_ID)))


def passage_digests(spark: SparkSession, base: str) -> DataFrame:
    """Words of every document, how many of them stand in repeated passages, and a digest of the rest."""
    cut = remove_repeated_passages(spark.read.parquet(f"{base}/documents.parquet"))
    words = F.expr(r"array_join(filter(split(text, r'[ \t-\r]+', -1), w -> w <> ''), ' ')")
    return cut.select("doc_id", "n_words", "n_removed", F.sha2(words.cast("binary"), 256).alias("kept_sha256"))

"""Packing documents into as few fixed-length token sequences as possible.

Best fit in bulk-synchronous rounds over lengths, the longest first. Documents are sorted by
length over the whole cluster, so a document's place in that order is its rank. One round takes all
documents of one length at once and sweeps over the open sequences, sorted by gap: the smallest
gap that can hold the length takes as many as fit, then the next larger. Where several documents
want one gap, the lower rank gets it. The round ends with the new gaps; what found none opens new
sequences. This is the same packing as best-fit decreasing, one document at a time.

A round only needs to know how many documents have a length and how many sequences have a gap.
Both are at most ``capacity`` numbers, however many documents there are. The rounds' decisions are
ranges of ranks, and each document finds its sequence by looking up its own rank.
"""

from __future__ import annotations

import json
import zlib
from bisect import bisect_left, insort
from collections import defaultdict
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskweave.llm.tokens import SPLIT_PATTERN, vocabulary_path
from riskweave.llm.words import slices
from riskweave.operators.ranking import global_positions
from riskweave.session import checkpoint_root

CAPACITY = 1024
END_OF_TEXT = 2


def read_byte_vocabulary(path: str) -> dict[bytes, int]:
    """Token bytes and ids of a byte-level BPE file of the tokenizers library, without special tokens.

    The file writes each byte as one printable character: printable Latin-1 characters stand for
    themselves, the other bytes for the characters from U+0100 on, in order.
    """
    own = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in own]
    to_byte = {chr(b): b for b in own} | {chr(0x100 + i): b for i, b in enumerate(others)}
    with open(path, encoding="utf-8") as lines:
        stored = json.load(lines)
    special = {x["content"] for x in stored["added_tokens"]}
    return {bytes(map(to_byte.__getitem__, t)): i for t, i in stored["model"]["vocab"].items() if t not in special}


def token_pieces(docs: DataFrame, path: str, capacity: int = CAPACITY, end: int = END_OF_TEXT) -> DataFrame:
    """Documents as token pieces: ``doc_id, piece, start, length, ids_crc32``.

    A document is the tokens of its whole text (null: none) and ``end``. One longer than
    ``capacity`` is cut from its end into full pieces; the first piece gets what is left over.
    """
    vocabulary = docs.sparkSession.sparkContext.broadcast(read_byte_vocabulary(path))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = tiktoken.Encoding("texts", pat_str=SPLIT_PATTERN, mergeable_ranks=vocabulary.value, special_tokens={})
        for batch in slices(batches, "text"):
            rows = []
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist(), strict=True):
                ids = np.append(np.array(bpe.encode_ordinary(text or ""), "<u4"), np.uint32(end)).astype("<u4")
                at, piece = 0, 0
                while at < len(ids):
                    to = at + ((len(ids) - at - 1) % capacity + 1 if at == 0 else capacity)
                    rows.append((doc_id, piece, at, to - at, zlib.crc32(ids[at:to].tobytes())))
                    at, piece = to, piece + 1
            columns = zip(*rows, strict=True)
            kinds = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64())
            names = ["doc_id", "piece", "start", "length", "ids_crc32"]
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names)

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return rows.mapInArrow(cut, "doc_id long, piece int, start long, length long, ids_crc32 long")


class Moves(NamedTuple):
    """Decisions of all rounds, by rank: the documents from ``rank`` on go ``each`` to a sequence,
    from sequence ``sequence`` and offset ``offset`` on."""

    rank: np.ndarray
    length: np.ndarray
    sequence: np.ndarray
    each: np.ndarray
    offset: np.ndarray


def best_fit_rounds(counts: dict[int, int], capacity: int) -> Moves:
    """Runs the rounds. ``counts``: number of documents of each length, from 1 to ``capacity``."""
    runs: dict[int, list[tuple[int, int]]] = defaultdict(list)  # gap: (first sequence, sequences)
    gaps: list[int] = []  # those with runs, ascending
    moves, rank, opened = [], 0, 0

    def leave(gap: int, first: int, n: int) -> None:
        if gap > 0 and n > 0:
            if not runs[gap]:
                insort(gaps, gap)
            runs[gap].append((first, n))

    for length in sorted(counts, reverse=True):
        waiting = counts[length]
        while waiting:
            at = bisect_left(gaps, length)
            if at < len(gaps):
                gap = gaps[at]
                first, n = runs[gap].pop()
                if not runs[gap]:
                    gaps.pop(at)
            else:
                gap = capacity
                first, n = opened, -(-waiting // (capacity // length))
                opened += n
            each = gap // length
            full = min(n, waiting // each)
            rest = waiting - full * each if full < n else 0
            taken = full * each + rest
            moves.append((rank, length, first, each, capacity - gap))
            leave(gap - each * length, first, full)
            if rest:
                leave(gap - rest * length, first + full, 1)
            leave(gap, first + full + bool(rest), n - full - bool(rest))
            rank += taken
            waiting -= taken
    return Moves(*np.array(moves, np.int64).reshape(-1, 5).T)


def pack(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``: where each piece goes.

    Needs the columns ``doc_id, piece, length``; lengths are 1 to ``capacity``. Sequences have no
    gaps between pieces. No rows give no rows; equal rows are packed each for itself.
    """
    checkpoint_root(pieces.sparkSession)
    pieces = pieces.checkpoint()
    counts = {r["length"]: r["n"] for r in pieces.groupBy("length").agg(F.count(F.lit(1)).alias("n")).collect()}
    if any(not 1 <= x <= capacity for x in counts):
        raise ValueError(f"pieces must have 1 to {capacity} tokens")
    ranked = global_positions(pieces, [F.col("length").desc(), F.col("doc_id"), F.col("piece")], "_rank")
    shared = pieces.sparkSession.sparkContext.broadcast(best_fit_rounds(counts, capacity))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        moves = shared.value
        for batch in batches:
            if batch.num_rows:
                rank = batch.column("_rank").to_numpy() - 1
                move = np.searchsorted(moves.rank, rank, "right") - 1
                sequence, place_in = np.divmod(rank - moves.rank[move], moves.each[move])
                found = [moves.sequence[move] + sequence, moves.offset[move] + place_in * moves.length[move]]
                kept = [batch.column(c) for c in names]
                yield pa.RecordBatch.from_arrays([*kept, *map(pa.array, found)], [*names, "sequence_id", "offset"])

    names = pieces.columns
    fields = [f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema]
    return ranked.select(*names, "_rank").mapInArrow(place, ", ".join([*fields, "sequence_id long", "offset long"]))


def pack_documents(docs: DataFrame, path: str | None = None, capacity: int = CAPACITY) -> DataFrame:
    """Tokenises ``docs`` and packs them: one row per piece with its place in a sequence."""
    return pack(token_pieces(docs, path or vocabulary_path("byte_bpe_50k.json"), capacity), capacity)


def packed_sequences(spark: SparkSession, base: str) -> DataFrame:
    """All documents packed into sequences of at most 1,024 tokens."""
    return pack_documents(spark.read.parquet(f"{base}/documents.parquet"))

"""Alignment of two tokenizers over a corpus: which tokens of one stand where tokens of the other do.

A token of one vocabulary is linked with the token of the other that ends at the same byte. One of
the two is then the end of the other, so the pairs that can ever be linked follow from the two
vocabularies: a few hundred thousand, whatever the corpus. A minimal perfect hash gives each of
them a place in a dense vector of counts, and the key stored there verifies it.

The first pass over the texts counts links, one vector per task, and the vectors are summed in a
tree. The second pass aligns the texts again and looks up the corpus-wide counts. No text and no
link is shuffled. Both passes work on parts of a text that begin at a blank, which neither tokenizer
ever crosses; a worker keeps the alignment of the parts that it has met, also from pass to pass.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskweave.llm.cache import Cache
from riskweave.llm.packing import read_byte_vocabulary
from riskweave.llm.tokens import SPLIT_PATTERN, vocabulary_path
from riskweave.llm.words import mix, slices
from riskweave.session import scratch_path, stored

CACHED_BYTES = 160 << 20
_PIECE = 1 << 16  # counts that are summed together
_FAN_IN = 32
_RUN = 16  # parts that are encoded in one call
# From a blank up to the next blank that follows a visible character.
_PARTS = re.compile(r" \s*+(?:\S++(?:(?! )\s\s*+)?+)*+")


class PerfectHash:
    """Numbers ``n`` distinct keys from 0 to ``n - 1``.

    Each level hashes the keys left over into a bit table. Those that are alone in their place stay
    there, numbered in order, and the others go on to the next level.
    """

    def __init__(self, keys: np.ndarray):
        self.levels: list[tuple[np.ndarray, np.ndarray]] = []
        numbered, left = 0, keys.astype(np.uint64)
        while len(left):
            places = self._places(left, len(self.levels), 2 * len(left))
            alone = np.bincount(places, minlength=2 * len(left)) == 1
            self.levels.append((alone, (numbered + np.cumsum(alone) - 1).astype(np.int32)))
            numbered += int(alone.sum())
            left = left[~alone[places]]

    @staticmethod
    def _places(keys: np.ndarray, level: int, size: int) -> np.ndarray:
        return (mix(keys + np.uint64(0x9E3779B97F4A7C15 * (level + 1) % 2**64)) % np.uint64(size)).astype(np.int64)

    def number(self, keys: np.ndarray) -> np.ndarray:
        """The keys' numbers. An unknown key gets that of some other key, or -1."""
        out = np.full(len(keys), -1, np.int32)
        for level, (alone, numbers) in enumerate(self.levels):
            open_ = np.flatnonzero(out < 0)
            places = self._places(keys[open_].astype(np.uint64), level, len(alone))
            hit = alone[places]
            out[open_[hit]] = numbers[places[hit]]
        return out


def _pair_key(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return a.astype(np.int64) << 32 | b.astype(np.int64)


def possible_pairs(a: dict[bytes, int], b: list[bytes | None]) -> np.ndarray:
    """Keys of all pairs of tokens of which one is the end of the other; ``None`` marks tokens without text."""
    by_bytes: dict[bytes, list[int]] = {}
    for i, token in enumerate(b):
        if token is not None:
            by_bytes.setdefault(token, []).append(i)
    pairs = [(i, j) for token, i in a.items() for k in range(len(token)) for j in by_bytes.get(token[k:], ())]
    pairs += [
        (a[token[k:]], j) for token, of_token in by_bytes.items() for k in range(1, len(token)) if token[k:] in a for j in of_token
    ]
    found = np.array(pairs, np.int64).reshape(-1, 2)
    return _pair_key(found[:, 0], found[:, 1])


def read_pieces(model: bytes) -> list[bytes | None]:
    """The bytes that each piece of a sentencepiece model stands for."""
    pieces = sentencepiece.SentencePieceProcessor(model_proto=model)

    def text(i: int) -> bytes | None:
        if pieces.is_control(i) or pieces.is_unknown(i):
            return None
        piece = pieces.id_to_piece(i)
        return bytes([int(piece[3:5], 16)]) if pieces.is_byte(i) else piece.replace("▁", " ").encode()

    return [text(i) for i in range(pieces.get_piece_size())]


class Tokenizers(NamedTuple):
    a: dict[bytes, int]
    b: bytes  # a serialised sentencepiece model


class Aligned(NamedTuple):
    groups: str
    links: bytes  # numbers of the linked pairs, signed 32-bit
    n_tokens: int  # of the first tokenizer, and 2**32 times those of the second


class Aligner:
    """Aligns texts; keeps the alignment of each part."""

    def __init__(self, tokenizers: Tokenizers):
        self.a = tiktoken.Encoding("texts", pat_str=SPLIT_PATTERN, mergeable_ranks=tokenizers.a, special_tokens={})
        self.b = sentencepiece.SentencePieceProcessor(model_proto=tokenizers.b)
        b = read_pieces(tokenizers.b)
        keys = possible_pairs(tokenizers.a, b)
        self.hash = PerfectHash(keys)
        self.keys = np.empty(len(keys), np.int64)
        self.keys[self.hash.number(keys)] = keys
        self.a_length = np.zeros(max(tokenizers.a.values()) + 1, np.int64)
        self.a_length[list(tokenizers.a.values())] = [len(x) for x in tokenizers.a]
        self.b_length = np.array([len(x or b"") for x in b])
        self.b_bytes = b
        # A token's number, followed by what comes after it: another of its kind, or the end of its half of a group.
        names = [f"{i}{end}" for end in (",", "|") for i in range(len(self.a_length))]
        self.names = pa.array(names + [f"{i}{end}" for end in (",", ";") for i in range(len(b))], pa.large_string())
        self.known, self.unlike = Cache(CACHED_BYTES), set()

    def _learn(self, parts: list[str]) -> None:
        """Aligns new parts as one text; all but the last end in a visible character."""
        text = "".join(parts)
        # The model puts a blank before every text but the empty one, and is slow on long texts.
        runs = ["".join(parts[i : i + _RUN])[1:] for i in range(0, len(parts), _RUN)]
        found = self.b.encode(runs, out_type=int, num_threads=1)
        b_ids = [i for run, ids in zip(runs, found, strict=True) for i in (ids if run else [self.b.piece_to_id("▁")])]
        if b"".join([self.b_bytes[i] or b"" for i in b_ids]) != text.encode():
            if len(parts) == 1:
                self.unlike.add(text)
                self.known.put(text, Aligned("", b"", 0), len(text))
            else:
                self._learn(parts[: len(parts) // 2])
                self._learn(parts[len(parts) // 2 :])
            return
        a, b = np.array(self.a.encode_ordinary(text), np.int64), np.array(b_ids, np.int64)
        a_end, b_end = np.cumsum(self.a_length[a]), np.cumsum(self.b_length[b])
        part_end = np.cumsum([len(x.encode()) for x in parts])
        _, a_last, b_last = np.intersect1d(a_end, b_end, assume_unique=True, return_indices=True)
        keys = _pair_key(a[a_last], b[b_last])
        links = self.hash.number(keys)
        if not np.array_equal(self.keys[links], keys):
            raise ValueError("linked tokens of which neither is the end of the other")
        # Each group in turn: its tokens of the first kind, then those of the second.
        group = np.concatenate([np.searchsorted(a_last, np.arange(len(a))), np.searchsorted(b_last, np.arange(len(b)))])
        second = np.repeat([0, 1], [len(a), len(b)])
        closes = np.zeros(len(group), bool)
        closes[a_last] = closes[len(a) + b_last] = True
        name = np.concatenate([a, b + 2 * len(self.a_length)]) + closes * np.where(second, len(self.b_length), len(self.a_length))
        order = np.argsort(group * 2 + second, kind="stable")
        spelled = self.names.take(pa.array(name[order]))
        at = np.frombuffer(spelled.buffers()[1], np.int64)
        data = spelled.buffers()[2].to_pybytes().decode("ascii")
        n_a, n_b = (np.append(0, np.searchsorted(ends, part_end, "right")) for ends in (a_end, b_end))
        links_to = np.searchsorted(a_last, n_a).tolist()
        packed = links.astype("<i4").tobytes()
        sizes = (np.diff(n_a) + (np.diff(n_b) << 32)).tolist()
        for part, (x, y), (p, q), size in zip(parts, pairwise(at[n_a + n_b].tolist()), pairwise(links_to), sizes, strict=True):
            self.known.put(part, Aligned(data[x : y - 1], packed[4 * p : 4 * q], size), 2 * len(part) + y - x + 4 * (q - p))

    def align(self, texts: list[str | None]) -> list[list[Aligned]]:
        """The aligned parts of each text; none for empty texts and those that the second tokenizer rewrites."""
        self.known.make_room()
        if not self.known:
            self.unlike.clear()
        parts = [_PARTS.findall(f" {x}") if x else [] for x in texts]
        known = [list(map(self.known.get, p)) for p in parts]
        gaps = [i for i, found in enumerate(known) if None in found]
        new = {x for i in gaps for x, found in zip(parts[i], known[i], strict=True) if found is None}
        ends = {x for x in new if x[-1].isspace()}
        for some in ([[*(new - ends)]] if new - ends else []) + [[x] for x in ends]:
            self._learn(some)
        for i in gaps:
            known[i] = list(map(self.known.__getitem__, parts[i]))
        if self.unlike:
            return [found if self.unlike.isdisjoint(p) else [] for p, found in zip(parts, known, strict=True)]
        return known


@lru_cache(1)
def _aligner(a: tuple, b: bytes) -> Aligner:
    return Aligner(Tokenizers(dict(a), b))


def _sum_in_tree(vectors: DataFrame, size: int) -> np.ndarray:
    """The sum of the tasks' vectors, given in pieces as ``node, piece, counts``."""

    def add(rows: pa.Table) -> pa.Table:
        total = sum(np.frombuffer(x, "<i8") for x in rows["counts"].to_pylist())
        return pa.table({"node": [rows["node"][0].as_py() // _FAN_IN], "piece": [rows["piece"][0].as_py()], "counts": [total.tobytes()]})

    schema = "node long, piece long, counts binary"
    vectors = stored(vectors, scratch_path(vectors.sparkSession, "pair-counts"))
    last = vectors.agg(F.max("node")).first()[0] or 0
    for _ in range(max(1, math.ceil(math.log(last + 1, _FAN_IN)))):
        vectors = vectors.groupBy(F.floor(F.col("node") / _FAN_IN), "piece").applyInArrow(add, schema)
    total = np.zeros(-(-size // _PIECE) * _PIECE, np.int64)
    for row in vectors.collect():  # at most one per piece: as many numbers as the vocabularies allow pairs
        total[row["piece"] * _PIECE :][:_PIECE] += np.frombuffer(row["counts"], "<i8")
    return total[:size]


def count_links(docs: DataFrame, tokenizers: Tokenizers) -> np.ndarray:
    """How often each pair of tokens is linked in all of ``docs``, by the pair's number."""
    shared = docs.sparkSession.sparkContext.broadcast((tuple(tokenizers.a.items()), tokenizers.b))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = _aligner(*shared.value)
        counts = np.zeros(-(-len(aligner.keys) // _PIECE) * _PIECE, np.int64)
        for batch in slices(batches, "text"):
            links = b"".join([part.links for text in aligner.align(batch.column("text").to_pylist()) for part in text])
            counts += np.bincount(np.frombuffer(links, "<i4"), minlength=len(counts))
        pieces = [(i, x) for i, x in enumerate(counts.reshape(-1, _PIECE)) if x.any()]
        node = pa.array([TaskContext.get().partitionId()] * len(pieces), pa.int64())
        values = pa.array([x.astype("<i8").tobytes() for _, x in pieces], pa.binary())
        yield pa.RecordBatch.from_arrays([node, pa.array([i for i, _ in pieces], pa.int64()), values], ["node", "piece", "counts"])

    vectors = docs.select("text").mapInArrow(count, "node long, piece long, counts binary")
    return _sum_in_tree(vectors, len(_aligner(*shared.value).keys))


def align_texts(docs: DataFrame, tokenizers: Tokenizers) -> DataFrame:
    """Aligned tokens of every row of ``docs``, of which ``doc_id`` and ``text`` are used.

    Returns ``doc_id``; ``n_a, n_b``, the numbers of tokens; ``n_links``; ``groups``, the ids between
    two places where tokens of both kinds end, as ``a1,a2|b1;a3|b2,b3``; ``n_best``, how many links have
    no commoner partner for their second token in the corpus; and ``count_sum``, the links' corpus-wide
    counts. As both tokenizers cut a text without gaps, every group has one link, at its end. Null and
    empty texts, and those that the second tokenizer changes, have no tokens. Repeated rows count each time.
    """
    counts = count_links(docs, tokenizers)
    aligner = _aligner(tuple(tokenizers.a.items()), tokenizers.b)
    second = aligner.keys & 0xFFFFFFFF
    most = np.zeros(len(aligner.b_length), np.int64)
    np.maximum.at(most, second, counts)
    shared = docs.sparkSession.sparkContext.broadcast((tuple(tokenizers.a.items()), tokenizers.b))
    found = docs.sparkSession.sparkContext.broadcast((counts, counts == most[second]))

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner, (counts, best) = _aligner(*shared.value), found.value
        for batch in slices(batches, "text"):
            texts = aligner.align(batch.column("text").to_pylist())
            links = [b"".join([part.links for part in text]) for text in texts]
            edges = np.cumsum([0, *(len(x) // 4 for x in links)])
            numbers = np.frombuffer(b"".join(links), "<i4")
            sums = [np.diff(np.concatenate([[0], np.cumsum(x[numbers], dtype=np.int64)])[edges]) for x in (best, counts)]
            tokens = np.array([sum([part.n_tokens for part in text]) for text in texts], np.int64)
            groups = pa.array([";".join([part.groups for part in text]) for text in texts], pa.string())
            columns = [tokens & 0xFFFFFFFF, tokens >> 32, np.diff(edges), *sums]
            names = ["doc_id", "groups", "n_a", "n_b", "n_links", "n_best", "count_sum"]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), groups, *map(pa.array, columns)], names)

    rows = docs.select("doc_id", "text")
    kind = rows.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {kind}, groups string, n_a long, n_b long, n_links long, n_best long, count_sum long"
    return rows.mapInArrow(look_up, schema)


def token_alignment(spark: SparkSession, base: str) -> DataFrame:
    """Per document: its tokens by a byte-level and by a piece vocabulary, and how common their links are."""
    with open(vocabulary_path("piece_bpe_32k.model"), "rb") as model:
        tokenizers = Tokenizers(read_byte_vocabulary(vocabulary_path("byte_bpe_50k.json")), model.read())
    aligned = align_texts(spark.read.parquet(f"{base}/documents.parquet"), tokenizers)
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    return aligned.select(
        "doc_id", "n_a", "n_b", F.col("n_links").alias("n_groups"), "n_links", "n_best", "count_sum", digest.alias("groups_sha256")
    )

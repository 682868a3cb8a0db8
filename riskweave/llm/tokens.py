"""Byte-level BPE: texts to token ids and back, with vocabularies of public tokenizers.

``encode_texts`` turns the vocabulary into a sentencepiece BPE model, written directly in that
library's file format: every token's bytes are mapped to 256 characters of their own, and a token
scores minus its rank, so that the merges of the lowest rank come first. The text is cut by the
vocabulary's split pattern, each part is encoded alone, and parts seen before come from a cache.
``decode_ids`` maps ids straight back to bytes.

Ids are stored as one binary value per text: unsigned 32-bit integers, little-endian.
"""

from __future__ import annotations

import base64
import os
import struct
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskweave.llm.words import slices

SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
CACHED_PARTS = 500_000
_FIRST_CHARACTER = 0x100  # byte b is written as this character plus b
_TO_CHARACTERS = {b: _FIRST_CHARACTER + b for b in range(256)}


def vocabulary_path(name: str) -> str:
    """A vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def read_ranks(path: str) -> list[bytes]:
    """The tokens of a rank file (base64 token, blank, rank per line), in the order of their ranks."""
    with open(path, "rb") as lines:
        ranks = {int(rank): base64.b64decode(token) for token, rank in map(bytes.split, lines)}
    if sorted(ranks) != list(range(len(ranks))):
        raise ValueError(f"the ranks in {path} have gaps")
    return [ranks[i] for i in range(len(ranks))]


def _characters(token: bytes) -> str:
    return token.decode("latin-1").translate(_TO_CHARACTERS)


def piece_model(tokens: list[bytes]) -> bytes:
    """A serialised sentencepiece BPE model in which token ``i`` has id ``i`` and score ``-i``."""

    def varint(n: int) -> bytes:
        out = bytearray()
        while n > 127:
            out.append(n & 127 | 128)
            n >>= 7
        return bytes([*out, n])

    def block(field: int, value: bytes) -> bytes:
        return varint(field << 3 | 2) + varint(len(value)) + value

    def number(field: int, value: int) -> bytes:
        return varint(field << 3) + varint(value)

    def piece(text: str, score: float, kind: int) -> bytes:
        return block(1, block(1, text.encode()) + varint(2 << 3 | 5) + struct.pack("<f", score) + number(3, kind))

    normal, unknown, bpe = 1, 2, 2
    pieces = [piece(_characters(t), -float(i), normal) for i, t in enumerate(tokens)]
    trainer = number(3, bpe) + number(40, len(tokens))
    unchanged = block(1, b"identity") + number(3, 0) + number(4, 0) + number(5, 0)
    return b"".join(pieces) + piece("<unk>", 0.0, unknown) + block(2, trainer) + block(3, unchanged)


class Encoder:
    """Encodes texts to ids as bytes. Whole parts that are tokens need no merges."""

    def __init__(self, tokens: list[bytes], pattern: str = SPLIT_PATTERN):
        self.find = regex.compile(pattern).findall
        self.model = sentencepiece.SentencePieceProcessor(model_proto=piece_model(tokens))
        self.ids = {token: struct.pack("<I", i) for i, token in enumerate(tokens)}
        self.cache: dict[str, bytes] = {}

    def learn(self, parts: set[str]) -> None:
        """Puts the ids of ``parts`` into the cache."""
        merged = []
        for part in parts:
            ids = self.ids.get(part.encode())
            if ids is None:
                merged.append(part)
            else:
                self.cache[part] = ids
        pieces = self.model.encode([_characters(x.encode()) for x in merged], out_type=int, num_threads=1)
        for part, ids in zip(merged, pieces, strict=True):
            self.cache[part] = np.array(ids, "<u4").tobytes()

    def encode(self, text: str) -> bytes:
        parts = self.find(text)
        try:
            return b"".join([self.cache[x] for x in parts])
        except KeyError:
            if len(self.cache) > CACHED_PARTS:
                self.cache.clear()
            self.learn({x for x in parts if x not in self.cache})
            return b"".join([self.cache[x] for x in parts])


def _replace_column(batch: pa.RecordBatch, name: str, values: pa.Array, new: str) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [values if c == name else batch.column(c) for c in batch.schema.names],
        [new if c == name else c for c in batch.schema.names],
    )


def encode_texts(docs: DataFrame, path: str, text: str = "text", ids: str = "ids") -> DataFrame:
    """``docs`` with the column ``text`` replaced by ``ids``, the tokens of each whole text.

    Null and empty texts have no tokens. Special tokens' names are ordinary text. Other columns
    stay, whatever their names.
    """
    tokens = docs.sparkSession.sparkContext.broadcast(read_ranks(path))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(tokens.value)
        for batch in slices(batches, text):
            out = pa.array([encoder.encode(x or "") for x in batch.column(text).to_pylist()], pa.binary())
            yield _replace_column(batch, text, out, ids)

    fields = [f"`{ids}` binary" if f.name == text else f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema]
    return docs.mapInArrow(encode, ", ".join(fields))


def decode_ids(docs: DataFrame, path: str, ids: str = "ids", decoded: str = "decoded") -> DataFrame:
    """``docs`` with the column ``ids`` replaced by ``decoded``, the UTF-8 bytes that they stand for."""
    tokens = docs.sparkSession.sparkContext.broadcast(read_ranks(path))

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = tokens.value
        for batch in slices(batches, ids):
            values = batch.column(ids).to_pylist()
            out = [b"".join([names[i] for i in np.frombuffer(x or b"", "<u4").tolist()]) for x in values]
            yield _replace_column(batch, ids, pa.array(out, pa.binary()), decoded)

    fields = [f"`{decoded}` binary" if f.name == ids else f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema]
    return docs.mapInArrow(decode, ", ".join(fields))


def token_digests(spark: SparkSession, base: str) -> DataFrame:
    """Every document's token count, the digest of its ids, and the digest of the text decoded from them."""
    path = vocabulary_path("byte_bpe_multi_50k.tiktoken")
    docs = spark.read.parquet(f"{base}/documents.parquet").select("doc_id", "text")
    encoded = encode_texts(docs, path).select(
        "doc_id",
        (F.length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        "ids",
    )
    return decode_ids(encoded, path).select(
        "doc_id", "n_tokens", "ids_sha256", F.sha2("decoded", 256).alias("decoded_sha256")
    )

"""BPE with word ends: texts to token ids and back, reusing what texts share.

A text is cut where a rolling hash of its last bytes has a certain value, so equal passages are cut
at equal places wherever they stand. A worker encodes each chunk that it meets once and keeps the
ids for all documents that share it. At a join the last two words of one chunk and the first two of
the next are encoded again as one piece. If that piece ends with the same word as the next chunk has
there, both agree from there on, since the split pattern never looks back. Chunks that don't agree
become one and are encoded again, until all joins agree. The result is that of the whole text.

The vocabulary is a file of the tokenizers library, which also encodes each new word and rewrites
characters beyond Latin. Chunks and words are kept per worker process, also between tasks, within
``CACHED_BYTES`` each. No text is shuffled.
"""

from __future__ import annotations

import re
import struct
import unicodedata
from collections.abc import Iterator
from functools import lru_cache
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from riskweave.llm.cache import Cache
from riskweave.llm.tokens import vocabulary_path
from riskweave.llm.words import slices

CACHED_BYTES = 48 << 20
_WINDOW = 16  # bytes that decide on a cut
_CHUNK_BITS = 9  # a cut in every 512 places on average
_CLOSEST = 64  # bytes from one possible cut to the next; keeps runs of one character whole
_BASE = 0x9E3779B1
_CODES = np.random.default_rng(7).integers(1, 2**32, 256, dtype=np.uint32)
# The vocabulary writes a byte as the Latin-1 character of its value, or as one from U+0100 on if that isn't visible.
_HIDDEN = [b for b in range(256) if not (0x21 <= b < 0x7F or 0xA1 <= b and b != 0xAD)]
_SPELLING = {b: 0x100 + i for i, b in enumerate(_HIDDEN)}
_BEYOND_LATIN = re.compile("[^\0-ɏ]")


def cut_places(data: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Where to cut the texts that begin at ``starts`` in the UTF-8 ``data``, the last of them being its end.

    A cut follows a run of ``_WINDOW`` bytes with a certain hash and stands before a whole character.
    """
    value, reach = _CODES[data], 1
    while reach < _WINDOW:
        value[reach:] = value[reach:] + value[:-reach] * np.uint32(pow(_BASE, reach, 2**32))
        reach *= 2
    places = np.flatnonzero(value >> np.uint32(32 - _CHUNK_BITS) == 0) + 1
    places = places[places < len(data)]
    within = places - starts[np.searchsorted(starts, places, "right") - 1]
    places = places[(within > _WINDOW) & (data[places] & 0xC0 != 0x80)]
    return places[np.diff(places, prepend=-_CLOSEST) >= _CLOSEST]


class Chunk(NamedTuple):
    """Ids of a chunk, and its edges: the first two and last two words with the bytes of their ids."""

    ids: bytes
    head: str
    head_ids: int
    second: str  # the second word, up to whose end the head reaches
    tail: str
    tail_ids: int


class ChunkEncoder:
    """Encodes texts to ids (little-endian unsigned 32-bit) as the vocabulary file's own library does."""

    def __init__(self, vocabulary: str):
        self.library = Tokenizer.from_str(vocabulary)
        self.library.no_truncation()
        self.library.no_padding()
        special = [t.content for t in self.library.get_added_tokens_decoder().values()]
        self.special = re.compile("(" + "|".join(map(re.escape, special)) + ")")
        self.find = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\s\p{L}\p{N}]+").findall
        self.words, self.chunks = Cache(CACHED_BYTES), Cache(CACHED_BYTES)

    def _word_ids(self, words: list[str]) -> list[bytes]:
        ids = list(map(self.words.get, words))
        if None in ids:
            merge = self.library.model.tokenize
            for i, word in enumerate(words):
                if ids[i] is None:
                    spelled = word if word.isascii() and word.isprintable() else word.encode().decode("latin-1").translate(_SPELLING)
                    tokens = [token.id for token in merge(spelled)]
                    ids[i] = struct.pack(f"<{len(tokens)}I", *tokens)
                    self.words.put(word, ids[i], 6 * len(word))
        return ids

    def _chunk(self, data: bytes) -> Chunk:
        known = self.chunks.get(data)
        if known is None:
            text = data.decode()
            words = self.find(text)
            ids = self._word_ids(words)
            known = Chunk(b"".join(ids), "", 0, "", "", 0)
            if len(words) >= 4:
                end = text.index(words[1], text.index(words[0]) + len(words[0])) + len(words[1])
                start = text.rindex(words[-2], 0, text.rindex(words[-1]))
                known = Chunk(known.ids, text[:end], len(ids[0] + ids[1]), words[1], text[start:], len(ids[-2] + ids[-1]))
            self.chunks.put(data, known, len(data) + len(known.ids))
        return known

    def _normal(self, text: str) -> bytes:
        if _BEYOND_LATIN.search(text):
            return self.library.normalizer.normalize_str(text).encode()
        return unicodedata.normalize("NFC", text).lower().encode()

    def _joined(self, data: bytes, places: list[int]) -> bytes:
        """Ids of a text without special tokens, given where to cut it."""
        while True:
            chunks = [self._chunk(data[a:b]) for a, b in pairwise(places)]
            seams, agree = [], [True]
            for before, after in pairwise(chunks):
                words = self.find(before.tail + after.head) if before.tail and after.head else []
                seams.append(words)
                agree.append(len(words) > 1 and words[-1] == after.second)
            if all(agree):
                break
            places = [p for p, kept in zip(places[:-1], agree, strict=True) if kept] + places[-1:]
        out = [chunks[0].ids]
        for words, before, after in zip(seams, chunks, chunks[1:], strict=False):
            out[-1] = out[-1][: len(out[-1]) - before.tail_ids]
            out += [*self._word_ids(words), after.ids[after.head_ids :]]
        return b"".join(out)

    def encode(self, texts: list[str]) -> list[bytes]:
        self.words.make_room()
        self.chunks.make_room()
        parts = [self.special.split(x) if "<" in x else [x] for x in texts]
        sections = [self._normal(x) for p in parts for x in p[::2]]
        starts = np.cumsum([0, *map(len, sections)])
        places = cut_places(np.frombuffer(b"".join(sections), np.uint8), starts)
        inside = np.searchsorted(places, starts).tolist()
        relative = (places - starts[np.searchsorted(starts, places, "right") - 1]).tolist()
        found = iter([
            self._joined(data, [0, *relative[a:b], len(data)])
            for data, (a, b) in zip(sections, pairwise(inside), strict=True)
        ])
        out = []
        for part in parts:
            ids = [next(found)]
            for special in part[1::2]:
                ids += [struct.pack("<I", self.library.token_to_id(special)), next(found)]
            out.append(b"".join(ids))
        return out


@lru_cache(1)
def _encoder(vocabulary: str) -> ChunkEncoder:
    return ChunkEncoder(vocabulary)


def _vocabulary(path: str) -> str:
    with open(path, encoding="utf-8") as lines:
        return lines.read()


def encode_texts(docs: DataFrame, path: str) -> DataFrame:
    """``doc_id, ids`` for every row of ``docs``: the tokens of its whole ``text``.

    Null and empty texts have no tokens; repeated rows and null ids stay as they are. Other columns
    are left out. Names of special tokens inside a text become those tokens.
    """
    vocabulary = docs.sparkSession.sparkContext.broadcast(_vocabulary(path))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(vocabulary.value)
        for batch in slices(batches, "text", 1 << 20):
            ids = encoder.encode([x or "" for x in batch.column("text").to_pylist()])
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(ids, pa.binary())], ["doc_id", "ids"])

    rows = docs.select("doc_id", "text")
    return rows.mapInArrow(encode, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, ids binary")


def decode_ids(encoded: DataFrame, path: str) -> DataFrame:
    """``doc_id, decoded``: the tokens' names with a blank between them, as the vocabulary has no other decoder."""
    vocabulary = encoded.sparkSession.sparkContext.broadcast(_vocabulary(path))

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        library = _encoder(vocabulary.value).library
        names = pa.array([f"{library.id_to_token(i)} " for i in range(library.get_vocab_size())], pa.large_string())
        for batch in slices(batches, "ids", 1 << 20):
            ids = batch.column("ids").fill_null(b"").cast(pa.large_binary())
            edges = np.frombuffer(ids.buffers()[1], np.int64)[ids.offset : ids.offset + len(ids) + 1] // 4
            joined = b"".join(ids.to_pylist())
            taken = names.take(pa.array(np.frombuffer(joined, "<u4")))
            starts = np.frombuffer(taken.buffers()[1], np.int64)[: len(taken) + 1] if len(taken) else np.zeros(1, np.int64)
            starts = starts[edges - edges[0]]
            data = taken.buffers()[2].to_pybytes() if len(taken) else b""
            texts = [data[a : max(a, b - 1)] for a, b in pairwise(starts.tolist())]
            decoded = pa.array(texts, pa.binary()).cast(pa.string())
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), decoded], ["doc_id", "decoded"])

    rows = encoded.select("doc_id", "ids")
    return rows.mapInArrow(decode, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, decoded string")


def word_token_digests(spark: SparkSession, base: str) -> DataFrame:
    """Every document's token count, the digest of its ids, and the digest of the text decoded from them."""
    path = vocabulary_path("word_bpe_49k.json")
    encoded = encode_texts(spark.read.parquet(f"{base}/documents.parquet"), path)
    counted = encoded.select(
        F.struct("doc_id", (F.length("ids") / 4).cast("long").alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256")).alias("doc_id"),
        "ids",
    )
    return decode_ids(counted, path).select("doc_id.*", F.sha2("decoded", 256).alias("decoded_sha256"))

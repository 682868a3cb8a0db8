"""Image decoding and transforms, and the text formats read back exactly."""

from __future__ import annotations

import struct
import zlib

import numpy as np
import pandas as pd
from riskweave.sources import scores, sequence_text


def _chunk(kind: bytes, body: bytes) -> bytes:
    return struct.pack(">I", len(body)) + kind + body + struct.pack(">I", zlib.crc32(kind + body) & 0xFFFFFFFF)


def _paeth(a, b, c):
    p = a + b - c
    pa, pb, pc = abs(p - a), abs(p - b), abs(p - c)
    return a if pa <= pb and pa <= pc else (b if pb <= pc else c)


def encode_png(pixels: np.ndarray, ctype: int) -> bytes:
    """A minimal PNG encoder that cycles through all five row filters."""
    h, w, ch = pixels.shape
    raw = bytearray()
    prev = np.zeros(w * ch, dtype=np.int32)
    for y in range(h):
        line = pixels[y].reshape(-1).astype(np.int32)
        f = y % 5
        out = np.zeros_like(line)
        for i in range(len(line)):
            a = line[i - ch] if i >= ch else 0
            b = prev[i]
            c = prev[i - ch] if i >= ch else 0
            pred = [0, a, b, (a + b) // 2, _paeth(a, b, c)][f]
            out[i] = (line[i] - pred) & 0xFF
        raw.append(f)
        raw += bytes(out.astype(np.uint8))
        prev = line
    header = struct.pack(">IIBBBBB", w, h, 8, ctype, 0, 0, 0)
    return (
        b"\x89PNG\r\n\x1a\n"
        + _chunk(b"IHDR", header)
        + _chunk(b"IDAT", zlib.compress(bytes(raw)))
        + _chunk(b"IEND", b"")
    )


def test_sequences_and_vocabulary_roundtrip(spark, tmp_path):
    rows = [("1", 1, ["3", "4"]), ("2", 0, ["5"])]
    df = spark.createDataFrame(rows, "user_id string, label int, tokens array<string>")
    path = str(tmp_path / "seq")
    sequence_text.write_sequences(df, path, "label")
    back = sorted((r.label, r.tokens) for r in sequence_text.read_labelled_sequences(spark, path).collect())
    assert back == [(0, ["5"]), (1, ["3", "4"])]
    vocab = spark.createDataFrame([("<pad>", 0), ("b", 1), ("a", 2)], "token string, token_id int")
    vpath = str(tmp_path / "vocab")
    sequence_text.write_vocabulary(vocab, vpath)
    assert {r.token: r.token_id for r in sequence_text.read_vocabulary(spark, vpath).collect()} == {
        "<pad>": 0,
        "b": 1,
        "a": 2,
    }


def test_scores_roundtrip(spark, tmp_path):
    df = spark.createDataFrame([("1", 0.1), ("2", 1 / 3), ("3", 1e-9)], "user_id string, score double")
    path = str(tmp_path / "scores")
    scores.write_scores(df, path)
    assert sorted(map(tuple, scores.read_scores(spark, path).collect())) == sorted(map(tuple, df.collect()))

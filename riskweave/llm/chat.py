"""Conversations as training text, with turn markers and a loss mask.

A turn becomes ``<|im_start|>role\\ntext<|im_end|>\\n``. Texts may hold these strings themselves:
``<``, any number of backslashes and ``|`` gets one more backslash, so that ``<|`` only begins
markers and reading takes one backslash away again. A line break in a role becomes ``<|nl|>``.

``format_turns`` works on columns: it computes where every header, role and text of a batch goes and
copies them into one buffer. ``conversation_digests`` reads formatted turns back.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskweave.llm.words import slices, text_bytes

START, END, LINE_BREAK = "<|im_start|>", "<|im_end|>", "<|nl|>"
LEARNED_ROLE = "assistant"
_LONG = 1 << 16
_TURN = re.compile(re.escape(START) + r"([^\n]*)\n(.*?)" + re.escape(END) + "\n", re.DOTALL)


def escape(texts: pa.Array) -> pa.Array:
    return pc.replace_substring_regex(texts.fill_null(""), r"<(\\*)\|", r"<\\\1|")


def unescape(text: str) -> str:
    return re.sub(r"<\\(\\*)\|", r"<\1|", text)


def assemble(parts: list[bytes | pa.Array]) -> tuple[pa.Array, list[np.ndarray]]:
    """Joins ``parts`` row by row into one string column; also returns where each part begins in its row.

    A part is the same bytes for every row, or a string column without nulls.
    """
    rows = next(len(p) for p in parts if isinstance(p, pa.Array))
    sources = []
    for part in parts:
        if isinstance(part, bytes):
            sources.append((np.frombuffer(part, np.uint8), None, np.full(rows, len(part), np.int64)))
        else:
            data, starts = text_bytes(part)
            sources.append((data, starts[:-1], np.diff(starts)))
    lengths = np.stack([n for _, _, n in sources])
    begins = np.cumsum(lengths, axis=0) - lengths  # of each part in its row
    offsets = np.concatenate([[0], np.cumsum(lengths.sum(axis=0))])
    out = np.empty(offsets[-1], np.uint8)
    for (data, starts, sizes), begin in zip(sources, begins, strict=True):
        to = offsets[:-1] + begin
        if starts is None:
            out[to[:, None] + np.arange(len(data))] = data
            continue
        for row in np.flatnonzero(sizes > _LONG):  # an index for every byte would cost eight times the text
            out[to[row] : to[row] + sizes[row]] = data[starts[row] : starts[row] + sizes[row]]
        short = np.flatnonzero((sizes > 0) & (sizes <= _LONG))
        inside = np.arange(sizes[short].sum()) - np.repeat(np.cumsum(sizes[short]) - sizes[short], sizes[short])
        out[np.repeat(to[short], sizes[short]) + inside] = data[np.repeat(starts[short], sizes[short]) + inside]
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(out)]
    return pa.Array.from_buffers(pa.large_string(), rows, buffers), list(begins)


def format_turns(turns: DataFrame) -> DataFrame:
    """One row per turn, in the order given: ``conv_id, formatted, loss_start, loss_end``.

    ``turns`` has ``conv_id, role, text``; a null role or text is empty, further columns are left
    out. The loss mask is the bytes ``loss_start`` to ``loss_end`` (excluded) of ``formatted``: an
    assistant's text, nothing of other turns. A conversation's text is its turns joined.
    """

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            role = pc.replace_substring(escape(batch.column("role")), "\n", LINE_BREAK)
            text = escape(batch.column("text"))
            formatted, begins = assemble([START.encode(), role, b"\n", text, f"{END}\n".encode()])
            learned = pc.equal(batch.column("role"), LEARNED_ROLE).fill_null(False).to_numpy(zero_copy_only=False)
            spans = [pa.array(np.where(learned, x, 0)) for x in (begins[3], begins[4])]
            yield pa.RecordBatch.from_arrays(
                [batch.column("conv_id"), formatted.cast(pa.string()), *spans],
                ["conv_id", "formatted", "loss_start", "loss_end"],
            )

    rows = turns.select(F.col("conv_id").cast("long").alias("conv_id"), "role", "text")
    return rows.mapInArrow(build, "conv_id long, formatted string, loss_start long, loss_end long")


class _Digest:
    """What has been read of one conversation; its size doesn't follow the conversation's."""

    def __init__(self) -> None:
        self.turns, self.loss_chars, self.chars = 0, 0, 0
        self.all, self.loss = hashlib.sha256(), hashlib.sha256()

    def read(self, rows: list[dict]) -> None:
        text = "".join(r["formatted"] for r in rows)
        self.chars += len(text)
        for role, said in _TURN.findall(text):
            self.turns += 1
            self.all.update(f"{unescape(role.replace(LINE_BREAK, '\n'))}\n{unescape(said)}\n".encode())
        for row in rows:
            if row["loss_end"] > row["loss_start"]:
                learned = unescape(row["formatted"].encode()[row["loss_start"] : row["loss_end"]].decode())
                self.loss_chars += len(learned)
                self.loss.update(learned.encode())

    def row(self, conv_id: int) -> tuple:
        return conv_id, self.turns, self.all.hexdigest(), self.loss_chars, self.loss.hexdigest(), self.chars


def read_back(formatted: DataFrame) -> DataFrame:
    """Turn and loss digests of each conversation, from ``format_turns`` rows that lie together in order."""
    names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, digest = None, None
        for batch in slices(batches, "formatted"):
            done, rows = [], batch.to_pylist()
            edges = [0, *(i for i in range(1, len(rows)) if rows[i]["conv_id"] != rows[i - 1]["conv_id"]), len(rows)]
            for a, b in zip(edges[:-1], edges[1:], strict=True):
                if digest is None or rows[a]["conv_id"] != now:
                    if digest is not None:
                        done.append(digest.row(now))
                    now, digest = rows[a]["conv_id"], _Digest()
                digest.read(rows[a:b])
            if done:
                yield pa.RecordBatch.from_pylist([dict(zip(names, r, strict=True)) for r in done], schema)
        if digest is not None:
            yield pa.RecordBatch.from_pylist([dict(zip(names, digest.row(now), strict=True))], schema)

    kinds = [pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]
    schema = pa.schema(list(zip(names, kinds, strict=True)))
    spark_kinds = ["long", "long", "string", "long", "string", "long"]
    return formatted.mapInArrow(read, ", ".join(f"{n} {k}" for n, k in zip(names, spark_kinds, strict=True)))


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Formats whole conversations and returns what can be read back from the result.

    Turns go by ``turn`` (nulls first), then role and text. One row per conversation; no turns give
    no rows. A conversation's turns pass through one task as a stream, since a digest needs them in
    order; formatting itself takes every turn alone.
    """
    order = ["conv_id", "turn", "role", "text"]
    together = turns.select(*order).repartition("conv_id").sortWithinPartitions(*order)
    return read_back(format_turns(together))

"""Spelling variants: words of a corpus that differ by one letter, grouped under the commonest form.

Two words that differ by one letter agree in a whole half of either. So words are dealt out twice, by
their last three letters and by their first three, and each deal finds the pairs that agree on
that side. A task indexes its words as one text with a delimiter between them (an FM-index: the
order of all suffixes, stored as the letters before them). A search is a range of that order, which
narrows with each letter read towards the front. It matches one half exactly and goes on through the
other with one letter left out, put in or replaced. Turned-round words give the other direction.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskweave.llm.words import TO_LOWER, Words, find_runs, slices, text_bytes
from riskweave.session import checkpoint_root, scratch_path, stored

LEAST_LETTERS = 6
LEAST_COUNT = 5
RATIO = 5  # how many times commoner a word's form has to be
_ANCHOR = 3  # letters that both words of a pair have at one end: half of the shortest word
_BLOCK = 100_000  # words that are indexed together
_TOGETHER = 5_000  # searches that run side by side
_IS_LETTER = np.zeros(256, bool)
_IS_LETTER[ord("a") : ord("z") + 1] = True
_ACCENTED = 0xC3  # first byte of the characters U+00C0 to U+00FF


def letter_runs(texts: pa.Array) -> Words:
    """Runs of the letters A-Z, a-z and U+00C0 to U+00FF, with A-Z as a-z."""
    data, text_start = text_bytes(texts)
    data = TO_LOWER[data]
    accented = data == _ACCENTED
    inside = _IS_LETTER[data] | accented
    inside[1:] |= accented[:-1]
    return find_runs(data, text_start, inside)


def count_words(docs: DataFrame) -> DataFrame:
    """``word, n``: the letter runs of all whole texts that have at least six letters and occur at least five times."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", 2 << 20):
            runs = letter_runs(batch.column("text"))
            _, which, n = np.unique(runs.hash, return_index=True, return_counts=True)
            data = runs.data.tobytes()
            spans = zip(runs.start[which].tolist(), runs.end[which].tolist(), n.tolist(), strict=True)
            found = [(data[a:b].decode(), n) for a, b, n in spans if b - a >= LEAST_LETTERS]
            found = [(word, n) for word, n in found if len(word) >= LEAST_LETTERS]
            columns = [pa.array([w for w, _ in found], pa.string()), pa.array([n for _, n in found], pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, ["word", "n"])

    words = docs.select("text").mapInArrow(count, "word string, n long")
    return words.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= LEAST_COUNT)


class WordIndex:
    """An FM-index over distinct sorted ``words`` of Latin-1 letters, searched from their ends to their fronts."""

    def __init__(self, words: list[str]):
        text = np.frombuffer("\0".join(["", *words, ""]).encode("latin-1"), np.uint8)
        n = len(text)
        delimiters = np.flatnonzero(text == 0)
        left = delimiters[np.searchsorted(delimiters, np.arange(n))] - np.arange(n)  # letters up to the word's end
        rank, reach = text.astype(np.int64), 1
        while reach <= left.max():  # suffixes are in the order of their first reach letters
            beyond = np.zeros(n, np.int64)
            beyond[:-reach] = rank[reach:] + 1
            rank = np.unique(rank * (n + 257) + np.where(left >= reach, beyond, 0), return_inverse=True)[1]
            reach *= 2
        order = np.argsort(rank, kind="stable")
        self.n, self.n_words = n, len(words)
        self.letters = np.unique(text[text > 0]).astype(np.int64)
        self.before = np.sort(text[order - 1] * np.int64(n + 1) + np.arange(n))

    def extend(self, letter: np.ndarray | int, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ranges of suffixes that have ``letter`` before those from ``low`` to ``high``."""
        first = letter * np.int64(self.n + 1)
        return np.searchsorted(self.before, first + low), np.searchsorted(self.before, first + high)

    def one_letter_off(self, words: list[str], exact: np.ndarray, own: np.ndarray) -> np.ndarray:
        """Pairs ``(i, j)``: word ``i`` turns into the indexed word ``j`` by one change before its last ``exact[i]`` letters.

        ``own`` is 1 for words that are indexed themselves.
        """
        text = np.frombuffer("\0".join(["", *words]).encode("latin-1"), np.uint8).astype(np.int64)
        ends = np.cumsum([0, *(len(w) + 1 for w in words[:-1])]) if words else np.zeros(0, np.int64)  # each word's place 0
        left = np.array([len(w) for w in words], np.int64)
        zone = left - exact
        word = np.arange(len(words))
        low, high = np.zeros(len(words), np.int64), np.full(len(words), self.n_words + 1)
        changed = [np.zeros(0, np.int64)] * 4  # word, letters left, low, high
        found = []
        while len(word) or len(changed[0]):
            w, rest, a, b = changed
            # Searches with their change behind them read on; at a word's front they end at a delimiter.
            done = rest == 0
            a, b = self.extend(text[ends[w] + rest], a, b)
            some = a < b
            found.append(np.column_stack([w, a - 1])[some & done])
            reading = some & ~done
            new = [(w[reading], rest[reading] - 1, a[reading], b[reading])]
            # The others branch, once they are past the part that has to be the same.
            alive = high - low > own[word]
            word, left, low, high = word[alive], left[alive], low[alive], high[alive]
            at = np.flatnonzero(left <= zone[word])
            inner = at[left[at] > 0]
            new.append((word[inner], left[inner] - 1, low[inner], high[inner]))
            next_letter = text[ends[word] + left]
            each = np.repeat(at, len(self.letters))
            letter = np.tile(self.letters, len(at))
            a, b = self.extend(letter, low[each], high[each])
            some = a < b
            each, letter, a, b = each[some], letter[some], a[some], b[some]
            new.append((word[each], left[each], a, b))
            other = (left[each] > 0) & (letter != next_letter[each])
            new.append((word[each][other], left[each][other] - 1, a[other], b[other]))
            changed = [np.concatenate(x) for x in zip(*new, strict=True)]
            going = left > 0
            word, left = word[going], left[going] - 1
            low, high = self.extend(next_letter[going], low[going], high[going])
        return np.unique(np.concatenate(found), axis=0) if found else np.zeros((0, 2), np.int64)


def _dealt(words: DataFrame) -> DataFrame:
    """``words`` twice, by the letters at either end, as ``turned, anchor, cell, indexed, asked, word, n``.

    Words of one ending that exceed a block are cut into parts, and every part meets every other.
    """
    ends = F.array(
        F.struct(F.lit(False).alias("turned"), F.right("word", F.lit(_ANCHOR)).alias("anchor")),
        F.struct(F.lit(True).alias("turned"), F.left("word", F.lit(_ANCHOR)).alias("anchor")),
    )
    rows = words.select("word", "n", F.inline(ends))
    sizes = rows.groupBy("turned", "anchor").agg(F.ceil(F.count(F.lit(1)) / _BLOCK).cast("int").alias("parts"))
    part = F.pmod(F.xxhash64("word"), F.col("parts")).cast("int")
    rows = rows.join(sizes, ["turned", "anchor"]).withColumn("part", part)
    cells = F.expr("filter(sequence(0, parts * parts - 1), c -> c div parts = part or c % parts = part)")
    rows = rows.withColumn("cell", F.explode(cells))
    blocks = max(1, math.ceil(words.count() / _BLOCK))
    whole = F.col("parts") == 1
    return rows.select(
        "turned", F.when(whole, F.lit("")).otherwise(F.col("anchor")).alias("anchor"),
        F.when(whole, F.pmod(F.xxhash64("anchor"), F.lit(blocks))).otherwise(F.col("cell")).alias("cell"),
        F.expr("cell div parts = part").alias("indexed"), F.expr("cell % parts = part").alias("asked"), "word", "n",
    )


def near_words(words: DataFrame) -> DataFrame:
    """``word, near, near_n``: all pairs of ``words`` (``word, n``, distinct) that one letter put in, left out or replaced makes equal.

    Words have at least six letters, all of them Latin-1. Both orders of a pair are returned.
    """

    def search(rows: pa.Table) -> pa.Table:
        turned = rows["turned"][0].as_py()
        table = rows.select(["word", "n", "indexed", "asked"]).to_pydict()
        spelled = [w[::-1] if turned else w for w in table["word"]]
        order = sorted((s, i) for i, s in enumerate(spelled) if table["indexed"][i])
        asked = [i for i, x in enumerate(table["asked"]) if x]
        index = WordIndex([s for s, _ in order])
        found_at = np.array([i for _, i in order], np.int64)
        pairs = [np.zeros((0, 2), np.int64)]
        for k in range(0, len(asked), _TOGETHER):
            some = np.array(asked[k : k + _TOGETHER])
            length = np.array([len(spelled[i]) for i in some])
            exact = length // 2 if turned else length - length // 2
            found = index.one_letter_off([spelled[i] for i in some], exact, np.array([table["indexed"][i] for i in some], np.int64))
            pairs.append(np.column_stack([some[found[:, 0]], found_at[found[:, 1]]]))
        of, near = np.concatenate(pairs).T
        return pa.table({"word": rows["word"].take(pa.array(of)), "near": rows["word"].take(pa.array(near)), "near_n": rows["n"].take(pa.array(near))})

    found = _dealt(words).groupBy("turned", "anchor", "cell").applyInArrow(search, "word string, near string, near_n long")
    return found.distinct()


def variant_groups(words: DataFrame) -> DataFrame:
    """Each of ``words`` (``word, n``) with its commonest near word, if that is common enough to be its form.

    Returns ``word, form, root, n, n_near, form_n``. ``form`` is the near word with the largest ``n``,
    the first in code-point order among equals, if it is at least ``RATIO`` times as common as the
    word. ``root`` is where following the forms ends.
    """
    spark = words.sparkSession
    best = F.min(F.struct((-F.col("near_n")).alias("less"), F.col("near").alias("form")))
    near = near_words(words).groupBy("word").agg(F.count(F.lit(1)).alias("n_near"), best.alias("best"))
    form_n = -F.col("best.less")
    some = form_n >= RATIO * F.col("n")
    joined = words.join(near, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(some, F.col("best.form")).alias("form"), F.when(some, form_n).alias("form_n"),
    )
    joined = stored(joined, scratch_path(spark, "word-forms"))
    links = joined.where("form is not null").select("word", F.col("form").alias("root"))
    # Every form is RATIO times commoner than the last, which bounds the way to the root; each round doubles the steps.
    steps = math.log((joined.agg(F.max("n")).first()[0] or 1), RATIO)
    for _ in range(math.ceil(math.log2(max(steps, 1)))):
        onward = links.select(F.col("word").alias("root"), F.col("root").alias("next"))
        links = links.join(onward, "root", "left").select("word", F.coalesce("next", "root").alias("root")).checkpoint()
    return joined.join(links, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )


def spelling_variants(docs: DataFrame) -> DataFrame:
    """The words of all texts in ``docs`` under their commonest forms, as ``variant_groups`` returns them.

    Only the column ``text`` is read. Null and empty texts have no words; repeated rows count each time.
    """
    checkpoint_root(docs.sparkSession)
    return variant_groups(stored(count_words(docs), scratch_path(docs.sparkSession, "word-counts")))

"""Toxicity scores from two language models, one of toxic and one of ordinary labelled documents.

Both are Kneser-Ney models over the bytes inside words: the probability of a byte after the five
before it. Each class has its own discounted counts and backs off to shared continuation counts, so
that what neither class has often seen speaks for neither. A word's evidence is the difference of
its log-likelihoods under the two models, divided by its length. A text is judged by its most
telling words and by the average over all of it, weighed by a logistic regression on labelled
documents that the counts didn't use.

The counts come from all labelled documents but those that the regression is fitted on, at most
``PER_CLASS`` of each label. The models are Spark tables that hold every byte sequence met. Texts are
read once, into packed blocks of word counts, to which the labels are joined. A finished model of at
most ``SHARED_KEYS`` sequences goes to every worker as two sorted arrays. A larger one stays a table,
from which each block gets the evidence of the sequences that occur in it. Scores are the same.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskweave.llm.words import Words, slices, split_words, text_bytes
from riskweave.session import scratch_path, stored

PER_CLASS = 2_500
SHARED_KEYS = 8_000_000  # of 16 bytes each
TOXIC_FROM = 0.7
RIDGE = 0.01
_CONTEXT = 5
_DISCOUNT = 0.75
_EDGE = 0x20
_BLOCK = 12 << 20  # bytes of text
_PART = 1 << 20  # bytes of text whose words are counted at once
_TOP = 3  # most telling words that are averaged
_FEATURES = ["top", "top_mean", "mean"]


class Model(NamedTuple):
    evidence: DataFrame  # ``key, value``: log-likelihood ratios, toxic to ordinary, of sequences and contexts
    weights: np.ndarray  # of the features, the last one for a constant


def _word_grams(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Byte sequences of the words in ``data`` and how many each word has: one per byte, one for its end."""
    sizes = end - start + 1
    begins = np.cumsum(sizes) - sizes
    age = np.arange(sizes.sum()) - np.repeat(begins, sizes)
    taken = np.minimum(np.repeat(start, sizes) + age, len(data) - 1)
    stream = data[taken].astype(np.uint64)
    stream[begins + sizes - 1] = _EDGE
    grams = stream.copy()
    for back in range(1, _CONTEXT + 1):
        before = np.concatenate([np.zeros(back, np.uint64), stream[:-back]])[: len(stream)]
        before[age < back] = 0
        before[age == back - 1] = _EDGE
        grams |= before << np.uint64(8 * back)
    return grams.astype(np.int64), sizes


def _spelled(words: Words, which: np.ndarray) -> pa.Array:
    """The words ``which`` as strings."""
    sizes = words.end[which] - words.start[which]
    offsets = np.concatenate([[0], np.cumsum(sizes)])
    taken = np.arange(offsets[-1]) + np.repeat(words.start[which] - offsets[:-1], sizes)
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(words.data[taken])]
    return pa.Array.from_buffers(pa.string(), len(which), buffers)


def _pack(**columns: pa.Array | np.ndarray) -> bytes:
    """``columns`` of any lengths, compressed."""
    values = [x if isinstance(x, pa.Array) else pa.array(x) for x in columns.values()]
    lists = [pa.ListArray.from_arrays(pa.array([0, len(x)], pa.int32()), x) for x in values]
    batch, sink = pa.RecordBatch.from_arrays(lists, list(columns)), pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, batch.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as stream:
        stream.write_batch(batch)
    return sink.getvalue().to_pybytes()


class Block(NamedTuple):
    """Word counts of a block of texts."""

    spelled: pa.Array  # the distinct words
    sizes: np.ndarray  # each text's number of distinct words
    word: np.ndarray  # for each text in turn, the places of its words in spelled
    n: np.ndarray  # how often the text has them


def _unpack(packed: bytes) -> Block:
    batch = pa.ipc.open_stream(packed).read_next_batch()
    spelled, sizes, steps, n = (batch.column(c).values for c in ("spelled", "sizes", "steps", "n"))
    return Block(spelled, sizes.to_numpy(), np.cumsum(steps.to_numpy(), dtype=np.int64), n.to_numpy())


def _count_words(texts: pa.Array) -> tuple[np.ndarray, pa.Array, np.ndarray, np.ndarray, np.ndarray]:
    """The distinct words' hashes, ascending, and spelling; then ``sizes, word, n`` as in :class:`Block`."""
    words = split_words(texts, lower=True)
    keys, which, word = np.unique(words.hash, return_index=True, return_inverse=True)
    text = np.repeat(np.arange(len(texts)), np.diff(words.first))
    cells, n = np.unique(text * len(keys) + word, return_counts=True)
    text, word = np.divmod(cells, max(len(keys), 1))
    sizes = np.bincount(text, minlength=len(texts))
    return keys, _spelled(words, which), sizes.astype(np.int32), word.astype(np.int32), n.astype(np.int32)


def _packed_words(texts: pa.RecordBatch) -> bytes:
    """The word counts of the column ``text``, packed.

    They are counted in parts, since the places of all words take many times the memory of the texts.
    """
    parts = [_count_words(part.column("text")) for part in slices(iter([texts]), "text", _PART)]
    keys, spelled, sizes, word, n = zip(*parts, strict=True)
    _, which, place = np.unique(np.concatenate(keys), return_index=True, return_inverse=True)
    begins = np.cumsum([0, *map(len, keys)])
    word = np.concatenate([place[begin + own] for begin, own in zip(begins, word, strict=False)])
    return _pack(
        spelled=pa.concat_arrays(spelled).take(pa.array(which)), sizes=np.concatenate(sizes),
        steps=np.diff(word, prepend=0).astype(np.int32), n=np.concatenate(n),
    )


def _text_blocks(docs: DataFrame) -> DataFrame:
    """``block, ids, packed``: blocks of texts with their documents' ids, written once."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", _BLOCK):
            ids = pa.ListArray.from_arrays(pa.array([0, batch.num_rows], pa.int32()), batch.column("doc_id"))
            yield pa.RecordBatch.from_arrays([ids, pa.array([_packed_words(batch)], pa.binary())], ["ids", "packed"])

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    blocks = texts.mapInArrow(read, "ids array<long>, packed binary").withColumn("block", F.monotonically_increasing_id())
    return stored(blocks, scratch_path(docs.sparkSession, "text-words"))


def _with_found(blocks: DataFrame, asked: DataFrame, table: DataFrame, work: Callable, schema: str) -> DataFrame:
    """``work`` on each block and what ``table`` (``key, value``) has of the rows ``asked`` (``block, key``) for it.

    Compressed, the table looks small enough to broadcast, but it grows with the input.
    """
    found = asked.withColumnRenamed("block", "of_block").join(table.hint("merge"), "key")
    return blocks.groupBy("block").cogroup(found.groupBy("of_block")).applyInArrow(work, schema)


def _block_grams(block: Block) -> tuple[np.ndarray, np.ndarray]:
    data, edges = text_bytes(block.spelled)
    return _word_grams(data, edges[:-1], edges[1:])


def _block_labels(blocks: DataFrame, labels: DataFrame) -> DataFrame:
    """``block, labels``: how often ``labels`` names each text of a block as toxic and as ordinary, packed."""

    def pack(found: pa.Table) -> pa.Table:
        places, values = found["place"].to_numpy(), found["value"].to_numpy()
        toxic, ordinary = (np.bincount(places[values == x], minlength=places.max() + 1).astype(np.int32) for x in (1, 0))
        return pa.table({"block": found["block"][:1], "labels": pa.array([_pack(toxic=toxic, ordinary=ordinary)], pa.binary())})

    asked = blocks.select("block", F.posexplode("ids").alias("place", "key"))
    known = labels.select(F.col("doc_id").alias("key"), F.col("toxic").alias("value"))
    found = asked.join(known.hint("merge"), "key").select("block", "place", "value")
    packed = found.groupBy("block").applyInArrow(pack, "block long, labels binary")
    return stored(packed, scratch_path(blocks.sparkSession, "text-labels"))


def _labelled_blocks(blocks: DataFrame, labels: DataFrame) -> DataFrame:
    """``packed, labels`` of the blocks with labelled texts.

    Packed, the labels take less than a byte a text, so Spark can send them to the blocks, which
    are nearly as large as the texts, and not the other way round.
    """
    return blocks.select("block", "packed").join(_block_labels(blocks, labels), "block").select("packed", "labels")


def _gram_counts(blocks: DataFrame, labels: DataFrame) -> DataFrame:
    """``gram, toxic, ordinary``: how often each byte sequence occurs in documents of each label."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for packed, labels in zip(batch.column("packed"), batch.column("labels"), strict=True):
                block, named = _unpack(packed.as_py()), pa.ipc.open_stream(labels.as_py()).read_next_batch()
                grams, sizes = _block_grams(block)
                met, place = np.unique(grams, return_inverse=True)
                counts = []
                for label in ("toxic", "ordinary"):
                    of_text = named.column(label).values.to_numpy()
                    of_text = np.pad(of_text, (0, len(block.sizes) - len(of_text)))
                    of_word = np.bincount(block.word, np.repeat(of_text, block.sizes) * block.n, len(block.spelled))
                    counts.append(np.bincount(place, np.repeat(of_word, sizes), len(met)).astype(np.int64))
                some = counts[0] + counts[1] > 0
                yield pa.RecordBatch.from_arrays([pa.array(x[some]) for x in (met, *counts)], ["gram", "toxic", "ordinary"])

    seen = _labelled_blocks(blocks, labels).mapInArrow(count, "gram long, toxic long, ordinary long")
    return seen.groupBy("gram").agg(F.sum("toxic").alias("toxic"), F.sum("ordinary").alias("ordinary"))


def _last_bytes(column: str, n: int) -> Column:
    return F.col(column).bitwiseAND(F.lit((1 << 8 * n) - 1))


def _shared(grams: DataFrame) -> DataFrame:
    """``ending, shared``: probability of a sequence's last byte after all but its first, from both classes.

    Starts from equal chances and takes in one more byte of context at a time. What counts is in how
    many longer sequences a sequence was met, not how often; the discount goes to the shorter context.
    """
    endings, longer = [], grams.select(F.col("gram").alias("ending"))
    for size in range(_CONTEXT, 0, -1):
        longer = longer.groupBy(_last_bytes("ending", size).alias("ending")).agg(F.count(F.lit(1)).alias("met")).checkpoint()
        endings.append(longer)
    likely = grams.sparkSession.sql("select 0L as shorter, 1 / 256d as shared")
    for size, level in enumerate(reversed(endings)):
        context = Window.partitionBy(F.shiftright("ending", 8))  # at most 256 rows, one per next byte
        total, kinds = F.sum("met").over(context), F.count(F.lit(1)).over(context)
        level = level.select(
            "ending", _last_bytes("ending", size).alias("shorter"),
            (F.greatest(F.col("met") - _DISCOUNT, F.lit(0.0)) / total).alias("own"), (_DISCOUNT * kinds / total).alias("spare"),
        )
        level = level.join(likely.hint("merge"), "shorter").select("ending", (F.col("own") + F.col("spare") * F.col("shared")).alias("shared"))
        likely = level.withColumnRenamed("ending", "shorter")
    return level


def _evidence(grams: DataFrame) -> DataFrame:
    """``key, value``: the evidence of each sequence, and under ``-1 - context`` that of bytes a context was never seen with."""
    context = Window.partitionBy(F.shiftright("gram", 8))
    likely, spare = [], []
    for c in ("toxic", "ordinary"):
        total, kinds = F.sum(c).over(context), F.count_if(F.col(c) > 0).over(context)
        spare.append(F.when(total > 0, _DISCOUNT * kinds / total).otherwise(1.0).alias(f"spare_{c}"))
        likely.append((F.greatest(F.col(c) - _DISCOUNT, F.lit(0.0)) / F.greatest(total, F.lit(1))).alias(f"own_{c}"))
    rows = grams.select("gram", _last_bytes("gram", _CONTEXT).alias("ending"), *likely, *spare).join(_shared(grams).hint("merge"), "ending")
    toxic, ordinary = (F.col(f"own_{c}") + F.col(f"spare_{c}") * F.col("shared") for c in ("toxic", "ordinary"))
    backoff = F.ln(F.col("spare_toxic") / F.col("spare_ordinary"))
    rows = rows.select("gram", F.ln(toxic / ordinary).alias("value"), backoff.alias("backoff")).checkpoint()
    contexts = rows.groupBy((-1 - F.shiftright("gram", 8)).alias("key")).agg(F.max("backoff").alias("value"))
    return rows.select(F.col("gram").alias("key"), "value").union(contexts).checkpoint()


def _lookup(keys: np.ndarray, values: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Values of the ``wanted`` among the sorted ``keys``, and which of them are there."""
    if len(keys) == 0:
        return np.zeros(len(wanted)), np.zeros(len(wanted), bool)
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return values[at], keys[at] == wanted


def features(sizes: np.ndarray, scores: np.ndarray, n: np.ndarray) -> np.ndarray:
    """Per text: its most telling word, the mean of its three most telling, the average over all words.

    ``sizes`` has each text's number of distinct words, ``scores`` and ``n`` their scores and counts.
    """
    out = np.zeros((len(sizes), 3))
    text = np.repeat(np.arange(len(sizes)), sizes)
    times = np.minimum(n, _TOP)
    repeated, of = np.repeat(scores, times), np.repeat(text, times)
    order = np.lexsort((-repeated, of))
    first = np.searchsorted(of, np.arange(len(sizes)))
    best = order[np.arange(len(order)) - first[of] < _TOP]
    some = sizes > 0
    out[some, 0] = repeated[order[first[some]]]
    out[:, 1] = np.bincount(of[best], repeated[best], len(sizes)) / _TOP
    out[some, 2] = (np.bincount(text, scores * n, len(sizes)) / np.maximum(np.bincount(text, n, len(sizes)), 1))[some]
    return out


def _measured_block(block: Block, ids: pa.Array, keys: np.ndarray, values: np.ndarray) -> pa.RecordBatch:
    """``doc_id`` and the features of a block's texts, given the evidence ``values`` of the sorted ``keys``."""
    grams, sizes = _block_grams(block)
    own, known = _lookup(keys, values, grams)
    backed, seen = _lookup(keys, values, -1 - (grams >> 8))
    told = np.where(known, own, np.where(seen, backed, 0.0))
    scores = np.add.reduceat(told, np.cumsum(sizes) - sizes) / sizes if len(sizes) else np.zeros(0)
    measured = features(block.sizes, scores[block.word], block.n)
    return pa.RecordBatch.from_arrays([ids, *map(pa.array, measured.T.copy())], ["doc_id", *_FEATURES])


def _sorted_arrays(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    keys, values = table["key"].to_numpy(), table["value"].to_numpy()
    order = np.argsort(keys)
    return keys[order], values[order]


def _measured(blocks: DataFrame, evidence: DataFrame) -> DataFrame:
    """``doc_id`` and the features of every text."""
    schema = "doc_id long, top double, top_mean double, mean double"
    if evidence.count() <= SHARED_KEYS:
        model = blocks.sparkSession.sparkContext.broadcast(_sorted_arrays(evidence.toArrow()))

        def measure_here(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for ids, packed in zip(batch.column("ids"), batch.column("packed"), strict=True):
                    yield _measured_block(_unpack(packed.as_py()), ids.values, *model.value)

        return blocks.select("ids", "packed").mapInArrow(measure_here, schema)

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for number, packed in zip(batch.column("block"), batch.column("packed"), strict=True):
                grams = np.unique(_block_grams(_unpack(packed.as_py()))[0])
                keys = np.concatenate([grams, np.unique(-1 - (grams >> 8))])
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(keys), number.as_py())), pa.array(keys)], ["block", "key"])

    def measure(blocks: pa.Table, found: pa.Table) -> pa.Table:
        block, ids = _unpack(blocks["packed"][0].as_py()), blocks["ids"].combine_chunks().flatten()
        return pa.Table.from_batches([_measured_block(block, ids, *_sorted_arrays(found))])

    asked = blocks.select("block", "packed").mapInArrow(ask, "block long, key long")
    return _with_found(blocks, asked, evidence, measure, schema)


def _probability(weights: np.ndarray, values: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(values @ weights[:-1] + weights[-1], -30, 30)))


def _logistic(values: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Logistic regression by Newton's method; the ridge is small beside features of a few tenths."""
    x = np.column_stack([values, np.ones(len(values))])
    weights = np.zeros(x.shape[1])
    for _ in range(30):
        p = _probability(weights, values)
        slope = x.T @ (labels - p) - RIDGE * weights
        weights = weights + np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + RIDGE * np.eye(len(weights)), slope)
    return weights


def _fit(blocks: DataFrame, labels: DataFrame, per_class: int) -> tuple[Model, DataFrame]:
    """The model and the features of all texts in ``blocks``."""
    draw = F.xxhash64("doc_id", F.lit("weights"))
    known = labels.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("toxic").cast("int").alias("toxic")).where("toxic in (0, 1)")
    drawn = known.where(F.pmod(draw, F.lit(4)) == 0)
    parts = [drawn.where(F.col("toxic") == x).orderBy(draw, "doc_id").limit(per_class) for x in (0, 1)]
    held_back = F.broadcast(parts[0].union(parts[1]))
    grams = _gram_counts(blocks, known.join(held_back.select("doc_id"), "doc_id", "left_anti")).checkpoint()
    evidence = _evidence(grams)
    measured = stored(_measured(blocks, evidence), scratch_path(blocks.sparkSession, "text-features"))
    weights = np.zeros(len(_FEATURES) + 1)
    if all(grams.agg(F.sum("toxic"), F.sum("ordinary")).first()):
        table = measured.join(held_back, "doc_id").toArrow()
        values = np.column_stack([table[c].to_numpy() for c in _FEATURES])
        weights = _logistic(values, table["toxic"].to_numpy().astype(float))
    return Model(evidence, weights), measured


def _scored(measured: DataFrame, weights: np.ndarray) -> DataFrame:
    terms = [F.col(c) * float(w) for c, w in zip(_FEATURES, weights[:-1], strict=True)]
    odds = sum(terms, F.lit(float(weights[-1])))
    return measured.select("doc_id", (1 / (1 + F.exp(-odds))).alias("score"))


def fit(docs: DataFrame, labels: DataFrame, per_class: int = PER_CLASS) -> Model:
    """Fits the models on the documents that ``labels`` (``doc_id``, ``toxic`` 0 or 1) names.

    A quarter of each label's documents, at most ``per_class``, gives the regression and the others
    the counts. They are drawn by a hash of the id. Without any labelled document of one kind the
    model knows nothing and every text scores 0.5.
    """
    return _fit(_text_blocks(docs), labels, per_class)[0]


def score(docs: DataFrame, model: Model) -> DataFrame:
    """``doc_id, score``: 0 to 1, higher where a text is likelier toxic. Null and empty texts have no
    telling words; repeated rows score alike."""
    return _scored(_measured(_text_blocks(docs), model.evidence), model.weights)


def fit_and_score(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The scores of ``docs`` by a model fitted on those that ``labels`` names; reads the texts once."""
    model, measured = _fit(_text_blocks(docs), labels, PER_CLASS)
    return _scored(measured, model.weights)


def held_out(doc_id: str = "doc_id"):
    """True for the third of all ids whose labels are never learned from."""
    return F.crc32(F.col(doc_id).cast("string")) % 3 == 1


def toxicity_scores(spark: SparkSession, base: str) -> DataFrame:
    """Toxicity score and decision for every document."""
    docs = spark.read.parquet(f"{base}/documents.parquet")
    labels = spark.read.parquet(f"{base}/labels.parquet").where(~held_out())
    scored = fit_and_score(docs, labels)
    return scored.select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted")
    )

"""Behaviour sequences, vocabularies and token encoding.

A user's sequence is the sub-behaviour code of each valid browse event as a string token,
ordered by ``ts + behavior`` with ties broken by token. Events are first collapsed into runs
of identical (user, order key, token), a map-side combined count, so a shared account with
millions of events ships one entry per distinct (order key, token) instead of per event.

Vocabularies are counted straight from the browse rows: the tokens of all sequences are
exactly the sub-behaviour codes of the valid rows, so no sequence is built to count them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskweave.functions.arrays import pad_ids, share_equal, truncate_tokens
from riskweave.operators.cutoff import hot_keys, salted_join
from riskweave.operators.ranking import global_positions, running_totals, tasks_for

UNKNOWN = "UNKNOWN"
PAD = "<pad>"
PAD_ID = 0
MIN_COUNT = 5
MIN_LENGTH = 5
MAX_TOKENS = 1000
MAX_UNKNOWN_SHARE = 0.4
PADDED_LENGTH = 500


def token_column() -> Column:
    return F.col("sub_behavior").cast("string")


def order_key() -> Column:
    """The sequence ordering key: event time plus behaviour code, ties broken by token."""
    return (F.col("ts") + F.col("behavior")).cast("long")


def event_runs(browse: DataFrame, order: Column) -> DataFrame:
    """(user_id, ord, token, n): how often each user has each token at each place of ``order``."""
    return browse.groupBy("user_id", order.alias("ord"), token_column().alias("token")).agg(
        F.count(F.lit(1)).alias("n")
    )


def _expand(runs: Column, value: str = "token") -> Column:
    return F.flatten(F.transform(runs, lambda r: F.array_repeat(r[value], r["n"].cast("int"))))


def events_of(browse: DataFrame, users: DataFrame) -> DataFrame:
    """The events of ``users`` only, so that no sequence of another user is built."""
    return salted_join(browse, users.select("user_id").distinct(), "user_id")


def ordered_sequences(browse: DataFrame, order: Column, descending: bool = False) -> DataFrame:
    """(user_id, tokens) over valid browse rows, sorted by (order, token)."""
    return sequences_of(event_runs(browse, order), descending)


def sequences_of(runs: DataFrame, descending: bool = False) -> DataFrame:
    """(user_id, tokens) from the counted runs of :func:`event_runs`."""
    seq = runs.groupBy("user_id").agg(
        F.sort_array(F.collect_list(F.struct("ord", "token", "n")), asc=not descending).alias("runs")
    )
    return seq.select("user_id", _expand(F.col("runs")).alias("tokens"))


def behavior_sequences(browse: DataFrame) -> DataFrame:
    """Every valid event's token per user, ascending by ts + behavior, ties by token."""
    return ordered_sequences(browse, order_key())


def recent_first_sequences(browse: DataFrame) -> DataFrame:
    """Every valid event's token per user, newest first (ts descending, ties by token descending)."""
    return ordered_sequences(browse, F.col("ts").cast("long"), descending=True)


def sequence_pieces(browse: DataFrame, n: int = MAX_TOKENS) -> DataFrame:
    """(user_id, piece, tokens, length): each whole sequence cut into pieces of ``n`` tokens.

    Places come from a running count over the runs, so a long sequence is never one list and
    never in one task. The number of tasks follows the number of events.
    """
    tasks = tasks_for(browse)
    runs = event_runs(browse, order_key()).withColumn("place", F.struct("ord", "token")).withColumn("upto", F.col("n"))
    placed = running_totals(runs, "user_id", "place", ["upto"], tasks).withColumn("at", F.col("upto") - F.col("n"))
    lengths = placed.groupBy("user_id").agg(F.max("upto").alias("length"))
    lengths = lengths.select("user_id", F.explode(F.expr(f"sequence(0L, (length - 1) div {n})")).alias("piece"), "length")
    parts = placed.withColumn("piece", F.explode(F.expr(f"sequence(at div {n}, (at + n - 1) div {n})")))
    first, end = F.greatest("at", F.col("piece") * n), F.least(F.col("at") + F.col("n"), (F.col("piece") + 1) * n)
    parts = parts.select("user_id", "piece", first.alias("ord"), "token", (end - first).alias("n"))
    pieces = parts.repartition(tasks, "user_id", "piece").groupBy("user_id", "piece").agg(F.sort_array(F.collect_list(F.struct("ord", "token", "n"))).alias("runs"))
    return pieces.join(lengths.repartition(tasks, "user_id", "piece"), ["user_id", "piece"]).select(
        "user_id", (F.col("piece") + 1).cast("int").alias("piece"), _expand(F.col("runs")).alias("tokens"), "length"
    )


def sequence_heads(
    browse: DataFrame, n: int = MAX_TOKENS, rows_per_task: int = 2_000_000, last: bool = False
) -> DataFrame:
    """(user_id, tokens, length): the first (or ``last``) ``n`` tokens of each sequence and its full length.

    Never builds a whole sequence. Runs of a hot user are spread over salt buckets sized to
    ``rows_per_task``; each bucket keeps only its first ``n`` runs, and the user's heads are
    merged from at most ``n`` runs per bucket.
    """
    runs = event_runs(browse, order_key())
    salts = F.broadcast(hot_keys(runs, "user_id", rows_per_task))
    salted = runs.join(salts, "user_id", "left").withColumn(
        "_salt",
        F.when(F.col("_n_salts").isNull(), F.lit(0)).otherwise(
            F.pmod(F.xxhash64("ord", "token"), F.col("_n_salts")).cast("int")
        ),
    )
    heads = salted.groupBy("user_id", "_salt").agg(
        F.slice(F.sort_array(F.collect_list(F.struct("ord", "token", "n")), asc=not last), 1, n).alias("head"),
        F.sum("n").alias("len"),
    )
    merged = heads.groupBy("user_id").agg(
        F.slice(F.sort_array(F.flatten(F.collect_list("head")), asc=not last), 1, n).alias("runs"),
        F.sum("len").alias("length"),
    )
    tokens = truncate_tokens(_expand(F.col("runs")), n)
    return merged.select("user_id", (F.reverse(tokens) if last else tokens).alias("tokens"), "length")


def token_counts(browse: DataFrame) -> DataFrame:
    """(token, count): occurrences of each token over all users' sequences."""
    return browse.groupBy(token_column().alias("token")).agg(F.count(F.lit(1)).alias("count"))


def distinct_vocabulary(browse: DataFrame) -> DataFrame:
    return browse.select(token_column().alias("token")).distinct()


def frequency_vocabulary(browse: DataFrame, min_count: int = MIN_COUNT) -> DataFrame:
    """Tokens seen at least ``min_count`` times, with their occurrence counts."""
    return token_counts(browse).where(F.col("count") >= min_count)


def approx_frequency_vocabulary(browse: DataFrame, min_count: int = MIN_COUNT) -> DataFrame:
    """Token counts within 1%, for token sets too large to count in memory on one machine.

    Spark's hash aggregate already combines counts map-side and spills to disk when the
    token set outgrows memory, so the distributed count is exact at any size; an exact
    count meets the 1% bound with zero error and keeps the threshold sharp at ``min_count``.
    """
    return frequency_vocabulary(browse, min_count)


def add_unknown_token(vocab: DataFrame, sentinel: str = UNKNOWN) -> DataFrame:
    """The vocabulary plus (sentinel, 1), unless the sentinel is already a token."""
    spark = vocab.sparkSession
    extra = spark.range(1).select(F.lit(sentinel).alias("token"), F.lit(1).cast("long").alias("count"))
    extra = extra.join(vocab.select("token"), "token", "left_anti")
    return vocab.select("token", F.col("count").cast("long")).unionByName(extra)


def indexed_vocabulary(vocab: DataFrame, pad: str = PAD) -> DataFrame:
    """Dense ids: 0 for the padding token, then 1.. by count descending, token ascending."""
    ranked = global_positions(
        vocab.where(F.col("token") != pad), [F.col("count").desc(), F.col("token").asc()], "token_id"
    )
    spark = vocab.sparkSession
    pad_row = spark.range(1).select(F.lit(pad).alias("token"), F.lit(0).cast("long").alias("count"), F.lit(PAD_ID).alias("token_id"))
    return ranked.select("token", "count", F.col("token_id").cast("int")).unionByName(pad_row)


def model_vocabulary(browse: DataFrame, min_count: int = MIN_COUNT) -> DataFrame:
    """The indexed vocabulary the sequence models use: frequent tokens, sentinel, padding."""
    return indexed_vocabulary(add_unknown_token(frequency_vocabulary(browse, min_count)))


def encode_tokens(sequences: DataFrame, vocab: DataFrame, tokens: str = "tokens", sentinel: str = UNKNOWN) -> DataFrame:
    """Replaces ``tokens`` by ``ids``: each token's id, a miss or null taking the sentinel's id.

    Each distinct list is taken apart once and joined to the vocabulary, whatever its size. Every
    row comes back, repeated ones as often as before; a null list stays null, an empty one empty.
    """
    marked = F.transform(tokens, lambda t: F.coalesce(t, F.lit("\0")))
    keyed = sequences.withColumn("_list", F.struct(F.xxhash64(marked), F.hash(marked), F.size(tokens)))
    lists = keyed.where(F.size(tokens) > 0).groupBy("_list").agg(F.any_value(tokens).alias("_tokens"))
    unknown = vocab.where(F.col("token") == sentinel).agg(F.max("token_id").alias("_unk"))
    places = lists.select("_list", F.posexplode("_tokens").alias("_pos", "token"))
    found = places.join(vocab.select("token", "token_id"), "token", "left").crossJoin(F.broadcast(unknown))
    place = F.struct("_pos", F.coalesce("token_id", "_unk").cast("int").alias("id"))
    encoded = found.groupBy("_list").agg(F.sort_array(F.collect_list(place)).alias("_places"))
    ids = F.coalesce(F.col("_places.id"), F.when(F.col(tokens).isNotNull(), F.array().cast("array<int>")))
    keys = [c for c in sequences.columns if c != tokens]
    return keyed.join(encoded, "_list", "left").select(*keys, ids.alias("ids"))


def encoded_sequences(browse: DataFrame, vocab: DataFrame, max_unknown_share: float = 1.0) -> DataFrame:
    """(user_id, ids): the sequences of :func:`behavior_sequences` as token ids.

    Ids are joined to the counted runs, before any list exists. Sequences with a larger share of
    unknown tokens than ``max_unknown_share`` are left out.
    """
    known = event_runs(browse, order_key()).join(vocab.select("token", "token_id"), "token", "left")
    unk = vocab.where(F.col("token") == UNKNOWN).agg(F.max("token_id").alias("_unk"))
    runs = known.crossJoin(F.broadcast(unk)).withColumn("id", F.coalesce("token_id", "_unk").cast("int"))
    unknown = F.sum(F.when(F.col("id") == F.col("_unk"), F.col("n")).otherwise(0))
    sequences = runs.groupBy("user_id").agg(
        F.sort_array(F.collect_list(F.struct("ord", "token", "id", "n"))).alias("runs"), (unknown / F.sum("n")).alias("share")
    )
    return sequences.where(F.col("share") <= max_unknown_share).select("user_id", _expand(F.col("runs"), "id").alias("ids"))


def unknown_id(vocab: DataFrame, sentinel: str = UNKNOWN) -> DataFrame:
    return vocab.where(F.col("token") == sentinel).select(F.col("token_id").alias("_unk"))


def filter_min_length(sequences: DataFrame, n: int = MIN_LENGTH, tokens: str = "tokens") -> DataFrame:
    return sequences.where(F.size(tokens) >= n)


def filter_unknown_share(
    encoded: DataFrame, vocab: DataFrame, max_share: float = MAX_UNKNOWN_SHARE, sentinel: str = UNKNOWN
) -> DataFrame:
    """Rows whose share of the sentinel's id is at most ``max_share``; whole rows only."""
    unk = F.broadcast(unknown_id(vocab, sentinel))
    return encoded.crossJoin(unk).where(share_equal("ids", F.col("_unk")) <= max_share).drop("_unk")


def model_inputs(heads: DataFrame, vocab: DataFrame) -> DataFrame:
    """Length filter, truncation, encoding, unknown-share filter and padding.

    ``heads`` holds (user_id, tokens, length) with tokens already cut to the first 1,000
    (see :func:`sequence_heads`); the same steps serve training and scoring.
    """
    kept = heads.where(F.col("length") >= MIN_LENGTH).select("user_id", truncate_tokens("tokens", MAX_TOKENS).alias("tokens"))
    encoded = encode_tokens(kept, vocab)
    filtered = filter_unknown_share(encoded, vocab)
    return filtered.select("user_id", pad_ids("ids", PADDED_LENGTH).alias("ids"))


def attach_labels(rows: DataFrame, labels: DataFrame) -> DataFrame:
    """Inner join on exact user_id with distinct valid (user_id, label) pairs."""
    return rows.join(labels, "user_id", "inner")

"""Spreads documents over shards of equal row counts, keeping linked documents together.

Balanced label propagation: every document starts in a shard drawn from its id. In each round the
documents with one text look where most of them are and move there, as far as that shard's quota
allows. Linked documents that are still apart then join the most of them. At last all are lined up by
shard and link and cut into equal parts, which makes the row counts exact and parts linked documents
only where a cut falls.

All of it is joins, counts and one distributed sort; texts are read once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskweave.operators.ranking import global_positions
from riskweave.session import checkpoint_root

ROUNDS = 4
SLACK = 1.1


def _linked(docs: DataFrame, shards: int) -> DataFrame:
    """Documents with their size, text checksum and link, the key of those that belong together.

    A link holds at most as many documents as a shard; a larger group of equal texts is dealt to
    several links by document id, since no shard can hold it.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    rows = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        (F.octet_length(text) + 16).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.xxhash64(text, F.crc32(text)).alias("same_text"),
    ).checkpoint()
    total = rows.agg(F.count(F.lit(1)).alias("n_rows"))
    parts = F.ceil(F.col("n_same") * shards / F.col("n_rows"))
    groups = rows.groupBy("same_text").agg(F.count(F.lit(1)).alias("n_same")).where("n_same > 1")
    groups = groups.crossJoin(F.broadcast(total)).select("same_text", parts.alias("parts"))
    part = F.pmod(F.xxhash64("doc_id", F.lit("part")), F.coalesce(F.col("parts"), F.lit(1)))
    return rows.join(groups, "same_text", "left").select(
        "doc_id",
        "size",
        "text_crc32",
        F.xxhash64("same_text", part).alias("link"),
        F.col("parts").isNotNull().alias("has_links"),
        F.pmod(F.xxhash64("doc_id"), F.lit(shards)).cast("int").alias("shard"),
    )


def _propagate(docs: DataFrame, shards: int, turn: int) -> DataFrame:
    """One round: links move to the shard that holds most of their documents, within quotas."""
    sizes = docs.groupBy("shard").agg(F.count(F.lit(1)).alias("n"))
    votes = docs.where("has_links").groupBy("link", "shard").agg(F.count(F.lit(1)).alias("n"))
    wanted = votes.groupBy("link").agg(
        # Ties are drawn anew each round, since the same full shards would refuse again.
        F.max(F.struct("n", F.xxhash64("link", "shard", F.lit(turn)).alias("draw"), "shard")).alias("most"),
        F.sum("n").alias("n_linked"),
    )
    moving = F.col("n_linked") - F.col("most.n")
    wanted = wanted.select("link", F.col("most.shard").alias("to_shard"), moving.alias("moving"))
    # A shard admits the share of the incoming links that its quota has room for.
    incoming = wanted.groupBy(F.col("to_shard").alias("shard")).agg(F.sum("moving").alias("incoming"))
    leaving = (
        votes.join(wanted, "link").where("shard <> to_shard").groupBy("shard").agg(F.sum("n").alias("leaving"))
    )
    quota = sizes.agg((F.sum("n") * SLACK / shards).alias("quota"))
    room = F.col("quota") - F.coalesce("n", F.lit(0)) + F.coalesce("leaving", F.lit(0))
    admitted = (
        incoming.join(sizes, "shard", "left")
        .join(leaving, "shard", "left")
        .crossJoin(F.broadcast(quota))
        .select(F.col("shard").alias("to_shard"), (room / F.greatest("incoming", F.lit(1))).alias("share"))
    )
    draw = F.pmod(F.xxhash64("link", F.lit("admit"), F.lit(turn)), F.lit(1_000_000)) / 1_000_000
    moves = wanted.join(F.broadcast(admitted), "to_shard").where(draw < F.col("share")).select("link", "to_shard")
    kept = [c for c in docs.columns if c != "shard"]
    return docs.join(moves, "link", "left").select(*kept, F.coalesce("to_shard", "shard").alias("shard"))


def _gathered(docs: DataFrame) -> DataFrame:
    """Every link in the one shard that holds most of its documents; the cuts see to the row counts."""
    votes = docs.where("has_links").groupBy("link", "shard").agg(F.count(F.lit(1)).alias("n"))
    homes = votes.groupBy("link").agg(F.max(F.struct("n", "shard")).alias("most")).select("link", F.col("most.shard").alias("home"))
    kept = [c for c in docs.columns if c != "shard"]
    return docs.join(homes, "link", "left").select(*kept, F.coalesce("home", "shard").alias("shard"))


def shard_documents(docs: DataFrame, shards: int = 40, rounds: int = ROUNDS) -> DataFrame:
    """``doc_id, size, text_crc32, shard, slot``; shards' row counts differ by one at most.

    ``docs`` has ``doc_id`` and ``text``; null texts count as empty. ``size`` is the text's UTF-8
    bytes plus 16, slots count from 0 in each shard. Repeated rows are documents of their own; with
    fewer documents than shards some shards stay empty.
    """
    checkpoint_root(docs.sparkSession)
    placed = _linked(docs, shards)
    for turn in range(rounds):
        placed = _propagate(placed.checkpoint(), shards, turn)
    placed = _gathered(placed.checkpoint())
    order = [F.col(c) for c in ("shard", "link", "doc_id", "text_crc32")]
    lined_up = global_positions(placed, order).drop("shard")
    total = lined_up.agg(F.count(F.lit(1)).alias("n_rows"))
    at = lined_up.crossJoin(F.broadcast(total)).withColumn("shard", F.expr(f"(position - 1) * {shards} div n_rows"))
    first = F.expr(f"(shard * n_rows + {shards - 1}) div {shards}")
    return at.select(
        "doc_id", "size", "text_crc32", F.col("shard").cast("int").alias("shard"), (F.col("position") - 1 - first).alias("slot")
    )


def document_shards(spark: SparkSession, base: str) -> DataFrame:
    """All documents over 40 shards with equal row counts, equal texts together where they fit."""
    placed = shard_documents(spark.read.parquet(f"{base}/documents.parquet"), 40)
    columns = ("doc_id", "size", "text_crc32")
    return placed.select(
        *columns, F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )

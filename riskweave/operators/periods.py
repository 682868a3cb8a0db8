"""Answers about trailing periods from stored summaries, without rereading the logs.

Each day or month is summed up once, when its events have arrived, in a form that can be merged: a
bitmap of banks per user and month, a sketch of frequent codes per day. Any window is answered by
merging the summaries it spans. A late event changes the summary of its own period only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskweave.operators.features import pair_index

MONTH = 2_592_000  # seconds in 30 days
DAY = 86_400
# Codes that a daily sketch follows. Counts are exact up to this many different codes; beyond it,
# an estimate is off by at most 3.5 / 16,384 of the events in the window.
TRACKED_CODES = 10_000
LEAST_SHARE = 0.005


def monthly_banks(bills: DataFrame) -> DataFrame:
    """``user_id, period, part, bills, banks``: number of bills and a bitmap of their banks per user and 30 days.

    ``part`` numbers the bitmaps, each of which has room for 32,768 bank ids. Bills of unknown time are left out.
    """
    return bills.where("ts > 0").groupBy(
        "user_id", F.expr(f"ts div {MONTH}").alias("period"), F.bitmap_bucket_number("bank_id").alias("part")
    ).agg(F.count(F.lit(1)).alias("bills"), F.bitmap_construct_agg(F.bitmap_bit_position("bank_id")).alias("banks"))


def bank_relations(months: DataFrame, n: int = 12) -> DataFrame:
    """``user_id, period, bill_count, bank_count`` over the ``n`` periods up to each that has a bill, from ``monthly_banks``."""
    parts = months.select("user_id", "part").distinct()
    every = months.select("user_id", "period").distinct().join(parts, "user_id").join(months, ["user_id", "period", "part"], "left")
    window = f"OVER (PARTITION BY user_id, part ORDER BY period RANGE BETWEEN {n - 1} PRECEDING AND CURRENT ROW)"
    merged = every.select(
        "user_id", "period", F.expr(f"coalesce(sum(bills) {window}, 0)").alias("bills"), F.expr(f"bitmap_or_agg(banks) {window}").alias("banks")
    )
    return merged.groupBy("user_id", "period").agg(
        F.sum("bills").alias("bill_count"), F.sum(F.bitmap_count("banks")).alias("bank_count")
    )


def daily_codes(browse: DataFrame) -> DataFrame:
    """``day, events, codes``: number of browsing events and a sketch of their codes per day; unknown times are left out."""
    coded = browse.where("ts > 0").select(F.expr(f"ts div {DAY}").alias("day"), pair_index().alias("code"))
    return coded.groupBy("day").agg(
        F.count(F.lit(1)).alias("events"), F.expr(f"approx_top_k_accumulate(code, {TRACKED_CODES})").alias("codes")
    )


def frequent_codes(days: DataFrame, n: int = 30, share: float = LEAST_SHARE) -> DataFrame:
    """``day, code, count, events``: codes with about ``share`` of the events or more in the ``n`` days up to each, from ``daily_codes``.

    Each day is dealt to the block of ``n`` days it lies in and to the next, so that a block has whole windows.
    """
    block = F.expr(f"day div {n}")
    dealt = days.withColumn("block", F.explode(F.array(block, block + 1)))
    window = f"OVER (PARTITION BY block ORDER BY day RANGE BETWEEN {n - 1} PRECEDING AND CURRENT ROW)"
    merged = dealt.select(
        "day", "block", F.expr(f"sum(events) {window}").alias("events"),
        F.expr(f"approx_top_k_combine(codes, {TRACKED_CODES}) {window}").alias("codes"),
    ).where(block == F.col("block"))
    top = F.expr(f"approx_top_k_estimate(codes, {int(2 / share)})")  # no more codes than that can have half the share
    return merged.select("day", "events", F.inline(top)).where(F.col("count") >= share * F.col("events")).select(
        "day", F.col("item").alias("code"), "count", "events"
    )

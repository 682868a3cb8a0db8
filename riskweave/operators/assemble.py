"""Sparse feature layout: blocks become (index, value) entries, then one vector per row.

Layout (width 115, zero-based): profile 0-4; bill counts 6 and 7; bill statistics for
status 1 at ``8 + 4m`` and status 0 at ``52 + 4m`` (measure m = 1..11, sum, mean,
variance, std); bank 100-114 (salary, income, spending; sum, count, mean, variance, std).
Indices 5 and 8-11 are never written. A missing block is a single marker entry at the
block's offset with value 0.0. The optional browsing block starts at 115.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskweave.operators.features import (
    BANK_SEGMENTS,
    BANK_STATS,
    BILL_STATS,
    BILL_STATUSES,
    bill_prefix,
)
from riskweave.sources.risk_tables import BILL_MEASURES, PROFILE_ATTRS

PROFILE_OFFSET = 0
BILL_OFFSET = 6
BANK_OFFSET = 100
BROWSE_OFFSET = 115
FEATURE_WIDTH = 115

ENTRY_TYPE = "array<struct<index:int,value:double>>"


def entry(index: int | Column, value: Column) -> Column:
    idx = F.lit(index) if isinstance(index, int) else index
    return F.struct(idx.cast("int").alias("index"), value.cast("double").alias("value"))


def entries(pairs: list[tuple[int, Column]]) -> Column:
    """Array of (index, value) structs from literal indices and value columns."""
    return F.array(*[entry(i, v) for i, v in pairs])


def marker(offset: int) -> Column:
    """The single entry that stands for a missing block."""
    return F.array(entry(offset, F.lit(0.0)))


def entries_sql(pairs: list[tuple[int, str]]) -> str:
    """SQL for an array of (index, value) structs from literal indices and column names."""
    items = ", ".join(f"named_struct('index', {i}, 'value', CAST({c} AS DOUBLE))" for i, c in pairs)
    return f"array({items})"


def offset_feature_block(block: DataFrame, keys: list[str], value_cols: list[str], offset: int) -> DataFrame:
    """Block columns as entries whose local index (column position) is shifted by ``offset``."""
    return block.select(
        *keys, F.expr(entries_sql([(offset + i, c) for i, c in enumerate(value_cols)])).alias("entries")
    )


def profile_columns() -> list[str]:
    return list(PROFILE_ATTRS)


def bill_columns() -> list[tuple[int, str]]:
    """(global index, column) of the bill block in layout order."""
    cols = [(BILL_OFFSET, "bill_count"), (BILL_OFFSET + 1, "bank_count")]
    for status, base in zip(BILL_STATUSES, (8, 52)):
        for m, measure in enumerate(BILL_MEASURES, start=1):
            for k, stat in enumerate(BILL_STATS):
                cols.append((base + 4 * m + k, f"{bill_prefix(status, measure)}_{stat}"))
    return cols


def bank_columns() -> list[str]:
    return [f"{seg}_{stat}" for seg in BANK_SEGMENTS for stat in BANK_STATS]


def feature_indices() -> list[int]:
    """The indices that feature rows can hold, ascending."""
    profile = range(PROFILE_OFFSET, PROFILE_OFFSET + len(PROFILE_ATTRS))
    bank = range(BANK_OFFSET, BANK_OFFSET + len(bank_columns()))
    return sorted([*profile, *(i for i, _ in bill_columns()), *bank])


def profile_entries(profile: DataFrame) -> DataFrame:
    return offset_feature_block(profile, ["user_id"], profile_columns(), PROFILE_OFFSET).withColumnRenamed(
        "entries", "profile_e"
    )


def bill_entries(bill: DataFrame) -> DataFrame:
    return bill.select("user_id", "loan_ts", F.expr(entries_sql(bill_columns())).alias("bill_e"))


def bank_entries(bank: DataFrame) -> DataFrame:
    return offset_feature_block(bank, ["user_id", "loan_ts"], bank_columns(), BANK_OFFSET).withColumnRenamed(
        "entries", "bank_e"
    )


def browse_entries(histogram: DataFrame, offset: int = BROWSE_OFFSET) -> DataFrame:
    """Histogram (index, count) pairs as entries at ``offset + index``."""
    return histogram.select(
        "user_id",
        "loan_ts",
        F.transform("histogram", lambda e: entry(e["index"] + F.lit(offset), e["count"])).alias("browse_e"),
    )


def assemble_features(
    profile: DataFrame,
    bill: DataFrame,
    bank: DataFrame,
    browse: DataFrame | None = None,
) -> DataFrame:
    """One sparse vector per (user_id, loan_ts) with an event block, plus profile-only users.

    Event blocks are full-outer-joined on (user_id, loan_ts); the profile is then
    full-outer-joined on user_id, which attaches it to every loan of its user and leaves a
    null-loan row for a profile without any event block. All joined tables hold at most a
    few rows per user, so no join here is skewed.
    """
    keyed = bill_entries(bill).join(bank_entries(bank), ["user_id", "loan_ts"], "full")
    if browse is not None:
        keyed = keyed.join(browse_entries(browse), ["user_id", "loan_ts"], "full")
    rows = keyed.join(profile_entries(profile), "user_id", "full")
    parts = [
        F.coalesce("profile_e", marker(PROFILE_OFFSET)),
        F.coalesce("bill_e", marker(BILL_OFFSET)),
        F.coalesce("bank_e", marker(BANK_OFFSET)),
    ]
    if browse is not None:
        parts.append(F.coalesce("browse_e", marker(BROWSE_OFFSET)))
    return rows.select("user_id", "loan_ts", F.concat(*parts).alias("features"))


def dense_features(features: Column, width: int = FEATURE_WIDTH) -> Column:
    """Sparse entries, ascending by index, as a dense ``array<double>`` of ``width`` values.

    Each entry brings the zeros of the gap before it. The entries are bound once as the only
    element of an outer list, since the expression would be evaluated anew for every entry.
    """
    def spread(entries: Column) -> Column:
        inside = F.filter(entries, lambda e: e["index"] < width)
        return F.transform(F.array(inside), lambda kept: F.concat(
            F.flatten(F.transform(kept, lambda e, i: F.concat(
                F.array_repeat(F.lit(0.0), e["index"] - F.when(i > 0, kept[i - 1]["index"] + 1).otherwise(0)),
                F.array(e["value"]),
            ))),
            F.array_repeat(F.lit(0.0), width - F.coalesce(F.try_element_at(kept, F.lit(-1))["index"] + 1, F.lit(0))),
        ))[0]

    return F.transform(F.array(features), spread)[0]

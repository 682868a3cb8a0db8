"""Feature blocks at any number of cutoffs per user, by one sweep in time.

The join of every event with every later cutoff costs events times cutoffs of a user. Here a user's
events are summed up per time, cutoffs are sorted in among them, and running totals give each cutoff
the state of its moment: one row per event time and per cutoff, however many loans a user has. The
running totals of a user are cut into ranges of time, so a pooled account isn't held by one task.

Variances come from sums of squares around the user's own mean of a measure, which keeps them
accurate to about 1e-13 of the user's squared spread.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskweave.operators.cutoff import salted_join
from riskweave.operators.features import BANK_STATS, BILL_STATS, BILL_STATUSES, bank_segments, bill_prefix
from riskweave.operators.ranking import running_totals, tasks_for
from riskweave.sources.risk_tables import BILL_MEASURES

_ROUNDING = "1e-13"  # a smaller share of the squares is what rounding leaves where all values are equal
Measures = dict[str, str]  # name of a measure -> SQL value of a row, null where the row doesn't count


def bank_measures() -> Measures:
    return {name: f"CASE WHEN {rows} THEN amount END" for name, rows in bank_segments().items()}


def bill_measures() -> Measures:
    return {bill_prefix(s, m): f"CASE WHEN status = {s} THEN {m} END" for s in BILL_STATUSES for m in BILL_MEASURES}


def _sums_by_time(events: DataFrame, measures: Measures) -> DataFrame:
    """Per ``user_id`` and ``ts``: ``rows``, and of each measure its count, sum and squares around the user's mean ``_c_``."""
    centres = events.groupBy("user_id").agg(*[F.expr(f"coalesce(avg({v}), 0D)").alias(f"_c_{m}") for m, v in measures.items()])
    centred = salted_join(events, centres, "user_id")
    sums = [F.count(F.lit(1)).alias("rows")]
    for m, v in measures.items():
        sums += [
            F.expr(f"count({v})").alias(f"_n_{m}"),
            F.expr(f"coalesce(sum({v} - _c_{m}), 0D)").alias(f"_d_{m}"),
            F.expr(f"coalesce(sum(({v} - _c_{m}) * ({v} - _c_{m})), 0D)").alias(f"_q_{m}"),
        ]
    return centred.groupBy("user_id", "ts", *[f"_c_{m}" for m in measures]).agg(*sums)


def _totals(measures: Measures) -> list[str]:
    return ["rows", *(f"_{x}_{m}" for m in measures for x in "ndq")]


def _statistics(measures: Measures, stats: tuple[str, ...]) -> list[Column]:
    """The named statistics of each measure, zeros where nothing was counted."""
    out = []
    for m in measures:
        n, d, q = f"_n_{m}", f"_d_{m}", f"_q_{m}"
        variance = f"({q} / {n} - ({d} / {n}) * ({d} / {n}))"
        variance = f"if({variance} > {_ROUNDING} * {q} / {n}, {variance}, 0D)"
        sql = {
            "sum": f"{d} + {n} * _c_{m}", "count": n, "mean": f"_c_{m} + {d} / {n}", "var": variance, "std": f"sqrt({variance})",
        }
        out += [F.expr(n if s == "count" else f"if({n} = 0, 0D, {sql[s]})").alias(f"{m}_{s}") for s in stats]
    return out


def _at_cutoffs(sums: DataFrame, cutoffs: DataFrame, totals: list[str], measures: Measures) -> DataFrame:
    """``user_id, loan_ts``, the totals of all times up to the cutoff and the user's means.

    Cutoffs without any row up to them drop out. ``sums`` has one row per user and time. An event at
    the cutoff's own time counts, so it is sorted before the cutoff; unknown times are 0 and come first.
    """
    events = sums.withColumn("_at", F.col("ts") * 2).drop("ts", *[f"_c_{m}" for m in measures])
    asked = cutoffs.select("user_id", "loan_ts").distinct().withColumn("_at", F.col("loan_ts") * 2 + 1)
    both = events.unionByName(asked, allowMissingColumns=True).fillna(0, totals)
    swept = running_totals(both, "user_id", "_at", totals).where("loan_ts is not null and rows > 0")
    centres = sums.groupBy("user_id").agg(*[F.first(f"_c_{m}").alias(f"_c_{m}") for m in measures])
    return swept.join(centres, "user_id")


def bank_features(bank: DataFrame, cutoffs: DataFrame) -> DataFrame:
    """The bank block per user and loan, as ``features.bank_features`` gives it."""
    measures = bank_measures()
    swept = _at_cutoffs(_sums_by_time(bank, measures), cutoffs, _totals(measures), measures)
    return swept.select("user_id", "loan_ts", *_statistics(measures, BANK_STATS))


def bill_features(bills: DataFrame, cutoffs: DataFrame) -> DataFrame:
    """The bill block per user and loan, as ``features.bill_features`` gives it.

    A bank counts from its first bill on, so that the number of distinct banks is a running total too.
    """
    measures = bill_measures()
    first = bills.groupBy("user_id", "bank_id").agg(F.min("ts").alias("ts")).groupBy("user_id", "ts").agg(F.count("bank_id").alias("banks"))
    sums = _sums_by_time(bills, measures).join(first, ["user_id", "ts"], "left").fillna(0, ["banks"])
    swept = _at_cutoffs(sums, cutoffs, [*_totals(measures), "banks"], measures)
    counts = [F.col("rows").alias("bill_count"), F.col("banks").alias("bank_count")]
    return swept.select("user_id", "loan_ts", *counts, *_statistics(measures, BILL_STATS))


def bank_feature_history(bank: DataFrame) -> DataFrame:
    """The bank block of each user after every change, valid from ``valid_from`` until before ``valid_to``.

    The last row of a user has no end. Transactions of unknown time (0) count from the start. For a
    loan at any time above 0, the row valid then is what ``bank_features`` gives.
    """
    measures, tasks = bank_measures(), tasks_for(bank)
    sums = _sums_by_time(bank, measures).withColumn("place", F.lit(1).cast("long"))
    states = running_totals(sums, "user_id", "ts", [*_totals(measures), "place"], tasks).select(
        "user_id", "place", F.col("ts").alias("valid_from"), *_statistics(measures, BANK_STATS)
    )
    later = states.select("user_id", (F.col("place") - 1).alias("place"), F.col("valid_from").alias("valid_to"))
    joined = states.repartition(tasks, "user_id", "place").join(later, ["user_id", "place"], "left")
    return joined.select("user_id", "valid_from", "valid_to", *[c for c in states.columns if c not in ("user_id", "place", "valid_from")])

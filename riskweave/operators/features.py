"""Per-user feature blocks: profile, bank, bill and browsing statistics at loan time.

All blocks are single ``groupBy().agg()`` plans over built-in aggregates, so Spark combines
partial aggregates map-side before any shuffle and a heavy user costs one row per task.
Statistics are population moments; an empty group yields zeros, never nulls.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskweave.operators.cutoff import before_cutoff, salted_join
from riskweave.sources.risk_tables import BILL_MEASURES, PROFILE_ATTRS, SUB_BEHAVIOR_CODES

# Statistics of one segment of a measure, in block order.
BANK_STATS = ("sum", "count", "mean", "var", "std")
BILL_STATS = ("sum", "mean", "var", "std")
# Bank segments in block order: salary credits, other income, spending.
BANK_SEGMENTS = ("salary", "income", "spend")
# Bill statuses in block order: 1 first, then 0.
BILL_STATUSES = (1, 0)


def _zero(c: Column) -> Column:
    return F.coalesce(c, F.lit(0.0))


def moment_exprs(value_sql: str, prefix: str, stats=BANK_STATS) -> list[Column]:
    """Aggregates for the named statistics of the SQL expression ``value_sql``.

    Sum, count, mean, population variance and std; nulls are ignored and an empty group
    gives 0. Each statistic is one SQL expression string, so a block of many measures is
    planned with few calls; Spark shares the sum, count and variance buffers among them.
    """
    v = value_sql
    sql = {
        "sum": f"coalesce(sum({v}), 0D)",
        "count": f"count({v})",
        "mean": f"coalesce(sum({v}) / count({v}), 0D)",
        "var": f"coalesce(var_pop({v}), 0D)",
        "std": f"coalesce(sqrt(var_pop({v})), 0D)",
    }
    return [F.expr(sql[s]).alias(f"{prefix}_{s}") for s in stats]


def segment_stats(
    df: DataFrame,
    keys: list[str],
    value: str,
    segments: dict[str, str],
    stats=BANK_STATS,
    extra_aggs: list[Column] | None = None,
) -> DataFrame:
    """Moments of ``value`` per key and named segment, in one aggregation.

    ``segments`` maps a name to a SQL row predicate; each yields ``<name>_<stat>`` columns.
    """
    aggs = list(extra_aggs or [])
    for name, cond in segments.items():
        aggs += moment_exprs(f"CASE WHEN {cond} THEN {value} END", name, stats)
    return df.groupBy(*keys).agg(*aggs)


def group_moments(bank: DataFrame) -> DataFrame:
    """Population mean, variance and std of amounts per user and transaction type."""
    rows = bank.where(F.col("txn_type").isNotNull())
    stats = moment_exprs("amount", "m", ("count", "mean", "var", "std"))
    agg = rows.groupBy("user_id", "txn_type").agg(*stats)
    return agg.selectExpr("user_id", "txn_type", "m_count AS n", "m_mean AS mean", "m_var AS variance", "m_std AS std")


def bank_segments() -> dict[str, str]:
    """Salary = flag 1 with any type; income = flag 0 and type 0; spending = flag 0 and type 1."""
    return {
        "salary": "is_salary = 1",
        "income": "is_salary = 0 AND txn_type = 0",
        "spend": "is_salary = 0 AND txn_type = 1",
    }


def bank_block(events: DataFrame, keys=("user_id", "loan_ts")) -> DataFrame:
    """The bank block over already cut-off, valid bank rows."""
    return segment_stats(events, list(keys), "amount", bank_segments(), BANK_STATS)


def bank_features(bank: DataFrame, cutoffs: DataFrame, **salting) -> DataFrame:
    """Bank block per (user_id, loan_ts) over valid transactions up to the loan time."""
    joined = salted_join(bank, cutoffs, "user_id", "inner", **salting).where(before_cutoff())
    return bank_block(joined)


def bill_prefix(status: int, measure: str) -> str:
    return f"s{status}_{measure}"


def bill_block(events: DataFrame, keys=("user_id", "loan_ts")) -> DataFrame:
    """Bill block over already cut-off, valid bills: counts, then 88 statistics.

    All of it is one aggregation, written as a single SQL statement (one planner call instead of
    hundreds). Issuing banks are few, so they are counted as a small set beside the statistics.
    """
    spark = events.sparkSession
    key_sql = ", ".join(keys)
    stats = ["count(1) AS bill_count", "cast(size(collect_set(bank_id)) as bigint) AS bank_count"]
    for status in BILL_STATUSES:
        for m in BILL_MEASURES:
            v = f"CASE WHEN status = {status} THEN {m} END"
            p = bill_prefix(status, m)
            stats += [
                f"coalesce(sum({v}), 0D) AS {p}_sum",
                f"coalesce(sum({v}) / count({v}), 0D) AS {p}_mean",
                f"coalesce(var_pop({v}), 0D) AS {p}_var",
                f"coalesce(sqrt(var_pop({v})), 0D) AS {p}_std",
            ]
    return spark.sql(f"SELECT {key_sql}, {', '.join(stats)} FROM {{events}} GROUP BY {key_sql}", events=events)


def bill_features(bills: DataFrame, cutoffs: DataFrame, **salting) -> DataFrame:
    """Bill block per (user_id, loan_ts) over valid bills up to the loan time."""
    joined = salted_join(bills, cutoffs, "user_id", "inner", **salting).where(before_cutoff())
    return bill_block(joined)


def bill_counts(bills: DataFrame, cutoffs: DataFrame, **salting) -> DataFrame:
    """Bills and distinct issuing banks per (user_id, loan_ts) up to the loan time."""
    joined = salted_join(bills, cutoffs, "user_id", "inner", **salting).where(before_cutoff())
    return joined.groupBy("user_id", "loan_ts").agg(
        F.count(F.lit(1)).alias("bill_count"), F.count_distinct("bank_id").alias("bank_count")
    )


def product_index() -> Column:
    """Browse slot as the product of the two codes; different pairs may share a slot."""
    return (F.col("behavior") * F.col("sub_behavior")).cast("int")


def pair_index() -> Column:
    """Browse slot with one place per (behaviour, sub-behaviour) pair, 0..3599."""
    return (F.col("behavior") * SUB_BEHAVIOR_CODES + F.col("sub_behavior")).cast("int")


def browse_histogram(browse: DataFrame, cutoffs: DataFrame, index: Column | None = None, **salting) -> DataFrame:
    """Per (user_id, loan_ts): sorted (index, count) of valid browse events before the cutoff.

    A user whose events all follow the cutoff keeps an empty histogram. Counting per
    (user, loan, index) happens before the list is built, so each list holds at most one
    entry per slot however many events the user has.
    """
    index = product_index() if index is None else index
    events = browse.select("user_id", "ts", index.alias("index"))
    joined = salted_join(events, cutoffs.select("user_id", "loan_ts"), "user_id", "inner", **salting)
    counts = joined.groupBy("user_id", "loan_ts", "index").agg(
        F.count_if(before_cutoff()).alias("count")
    )
    return counts.groupBy("user_id", "loan_ts").agg(
        F.sort_array(
            F.collect_list(
                F.when(F.col("count") > 0, F.struct(F.col("index").cast("int").alias("index"), F.col("count")))
            )
        ).alias("histogram")
    )


def profile_features(user_info: DataFrame) -> DataFrame:
    """One row per user with a valid profile; the smallest attribute tuple wins ties."""
    best = user_info.groupBy("user_id").agg(F.min(F.struct(*PROFILE_ATTRS)).alias("p"))
    return best.select("user_id", *[F.col(f"p.{a}").cast("double").alias(a) for a in PROFILE_ATTRS])


def sum_by_key(df: DataFrame, key: str = "user_id", value: str = "amount") -> DataFrame:
    """Total and number of non-null values per key; all-null keys get 0.0 and 0."""
    return df.groupBy(key).agg(_zero(F.sum(value)).alias("total"), F.count(value).alias("n"))

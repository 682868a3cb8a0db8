"""The credit-risk feature job: validated inputs to sparse feature vectors at loan time.

Scoring mode writes ``user_id<TAB>index:value...`` lines for every (user, loan); training
mode joins the overdue labels and writes ``label<TAB>index:value...`` lines. The feature
rows are first committed as a Parquet table and the text is written from that table, so
the expensive aggregation runs once and both outputs agree.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskweave.operators.assemble import assemble_features
from riskweave.operators.cutoff import salted_join
from riskweave.operators.features import bank_features, bill_features, browse_histogram, profile_features
from riskweave.session import move_folder, path_exists, remove_own_folder
from riskweave.sources.delimited import load_export
from riskweave.sources.risk_tables import RISK_TABLES, RiskInputs, conform, distinct_labels, is_valid, reject_reason
from riskweave.sources.sparse_text import write_sparse_text


@dataclass
class FeatureJobResult:
    rows: DataFrame
    rows_path: str
    lines_path: str
    n_rows: int | None = None


def feature_rows(
    spark: SparkSession,
    base: str,
    with_browse: bool = False,
    tables: dict[str, DataFrame] | None = None,
    **salting,
) -> DataFrame:
    """Assembled feature rows from the tables under ``base`` (or given DataFrames).

    ``tables`` replaces individual inputs, for example event logs restricted to some
    users; any table not given is read from ``base``.
    """
    inputs = RiskInputs(spark, base)

    def table(name: str, valid: bool = True) -> DataFrame:
        if tables and name in tables:
            df = conform(tables[name], name)
            return df.where(is_valid(name)) if valid else df
        return inputs.valid(name) if valid else inputs.raw(name)

    cut = table("loan_time", valid=False).select("user_id", "loan_ts").distinct()
    profile = profile_features(table("user_info"))
    bill = bill_features(table("bill_detail"), cut, **salting)
    bank = bank_features(table("bank_detail"), cut, **salting)
    browse = browse_histogram(table("browse_history"), cut, **salting) if with_browse else None
    return assemble_features(profile, bill, bank, browse)


def labelled_rows(features: DataFrame, labels: DataFrame) -> DataFrame:
    """Feature rows inner-joined on exact user_id with distinct valid labels."""
    return features.join(labels, "user_id", "inner").select("user_id", "loan_ts", "label", "features")


def _committed(spark: SparkSession, path: str) -> bool:
    return path_exists(spark, f"{path}/_SUCCESS")


def _stage(spark: SparkSession, df_fn, output: str, name: str, resume: bool, writer) -> None:
    """Writes stage ``name`` of ``output`` unless ``resume`` is set and the stage is there.

    The stage is written to a new folder beside ``output`` and moved in once it is complete. A
    stopped attempt therefore leaves nothing in ``output``, and nothing there is ever replaced.
    A failed attempt removes its folder; one that was killed leaves it beside ``output``, unread.
    """
    if path_exists(spark, f"{output}/{name}"):
        if resume and _committed(spark, f"{output}/{name}"):
            return
        raise ValueError(f"{output}/{name} exists already")
    attempt = f"{output}-attempt-{uuid.uuid4().hex[:12]}"
    try:
        writer(df_fn(), f"{attempt}/{name}")
        move_folder(spark, f"{attempt}/{name}", output)
    finally:
        remove_own_folder(spark, attempt)


def _claim_output(spark: SparkSession, output: str, arguments: str) -> None:
    """Records the run's arguments at ``output/_arguments``; a resumed run must match them.

    Committed stages are only reused by a run with the same arguments, so a restart never
    mixes output of different inputs or modes.
    """
    path = f"{output}/_arguments"
    if _committed(spark, path):
        recorded = [r.value for r in spark.read.text(path).collect()]
        if recorded != [arguments]:
            raise ValueError(f"{output} holds output of another run: {recorded}")
        return
    recorded = spark.createDataFrame([(arguments,)], "value string").coalesce(1)
    _stage(spark, lambda: recorded, output, "_arguments", True, lambda df, p: df.write.text(p))


def run_feature_job(
    spark: SparkSession,
    base: str,
    output: str,
    mode: str = "score",
    resume: bool = False,
    with_browse: bool = False,
    tables: dict[str, DataFrame] | None = None,
) -> FeatureJobResult:
    """Runs the feature job in ``score`` or ``train`` mode, writing under ``output``.

    ``tables`` replaces inputs under ``base``, as in :func:`feature_rows`.

    ``output/rows`` holds the feature rows as Parquet and ``output/lines`` the sparse text.
    With ``resume`` a restarted run keeps committed stages and redoes the rest, so the final
    output equals one uninterrupted run; without it ``output`` must not hold a run yet.
    """
    if mode not in ("score", "train"):
        raise ValueError("mode is 'score' or 'train'")
    rows_path, lines_path = f"{output}/rows", f"{output}/lines"
    if resume:
        _claim_output(spark, output, f"base={base}|mode={mode}|with_browse={with_browse}")

    def build() -> DataFrame:
        rows = feature_rows(spark, base, with_browse=with_browse, tables=tables)
        if mode == "train":
            given = (tables or {}).get("overdue_labels")
            rows = labelled_rows(rows, RiskInputs(spark, base).labels if given is None else distinct_labels(given))
        return rows

    _stage(spark, build, output, "rows", resume, lambda df, p: df.write.parquet(p))
    rows = spark.read.parquet(rows_path)
    head = "label" if mode == "train" else "user_id"
    _stage(spark, lambda: rows, output, "lines", resume, lambda df, p: write_sparse_text(df, p, head))
    n_rows = rows.count() if mode == "train" else None
    return FeatureJobResult(rows, rows_path, lines_path, n_rows)


def run_export_job(spark: SparkSession, lines: DataFrame, output: str) -> tuple[DataFrame, int]:
    """The feature job over a text export: train files with labels, test files without.

    Each mode is worked out from its own files. Writes the checked tables, the feature rows and
    their text lines under ``output``; returns both modes' rows and the number of train rows.
    """
    written = load_export(lines, f"{output}/tables")
    results = {}
    for folder, mode in (("train", "train"), ("test", "score")):
        chosen = (F.col("quality") == "valid") & (F.col("mode") == folder)
        tables = {name: rows.where(chosen) for name, rows in written.items()}
        results[folder] = run_feature_job(spark, output, f"{output}/{folder}", mode, tables=tables)
    train, test = results["train"].rows, results["test"].rows.withColumn("label", F.lit(None).cast("int"))
    both = train.withColumn("mode", F.lit("train")).unionByName(test.withColumn("mode", F.lit("test")))
    return both.select("mode", "user_id", "loan_ts", "label", "features"), results["train"].n_rows


def preview_and_count(rows: DataFrame, n: int = 10) -> DataFrame:
    """The first ``n`` rows by (user_id, loan_ts nulls first, label) and the total count."""
    order = [F.col("user_id").asc(), F.col("loan_ts").asc_nulls_first(), F.col("label").asc()]
    head = rows.select("user_id", "loan_ts", "label").orderBy(*order).limit(n)
    total = rows.agg(F.count(F.lit(1)).alias("n_rows"))
    # The window only sees the n preview rows.
    numbered = head.withColumn("row_number", F.row_number().over(Window.orderBy(*order)))
    return numbered.crossJoin(F.broadcast(total)).select("row_number", "user_id", "loan_ts", "label", "n_rows")


def scan_risk_tables(spark: SparkSession, base: str, output: str) -> DataFrame:
    """Validates the six inputs; writes valid and quarantined rows; returns counts per table.

    Each table is read once and written once, partitioned by ``quality``: the valid rows
    land in ``quality=valid`` with the table's schema, the rest in ``quality=quarantined``
    with a ``reason``. Counts are then read from the written files.
    """
    counts = []
    for table in RISK_TABLES:
        raw = RiskInputs(spark, base).raw(table)
        tagged = (
            raw.withColumn("table_name", F.lit(table))
            .withColumn("reason", reject_reason(table))
            .withColumn("quality", F.when(F.col("reason").isNull(), "valid").otherwise("quarantined"))
        )
        path = f"{output}/{table}"
        tagged.write.partitionBy("quality").parquet(path)
        written = spark.read.schema(tagged.schema).parquet(path)
        counts.append(
            written.agg(
                F.count(F.lit(1)).alias("total_rows"),
                F.count_if(F.col("quality") == "valid").alias("valid_rows"),
                F.count_if(F.col("quality") == "quarantined").alias("quarantined_rows"),
            ).select(F.lit(table).alias("table_name"), "*")
        )
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out


EVENT_TABLES = ("bank_detail", "browse_history", "bill_detail")


def log_quality_report(spark: SparkSession, base: str, **salting) -> DataFrame:
    """Repeats, unknown times, post-loan events and unmatched users of the three event logs.

    Rows are first collapsed to distinct rows with a multiplicity (a combining aggregate
    hashed on every column), then joined to one row per user. The per-user join is salted
    so a shared account's rows are spread over several tasks.
    """
    inputs = RiskInputs(spark, base)
    loans = inputs.raw("loan_time").select("user_id", "loan_ts", F.lit(None).cast("boolean").alias("profile"))
    profiles = inputs.raw("user_info").select("user_id", F.lit(None).cast("long").alias("loan_ts"), F.lit(True).alias("profile"))
    users = loans.unionByName(profiles).groupBy("user_id").agg(
        F.max("loan_ts").alias("_max_loan"), F.max("profile").alias("_has_profile")
    )
    reports = []
    for table in EVENT_TABLES:
        raw = inputs.raw(table)
        distinct = raw.groupBy(*raw.columns).agg(F.count(F.lit(1)).alias("_c"))
        joined = salted_join(distinct, users, "user_id", "left", **salting)
        c = F.col("_c")
        zero = F.lit(0).cast("long")
        reports.append(
            joined.agg(
                F.sum(c).alias("rows"),
                (F.sum(c) - F.count(F.lit(1))).alias("repeated_rows"),
                F.sum(F.when(F.col("ts") == 0, c).otherwise(zero)).alias("unknown_ts_rows"),
                F.sum(
                    F.when((F.col("ts") > 0) & (F.col("ts") > F.col("_max_loan")), c).otherwise(zero)
                ).alias("after_cutoff_rows"),
                F.sum(F.when(F.col("_max_loan").isNull(), c).otherwise(zero)).alias("no_loan_rows"),
                F.sum(F.when(F.col("_has_profile").isNull(), c).otherwise(zero)).alias("no_profile_rows"),
            ).select(F.lit(table).alias("table_name"), *[F.coalesce(F.col(x), zero).alias(x) for x in (
                "rows", "repeated_rows", "unknown_ts_rows", "after_cutoff_rows", "no_loan_rows", "no_profile_rows")])
        )
    out = reports[0]
    for r in reports[1:]:
        out = out.unionByName(r)
    return out

"""What each data source adds to the overdue model: one model per source, judged on the same loans."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from riskweave.operators.assemble import BANK_OFFSET, BILL_OFFSET, BROWSE_OFFSET, ENTRY_TYPE, PROFILE_OFFSET, browse_entries
from riskweave.operators.sequences import events_of, sequence_pieces
from riskweave.plans.model_selection import area_under_roc, binary_label
from riskweave.plans.models import baseline_split
from riskweave.sources.risk_tables import BEHAVIOR_CODES, SUB_BEHAVIOR_CODES

SEQUENCE_OFFSET = BROWSE_OFFSET + BEHAVIOR_CODES * SUB_BEHAVIOR_CODES
SEQUENCE_SLOTS = 1 << 10  # runs of tokens that share a slot are counted together
LONGEST_RUN = 3
WIDTH = SEQUENCE_OFFSET + SEQUENCE_SLOTS

#: Each source's part of the feature vector: first index, and the one after its last.
SOURCES = {
    "profile": (PROFILE_OFFSET, BILL_OFFSET),
    "bill": (BILL_OFFSET, BANK_OFFSET),
    "bank": (BANK_OFFSET, BROWSE_OFFSET),
    "browse": (BROWSE_OFFSET, SEQUENCE_OFFSET),
    "sequence": (SEQUENCE_OFFSET, WIDTH),
    "all": (0, WIDTH),
}


def token_run_counts(browse: DataFrame) -> DataFrame:
    """``user_id, runs``: how often each run of one to three tokens occurs in the user's behaviour sequence.

    ``runs`` has sparse entries, ascending by index, from ``SEQUENCE_OFFSET`` on. Sequences are read in pieces, so a very
    active user is spread over many tasks; runs across the border of two pieces aren't counted.
    """
    runs = [
        f"if(size(tokens) < {k}, array(), transform(sequence(0, size(tokens) - {k}), i -> xxhash64(slice(tokens, i + 1, {k}))))"
        for k in range(1, LONGEST_RUN + 1)
    ]
    slots = sequence_pieces(browse).selectExpr("user_id", f"explode(concat({', '.join(runs)})) AS run").selectExpr(
        "user_id", f"cast({SEQUENCE_OFFSET} + pmod(run, {SEQUENCE_SLOTS}) AS int) AS index"
    )
    counts = slots.groupBy("user_id", "index").agg(F.count(F.lit(1)).cast("double").alias("value"))
    return counts.groupBy("user_id").agg(F.sort_array(F.collect_list(F.struct("index", "value"))).alias("runs"))


def _source_vectors(rows: DataFrame, path: str) -> DataFrame:
    """``rows`` with one sparse vector per source, written to ``path``.

    The columns are written in the form in which Parquet files hold vectors and read back as such, so
    no dense row of all features is ever made. Values are taken on a log scale, with their sign.
    """
    scaled = F.expr("""transform(filter(entries, e -> e.value <> 0),
        e -> named_struct('index', e.index, 'value', signum(e.value) * ln(1 + abs(e.value))))""")
    vectors = [
        f"""transform(array(filter(entries, e -> e.index >= {first} AND e.index < {end})), own -> named_struct(
            'type', 0Y, 'size', {end - first}, 'indices', transform(own, e -> e.index - {first}), 'values', own.value))[0] AS {source}"""
        for source, (first, end) in SOURCES.items()
    ]
    rows.withColumn("entries", scaled).selectExpr("split", "label", *vectors).write.parquet(path)
    kept = [rows.schema["split"], rows.schema["label"]]
    schema = StructType(kept + [StructField(source, VectorUDT()) for source in SOURCES])
    return rows.sparkSession.read.schema(schema).parquet(path)


def overdue_classifier(source: str) -> LogisticRegression:
    """The elastic net drops browsing slots and token runs that say nothing, which outnumber the others."""
    return LogisticRegression(featuresCol=source, labelCol="label", regParam=0.03, elasticNetParam=0.5, maxIter=30, tol=1e-4)


def model_by_source(rows: DataFrame, histograms: DataFrame, browse: DataFrame, output: str, seed: int = 7) -> DataFrame:
    """``source, train_rows, test_rows, test_auc`` for each of ``SOURCES``.

    ``rows`` are labelled feature rows, ``histograms`` the browsing block of each loan and ``browse`` the
    browsing log. A loan that lacks a source stays, as a row of zeros. Every model is fitted on all train rows; that of all sources is saved at
    ``output/model``. Where the train or test rows lack a label, the area is null and no model is saved.
    """
    spark = rows.sparkSession
    split = baseline_split(rows, seed).drop("vector")
    runs = token_run_counts(events_of(browse, rows))
    joined = split.join(browse_entries(histograms), ["user_id", "loan_ts"], "left").join(runs, "user_id", "left")
    none = F.array().cast(ENTRY_TYPE)
    joined = joined.withColumn("entries", F.concat("features", F.coalesce("browse_e", none), F.coalesce("runs", none)))
    data = binary_label(_source_vectors(joined, f"{output}/vectors")).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        train, test = data.where("split = 'train'"), data.where("split = 'test'")
        sizes, areas = (train.count(), test.count()), dict.fromkeys(SOURCES)
        if train.select("label").distinct().count() == 2:
            for source in SOURCES:
                model = overdue_classifier(source).fit(train)
                areas[source] = area_under_roc(model.transform(test))
            if areas["all"] is not None:
                model.save(f"{output}/model")
    finally:
        data.unpersist()
    return spark.createDataFrame(
        [(source, *sizes, areas[source]) for source in SOURCES], "source string, train_rows long, test_rows long, test_auc double"
    )

"""The text export of the risk tables, feature drift, model choice and the out-of-time test."""

from __future__ import annotations

from pathlib import Path

import pytest
from pyspark.sql import functions as F

import riskweave
from riskweave import jobs
from riskweave.plans import drift, model_selection, risk_job
from riskweave.session import scratch_path
from riskweave.sources import delimited
from riskweave.sources.risk_tables import SCHEMAS, RiskInputs
from tests.compare import assert_same_rows
from tests.conftest import duck_for

# Lines made up for the test: (file, line, valid).
LINES = [
    ("user_info_train.txt", "7,1,2,3,4,5", True),
    ("user_info_train.txt", " 7 , 1,2,3,4,5\r", True),
    ("user_info_train.txt", "7,1,2,3,4", False),
    ("user_info_train.txt", "7,1,2,3,4,5,", False),
    ("user_info_train.txt", "7,1,2,3,4,", False),
    ("user_info_test.txt", ",1,2,3,4,5", False),
    ("user_info_test.txt", "7,1,2,3,4,NULL", False),
    ("user_info_test.txt", "7,1,2,3,4,99999999999", False),
    ("user_info_test.txt", " \t\r", None),
    ("loan_time_train.txt", "7,-5", True),
    ("loan_time_train.txt", "7,5.0", False),
    ("bank_detail_test.txt", "7,0,1,1.5e1,0", True),
    ("bank_detail_test.txt", "7,0,1,.5,+0", True),
    ("bank_detail_test.txt", "7,0,1,1e999,0", False),
    ("bank_detail_test.txt", "7,0,1,NaN,0", False),
    ("browse_history_test.txt", "7,0,300,1", False),
    ("overdue_train.txt", "7,1", True),
    ("overdue_train.txt", "7,2", False),
    ("overdue_test.txt", "7,1", None),
]


def test_lines_are_checked_one_by_one(spark):
    lines = spark.createDataFrame([(f, t) for f, t, _ in LINES], "file string, line string")
    written = delimited.load_export(lines, scratch_path(spark, "export"))
    counts = {r.file: (r.total_lines, r.valid_lines, r.quarantined_lines) for r in delimited.count_lines(written).collect()}
    expected = {}
    for file, _, valid in LINES:
        if valid is not None:
            total, good, bad = expected.get(file, (0, 0, 0))
            expected[file] = (total + 1, good + valid, bad + (not valid))
    assert counts == expected
    quarantined = {(r.file, r.line) for rows in written.values() for r in rows.where("reason is not null").collect()}
    assert quarantined == {(f, t) for f, t, valid in LINES if valid is False}


def test_export_gives_the_same_features_as_the_tables(spark, data_root):
    base = f"{data_root}/sf0.01"
    lines = None
    for table, schema in SCHEMAS.items():
        fields = [F.coalesce(F.col(c.split()[0]).cast("string"), F.lit("")) for c in schema.split(", ")]
        for file in delimited.export_files(table):
            part = RiskInputs(spark, base).raw(table).select(F.lit(file).alias("file"), F.concat_ws(",", *fields).alias("line"))
            lines = part if lines is None else lines.unionByName(part)
    rows, n_train = risk_job.run_export_job(spark, lines, scratch_path(spark, "export"))
    train, test = rows.where("mode = 'train'"), rows.where("mode = 'test'")
    expected = jobs.risk_features_train(spark, base).select("user_id", "loan_ts", "label", "features").collect()
    assert n_train == len(expected)
    assert_same_rows(train.drop("mode").collect(), expected)
    assert_same_rows(test.drop("mode", "label").collect(), jobs.risk_features_score(spark, base).collect())


def test_pooled_account_features_match_reference_sql(spark, data_root):
    base = f"{data_root}/sf0.01"
    con = duck_for(base)
    for table in ("bank_detail", "bill_detail"):
        con.execute(f"CREATE OR REPLACE VIEW {table} AS SELECT * FROM read_parquet('{base}/pooled_{table}.parquet')")
    (sql,) = Path(riskweave.__file__).parent.rglob("assemble_features.sql")
    assert_same_rows(jobs.risk_features_hot_account(spark, base).collect(), con.execute(sql.read_text()).fetchall())


def feature_rows(spark, values):
    """Rows with feature 0 only; a null value leaves it absent."""
    rows = [(str(i), 1000 + i, [] if v is None else [(0, v)]) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "user_id string, loan_ts long, features array<struct<index:int,value:double>>")


@pytest.mark.parametrize(
    "labelled, others, distance",
    [
        ([0.0, None, 1.0, 1.0], [0.0, 1.0, 1.0, 1.0], 0.25),
        ([-1.0, 2.0], [-3.0, -2.0], 1.0),
        ([1.00000001, 5.0], [1.0, 5.0], 0.0),
        ([], [1.0], None),
        ([], [], None),
    ],
)
def test_drift_of_one_feature(spark, labelled, others, distance):
    rows = feature_rows(spark, labelled + others)
    labels = spark.createDataFrame([(str(i), 1) for i in range(len(labelled))] * 2, "user_id string, label int")
    result = {r["index"]: r for r in drift.population_drift(rows, labels).collect()}
    assert len(result) == 110
    assert result[0].distance == (None if distance is None else pytest.approx(distance))
    assert result[0].labelled_mean == (pytest.approx(sum(v or 0 for v in labelled) / len(labelled)) if labelled else None)
    assert result[50].distance == (None if distance is None else 0.0)


def labelled(spark, n):
    return feature_rows(spark, [float(i * 7 % 10) for i in range(n)]).withColumn(
        "label", (F.col("features")[0]["value"] > 5).cast("int")
    )


def test_backtest_bands(spark):
    bands = model_selection.backtest(labelled(spark, 130), scratch_path(spark, "model")).orderBy("band").collect()
    assert [b.rows for b in bands] == [4] * 4 + [3] * 6
    assert sum(b.overdue for b in bands[:5]) > sum(b.overdue for b in bands[5:])
    assert all(a.min_probability >= b.max_probability for a, b in zip(bands, bands[1:]))


@pytest.mark.parametrize("n, bands", [(0, 0), (3, 0), (5, 2)])
def test_backtest_of_few_loans(spark, n, bands):
    assert model_selection.backtest(labelled(spark, n), scratch_path(spark, "model")).count() == bands


@pytest.mark.parametrize("n", [0, 2, 120])
def test_grid_search_marks_one_best(spark, n):
    rows = model_selection.grid_search(labelled(spark, n), scratch_path(spark, "model")).collect()
    (best,) = [r for r in rows if r.best]
    assert len(rows) == 4
    if n == 120:
        assert best.validation_auc == max(r.validation_auc for r in rows) and best.test_auc > 0.9
    else:
        assert best.test_auc is None

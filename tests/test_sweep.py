"""Feature blocks by one sweep in time equal those by the join of events and cutoffs."""

from __future__ import annotations

import pytest

from pyspark.sql import functions as F

from riskweave.operators import features, ranking, sweep
from riskweave.operators.cutoff import before_cutoff
from riskweave.sources.risk_tables import RiskInputs
from tests.compare import assert_same_rows
from tests.conftest import table_dirs


@pytest.mark.parametrize(("block", "log"), [("bank_features", "bank_detail"), ("bill_features", "bill_detail")])
def test_sweep_equals_join(spark, data_root, block, log):
    for base in table_dirs(data_root):
        inputs = RiskInputs(spark, base)
        events = inputs.valid(log)
        swept = getattr(sweep, block)(events, inputs.cutoffs)
        joined = getattr(features, block)(events, inputs.cutoffs)
        assert swept.columns == joined.columns
        assert_same_rows(swept.collect(), joined.collect())


def test_many_loans_of_one_user(spark):
    events = spark.range(3000).selectExpr(
        "'desk' as user_id", "id % 700 * 10 as ts", "cast(id % 2 as int) as txn_type", "cast(id % 13 as double) as amount", "0 as is_salary"
    )
    loans = spark.range(10_000).selectExpr("'desk' as user_id", "id as loan_ts")
    found = sweep.bank_features(events, loans)
    assert found.count() == 10_000
    some = loans.where("loan_ts % 997 = 0")
    assert_same_rows(found.join(some, ["user_id", "loan_ts"], "left_semi").collect(), features.bank_features(events, some).collect())


def test_history_holds_what_a_loan_at_that_time_gets(spark):
    rows = [("a", 0, 0, 10.0, 0), ("a", 500, 0, 14.0, 0), ("a", 500, 1, 14.0, 0), ("a", 900, 0, 14.0, 1), ("b", 7, 1, 3.3, 0)]
    rows += [("b", 7 + i, 1, 3.3, 0) for i in range(5)]
    bank = spark.createDataFrame(rows, "user_id string, ts long, txn_type int, amount double, is_salary int")
    history = sweep.bank_feature_history(bank).cache()
    first = {(r.user_id, r.valid_from): (r.valid_to, r.income_sum) for r in history.collect()}
    assert first["a", 0] == (500, 10.0)
    assert first["a", 500] == (900, 24.0)
    assert first["a", 900] == (None, 24.0)
    assert all(r.spend_std == 0 for r in history.where("user_id = 'b'").collect())
    loans = spark.createDataFrame([("a", 1), ("a", 500), ("a", 899), ("a", 5000), ("b", 6), ("b", 9)], "user_id string, loan_ts long")
    valid = before_cutoff("valid_from") & (F.col("valid_to").isNull() | (F.col("loan_ts") < F.col("valid_to")))
    looked_up = loans.join(history, "user_id").where(valid).drop("valid_from", "valid_to")
    assert_same_rows(looked_up.collect(), features.bank_features(bank, loans).collect())


def test_tasks_follow_the_rows(spark, monkeypatch):
    """A task's share of the running totals stays the same however many rows there are."""
    monkeypatch.setattr(ranking, "ROWS_PER_TASK", 50)
    rows = spark.range(1000).selectExpr("'one' as user_id", "id as at", "1L as n")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    totals = ranking.running_totals(rows, "user_id", "at", ["n"], ranking.tasks_for(rows))
    assert sorted(r.n - r.at for r in totals.collect()) == [1] * 1000
    shares = totals.groupBy(F.spark_partition_id()).count().collect()
    assert ranking.tasks_for(rows) == 20 and len(shares) > int(before)
    assert ranking.tasks_for(rows.limit(10)) == int(before) == int(spark.conf.get("spark.sql.shuffle.partitions"))

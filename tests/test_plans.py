"""Physical plans: filters reach the scans, no Python in the relational jobs, no global windows."""

from __future__ import annotations

import os
import re

import pytest

from riskweave import jobs

RELATIONAL = [
    "bank_features",
    "bill_counts",
    "browse_histogram",
    "assemble_features",
    "log_quality_report",
    "behavior_sequences",
    "sequence_model_inputs",
    "frequency_vocabulary",
]


def plan_text(df) -> str:
    df.write.format("noop").mode("overwrite").save()
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def base(data_root):
    return os.path.join(data_root, "sf0.01")


@pytest.mark.parametrize("name", RELATIONAL)
def test_no_python_and_no_unpartitioned_window(spark, base, name):
    plan = plan_text(getattr(jobs, name)(spark, base))
    assert "EvalPython" not in plan
    # The only window allowed runs over the small table of per-partition row counts.
    for line in plan.splitlines():
        if re.search(r"\bWindow \[", line):
            assert "_size" in line or "_offset" in line, line


def test_validity_filters_and_pruning_reach_the_scan(spark, base):
    df = jobs.bank_features(spark, base)
    df.write.format("noop").mode("overwrite").save()
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert re.search(r"PushedFilters: \[[^\]]*IsNotNull\(txn_type\)", plan)
    assert "BroadcastHashJoin" in plan


def test_browse_scan_reads_only_needed_columns(spark, base):
    df = jobs.frequency_vocabulary(spark, base)
    df.write.format("noop").mode("overwrite").save()
    plan = df._jdf.queryExecution().executedPlan().toString()
    schemas = re.findall(r"ReadSchema: struct<([^>]*)>", plan)
    assert schemas and all("user_id" not in s and "ts:" not in s for s in schemas)

"""Every job that has reference SQL returns the same rows as DuckDB over the same tables."""

from __future__ import annotations

from pathlib import Path

import pytest

import riskweave
from riskweave import jobs
from tests.compare import assert_same_rows
from tests.conftest import duck_for, table_dirs

SQL_FILES = sorted(Path(riskweave.__file__).parent.rglob("*.sql"))


@pytest.mark.parametrize("sql_file", SQL_FILES, ids=lambda p: p.stem)
def test_job_matches_reference_sql(spark, data_root, sql_file):
    job = getattr(jobs, sql_file.stem)
    for base in table_dirs(data_root):
        expected = duck_for(base).execute(sql_file.read_text()).fetchall()
        actual = job(spark, base).collect()
        assert_same_rows(actual, expected)

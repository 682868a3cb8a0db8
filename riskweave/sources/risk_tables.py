"""The six credit-risk inputs: fixed schemas, row validity and quarantine.

Each table is read with an explicit schema (never inferred), and a single validity
expression per table decides which rows the feature jobs may use. Invalid rows are not
silently dropped by the scan: ``split_valid`` tags every row with a reason so a job can
write the quarantine beside the valid rows in one pass.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Bill measures 1..11, in the order of the monthly bill record.
BILL_MEASURES = (
    "prev_bill_amount",
    "prev_repayment",
    "credit_limit",
    "balance",
    "min_payment",
    "purchase_count",
    "bill_amount",
    "adjustment",
    "revolving_interest",
    "available_amount",
    "cash_advance_limit",
)

PROFILE_ATTRS = ("attr_1", "attr_2", "attr_3", "attr_4", "attr_5")

SCHEMAS = {
    "user_info": "user_id string, attr_1 int, attr_2 int, attr_3 int, attr_4 int, attr_5 int",
    "loan_time": "user_id string, loan_ts bigint",
    "overdue_labels": "user_id string, label int",
    "bank_detail": "user_id string, ts bigint, txn_type int, amount double, is_salary int",
    "browse_history": "user_id string, ts bigint, behavior int, sub_behavior int",
    "bill_detail": "user_id string, ts bigint, bank_id int, "
    + ", ".join(f"{m} double" for m in BILL_MEASURES)
    + ", status int",
}

RISK_TABLES = tuple(SCHEMAS)

# Browse codes: behaviour 0..299, sub-behaviour 0..11.
BEHAVIOR_CODES = 300
SUB_BEHAVIOR_CODES = 12


def _all_not_null(cols) -> Column:
    return reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in cols])


def _first_reason(checks: list[tuple[Column, str]]) -> Column:
    """Reason of the first failing check, null when the row passes every check."""
    expr = F.lit(None).cast("string")
    for ok, reason in reversed(checks):
        expr = F.when(~F.coalesce(ok, F.lit(False)), F.lit(reason)).otherwise(expr)
    return expr


def _checks(table: str) -> list[tuple[Column, str]]:
    if table == "user_info":
        return [(F.col(a).isNotNull(), f"null {a}") for a in PROFILE_ATTRS]
    if table == "loan_time":
        return []
    if table == "overdue_labels":
        return [(F.col("label").isin(0, 1), "label not 0 or 1")]
    if table == "bank_detail":
        return [(F.col(c).isNotNull(), f"null {c}") for c in ("txn_type", "amount", "is_salary")]
    if table == "browse_history":
        return [
            (F.col("behavior").between(0, BEHAVIOR_CODES - 1), "behavior out of range"),
            (F.col("sub_behavior").between(0, SUB_BEHAVIOR_CODES - 1), "sub_behavior out of range"),
        ]
    if table == "bill_detail":
        return [(F.col("status").isNotNull(), "null status")] + [
            (F.col(m).isNotNull(), f"null {m}") for m in BILL_MEASURES
        ]
    raise ValueError(f"unknown risk table {table!r}")


def reject_reason(table: str) -> Column:
    """Column holding why a row of ``table`` is invalid, or null for a valid row."""
    return _first_reason(_checks(table))


def is_valid(table: str) -> Column:
    """Validity predicate shared by every job that reads ``table``."""
    checks = _checks(table)
    if not checks:
        return F.lit(True)
    return reduce(lambda a, b: a & b, [F.coalesce(ok, F.lit(False)) for ok, _ in checks])


def conform(df: DataFrame, table: str) -> DataFrame:
    """Project ``df`` onto the table's fixed schema, casting each column to its type."""
    fields = [f.strip().split(" ", 1) for f in SCHEMAS[table].split(",")]
    return df.select(*[F.col(name).cast(dtype).alias(name) for name, dtype in fields])


def read_raw(spark: SparkSession, base: str, table: str) -> DataFrame:
    """All rows of one input table under ``base`` with its fixed schema, valid or not.

    The schema is given to the reader, so no file footer is opened to infer it.
    """
    return spark.read.schema(SCHEMAS[table]).parquet(f"{base}/{table}.parquet")


def read_valid(spark: SparkSession, base: str, table: str) -> DataFrame:
    """The valid rows of one input table; the filter is pushed into the Parquet scan."""
    return read_raw(spark, base, table).where(is_valid(table))


def split_valid(df: DataFrame, table: str) -> tuple[DataFrame, DataFrame]:
    """(valid rows, quarantined rows with ``table_name`` and ``reason``) of one table."""
    tagged = df.withColumn("reason", reject_reason(table))
    valid = tagged.where(F.col("reason").isNull()).drop("reason")
    quarantined = tagged.where(F.col("reason").isNotNull()).select(
        F.lit(table).alias("table_name"), F.col("reason"), F.to_json(F.struct(*df.columns)).alias("row")
    )
    return valid, quarantined


def cutoffs(loan_time: DataFrame) -> DataFrame:
    """Distinct (user_id, loan_ts) cutoffs; every loan row is valid."""
    return loan_time.select("user_id", "loan_ts").distinct()


def distinct_labels(labels: DataFrame) -> DataFrame:
    """Distinct valid (user_id, label) pairs of the overdue labels."""
    return labels.where(is_valid("overdue_labels")).select("user_id", "label").distinct()


class RiskInputs:
    """Lazily read, validated inputs of the credit-risk jobs under one base path."""

    def __init__(self, spark: SparkSession, base: str):
        self.spark = spark
        self.base = base
        self._raw: dict[str, DataFrame] = {}
        self._derived: dict[str, DataFrame] = {}

    def raw(self, table: str) -> DataFrame:
        if table not in self._raw:
            self._raw[table] = read_raw(self.spark, self.base, table)
        return self._raw[table]

    def valid(self, table: str) -> DataFrame:
        key = f"valid:{table}"
        if key not in self._derived:
            self._derived[key] = self.raw(table).where(is_valid(table))
        return self._derived[key]

    @property
    def cutoffs(self) -> DataFrame:
        if "cutoffs" not in self._derived:
            self._derived["cutoffs"] = cutoffs(self.raw("loan_time"))
        return self._derived["cutoffs"]

    @property
    def labels(self) -> DataFrame:
        if "labels" not in self._derived:
            self._derived["labels"] = distinct_labels(self.raw("overdue_labels"))
        return self._derived["labels"]

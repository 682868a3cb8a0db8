"""The comma-separated text export of the risk tables: files ``<table>_<mode>.txt`` without a header.

Every line becomes a typed row or a quarantined line with a reason. A number field must hold a
number of its column's type; an empty field is none.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskweave.sources.risk_tables import SCHEMAS, reject_reason

MODES = ("train", "test")
LABEL_TABLE = "overdue_labels"
LABEL_FILE = "overdue_train.txt"

NUMBER_PATTERNS = {
    "int": r"^[+-]?[0-9]+\z",
    "bigint": r"^[+-]?[0-9]+\z",
    "double": r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z",
}


def read_export(spark: SparkSession, folder: str) -> DataFrame:
    """(file, line) of every line of the text files in ``folder``."""
    return spark.read.text(folder).select(F.col("_metadata.file_name").alias("file"), F.col("value").alias("line"))


def export_files(table: str) -> list[str]:
    return [LABEL_FILE] if table == LABEL_TABLE else [f"{table}_{mode}.txt" for mode in MODES]


def _strip(text: Column) -> Column:
    return F.btrim(text, F.lit(" \t\r\n"))


def _number(field: Column, dtype: str) -> Column:
    """``field`` as a finite number of ``dtype``, or null."""
    value = F.when(field.rlike(NUMBER_PATTERNS[dtype]), field.try_cast(dtype))
    return F.when(F.abs(value) < float("inf"), value) if dtype == "double" else value


def check_lines(lines: DataFrame, table: str) -> DataFrame:
    """The non-blank lines of ``table``: file, mode, line, reason and the table's typed columns.

    ``reason`` is null for a valid line.
    """
    columns = [field.strip().split(" ") for field in SCHEMAS[table].split(",")]
    rows = (
        lines.where(F.col("file").isin(export_files(table)) & (_strip(F.col("line")) != ""))
        .withColumn("_fields", F.transform(F.split(F.col("line"), ",", -1), _strip))
    )
    typed = rows.select(
        "file",
        F.when(F.col("file").endswith("_train.txt"), "train").otherwise("test").alias("mode"),
        "line",
        F.size("_fields").alias("_size"),
        *[
            (F.get("_fields", F.lit(i)) if dtype == "string" else _number(F.get("_fields", F.lit(i)), dtype)).alias(name)
            for i, (name, dtype) in enumerate(columns)
        ],
    )
    not_numbers = reduce(
        lambda rest, name: F.when(F.col(name).isNull(), f"no number in {name}").otherwise(rest),
        [name for name, _ in reversed(columns[1:])],
        reject_reason(table),
    )
    reason = (
        F.when(F.col("_size") != len(columns), "wrong number of fields")
        .when(F.col("user_id") == "", "empty user_id")
        .otherwise(not_numbers)
    )
    return typed.withColumn("reason", reason).drop("_size")


def load_export(lines: DataFrame, output: str) -> dict[str, DataFrame]:
    """Writes every table of the export under ``output`` and returns them as written.

    ``output/<table>/quality=valid/mode=<mode>`` holds the typed rows, ``quality=quarantined`` the
    other lines with file and reason. Each table's lines are read and written once.
    """
    written = {}
    for table in SCHEMAS:
        checked = check_lines(lines, table).withColumn(
            "quality", F.when(F.col("reason").isNull(), "valid").otherwise("quarantined")
        ).withColumn("line", F.when(F.col("reason").isNotNull(), F.col("line")))
        path = f"{output}/{table}"
        checked.write.partitionBy("quality", "mode").parquet(path)
        written[table] = lines.sparkSession.read.schema(checked.schema).parquet(path)
    return written


def count_lines(written: dict[str, DataFrame]) -> DataFrame:
    """Total, valid and quarantined lines per file of a loaded export."""
    files = reduce(DataFrame.unionByName, [rows.select("file", "quality") for rows in written.values()])
    return files.groupBy("file").agg(
        F.count(F.lit(1)).alias("total_lines"),
        F.count_if(F.col("quality") == "valid").alias("valid_lines"),
        F.count_if(F.col("quality") == "quarantined").alias("quarantined_lines"),
    )

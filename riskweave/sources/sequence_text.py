"""Sequence and vocabulary text files.

Sequences are ``head<TAB>t1,t2,...`` with the label (training) or user id (scoring) as
head. A vocabulary file holds one token per line; a token's id is its zero-based line
number, so the file is written as a single ordered part.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def sequence_line(head: str, tokens: str = "tokens"):
    return F.concat(F.col(head).cast("string"), F.lit("\t"), F.array_join(tokens, ","))


def write_sequences(rows: DataFrame, path: str, head: str, tokens: str = "tokens") -> None:
    """One line per row, in the new folder ``path``."""
    rows.select(sequence_line(head, tokens).alias("value")).write.text(path)


def parse_labelled_sequences(lines: DataFrame, line: str = "value") -> DataFrame:
    """(label, tokens) from lines with exactly two tab fields; label 1 only for "1"."""
    fields = F.split(F.regexp_replace(F.col(line), r"[\r\n]+$", ""), "\t")
    return (
        lines.select(fields.alias("f"))
        .where(F.size("f") == 2)
        .select(
            F.when(F.element_at("f", 1) == "1", 1).otherwise(0).alias("label"),
            F.split(F.element_at("f", 2), ",").alias("tokens"),
        )
    )


def read_labelled_sequences(spark: SparkSession, path: str) -> DataFrame:
    return parse_labelled_sequences(spark.read.text(path))


def write_vocabulary(vocab: DataFrame, path: str, order: str | None = "token_id") -> None:
    """One token per line in one text file, in ``order`` (line n holds id n when dense).

    The vocabulary is a small aggregate; a single ordered part is what keeps line numbers
    equal to ids.
    """
    out = vocab.repartition(1)
    out = out.sortWithinPartitions(order) if order else out
    out.select("token").write.text(path)


def read_vocabulary(spark: SparkSession, path: str) -> DataFrame:
    """(token, token_id): each token's zero-based line number; a repeat keeps its last.

    The file is read whole as one value and numbered with ``posexplode``, which is exact
    for a single-part vocabulary file of any line count.
    """
    text = spark.read.text(path, wholetext=True)
    lines = text.select(F.posexplode(F.split(F.regexp_replace("value", r"\n$", ""), "\n")).alias("pos", "line"))
    tokens = lines.select(
        F.element_at(F.split(F.regexp_replace("line", r"\r$", ""), "\t"), 1).alias("token"), "pos"
    )
    return tokens.groupBy("token").agg(F.max("pos").cast("int").alias("token_id"))

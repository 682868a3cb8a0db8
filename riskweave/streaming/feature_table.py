"""The stored feature table kept current while its inputs arrive as streams.

One query reads all streams, so that a micro-batch is one merge. Each batch first adds its rows to
the log of arrived rows, invalid ones apart with a reason, and then merges the users of its valid
rows. Both steps are skipped where an earlier attempt at the batch has committed them, so a restart
neither loses nor doubles a row. A user's rows are worked out from everything that has arrived,
which makes the order of arrival irrelevant.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskweave.plans.risk_job import feature_rows
from riskweave.plans.upsert import INPUTS, merge_users, stored_rows, write_feature_table
from riskweave.session import path_exists
from riskweave.sources.parts import committed_parts, write_part
from riskweave.sources.risk_tables import SCHEMAS, reject_reason
from riskweave.streaming.feature_streams import read_stream


def _tagged(spark: SparkSession, table: str, source: str, files_per_trigger: int) -> DataFrame:
    """A stream's rows as one struct column named after its table, with why a row is invalid."""
    rows = read_stream(spark, table, source, files_per_trigger)
    reason = reject_reason(table)
    return rows.select(
        F.lit(table).alias("table_name"),
        F.when(reason.isNull(), "valid").otherwise("quarantined").alias("quality"),
        reason.alias("reason"),
        "user_id",
        F.struct(*rows.columns).alias(table),
    )


def arrived_rows(spark: SparkSession, output: str, table: str) -> DataFrame:
    """All valid rows of ``table`` that have arrived.

    Only its own folders are named, so that Spark knows a small table as small and can broadcast it.
    """
    folders = [f"{part.path}/table_name={table}/quality=valid" for part in committed_parts(spark, f"{output}/arrived")]
    folders = [folder for folder in folders if path_exists(spark, folder)]
    if not folders:
        return spark.createDataFrame([], SCHEMAS[table])
    return spark.read.schema(f"{table} struct<{SCHEMAS[table]}>").parquet(*folders).select(f"{table}.*")


def run_feature_table_stream(
    spark: SparkSession,
    sources: dict[str, str],
    output: str,
    static: dict[str, DataFrame] | None = None,
    files_per_trigger: int = 1,
) -> DataFrame:
    """Takes in all that has arrived in ``sources`` (table to folder); returns the stored table.

    ``static`` holds the inputs that do not stream. ``output/table`` is the feature table,
    ``output/arrived`` the log of arrived rows with the quarantined ones. A later run with the same
    ``output`` goes on where this one ended.
    """
    table = f"{output}/table"

    def inputs(spark: SparkSession) -> dict[str, DataFrame]:
        return {name: static[name] if static and name in static else arrived_rows(spark, output, name) for name in INPUTS}

    def take_in(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        arrived = write_part(batch, f"{output}/arrived", batch_id + 1, "rows", ("table_name", "quality"))
        new = session.read.schema("user_id string, quality string").parquet(arrived)
        merge_users(session, table, new.where("quality = 'valid'").select("user_id").distinct(), inputs(session), batch_id + 1)

    if not committed_parts(spark, table):
        nothing = {name: spark.createDataFrame([], SCHEMAS[name]) for name in sources}
        write_feature_table(feature_rows(spark, output, tables={**nothing, **(static or {})}), table)
    streams = [_tagged(spark, name, source, files_per_trigger) for name, source in sources.items()]
    query = (
        reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), streams)
        .writeStream.foreachBatch(take_in)
        .option("checkpointLocation", f"{output}/_checkpoints")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return stored_rows(spark, table).select("user_id", "loan_ts", "features")

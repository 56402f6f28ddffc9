"""Running per-day counts of accepted complaints as record files stream in.

Record files land in a folder (one Parquet file set per landed CSV file, in landing order).
The stream reads files in that order, as many of those waiting as make up ``BYTES_AT_ONCE``, so that a
backlog of small files costs few micro-batches. It maps headers and validates records under the given
contract by a stream-static join with the per-file plan, and keeps a running aggregate per
UTC day with no watermark, so a record counts in its own day however late its file lands.
The day table is small (one row per calendar day); each batch writes it whole into its own folder.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from complaintlake.operators.contracts import FieldContract, coerce, file_plan
from complaintlake.sources.tables import RECORD_SCHEMA

# Of the files that wait, one micro-batch takes about this much, but at least one file.
BYTES_AT_ONCE = 256 * 1024 * 1024


def day_counts(accepted: DataFrame) -> DataFrame:
    return accepted.groupBy(F.date_trunc("day", "created_at").alias("day")).agg(
        F.count(F.lit(1)).alias("records"),
        F.count_if(F.col("side") == "textual").alias("textual"),
    )


def start(spark: SparkSession, landing: str, checkpoint: str, out: str, files: DataFrame, contract: list[FieldContract]):
    plan = F.broadcast(file_plan(files, contract))
    records = spark.readStream.schema(RECORD_SCHEMA).option("maxBytesPerTrigger", BYTES_AT_ONCE).parquet(landing)
    accepted = coerce(records.join(plan, "file_name"), contract).where("accepted")

    def publish(batch: DataFrame, batch_id: int) -> None:
        # One file for each attempt at a micro-batch; the newest is the current day table.
        batch.coalesce(1).write.parquet(f"{out}/batch={batch_id:012d}/attempt={uuid.uuid4()}")

    return (
        day_counts(accepted).writeStream.outputMode("complete")
        .foreachBatch(publish)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def run(spark: SparkSession, landing: str, checkpoint: str, files: DataFrame, contract: list[FieldContract]) -> DataFrame:
    out = checkpoint.rstrip("/") + "_result"
    q = start(spark, landing, checkpoint, out, files, contract)
    q.awaitTermination()
    return latest_result(spark, out)


def latest_result(spark: SparkSession, out: str) -> DataFrame:
    """The day table of the newest micro-batch, once, however often that batch was repeated."""
    schema = "day timestamp, records bigint, textual bigint, batch bigint, attempt string"
    try:
        tables = spark.read.schema(schema).parquet(out)
    except AnalysisException:  # no file has arrived yet
        return spark.createDataFrame([], schema).drop("batch", "attempt")
    newest = tables.agg(F.max(F.struct("batch", "attempt")).alias("n")).first()["n"]
    return tables.where((F.col("batch") == newest["batch"]) & (F.col("attempt") == newest["attempt"])).drop("batch", "attempt")

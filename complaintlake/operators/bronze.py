"""Bronze layer: the two load paths and the quarantine.

*Contract path*: headers are mapped under the load's contract, values are coerced and
validated, accepted records become bronze rows and rejected records go to the quarantine
with their joined reasons. *Bulk path*: fields are taken by position without validation;
the whole load aborts (no rows) if any record does not carry exactly 18 fields or has a
non-empty date that cannot be read.

Both take the landed records as a DataFrame (from the record table or from CSV files read
by :mod:`complaintlake.sources.csv_files`) and the load audit rows that say which loads ran.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from complaintlake.functions.text import empty_to_null
from complaintlake.functions.timestamps import normalise_timestamp, written_date_midnight
from complaintlake.operators.contracts import FieldContract, coerce, file_plan, payload_expr
from complaintlake.operators.joins import join_small
from complaintlake.operators.loads import SUCCESS
from complaintlake.operators.records import field_count
from complaintlake.sources.tables import RECORD_FIELDS

CONTRACT_PATH = "contract"
BULK_PATH = "bulk"
# Stages of a bulk load: fields are taken by position, then dates are read.
COPY, CAST = "copy", "cast"
BRONZE_COLUMNS = [
    "load_id", "row_num", "source_file", "feedback_id", "created_at",
    "user_id", "channel", "rating", "text", "payload",
]
LOAD_COLUMNS = ["load_id", "file_name", "source_path", "started_at", "finished_at", "contract"]


def performed_loads(loads: DataFrame, load_path: str) -> DataFrame:
    return loads.where((F.col("load_path") == load_path) & (F.col("status") == SUCCESS)).select(*LOAD_COLUMNS)


def contract_load_rows(records: DataFrame, files: DataFrame, loads: DataFrame, contracts: list[FieldContract]) -> DataFrame:
    """Every record of every performed contract load, coerced and validated.

    A file loaded twice appears under each load id; repeated records stay repeated.
    """
    plan = file_plan(files, contracts).join(performed_loads(loads, CONTRACT_PATH), ["file_name", "contract"])
    df = coerce(join_small(records, plan, "file_name"), contracts)
    return df.withColumns(
        {"row_num": F.col("record_no"), "source_file": F.col("source_path"), "payload": payload_expr()}
    )


def contract_bronze(rows: DataFrame) -> DataFrame:
    return rows.where("accepted").select(*BRONZE_COLUMNS)


def ingest_rejects(rows: DataFrame) -> DataFrame:
    return rows.where(~F.col("accepted")).select(
        "load_id",
        "record_no",
        F.array_join("errors", ",").alias("reason"),
        F.col("payload").alias("raw_record"),
    )


def bulk_load_rows(records: DataFrame, loads: DataFrame) -> DataFrame:
    """Every record of every performed bulk load, with the stage at which it aborts the load, if any."""
    d = F.col("date_received")
    fault = F.when(field_count(records) != 18, COPY).when(d.isNotNull() & (d != "") & normalise_timestamp(d).isNull(), CAST)
    rows = join_small(records, performed_loads(loads, BULK_PATH), "file_name")
    return rows.withColumn("fault", fault).withColumn("breaks_load", F.col("fault").isNotNull())


def bulk_faults(rows: DataFrame) -> DataFrame:
    """One row per aborted bulk load: ``failed_stage``, and the lowest ``failed_record`` at fault there.

    All records are copied before any date is cast, so a wrong field count anywhere comes first.
    """
    first = lambda stage: F.min(F.when(F.col("fault") == stage, F.col("record_no")))
    faults = rows.where("breaks_load").groupBy("load_id").agg(first(COPY).alias("copy"), first(CAST).alias("cast"))
    return faults.select(
        "load_id", F.when(F.col("copy").isNotNull(), COPY).otherwise(CAST).alias("failed_stage"), F.coalesce("copy", "cast").alias("failed_record")
    )


def aborted_bulk_loads(rows: DataFrame) -> DataFrame:
    """Load ids of bulk loads with at least one breaking record (one row per load)."""
    return rows.where("breaks_load").select("load_id").distinct()


def bulk_bronze(rows: DataFrame, loads: DataFrame | None = None) -> DataFrame:
    """Bronze rows of the bulk loads that do not abort."""
    kept = join_small(rows, aborted_bulk_loads(rows), "load_id", "left_anti", bounded_by=loads)
    return kept.select(
        "load_id",
        F.col("record_no").alias("row_num"),
        F.col("source_path").alias("source_file"),
        empty_to_null("complaint_id").alias("feedback_id"),
        written_date_midnight("date_received").alias("created_at"),
        empty_to_null("zip_code").alias("user_id"),
        empty_to_null("submitted_via").alias("channel"),
        F.lit(None).cast("double").alias("rating"),
        empty_to_null("consumer_complaint_narrative").alias("text"),
        F.create_map(*[x for c in RECORD_FIELDS for x in (F.lit(c), F.col(c))]).alias("payload"),
    )

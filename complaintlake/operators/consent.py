"""Narratives that may not be published: found by the latest consent of each complaint, and purged."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from complaintlake.operators.monthly import MonthlyTables, delete_keys
from complaintlake.operators.quality import delivery_order, with_landed_at
from complaintlake.operators.silver import TEXTUAL, TEXTUAL_SCHEMA

CONSENTED = "Consent provided"
VECTORS = "vectors"
VECTOR_SCHEMA = (
    "doc_id string, chunk_id int, feedback_id string, created_at timestamp, company string, product string, "
    "issue string, chunk_chars int, embedding array<float>"
)
SCHEMAS = {TEXTUAL.name: TEXTUAL_SCHEMA, VECTORS: VECTOR_SCHEMA}


def latest_consent(records: DataFrame, files: DataFrame) -> DataFrame:
    """The consent in the latest delivery of each complaint: ``complaint_id``, ``consent``."""
    known = records.where(F.col("complaint_id") != "").select("file_name", "record_no", "complaint_id", "consumer_consent_provided")
    latest = F.max_by("consumer_consent_provided", delivery_order())
    return with_landed_at(known, files).groupBy("complaint_id").agg(latest.alias("consent"))


def purge_unconsented(tables: MonthlyTables, consents: DataFrame) -> DataFrame:
    """Delete narratives without consent, and their vectors, from the stored tables in one commit.

    A narrative stays only if its complaint's ``consent`` is CONSENTED; one without an id or a delivery has
    none. Returns a row for each that went: ``feedback_key``, ``feedback_id``, ``consent`` and ``chunks``, the
    number of its vectors.
    """
    narratives = tables.read(TEXTUAL.name).select("feedback_key", "feedback_id")
    judged = narratives.join(consents, F.col("feedback_id") == F.col("complaint_id"), "left")
    gone = judged.where(~F.col("consent").eqNullSafe(CONSENTED)).select("feedback_key", "feedback_id", "consent")
    chunks = tables.read(VECTORS).groupBy(F.col("doc_id").alias("feedback_key")).agg(F.count(F.lit(1)).alias("chunks"))
    report = gone.join(chunks, "feedback_key", "left").withColumn("chunks", F.coalesce("chunks", F.lit(0))).checkpoint()
    delete_keys(tables, report.select("feedback_key"), {TEXTUAL.name: "feedback_key", VECTORS: "doc_id"})
    return report

"""Record-level views of landed complaint records.

Every function takes DataFrames and returns a DataFrame; nothing is collected. The heavy
input is the record table; per-file plans are small and joined by ``file_name``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from complaintlake.functions.keys import nontextual_key, textual_key
from complaintlake.functions.numbers import lenient_double
from complaintlake.functions.text import empty_to_null
from complaintlake.functions.timestamps import normalise_timestamp, written_date_midnight
from complaintlake.operators.contracts import (
    FieldContract,
    coerce,
    field_at,
    file_plan,
    payload_expr,
    with_fields,
    _pos_col,
)
from complaintlake.operators.joins import join_small
from complaintlake.sources.tables import RECORD_FIELDS, VALUE_FIELDS


def contract_records(records: DataFrame, files: DataFrame, contracts: list[FieldContract]) -> DataFrame:
    """Every record under every contract, with canonical values, errors and flags."""
    return coerce(join_small(records, file_plan(files, contracts), "file_name"), contracts)


def timestamp_normalisation(records: DataFrame) -> DataFrame:
    return records.select("file_name", "record_no", normalise_timestamp("date_received").alias("created_at"))


def lenient_rating_parse(records: DataFrame) -> DataFrame:
    return records.where(F.col("rating").isNotNull()).select(
        "file_name", "record_no", F.col("rating").alias("rating_text"), lenient_double("rating").alias("rating")
    )


def record_coercion(cr: DataFrame) -> DataFrame:
    return cr.select(
        "file_name", "record_no", "contract",
        "feedback_id", "created_at", "user_id", "channel", "rating", "text",
    )


def record_validation(cr: DataFrame) -> DataFrame:
    return cr.select("file_name", "record_no", "contract", "errors", "accepted")


def accept_reject_routing(cr: DataFrame) -> DataFrame:
    return cr.groupBy("file_name", "contract").agg(
        F.count(F.lit(1)).alias("records_in"),
        F.count_if(F.col("accepted")).alias("accepted"),
        F.count_if(~F.col("accepted")).alias("rejected"),
    )


def narrative_flag(cr: DataFrame) -> DataFrame:
    return cr.select("file_name", "record_no", "contract", "has_text")


def synthetic_summary(cr: DataFrame) -> DataFrame:
    return cr.where(~F.col("has_text")).select("file_name", "record_no", "contract", "summary")


def payload_map(cr: DataFrame) -> DataFrame:
    return cr.select("file_name", "record_no", "contract", payload_expr().alias("payload"))


def reject_reason_summary(cr: DataFrame) -> DataFrame:
    return (
        cr.where(~F.col("accepted"))
        .groupBy("file_name", "contract", F.array_join("errors", ",").alias("reason"))
        .agg(F.count(F.lit(1)).alias("n"))
    )


def narrative_split(cr: DataFrame) -> DataFrame:
    return cr.where("accepted").select("file_name", "record_no", "contract", "side")


def with_keys(cr: DataFrame) -> DataFrame:
    """Add ``feedback_key`` on the side the narrative split picks."""
    return cr.withColumn(
        "feedback_key",
        F.when(
            F.col("side") == "textual",
            textual_key("text", "created_at", "user_id", "feedback_id", "company"),
        ).otherwise(nontextual_key("created_at", "user_id", "feedback_id", "company", "product_raw")),
    )


def textual_keys(cr: DataFrame) -> DataFrame:
    return with_keys(cr.where(F.col("accepted") & (F.col("side") == "textual"))).select(
        "file_name", "record_no", "contract", "feedback_key"
    )


def nontextual_keys(cr: DataFrame) -> DataFrame:
    return with_keys(cr.where(F.col("accepted") & (F.col("side") == "nontextual"))).select(
        "file_name", "record_no", "contract", "feedback_key"
    )


def attribute_fallback(records: DataFrame, files: DataFrame) -> DataFrame:
    df = with_fields(join_small(records, file_plan(files, None), "file_name"))
    return df.select(
        "file_name",
        "record_no",
        field_at(_pos_col("Company")).alias("company"),
        F.coalesce(field_at(_pos_col("Product")), field_at(_pos_col("Sub-product"))).alias("product"),
        F.coalesce(field_at(_pos_col("Issue")), field_at(_pos_col("Sub-issue"))).alias("issue"),
    )


def field_count(df: DataFrame) -> F.Column:
    """Fields a record carries: the reader's count when present, else the non-null values
    (a short record loses a trailing run of fields)."""
    if "field_count" in df.columns:
        return F.col("field_count")
    return F.size(F.array_compact(F.array(*[F.col(c) for c in VALUE_FIELDS])))


def bulk_projection(records: DataFrame) -> DataFrame:
    d = F.col("date_received")
    return records.select(
        "file_name",
        "record_no",
        empty_to_null("complaint_id").alias("feedback_id"),
        written_date_midnight(d).alias("created_at"),
        empty_to_null("zip_code").alias("user_id"),
        empty_to_null("submitted_via").alias("channel"),
        empty_to_null("consumer_complaint_narrative").alias("text"),
        (~(d.isNotNull() & (d != "") & normalise_timestamp(d).isNull())).alias("date_ok"),
        F.coalesce(*[F.when(F.col(c).isNull(), F.lit(False)) for c in RECORD_FIELDS], F.lit(True)).alias("fields_ok"),
    )

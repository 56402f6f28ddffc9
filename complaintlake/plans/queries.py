"""Named jobs over a folder of landed tables: each takes ``(spark, root)`` and returns a DataFrame."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from complaintlake.operators import  backfill, consent, drift, gold, lineage, loads, quality, records, silver, sketches
from complaintlake.operators import bronze as bronze_ops
from complaintlake.operators import vectors, withdrawal
from complaintlake.session import shared_dir
from complaintlake.streaming import daily_counts as daily_stream
from complaintlake.operators.contracts import header_mapping as _header_mapping
from complaintlake.plans.pipeline import Pipeline
from complaintlake.session import use_utc
from complaintlake.sources.tables import Tables


def header_mapping(spark: SparkSession, root: str) -> DataFrame:
    p = Pipeline(spark, root)
    return _header_mapping(p.tables.files, p.contracts)


def timestamp_normalisation(spark: SparkSession, root: str) -> DataFrame:
    use_utc(spark)
    return records.timestamp_normalisation(Tables(spark, root).records)


def lenient_rating_parse(spark: SparkSession, root: str) -> DataFrame:
    return records.lenient_rating_parse(Tables(spark, root).records)


def record_coercion(spark: SparkSession, root: str) -> DataFrame:
    return records.record_coercion(Pipeline(spark, root).contract_records)


def record_validation(spark: SparkSession, root: str) -> DataFrame:
    return records.record_validation(Pipeline(spark, root).contract_records)


def accept_reject_routing(spark: SparkSession, root: str) -> DataFrame:
    return records.accept_reject_routing(Pipeline(spark, root).contract_records)


def narrative_flag(spark: SparkSession, root: str) -> DataFrame:
    return records.narrative_flag(Pipeline(spark, root).contract_records)


def synthetic_summary(spark: SparkSession, root: str) -> DataFrame:
    return records.synthetic_summary(Pipeline(spark, root).contract_records)


def payload_map(spark: SparkSession, root: str) -> DataFrame:
    return records.payload_map(Pipeline(spark, root).contract_records)


def attribute_fallback(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return records.attribute_fallback(t.records, t.files)


def reject_reason_summary(spark: SparkSession, root: str) -> DataFrame:
    return records.reject_reason_summary(Pipeline(spark, root).contract_records)


def bulk_projection(spark: SparkSession, root: str) -> DataFrame:
    use_utc(spark)
    return records.bulk_projection(Tables(spark, root).records)


def narrative_split(spark: SparkSession, root: str) -> DataFrame:
    return records.narrative_split(Pipeline(spark, root).contract_records)


def textual_key(spark: SparkSession, root: str) -> DataFrame:
    return records.textual_keys(Pipeline(spark, root).contract_records)


def nontextual_key(spark: SparkSession, root: str) -> DataFrame:
    return records.nontextual_keys(Pipeline(spark, root).contract_records)


def latest_successful_load(spark: SparkSession, root: str) -> DataFrame:
    return loads.latest_successful_load(Tables(spark, root).loads)


def reload_detection(spark: SparkSession, root: str) -> DataFrame:
    return loads.reload_detection(Tables(spark, root).loads)


def load_history_by_file(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return loads.load_history_by_file(t.files, t.loads)


def contract_csv_ingest_rows(spark: SparkSession, root: str) -> DataFrame:
    """Bronze rows of the performed contract loads, read from the landed record table."""
    return Pipeline(spark, root).contract_bronze


def ingest_rejects(spark: SparkSession, root: str) -> DataFrame:
    return Pipeline(spark, root).rejects


def bulk_csv_ingest_rows(spark: SparkSession, root: str) -> DataFrame:
    return Pipeline(spark, root).bulk_bronze


def silver_textual_replay(spark: SparkSession, root: str) -> DataFrame:
    return Pipeline(spark, root).silver_textual


def silver_nontextual_replay(spark: SparkSession, root: str) -> DataFrame:
    return Pipeline(spark, root).silver_nontextual


def silver_unified_feedback(spark: SparkSession, root: str) -> DataFrame:
    return Pipeline(spark, root).unified


def rag_source_textual(spark: SparkSession, root: str) -> DataFrame:
    return Pipeline(spark, root).rag_source


def gold_daily_counts(spark: SparkSession, root: str) -> DataFrame:
    return gold.daily_counts(Pipeline(spark, root).unified)


def gold_rating_distribution(spark: SparkSession, root: str) -> DataFrame:
    return gold.rating_distribution(Pipeline(spark, root).unified)


def gold_daily_product_counts(spark: SparkSession, root: str) -> DataFrame:
    p = Pipeline(spark, root)
    return gold.daily_product_counts(p.silver_both, None)


def gold_latest_product_counts(spark: SparkSession, root: str) -> DataFrame:
    p = Pipeline(spark, root)
    return gold.latest_product_counts(gold.daily_product_counts(p.silver_both, None))


def top_companies_per_month(spark: SparkSession, root: str) -> DataFrame:
    p = Pipeline(spark, root)
    return gold.top_companies_per_month(p.silver_both, None)


def channel_mix_by_product(spark: SparkSession, root: str) -> DataFrame:
    p = Pipeline(spark, root)
    return gold.channel_mix_by_product(p.silver_both, None)


def ingest_latency_by_product(spark: SparkSession, root: str) -> DataFrame:
    p = Pipeline(spark, root)
    return gold.ingest_latency_by_product(p.silver_both, None)


def complaints_in_both_tables(spark: SparkSession, root: str) -> DataFrame:
    p = Pipeline(spark, root)
    return gold.complaints_in_both_sides(p.silver_both)


def duplicate_record_report(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return quality.duplicate_record_report(t.records, t.files)


def edited_narrative_versions(spark: SparkSession, root: str) -> DataFrame:
    return quality.edited_narrative_versions(Tables(spark, root).records)


def complaint_version_history(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return quality.complaint_version_history(t.records, t.files)


def feed_drift_report(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(use_utc(spark), root)
    return drift.feed_drift_report(t.records, t.files)


def late_arrival_report(spark: SparkSession, root: str) -> DataFrame:
    use_utc(spark)
    t = Tables(spark, root)
    return quality.late_arrival_report(t.records, t.files)


def latest_record_per_complaint(spark: SparkSession, root: str) -> DataFrame:
    """Keyed table of the latest version per complaint id, built as files land: the files
    landed up to the median landing time first, then the rest as an update."""
    t = Tables(spark, root)
    cut = t.files.agg(F.percentile_approx("landed_at", 0.5).alias("m")).first()["m"]
    early = t.files.where(F.col("landed_at") <= F.lit(cut)) if cut is not None else t.files
    late = t.files.join(early.select("file_name"), "file_name", "left_anti")
    table = quality.ComplaintVersionsTable(spark, _store_root(spark, "complaint-versions"))
    table.update(t.records.join(early.select("file_name"), "file_name", "left_semi"), early)
    table.update(t.records.join(late.select("file_name"), "file_name", "left_semi"), late)
    return table.view()


def flagship(spark: SparkSession, root: str) -> DataFrame:
    """Complaints per day and product across both silver tables."""
    return gold_daily_product_counts(spark, root)


# --- loads, audit and constraints ---------------------------------------------------------

def latest_load_slice(spark: SparkSession, root: str) -> DataFrame:
    """Bronze rows of the latest successful load, the only rows the silver step reads."""
    t = Tables(spark, root)
    latest = loads.latest_successful_load(t.loads).select("load_id")
    p = Pipeline(spark, root, loads=t.loads.join(latest, "load_id", "left_semi"))
    return p.bronze.select("load_id", "row_num", "feedback_id", "created_at", "user_id", "channel", "rating", "text")


def record_lineage(spark: SparkSession, root: str) -> DataFrame:
    """What each load made of each record of its file."""
    p = Pipeline(spark, root)
    return lineage.record_lineage(p.contract_load_rows, p.bulk_load_rows, p.loads)


def rejects_reprocess(spark: SparkSession, root: str) -> DataFrame:
    """Quarantined records of strict loads, re-validated under the relaxed contract."""
    p = Pipeline(spark, root)
    strict_loads = p.loads.where(F.col("contract") == "strict")
    rejected = bronze_ops.ingest_rejects(Pipeline(spark, root, loads=strict_loads).contract_load_rows)
    relaxed_loads = strict_loads.withColumn("contract", F.lit("relaxed"))
    relaxed = (
        Pipeline(spark, root, loads=relaxed_loads).contract_load_rows
        .select("load_id", "record_no", F.col("errors").alias("relaxed_errors"))
        .dropDuplicates(["load_id", "record_no"])
    )
    return rejected.join(relaxed, ["load_id", "record_no"]).select(
        "load_id", "record_no", "reason", "relaxed_errors", (F.size("relaxed_errors") == 0).alias("recoverable")
    )


def layer_row_counts(spark: SparkSession, root: str) -> DataFrame:
    p = Pipeline(spark, root)
    chunks = vectors.narrative_chunks(p.rag_source)
    return gold.layer_row_counts(
        {
            "bronze": p.bronze,
            "rejects": p.rejects,
            "silver_textual": p.silver_textual,
            "silver_nontextual": p.silver_nontextual,
            "retrieval_source": p.rag_source,
            "chunks": chunks,
        }
    )


# --- snapshots and as-of ------------------------------------------------------------------

def silver_snapshot_as_of(spark: SparkSession, root: str, as_of: str = "2024-07-01 00:00:00") -> DataFrame:
    """The textual table as it stood at ``as_of`` (UTC): only loads finished by then apply."""
    t = Tables(spark, root)
    cutoff = F.lit(as_of + "Z").cast("timestamp")
    applied = t.loads.where((F.col("status") == loads.SUCCESS) & (F.col("finished_at") <= cutoff))
    return Pipeline(spark, root, loads=applied).silver_textual


def _store_root(spark: SparkSession, name: str) -> str:
    return f"{shared_dir(spark).rstrip('/')}/{name}-{uuid.uuid4().hex}"


def _ordered_success(t: Tables) -> list:
    return (
        t.loads.where(F.col("status") == loads.SUCCESS)
        .orderBy("started_at", "load_id")
        .select("load_id", "started_at")
        .collect()
    )


# --- chunks, vectors and search -----------------------------------------------------------

def narrative_chunks(spark: SparkSession, root: str) -> DataFrame:
    return vectors.narrative_chunks(Pipeline(spark, root).rag_source)


def narrative_length_profile(spark: SparkSession, root: str) -> DataFrame:
    return sketches.narrative_length_profile(Pipeline(spark, root).rag_source)


def newest_first_positions(spark: SparkSession, root: str) -> DataFrame:
    shared_dir(spark)
    return vectors.newest_first_positions(vectors.narrative_chunks(Pipeline(spark, root).rag_source))


def hashed_chunk_vectors(spark: SparkSession, root: str) -> DataFrame:
    return vectors.hashed_chunk_vectors(vectors.narrative_chunks(Pipeline(spark, root).rag_source))


def _search_index(spark: SparkSession, root: str) -> DataFrame:
    """Chunk ids and vectors, as the index holds them (positions are not needed to search)."""
    chunks = vectors.narrative_chunks(Pipeline(spark, root).rag_source)
    return vectors.hashed_chunk_vectors(chunks)


def text_similarity_search(spark: SparkSession, root: str) -> DataFrame:
    return vectors.text_similarity_search(spark, Tables(spark, root).requests, _search_index(spark, root))


def narrative_knn_graph(spark: SparkSession, root: str) -> DataFrame:
    return vectors.narrative_knn_graph(spark, _search_index(spark, root))


def embedding_knn_graph(spark: SparkSession, root: str) -> DataFrame:
    return vectors.embedding_knn_graph(spark, Tables(spark, root).embeddings)


# --- approximate aggregates ---------------------------------------------------------------

def approx_distinct_complaints_per_day(spark: SparkSession, root: str) -> DataFrame:
    p = Pipeline(spark, root)
    accepted = p.contract_records.where((F.col("contract") == "relaxed") & F.col("accepted"))
    return sketches.approx_distinct_per_day(accepted)


def approx_narrative_length_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return sketches.approx_length_quantiles(Pipeline(spark, root).rag_source)


def streaming_daily_counts_from(spark: SparkSession, root: str, landing: str, checkpoint: str) -> DataFrame:
    """Run the per-day stream over record files staged in ``landing`` and return its result."""
    p = Pipeline(spark, root)
    relaxed = p.contract("relaxed")
    return daily_stream.run(spark, landing, checkpoint, p.tables.files, relaxed)

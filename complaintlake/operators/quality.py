"""Data-quality reports over landed records: copies, edited narratives, late arrivals and
the natural-key view of re-sent complaints."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from complaintlake.functions.text import has_nonspace_text
from complaintlake.functions.timestamps import normalise_timestamp
from complaintlake.operators.joins import join_small
from complaintlake.operators.versions import VersionLog
from complaintlake.sources.tables import RECORD_FIELDS, VALUE_FIELDS

MICROS_PER_DAY = 86_400 * 1_000_000


def record_digest() -> F.Column:
    """SHA-256 of an injective encoding of all 19 values (a JSON array keeps nulls apart).

    Grouping by the digest instead of the values keeps long narratives out of the shuffle.
    """
    return F.sha2(F.to_json(F.array(*[F.col(c) for c in VALUE_FIELDS])), 256)


def delivery_order() -> F.Column:
    return F.struct(F.col("landed_at"), F.col("file_name"), F.col("record_no"))


def with_landed_at(records: DataFrame, files: DataFrame) -> DataFrame:
    return join_small(records, files.select("file_name", "landed_at"), "file_name")


def duplicate_record_report(records: DataFrame, files: DataFrame) -> DataFrame:
    df = with_landed_at(records, files).withColumn("digest", record_digest())
    groups = df.groupBy("digest").agg(
        F.min(delivery_order()).alias("first"),
        F.first("complaint_id").alias("complaint_id"),
        F.count(F.lit(1)).alias("copies"),
        F.count_distinct("file_name").alias("files"),
    )
    return groups.where(F.col("copies") >= 2).select(
        F.col("first.file_name").alias("first_file"),
        F.col("first.record_no").alias("first_record_no"),
        "complaint_id",
        "copies",
        "files",
    )


def edited_narrative_versions(records: DataFrame) -> DataFrame:
    cid = F.col("complaint_id")
    text = F.col("consumer_complaint_narrative")
    df = records.where(cid.isNotNull() & (cid != "") & has_nonspace_text(text))
    groups = df.groupBy("complaint_id").agg(
        F.count_distinct(F.sha2(text, 256)).alias("versions"),
        F.count(F.lit(1)).alias("records"),
        F.max(F.length(text)).cast("int").alias("longest_chars"),
    )
    return groups.where(F.col("versions") >= 2)


def late_arrival_report(records: DataFrame, files: DataFrame, lag_days: int = 30) -> DataFrame:
    df = with_landed_at(records, files).withColumn("created_at", normalise_timestamp("date_received"))
    lag = F.unix_micros("landed_at") - F.unix_micros("created_at")
    return df.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("records"),
        F.count("created_at").alias("dated"),
        F.count_if(lag > F.lit(lag_days * MICROS_PER_DAY)).alias("late"),
        F.max(F.when(lag > 0, F.floor(lag / F.lit(MICROS_PER_DAY)))).cast("int").alias("max_lag_days"),
    )


def complaint_versions(records: DataFrame, files: DataFrame) -> DataFrame:
    """Per complaint id: latest and first delivery and the number of versions.

    The result is a keyed state that later files update by :func:`merge_complaint_versions`.
    """
    cid = F.col("complaint_id")
    df = with_landed_at(records.where(cid.isNotNull() & (cid != "")), files)
    return df.groupBy("complaint_id").agg(
        F.max(delivery_order()).alias("last"),
        F.min(delivery_order()).alias("first"),
        F.count(F.lit(1)).alias("versions"),
    )


def merge_complaint_versions(state: DataFrame, batch: DataFrame) -> DataFrame:
    """Update the keyed state with the versions of newly landed files."""
    s = state.alias("s")
    b = batch.alias("b")
    j = s.join(b, "complaint_id", "full_outer")
    return j.select(
        "complaint_id",
        F.greatest("s.last", "b.last").alias("last"),
        F.least("s.first", "b.first").alias("first"),
        (F.coalesce("s.versions", F.lit(0)) + F.coalesce("b.versions", F.lit(0))).alias("versions"),
    )


def latest_record_per_complaint(records: DataFrame, files: DataFrame) -> DataFrame:
    return latest_record_view(complaint_versions(records, files))


def latest_record_view(state: DataFrame) -> DataFrame:
    return state.select(
        "complaint_id",
        F.col("last.file_name").alias("file_name"),
        F.col("last.record_no").alias("record_no"),
        "versions",
        F.col("first.file_name").alias("first_file_name"),
    )


class ComplaintVersionsTable:
    """Keyed table of complaint versions, one row per complaint id, updated as files land.

    Each update merges the newly landed files' records into the stored state with one full
    outer join on ``complaint_id`` and writes the result as a new version; only committed
    versions are read. An object opened later goes on from the newest one.
    """

    def __init__(self, spark, root: str):
        self.spark = spark
        self.log = VersionLog(spark, root)

    @property
    def version(self) -> int:
        return self.log.current()[0]

    def state(self) -> DataFrame | None:
        path = self.log.current()[1]
        return self.spark.read.parquet(path) if path else None

    def update(self, records: DataFrame, files: DataFrame) -> int:
        batch = complaint_versions(records, files)
        version, path = self.log.current()
        merged = merge_complaint_versions(self.spark.read.parquet(path), batch) if path else batch
        out = self.log.new_path()
        merged.write.mode("errorifexists").parquet(out)
        self.log.publish(version + 1, out)
        return version + 1

    def view(self) -> DataFrame:
        return latest_record_view(self.state())


def complaint_version_history(records: DataFrame, files: DataFrame) -> DataFrame:
    """Every delivered version of each complaint, with the time in which it was current and what changed.

    A delivery that differs from the one before it in any of the 18 CSV fields starts a new version; null and
    an empty field differ. Fields are compared by 64-bit hashes, so that narratives aren't moved.
    """
    known = with_landed_at(records.where(F.col("complaint_id") != ""), files)
    rows = known.select("complaint_id", "landed_at", delivery_order().alias("ord"), F.array(*[F.xxhash64(F.lit(c), c) for c in RECORD_FIELDS]).alias("now"))
    in_order = Window.partitionBy("complaint_id").orderBy("ord")
    rows = rows.withColumn("before", F.lag("now").over(in_order))
    changed = F.array_compact(F.array(*[F.when(F.col("now")[i] != F.col("before")[i], c) for i, c in enumerate(RECORD_FIELDS)]))
    rows = rows.select("complaint_id", "landed_at", "ord", F.when(F.col("before").isNull(), F.array().cast("array<string>")).otherwise(changed).alias("changed"), F.col("before").isNull().alias("first"))
    begins = (F.col("first") | (F.size("changed") > 0)).cast("int")
    versions = (
        rows.withColumn("version", F.sum(begins).over(in_order).cast("int"))
        .groupBy("complaint_id", "version")
        .agg(F.min_by(F.struct("landed_at", "changed"), "ord").alias("begin"), F.count(F.lit(1)).alias("deliveries"))
    )
    valid_to = F.lead("begin.landed_at").over(Window.partitionBy("complaint_id").orderBy("version"))
    return versions.select(
        "complaint_id", "version", F.col("begin.landed_at").alias("valid_from"), valid_to.alias("valid_to"), "deliveries", "begin.changed"
    )

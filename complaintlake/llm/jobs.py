"""The corpus operators over a folder of tables, each with its production settings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from complaintlake.llm import (
    decontamination,
    exact_dedup,
    filter_audit,
    language_id,
    packing,
    repeats,
    secret_scan,
    sharding,
    shingle_join,
    token_files,
    warc,
)
from complaintlake.llm import licenses as license_scan
from complaintlake.llm.frames import fresh_folder, settled, whole_text

BASE_RULES = ("assign", "access", "hex")


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def _span_list(findings: Column) -> Column:
    return F.array_join(F.transform(findings, lambda x: F.concat_ws(":", x["rule"], x["start"].cast("string"), x["end"].cast("string"))), ",")


def secrets(spark: SparkSession, root: str) -> DataFrame:
    """Secrets in every document, scanned once per distinct text and recorded in a new ledger."""
    found = secret_scan.scan(_table(spark, root, "documents"), ledger=fresh_folder(spark, "secret-ledger"))
    count = lambda rule: F.size(F.filter("findings", lambda x: x["rule"] == rule)).cast("long").alias(f"n_{rule}")
    base = F.filter("findings", lambda x: x["rule"].isin(*BASE_RULES))
    return found.select(
        "doc_id",
        *[count(r) for r in BASE_RULES],
        F.sha2(_span_list(base), 256).alias("base_sha256"),
        _span_list(F.col("findings")).alias("spans"),
    )


def exact_copies(spark: SparkSession, root: str) -> DataFrame:
    """Which documents are equal but for white space, and which of them stays."""
    found = exact_dedup.exact_duplicates(_table(spark, root, "documents"), digest_all=True)
    return found.withColumnRenamed("digest", "text_sha256")


def languages(spark: SparkSession, root: str) -> DataFrame:
    """The language of every document, learned from two thirds of the labelled ones."""
    docs = _table(spark, root, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    model = language_id.train(docs.filter(~held_out))
    return language_id.predict(docs.select("doc_id", "text"), model).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Documents that hold a passage of the benchmark."""
    return decontamination.leaks(_table(spark, root, "documents"), _table(spark, root, "benchmark"))


def shards(spark: SparkSession, root: str) -> DataFrame:
    """All documents in eight shards of nearly equal bytes."""
    placed = sharding.shard(_table(spark, root, "documents").select("doc_id", "text"))
    return placed.select(
        "doc_id",
        (F.octet_length(whole_text()) + 1).cast("long").alias("size"),
        F.crc32(whole_text()).alias("text_crc32"),
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def sequences(spark: SparkSession, root: str) -> DataFrame:
    """All documents as training sequences of at most 2,048 tokens, without padding."""
    return packing.pack(_table(spark, root, "documents")).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )


def token_archive(spark: SparkSession, root: str) -> DataFrame:
    """The token ids of all documents written to binary files, and the documents found in those."""
    folder = fresh_folder(spark, "token-files")
    token_files.write_tokens(_table(spark, root, "documents"), folder)
    return token_files.read_documents(spark, folder)


def page_archive(spark: SparkSession, root: str) -> DataFrame:
    """All pages written to WARC archives, and the records found in those."""
    folder = fresh_folder(spark, "warc")
    warc.write_archive(_table(spark, root, "pages"), folder)
    page = lambda name: F.expr(f"try_cast(substring_index({name}, ':', -1) as bigint)")
    return warc.read_archive(spark, folder, payloads=False).select(
        page("record_id").alias("page_id"),
        F.coalesce("payload_bytes", "stated_bytes").alias("payload_bytes"),
        F.coalesce("payload_digest", "stated_digest").alias("payload_digest"),
        "record_type",
        page("refers_to").alias("refers_to"),
    )


def license_statements(spark: SparkSession, root: str) -> DataFrame:
    """Licence statements in all documents."""
    return license_scan.licenses(_table(spark, root, "documents"))


def similar_texts(spark: SparkSession, root: str) -> DataFrame:
    """The group of near copies that each document belongs to."""
    return shingle_join.similar_documents(_table(spark, root, "documents"))


def filter_orders(spark: SparkSession, root: str) -> DataFrame:
    """What five quality filters remove from each source in every order, and how much good or toxic text goes."""
    checks = filter_audit.text_failures()
    # Texts are read once; what follows needs only a few bytes of each document.
    docs = settled(
        _table(spark, root, "documents").select("doc_id", "source", F.sha2(whole_text(), 256).alias("digest"), *[c.alias(k) for k, c in checks.items()])
    )
    labels = _table(spark, root, "labels").groupBy("doc_id").agg(F.max("quality").alias("quality"), F.max("toxic").alias("toxic"))
    checked = filter_audit.with_later_copies(docs, "digest").join(labels, "doc_id", "left")
    filters = dict(zip("ABCDE", [F.col(k) for k in (*checks, "later_copy")]))
    losses = {"good_lost": F.col("quality") == 1, "toxic_lost": F.col("toxic") == 1}
    return filter_audit.interactions(checked, filters, "source", losses)


def repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """All documents without passages of 400 bytes that stand in several places."""
    cut = repeats.without_repeats(_table(spark, root, "documents"), keep_first=False)
    return cut.select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )

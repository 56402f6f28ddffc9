"""Exact duplicates found by progressively finer keys: length, hash of a prefix, full hash.

Only rows that share a coarse key with another row go on to the next, finer one. Which keys are
shared is passed back to the text scan as a bitmap of fixed size, so texts are never shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from complaintlake.llm.frames import settled, whole_text

WHITE_SPACE = " \t\n\x0b\f\r"
PREFIX_CHARS = 64
# 2**27 bits, 16 MB, are the most that the bitmap takes. Two keys on one bit cost a needless full
# hash, never a wrong group.
BITMAP_BITS = 1 << 27
BITS_IN_BUCKET = 8 * 4096  # fixed by Spark's bitmap functions


def squeezed(text: Column) -> Column:
    """``text`` without its ASCII white space."""
    for c in WHITE_SPACE:
        text = F.replace(text, F.lit(c), F.lit(""))
    return text


def _shared_bits(keys: DataFrame) -> DataFrame:
    """Bitmap buckets (``_bucket``, ``_bits``) with a bit set for each key that several rows have."""
    # One aggregate serves both coarse keys, as rows with equal prefixes must have equal lengths too.
    per_key = keys.groupBy("_length", "_prefix").agg(F.count(F.lit(1)).alias("_rows"))
    shared = per_key.filter(F.col("_rows") > 1)
    bit = F.pmod(F.xxhash64("_length", "_prefix"), F.lit(BITMAP_BITS))
    return (
        shared.select(bit.alias("_bit"))
        .groupBy(F.expr("_bit div 32768").alias("_bucket"))
        .agg(F.expr("bitmap_construct_agg(_bit % 32768)").alias("_bits"))
    )


def exact_duplicates(docs: DataFrame, id: str = "doc_id", text: str = "text", digest_all: bool = False) -> DataFrame:
    """One row per row of ``docs``: which documents are equal but for white space, and which one stays.

    Returns ``id``, ``keep_id`` (id of the document that stays), ``group_size``, ``kept`` and
    ``digest`` (SHA-256 of the text without white space; null for documents whose coarse keys are
    already unique, unless ``digest_all``). Of equal documents the longest original
    text stays, then the smallest id. Null text counts as empty, and all empty documents are equal.
    Rows that repeat one id are one document: they count in ``group_size`` and are kept or dropped
    together. A null id stays only if its whole group has none.
    """
    body = whole_text(text)
    texts = docs.select(F.col(id).alias("_id"), body.alias("_text"))
    plain = texts.withColumn("_plain", squeezed(F.col("_text")))
    keyed = plain.select(
        "_id",
        F.char_length("_text").cast("long").alias("_chars"),
        "_plain",
        F.octet_length("_plain").alias("_length"),
        F.xxhash64(F.substring("_plain", 1, PREFIX_CHARS)).alias("_prefix"),
    )
    bits = _shared_bits(keyed.select("_length", "_prefix"))
    bit = F.pmod(F.xxhash64("_length", "_prefix"), F.lit(BITMAP_BITS))
    probed = keyed.withColumn("_bit", bit).join(
        F.broadcast(bits), F.expr("_bit div 32768") == F.col("_bucket"), "left"
    )
    byte = F.conv(F.hex(F.expr("substring(_bits, cast(_bit % 32768 div 8 as int) + 1, 1)")), 16, 10).cast("int")
    is_shared = F.coalesce(byte.bitwiseAND(F.expr("shiftleft(1, cast(_bit % 8 as int))")) != 0, F.lit(False))
    full_hash = F.when(is_shared | F.lit(digest_all), F.sha2("_plain", 256))
    hashed = settled(
        probed.select("_id", "_chars", full_hash.alias("digest"), is_shared.alias("_shared"))
    )
    groups = (
        hashed.filter("_shared")
        .groupBy("digest")
        .agg(
            F.count(F.lit(1)).alias("_size"),
            F.max(F.struct("_chars", F.col("_id").isNotNull().alias("_known"), (-F.col("_id")).alias("_back"))).alias("_best"),
        )
        .filter("_size > 1")
        .select("digest", "_size", (-F.col("_best._back")).alias("_keep"))
    )
    return hashed.join(groups, "digest", "left").select(
        F.col("_id").alias(id),
        F.when(F.col("_size").isNull(), F.col("_id")).otherwise(F.col("_keep")).alias("keep_id"),
        F.coalesce("_size", F.lit(1)).cast("long").alias("group_size"),
        (F.col("_size").isNull() | F.col("_id").eqNullSafe(F.col("_keep"))).alias("kept"),
        "digest",
    )

"""From raw documents to packed training sequences, one stage after another.

Each stage reads what the one before it kept, and its result is written before the next begins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from complaintlake.llm import decontamination, exact_dedup, language_id, packing, shingle_join
from complaintlake.llm.frames import fresh_folder


# Of 10,000 texts in learned languages none scored under 0.2; texts in other scripts score under 0.1.
LEAST_LANGUAGE_SCORE = 0.15
ROW = "_row"


def _rows(docs: DataFrame) -> DataFrame:
    """``docs`` with a number for each id and text, so that null and repeated ids do no harm."""
    return docs.withColumn(ROW, F.xxhash64("doc_id", "text"))


def _keep(docs: DataFrame, rows: DataFrame) -> DataFrame:
    """The rows of ``docs`` with one of the numbers in ``rows``, one for each id and text."""
    rows = rows.select(F.col(ROW).alias("_kept")).distinct()
    kept = _rows(docs).join(rows.hint("shuffle_hash"), F.col(ROW) == F.col("_kept"))
    return kept.dropDuplicates([ROW, "doc_id"]).select(*docs.columns)


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in one of the languages that the labelled ones are in.

    Those without any letter go, and those that score under LEAST_LANGUAGE_SCORE in every language.
    """
    model = language_id.train(docs)
    whole = docs.select(F.struct(*docs.columns).alias("_doc"), "text")
    known = (F.col("lang_pred") != language_id.UNDETERMINED) & (F.col("score") >= LEAST_LANGUAGE_SCORE)
    return language_id.predict(whole, model).filter(known).select("_doc.*")


def distinct_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group that is equal but for white space."""
    return _keep(docs, exact_dedup.exact_duplicates(_rows(docs), id=ROW).filter("kept"))


def distinct_contents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    return _keep(docs, shingle_join.similar_documents(_rows(docs), id=ROW).filter(F.col("component_id") == F.col(ROW)))


def without_benchmark(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no passage of the benchmark."""
    leaking = decontamination.leaks(_rows(docs), spark.read.parquet(f"{sf_dir}/benchmark.parquet"), id=ROW)
    return _rows(docs).join(leaking.select(ROW).distinct(), ROW, "left_anti").select(*docs.columns)


def training_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token sequences whose lengths are powers of two."""
    return packing.pack(docs)


STAGES = [
    ("language", known_language),
    ("exact copies", distinct_texts),
    ("near copies", distinct_contents),
    ("benchmark passages", without_benchmark),
    ("packing", training_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents in ``sf_dir``."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    folder = fresh_folder(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs

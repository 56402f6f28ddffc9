"""Readers for the landed complaint tables.

``complaint_records`` holds one row per CSV record of one landed file with every field still
text as written; ``feed_files`` describes each file (header, separator, byte-order mark);
``load_runs`` is the load audit history; ``field_contracts`` the header-mapped contracts;
``search_requests`` the free-text questions put to the vector index; ``encoder_pieces`` the word pieces
and vectors of the pretrained sentence encoder.
"""

from __future__ import annotations

import datetime as dt
import os

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

# The 18 CSV fields of a complaint export, in file column order.
RECORD_FIELDS = [
    "date_received", "product", "sub_product", "issue", "sub_issue",
    "consumer_complaint_narrative", "company_public_response", "company", "state",
    "zip_code", "tags", "consumer_consent_provided", "submitted_via",
    "date_sent_to_company", "company_response_to_consumer", "timely_response",
    "consumer_disputed", "complaint_id",
]
# The optional 19th field, present in files whose header has a rating column.
RATING_FIELD = "rating"
VALUE_FIELDS = RECORD_FIELDS + [RATING_FIELD]
RECORD_SCHEMA = "file_name string, record_no bigint, " + ", ".join(f"{c} string" for c in VALUE_FIELDS)


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(os.path.join(root, f"{name}.parquet"))


def small_table(spark: SparkSession, rows: list[tuple], schema: str) -> DataFrame:
    """A few given rows in one partition. They are part of the plan, so no task starts Python to make them."""
    kind = StructType.fromDDL(schema)
    plain = [[v.astimezone(dt.timezone.utc) if isinstance(v, dt.datetime) else v for v in r] for r in rows]
    return spark.createDataFrame(pa.table({n: [r[i] for r in plain] for i, n in enumerate(kind.names)}), kind).coalesce(1)


def spread(df: DataFrame) -> DataFrame:
    """Spread a scan over the cluster when it yields fewer partitions than cores.

    Per-record work (regex parsing, hashing) is CPU-bound; a table stored as one large row
    group would otherwise be processed by a single task. Large inputs already scan as many
    partitions and are left as they are.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df


def complaint_records(spark: SparkSession, root: str) -> DataFrame:
    return spread(read_table(spark, root, "complaint_records"))


def feed_files(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "feed_files")


def load_runs(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "load_runs")


def field_contracts(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "field_contracts")


def search_requests(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "search_requests")


def encoder_pieces(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "encoder_pieces")


def embeddings(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "embeddings")


class Tables:
    """Lazy handles on every table under one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    @property
    def records(self) -> DataFrame:
        return complaint_records(self.spark, self.root)

    @property
    def files(self) -> DataFrame:
        return feed_files(self.spark, self.root)

    @property
    def loads(self) -> DataFrame:
        return load_runs(self.spark, self.root)

    @property
    def contracts(self) -> DataFrame:
        return field_contracts(self.spark, self.root)

    @property
    def requests(self) -> DataFrame:
        return search_requests(self.spark, self.root)

    @property
    def encoder_pieces(self) -> DataFrame:
        return encoder_pieces(self.spark, self.root)

    @property
    def embeddings(self) -> DataFrame:
        return embeddings(self.spark, self.root)

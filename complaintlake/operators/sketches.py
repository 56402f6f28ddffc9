"""Approximate aggregates with stated error bounds, computed in one pass with mergeable sketches."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# HyperLogLog++ relative standard deviation; 1% keeps 5% errors five deviations away.
DISTINCT_RSD = 0.01
# Quantile sketch accuracy: the rank error is at most rows / accuracy.
QUANTILE_ACCURACY = 10_000


def approx_distinct_per_day(accepted: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Estimated distinct ``feedback_id`` per UTC day of ``created_at``."""
    return accepted.groupBy(F.date_trunc("day", "created_at").alias("day")).agg(
        F.approx_count_distinct("feedback_id", rsd).alias("distinct_ids")
    )


def approx_length_quantiles(source: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Exact row count and approximate p50, p90, p99 of body length per product."""
    n = F.length("body")
    q = F.percentile_approx(n, [0.5, 0.9, 0.99], accuracy)
    return source.groupBy("product").agg(F.count(F.lit(1)).alias("rows"), q.alias("q")).select(
        "product",
        "rows",
        F.col("q")[0].cast("int").alias("p50"),
        F.col("q")[1].cast("int").alias("p90"),
        F.col("q")[2].cast("int").alias("p99"),
    )


def chunk_count(length: F.Column, size: int = 800, overlap: int = 120) -> F.Column:
    """Number of windows a text of ``length`` code points is cut into."""
    stride = size - overlap
    return F.when(length > 0, F.greatest(F.ceil((length - F.lit(size)) / F.lit(stride)), F.lit(0)) + 1).otherwise(0)


def narrative_length_profile(source: DataFrame) -> DataFrame:
    n = F.length("body")
    return source.groupBy("product").agg(
        F.count(F.lit(1)).alias("narratives"),
        F.min(n).cast("int").alias("min_chars"),
        F.max(n).cast("int").alias("max_chars"),
        F.avg(n).alias("avg_chars"),
        F.sum(chunk_count(n)).cast("bigint").alias("chunks"),
    )

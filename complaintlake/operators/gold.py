"""Gold views: aggregates over the silver tables.

Each is one grouped aggregate (partial aggregation before the shuffle); the top-k views rank
inside small grouped results with a window limited per group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def both_tables(textual: DataFrame, nontextual: DataFrame | None, cols: list[str]) -> DataFrame:
    """Rows of both silver tables; pass the combined frame alone (``nontextual=None``) to read
    both sides from a single aggregate."""
    if nontextual is None:
        return textual.select(*cols)
    return textual.select(*cols).unionByName(nontextual.select(*cols))


def day_of(c: str = "created_at") -> F.Column:
    return F.date_trunc("day", F.col(c))


def daily_counts(unified: DataFrame) -> DataFrame:
    return (
        unified.groupBy(day_of().alias("day"))
        .agg(F.count(F.lit(1)).alias("feedback_count"))
        .orderBy("day")
    )


def rating_distribution(unified: DataFrame) -> DataFrame:
    # Spark groups -0.0 with 0.0 and every NaN into one group, as numeric comparison does.
    return unified.groupBy("rating").agg(F.count(F.lit(1)).alias("n")).orderBy(F.asc_nulls_last("rating"))


def daily_product_counts(textual: DataFrame, nontextual: DataFrame) -> DataFrame:
    both = both_tables(textual, nontextual, ["created_at", "product"])
    return both.groupBy(day_of().alias("day"), "product").agg(F.count(F.lit(1)).alias("n"))


def latest_product_counts(daily_product: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` most recent day-and-product rows (rows, not days)."""
    top = daily_product.orderBy(F.desc("day"), F.asc_nulls_last("product")).limit(n)
    w = Window.orderBy(F.desc("day"), F.asc_nulls_last("product"))
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "day", "product", "n")


def top_companies_per_month(textual: DataFrame, nontextual: DataFrame, k: int = 5) -> DataFrame:
    both = both_tables(textual, nontextual, ["created_at", "company"]).where(F.col("company").isNotNull())
    counts = both.groupBy(F.trunc(F.col("created_at").cast("date"), "month").alias("month"), "company").agg(
        F.count(F.lit(1)).alias("n")
    )
    w = Window.partitionBy("month").orderBy(F.desc("n"), F.asc("company"))
    ranked = counts.withColumn("rank", F.row_number().over(w).cast("int"))
    return ranked.where(F.col("rank") <= k).select("month", "rank", "company", "n")


def channel_mix_by_product(textual: DataFrame, nontextual: DataFrame) -> DataFrame:
    both = both_tables(textual, nontextual, ["product", "channel"])
    counts = both.groupBy("product", "channel").agg(F.count(F.lit(1)).alias("n"))
    # The window runs over the grouped counts, one small partition per product.
    total = F.sum("n").over(Window.partitionBy("product"))
    return counts.select("product", "channel", "n", (F.col("n") / total).alias("share"))


def ingest_latency_by_product(textual: DataFrame, nontextual: DataFrame) -> DataFrame:
    both = both_tables(textual, nontextual, ["product", "created_at", "first_seen_at"])
    secs = (F.unix_micros("first_seen_at") - F.unix_micros("created_at")) / F.lit(1e6)
    return both.groupBy("product").agg(
        F.count(F.lit(1)).alias("rows"),
        (F.avg(secs) / 86400.0).alias("avg_latency_days"),
        (F.max(secs) / 86400.0).alias("max_latency_days"),
    )


def complaints_in_both_tables(textual: DataFrame, nontextual: DataFrame) -> DataFrame:
    t = textual.where(F.col("feedback_id").isNotNull()).groupBy("feedback_id").agg(F.count(F.lit(1)).alias("textual_rows"))
    n = nontextual.where(F.col("feedback_id").isNotNull()).groupBy("feedback_id").agg(
        F.count(F.lit(1)).alias("nontextual_rows")
    )
    return t.join(n, "feedback_id")


def layer_row_counts(layers: dict[str, DataFrame]) -> DataFrame:
    """One row per named layer with its row count, in the given order."""
    parts = [df.select(F.lit(name).alias("layer"), F.count(F.lit(1)).alias("n")) for name, df in layers.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def complaints_in_both_sides(both: DataFrame) -> DataFrame:
    """Same as :func:`complaints_in_both_tables`, from the combined silver frame in one pass."""
    per_id = both.where(F.col("feedback_id").isNotNull()).groupBy("feedback_id").agg(
        F.count_if(F.col("side") == "textual").alias("textual_rows"),
        F.count_if(F.col("side") == "nontextual").alias("nontextual_rows"),
    )
    return per_id.where((F.col("textual_rows") > 0) & (F.col("nontextual_rows") > 0))

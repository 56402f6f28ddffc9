"""Changes from one landed file to the next of the same source, field by field."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from complaintlake.operators.joins import join_small
from complaintlake.sources.tables import VALUE_FIELDS


def value_counts(records: DataFrame) -> DataFrame:
    """How often each value stands in each field of each file; null and empty values count as one, ``value`` null.

    Values are kept as 128-bit digests, so that narratives aren't moved.
    """
    filled = [F.when(F.col(c) != "", F.unhex(F.md5(c))).alias(c) for c in VALUE_FIELDS]
    by_field = records.select("file_name", *filled).unpivot("file_name", VALUE_FIELDS, "field", "value")
    return by_field.groupBy("file_name", "field", "value").agg(F.count(F.lit(1)).alias("n"))


def feed_drift_report(records: DataFrame, files: DataFrame) -> DataFrame:
    """One row for each file that has a predecessor, and each field.

    ``filled_share`` is the share of records with a value in the field. ``unseen_share``, among these, is the
    share whose value the previous file doesn't have there. Shares over no records are null, and so are headers
    that are too short. Files follow each other by ``landed_at``, then name.
    """
    arrival = Window.partitionBy("source_system").orderBy("landed_at", "file_name")
    followed = files.select("file_name", F.lead("file_name").over(arrival).alias("next_file"))
    # Each value counts for its own file and is known to the next one.
    uses = F.array(
        F.struct(F.col("file_name").alias("file"), "n", F.lit(False).alias("known")),
        F.struct(F.col("next_file").alias("file"), F.lit(0).cast("long").alias("n"), F.lit(True).alias("known")),
    )
    used = join_small(value_counts(records), followed, "file_name").select("field", "value", F.inline(uses)).where("file is not null")
    judged = used.groupBy("file", "field", "value").agg(F.sum("n").alias("n"), F.max("known").alias("known"))
    has_value = F.col("value").isNotNull()
    total = lambda condition: F.sum(F.when(condition, F.col("n")).otherwise(0))
    shares = judged.groupBy(F.col("file").alias("file_name"), "field").agg(
        F.try_divide(total(has_value), F.sum("n")).alias("filled_share"),
        F.try_divide(total(has_value & ~F.col("known")), total(has_value)).alias("unseen_share"),
    )
    fields = F.posexplode(F.array(*[F.lit(c) for c in VALUE_FIELDS])).alias("place", "field")
    layout = files.select("source_system", "landed_at", "file_name", "header", fields).withColumn("header", F.get("header", "place"))
    before = Window.partitionBy("source_system", "field").orderBy("landed_at", "file_name")
    earlier = {f"previous_{c}": F.lag(c).over(before) for c in ("header", "filled_share")}
    report = layout.join(shares, ["file_name", "field"], "left").withColumns({"previous_file": F.lag("file_name").over(before), **earlier})
    return report.where("previous_file is not null").select(
        "file_name", "previous_file", "field", "header", "previous_header", "filled_share", "previous_filled_share", "unseen_share"
    )

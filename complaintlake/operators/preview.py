"""Preview of landed files: the first records of each file as typed JSON objects.

Column types are inferred over the whole file, ignoring empty markers: a column whose values
are all integers gives JSON integers, all decimal numbers gives JSON numbers, otherwise
strings. Inference is one grouped aggregate per (file, column); only the preview rows are
rendered.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from complaintlake.sources.tables import VALUE_FIELDS

# Texts read as empty (null) in the preview, besides a missing field.
EMPTY_MARKERS = ["", "N/A", "n/a", "NA", "null", "NULL", "NaN", "nan"]
INTEGER = r"^\s*[+-]?[0-9]+\s*$"
DECIMAL = r"^\s*[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?\s*$"


def _kind(v: F.Column) -> F.Column:
    return F.when(v.rlike(INTEGER), 2).when(v.rlike(DECIMAL), 1).otherwise(0)


def preview_json(records: DataFrame, headers: DataFrame, n: int = 20) -> DataFrame:
    """``file_name``, ``record_no``, ``record_json`` for records 1..n of every file."""
    vals = F.array(*[F.col(c) for c in VALUE_FIELDS])
    cleaned = records.select(
        "file_name", "record_no",
        F.transform(vals, lambda v: F.when(~v.isin(*EMPTY_MARKERS), v)).alias("vals"),
    )
    cells = cleaned.select("file_name", F.posexplode("vals").alias("pos", "v")).where(F.col("v").isNotNull())
    kinds = cells.groupBy("file_name", "pos").agg(F.min(_kind(F.col("v"))).alias("kind"))
    per_file = kinds.groupBy("file_name").agg(F.map_from_entries(F.collect_list(F.struct("pos", "kind"))).alias("kinds"))
    head = cleaned.where(F.col("record_no") <= n).join(headers, "file_name").join(per_file, "file_name", "left")

    def render(i: F.Column) -> F.Column:
        v = F.get(F.col("vals"), i)
        kind = F.coalesce(F.element_at(F.col("kinds"), i), F.lit(0))
        key = F.to_json(F.array(F.element_at(F.col("header"), i + 1)))
        as_text = F.to_json(F.array(v))
        # Digits are written as they stand, however many: without blanks, a plus sign or leading zeros.
        digits = F.regexp_replace(F.regexp_replace(v, r"[\s+]", ""), r"^(-?)0+(?=[0-9])", "$1")
        num = F.when(kind == 2, F.when(digits == "-0", "0").otherwise(digits)).when(
            kind == 1, F.to_json(F.array(F.trim(v).cast("double")))
        )
        value = F.when(v.isNull(), F.lit("null")).when(kind == 0, F.regexp_replace(as_text, r"^\[|\]$", "")).otherwise(
            F.regexp_replace(num, r"^\[|\]$", "")
        )
        return F.concat(F.regexp_replace(key, r"^\[|\]$", ""), F.lit(":"), value)

    body = F.concat_ws(",", F.transform(F.sequence(F.lit(0), F.size("header") - 1), render))
    return head.select("file_name", "record_no", F.concat(F.lit("{"), body, F.lit("}")).alias("record_json"))

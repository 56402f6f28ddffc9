"""Load audit history: which load the silver step promotes, reloads and per-file outcomes."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SUCCESS = "success"
STARTED = "started"
ERROR = "error"


def load_order() -> F.Column:
    """Loads apply in order of start time, then load id."""
    return F.struct(F.col("started_at"), F.col("load_id"))


def successful_loads(loads: DataFrame) -> DataFrame:
    return loads.where(F.col("status") == F.lit(SUCCESS))


def latest_successful_load(loads: DataFrame) -> DataFrame:
    """The success load with the greatest start time; the greatest load id breaks ties."""
    return (
        successful_loads(loads)
        .orderBy(F.desc("started_at"), F.desc("load_id"))
        .limit(1)
        .select("load_id", "file_name", "started_at")
    )


def reload_detection(loads: DataFrame) -> DataFrame:
    """Loads of a file that an earlier load already loaded successfully."""
    w = (
        Window.partitionBy("file_name")
        .orderBy("started_at", "load_id")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    ok = F.col("status") == F.lit(SUCCESS)
    return (
        loads.select(
            "load_id",
            "file_name",
            F.last(F.when(ok, F.col("load_id")), ignorenulls=True).over(w).alias("earlier_load_id"),
            F.count(F.when(ok, F.lit(1))).over(w).alias("earlier_loads"),
        )
        .where(F.col("earlier_loads") > 0)
    )


def load_history_by_file(files: DataFrame, loads: DataFrame) -> DataFrame:
    s = F.col("status")
    per_file = loads.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("attempts"),
        F.count_if(s == SUCCESS).alias("successes"),
        F.count_if(s == ERROR).alias("errors"),
        F.count_if(s == STARTED).alias("unfinished"),
        F.max_by("status", load_order()).alias("last_status"),
        F.min(F.when(s == SUCCESS, F.col("finished_at"))).alias("first_success_at"),
    )
    return files.select("file_name", "landed_at").join(per_file, "file_name", "left").select(
        "file_name",
        "landed_at",
        F.coalesce("attempts", F.lit(0)).alias("attempts"),
        F.coalesce("successes", F.lit(0)).alias("successes"),
        F.coalesce("errors", F.lit(0)).alias("errors"),
        F.coalesce("unfinished", F.lit(0)).alias("unfinished"),
        "last_status",
        "first_success_at",
    )

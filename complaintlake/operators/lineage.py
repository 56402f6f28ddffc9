"""What became of every landed record: which load took it, and what it did to the silver tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from complaintlake.operators.bronze import aborted_bulk_loads, bulk_bronze
from complaintlake.operators.joins import join_small
from complaintlake.operators.silver import KEY, bulk_detail, keyed_detail
from complaintlake.session import shared_dir

KEYED_FROM = ["load_id", "row_num", "started_at", "feedback_id", "created_at", "user_id", "text", "company", "product_raw"]
COLUMNS = ["load_id", "record_no", "outcome", "side", KEY]


def record_lineage(contract_rows: DataFrame, bulk_rows: DataFrame, loads: DataFrame) -> DataFrame:
    """One row per record and load that took its file, with its ``outcome``.

    ``aborted``: its bulk load stored nothing; ``rejected``: quarantined; ``blocked``: its load has a row without
    ``created_at`` on that side and changes nothing there; ``inserted``: the first row of its silver key;
    ``updated``: any later one. Records that never reached a silver side have no ``side`` and key.
    """
    shared_dir(loads.sparkSession)
    rejected = F.when(~F.col("accepted"), "rejected").alias("outcome")
    bulk = bulk_detail(bulk_bronze(bulk_rows, loads), loads).select(*KEYED_FROM, F.lit(None).cast("string").alias("outcome"))
    taken = keyed_detail(contract_rows.select(*KEYED_FROM, rejected).unionByName(bulk)).select(
        "load_id", F.col("row_num").alias("record_no"), "started_at", "outcome", "side", KEY, F.col("created_at").isNull().alias("undated")
    )
    taken = taken.checkpoint()  # short rows, read three times
    stored = taken.where("outcome is null").drop("outcome")
    blocked = stored.where("undated").select("load_id", "side", F.lit(True).alias("blocked")).distinct()
    stored = join_small(stored, blocked, ["load_id", "side"], "left", bounded_by=loads)
    # The row that a key began with is joined back by its own number, so a key with many rows stays spread out.
    first = stored.where("blocked is null").groupBy("side", KEY).agg(F.min(F.struct("started_at", "load_id", "record_no")).alias("at"))
    first = first.select("at.load_id", "at.record_no", F.lit(True).alias("began"))
    outcome = F.when(F.col("blocked"), "blocked").when(F.col("began"), "inserted").otherwise("updated")
    merged = stored.join(first, ["load_id", "record_no"], "left").withColumn("outcome", outcome)
    lost = taken.where("outcome is not null").select("load_id", "record_no", "outcome")
    aborted = join_small(bulk_rows, aborted_bulk_loads(bulk_rows), "load_id", "left_semi", bounded_by=loads)
    lost = lost.unionByName(aborted.select("load_id", "record_no", F.lit("aborted").alias("outcome")))
    return merged.select(*COLUMNS).unionByName(lost, allowMissingColumns=True)

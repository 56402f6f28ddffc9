"""Frame helpers the corpus operators share: cut lineage, fresh shared folders, gapless numbers."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from complaintlake.session import shared_dir


def settled(df: DataFrame) -> DataFrame:
    """``df`` computed once into the cluster-shared checkpoint folder, and read from there."""
    shared_dir(df.sparkSession)
    return df.checkpoint()


def fresh_folder(spark: SparkSession, kind: str) -> str:
    """The path of a new folder in the cluster-shared storage."""
    return f"{shared_dir(spark).rstrip('/')}/{kind}-{uuid.uuid4().hex}"


def whole_text(name: str = "text") -> Column:
    """A text column with null read as empty."""
    return F.coalesce(F.col(name), F.lit(""))


def numbered(df: DataFrame, group: str, order: list[str], name: str, blocks: int) -> DataFrame:
    """Number the rows of each ``group`` from 0 without gaps, as long column ``name``.

    A group can hold most rows, so it is dealt into ``blocks`` parts by a hash of the ``order``
    columns. Each part is numbered on its own and shifted by the size of the parts before it; only
    the ``groups x blocks`` part sizes meet in one place. ``df`` is evaluated twice and must give
    the same rows both times. Rows that tie on all ``order`` columns get numbers in any order.
    """
    parts = df.withColumn("_part", F.pmod(F.xxhash64(*order), F.lit(blocks)).cast("int"))
    before = Window.partitionBy(group).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    shifts = (
        parts.groupBy(group, "_part")
        .agg(F.count(F.lit(1)).alias("_rows"))
        .select(group, "_part", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_shift"))
    )
    own = Window.partitionBy(group, "_part").orderBy(*order)
    return (
        parts.withColumn("_own", F.row_number().over(own))
        .join(F.broadcast(shifts), [group, "_part"])
        .withColumn(name, (F.col("_shift") + F.col("_own") - 1).cast("long"))
        .drop("_part", "_shift", "_own")
    )

"""Session settings the jobs rely on."""

from __future__ import annotations

import re
import tempfile

from pyspark.sql import SparkSession

CHECKPOINT_KEY = "spark.checkpoint.dir"


def use_utc(spark: SparkSession) -> SparkSession:
    """Day buckets and key texts are defined in UTC."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The cluster-shared folder for checkpoints and intermediate tables.

    Read from ``spark.checkpoint.dir``. Where it is unset, a local
    session takes a fresh local folder and records it; a cluster has no such folder, so that is an error.
    """
    d = spark.conf.get(CHECKPOINT_KEY, None)
    if not d:
        if not re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master):
            raise ValueError(f"set {CHECKPOINT_KEY} to a folder that all executors share")
        d = tempfile.mkdtemp(prefix="complaintlake-")
        spark.conf.set(CHECKPOINT_KEY, d)
    spark.sparkContext.setCheckpointDir(d)
    return d


def local_session(app: str = "complaintlake", cores: int = 8, partitions: int = 8) -> SparkSession:
    """A local session configured like the tests and the timing script."""
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "8g")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .getOrCreate()
    )

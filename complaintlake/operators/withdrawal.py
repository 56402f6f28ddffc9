"""Withdrawal of a load from every stored layer, as if it had never run.

Silver rows are made by all loads that brought their key, so those that the load touched are folded anew from
the bronze rows of the others. All tables change in one commit.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from complaintlake.operators.consent import VECTOR_SCHEMA, VECTORS
from complaintlake.operators.monthly import SILVER, MonthlyTables, month_of
from complaintlake.operators.silver import BOTH_COLUMNS, DETAIL_SCHEMA, KEY, NONTEXTUAL, TEXTUAL, fold_both, keyed_detail, mergeable_both
from complaintlake.operators.vectors import CHUNK_META
from complaintlake.session import shared_dir

BRONZE, REJECTS = "bronze", "rejects"
SCHEMAS = {
    BRONZE: f"{DETAIL_SCHEMA}, side string, {KEY} string",
    REJECTS: "load_id string, record_no bigint, reason string, raw_record map<string, string>",
    VECTORS: VECTOR_SCHEMA,
    **SILVER,
}
BY_LOAD = {BRONZE: "load_id", REJECTS: "load_id"}


def store_loads(tables: MonthlyTables, detail: DataFrame, rejects: DataFrame) -> None:
    """Write the bronze and quarantined rows of all loads, then both silver tables from them."""
    tables.replace({BRONZE: (keyed_detail(detail), None), REJECTS: (rejects, None)})
    tables.replace_silver(fold_both(_merge_ready(tables.read(BRONZE))))


def _merge_ready(bronze: DataFrame) -> DataFrame:
    return mergeable_both(bronze.withColumn("ord", F.struct("started_at", "load_id", "row_num")))


def _months_by_side(rows: DataFrame) -> dict[str, set[str]]:
    found = rows.select("side", "month").distinct().collect()
    return {side.name: {r["month"] for r in found if r["side"] == side.name} for side in (TEXTUAL, NONTEXTUAL)}


def _silver(tables: MonthlyTables, months: dict[str, set[str]]) -> DataFrame:
    textual, nontextual = (tables.read(s.name, months[s.name]).withColumn("side", F.lit(s.name)) for s in (TEXTUAL, NONTEXTUAL))
    return textual.unionByName(nontextual, allowMissingColumns=True).select(*BOTH_COLUMNS)


def withdraw_load(tables: MonthlyTables, load_id: str) -> DataFrame:
    """Take a load out of bronze, quarantine, silver and the vectors; months without its keys keep their files.

    Returns a row for each silver row that went (``removed``) or has new values (``changed``), with its
    ``first_seen_at``, ``last_seen_at`` and ``load_id`` from now on. Rows missing from silver are not brought
    back. Attributes that were backfilled into changed rows have to be filled in again. A load that isn't stored
    changes nothing.
    """
    shared_dir(tables.spark)
    loads = {part for name, part in tables.parts() if name == BRONZE}
    touched = _merge_ready(tables.read(BRONZE, {load_id})).select("side", KEY, month_of().alias("month")).distinct().checkpoint()
    months = _months_by_side(touched)
    held = _silver(tables, months).join(touched.select("side", KEY), ["side", KEY], "left_semi")
    others = _merge_ready(tables.read(BRONZE, loads - {load_id})).where(month_of().isin(sorted(set().union(*months.values()))))
    repaired = fold_both(others.join(held.select("side", KEY), ["side", KEY], "left_semi")).checkpoint()

    values = lambda row: F.struct(*[F.col(f"{row}.{c}") for c in BOTH_COLUMNS if c not in ("side", KEY)])
    same_key = (F.col("old.side") == F.col("new.side")) & (F.col(f"old.{KEY}") == F.col(f"new.{KEY}"))
    change = F.when(F.col(f"new.{KEY}").isNull(), "removed").when(~values("old").eqNullSafe(values("new")), "changed")
    compared = held.alias("old").join(repaired.alias("new"), same_key, "left").select(
        "old.side", f"old.{KEY}", change.alias("change"), "new.first_seen_at", "new.last_seen_at", "new.load_id", month_of("old.created_at").alias("month")
    )
    report = compared.where("change is not null").checkpoint()

    months = _months_by_side(report)
    changes = {BRONZE: (None, {load_id}), REJECTS: (None, {load_id})}
    for side in (TEXTUAL, NONTEXTUAL):
        gone = report.where(F.col("side") == side.name).select(KEY)
        new = repaired.where(F.col("side") == side.name).join(gone, KEY, "left_semi").select(*side.columns)
        changes[side.name] = (tables.read(side.name, months[side.name]).join(gone, KEY, "left_anti").unionByName(new), months[side.name])
    # Vectors stay with their narratives and take over their attributes.
    narratives = changes[TEXTUAL.name][0].select(F.col(KEY).alias("doc_id"), *CHUNK_META)
    vectors = tables.read(VECTORS, months[TEXTUAL.name]).drop(*CHUNK_META).join(narratives, "doc_id")
    changes[VECTORS] = (vectors, months[TEXTUAL.name])
    if load_id in {part for name, part in tables.parts() if name in BY_LOAD}:
        tables.replace(changes)
    return report.drop("month")

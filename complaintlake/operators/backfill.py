"""Attributes of silver rows that came by the bulk path, filled in from the bronze rows that made them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from complaintlake.operators.monthly import MonthlyTables, month_of
from complaintlake.operators.silver import KEY, NONTEXTUAL, TEXTUAL, keyed_detail
from complaintlake.session import shared_dir

FILLED = ["company", "product", "issue", "synthetic_summary"]
SUMMARY = {
    "Product": "product", "Sub-product": "sub_product", "Issue": "issue", "Sub-issue": "sub_issue",
    "Company": "company", "State": "state", "Submitted via": "submitted_via",
}


def bulk_attributes(bulk_bronze: DataFrame) -> DataFrame:
    """``side``, ``feedback_key``, ``load_id`` and the attributes of each bulk row; of equal keys in a load, the first."""
    at = lambda name: F.try_element_at("payload", F.lit(name))
    parts = [F.when(at(field) != "", F.concat(F.lit(f"{name}="), at(field))) for name, field in SUMMARY.items()]
    # The silver step saw no company or product on these rows, so their keys hold none.
    unseen = {"company": F.lit(None).cast("string"), "product_raw": F.lit(None).cast("string"), "started_at": F.lit(None).cast("timestamp")}
    keyed = keyed_detail(bulk_bronze.withColumns(unseen))
    summary = F.when(F.col("side") == NONTEXTUAL.name, F.nullif(F.concat_ws(", ", *parts), F.lit("")))
    values = F.struct(at("company").alias("company"), at("product").alias("product"), at("issue").alias("issue"), summary.alias("synthetic_summary"))
    return keyed.groupBy("side", KEY, "load_id").agg(F.min_by(values, "row_num").alias("_new")).select("side", KEY, "load_id", "_new.*")


def fill_attributes(tables: MonthlyTables, attributes: DataFrame) -> DataFrame:
    """Write ``attributes`` into the stored silver rows that their load inserted, both tables in one commit.

    Other rows and columns stay as they are, and months without such a row keep their files. Returns ``side``,
    ``feedback_key`` and the values filled in.
    """
    shared_dir(tables.spark)
    new = attributes.select("side", KEY, "load_id", F.struct(*FILLED).alias("_new")).checkpoint()
    changes, filled = {}, []
    for side in (TEXTUAL, NONTEXTUAL):
        own = new.where(F.col("side") == side.name).drop("side")
        hits = tables.read(side.name).select(KEY, "load_id", "created_at").join(own, [KEY, "load_id"]).checkpoint()
        months = {r[0] for r in hits.select(month_of()).distinct().collect()}
        values = {c: F.when(F.col("_new").isNotNull(), F.col(f"_new.{c}")).otherwise(F.col(c)) for c in FILLED if c in side.columns}
        rows = tables.read(side.name, months).join(own, [KEY, "load_id"], "left").withColumns(values)
        changes[side.name] = (rows.select(*side.columns), months)
        filled.append(hits.select(F.lit(side.name).alias("side"), KEY, "_new.*"))
    if any(months for _, months in changes.values()):
        tables.replace(changes)
    return filled[0].unionByName(filled[1])

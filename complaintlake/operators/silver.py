"""Silver layer: content-keyed textual and non-textual tables merged load by load.

Merging a load applies these rules per key, in record order within the load:

* a new key inserts the row with ``first_seen_at = last_seen_at =`` the load's finish time
  and the load's id;
* a known key sets ``last_seen_at`` and takes the new value of the *take-new* columns
  (textual: rating, channel, text; non-textual: channel, synthetic_summary) only where it is
  not null; every other column keeps its old value;
* a load with a null ``created_at`` among a side's rows changes nothing on that side.

These rules form an associative fold, so any run of consecutive loads can be folded in one
aggregation (:func:`fold`) and then merged into an existing snapshot with one full outer
join (:func:`merge_into`). Replaying all loads from empty is a single ``groupBy`` on the key:
partial aggregation runs before the shuffle, so a key repeated in a third of all rows costs
no more than any other key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from complaintlake.functions.keys import nontextual_key, textual_key
from complaintlake.functions.text import has_nonspace_text
from complaintlake.operators.contracts import SYNTHETIC_KEY
from complaintlake.operators.joins import join_small

KEY = "feedback_key"
KEEP = ["feedback_id", "created_at", "user_id", "company", "product", "issue"]
TEXTUAL_TAKE_NEW = ["rating", "channel", "text"]
NONTEXTUAL_TAKE_NEW = ["channel", "synthetic_summary"]

TEXTUAL_COLUMNS = [
    "feedback_key", "feedback_id", "created_at", "user_id", "channel", "rating", "text",
    "company", "product", "issue", "first_seen_at", "last_seen_at", "load_id",
]
NONTEXTUAL_COLUMNS = [
    "feedback_key", "feedback_id", "created_at", "user_id", "channel", "company", "product",
    "issue", "synthetic_summary", "first_seen_at", "last_seen_at", "load_id",
]
TEXTUAL_SCHEMA = (
    "feedback_key string, feedback_id string, created_at timestamp, user_id string, channel string, "
    "rating double, text string, company string, product string, issue string, "
    "first_seen_at timestamp, last_seen_at timestamp, load_id string"
)
NONTEXTUAL_SCHEMA = (
    "feedback_key string, feedback_id string, created_at timestamp, user_id string, channel string, "
    "company string, product string, issue string, synthetic_summary string, "
    "first_seen_at timestamp, last_seen_at timestamp, load_id string"
)

DETAIL_COLUMNS = [
    "load_id", "row_num", "started_at", "finished_at", "feedback_id", "created_at", "user_id",
    "channel", "rating", "text", "company", "product", "issue", "product_raw", "synthetic_summary",
]

DETAIL_SCHEMA = (
    "load_id string, row_num bigint, started_at timestamp, finished_at timestamp, feedback_id string, created_at timestamp, "
    "user_id string, channel string, rating double, text string, company string, product string, issue string, "
    "product_raw string, synthetic_summary string"
)


class Side:
    def __init__(self, name: str, take_new: list[str], columns: list[str], schema: str):
        self.name = name
        self.take_new = take_new
        self.columns = columns
        self.schema = schema


TEXTUAL = Side("textual", TEXTUAL_TAKE_NEW, TEXTUAL_COLUMNS, TEXTUAL_SCHEMA)
NONTEXTUAL = Side("nontextual", NONTEXTUAL_TAKE_NEW, NONTEXTUAL_COLUMNS, NONTEXTUAL_SCHEMA)


def contract_detail(contract_rows: DataFrame) -> DataFrame:
    """Accepted contract-path rows in the shape the silver step reads."""
    return contract_rows.where("accepted").select(
        "load_id", "row_num", "started_at", "finished_at", "feedback_id", "created_at", "user_id",
        "channel", "rating", "text", "company", "product", "issue", "product_raw",
        F.col("summary").alias("synthetic_summary"),
    )


def stored_detail(contract_bronze: DataFrame, loads: DataFrame) -> DataFrame:
    """Stored bronze rows of contract loads in the same shape; attributes come from their payload."""
    at = lambda name: F.try_element_at("payload", F.lit(name))
    df = join_small(contract_bronze, loads.select("load_id", "started_at", "finished_at"), "load_id", bounded_by=loads)
    return df.withColumns(
        {
            "company": at("Company"), "product": F.coalesce(at("Product"), at("Sub-product")),
            "issue": F.coalesce(at("Issue"), at("Sub-issue")), "product_raw": at("Product"), "synthetic_summary": at(SYNTHETIC_KEY),
        }
    ).select(*DETAIL_COLUMNS)


def bulk_detail(bulk_bronze: DataFrame, loads: DataFrame) -> DataFrame:
    """Bulk rows carry no company, product, issue or summary."""
    timing = loads.select("load_id", "started_at", "finished_at")
    df = join_small(bulk_bronze, timing, "load_id", bounded_by=loads)
    nulls = {c: F.lit(None).cast("string") for c in ["company", "product", "issue", "product_raw", "synthetic_summary"]}
    return df.withColumns(nulls).select(*DETAIL_COLUMNS)


def side_rows(detail: DataFrame, side: Side) -> DataFrame:
    """Rows of one side with their key and merge order."""
    textual = has_nonspace_text("text")
    if side is TEXTUAL:
        df = detail.where(textual).withColumn(
            KEY, textual_key("text", "created_at", "user_id", "feedback_id", "company")
        )
    else:
        df = detail.where(~textual).withColumn(
            KEY, nontextual_key("created_at", "user_id", "feedback_id", "company", "product_raw")
        )
    return df.withColumn("ord", F.struct("started_at", "load_id", "row_num"))


def rejected_side_loads(rows: DataFrame) -> DataFrame:
    """Loads whose rows on this side include a null created_at (one row per load)."""
    return rows.where(F.col("created_at").isNull()).select("load_id").distinct()


def mergeable(rows: DataFrame, loads: DataFrame | None = None) -> DataFrame:
    """Drop the loads a not-null violation would abort (at most one row per load)."""
    return join_small(rows, rejected_side_loads(rows), "load_id", "left_anti", bounded_by=loads)


def fold(rows: DataFrame, side: Side) -> DataFrame:
    """Fold a run of loads into one row per key by the merge rules."""
    ord_ = F.col("ord")
    first = F.min_by(
        F.struct(*[F.col(c) for c in KEEP], F.col("finished_at").alias("first_seen_at"), F.col("load_id")), ord_
    ).alias("first")
    take = [F.max_by(c, F.when(F.col(c).isNotNull(), ord_)).alias(c) for c in side.take_new]
    agg = rows.groupBy(KEY).agg(first, F.max_by("finished_at", ord_).alias("last_seen_at"), *take)
    return agg.select(KEY, "first.*", "last_seen_at", *side.take_new).select(*side.columns)


def replay(detail: DataFrame, side: Side, loads: DataFrame | None = None) -> DataFrame:
    """The side's table after merging every load of ``detail`` in order, from empty."""
    return fold(mergeable(side_rows(detail, side), loads), side)


def merge_into(target: DataFrame, batch: DataFrame, side: Side) -> DataFrame:
    """Merge a folded batch (later loads) into an existing snapshot of the same side."""
    t = target.alias("t")
    b = batch.alias("b")
    joined = t.join(b, F.col("t." + KEY) == F.col("b." + KEY), "full_outer")
    in_t = F.col("t." + KEY).isNotNull()
    in_b = F.col("b." + KEY).isNotNull()

    def pick(c: str) -> Column:
        if c == "last_seen_at":
            return F.when(in_b, F.col("b." + c)).otherwise(F.col("t." + c)).alias(c)
        if c in side.take_new:
            return F.when(in_t & in_b, F.coalesce(F.col("b." + c), F.col("t." + c))).when(
                in_t, F.col("t." + c)
            ).otherwise(F.col("b." + c)).alias(c)
        return F.when(in_t, F.col("t." + c)).otherwise(F.col("b." + c)).alias(c)

    return joined.select(*[pick(c) for c in side.columns])


def unified_feedback(textual: DataFrame) -> DataFrame:
    """The table the gold views read: textual silver without company, product and issue."""
    return textual.select(
        "feedback_key", "feedback_id", "created_at", "user_id", "channel", "rating", "text",
        "first_seen_at", "last_seen_at", "load_id",
    )


def rag_source(textual: DataFrame) -> DataFrame:
    """Narratives with their metadata, the source chunking and embedding read."""
    return textual.select(
        "feedback_key", "feedback_id", "created_at", "company", "product", "issue", F.col("text").alias("body")
    )


BOTH_TAKE_NEW = ["rating", "channel", "text", "synthetic_summary"]
BOTH_COLUMNS = ["side"] + [c for c in TEXTUAL_COLUMNS] + ["synthetic_summary"]


def keyed_detail(detail: DataFrame) -> DataFrame:
    """Every bronze row with its side, its key on that side and its merge order."""
    textual = has_nonspace_text("text")
    return detail.select(
        "*",
        F.when(textual, F.lit(TEXTUAL.name)).otherwise(F.lit(NONTEXTUAL.name)).alias("side"),
        F.when(textual, textual_key("text", "created_at", "user_id", "feedback_id", "company"))
        .otherwise(nontextual_key("created_at", "user_id", "feedback_id", "company", "product_raw"))
        .alias(KEY),
        F.struct("started_at", "load_id", "row_num").alias("ord"),
    )


def replay_both(detail: DataFrame, loads: DataFrame | None = None) -> DataFrame:
    """Both silver tables from one pass: one row per (side, key) by the merge rules.

    A filter on ``side`` is pushed below the aggregate, so reading one side computes only
    that side's rows.
    """
    return fold_both(mergeable_both(keyed_detail(detail), loads))


def mergeable_both(rows: DataFrame, loads: DataFrame | int | None = None) -> DataFrame:
    """Drop the sides of loads that a null ``created_at`` would abort; ``loads`` can be their number."""
    # A filter on the date would have it read twice for each row.
    undated = rows.groupBy("load_id", "side").agg(F.bool_or(F.col("created_at").isNull()).alias("_undated"))
    aborted = undated.where("_undated").select("load_id", "side")
    return join_small(rows, aborted, ["load_id", "side"], "left_anti", bounded_by=loads)


def fold_both(rows: DataFrame) -> DataFrame:
    """Fold keyed rows of a run of loads into one row per side and key."""
    ord_ = F.col("ord")
    first = F.min_by(
        F.struct(*[F.col(c) for c in KEEP], F.col("finished_at").alias("first_seen_at"), F.col("load_id")), ord_
    ).alias("first")
    take = [F.max_by(c, F.when(F.col(c).isNotNull(), ord_)).alias(c) for c in BOTH_TAKE_NEW]
    agg = rows.groupBy("side", KEY).agg(first, F.max_by("finished_at", ord_).alias("last_seen_at"), *take)
    return agg.select("side", KEY, "first.*", "last_seen_at", *BOTH_TAKE_NEW).select(*BOTH_COLUMNS)


def fold_merges(merges: DataFrame, side: Side) -> DataFrame:
    """The side's table from the folded rows of successive merges, numbered by ``version``."""
    version = F.col("version")
    first = F.min_by(F.struct(*KEEP, "first_seen_at", "load_id"), version).alias("first")
    take = [F.max_by(c, F.when(F.col(c).isNotNull(), version)).alias(c) for c in side.take_new]
    agg = merges.groupBy(KEY).agg(first, F.max_by("last_seen_at", version).alias("last_seen_at"), *take)
    return agg.select(KEY, "first.*", "last_seen_at", *side.take_new).select(*side.columns)


def side_of(both: DataFrame, side: Side) -> DataFrame:
    return both.where(F.col("side") == side.name).select(*side.columns)

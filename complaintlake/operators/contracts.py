"""Field contracts: header resolution, coercion and validation of landed records.

A contract names six canonical fields, each with candidate header spellings, a required flag
and a position. Contracts are small configuration, so they are read once on the driver (with
a row bound) and turned into Column expressions; records never leave the executors.

The per-file work (matching headers) runs over ``feed_files`` and yields one *plan* row per
file and contract. Records meet their plan in one join on ``file_name``; the plan side is
broadcast when its row count is under a bound and shuffled otherwise (see
:func:`complaintlake.operators.joins.join_small`).
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from complaintlake.functions.numbers import lenient_double
from complaintlake.functions.text import (
    empty_to_null,
    has_nonspace_text,
    has_real_text,
    strip_whitespace,
)
from complaintlake.functions.timestamps import normalise_parts
from complaintlake.sources.tables import VALUE_FIELDS

CANONICAL = ["feedback_id", "created_at", "user_id", "channel", "rating", "text"]

# Header names read verbatim (case and spaces included) for the synthetic summary, in
# summary order: Product, Sub-product, Issue, Sub-issue, Company, State, Submitted via.
SUMMARY_HEADERS = ["Product", "Sub-product", "Issue", "Sub-issue", "Company", "State", "Submitted via"]
# Extra payload entries added after the record's own fields.
HAS_TEXT_KEY = "_has_text"
SYNTHETIC_KEY = "_synthetic_text"


@dataclass(frozen=True)
class FieldRule:
    canonical: str
    candidates: tuple[str, ...]
    required: bool
    value_type: str
    position: int


@dataclass(frozen=True)
class FieldContract:
    name: str
    fields: tuple[FieldRule, ...]

    @property
    def required_in_order(self) -> list[str]:
        return [f.canonical for f in sorted(self.fields, key=lambda r: r.position) if f.required]

    def rule(self, canonical: str) -> FieldRule | None:
        for f in self.fields:
            if f.canonical == canonical:
                return f
        return None


def read_contracts(field_contracts: DataFrame) -> list[FieldContract]:
    """Collect the contract table, a configuration table of fixed size."""
    rows = field_contracts.dropDuplicates(["contract", "canonical"]).collect()
    by_name: dict[str, list[FieldRule]] = {}
    for r in rows:
        by_name.setdefault(r["contract"], []).append(
            FieldRule(r["canonical"], tuple(r["candidates"] or ()), bool(r["required"]), r["value_type"], int(r["position"]))
        )
    return [
        FieldContract(name, tuple(sorted(rules, key=lambda f: (f.position, f.canonical))))
        for name, rules in sorted(by_name.items())
    ]


def matched_position(header: Column, candidates: tuple[str, ...]) -> Column:
    """1-based position of the header the first matching candidate hits, or null.

    A candidate matches a header when both are equal after lower-casing, with the header,
    but not the candidate, stripped of surrounding white space. Among several matching
    headers the leftmost wins.
    """
    norm = F.transform(header, lambda h: F.lower(strip_whitespace(h)))
    pos = F.lit(None).cast("int")
    for cand in reversed(candidates):
        p = F.array_position(norm, F.lower(F.lit(cand))).cast("int")
        pos = F.when(p > 0, p).otherwise(pos)
    return pos


def exact_position(header: Column, name: str) -> Column:
    """1-based position of the last header exactly equal to ``name`` (later copies win)."""
    p = F.array_position(F.reverse(header), F.lit(name)).cast("int")
    return F.when(p > 0, F.size(header) - p + 1)


def payload_positions(header: Column) -> Column:
    """Positions whose header text is the last of its kind, skipping the reserved keys."""
    n = F.size(header)
    return F.when(
        n > 0,
        F.filter(
            F.sequence(F.lit(1), n),
            lambda i: ~F.array_contains(F.slice(header, i + 1, n), F.element_at(header, i))
            & ~F.element_at(header, i).isin(HAS_TEXT_KEY, SYNTHETIC_KEY)
            & F.element_at(header, i).isNotNull(),
        ),
    ).otherwise(F.array().cast("array<int>"))


def _pos_col(name: str) -> str:
    return "p_" + name.lower().replace("-", "_").replace(" ", "_")


def file_plan(files: DataFrame, contracts: list[FieldContract] | None) -> DataFrame:
    """One row per landed file and contract with every header position the record step needs.

    With ``contracts=None`` only the contract-free lookups (exact header positions and
    payload positions) are produced, one row per file.
    """
    h = F.col("header")
    lookups = [
        "file_name",
        "landed_at",
        "header",
        F.size(h).alias("n_headers"),
        *[exact_position(h, name).alias(_pos_col(name)) for name in SUMMARY_HEADERS],
        payload_positions(h).alias("payload_pos"),
    ]
    if contracts is None:
        return files.select(*lookups)
    per_contract = []
    for c in contracts:
        fields = {}
        for canonical in CANONICAL:
            rule = c.rule(canonical)
            fields["m_" + canonical] = matched_position(h, rule.candidates) if rule else F.lit(None).cast("int")
        per_contract.append(F.struct(F.lit(c.name).alias("contract"), *[v.alias(k) for k, v in fields.items()]))
    base = files.select(*lookups, F.explode(F.array(*per_contract)).alias("c"))
    return base.select("*", "c.*").drop("c")


def header_mapping(files: DataFrame, contracts: list[FieldContract]) -> DataFrame:
    """Per file, contract and canonical field: the matched header text and its position."""
    h = F.col("header")
    entries = []
    for c in contracts:
        for rule in c.fields:
            entries.append(
                F.struct(
                    F.lit(c.name).alias("contract"),
                    F.lit(rule.canonical).alias("canonical"),
                    matched_position(h, rule.candidates).alias("position"),
                )
            )
    exploded = files.select("file_name", "header", F.explode(F.array(*entries)).alias("e"))
    return exploded.select(
        "file_name",
        F.col("e.contract").alias("contract"),
        F.col("e.canonical").alias("canonical"),
        F.get(h, F.col("e.position") - 1).alias("header"),
        F.col("e.position").cast("int").alias("position"),
    )


def field_at(pos: Column | str) -> Column:
    """Field of the record under 1-based header position ``pos`` (null when absent)."""
    pos = F.col(pos) if isinstance(pos, str) else pos
    return F.get(F.col("fields"), pos - 1)


def with_fields(records: DataFrame) -> DataFrame:
    """Replace the record's 19 value columns by ``fields``, one array in file column order."""
    return records.withColumn("fields", F.array(*[F.col(c) for c in VALUE_FIELDS])).drop(*VALUE_FIELDS)


def errors_expr(contracts: list[FieldContract]) -> Column:
    """Validation errors, in order: parse failure, then missing required fields by position."""
    parse_fail = F.col("raw_created_at").isNotNull() & F.col("created_at").isNull()
    per_contract = None
    for c in contracts:
        parts = [F.when(parse_fail, F.lit("created_at_parse_fail"))]
        for canonical in c.required_in_order:
            parts.append(F.when(F.col(canonical).isNull(), F.lit("required_missing:" + canonical)))
        arr = F.array_compact(F.array(*parts))
        cond = F.col("contract") == F.lit(c.name)
        per_contract = F.when(cond, arr) if per_contract is None else per_contract.when(cond, arr)
    return per_contract


def accepted_expr(contracts: list[FieldContract]) -> Column:
    """True where :func:`errors_expr` finds nothing.

    A filter on it is evaluated apart from the columns, so it reads the date once and only after all else passed.
    """
    complete = may_lack_date = F.lit(None).cast("boolean")
    for c in contracts:
        own = F.col("contract") == F.lit(c.name)
        needed = [F.col(canonical).isNotNull() for canonical in c.required_in_order if canonical != "created_at"]
        complete = F.when(own, reduce(and_, needed, F.lit(True))).otherwise(complete)
        may_lack_date = F.when(own, F.lit("created_at" not in c.required_in_order)).otherwise(may_lack_date)
    return complete & ((F.col("raw_created_at").isNull() & may_lack_date) | F.col("created_at").isNotNull())


def summary_expr() -> Column:
    """``Name=value`` parts of the present, non-empty summary fields; null when none."""
    parts = []
    for name in SUMMARY_HEADERS:
        v = field_at(_pos_col(name))
        parts.append(F.when(v != F.lit(""), F.concat(F.lit(name + "="), v)))
    joined = F.concat_ws(", ", *parts)
    return F.when(joined != F.lit(""), joined)


def payload_expr() -> Column:
    """Map of header text to field text, plus the narrative flag and the summary."""
    header = F.col("header")
    keys = F.transform(F.col("payload_pos"), lambda i: F.element_at(header, i))
    vals = F.transform(F.col("payload_pos"), lambda i: F.get(F.col("fields"), i - 1))
    extra = F.create_map(F.lit(HAS_TEXT_KEY), F.when(F.col("has_text"), F.lit("true")).otherwise(F.lit("false")))
    synth = F.when(
        F.col("summary").isNotNull(), F.create_map(F.lit(SYNTHETIC_KEY), F.col("summary"))
    ).otherwise(F.create_map().cast("map<string,string>"))
    return F.map_concat(F.map_from_arrays(keys, vals), extra, synth)


def coerce(planned: DataFrame, contracts: list[FieldContract]) -> DataFrame:
    """Derive canonical values, errors, flags and lookups for records carrying their plan.

    ``planned`` must hold the record's value columns plus the plan columns of
    :func:`file_plan`. Every derived column is lazy; Catalyst prunes what a query does not
    select.
    """
    df = with_fields(planned)
    df = df.select(
        "*",
        field_at("m_created_at").alias("raw_created_at"),
        field_at("m_rating").alias("raw_rating"),
        empty_to_null(field_at("m_feedback_id")).alias("feedback_id"),
        empty_to_null(field_at("m_user_id")).alias("user_id"),
        empty_to_null(field_at("m_channel")).alias("channel"),
        empty_to_null(field_at("m_text")).alias("text"),
        field_at(_pos_col("Company")).alias("company"),
        F.coalesce(field_at(_pos_col("Product")), field_at(_pos_col("Sub-product"))).alias("product"),
        F.coalesce(field_at(_pos_col("Issue")), field_at(_pos_col("Sub-issue"))).alias("issue"),
        field_at(_pos_col("Product")).alias("product_raw"),
    )
    # Stripped date text as its own column, so the layout trials below share one strip.
    df = df.withColumn("_date_text", strip_whitespace("raw_created_at"))
    df = df.withColumns(
        {
            "created_at": normalise_parts(F.col("_date_text"), F.replace(F.col("_date_text"), F.lit("Z"), F.lit(""))),
            "rating": lenient_double("raw_rating"),
            "has_text": has_real_text("text"),
            "side": F.when(has_nonspace_text("text"), F.lit("textual")).otherwise(F.lit("nontextual")),
        }
    )
    df = df.withColumns(
        {
            "errors": errors_expr(contracts),
            "summary": F.when(~F.col("has_text"), summary_expr()),
        }
    )
    return df.withColumn("accepted", accepted_expr(contracts)).drop("_date_text")

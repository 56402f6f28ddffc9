"""Secrets in every version of every text, with a ledger of what has been scanned already.

Versions are addressed by content: equal texts are one blob. The ledger holds, for each blob, the
rules (with their versions) that it was scanned with and what they found. A scan reads only blobs
that some rule has not seen, runs only those rules, and joins the findings back to every path.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from complaintlake.llm.frames import settled, whole_text

FINDINGS = "array<struct<rule:string,start:bigint,end:bigint>>"
LEDGER_SCHEMA = f"blob string, scanned array<string>, findings {FINDINGS}"


@dataclass(frozen=True)
class Rule:
    """A kind of secret: the matches of ``pattern`` whose last group has ``min_chars`` characters.

    Matches are leftmost and do not overlap; short ones are dropped after matching. A new
    ``version`` makes every blob unseen for this rule.
    """

    name: str
    pattern: str
    group: int = 0
    min_chars: int = 1
    version: int = 1

    @property
    def key(self) -> str:
        return f"{self.name}@{self.version}"


# In the order in which findings at one position are listed.
RULES = (
    Rule(
        "assign",
        r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        min_chars=6,
    ),
    Rule("access", r"AKIA[A-Z0-9]+", min_chars=20),
    # Runs shorter than 24 can be skipped in the pattern itself, as a match always takes a whole run.
    Rule("hex", r"[0-9a-f]{24,}", min_chars=24),
    Rule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----"),
)


def spans(text: Column, rule: Rule) -> Column:
    """Where ``rule`` matches in ``text``: an array of (rule, start, end) in characters, end exclusive."""
    pattern = F.lit(rule.pattern)
    found = F.regexp_extract_all(text, pattern, F.lit(0))
    # The pieces between the matches give the positions: piece, match, piece, match, ..., piece.
    steps = F.arrays_zip(F.split(text, rule.pattern, -1).alias("gap"), found.alias("hit"))
    start = F.struct(F.lit(0).cast("bigint").alias("at"), F.array().cast(FINDINGS).alias("out"))

    def step(state: Column, x: Column) -> Column:
        begin = state["at"] + F.char_length(x["gap"])
        end = begin + F.coalesce(F.char_length(x["hit"]), F.lit(0))
        value = x["hit"] if rule.group == 0 else F.regexp_extract(x["hit"], rule.pattern, rule.group)
        this = F.struct(F.lit(rule.key).alias("rule"), begin.alias("start"), end.alias("end"))
        out = F.when(F.char_length(value) >= rule.min_chars, F.concat(state["out"], F.array(this))).otherwise(state["out"])
        return F.struct(end.alias("at"), out.alias("out"))

    located = F.aggregate(steps, start, step, lambda s: s["out"])
    return F.when(F.size(found) > 0, located).otherwise(F.array().cast(FINDINGS))


def read_ledger(spark: SparkSession, ledger: str | None) -> DataFrame:
    """The ledger stored in the folder ``ledger``; empty when there is none yet."""
    if ledger is None:
        return spark.createDataFrame([], LEDGER_SCHEMA)
    path = spark._jvm.org.apache.hadoop.fs.Path(ledger)
    if not path.getFileSystem(spark._jsc.hadoopConfiguration()).exists(path):
        return spark.createDataFrame([], LEDGER_SCHEMA)
    return spark.read.schema(LEDGER_SCHEMA).parquet(ledger)


def scan(
    versions: DataFrame,
    ledger: str | None = None,
    path: str = "doc_id",
    text: str = "text",
    rules: tuple[Rule, ...] = RULES,
) -> DataFrame:
    """Secrets in each row of ``versions`` (``path``, ``text``), scanning only what ``ledger`` lacks.

    Returns ``path``, ``blob`` (SHA-256 of the text) and ``findings`` (rule, start, end; by start,
    then in the order of ``rules``). New scans are appended to the folder ``ledger``. A scan that
    is lost half-way leaves nothing there; one that runs twice only repeats entries, which does no
    harm. Null text counts as empty. Repeated rows and equal texts share one scan and all get its
    findings.
    """
    spark = versions.sparkSession
    named = versions.select(F.col(path).alias("_path"), whole_text(text).alias("_text"))
    addressed = named.select("_path", F.sha2("_text", 256).alias("blob"))
    wanted = F.array(*[F.lit(r.key) for r in rules])
    seen = (
        read_ledger(spark, ledger)
        .select("blob", F.explode("scanned").alias("_rule"))
        .groupBy("blob")
        .agg(F.collect_set("_rule").alias("_seen"))
    )
    # One row stands for each blob; its text is then fetched by row, so copies of one text don't meet.
    due = (
        addressed.groupBy("blob")
        .agg(F.min("_path").alias("_path"))
        .join(seen, "blob", "left")
        .withColumn("_due", F.array_except(wanted, F.coalesce("_seen", F.array().cast("array<string>"))))
        .filter(F.size("_due") > 0)
        .select("_path", "blob", "_due")
    )
    texts = named.withColumn("_blob", F.sha2("_text", 256))
    fetched = texts.join(
        due.hint("shuffle_hash"), texts["_path"].eqNullSafe(due["_path"]) & (F.col("_blob") == F.col("blob"))
    )
    found = [
        F.when(F.array_contains("_due", r.key), spans(F.col("_text"), r)).otherwise(F.array().cast(FINDINGS)) for r in rules
    ]
    scanned = fetched.select("blob", F.col("_due").alias("scanned"), F.concat(*found).alias("findings"))
    if ledger is None:
        entries = settled(scanned)
    else:
        scanned.write.mode("append").parquet(ledger)
        entries = read_ledger(spark, ledger)
    rank = F.create_map(*[x for i, r in enumerate(rules) for x in (F.lit(r.key), F.lit(i))])
    order = lambda a, b: F.when(a["start"] != b["start"], F.signum(a["start"] - b["start"])).otherwise(rank[a["rule"]] - rank[b["rule"]]).cast("int")
    named_span = lambda x: F.struct(F.substring_index(x["rule"], "@", 1).alias("rule"), x["start"].alias("start"), x["end"].alias("end"))
    current = F.filter("findings", lambda x: rank[x["rule"]].isNotNull())
    per_blob = (
        entries.filter(F.size("findings") > 0)
        .select("blob", F.explode(current).alias("_one"))
        .groupBy("blob")
        .agg(F.collect_set("_one").alias("_all"))
        .select("blob", F.transform(F.array_sort("_all", order), named_span).alias("_found"))
    )
    return addressed.join(per_blob, "blob", "left").select(
        F.col("_path").alias(path), "blob", F.coalesce("_found", F.array().cast(FINDINGS)).alias("findings")
    )

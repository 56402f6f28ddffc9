"""What each quality filter removes on its own, together with others and in every order.

A document goes when any filter in use rejects it, so the documents that a set of filters removes depend
on the set alone. These counts, one for each of the 2^n coalitions of n filters, form a cooperative game.
Its Hart-Mas-Colell potential is worked out from small coalitions to large ones; a filter's Shapley value
is the potential of all filters less the potential without that one. Single steps of an order are
differences of two coalitions. Documents are read once, whatever the number of orders.
"""

from __future__ import annotations

import json
from itertools import permutations
from math import factorial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from complaintlake.llm.frames import whole_text

WHITE_SPACE = r"[\x20\x09-\x0D]+"
# There are n! orders of n filters, and each part gets a row for every step of every order.
MOST_FILTERS = 6


def text_failures(
    text: str = "text",
    least_words: int = 50,
    least_distinct: int = 65,
    most_capitals: int = 5,
    symbols: str = "#$%&*|",
) -> dict[str, Column]:
    """Conditions under which a text fails, by name.

    ``short``: under ``least_words`` words. ``repetitive``: under ``least_distinct`` percent of its words
    are distinct. ``capitals``: over ``most_capitals`` percent of its characters are A to Z. ``symbols``:
    it holds one of ``symbols``. Null counts as empty; an empty text is only short.
    """
    body = whole_text(text)
    words = F.array_remove(F.split(body, WHITE_SPACE), "")
    capitals = F.char_length(F.regexp_replace(body, "[^A-Z]+", ""))
    return {
        "short": F.size(words) < least_words,
        "repetitive": F.size(F.array_distinct(words)).cast("long") * 100 < F.size(words).cast("long") * least_distinct,
        "capitals": capitals.cast("long") * 100 > F.char_length(body).cast("long") * most_capitals,
        "symbols": F.lit(False) if not symbols else F.length(F.translate(body, symbols, "")) < F.length(body),
    }


def with_later_copies(docs: DataFrame, digest: str, id: str = "doc_id", name: str = "later_copy") -> DataFrame:
    """``docs`` with boolean ``name``: whether a row with a smaller id has the same ``digest``.

    Rows that repeat an id and digest are judged alike. A null id comes after all others.
    """
    first = docs.groupBy(F.col(digest).alias("_digest")).agg(F.min(id).alias("_first"))
    first = first.withColumn("_is_first", F.lit(True))
    same = docs[id].eqNullSafe(first["_first"]) & (docs[digest] == first["_digest"])
    joined = docs.join(first, same, "left")
    return joined.withColumn(name, F.col("_is_first").isNull()).drop("_digest", "_first", "_is_first")


def _steps(names: list[str]) -> list[dict]:
    """Every step of every order: its filter, and the filters in use before and after it as bits."""
    out = []
    for order in permutations(range(len(names))):
        used = 0
        for step, i in enumerate(order, 1):
            out.append({"order": "".join(names[k] for k in order), "step": step, "own": 1 << i, "before": used, "after": used | 1 << i})
            used |= 1 << i
    return out


def _potentials(games: DataFrame, n: int) -> DataFrame:
    """``games`` with columns ``_p0`` .. ``_p<2^n - 1>``: each coalition's potential times the factorial of its size.

    The factor keeps them whole numbers.
    """
    games = games.withColumn("_p0", F.lit(0).cast("long"))
    for size in range(1, n + 1):
        of_size = [s for s in range(1 << n) if s.bit_count() == size]
        smaller = {s: [F.col(f"_p{s ^ 1 << i}") for i in range(n) if s >> i & 1] for s in of_size}
        games = games.withColumns({f"_p{s}": sum(smaller[s], F.col("_removed")[s] * factorial(size - 1)) for s in of_size})
    return games


def interactions(docs: DataFrame, filters: dict[str, Column], part: str, losses: dict[str, Column] | None = None) -> DataFrame:
    """One row per ``part``, order of the filters and step in that order.

    ``filters`` maps names to conditions under which a row fails; null counts as not failing. Columns:
    ``part`` (null: empty string), ``filter_order`` (the names joined), ``step`` (from 1), ``kept`` after
    the step, ``removed`` by it, ``redundant`` (fail this filter but went earlier), ``unique_fails`` (fail
    no other filter), a column for each of ``losses`` (removed here and meeting that condition), and
    ``shapley`` (removed by this filter, summed over all orders). An empty table gives no rows.
    """
    names, n = list(filters), len(filters)
    if not 1 <= n <= MOST_FILTERS:
        raise ValueError(f"between 1 and {MOST_FILTERS} filters can be audited, not {n}")
    losses = losses or {}
    failed = sum((F.when(c, 1 << i).otherwise(0) for i, c in enumerate(filters.values())), F.lit(0))
    counted = {"_removed": F.lit(True), **{f"_loss{i}": c for i, c in enumerate(losses.values())}}
    kinds = (
        docs.select(F.coalesce(F.col(part).cast("string"), F.lit("")).alias("_part"), failed.alias("_failed"), *[c.alias(k) for k, c in counted.items()])
        .groupBy("_part", "_failed")
        .agg(*[F.count_if(k).alias(k) for k in counted])
    )
    removed = lambda k, s: F.sum(F.when(F.col("_failed").bitwiseAND(s) != 0, F.col(k)).otherwise(0))
    games = kinds.groupBy("_part").agg(
        F.sum("_removed").alias("_total"), *[F.array(*[removed(k, s) for s in range(1 << n)]).alias(k) for k in counted]
    )
    everyone = (1 << n) - 1
    value = F.col(f"_p{everyone}")
    shapley = F.create_map(*[x for i in range(n) for x in (F.lit(1 << i), value - F.col(f"_p{everyone ^ 1 << i}") * n)])
    steps = F.from_json(F.lit(json.dumps(_steps(names))), "array<struct<order string, step int, own int, before int, after int>>")
    rows = _potentials(games, n).select("_part", "_total", *counted, shapley.alias("_shapley"), F.explode(steps).alias("_step"))
    gone = lambda k, s: F.col(k)[F.col(f"_step.{s}")]
    here = lambda k: gone(k, "after") - gone(k, "before")
    return rows.select(
        F.col("_part").alias("part"),
        F.col("_step.order").alias("filter_order"),
        "_step.step",
        (F.col("_total") - gone("_removed", "after")).alias("kept"),
        here("_removed").alias("removed"),
        (gone("_removed", "own") - here("_removed")).alias("redundant"),
        (F.col("_removed")[everyone] - F.col("_removed")[F.lit(everyone) - F.col("_step.own")]).alias("unique_fails"),
        *[here(f"_loss{i}").alias(k) for i, k in enumerate(losses)],
        F.col("_shapley")[F.col("_step.own")].alias("shapley"),
    )

"""Licences in texts: each line, each whole text, and runs of words within it, against licence templates.

Both sides are lower-cased words without punctuation. Their likeness is the Dice coefficient of their
sets of word pairs. It can't reach the threshold when the sets differ too much in size, so each line is
compared with few templates, mostly with none.

A statement can also be a part of a line or go over many. Where a telling word of a template stands, the
run of words that would be the template, were the word in its place, is compared with it.
"""

from __future__ import annotations

import re
from collections import Counter
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from complaintlake.llm.license_templates import LONG_TEXTS, TEMPLATES

LEAST_DICE = 0.9
# Stands in every long licence, dozens of times.
LONG_TEXT_WORD = "license"
# Words that place a long licence. Each stands in it once; a text would have to lack or move all of them.
LONG_TEXT_PLACES = 24


def template_words(text: str) -> list[str]:
    """The words of a template, as ``licenses`` forms them from documents."""
    return re.sub(r"[^a-z0-9]+", " ", text.lower()).split()


def template_pairs(text: str) -> list[str]:
    """The distinct word pairs of a template, as ``licenses`` forms them from documents."""
    words = template_words(text)
    return sorted({f"{a} {b}" for a, b in zip(words, words[1:])})


def telling_words(templates: list[list[str]], least: float) -> list[str]:
    """Words of which every text with a Dice coefficient of ``least`` to some template has one.

    Such a text has all but a known share of the template's pairs. The longest words that
    together stand in more pairs than that can't all be absent.
    """
    told: set[str] = set()
    for pairs in templates:
        absent = len(pairs) * (1 - least / (2 - least))
        left = set(pairs)
        for word in sorted({w for p in pairs for w in p.split()}, key=lambda w: (-len(w), w)):
            if len(pairs) - len(left) > absent:
                break
            told.add(word)
            left = {p for p in left if word not in p.split()}
    return sorted(told)


def _pairs(words: Column) -> Column:
    after = F.slice(words, F.lit(2), F.size(words))
    return F.array_distinct(F.zip_with(F.slice(words, F.lit(1), F.size(words) - 1), after, lambda a, b: F.concat(a, F.lit(" "), b)))


def _plain(part: Column) -> Column:
    return F.trim(F.regexp_replace(F.lower(part), "[^a-z0-9]+", " "))


def _texts(values: list[str]) -> Column:
    """A constant array of strings without commas."""
    return F.split(F.lit(",".join(values)), ",")


def _most_similar(pairs: Column, known: list[tuple[str, list[str]]], least: float) -> Column:
    """``unlike`` (the negative Dice coefficient) and ``license`` of the template most similar to ``pairs``."""
    size = F.size(pairs)
    candidates = F.filter(
        F.array(*[F.struct(F.lit(name).alias("license"), _texts(own).alias("pairs")) for name, own in known]),
        lambda t: size.between(F.size(t["pairs"]) * (least / (2 - least)), F.size(t["pairs"]) * ((2 - least) / least)),
    )
    return F.array_min(F.transform(candidates, lambda t: F.struct(_unlike(pairs, t["pairs"]).alias("unlike"), t["license"].alias("license"))))


def _unlike(pairs: Column, own: Column) -> Column:
    return -2.0 * F.size(F.array_intersect(pairs, own)) / (F.size(pairs) + F.size(own))


def _runs(own: DataFrame, templates: list[tuple[str, str]], long_texts: list[tuple[str, str]], least: float) -> DataFrame:
    """Statements that are neither a line nor a whole text: ``_id``, ``_at`` (the line they begin in), ``unlike``, ``license``.

    Of runs that overlap, the one of the longest template stays, then the most similar.
    """
    known = [(name, template_pairs(body)) for name, body in [*templates, *long_texts]]
    places = []
    for t, (_, body) in enumerate([*templates, *long_texts]):
        words = template_words(body)
        if t < len(templates):
            told = set(telling_words([known[t][1]], least))
        else:
            once = [w for w, n in Counter(words).items() if n == 1]
            told = set(sorted(once, key=lambda w: (-len(w), w))[:LONG_TEXT_PLACES])
        places += [(w, t, at, len(words)) for at, w in enumerate(words) if w in told]
    columns = list(zip(*places))
    place = F.arrays_zip(
        _texts(columns[0]).alias("word"), *[_texts(map(str, c)).cast("array<int>").alias(n) for c, n in zip(columns[1:], ("t", "at", "length"))]
    )
    pairs_of = F.array(*[_texts(pairs) for _, pairs in known])

    # Line ends are kept in front of the next word, to tell the line of a word from its number.
    marked = F.regexp_replace(F.regexp_replace(F.lower("_text"), "[^a-z0-9\n]+", " "), " ?\n ?", "\n")
    marked = F.regexp_replace(F.regexp_replace(marked, "(?<=[a-z0-9])\n", " \n"), "^ +|[ \n]+$", "")
    texts = own.select("_id", "_text", F.explode(F.array(marked)).alias("_marked"))
    texts = texts.withColumn("_words", F.explode(F.array(F.split(F.translate("_marked", "\n", ""), " "))))
    found = F.filter(
        F.transform("_words", lambda w, i: F.struct(w.alias("word"), i.alias("i"))), lambda x: x["word"].isin(sorted(set(columns[0])))
    )
    begins = F.flatten(
        F.transform(
            found,
            lambda x: F.transform(
                F.filter(place, lambda p: p["word"] == x["word"]),
                lambda p: F.struct(p["t"].alias("t"), F.greatest(x["i"] - p["at"], F.lit(0)).alias("start"), (x["i"] - p["at"] + p["length"]).alias("end")),
            ),
        )
    )
    texts = texts.withColumn("_begins", F.explode(F.array(F.array_distinct(begins)))).filter(F.size("_begins") > 0)
    scored = F.transform(
        "_begins",
        lambda b: F.struct(
            (b["start"] - b["end"]).alias("size"),
            _unlike(_pairs(F.slice("_words", b["start"] + 1, b["end"] - b["start"])), F.get(pairs_of, b["t"])).alias("unlike"),
            F.get(_texts([name for name, _ in known]), b["t"]).alias("license"),
            b["start"].alias("start"),
            F.least(b["end"], F.size("_words")).alias("end"),
        ),
    )
    texts = texts.withColumn("_scored", F.explode(F.array(scored)))
    texts = texts.withColumn("_like", F.explode(F.array(F.array_distinct(F.filter("_scored", lambda r: r["unlike"] <= -least)))))
    best = F.filter("_like", lambda r: ~F.exists("_like", lambda o: (o < r) & (o["start"] < r["end"]) & (r["start"] < o["end"])))
    line = lambda words: F.length(F.regexp_replace(F.array_join(F.slice(F.split("_marked", " "), F.lit(1), words), ""), "[^\n]", "")) + 1
    runs = texts.filter(F.size("_like") > 0).select("_id", "_text", "_marked", F.explode(best).alias("_run"))
    runs = runs.select("_id", "_text", "_run.*", line(F.col("_run.start") + 1).alias("_at"), line(F.col("_run.end")).alias("_last"))
    # Lines and whole texts that are statements themselves are found as such.
    lines = F.split("_text", "\n")
    parts = F.array(F.col("_text"), F.get(lines, F.col("_at") - 1), F.get(lines, F.col("_last") - 1))
    runs = runs.withColumn("_others", F.explode(F.array(F.transform(parts, lambda p: _pairs(F.split(_plain(p), " "))))))
    itself = F.exists("_others", lambda pairs: F.coalesce(_most_similar(pairs, known, least)["unlike"] <= -least, F.lit(False)))
    return runs.filter(~itself).select("_id", "_at", "unlike", "license")


def licenses(
    docs: DataFrame,
    id: str = "doc_id",
    text: str = "text",
    templates: tuple[tuple[str, str], ...] = TEMPLATES,
    least: float = LEAST_DICE,
    long_texts: tuple[tuple[str, str], ...] = LONG_TEXTS,
) -> DataFrame:
    """One row for each licence statement: ``id``, ``line`` (from 1; 0 for the whole text), ``license``, ``dice``.

    A statement within a line or over several lines has the line that it begins in.

    A line that is like several templates is given to the most similar, then to the first by name. Only
    texts of several lines are also taken as a whole. Null and empty texts have no rows. Repeated rows
    repeat their results.
    """
    known = [(name, template_pairs(body)) for name, body in [*templates, *long_texts]]
    shortest, longest = min(len(p) for _, p in known) * least / (2 - least), max(len(p) for _, p in known) * (2 - least) / least
    words = telling_words([p for _, p in known[: len(templates)]], least)
    words += [LONG_TEXT_WORD] if long_texts and LONG_TEXT_WORD not in words else []

    def may_match(part: str) -> Column:
        # The one-element array has the text lowered once for all words.
        return F.exists(F.array(F.lower(part)), lambda t: reduce(or_, [F.contains(t, F.lit(w)) for w in words]))

    own = docs.select(F.col(id).alias("_id"), F.col(text).alias("_text")).filter(may_match("_text"))
    lines = own.select("_id", F.posexplode(F.split("_text", "\n")).alias("_at", "_part")).withColumn("_at", F.col("_at") + 1)
    whole = own.filter(F.col("_text").contains("\n")).select("_id", F.lit(0).alias("_at"), F.col("_text").alias("_part"))
    # Exploding one-element arrays keeps later filters from working these columns out a second time.
    split = lines.filter(may_match("_part")).union(whole).select("_id", "_at", F.explode(F.array(F.split(_plain(F.col("_part")), " "))).alias("_words"))
    sets = split.filter(F.size("_words") > shortest).select("_id", "_at", F.explode(F.array(_pairs(F.col("_words")))).alias("_pairs"))
    size = F.size("_pairs")
    alone = sets.filter(size <= longest).select("_id", "_at", F.inline(F.array(_most_similar(F.col("_pairs"), known, least))))
    return (
        alone.filter(F.col("unlike") <= -least)
        .unionByName(_runs(own, list(templates), list(long_texts), least))
        .select(F.col("_id").alias(id), F.col("_at").alias("line"), "license", (-F.col("unlike")).alias("dice"))
    )

"""Spelling variants: rare words one character away from a much more frequent one.

Words are counted over the whole corpus first, so what follows grows with the vocabulary. Two words that
differ by one character agree in their first or in their last half, which sends both to one task; that
task searches its words with FM-indexes.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from complaintlake.llm.fm_index import near_pairs
from complaintlake.llm.frames import settled

LETTERS = r"A-Za-zÀ-ÿ"
CAPITALS = "".join(map(chr, range(65, 91)))
# About so many words are searched in one task.
WORDS_IN_TASK = 60_000
# More words than this with one beginning or ending are told apart by further letters.
MOST_ALIKE = 20_000


def small_letters(word: Column) -> Column:
    """``word`` with A to Z as small letters; others stay."""
    return F.translate(word, CAPITALS, CAPITALS.lower())


def word_runs(text: Column, least: int = 1, letters: str = LETTERS) -> Column:
    """The maximal runs of at least ``least`` letters in a text, as an array; null text gives null."""
    return F.regexp_extract_all(text, F.lit(f"([{letters}]{{{least},}})"), F.lit(1))


def _shared_ends(words: DataFrame, least: int) -> DataFrame:
    """Each word under keys of which any two words one character apart have one in common."""
    front, back = least // 2, least - least // 2
    first, last = lambda n: F.left("word", F.lit(n)), lambda n: F.right("word", F.lit(n))
    key = lambda side, *parts: F.struct(F.lit(side).alias("side"), F.concat_ws(" ", *parts).alias("ends"))
    keyed = words.select("*", F.explode(F.array(key("front", first(front)), key("back", last(back)))).alias("_key"))
    crowded = keyed.groupBy("_key").count().filter(F.col("count") > MOST_ALIKE).select("_key", F.lit(True).alias("_crowded"))
    # Words that share one end differ in the rest, again either in its first or in its last half.
    a, b = back // 2, front // 2
    finer = F.when(
        F.col("_key.side") == "front",
        F.array(key("front", first(front + a)), key("front", first(front), last(back - a))),
    ).otherwise(F.array(key("back", first(b), last(back)), key("back", last(back + front - b))))
    # At most two of MOST_ALIKE words can be a crowded key, so these are few.
    marked = keyed.join(F.broadcast(crowded), "_key", "left")
    return marked.select("word", "n", F.explode(F.when(F.col("_crowded"), finer).otherwise(F.array("_key"))).alias("_key"))


def _search(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pairs of near words among all rows of one task."""
    batches = list(rows)
    if not batches:
        return
    table = pa.Table.from_batches(batches)
    for side in ("front", "back"):
        known = {w: n for w, n, s in zip(*(table.column(c).to_pylist() for c in ("word", "n", "side"))) if s == side}
        words, counts = list(known), pa.array(known.values(), pa.int64())
        one, other = near_pairs(words, (side,))
        names = pa.array(words, pa.string())
        yield pa.record_batch([names.take(pa.array(one)), names.take(pa.array(other)), counts.take(pa.array(other))], ["word", "near", "near_n"])


def near_words(words: DataFrame, least: int) -> DataFrame:
    """All pairs ``word``, ``near`` (with its ``near_n``) of ``words`` that differ by one character.

    ``words`` has distinct ``word`` of at least ``least`` (2 or more) characters, and ``n``.
    """
    keyed = settled(_shared_ends(words, least).select("word", "n", "_key.*"))
    tasks = max(1, -(-keyed.count() // WORDS_IN_TASK))
    pairs = keyed.repartition(tasks, "side", "ends").select("word", "n", "side").mapInArrow(_search, "word string, near string, near_n long")
    return pairs.dropDuplicates(["word", "near"])


def _followed(links: DataFrame, longest: int) -> DataFrame:
    """``word`` and ``root``, the end of its chain of ``form``; chains have at most ``longest`` links."""
    reached = links.select("word", F.col("form").alias("root"))
    for _ in range(math.ceil(math.log2(max(1, longest)))):
        reached = settled(reached)
        further = reached.select(F.col("word").alias("_at"), F.col("root").alias("_to"))
        reached = reached.join(further, F.col("root") == F.col("_at"), "left").select("word", F.coalesce("_to", "root").alias("root"))
    return reached


def variants(words: DataFrame, word: str = "word", least: int = 7, seen: int = 2, ratio: int = 10) -> DataFrame:
    """One row for each distinct word: the more frequent word that it is probably a variant of.

    ``words`` has a row for each occurrence. Words under ``least`` characters or with fewer than ``seen``
    occurrences are left out, and so are nulls. Columns: ``word``, ``n`` (occurrences), ``n_near`` (words
    that differ by one inserted, deleted or replaced character), ``form`` (the most frequent of these, the
    first in code-point order on ties, if it is at least ``ratio`` times as frequent; else null), ``form_n``
    and ``root`` (from the word, follow ``form`` to the last; the word itself if there is none).
    """
    if least < 4 or ratio < 2:
        raise ValueError("words need 4 characters at least, and forms must be twice as frequent at least")
    counted = words.select(F.col(word).alias("word")).filter(F.char_length("word") >= least).groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    known = settled(counted.filter(F.col("n") >= seen))
    best = F.min(F.struct((-F.col("near_n")).alias("back"), "near"))
    near = near_words(known, least).groupBy("word").agg(F.count(F.lit(1)).alias("n_near"), best.alias("_best"))
    usual = -F.col("_best.back") >= F.col("n") * ratio
    table = settled(
        known.join(near, "word", "left").select(
            "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
            F.when(usual, F.col("_best.near")).alias("form"), F.when(usual, -F.col("_best.back")).alias("form_n"),
        )
    )
    most = known.agg(F.max("n")).first()[0] or 1
    roots = _followed(table.filter("form is not null"), int(math.log(most, ratio)) + 1)
    return table.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")

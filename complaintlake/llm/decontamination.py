"""Passages of benchmark items in documents, found even when a few characters were changed.

An item of length n may differ in up to k characters. Cut into k + 1 pieces, at least one piece then
stands unchanged in the document (pigeonhole). One automaton finds the pieces of many items in one pass
over a text, and each place where a piece fits is checked with Myers' bit-parallel edit distance.
Case and the kind and amount of white space don't count.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# One changed character in so many is forgiven.
CHARS_PER_ERROR = 18
# Shorter items must stand there unchanged and as whole words, since they are soon found by chance.
LEAST_CHARS = 30
# Characters of items that are sent to every task at once; more items take more passes.
BLOCK_CHARS = 4_000_000


def normalised(text: str) -> str:
    """Lower case, with single spaces between words and none around them."""
    return " ".join(text.lower().split())


def pieces(item: str, errors: int) -> list[tuple[int, str]]:
    """``item`` cut into ``errors`` + 1 pieces of about equal length, with their positions."""
    cuts = [len(item) * i // (errors + 1) for i in range(errors + 2)]
    return [(a, item[a:b]) for a, b in zip(cuts, cuts[1:])]


def best_match(item: str, text: str) -> tuple[int, int]:
    """The least edit distance of ``item`` to any part of ``text``, and where the first such part ends."""
    bits: dict[str, int] = {}
    for i, c in enumerate(item):
        bits[c] = bits.get(c, 0) | 1 << i
    full, top = (1 << len(item)) - 1, 1 << len(item) - 1
    plus, minus, distance = full, 0, len(item)
    best, end = distance, 0
    for at, c in enumerate(text, 1):
        equal = bits.get(c, 0)
        vertical = equal | minus
        cross = (((equal & plus) + plus) ^ plus) | equal
        up, down = minus | ~(cross | plus) & full, plus & cross
        distance += bool(up & top) - bool(down & top)
        up, down = up << 1 & full, down << 1 & full  # a match may begin anywhere, so no carry enters
        plus, minus = down | ~(vertical | up) & full, up & vertical
        if distance < best:
            best, end = distance, at
    return best, end


class ItemIndex:
    """The pieces of some items in one automaton."""

    def __init__(self, items: list[tuple[int, str]]):
        import ahocorasick

        self.items = [(i, t, len(t) // CHARS_PER_ERROR if len(t) >= LEAST_CHARS else 0) for i, t in items]
        places: dict[str, list[tuple[int, int]]] = {}
        for n, (_, text, errors) in enumerate(self.items):
            for at, piece in pieces(text, errors):
                places.setdefault(piece, []).append((n, at))
        self.automaton = ahocorasick.Automaton()
        for piece, where in places.items():
            self.automaton.add_word(piece, (len(piece), where))
        self.automaton.make_automaton()

    def leaks(self, text: str) -> Iterator[tuple[int, int, int, int]]:
        """(item id, edit distance, start, end) of the best match of each item in a normalised text."""
        found: dict[int, tuple[int, int, int]] = {}
        tried: dict[int, int] = {}
        for last, (size, where) in self.automaton.iter(text):
            for n, at in where:
                _, item, errors = self.items[n]
                start = last + 1 - size - at
                if n in found and found[n][0] == 0 or tried.get(n) == start:
                    continue  # the next piece of the same match
                tried[n] = start
                if len(item) < LEAST_CHARS and (text[max(0, start - 1) : start].isalnum() or text[last + 1 : last + 2].isalnum()):
                    continue
                if start >= 0 and text.startswith(item, start):
                    found[n] = (0, start, start + len(item))
                    continue
                begin = max(0, start - errors)
                distance, end = best_match(item, text[begin : start + len(item) + errors])
                if distance <= errors and (n not in found or distance < found[n][0]):
                    _, length = best_match(item[::-1], text[begin : begin + end][::-1])
                    found[n] = (distance, begin + end - length, begin + end)
        for n, (distance, start, end) in found.items():
            yield self.items[n][0], distance, start, end


def _blocks(items: DataFrame) -> Iterator[list[tuple[int, str]]]:
    """The items in blocks of bounded size, read one partition at a time."""
    block, size = [], 0
    for row in items.toLocalIterator():
        text = normalised(row["_text"])
        if text:
            block.append((row["_item"], text))
            size += len(text)
        if size >= BLOCK_CHARS:
            yield block
            block, size = [], 0
    if block:
        yield block


def leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    id: str = "doc_id",
    text: str = "text",
    item: str = "item_id",
    item_text: str = "text",
) -> DataFrame:
    """One row for each document and benchmark item that stands in it.

    Returns ``id``, ``item``, ``distance`` (characters that differ), and ``start`` and ``end`` of the
    passage in the document's text in lower case with single spaces. Clean documents have no row. Null
    and empty texts match nothing. Items under LEAST_CHARS characters must stand there unchanged, as whole
    words. Repeated rows of either side repeat their results.
    """
    schema = f"`{id}` {docs.schema[id].dataType.simpleString()}, `{item}` {benchmark.schema[item].dataType.simpleString()}, distance int, start bigint, `end` bigint"
    texts = docs.select(F.col(id).alias("_id"), F.col(text).alias("_text")).filter("_text is not null")
    wanted = benchmark.select(F.col(item).alias("_item"), F.col(item_text).alias("_text"))
    out = None
    for block in _blocks(wanted.filter("_text is not null")):
        shared = docs.sparkSession.sparkContext.broadcast(block)

        def search(rows: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            index = ItemIndex(shared.value)
            for batch in rows:
                found = [
                    (doc.as_py(), *leak)
                    for doc, body in zip(batch.column("_id"), batch.column("_text"))
                    for leak in index.leaks(normalised(body.as_py()))
                ]
                columns = list(zip(*found)) or [[]] * 5
                kinds = [batch.schema.field("_id").type, None, pa.int32(), pa.int64(), pa.int64()]
                if found:
                    yield pa.record_batch([pa.array(c, k) for c, k in zip(columns, kinds)], [id, item, "distance", "start", "end"])

        part = texts.mapInArrow(search, schema)
        out = part if out is None else out.union(part)
    return out if out is not None else docs.sparkSession.createDataFrame([], schema)

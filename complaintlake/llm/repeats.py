"""Passages that stand in more than one place, in one document or in several, and the texts without them.

A passage counts from ``length`` bytes on. Documents are cut into runs of windows that share a key, and most
runs are settled by counting: a run that stands nowhere else and whose key no other run has holds nothing
repeated, and a run found several times is repeated as a whole. Only where different runs have the same key
are their bytes fetched and their suffixes compared, one occurrence of each run. Keys with very many
different runs get runs with longer grams, down to single windows, where counting is all that is needed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from complaintlake.llm import suffixes
from complaintlake.llm.frames import settled, whole_text

LENGTH = 400
# Different runs under one key that one task compares at most.
MOST_RUNS = 4000
BYTES_IN_TASK = 16 << 20
RUNS_AT_ONCE = 1000
_PLACE = ["id", "hash", "base"]


def _joined(bodies: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bodies one after another, and where each begins (with one more entry at the end)."""
    offsets = np.concatenate(([0], np.cumsum(pc.binary_length(bodies).to_numpy(zero_copy_only=False), dtype=np.int64)))
    return np.frombuffer(b"".join(bodies.to_pylist()), np.uint8), offsets


def _runs(strings: DataFrame, gram: int, length: int) -> DataFrame:
    """The runs of all strings, whose ``base`` is their place in their document."""

    def cut(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rows:
            data, offsets = _joined(batch.column("body"))
            of, start, count, key, digest, twice = suffixes.window_runs(data, offsets, gram, length)
            places = batch.select(_PLACE).take(pa.array(of))
            base = places.column("base").to_numpy()
            columns = [base + start - offsets[of], count, key, digest, twice]
            yield pa.record_batch([*places.columns, *map(pa.array, columns)], [*_PLACE, "start", "windows", "key", "digest", "twice"])

    kind = strings.schema["id"].dataType.simpleString()
    return strings.select(*_PLACE, "body").mapInArrow(
        cut, f"id {kind}, hash long, base long, start long, windows long, key long, digest long, twice boolean"
    )


def _pieces(strings: DataFrame, wanted: DataFrame, length: int) -> DataFrame:
    """The bytes of ``wanted`` runs, cut out of their strings."""

    def cut(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rows:
            data, offsets = _joined(batch.column("body"))
            lists = batch.column("wanted")
            of = np.repeat(np.arange(len(lists)), np.diff(lists.offsets))
            run = dict(zip(("start", "windows", "key", "crowded"), lists.flatten().flatten()))
            begin = run["start"].to_numpy() - batch.column("base").to_numpy()[of] + offsets[of]
            end = begin + run["windows"].to_numpy() + length - 1
            places = batch.select(["id", "hash"]).take(pa.array(of))
            for at in range(0, len(of), 4096):  # pieces overlap, so a long text makes many times its size
                bodies = pa.array([data[a:b].tobytes() for a, b in zip(begin[at : at + 4096], end[at : at + 4096])], pa.binary())
                yield pa.record_batch(
                    [*places.slice(at, 4096).columns, *[c.slice(at, 4096) for c in run.values()], bodies],
                    ["id", "hash", *run, "body"],
                )

    lists = wanted.groupBy(*_PLACE).agg(F.collect_list(F.struct("start", "windows", "key", "crowded")).alias("wanted"))
    same = strings["id"].eqNullSafe(lists["id"]) & (strings["hash"] == lists["hash"]) & (strings["base"] == lists["base"])
    found = strings.join(lists, same).select(*[strings[c] for c in _PLACE], "body", "wanted")
    kind = strings.schema["id"].dataType.simpleString()
    return found.mapInArrow(cut, f"id {kind}, hash long, start long, windows long, key long, crowded boolean, body binary")


def _compared(pieces: DataFrame, length: int, keep_first: bool) -> DataFrame:
    """Windows that stand in several of the pieces with one key: ``id``, ``hash``, ``start``, ``windows``."""

    def repeated(runs: pa.Table) -> pa.RecordBatch:
        hashes, starts, counts = (runs.column(c).to_numpy() for c in ("hash", "start", "windows"))
        # A row that repeats an id and text brings its runs again.
        counts = np.where(np.concatenate(([False], (hashes[1:] == hashes[:-1]) & (starts[1:] == starts[:-1]))), 0, counts)
        data, offsets = _joined(runs.column("body").combine_chunks())
        of = np.repeat(np.arange(len(counts)), counts)
        within = np.arange(len(of)) - np.repeat(np.cumsum(counts) - counts, counts)
        found = suffixes.repeated_windows(data, offsets[of] + within, length, keep_first)
        of, within = of[found], within[found]
        fresh = np.flatnonzero(np.concatenate(([True], (of[1:] != of[:-1]) | (within[1:] != within[:-1] + 1)))[: len(of)])
        ids = runs.column("id").combine_chunks().take(pa.array(of[fresh]))
        columns = [hashes[of[fresh]], starts[of[fresh]] + within[fresh], np.diff(np.append(fresh, len(of)))]
        return pa.record_batch([ids, *map(pa.array, columns)], ["id", "hash", "start", "windows"])

    def compare(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for part in (batch.slice(at, RUNS_AT_ONCE) for batch in rows for at in range(0, len(batch), RUNS_AT_ONCE)):
            held = pa.concat_tables([*([held] if held else []), pa.Table.from_batches([part])])
            keys = held.column("key").to_numpy()
            last = int(np.searchsorted(keys, keys[-1]))  # more runs with the last key may follow
            if last:
                yield repeated(held.slice(0, last))
                held = held.slice(last)
        if held:
            yield repeated(held)

    size = pieces.agg(F.sum(F.octet_length("body"))).first()[0] or 0
    dealt = pieces.repartition(1 + size // BYTES_IN_TASK, "key").sortWithinPartitions("key", "id", "hash", "start")
    kind = pieces.schema["id"].dataType.simpleString()
    return dealt.select("id", "hash", "start", "windows", "key", "body").mapInArrow(
        compare, f"id {kind}, hash long, start long, windows long"
    )


def _repeated(texts: DataFrame, length: int, keep_first: bool) -> DataFrame:
    """All windows to remove: ``id``, ``hash``, ``start``, ``windows``; some may come several times."""
    strings = texts.select("id", "hash", F.lit(0).cast("long").alias("base"), "body")
    out = None
    # Runs with longer grams are shorter, and with grams of full length each window is a run of its own.
    for gram in (max(8, length * 4 // 25), length - length // 25, length):
        runs = settled(_runs(strings, gram, length))
        first = F.min(F.struct("id", "hash", "start", "base", "windows", "twice")).alias("first")
        kinds = settled(runs.groupBy("key", "digest").agg(F.count(F.lit(1)).alias("n"), first))
        several = kinds.filter("n > 1").select(F.col("key").alias("_key"), F.col("digest").alias("_digest"), "first")
        again = runs.join(several, (F.col("key") == F.col("_key")) & (F.col("digest") == F.col("_digest")))
        if keep_first:
            again = again.filter(~(F.col("id").eqNullSafe(F.col("first.id")) & (F.col("hash") == F.col("first.hash")) & (F.col("start") == F.col("first.start"))))
        again = again.select("id", "hash", "start", "windows")
        out = again if out is None else out.unionByName(again)
        if gram == length:
            return out
        keys = kinds.groupBy("key").agg(F.count(F.lit(1)).alias("kinds"), F.bool_or("first.twice").alias("twice"))
        open_keys = keys.filter("kinds > 1 or twice").select("key", (F.col("kinds") > MOST_RUNS).alias("crowded"))
        pieces = settled(_pieces(strings, kinds.join(open_keys, "key").select("first.*", "key", "crowded"), length))
        out = out.unionByName(_compared(pieces.filter("not crowded"), length, keep_first))
        strings = pieces.filter("crowded").select("id", "hash", F.col("start").alias("base"), "body")
        if strings.isEmpty():
            return out


def without_repeats(docs: DataFrame, id: str = "doc_id", text: str = "text", length: int = LENGTH, keep_first: bool = True) -> DataFrame:
    """One row per row of ``docs``: its text without passages of ``length`` bytes or more that stand elsewhere too.

    A byte goes if it lies in a string of ``length`` bytes that also begins at another place of any document,
    overlaps included, all judged on the texts as given. With ``keep_first`` the first such place stays, in
    order of id and position; otherwise all go. Returns ``id``, ``n_bytes``, ``spans`` (removed runs of bytes,
    with exclusive ends) and ``kept`` (the bytes left, in order; a cut may part a character). Null text counts
    as empty. A null id comes before all others. Rows that repeat an id and text are copies of each other,
    but with ``keep_first`` they are kept or cut alike.
    """
    if length < 16:
        raise ValueError("passages must have 16 bytes at least")
    body = whole_text(text).cast("binary")
    texts = docs.select(F.col(id).alias("id"), F.xxhash64(body).alias("hash"), body.alias("body"))
    windows = _repeated(texts.filter(F.octet_length("body") >= length), length, keep_first)
    end = (F.col("start") + F.col("windows") + length - 1).alias("end")
    spans = windows.groupBy("id", "hash").agg(F.collect_set(F.struct("start", end)).alias("spans"))
    same = texts["id"].eqNullSafe(spans["id"]) & (texts["hash"] == spans["hash"])

    def cut(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rows:
            spans, kept, sizes = [], [], []
            for body, found in zip(batch.column("body"), batch.column("spans").to_pylist()):
                data = body.as_py()
                merged, left, at = [], [], 0
                for start, end in sorted((s["start"], s["end"]) for s in found or ()):
                    if merged and start <= merged[-1]["end"]:
                        merged[-1]["end"] = max(end, merged[-1]["end"])
                    else:
                        merged.append({"start": start, "end": end})
                for s in merged:
                    left.append(data[at : s["start"]])
                    at = s["end"]
                spans.append(merged)
                kept.append(b"".join([*left, data[at:]]))
                sizes.append(len(data))
            kinds = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
            yield pa.record_batch([batch.column("id"), pa.array(sizes, pa.int64()), pa.array(spans, kinds), pa.array(kept, pa.binary())], [id, "n_bytes", "spans", "kept"])

    kind = docs.schema[id].dataType.simpleString()
    return texts.join(spans, same, "left").select(texts["id"], "body", "spans").mapInArrow(
        cut, f"`{id}` {kind}, n_bytes long, spans array<struct<start: long, `end`: long>>, kept binary"
    )

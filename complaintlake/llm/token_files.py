"""Token ids of a corpus in binary files, packed many to a 64-bit word.

A file is a row of frames. A frame holds some documents: a header, their ids and token counts, then
their tokens in blocks of up to BLOCK ids. A block is a row of little-endian 64-bit words. The top four
bits of a word select how many ids it holds and how wide each is; the rest holds the ids, first id
lowest. An id that is too large for the widest form is written as all ones there, and stands in full,
as 32 bits, in the block's list of escapes. The frame lists where the words and the escapes of each
block begin, so all blocks decode side by side.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from complaintlake.llm.frames import settled, whole_text
from complaintlake.llm.tokens import batches, encoder, tokenizer_path

BLOCK = 1024
END_ID = 0
MAGIC = b"IDS1"
# Ids in a word and bits for each, by selector.
COUNTS = np.array([60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3])
BITS = np.array([1, 2, 3, 4, 5, 6, 7, 8, 10, 12, 15, 20])
ESCAPE = (1 << 20) - 1
FRAMES_IN_FILE = 16
FRAME_CHARS = 1 << 21
# Ends each frame in a file; the frame's own length says where it is.
SEPARATOR = "\n"


def encode_blocks(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The words and escapes of ``ids``, and how many of each every block has."""
    blocks = -(-len(ids) // BLOCK)
    values = np.minimum(ids.astype(np.uint64), np.uint64(ESCAPE))
    escaped = ids >= ESCAPE
    escapes = np.add.reduceat(escaped, np.arange(0, len(ids), BLOCK), dtype=np.int64) if blocks else np.zeros(0, np.int64)
    grid = np.zeros((blocks, BLOCK + int(COUNTS[0])), np.uint64)
    full = len(ids) // BLOCK
    grid[:full, :BLOCK] = values[: full * BLOCK].reshape(full, BLOCK)
    grid[full:, : len(ids) - full * BLOCK] = values[full * BLOCK :]  # what follows is zero and fits any width
    width = np.frexp(grid.astype(np.float32))[1].astype(np.uint8)  # bits of each value; exact up to 24
    # The densest selector whose ids all fit, at every position. The widest of ever more ids in a row comes
    # from the widest of fewer.
    choice = np.full((blocks, BLOCK), len(COUNTS) - 1, np.uint8)
    widest, many = width, 1
    for s in range(len(COUNTS) - 1, -1, -1):
        while many < COUNTS[s]:
            more = min(many, int(COUNTS[s]) - many)
            widest = np.maximum(widest[:, :-more], widest[:, more:])
            many += more
        np.copyto(choice, np.uint8(s), where=widest[:, :BLOCK] <= BITS[s])
    sizes = np.full(blocks, BLOCK)
    if blocks:
        sizes[-1] = len(ids) - BLOCK * (blocks - 1)
    # All blocks take their next word at the same time.
    at, live, rows, starts, used = np.zeros(blocks, np.int64), np.arange(blocks), [], [], np.zeros(blocks, np.int64)
    while len(live):
        rows.append(live)
        starts.append(at[live])
        used[live] += 1
        at[live] += COUNTS[choice[live, at[live]]]
        live = live[at[live] < sizes[live]]
    if not rows:
        return np.zeros(0, "<u8"), np.zeros(0, "<u4"), used, escapes
    row, start = np.divmod(np.sort(np.concatenate(rows) * BLOCK + np.concatenate(starts)), BLOCK)
    selector = choice[row, start]
    words = selector.astype(np.uint64) << np.uint64(60)
    for s in np.unique(selector):
        mine = np.flatnonzero(selector == s)
        for k in range(COUNTS[s]):
            words[mine] |= grid[row[mine], start[mine] + k] << np.uint64(k * BITS[s])
    return words.astype("<u8"), ids[escaped].astype("<u4"), used, escapes


def decode_blocks(words: np.ndarray, escapes: np.ndarray, used: np.ndarray, total: int) -> np.ndarray:
    """The ids that ``encode_blocks`` packed."""
    selector = (words >> np.uint64(60)).astype(np.int64)
    count = COUNTS[selector]
    block = np.repeat(np.arange(len(used)), used)
    before = np.cumsum(count) - count
    first = before[np.cumsum(used) - used] if len(used) else before
    place = block * BLOCK + before - first[block]  # blocks begin at multiples of BLOCK
    out = np.zeros(len(used) * BLOCK + int(COUNTS[0]), np.uint32)
    limit = (block + 1) * BLOCK
    for s in np.unique(selector):
        mine = np.flatnonzero(selector == s)
        mask = np.uint64((1 << int(BITS[s])) - 1)
        for k in range(COUNTS[s]):
            to = place[mine] + k
            fits = to < limit[mine]  # the last word of a block may be filled up with zeros
            out[to[fits]] = (words[mine[fits]] >> np.uint64(k * BITS[s])) & mask
    out = out[:total]
    out[out == ESCAPE] = escapes
    return out


def frame(doc_ids: np.ndarray, tokens: list[bytes]) -> bytes:
    """The frame of some documents, from their ids and the little-endian 32-bit ids of their tokens."""
    counts = np.array([len(t) // 4 for t in tokens], "<u8")
    words, escapes, used, escaped = encode_blocks(np.frombuffer(b"".join(tokens), "<u4"))
    body = [doc_ids.astype("<i8"), counts, np.cumsum(used).astype("<u8"), np.cumsum(escaped).astype("<u8"), words, escapes]
    sizes = np.array([len(doc_ids), len(used), len(words), len(escapes)], "<u8")
    return MAGIC + sizes.tobytes() + b"".join(x.tobytes() for x in body)


def read_frames(data: bytes) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Document ids, token counts and all tokens of each frame of a file."""
    at = 0
    while at < len(data):
        if data[at : at + 4] != MAGIC:
            raise ValueError(f"no frame at byte {at}")
        docs, blocks, words, escapes = (int(x) for x in np.frombuffer(data, "<u8", 4, at + 4))
        at += 36
        parts = []
        for kind, n in (("<i8", docs), ("<u8", docs), ("<u8", blocks), ("<u8", blocks), ("<u8", words), ("<u4", escapes)):
            parts.append(np.frombuffer(data, kind, n, at))
            at += parts[-1].nbytes
        at += len(SEPARATOR)
        used = np.diff(parts[2].astype(np.int64), prepend=0)
        yield parts[0], parts[1], decode_blocks(parts[4], parts[5], used, int(parts[1].sum()))


def write_tokens(
    docs: DataFrame, folder: str, id: str = "doc_id", text: str = "text", end_id: int = END_ID, tokenizer: str | None = None
) -> None:
    """Write the token ids of all documents to files in ``folder``, which must not exist yet.

    Documents stand in ascending order of their integer ids, in files that sort by name. Each ends
    with ``end_id``. Null text counts as empty. Rows without an id have no place in that order and are
    left out. Repeated ids are written each time.
    """
    path = tokenizer or tokenizer_path()
    end = int(end_id).to_bytes(4, "little")

    def frames(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(path)
        for batch in rows:
            ids, first = batch.column("_id").to_numpy(zero_copy_only=False), 0
            for run in batches(batch.column("_text").to_pylist(), FRAME_CHARS):
                done = frame(ids[first : first + len(run)], [t + end for t in encode(run)])
                first += len(run)
                yield pa.record_batch([pa.array([done], pa.binary())], ["value"])

    ordered = (
        docs.select(F.col(id).cast("long").alias("_id"), whole_text(text).alias("_text"))
        .filter("_id is not null")
        .repartitionByRange("_id")
        .sortWithinPartitions("_id")
    )
    packed = ordered.mapInArrow(frames, "value binary")
    # The text writer puts bytes down as they are; it commits whole files, so a lost task leaves none.
    packed.select(F.col("value").cast("string")).write.option("lineSep", SEPARATOR).option(
        "maxRecordsPerFile", FRAMES_IN_FILE
    ).text(folder)


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The documents of the token files in ``folder``: ``doc_id``, ``start`` (ids of all documents
    before it), ``n_tokens`` and ``ids_crc32`` (of the little-endian 32-bit ids)."""

    def decode(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rows:
            for path, data in zip(batch.column("path").to_pylist(), batch.column("content")):
                at = 0
                for doc_ids, counts, tokens in read_frames(data.as_buffer()):
                    ends = np.cumsum(counts).astype(np.int64)
                    starts = ends - counts.astype(np.int64)
                    crc = [zlib.crc32(tokens[a:b].astype("<u4").tobytes()) for a, b in zip(starts, ends)]
                    columns = [[path] * len(ends), doc_ids, starts + at, counts.astype(np.int64), crc]
                    yield pa.record_batch([pa.array(c) for c in columns], ["path", "doc_id", "at", "n_tokens", "ids_crc32"])
                    at += int(ends[-1])

    files = spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(folder).select("path", "content")
    found = settled(files.mapInArrow(decode, "path string, doc_id bigint, at bigint, n_tokens bigint, ids_crc32 bigint"))
    # part-<partition>-<job>-c<file>: partitions are in order, and so are the files of one.
    place = [F.regexp_extract("path", r"/part-(\d+)-[^/]*-c(\d+)[^/]*$", g).cast("long") for g in (1, 2)]
    before = Window.orderBy(*place).rowsBetween(Window.unboundedPreceding, -1)
    files = found.groupBy("path").agg(F.sum("n_tokens").alias("_tokens"))  # one row per file from here on
    files = files.select("path", F.coalesce(F.sum("_tokens").over(before), F.lit(0)).alias("_before"))
    return found.join(files, "path").select("doc_id", (F.col("_before") + F.col("at")).alias("start"), "n_tokens", "ids_crc32")

"""Training sequences without padding: each document is cut into pieces whose lengths are powers of two.

A document of 5,000 tokens gives two pieces of 2,048, then 512, 256, 128 and 8: full sequences, then
the binary digits of what is left. Each piece is a sequence of its own, so none crosses documents, and
a batch drawn from pieces of one length needs no padding.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from complaintlake.llm.frames import whole_text
from complaintlake.llm.tokens import batches, encoder, tokenizer_path

SEQUENCE_TOKENS = 2048
END_ID = 1

PIECES = T.StructType(
    [
        T.StructField("doc_tokens", T.LongType()),
        T.StructField("pieces", T.ArrayType(T.BinaryType())),
    ]
)


def piece_lengths(tokens: int, longest: int = SEQUENCE_TOKENS) -> list[int]:
    """Powers of two that sum to ``tokens``, largest first, none over ``longest`` (a power of two)."""
    rest = tokens % longest
    return [longest] * (tokens // longest) + [1 << b for b in reversed(range(rest.bit_length())) if rest >> b & 1]


def pack(
    docs: DataFrame,
    id: str = "doc_id",
    text: str = "text",
    longest: int = SEQUENCE_TOKENS,
    end_id: int = END_ID,
    tokenizer: str | None = None,
) -> DataFrame:
    """One row per piece: ``id``, ``start`` (tokens of the document before it), ``length``, ``ids``
    (little-endian unsigned 32-bit), ``doc_tokens``, ``sequence_id`` and ``offset`` in the sequence.

    Every document ends with ``end_id``, so an empty or null text is one piece of one token. Rows that
    repeat an id are packed each by itself. ``length`` is the bucket: written with
    ``partitionBy("length")``, each folder holds sequences of one length. No row moves between tasks.
    """
    path = tokenizer or tokenizer_path()

    @F.arrow_udf(PIECES)
    def cut(texts: pa.Array) -> pa.Array:
        encode, counts, pieces = encoder(path), [], []
        for run in batches(texts.to_pylist()):
            for ids in encode(run):
                ids += int(end_id).to_bytes(4, "little")
                ends = 4 * np.cumsum(piece_lengths(len(ids) // 4, longest))
                counts.append(len(ids) // 4)
                pieces.append([ids[a:b] for a, b in zip([0, *ends], ends)])
        return pa.StructArray.from_arrays(
            [pa.array(counts, pa.int64()), pa.array(pieces, pa.list_(pa.binary()))], ["doc_tokens", "pieces"]
        )

    cuts = docs.select(F.col(id).alias("_id"), cut(whole_text(text)).alias("_cut"))
    pieces = cuts.select("_id", F.col("_cut.doc_tokens").alias("doc_tokens"), F.posexplode("_cut.pieces").alias("_at", "ids"))
    full = F.expr(f"doc_tokens div {longest}")
    # Before a piece of the rest stand the full sequences and the higher binary digits of the rest.
    length = (F.octet_length("ids") / 4).cast("long")
    rest = F.col("doc_tokens") % longest
    start = F.when(F.col("_at") < full, F.col("_at") * longest).otherwise(full * longest + rest - rest % (2 * length))
    return pieces.select(
        F.col("_id").alias(id),
        start.cast("long").alias("start"),
        length.alias("length"),
        "ids",
        "doc_tokens",
        F.monotonically_increasing_id().alias("sequence_id"),
        F.lit(0).cast("long").alias("offset"),
    )

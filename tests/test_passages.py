"""The pretrained encoder, and passages found with it in a stored index."""

import numpy as np
import pyarrow as pa
import pytest
from complaintlake.operators.vectors import build_index
from complaintlake.session import shared_dir

PIECES = {"charge": [1, 0, 0], "##d": [0, 1, 0], "char": [9, 9, 9], "fee": [0, 0, 2], "##s": [0, 0, 1], "[UNK]": [0, -1, 0], "7": [3, 0, 0]}


def test_index_build_embeds_each_chunk_once(spark, monkeypatch):
    from complaintlake.operators import vectors

    shared_dir(spark)
    seen = spark.sparkContext.accumulator(0)

    def counting(text, dim):
        from pyspark.sql import functions as F

        def encode(t):
            seen.add(1)
            return [1.0]

        return F.udf(encode, "array<float>")(text)

    monkeypatch.setattr(vectors, "hashed_embedding", counting)
    meta = ", ".join(f"{c} string" for c in ("feedback_id", "company", "product", "issue"))
    rows = [(f"d{i}", 0, None, None, None, None, None, 3, "abc") for i in range(500)]
    chunks = spark.createDataFrame(rows, f"doc_id string, chunk_id int, {meta}, created_at timestamp, chunk_chars int, chunk_text string")
    assert len(build_index(chunks.repartition(4)).collect()) == 500
    assert seen.value == 500

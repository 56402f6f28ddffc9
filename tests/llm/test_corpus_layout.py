"""Near copies, shards, packed sequences, token files and WARC archives against plain Python."""

import hashlib
import os
import random
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from complaintlake.llm import jobs, sharding, shingle_join, token_files, tokens, warc
from complaintlake.llm.components import connected_components
from complaintlake.llm.frames import fresh_folder


def ids_crc(ids):
    return zlib.crc32(np.array(ids, "<u4").tobytes())


def test_later_pairs_keep_earlier_links():
    batches = [([2, 2], [3, 4]), ([3, 4], [1, 0])]
    assert shingle_join._forest(6, ((np.array(a), np.array(b)) for a, b in batches)).tolist() == [0, 0, 0, 0, 0, 5]


def test_components_of_a_long_chain(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(60)] + [(100, 200), (200, 100), (7, 7)], "a long, b long")
    got = {r.node: r.root for r in connected_components(edges).collect()}
    assert got == dict.fromkeys(range(61), 0) | {100: 100, 200: 100}


def test_shards_are_even(spark, data_dir):
    sizes = jobs.shards(spark, f"{data_dir}/sf0.01").groupBy("shard").agg(F.sum("size").alias("n")).collect()
    assert len(sizes) == 8 and max(r.n for r in sizes) <= 1.02 * min(r.n for r in sizes)


def test_best_fit_takes_the_tightest_bin():
    assert sharding.best_fit([(6, "a"), (5, "b"), (4, "c"), (5, "d")], 10) == [["a", "c"], ["b", "d"]]
    assert sharding.best_fit([(20, "a"), (1, "b")], 10) == [["a"], ["b"]]
    assert sharding.even_bins([], 8) == {}


@pytest.mark.parametrize("large", [[500_000], [700_000, 200_000], [900_000, 130_000, 120_000]])
def test_groups_over_a_shard_leave_the_others_even(large):
    sizes = [(s, f"large {s}") for s in large] + [(1000 + i % 7, str(i)) for i in range(1000)]
    size_of, filled = {name: s for s, name in sizes}, [0] * 8
    for name, b in sharding.even_bins(sizes, 8).items():
        filled[b] += size_of[name]
    others = sorted(filled)[: 8 - sum(s > 125_000 for s in large)]
    assert max(others) <= 1.02 * min(others)


def test_no_shard_is_empty_while_another_can_be_divided():
    placed = sharding.even_bins([(100, str(i)) for i in range(9)], 8)
    assert set(placed.values()) == set(range(8))


def test_special_tokens_in_texts():
    path = os.path.join(os.environ["TOKENIZER_DIR"], tokens.TOKENIZER_FILE)
    tokenizer, encode = Tokenizer.from_file(path), tokens.WordEncoder(path)
    rng = random.Random(4)
    parts = ["<|endoftext|>", "<|endoftext|>", "word", "é", "7", ".", ",", " ", "  ", "\n", "\n\n", "\t", "<|", "|>", "'s"]
    texts = ["a <|endoftext|> b", *("".join(rng.choices(parts, k=rng.randint(1, 12))) for _ in range(5000))]
    want = [tokenizer.encode(t, add_special_tokens=False).ids for t in texts]
    assert want[0] == [64, 220, 50256, 275]
    assert [np.frombuffer(x, "<u4").tolist() for x in encode(texts)] == want


@pytest.mark.parametrize("high", [1, 2, 300, 50_257, 1 << 20, 1 << 32])
@pytest.mark.parametrize("count", [0, 1, 1023, 1024, 1025, 5000])
def test_blocks_round_trip(high, count):
    rng = np.random.default_rng(count)
    ids = (rng.integers(0, high, count) >> rng.integers(0, 20, count)).astype(np.uint32)
    ids[rng.random(count) < 0.01] = high - 1
    words, escapes, used, escaped = token_files.encode_blocks(ids)
    assert (token_files.decode_blocks(words, escapes, used, count) == ids).all()
    assert used.sum() == len(words) and escaped.sum() == len(escapes)


def test_pages_come_back_from_archives(spark, tmp_path, monkeypatch):
    # Invented pages; some hold what looks like archive records.
    record = "WARC/1.0\r\nWARC-Type: response\r\nContent-Length: 5\r\n\r\nhello\r\n\r\n"
    long = "<p>é</p>" * 40
    html = [None, "", "short", "short", long, long, long, record, f"a{record}{record}b" * 3, "WARC/1.0\r\n", "x\r\n\r\nWARC/1.0\r\n" * 9, long + "x"]
    pages = [(i, "http://a/\r\nb" if i % 2 else None, h) for i, h in enumerate(html)]
    spark.createDataFrame(pages, "page_id long, url string, html string").coalesce(1).write.parquet(f"{tmp_path}/pages.parquet")
    monkeypatch.setattr(warc, "RECORDS_IN_FILE", 9)
    first, want = {}, {}
    for i, h in enumerate(html):
        data = (h or "").encode()
        origin = first.setdefault(data, i) if len(data) >= 100 else i
        want[i] = (len(data), hashlib.sha256(data).hexdigest(), "response" if origin == i else "revisit", None if origin == i else origin)
    for size in ("128m", "300b"):
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)
        spark.conf.set("spark.sql.files.minPartitionNum", "1" if size == "128m" else "40")
        try:
            assert {r[0]: tuple(r)[1:] for r in jobs.page_archive(spark, str(tmp_path)).collect()} == want
        finally:
            spark.conf.unset("spark.sql.files.maxPartitionBytes")
            spark.conf.unset("spark.sql.files.minPartitionNum")


def test_archive_that_breaks_off(spark):
    folder = fresh_folder(spark, "broken")
    records = ["WARC/1.0\r\nWARC-Type: response\r\nContent-Length: 2\r\n\r\nhi", "WARC/1.0\r\nWARC-Type: response\r\nno length"]
    spark.createDataFrame([(r,) for r in records], "value string").coalesce(1).write.option("lineSep", "\r\n\r\n").text(folder)
    assert warc.read_archive(spark, folder).count() == 1


@pytest.mark.parametrize("payloads", [True, False])
def test_records_found_when_files_are_cut_anew(spark, payloads):
    # Invented pages; one holds what looks like a record, and two rows are the same.
    pages = [(i, f"http://x/{i}", f"<p>{i}</p>" * 50) for i in range(3000)]
    pages += [(3000, None, f"{warc.MAGIC}WARC-Type: response\r\nContent-Length: 5\r\n\r\nhello\r\n\r\n{warc.MAGIC}"), pages[7]]
    folder = fresh_folder(spark, "warc")
    warc.write_archive(spark.createDataFrame(pages, "page_id long, url string, html string").coalesce(2), folder)
    records = warc.read_archive(spark, folder, payloads)
    setting = "spark.sql.leafNodeDefaultParallelism"
    spark.conf.set(setting, "40")
    try:
        got = sorted((int(r.record_id.rsplit(":")[-1]), r.payload_digest, bytes(r.payload) if payloads else None) for r in records.collect())
    finally:
        spark.conf.unset(setting)
    assert got == sorted((i, hashlib.sha256(t.encode()).hexdigest(), t.encode() if payloads else None) for i, _, t in pages)

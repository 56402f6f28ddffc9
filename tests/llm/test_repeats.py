"""Repeated passages against a count of all windows in plain Python."""

import random
from collections import defaultdict

import numpy as np
import pytest

from complaintlake.llm import repeats, suffixes


def without(rows, length, keep_first):
    """(id, spans, bytes left) of each row, every window compared with all others."""
    places = defaultdict(list)
    for row, (i, text) in sorted(enumerate(rows), key=lambda r: r[1][0]):
        data = (text or "").encode()
        for at in range(len(data) - length + 1):
            places[data[at : at + length]].append((row, at))
    gone = defaultdict(set)
    for found in places.values():
        for row, at in found[1:] if keep_first else found * (len(found) > 1):
            gone[row] |= set(range(at, at + length))
    out = []
    for row, (i, text) in enumerate(rows):
        data, edges = (text or "").encode(), []
        for at in sorted(gone[row]):
            if edges and edges[-1][1] == at:
                edges[-1][1] += 1
            else:
                edges.append([at, at + 1])
        out.append((i, len(data), tuple(map(tuple, edges)), bytes(b for at, b in enumerate(data) if at not in gone[row])))
    return out


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(4)
    words = lambda n: " ".join("".join(rng.choices("abcdé", k=rng.randint(2, 8))) for _ in range(n))
    common, other = words(30), words(12)
    texts = [words(5) + common + words(5) for _ in range(30)] + [words(40) for _ in range(10)] + [other + common[:60]] * 3
    texts += ["a" * 900, "ab" * 200 + common, "x" * 49, "y" * 50, "y" * 51, common * 2, words(3000) + other, None, "", "é"]
    edited = list(words(60).split())
    for k in range(12):
        edited[k * 5] = "new"
        texts.append(" ".join(edited))
    return list(zip(rng.sample(range(500), len(texts)), texts))


@pytest.mark.parametrize("keep_first", [True, False])
@pytest.mark.parametrize("most_runs", [4000, 3])
def test_removes_what_stands_elsewhere(spark, rows, monkeypatch, keep_first, most_runs):
    monkeypatch.setattr(repeats, "MOST_RUNS", most_runs)
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(4)
    got = repeats.without_repeats(docs, length=50, keep_first=keep_first).collect()
    got = {(r.doc_id, r.n_bytes, tuple(map(tuple, r.spans)), bytes(r.kept)) for r in got}
    want = without(rows, 50, keep_first)
    assert any(spans for _, _, spans, _ in want)
    assert got == set(want)


def test_repeated_rows_null_ids_and_other_columns(spark):
    one, two = "one text of some length, twice here", "another text that stands under two ids"
    docs = spark.createDataFrame(
        [("b", one, 1), ("b", one, 1), (None, two, 2), ("a", two, 3), ("c", None, 4)], "name string, body string, hash int"
    )
    got = repeats.without_repeats(docs, id="name", text="body", length=16).collect()
    assert sorted((r.name or "", bytes(r.kept).decode()) for r in got) == [("", two), ("a", ""), ("b", one), ("b", one), ("c", "")]
    got = repeats.without_repeats(docs, id="name", text="body", length=16, keep_first=False).collect()
    assert {bytes(r.kept) for r in got} == {b""} and len(got) == 5
    assert repeats.without_repeats(docs.limit(0), id="name", text="body").isEmpty()


@pytest.mark.parametrize("gram, length", [(8, 12), (9, 20), (31, 33), (33, 33)])
def test_runs_hold_every_window_once_and_equal_ones_share_a_key(gram, length):
    rng = random.Random(gram)
    texts = [bytes(rng.choices(b"ab", k=rng.choice((0, 5, length, 200)))) for _ in range(6)] + [b"a" * 150]
    data, offsets = np.frombuffer(b"".join(texts), np.uint8), np.cumsum([0, *map(len, texts)])
    keys, windows = defaultdict(set), []
    for text, start, count, key, _, twice in zip(*suffixes.window_runs(data, offsets, gram, length)):
        own = [bytes(data[at : at + length]) for at in range(start, start + count)]
        windows += [(text, at) for at in range(start, start + count)]
        assert twice or len(set(own)) == count
        for w in own:
            keys[w].add(key)
    assert sorted(windows) == [(i, offsets[i] + at) for i, t in enumerate(texts) for at in range(len(t) - length + 1)]
    assert all(len(k) == 1 for k in keys.values())

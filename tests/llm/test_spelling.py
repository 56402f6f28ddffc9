"""Spelling variants against plain comparisons of all words."""

import random
from collections import Counter

import pytest

from complaintlake.llm import fm_index, spelling


def one_apart(a, b):
    a, b = sorted((a, b), key=len)
    if a == b or len(b) - len(a) > 1:
        return False
    same = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a[same + (len(a) == len(b)) :] == b[same + 1 :]


@pytest.mark.parametrize("letters", ["ab", "abcé", "abcdefgh😀"])
def test_index_finds_all_pairs_once(letters):
    rng = random.Random(letters)
    for size in (0, 1, 2, 30, 80):
        words = list({"".join(rng.choices(letters, k=rng.randint(1, 7))) for _ in range(size)})
        got = list(zip(*(x.tolist() for x in fm_index.near_pairs(words))))
        assert len(got) == len(set(got))
        assert set(got) == {(i, j) for i, a in enumerate(words) for j, b in enumerate(words) if one_apart(a, b)}


@pytest.fixture(scope="module")
def occurrences():
    rng = random.Random(2)
    parts = ["ra", "to", "lin", "é", "mes", "ook", "t"]
    words = ["".join(rng.choices(parts, k=rng.randint(3, 5))) for _ in range(60)]
    words += [w[:i] + rng.choice(["", "x", w[i]]) + w[i + rng.randint(0, 1) :] for w in words for i in (0, 3, len(w) - 1)]
    return [w for w in words for _ in range(rng.choice((1, 2, 3, 25, 300)))] + [None, "", "short"] * 5


def grouped(occurrences):
    counts = {w: n for w, n in Counter(occurrences).items() if w and len(w) >= 7 and n >= 2}
    form, near = {}, {}
    for w, n in counts.items():
        close = [v for v in counts if one_apart(w, v)]
        near[w] = len(close)
        best = min(close, key=lambda v: (-counts[v], v), default=None)
        form[w] = best if best and counts[best] >= 10 * n else None
    root = lambda w: root(form[w]) if form[w] else w
    return {(w, form[w], root(w), n, near[w], counts.get(form[w])) for w, n in counts.items()}


@pytest.mark.parametrize("alike, in_task", [(20_000, 60_000), (3, 40)])
def test_variants(spark, occurrences, monkeypatch, alike, in_task):
    monkeypatch.setattr(spelling, "MOST_ALIKE", alike)
    monkeypatch.setattr(spelling, "WORDS_IN_TASK", in_task)
    words = spark.createDataFrame([(w, 1) for w in occurrences], "word string, n int").repartition(3)
    got = [tuple(r) for r in spelling.variants(words).collect()]
    want = grouped(occurrences)
    assert len({r[2] for r in want if r[1] and r[1] != r[2]}) > 0  # some chains have two links
    assert len(got) == len(want) and set(got) == want


def test_runs_and_small_letters(spark):
    rows = [("Ärger über STRAßE, naïve x1y",), ("",), (None,)]
    df = spark.createDataFrame(rows, "t string")
    got = [r[0] for r in df.select(spelling.word_runs(df.t, 2)).collect()]
    assert got == [["Ärger", "über", "STRAßE", "naïve"], [], None]
    assert df.select(spelling.small_letters(df.t)).first()[0] == "Ärger über straße, naïve x1y"
    assert spelling.variants(df.limit(0), word="t").isEmpty()

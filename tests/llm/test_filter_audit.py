"""The filter audit against every order run filter by filter in plain Python."""

import random
import re
from itertools import permutations

import pytest

from complaintlake.llm import filter_audit, jobs


def audited(rows, labels):
    """The expected rows: each order applied to the documents from left to right."""
    seen, docs = {}, []
    for i, text, part in sorted(rows):
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        fails = {
            "A": len(words) < 50,
            "B": 100 * len(set(words)) < 65 * len(words),
            "C": 100 * len(re.findall("[A-Z]", text)) > 5 * len(text),
            "D": bool(re.search(r"[#$%&*|]", text)),
            "E": text in seen,
        }
        seen.setdefault(text, i)
        docs.append((part or "", {k for k, v in fails.items() if v}, labels.get(i, (None, None))))
    out = set()
    for part in {d[0] for d in docs}:
        own = [d for d in docs if d[0] == part]
        runs, shapley = [], dict.fromkeys("ABCDE", 0)
        for order in permutations("ABCDE"):
            left = own
            for step, f in enumerate(order, 1):
                gone = [d for d in left if f in d[1]]
                left = [d for d in left if f not in d[1]]
                shapley[f] += len(gone)
                failing = sum(f in d[1] for d in own)
                good, toxic = sum(d[2][0] == 1 for d in gone), sum(d[2][1] == 1 for d in gone)
                runs.append(("".join(order), step, len(left), len(gone), failing - len(gone), sum(d[1] == {f} for d in own), good, toxic, f))
        out |= {(part, *r[:-1], shapley[r[-1]]) for r in runs}
    return out


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(3)
    words = ["some", "Words", "AND", "others", "50%", "ünd", "x", "a|b", "plain", "text"] + [f"w{i}" for i in range(200)]
    texts = [" ".join(rng.choices(words[rng.choice((0, 10)):], k=rng.choice((3, 49, 50, 80, 200)))) for _ in range(60)]
    texts += texts[:20] + [None, "", "", " \t\n", "A" * 3000, "\x0b".join(words)]
    ids = rng.sample(range(1000), len(texts))
    return [(i, t, rng.choice(("web", "books", None))) for i, t in zip(ids, texts)]


def test_every_order_as_if_run(spark, rows, tmp_path):
    labels = {i: (i % 2, int(i % 7 == 0)) for i, _, _ in rows if i % 3}
    spark.createDataFrame(rows, "doc_id long, text string, source string").repartition(3).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(i, *v) for i, v in labels.items()], "doc_id long, quality long, toxic long").write.parquet(f"{tmp_path}/labels.parquet")
    got = jobs.filter_orders(spark, str(tmp_path))
    assert got.columns == ["part", "filter_order", "step", "kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley"]
    got = [tuple(r) for r in got.collect()]
    assert len(got) == len(set(got)) == 3 * 600
    assert set(got) == audited(rows, labels)


def test_null_conditions_and_empty_tables(spark):
    docs = spark.createDataFrame([(None, None, True), (None, False, None), ("p", True, True)], "part string, x boolean, y boolean")
    got = {tuple(r) for r in filter_audit.interactions(docs, {"x": docs.x, "y": docs.y}, "part").collect()}
    assert ("", "xy", 1, 2, 0, 0, 0, 0) in got and ("", "yx", 1, 1, 1, 0, 1, 2) in got
    assert ("p", "xy", 2, 0, 0, 1, 0, 1) in got and len(got) == 8
    assert filter_audit.interactions(docs.limit(0), {"x": docs.x}, "part").isEmpty()


def test_copies_with_null_and_repeated_ids(spark):
    docs = spark.createDataFrame([(2, "a"), (1, "a"), (1, "a"), (None, "a"), (None, "b"), (1, "c"), (5, "c")], "doc_id long, text string")
    got = sorted(map(str, map(tuple, filter_audit.with_later_copies(docs, "text").collect())))
    want = [(2, "a", True), (1, "a", False), (1, "a", False), (None, "a", True), (None, "b", False), (1, "c", False), (5, "c", True)]
    assert got == sorted(map(str, want))

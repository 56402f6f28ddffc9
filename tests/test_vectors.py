"""Exact top-k search against a brute-force NumPy answer, ties included."""

import numpy as np
import pyarrow as pa

from complaintlake.operators.vectors import _block_topk_fn, exact_topk, knn_graph


def brute(qv, cv, cids, k, exclude=None):
    out = {}
    for i, q in enumerate(qv):
        s = cv @ q
        order = sorted(range(len(cv)), key=lambda j: (-s[j], cids[j]))
        if exclude is not None:
            order = [j for j in order if cids[j] != exclude[i]]
        out[i] = [(cids[j], round(float(s[j]), 9)) for j in order[:k]]
    return out


def test_exact_topk_matches_brute_force(spark):
    rng = np.random.default_rng(3)
    # Made-up vectors; a quarter are duplicates so equal scores occur.
    cv = rng.normal(size=(300, 8)).round(1)
    cv[::4] = cv[1::4][: len(cv[::4])]
    qv = rng.normal(size=(7, 8)).round(1)
    cand = spark.createDataFrame([(int(i), v.tolist()) for i, v in enumerate(cv)], "vec_id bigint, embedding array<double>")
    queries = spark.createDataFrame([(int(i), v.tolist(), 5) for i, v in enumerate(qv)], "qid bigint, embedding array<double>, k int")
    got = exact_topk(spark, queries, cand.repartition(5), ["qid"], ["vec_id"], block_rows=3).collect()
    want = brute(qv, cv, list(range(len(cv))), 5)
    for i in range(len(qv)):
        hits = sorted([r for r in got if r["qid"] == i], key=lambda r: r["rank"])
        assert [(r["vec_id"], round(r["score"], 9)) for r in hits] == want[i]


def test_exact_topk_excludes_self(spark):
    rng = np.random.default_rng(5)
    cv = rng.normal(size=(50, 4))
    cand = spark.createDataFrame([(int(i), v.tolist()) for i, v in enumerate(cv)], "vec_id bigint, embedding array<double>")
    queries = cand.selectExpr("vec_id as q", "embedding", "3 as k")
    got = exact_topk(spark, queries, cand, ["q"], ["vec_id"], exclude=("q", "vec_id")).collect()
    want = brute(cv, cv, list(range(50)), 3, exclude=list(range(50)))
    assert len(got) == 150
    for i in range(50):
        hits = sorted([r for r in got if r["q"] == i], key=lambda r: r["rank"])
        assert [(r["vec_id"], round(r["score"], 9)) for r in hits] == want[i]


def test_knn_graph_keeps_vectors_on_the_executors(spark, monkeypatch):
    rng = np.random.default_rng(3)
    mat = rng.integers(-3, 4, (90, 4)).astype(float)  # small whole numbers give many ties
    vecs = spark.createDataFrame([(i, i // 2, v.tolist()) for i, v in enumerate(mat)], "id long, pair long, embedding array<double>")

    def fetched(self):
        raise AssertionError("vectors fetched to the driver")

    monkeypatch.setattr(type(vecs), "toPandas", fetched)
    got = {}
    for r in knn_graph(vecs, ["pair", "id"], "pair", 5, block_rows=20).collect():
        got.setdefault(r["id"], {})[r["rank"]] = (r["neighbour_id"], r["score"])
    scores = mat @ mat.T
    for i in range(90):
        best = sorted((j for j in range(90) if j // 2 != i // 2), key=lambda j: (-scores[i, j], j))[:5]
        assert got[i] == {rank: (j, scores[i, j]) for rank, j in enumerate(best, 1)}


def test_a_block_keeps_only_its_best_neighbours_of_all_blocks_it_meets():
    kind = pa.list_(pa.struct([("id", pa.int64()), ("embedding", pa.list_(pa.float64()))]))
    block = lambda *ids: [{"id": i, "embedding": [float(i % 10), 1.0]} for i in ids]
    asking, others = block(1, 2), [block(1, 2), block(13, 15, 19), block(5, 9), block(3, 25)]
    pairs = pa.record_batch([pa.array([7] * 4), pa.array([asking] * 4, kind), pa.array(others, kind)], ["_block", "_queries", "_candidates"])
    (best,) = _block_topk_fn(["id"], "id", 3)(iter([pairs]))
    # Ties go to the smaller id, in whichever block it comes.
    assert list(zip(*(best[c].to_pylist() for c in ("id", "neighbour_id", "score")))) == [
        (1, 9, 10.0), (1, 19, 10.0), (1, 5, 6.0), (2, 9, 19.0), (2, 19, 19.0), (2, 5, 11.0)
    ]

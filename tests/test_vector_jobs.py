"""Vector jobs checked against brute force, the full rebuild and the exact search."""

from collections import defaultdict

import numpy as np

from complaintlake.plans import queries as q


def test_embedding_knn_graph_matches_brute_force(spark, sf0001):
    rows = spark.read.parquet(f"{sf0001}/embeddings.parquet").collect()
    ok = [r for r in rows if r["embedding"] is not None and all(x is not None and x == x for x in r["embedding"])]
    lengths = defaultdict(int)
    for r in ok:
        lengths[len(r["embedding"])] += 1
    mode = max(lengths, key=lambda n: (lengths[n], n))
    ok = [r for r in ok if len(r["embedding"]) == mode]
    ids = np.array([r["vec_id"] for r in ok])
    mat = np.array([r["embedding"] for r in ok], dtype=np.float64)
    scores = mat @ mat.T
    got = defaultdict(list)
    for r in q.embedding_knn_graph(spark, sf0001).collect():
        got[r["vec_id"]].append((r["rank"], r["neighbour_id"], r["score"]))
    for i, vid in enumerate(ids):
        order = sorted((j for j in range(len(ids)) if j != i), key=lambda j: (-scores[i, j], ids[j]))[:10]
        hits = sorted(got[vid])
        assert [h[1] for h in hits] == [int(ids[j]) for j in order]
        assert np.allclose([h[2] for h in hits], [scores[i, j] for j in order])

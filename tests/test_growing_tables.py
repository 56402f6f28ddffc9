"""Jobs that add to large tables: their cost follows what is new. All rows are made up for the tests."""

import datetime as dt
import gc
import weakref

import pandas as pd

from complaintlake.operators import  silver
from complaintlake.operators.vectors import _partial_topk_fn, exact_topk

LOADS = "load_id string, status string, started_at timestamp"


def test_search_keeps_only_the_best_of_earlier_batches():
    class Block:
        value = {"ids": {"q": [7]}, "vectors": pd.DataFrame([[1.0, 0.0]]).to_numpy(), "k": pd.Series([2]).to_numpy()}

    seen, held = [], []

    def batches():
        for n in range(4):
            frame = pd.DataFrame({"id": [2 * n, 2 * n + 1], "embedding": [[float(n), 0.0], [float(n), 1.0]]})
            seen.append(weakref.ref(frame))
            yield frame
            del frame
            gc.collect()
            held.append(sum(r() is not None for r in seen))

    (best,) = _partial_topk_fn(Block, ["id"], ["q"], None)(batches())
    assert list(zip(best["q"], best["id"], best["score"])) == [(7, 6, 3.0), (7, 7, 3.0)]
    assert max(held) == 1


def test_search_of_some_lists(spark):
    queries = spark.createDataFrame([(1, [1.0], 5, [0, 2]), (2, [1.0], 5, [1])], "q int, embedding array<double>, k int, lists array<int>")
    index = spark.createDataFrame([(n, [float(n)], n % 3) for n in range(7)], "id int, embedding array<double>, list_id int")
    got = exact_topk(spark, queries, index, ["q"], ["id"], probes=("lists", "list_id")).collect()
    assert sorted((r["q"], r["rank"], r["id"]) for r in got) == [(1, 1, 6), (1, 2, 5), (1, 3, 3), (1, 4, 2), (1, 5, 0), (2, 1, 4), (2, 2, 1)]

"""Documents whose sets of word shingles overlap, joined into components.

Two documents link when the Jaccard similarity of their shingle sets is at least a threshold. The
search goes through ever fewer documents with ever dearer tests:

1. Documents with equal sets become one class.
2. Classes meet under keys. A key names the smallest shingle of a set in each of three random orders,
   alike for every document. Sets with similarity s share one key with probability s**3, and none of
   40 with (1 - s**3)**40. For linked sets that is at most 3e-10, below the chance that hashes collide.
   Documents that only share a common passage hardly meet, however many there are.
3. Under each key an R-tree over count vectors (how many shingles fall into each hash group) drops
   pairs whose overlap can't suffice: the summed minima of two vectors, or of the upper corners of
   two boxes, bound the overlap from above.
4. Components of the pairs that survive are verified with the whole sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from complaintlake.llm.components import connected_components
from complaintlake.llm.frames import settled
from complaintlake.llm.shingles import mixed, shingle_sets

KEYS = 40
ORDERS = 3
GROUPS = 64
# Documents compared in one task at a time; longer lists are dealt into blocks of this size.
BLOCK = 2048
LEAF = 32
COLUMNS = 8192

FEATURES = T.StructType(
    [
        T.StructField("n", T.LongType()),
        T.StructField("digest", T.BinaryType()),
        T.StructField("keys", T.ArrayType(T.LongType())),
        T.StructField("counts", T.BinaryType()),
    ]
)
# Odd factors; each puts all hashes in another order.
_FACTORS = np.random.default_rng(11).integers(0, 2**63, KEYS * ORDERS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_ROWS = 4096


def _keys(s: np.ndarray) -> np.ndarray:
    """The keys of a set of hashes."""
    least = np.full(len(_FACTORS), np.iinfo(np.uint64).max)
    for i in range(0, len(s), _ROWS):
        np.minimum(least, (s[i : i + _ROWS, None] * _FACTORS).min(0), out=least)
    keys = np.arange(KEYS, dtype=np.uint64)
    for order in least.reshape(ORDERS, KEYS):
        keys = mixed(keys ^ order)
    return keys.view(np.int64)


@F.arrow_udf(FEATURES)
def _features(texts: pa.Array) -> pa.Array:
    """Size, digest, keys and count vector of each text's shingle set."""
    n, digest, keys, counts = [], [], [], []
    for s in shingle_sets(texts):
        n.append(len(s))
        # Two sums over differently mixed hashes name the set, whatever its size.
        digest.append(mixed(s).sum().tobytes() + mixed(s * _FACTORS[0]).sum().tobytes())
        keys.append(_keys(s))
        counts.append(np.bincount((s & np.uint64(GROUPS - 1)).astype(np.int64), minlength=GROUPS).astype("<u4").tobytes())
    return pa.StructArray.from_arrays(
        [pa.array(n, pa.int64()), pa.array(digest, pa.binary()), pa.array(keys, pa.list_(pa.int64())), pa.array(counts, pa.binary())],
        ["n", "digest", "keys", "counts"],
    )


@F.arrow_udf(T.BinaryType())
def _set_bytes(texts: pa.Array) -> pa.Array:
    return pa.array([s.tobytes() for s in shingle_sets(texts)], pa.binary())


def _forest(n: int, found: Iterator[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
    """The smallest member index that each of ``n`` members reaches over the pairs in ``found``."""
    root = np.arange(n)
    for a, b in found:
        while (root[a] != root[b]).any():
            low = np.minimum(root[a], root[b])
            for x in (root[a], root[b]):  # members follow their root, so earlier links hold
                np.minimum.at(root, x, low)
            while (root[root] != root).any():
                root = root[root]
    return root


def _tree_pairs(n: np.ndarray, counts: np.ndarray, percent: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs of count vectors whose bound allows a link, from an R-tree with packed leaves.

    Overlap of linked sets is at least p / (100 + p) of the summed sizes.
    """
    order = np.lexsort((counts.argmax(1), n))
    n, counts = n[order], counts[order].astype(np.float32)
    starts = np.arange(0, len(n), LEAF)
    corner = np.maximum.reduceat(counts, starts)
    least = np.minimum.reduceat(n, starts)
    need = percent / (100 + percent)
    for i, s in enumerate(starts):
        e = min(s + LEAF, len(n))
        # Boxes from this leaf on: first by size, then by the summed minima of the upper corners.
        near = np.arange(i, len(starts))
        near = near[100 * n[e - 1] >= percent * least[near]]
        near = near[np.minimum(corner[i], corner[near]).sum(1) >= need * (least[i] + least[near]) - 1e-3]
        for j in near:
            t = starts[j]
            u = min(t + LEAF, len(n))
            shared = np.minimum(counts[s:e, None], counts[None, t:u]).sum(2)
            a, b = np.nonzero(shared >= need * (n[s:e, None] + n[None, t:u]) - 1e-3)
            a, b = order[a + s], order[b + t]
            yield a[a != b], b[a != b]


def _set_pairs(sets: list[np.ndarray], percent: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs of sets whose Jaccard similarity is at least ``percent``, from products of incidence matrices."""
    n = np.array([len(s) for s in sets])
    owner = np.repeat(np.arange(len(sets)), n)
    _, at, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = times[at] > 1  # the others add nothing to an overlap
    owner, at, width = owner[shared], (np.cumsum(times > 1) - 1)[at[shared]], int((times > 1).sum())
    overlap = np.zeros((len(sets), len(sets)), np.float32)
    for lo in range(0, width, COLUMNS):
        part = (at >= lo) & (at < lo + COLUMNS)
        m = np.zeros((len(sets), min(COLUMNS, width - lo)), np.float32)
        m[owner[part], at[part] - lo] = 1
        overlap += m @ m.T
    for i in range(0, len(sets), LEAF):
        rows = overlap[i : i + LEAF]
        a, b = np.nonzero(100 * rows >= percent * (n[i : i + LEAF, None] + n[None] - rows))
        yield a + i, b


def _links(rows: pd.DataFrame, payload: str, percent: int) -> pd.DataFrame:
    """A link from each row to the smallest row of its task that it is joined to, over all tasks of ``rows``."""
    rows = rows.sort_values(["key", "i", "j", "node"], ignore_index=True)
    task = rows[["key", "i", "j"]].to_numpy()
    starts = np.flatnonzero(np.concatenate(([True], (task[1:] != task[:-1]).any(1))))
    node, out = rows["node"].to_numpy(), []
    for s, e in zip(starts, [*starts[1:], len(rows)]):
        data = [np.frombuffer(x, np.uint32 if payload == "counts" else np.uint64) for x in rows[payload][s:e]]
        if payload == "counts":
            found = _tree_pairs(rows["n"].to_numpy()[s:e], np.stack(data), percent)
        else:
            found = _set_pairs(data, percent)
        out.append(node[s + _forest(e - s, found)])
    links = pd.DataFrame({"a": node, "b": np.concatenate(out)})
    return links[links["a"] != links["b"]]


def _linked(rows: DataFrame, payload: str, percent: int, per_task: int) -> DataFrame:
    """Links (``a``, ``b``) among ``rows`` (``node``, ``key``, ``size`` of the key, and the payload).

    A key with more than BLOCK rows is dealt into blocks, and each pair of blocks is worked on by
    itself, so no task holds a whole large key. Small keys share tasks of about ``per_task`` rows.
    """
    blocks = F.ceil(F.col("size") / BLOCK).cast("int")
    dealt = (
        rows.withColumn("_own", F.pmod(F.xxhash64("node"), blocks).cast("int"))
        .withColumn("_other", F.explode(F.sequence(F.lit(0), blocks - 1)))
        .withColumns({"i": F.least("_own", "_other"), "j": F.greatest("_own", "_other")})
        .drop("_own", "_other", "size")
    )
    tasks = max(1, rows.count() // per_task)
    schema = "a bigint, b bigint"
    return (
        dealt.withColumn("_bucket", F.pmod(F.xxhash64("key", "i", "j"), F.lit(tasks)))
        .groupBy("_bucket")
        .applyInPandas(lambda x: _links(x, payload, percent), schema)
    )


def _met(keyed: DataFrame) -> DataFrame:
    """``keyed`` (``node``, ``key``) with the ``size`` of each key, without keys that bring no new meeting.

    Such keys have one node, or the same nodes as another key.
    """
    lists = keyed.groupBy("key").agg(
        F.count("node").alias("size"), F.bit_xor(F.xxhash64("node")).alias("_nodes"), F.min("node").alias("_first")
    )
    lists = lists.filter("size > 1").groupBy("size", "_nodes", "_first").agg(F.min("key").alias("key"))
    return keyed.join(lists.select("key", "size"), "key")


def similar_documents(docs: DataFrame, id: str = "doc_id", text: str = "text", percent: int = 75) -> DataFrame:
    """The component of each document under links between texts that are at least ``percent`` alike.

    Returns one row per row of ``docs``: ``id``, ``n_shingles`` (distinct shingles) and
    ``component_id``, the smallest id that the document reaches over links, itself included. A text
    of fewer than five words is one shingle. Null texts and texts without words link with nothing.
    Rows that repeat an id are the same document. A null id takes the component of an equal text
    with an id, else null.
    """
    own = docs.select(F.col(id).alias("id"), F.col(text).alias("_text"))
    features = settled(own.select("id", _features("_text").alias("f")).select("id", "f.*"))
    classes = features.filter("n > 0").groupBy("digest").agg(F.min("id").alias("node"))
    members = features.select("id", "n", "digest").join(classes, "digest", "left")
    first = features.join(
        classes.select(F.col("node").alias("id"), F.col("digest").alias("_of")), "id"
    ).filter("digest = _of").withColumnRenamed("id", "node")
    first = settled(first.select("node", "n", "keys", "counts"))

    met = _met(first.select("node", F.explode("keys").alias("key")))
    meetings = settled(met.join(first.select("node", "n", "counts"), "node"))
    candidates = settled(connected_components(_linked(meetings, "counts", percent, 50_000)))

    groups = candidates.groupBy("root").agg(F.count("node").alias("size"))
    chosen = candidates.join(groups, "root").select("node", F.col("root").alias("key"), "size")
    texts = own.join(chosen.hint("shuffle_hash"), F.col("id") == F.col("node"))
    sets = settled(texts.select("node", "key", "size", _set_bytes("_text").alias("shingles")))
    roots = connected_components(_linked(sets, "shingles", percent, 2_000))
    return members.join(roots, "node", "left").select(
        F.col("id").alias(id),
        F.col("n").alias("n_shingles"),
        F.coalesce("root", "node", "id").alias("component_id"),
    )

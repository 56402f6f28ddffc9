"""Narrative chunks, their vectors, the exact inner-product index and searches over it.

Exact top-k search scores every (query, vector) pair, which is inherent to an exact flat
index. It never materialises the pairs as rows: queries are cut into blocks whose size is
checked, each block is broadcast, and every index partition computes its own top-k per query
with NumPy inside ``mapInPandas``. Only ``k`` candidates per query and partition leave a task;
a final window per query, bounded by ``k`` times the partition count, picks the winners.
Ties are broken by the candidate's id columns, so results do not depend on partitioning.

In a nearest-neighbour graph every vector is a query, so the vectors are written in blocks and the
executors score each pair of blocks; none passes through the driver.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from complaintlake.functions.chunking import DEFAULT_OVERLAP, DEFAULT_SIZE, window_starts
from complaintlake.functions.hashing_encoder import DEFAULT_DIM, hashed_embedding, token_buckets
from complaintlake.session import shared_dir

CHUNK_META = ["feedback_id", "created_at", "company", "product", "issue"]
INDEX_COLUMNS = [
    "doc_id", "chunk_id", "feedback_id", "created_at", "company", "product", "issue",
    "chunk_chars", "position", "embedding",
]
# Rows of one broadcast query block (4,096 x 384 doubles is about 12 MB).
QUERY_BLOCK_ROWS = 4_096
# Vectors in one block of a nearest-neighbour graph (2,048 x 384 doubles is about 6 MB).
GRAPH_BLOCK_ROWS = 2_048
# Blocks of candidates that a task goes through for each of its own (16 x 2,048 x 384 floats are about 50 MB).
BLOCKS_AT_ONCE = 16


def narrative_chunks(source: DataFrame, size: int = DEFAULT_SIZE, overlap: int = DEFAULT_OVERLAP) -> DataFrame:
    """One row per window of every retrieval narrative (``body``)."""
    exploded = source.select(
        F.col("feedback_key").alias("doc_id"),
        *CHUNK_META,
        "body",
        F.posexplode(window_starts("body", size, overlap)).alias("chunk_id", "start"),
    )
    text = F.col("body").substr(F.col("start") + 1, F.lit(size))
    return exploded.select(
        "doc_id",
        F.col("chunk_id").cast("int").alias("chunk_id"),
        *CHUNK_META,
        F.length(text).cast("int").alias("chunk_chars"),
        text.alias("chunk_text"),
    )


def with_positions(df: DataFrame, order: list, name: str = "position") -> DataFrame:
    """Number rows 0..n-1 in a total ``order`` without a single-partition window.

    The frame is range-sorted and materialised with a reliable checkpoint (so both passes
    see the same partitions); a small per-partition count then gives each partition its
    offset.
    """
    sorted_ = df.orderBy(*order).withColumns(
        {"_pid": F.spark_partition_id(), "_mid": F.monotonically_increasing_id()}
    ).checkpoint()
    per_part = sorted_.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"), F.min("_mid").alias("_first"))
    w = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_part.select("_pid", "_first", F.coalesce(F.sum("_n").over(w), F.lit(0)).alias("_offset"))
    out = sorted_.join(F.broadcast(offsets), "_pid")
    return out.withColumn(name, F.col("_mid") - F.col("_first") + F.col("_offset")).drop("_pid", "_mid", "_first", "_offset")


def newest_first_order() -> list:
    return [F.desc("created_at"), F.asc("doc_id"), F.asc("chunk_id")]


def newest_first_positions(chunks: DataFrame) -> DataFrame:
    keys = chunks.select("doc_id", "chunk_id", "created_at")
    return with_positions(keys, newest_first_order()).select("doc_id", "chunk_id", "position")


def hashed_chunk_vectors(chunks: DataFrame, dim: int = DEFAULT_DIM) -> DataFrame:
    return chunks.select("doc_id", "chunk_id", hashed_embedding("chunk_text", dim).alias("embedding"))


def build_index(chunks: DataFrame, dim: int = DEFAULT_DIM) -> DataFrame:
    """Chunk metadata, newest-first position and vector, one row per chunk."""
    # A range sort reads its input twice, so chunks are numbered before they are embedded.
    numbered = with_positions(chunks, newest_first_order())
    return numbered.withColumn("embedding", hashed_embedding("chunk_text", dim)).select(*INDEX_COLUMNS)


def check_one_dimension(index: DataFrame) -> int | None:
    """Fail unless every vector has the same length; return it (None for an empty index)."""
    r = index.agg(F.min(F.size("embedding")).alias("lo"), F.max(F.size("embedding")).alias("hi")).first()
    if r["lo"] is not None and r["lo"] != r["hi"]:
        raise ValueError(f"vectors of different dimensions in one index: {r['lo']} and {r['hi']}")
    return r["lo"]


# --- exact top-k -------------------------------------------------------------------------

# Scores computed at once (32 MB of doubles), whatever the number of queries in a block.
SCORES_AT_ONCE = 4_194_304


def _slab_topk(scores: np.ndarray, kk: int) -> tuple[np.ndarray, np.ndarray]:
    """(row, col) of the best ``kk`` columns per row; ties go to the lower column index.

    ``-inf`` marks excluded pairs, which are never picked.
    """
    n = scores.shape[1]
    kk = min(kk, n)
    if kk <= 0:
        return np.empty(0, dtype=np.int64), np.empty(0, dtype=np.int64)
    t = np.partition(scores, n - kk, axis=1)[:, n - kk][:, None]
    gt = scores > t
    eq = (scores == t) & (scores > -np.inf)
    room = kk - gt.sum(axis=1, keepdims=True)
    keep = gt | (eq & (np.cumsum(eq, axis=1) <= room))
    return np.nonzero(keep)


def _partial_topk_fn(block_bc, cand_id_cols: list[str], query_id_cols: list[str], exclude: str | None, lists: str | None = None):
    """mapInPandas body: per candidate partition, the best ``k`` per query of the broadcast block.

    Candidates are scored as they come in; only the best so far are kept.
    """

    def scored(block: dict, part: pd.DataFrame) -> np.ndarray:
        queries = block["vectors"]
        mat = np.stack([np.asarray(v, dtype=np.float64) for v in part["embedding"]])
        if lists is None:
            return queries @ mat.T
        scores = np.full((len(queries), len(mat)), -np.inf)
        for number, rows in part.reset_index(drop=True).groupby(lists).indices.items():
            asking = block["asking"].get(number)
            if asking is not None:
                scores[np.ix_(asking, rows)] = queries[asking] @ mat[rows].T
        return scores

    def run(batches):
        block = block_bc.value
        kmax = int(block["k"].max()) if len(block["k"]) else 0
        if kmax <= 0:
            return
        slab = max(1, SCORES_AT_ONCE // len(block["vectors"]))
        best = None
        for batch in batches:
            for lo in range(0, len(batch), slab):
                part = batch.iloc[lo:lo + slab].sort_values(cand_id_cols, kind="mergesort")
                scores = scored(block, part)
                if exclude is not None:
                    # Compare integer codes instead of the raw ids (strings compare slowly in NumPy).
                    codes, _ = pd.factorize(np.concatenate([block["exclude"], part[exclude].to_numpy()]))
                    asked = len(block["exclude"])
                    scores[codes[:asked, None] == codes[None, asked:]] = -np.inf
                q, c = _slab_topk(scores, kmax)
                found = part[cand_id_cols].iloc[c].assign(_q=q, score=scores[q, c])
                best = found if best is None else pd.concat([best, found])
                best = best.sort_values(["_q", "score", *cand_id_cols], ascending=[True, False] + [True] * len(cand_id_cols))
                best = best[best.groupby("_q").cumcount().to_numpy() < block["k"][best["_q"].to_numpy()]]
        if best is not None and len(best):
            q = best["_q"].to_numpy()
            out = {name: np.asarray(block["ids"][name])[q] for name in query_id_cols}
            yield pd.DataFrame(out | {name: best[name].to_numpy() for name in ["score", *cand_id_cols]})

    return run


def exact_topk(
    spark: SparkSession,
    queries: DataFrame,
    candidates: DataFrame,
    query_id_cols: list[str],
    cand_id_cols: list[str],
    k_col: str = "k",
    exclude: tuple[str, str] | None = None,
    block_rows: int = QUERY_BLOCK_ROWS,
    probes: tuple[str, str] | None = None,
) -> DataFrame:
    """Top-k candidates per query by inner product in double precision.

    ``queries`` holds ``query_id_cols``, ``embedding`` and ``k_col``; ``candidates`` holds
    ``cand_id_cols`` and ``embedding``. ``exclude=(query_col, cand_col)`` drops pairs whose
    two values are equal (the same document, the vector itself). ``probes=(query_col, cand_col)`` scores
    only candidates whose list number is in the query's array of them. Ties go to the smaller
    candidate ids. Output: query ids, rank (1-based), candidate ids, score.
    """
    q_ex, c_ex = exclude if exclude else (None, None)
    qcols = list(dict.fromkeys(query_id_cols + ["embedding", k_col] + ([q_ex] if q_ex else []) + ([probes[0]] if probes else [])))
    ccols = list(dict.fromkeys(cand_id_cols + ["embedding"] + ([c_ex] if c_ex else []) + ([probes[1]] if probes else [])))
    queries = queries.select(*qcols)
    cand = candidates.select(*ccols)
    n_queries = queries.count()

    def dtype(df, c):
        return df.schema[c].dataType.simpleString()

    out_fields = [f"{c} {dtype(queries, c)}" for c in query_id_cols] + ["score double"]
    out_fields += [f"{c} {dtype(cand, c)}" for c in cand_id_cols]
    out_schema = ", ".join(out_fields)
    empty = spark.createDataFrame(
        [], ", ".join([f"{c} {dtype(queries, c)}" for c in query_id_cols] + ["rank int"]
                      + [f"{c} {dtype(cand, c)}" for c in cand_id_cols] + ["score double"])
    )
    if n_queries == 0:
        return empty
    n_blocks = max(1, math.ceil(n_queries / block_rows))
    parts = []
    for b in range(n_blocks):
        qb = queries
        if n_blocks > 1:
            qb = qb.where(F.pmod(F.xxhash64(*query_id_cols), F.lit(n_blocks)) == b)
        pdf = qb.toPandas()
        if pdf.empty:
            continue
        block = {
            "ids": {c: pdf[c].to_numpy() for c in query_id_cols},
            "vectors": np.stack([np.asarray(v, dtype=np.float64) for v in pdf["embedding"]]),
            "k": pdf[k_col].to_numpy(dtype=np.int64),
        }
        if q_ex:
            block["exclude"] = pdf[q_ex].to_numpy()
        if probes:
            asked = pdf[probes[0]].reset_index(drop=True).explode().dropna()
            block["asking"] = {int(number): rows.index.to_numpy() for number, rows in asked.groupby(asked.astype(int))}
        bc = spark.sparkContext.broadcast(block)
        parts.append(cand.mapInPandas(_partial_topk_fn(bc, cand_id_cols, query_id_cols, c_ex, probes[1] if probes else None), out_schema))
    if not parts:
        return empty
    hits = parts[0]
    for p in parts[1:]:
        hits = hits.unionByName(p)
    w = Window.partitionBy(*query_id_cols).orderBy(F.desc("score"), *[F.asc(c) for c in cand_id_cols])
    ks = queries.select(*query_id_cols, F.col(k_col).alias("_k"))
    ranked = hits.withColumn("rank", F.row_number().over(w).cast("int"))
    ranked = ranked.join(F.broadcast(ks) if n_queries <= block_rows else ks, query_id_cols)
    return ranked.where(F.col("rank") <= F.col("_k")).select(*query_id_cols, "rank", *cand_id_cols, "score")


# --- searches and graphs -------------------------------------------------------------------

def encoded_requests(requests: DataFrame, dim: int = DEFAULT_DIM, default_k: int = 10) -> DataFrame:
    """Requests with a non-zero query vector, encoded like the chunks, with their k."""
    has_tokens = F.size(token_buckets("query_text", dim)) > 0
    return requests.where(has_tokens).select(
        "request_id",
        hashed_embedding("query_text", dim).alias("embedding"),
        F.coalesce(F.col("k"), F.lit(default_k)).alias("k"),
    )


def text_similarity_search(spark: SparkSession, requests: DataFrame, index: DataFrame, dim: int = DEFAULT_DIM) -> DataFrame:
    q = encoded_requests(requests, dim)
    return exact_topk(spark, q, index.select("doc_id", "chunk_id", "embedding"), ["request_id"], ["doc_id", "chunk_id"])


def nonzero(df: DataFrame) -> DataFrame:
    return df.where(F.exists("embedding", lambda x: x != 0))


def _block_topk_fn(id_cols: list[str], exclude: str, k: int):
    """mapInArrow body: the best ``k`` vectors per vector of each block, from all blocks that it is paired with in a row."""
    neighbours = [f"neighbour_{n}" for n in id_cols]
    in_order = [("_row", "ascending"), ("score", "descending"), *((n, "ascending") for n in neighbours)]

    def matrix(block: pa.StructArray) -> np.ndarray:
        return block.field("embedding").flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(block), -1)

    def reaching(scores: np.ndarray, floor: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(row, col) of all scores that can be among the best ``k``, given the least that counts in each row."""
        near = scores >= floor[:, None]
        return np.nonzero(near) if np.count_nonzero(near) <= k * len(scores) else _slab_topk(scores, k)

    def run(batches):
        number = best = None
        for batch in batches:
            for block, left, right in zip(*(batch.column(c) for c in ("_block", "_queries", "_candidates"))):
                if block != number:
                    if best is not None:
                        yield from best.to_batches()
                    number, queries, best = block, left.values, None
                    asking, floor = matrix(queries), np.full(len(queries), np.finfo(np.float64).min)
                candidates = right.values
                scores = asking @ matrix(candidates).T
                both = pa.concat_arrays([queries.field(exclude), candidates.field(exclude)])
                codes = both.dictionary_encode().indices.fill_null(-1).to_numpy(zero_copy_only=False)
                scores[codes[: len(queries), None] == codes[None, len(queries) :]] = -np.inf
                q, c = reaching(scores, floor)
                columns = [pa.array(np.full(len(q), number.as_py())), pa.array(q), pa.array(scores[q, c])]
                columns += [queries.field(n).take(pa.array(q)) for n in id_cols]
                columns += [candidates.field(n).take(pa.array(c)) for n in id_cols]
                found = pa.table(columns, ["_block", "_row", "score", *id_cols, *neighbours])
                best = (found if best is None else pa.concat_tables([best, found])).sort_by(in_order)
                rows = best["_row"].to_numpy()
                place = np.arange(len(rows)) - np.searchsorted(rows, rows)
                best = best.filter(pa.array(place < k)).combine_chunks()
                full = np.flatnonzero(place == k - 1)
                floor[rows[full]] = best["score"].to_numpy()[np.searchsorted(best["_row"].to_numpy(), rows[full]) + k - 1]
        if best is not None:
            yield from best.to_batches()

    return run


def knn_graph(vecs: DataFrame, id_cols: list[str], exclude: str, k: int, block_rows: int = GRAPH_BLOCK_ROWS) -> DataFrame:
    """The ``k`` best other vectors by inner product for every row of ``vecs`` (``id_cols``, ``embedding``).

    Pairs with equal ``exclude`` columns are left out. Ties go to the smaller candidate ids. Output:
    the ids, rank (1-based), the neighbour's ids with the prefix ``neighbour_``, and score.
    """
    shared_dir(vecs.sparkSession)
    vecs = vecs.select(*id_cols, "embedding").checkpoint()
    n_blocks = max(1, math.ceil(vecs.count() / block_rows))
    # Dealt by row number, so rows that repeat an id do not gather in one block.
    number = F.pmod(F.xxhash64(F.monotonically_increasing_id()), F.lit(n_blocks)).alias("_block")
    blocks = (
        vecs.select(number, F.struct(*id_cols, "embedding").alias("_vector"))
        .groupBy("_block")
        .agg(F.array_sort(F.collect_list("_vector")).alias("_queries"))
        .checkpoint()
    )
    # The hint has executors read the pairs from the stored blocks; neither side is broadcast or shuffled. A task
    # meets all candidates of one partition and passes on the best of them alone.
    candidates = blocks.select(F.col("_queries").alias("_candidates")).coalesce(math.ceil(n_blocks / BLOCKS_AT_ONCE))
    pairs = blocks.hint("shuffle_replicate_nl").crossJoin(candidates)
    kind = {c: vecs.schema[c].dataType.simpleString() for c in id_cols}
    schema = ", ".join(
        ["_block bigint", "_row bigint", "score double", *(f"{c} {t}" for c, t in kind.items()), *(f"neighbour_{c} {t}" for c, t in kind.items())]
    )
    hits = pairs.mapInArrow(_block_topk_fn(id_cols, exclude, k), schema)
    neighbour = [f"neighbour_{c}" for c in id_cols]
    w = Window.partitionBy("_block", "_row").orderBy(F.desc("score"), *neighbour)
    ranked = hits.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= k)
    return ranked.select(*id_cols, "rank", *neighbour, "score")


def narrative_knn_graph(spark: SparkSession, index: DataFrame, k: int = 5) -> DataFrame:
    """Top-k chunks of other documents for every chunk with a non-zero vector."""
    vecs = nonzero(index.select("doc_id", "chunk_id", "embedding"))
    return knn_graph(vecs, ["doc_id", "chunk_id"], "doc_id", k)


def usable_vectors(embeddings: DataFrame) -> DataFrame:
    """Vectors that are non-null, hold no null or NaN, and have the most common length."""
    clean = embeddings.where(
        F.col("embedding").isNotNull()
        & F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x))
    )
    lengths = clean.groupBy(F.size("embedding").alias("n")).agg(F.count(F.lit(1)).alias("c"))
    mode = lengths.orderBy(F.desc("c"), F.desc("n")).limit(1)
    return clean.join(F.broadcast(mode.select("n")), F.size("embedding") == F.col("n"), "left_semi")


def embedding_knn_graph(spark: SparkSession, embeddings: DataFrame, k: int = 10) -> DataFrame:
    vecs = usable_vectors(embeddings).select("vec_id", F.col("embedding").cast("array<double>").alias("embedding"))
    return knn_graph(vecs, ["vec_id"], "vec_id", k).withColumnRenamed("neighbour_vec_id", "neighbour_id")

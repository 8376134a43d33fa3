"""Exact search for the vectors with the highest inner products, by MaxScore.

Every dimension is a term, and a vector's value there its weight.  Vectors are
dealt to shards and queries to blocks; each pair of them is one task of bounded
size.  Within a shard the largest and smallest weight of a term bound what it
can add to the score of a query.  Terms are taken in the order of these bounds:

1. The first terms are scored for all vectors.  The best ones by these alone are
   scored in full, which gives a score that the results have to reach.
2. Terms are essential up to the point from which the rest cannot lift a vector
   to that score by themselves.  Essential terms are scored for all vectors.
3. The other terms are looked up for vectors that can still compete, a few terms
   at a time, and vectors that fall behind are left out.

The best of each shard are merged at the end.  Scores are integers, so no result
depends on the order of sums.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SHARD = 16_384  # vectors of one task
BLOCK = 2_048  # queries of one task
PAIRS = 500_000  # scores that are kept at once
STEP = 8  # terms that are looked up between two comparisons
EXACT = 2 ** 53  # integers up to here are exact as doubles


def competitors(queries: np.ndarray, own: np.ndarray, postings: np.ndarray, ids: np.ndarray, k: int
                ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Query number, vector number and score of all pairs that may be among the ``k`` best of a query.

    ``postings`` has the weights of all vectors, a row for each term.  A vector
    with a query's own id is none of its results.
    """
    n_terms, n = postings.shape
    high, low = (queries * f(postings, axis=1) for f in (np.max, np.min))
    most, least = np.maximum(high, low), np.minimum(high, low)
    order = np.argsort((least - most).sum(axis=0).astype(float), kind="stable")
    queries, postings = queries[:, order], postings[order]
    ahead = np.zeros((len(queries), n_terms + 1), most.dtype)  # the most that the terms from each on can add
    ahead[:, :-1] = np.cumsum(most[:, order][:, ::-1], axis=1)[:, ::-1]
    behind = np.zeros_like(ahead)  # the least that the terms before each have added
    behind[:, 1:] = np.cumsum(least[:, order], axis=1)

    first = min(n_terms, max(STEP, n_terms // 4))
    partial = queries[:, :first] @ postings[:first]
    if n > k:
        best = np.argpartition(partial.astype(float), n - k - 1, axis=1)[:, n - k - 1:]  # one more: it may be the query
        scores = np.einsum("qd,dqv->qv", queries, postings[:, best])
        scores = np.where(ids[best] == own[:, None], behind[:, -1:], scores)
        needed = np.sort(scores, axis=1)[:, -k]
    else:
        needed = behind[:, -1]
    alone = behind + ahead  # the most of a vector that has the least of all terms before
    essential = first + int(np.argmax((alone[:, first:] < needed[:, None]).all(axis=0)))
    if not (alone[:, essential] < needed).all():
        essential = n_terms
    partial += queries[:, first:essential] @ postings[first:essential]

    q, v = np.nonzero((partial + ahead[:, essential, None] >= needed[:, None]) & (ids != own[:, None]))
    scores = partial[q, v]
    for at in range(essential, n_terms, STEP):
        terms = slice(at, at + STEP)
        scores = scores + (queries[q, terms] * postings[terms, v].T).sum(axis=1)
        keep = scores + ahead[q, min(at + STEP, n_terms)] >= needed[q]
        q, v, scores = q[keep], v[keep], scores[keep]
    return q, v, scores


def search_shard(queries: pa.Table, vectors: pa.Table, k: int, scale: int) -> pa.Table:
    """The ``k`` best vectors of a shard for each query: ``query_id, vec_id, score``."""
    found = [(np.zeros(0, np.int64),) * 3]
    if queries.num_rows and vectors.num_rows:
        own, ids = queries["id"].to_numpy(), vectors["id"].to_numpy()
        wanted, held = weights(queries, scale), weights(vectors, scale)
        if wanted.shape[1] * np.abs(wanted).max(initial=0) * np.abs(held).max(initial=0) >= EXACT:
            wanted, held = (np.array([[int(x) for x in row] for row in m], object).reshape(m.shape) for m in (wanted, held))
        postings = np.ascontiguousarray(held.T)
        size = max(1, PAIRS // len(ids))
        for start in range(0, len(own), size):
            block = slice(start, start + size)
            q, v, scores = competitors(wanted[block], own[block], postings, ids, k)
            order = np.argsort(ids[v], kind="stable")
            order = order[np.argsort(-scores[order], kind="stable")]
            order = order[np.argsort(q[order], kind="stable")]
            q = q[order]
            rank = np.arange(len(q)) - np.searchsorted(q, q)
            order = order[rank < k]
            found.append((own[block][q[rank < k]], ids[v[order]], scores[order].astype(np.int64)))
    return pa.table([pa.array(np.concatenate(c)) for c in zip(*found, strict=True)], names=["query_id", "vec_id", "score"])


def weights(rows: pa.Table, scale: int) -> np.ndarray:
    """Matrix of the scaled vectors, which all have the same length."""
    return np.floor(rows["vector"].combine_chunks().flatten().to_numpy() * scale).reshape(rows.num_rows, -1)


def whole_vectors(rows: DataFrame, id_column: str, vector_column: str) -> DataFrame:
    """Distinct ``id, vector`` of the rows that have an id and a vector of finite numbers."""
    vector = F.col(vector_column).cast("array<double>")
    usable = F.col(id_column).isNotNull() & (F.size(vector) > 0) & F.forall(vector, lambda x: F.abs(x) < F.lit(math.inf))
    return (rows.where(F.coalesce(usable, F.lit(False)))  # NaN is above every number
            .select(F.col(id_column).cast("long").alias("id"), vector.alias("vector")).distinct())


def best_matches(vectors: DataFrame, queries: DataFrame, k: int = 5, scale: int = 256, id_column: str = "vec_id",
                 vector_column: str = "embedding", shard_rows: int = SHARD, block_rows: int = BLOCK) -> DataFrame:
    """The ``k`` vectors with the highest inner product for each query, all of them compared.

    Components x count as the integers ``floor(scale * x)``.  One row per result:
    ``query_id, rank`` (from 1), ``vec_id, score``; equal scores are ranked by
    the smaller id.  A query is never its own result, and has fewer results if
    there are fewer others.  Vectors (and queries) that are null or empty, hold
    a null, NaN or infinite component, or have a null id take no part; those of
    different lengths are not compared.  Rows equal in id and vector count once;
    an id with several vectors may be found, and searches, with each of them.
    Scores must fit 64 bits.
    """
    # a count of rows reads no column; it only sets how the work is dealt
    shards = max(1, -(-vectors.count() // shard_rows))
    blocks = max(1, -(-queries.count() // block_rows))

    def dealt(rows: DataFrame, own: str, parts: int, other: str, others: int) -> DataFrame:
        """Rows by a part of their own, once for each part of the other side."""
        return whole_vectors(rows, id_column, vector_column).select(
            "id", "vector", F.size("vector").alias("length"), F.pmod(F.xxhash64("id", "vector"), F.lit(parts)).alias(own),
            F.explode(F.expr(f"sequence(0L, {others - 1}L)")).alias(other))

    key = ("length", "shard", "block")
    held = dealt(vectors, "shard", shards, "block", blocks).groupBy(*key)
    wanted = dealt(queries, "block", blocks, "shard", shards).groupBy(*key)
    found = wanted.cogroup(held).applyInArrow(lambda q, v: search_shard(q, v, k, scale),
                                              "query_id long, vec_id long, score long")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.select("query_id", F.row_number().over(best).alias("rank"), "vec_id", "score").where(F.col("rank") <= k)

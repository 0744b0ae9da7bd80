"""Exact top-k search by inner product, one term of the query at a time."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

CANDIDATES_PER_BLOCK = 16_384
QUERIES_PER_BLOCK = 4_096


def whole_weights(vector: Column, scale: int = 256) -> Column:
    """Vector components as whole numbers, ``floor(scale * x)``; null for an unusable vector."""
    usable = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.when(usable, F.transform(vector, lambda x: F.floor(x.cast("double") * scale).cast("long")))


def _sparse(vectors: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, term and weight of every component that isn't zero."""
    vectors = pa.concat_arrays(vectors.chunks) if vectors.num_chunks else pa.array([], pa.list_(pa.int64()))
    sizes = np.diff(vectors.offsets.to_numpy())
    weights = vectors.flatten().to_numpy(zero_copy_only=False)
    rows = np.repeat(np.arange(len(sizes)), sizes)
    terms = np.arange(len(weights)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    held = weights != 0
    return rows[held], terms[held], weights[held]


def search_block(queries: pa.Table, candidates: pa.Table, k: int) -> pa.Table:
    """The k best candidates of one block for each query of one block.

    Every non-zero term of a query adds its weighted posting list to a dense array with one
    score per candidate. The k-th best score is found by partition selection, and all ties
    with it are kept until they are ordered by id.
    """
    candidates = candidates.sort_by("vec_id")
    ids = candidates["vec_id"].to_numpy()
    rows, terms, weights = _sparse(candidates["weights"])
    order = np.argsort(terms, kind="stable")
    rows, weights = rows[order], weights[order]
    cuts = np.searchsorted(terms[order], np.arange(terms.max(initial=-1) + 2))
    q_rows, q_terms, q_weights = _sparse(queries["weights"])
    q_cuts = np.searchsorted(q_rows, np.arange(queries.num_rows + 1))
    found: list[tuple[np.ndarray, ...]] = []
    for i, query_id in enumerate(queries["vec_id"].to_numpy()):
        scores = np.zeros(len(ids), np.int64)
        for term, weight in zip(q_terms[q_cuts[i] : q_cuts[i + 1]], q_weights[q_cuts[i] : q_cuts[i + 1]], strict=True):
            if term < len(cuts) - 1:
                posting = slice(cuts[term], cuts[term + 1])
                scores[rows[posting]] += weight * weights[posting]
        others = np.flatnonzero(ids != query_id)
        if len(others) > k:
            least = np.partition(scores[others], len(others) - k)[len(others) - k]
            others = others[scores[others] >= least]
            others = others[np.argsort(-scores[others], kind="stable")[:k]]
        found.append((np.full(len(others), query_id), ids[others], scores[others]))
    columns = [np.concatenate(x) for x in zip(*found, strict=True)] if found else [np.zeros(0, np.int64)] * 3
    return pa.table([pa.array(c, pa.int64()) for c in columns], names=["query_id", "vec_id", "score"])


def top_k(vectors: DataFrame, is_query: Column, k: int = 5) -> DataFrame:
    """Each query's k best other rows by inner product: ``query_id, rank, vec_id, score``.

    ``vectors`` holds ``vec_id`` and ``weights`` (whole numbers; a shorter vector counts as
    padded with zeros). Equal scores rank by smaller ``vec_id``. Rows with null ``weights``
    take no part; a row repeated with the same id and weights counts once.

    Queries and candidates are cut into blocks of bounded size by a hash of their ids, and one
    task scores one block of each, so memory stays the same however many rows there are.
    """
    usable = vectors.where("weights IS NOT NULL").select("vec_id", "weights").dropDuplicates()
    queries = usable.where(is_query)
    n_rows, n_queries = usable.count(), queries.count()
    blocks = max(1, -(-n_rows // CANDIDATES_PER_BLOCK))
    query_blocks = max(1, -(-n_queries // QUERIES_PER_BLOCK))

    def dealt(df: DataFrame, own: str, own_blocks: int, other: str, other_blocks: int) -> DataFrame:
        """Rows in their own block, once for each block of the other side."""
        return df.withColumn(own, F.pmod(F.xxhash64("vec_id"), F.lit(own_blocks))).withColumn(
            other, F.explode(F.sequence(F.lit(0).cast("long"), F.lit(other_blocks - 1).cast("long")))
        )

    cell = ["query_block", "block"]
    best = (
        dealt(queries, "query_block", query_blocks, "block", blocks)
        .groupBy(*cell)
        .cogroup(dealt(usable, "block", blocks, "query_block", query_blocks).groupBy(*cell))
        .applyInArrow(lambda q, c: search_block(q, c, k), "query_id long, vec_id long, score long")
    )
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")

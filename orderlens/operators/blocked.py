"""Exact top-k by dot product between two sets of dense vectors, in bounded blocks.

Scoring every query against every candidate is inherent to an exact top-k, but the pairs
need never exist as rows. Queries are cut into blocks of ``query_block`` rows and candidates
into chunks of ``candidate_block`` rows. Each (block, chunk) task multiplies two small
matrices with NumPy and keeps each query's best ``k``; a final ranked filter merges the
chunks. Memory per task is bounded by the block sizes whatever the data size or skew.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.operators.ranking import top_n_per_group


def blocked_top_k(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    query_block: int = 2048,
    candidate_block: int = 4096,
    exclude_self: bool = True,
    min_score: float = 0.0,
    squared_cosine: bool = False,
) -> DataFrame:
    """Top ``k`` candidates per query by dot product, ties by candidate id ascending.

    With ``squared_cosine`` the score is the squared dot product over the candidate's squared
    length. That ranks as the cosine does, and for vectors of whole numbers equal cosines give
    equal scores, so ties are exact.

    ``queries`` and ``candidates`` have columns ``id`` (string) and ``vec`` (array<double>,
    equal lengths). Only scores strictly above ``min_score`` are kept. Returns
    ``query_id, candidate_id, rank, score``.
    """
    q, q_blocks = _with_block(queries, "id", query_block, "_qb")
    c, c_blocks = _with_block(candidates, "id", candidate_block, "_cb")
    # Every query block meets every candidate chunk: each row is copied once per block of
    # the other side, so copies grow with data size divided by the block size.
    q_rep = q.withColumn("_cb", F.explode(F.sequence(F.lit(0), F.lit(c_blocks - 1)))).select(
        "_qb", "_cb", F.col("id").alias("qid"), F.col("vec").alias("qvec")
    )
    c_rep = c.withColumn("_qb", F.explode(F.sequence(F.lit(0), F.lit(q_blocks - 1)))).select(
        "_qb", "_cb", F.col("id").alias("cid"), F.col("vec").alias("cvec")
    )

    def score(key, qpdf: pd.DataFrame, cpdf: pd.DataFrame) -> pd.DataFrame:
        return _score_block(qpdf, cpdf, k, exclude_self, min_score, squared_cosine)

    partial = q_rep.groupBy("_qb", "_cb").cogroup(c_rep.groupBy("_qb", "_cb")).applyInPandas(
        score, "query_id string, candidate_id string, score double"
    )
    return top_n_per_group(
        partial, ["query_id"], [F.col("score").desc(), F.col("candidate_id").asc()], k
    ).select("query_id", "candidate_id", F.col("rank").cast("int").alias("rank"), "score")


def _with_block(df: DataFrame, id_col: str, block: int, name: str) -> tuple[DataFrame, int]:
    """Assign rows to about ``count / block`` blocks by a stable hash of their id."""
    blocks = max(1, -(-df.count() // block))
    return df.withColumn(name, F.pmod(F.xxhash64(F.col(id_col)), F.lit(blocks)).cast("int")), blocks


def _score_block(
    qpdf: pd.DataFrame, cpdf: pd.DataFrame, k: int, exclude_self: bool, min_score: float, squared_cosine: bool
) -> pd.DataFrame:
    empty = pd.DataFrame({"query_id": [], "candidate_id": [], "score": []})
    if qpdf.empty or cpdf.empty:
        return empty
    qm = np.vstack(qpdf["qvec"].to_numpy()).astype(np.float64)
    cm = np.vstack(cpdf["cvec"].to_numpy()).astype(np.float64)
    qids = qpdf["qid"].to_numpy()
    cids = cpdf["cid"].to_numpy()
    # Sort candidates by id so that a stable sort on score breaks ties by id ascending.
    order = np.argsort(cids, kind="stable")
    cm, cids = cm[order], cids[order]
    scores = qm @ cm.T
    if squared_cosine:
        scores = scores**2 / np.maximum((cm**2).sum(axis=1), 1.0)
    if exclude_self:
        scores[qids[:, None] == cids[None, :]] = -np.inf
    out_q, out_c, out_s = [], [], []
    for i in range(scores.shape[0]):
        row = scores[i]
        keep = np.flatnonzero(row > min_score)
        if keep.size == 0:
            continue
        best = keep[np.argsort(-row[keep], kind="stable")[:k]]
        out_q.append(np.repeat(qids[i], best.size))
        out_c.append(cids[best])
        out_s.append(row[best])
    if not out_q:
        return empty
    return pd.DataFrame(
        {"query_id": np.concatenate(out_q), "candidate_id": np.concatenate(out_c), "score": np.concatenate(out_s)}
    )

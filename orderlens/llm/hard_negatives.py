"""Hard negatives: rows of other labels that score close to, but clearly below, a true match.

Rows are dealt into blocks of bounded size. Each block is packed into R-trees, one per label, by
sort-tile-recursive packing. A box's bounds per coordinate give an interval for the inner product of
an anchor with every row inside. A best-first queue opens the boxes in the order of their upper
bounds and skips those outside the wanted scores or strictly below the k-th score found so far.
"""

from __future__ import annotations

import heapq
from itertools import count
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

ROWS_PER_BLOCK = 16_384
ANCHORS_PER_BLOCK = 4_096
LEAF_ROWS = 256
FANOUT = 16


class Box(NamedTuple):
    """A node: its rows' range in packed order, their smallest and largest coordinates, its child boxes."""

    start: int
    stop: int
    low: np.ndarray
    high: np.ndarray
    children: list[Box]


def _packed_order(vectors: np.ndarray, rows: np.ndarray, coordinates: np.ndarray) -> np.ndarray:
    """Sort-tile-recursive order: slabs along the first coordinate, each tiled along the others."""
    pages = -(-len(rows) // LEAF_ROWS)
    if pages <= 1 or not len(coordinates):
        return rows
    slabs = int(np.ceil(pages ** (1 / len(coordinates)) - 1e-9))
    size = -(-pages // slabs) * LEAF_ROWS
    rows = rows[np.argsort(vectors[rows, coordinates[0]], kind="stable")]
    return np.concatenate([_packed_order(vectors, rows[i : i + size], coordinates[1:]) for i in range(0, len(rows), size)])


class LabelTrees:
    """Packed R-trees over the rows of one block, one tree per label."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray):
        order, self.roots = [], {}
        widest = np.argsort(-np.ptp(vectors, axis=0), kind="stable") if len(ids) else np.zeros(0, int)
        start = 0
        for label in np.unique(labels).tolist():
            rows = _packed_order(vectors, np.flatnonzero(labels == label), widest)
            order.append(rows)
            self.roots[label] = self._tree(vectors[rows], start)
            start += len(rows)
        order = np.concatenate(order) if order else np.zeros(0, int)
        self.ids, self.vectors = ids[order], vectors[order]

    @staticmethod
    def _tree(vectors: np.ndarray, start: int) -> Box:
        level = []
        for i in range(0, len(vectors), LEAF_ROWS):
            leaf = vectors[i : i + LEAF_ROWS]
            level.append(Box(start + i, start + i + len(leaf), leaf.min(axis=0), leaf.max(axis=0), []))
        while len(level) > 1:
            groups = [level[i : i + FANOUT] for i in range(0, len(level), FANOUT)]
            level = [
                Box(g[0].start, g[-1].stop, np.min([b.low for b in g], axis=0), np.max([b.high for b in g], axis=0), g)
                for g in groups
            ]
        return level[0]

    def search(
        self, anchor_id: int, anchor: np.ndarray, roots: list[Box], k: int, windows: list[tuple[int, int]] | None = None
    ) -> list[list[tuple[int, int]]]:
        """The k best ``(score, id)`` under ``roots`` for each window of scores, ties by smaller id.

        Boxes are opened once for all windows; without windows every score counts.
        """
        limits = windows or [(-np.inf, np.inf)]
        best: list[tuple[np.ndarray, np.ndarray]] = [(np.zeros(0, anchor.dtype), np.zeros(0, np.int64)) for _ in limits]
        floors = [low for low, _ in limits]  # a box below a window's k-th score has nothing for it
        queue, turn = [], count()

        def offer(boxes: list[Box]) -> None:
            bounds = np.stack([np.stack([b.low for b in boxes]), np.stack([b.high for b in boxes])]) * anchor
            lowest, highest = bounds.min(axis=0).sum(axis=1), bounds.max(axis=0).sum(axis=1)
            for box, least, most in zip(boxes, lowest.tolist(), highest.tolist(), strict=True):
                reach = [min(most, high) for floor, (_, high) in zip(floors, limits, strict=True) if floor <= most and least <= high]
                if reach:
                    heapq.heappush(queue, (-max(reach), next(turn), least, most, box))

        if roots:
            offer(roots)
        while queue:
            _, _, least, most, box = heapq.heappop(queue)
            useful = [i for i, (_, high) in enumerate(limits) if floors[i] <= most and least <= high]
            if not useful:
                continue
            if box.children:
                offer(box.children)
                continue
            scores, ids = self.vectors[box.start : box.stop] @ anchor, self.ids[box.start : box.stop]
            for i in useful:
                fits = (scores >= floors[i]) & (scores <= limits[i][1]) & (ids != anchor_id)
                if not fits.any():
                    continue
                held_scores = np.concatenate([best[i][0], scores[fits]])
                held_ids = np.concatenate([best[i][1], ids[fits]])
                order = np.lexsort([held_ids, -held_scores])[:k]
                best[i] = held_scores[order], held_ids[order]
                if len(order) == k:
                    floors[i] = max(floors[i], held_scores[order[-1]])
        return [list(zip(scores.tolist(), ids.tolist(), strict=True)) for scores, ids in best]


def _matrix(table: pa.Table) -> np.ndarray:
    rows = table["weights"].to_pylist()
    wide = np.zeros((len(rows), max(map(len, rows), default=0)), np.int64)
    for i, row in enumerate(rows):
        wide[i, : len(row)] = row
    return wide


def _aligned(anchors: pa.Table, rows: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Both sides' vectors, padded with zeros to one width; as floats where those hold every score exactly."""
    a, r = _matrix(anchors), _matrix(rows)
    width = max(a.shape[1], r.shape[1])
    a, r = (np.pad(x, ((0, 0), (0, width - x.shape[1]))) for x in (a, r))
    largest = float(np.abs(a).max(initial=0)) * float(np.abs(r).max(initial=0)) * max(1, width)
    return (a.astype(float), r.astype(float)) if largest < 2**53 else (a, r)


def _long_table(rows: list[tuple], names: list[str]) -> pa.Table:
    columns = zip(*rows, strict=True) if rows else [[] for _ in names]
    return pa.table([pa.array([int(x) for x in c], pa.int64()) for c in columns], names=names)


def positives_in_block(anchors: pa.Table, rows: pa.Table, k: int) -> pa.Table:
    """The k best rows of each anchor's own label in one block."""
    wanted, vectors = _aligned(anchors, rows)
    trees = LabelTrees(rows["vec_id"].to_numpy(), rows["label"].to_numpy(), vectors)
    found = []
    for anchor, label, vector in zip(anchors["vec_id"].to_pylist(), anchors["label"].to_pylist(), wanted, strict=True):
        own = [trees.roots[label]] if label in trees.roots else []
        found += [(anchor, vec_id, score) for score, vec_id in trees.search(anchor, vector, own, k)[0]]
    return _long_table(found, ["anchor_id", "positive_id", "positive_score"])


def negatives_in_block(anchors: pa.Table, rows: pa.Table, k: int, low: int, high: int) -> pa.Table:
    """For each positive of each anchor, the k best rows of other labels within its window in one block."""
    wanted, vectors = _aligned(anchors, rows)
    trees = LabelTrees(rows["vec_id"].to_numpy(), rows["label"].to_numpy(), vectors)
    found = []
    columns = (anchors[c].to_pylist() for c in ("vec_id", "label", "positives"))
    for anchor, label, positives, vector in zip(*columns, wanted, strict=True):
        others = [root for name, root in trees.roots.items() if name != label]
        # Whole scores s with low * p <= 100 * s <= high * p.
        windows = [(-(-low * p["positive_score"] // 100), high * p["positive_score"] // 100) for p in positives]
        for p, best in zip(positives, trees.search(anchor, vector, others, k, windows), strict=True):
            found += [(anchor, p["positive_id"], vec_id, p["positive_score"], score) for score, vec_id in best]
    return _long_table(found, ["anchor_id", "positive_id", "negative_id", "positive_score", "negative_score"])


def _best(df: DataFrame, keys: list[str], score: str, tie: str, k: int) -> DataFrame:
    order = Window.partitionBy(*keys).orderBy(F.desc(score), tie)
    return df.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def mine_hard_negatives(
    vectors: DataFrame,
    is_anchor: Column,
    positives: int = 5,
    negatives: int = 10,
    low_percent: int = 30,
    high_percent: int = 90,
) -> DataFrame:
    """Rows of other labels that score within a window below each anchor's best matches.

    ``vectors`` holds ``vec_id``, ``label`` and ``weights`` (whole numbers; a shorter vector counts as
    padded with zeros). An anchor's positives are its best other rows of the same label by inner
    product. For each of them the result holds the best rows of other labels whose score is from
    ``low_percent`` to ``high_percent`` of the positive's: ``anchor_id, positive_id, rank, negative_id,
    positive_score, negative_score``. Equal scores rank by smaller id. Rows with a null label or null
    weights take no part; a row repeated in all three columns counts once. An anchor without another
    row of its label, or with no row in a window, has no result for it. Scores must fit a long.
    """
    usable = vectors.where("label IS NOT NULL AND weights IS NOT NULL").select("vec_id", F.col("label").cast("long"), "weights")
    blocks = max(1, -(-usable.count() // ROWS_PER_BLOCK))
    anchor_blocks = max(1, -(-usable.where(is_anchor).count() // ANCHORS_PER_BLOCK))
    usable = usable.dropDuplicates()
    anchors = usable.where(is_anchor)

    def dealt(df: DataFrame, own: str, own_blocks: int, other: str, other_blocks: int) -> DataFrame:
        """Rows in their own block, once for each block of the other side."""
        return df.select(
            *(F.col(c).alias(c) for c in df.columns),  # new columns, so that both sides can come from one table
            F.pmod(F.xxhash64("vec_id"), F.lit(own_blocks)).alias(own),
            F.explode(F.sequence(F.lit(0).cast("long"), F.lit(other_blocks - 1).cast("long"))).alias(other),
        )

    def in_cells(own: DataFrame, search, schema: str) -> DataFrame:
        """Apply ``search`` to each pair of an anchor block and a row block."""
        cell = ["anchor_block", "block"]
        rows = dealt(usable, "block", blocks, "anchor_block", anchor_blocks).groupBy(*cell)
        return dealt(own, "anchor_block", anchor_blocks, "block", blocks).groupBy(*cell).cogroup(rows).applyInArrow(search, schema)

    same = in_cells(
        anchors, lambda a, r: positives_in_block(a, r, positives), "anchor_id long, positive_id long, positive_score long"
    )
    chosen = _best(same, ["anchor_id"], "positive_score", "positive_id", positives)
    lists = chosen.groupBy(F.col("anchor_id").alias("vec_id")).agg(
        F.collect_list(F.struct("positive_id", "positive_score")).alias("positives")
    )
    other = in_cells(
        anchors.join(lists, "vec_id"),
        lambda a, r: negatives_in_block(a, r, negatives, low_percent, high_percent),
        "anchor_id long, positive_id long, negative_id long, positive_score long, negative_score long",
    )
    ranked = _best(other, ["anchor_id", "positive_id"], "negative_score", "negative_id", negatives)
    return ranked.select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")

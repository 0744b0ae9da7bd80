"""Text quality by a generalised additive model with pairwise interactions.

Every feature is cut into bins. Boosting visits the features in turn, fits a tree of a few
leaves to the current gradient over one feature's bins, and adds a small part of it to that
feature's lookup table. The strongest pairs of features then get two-dimensional tables in the
same way. A score is a sum of table entries, so rows are scored by vectorised additions.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.llm.text_batches import byte_view, text_slices
from orderlens.sources.storage import ensure_checkpoint_dir

TRAINING_ROWS = 40_000
FEATURES = [
    "log_bytes", "upper_share", "symbol_share", "digit_share", "bar_share", "exclamation_share",
    "stop_share", "comma_share", "line_share", "bytes_per_word", "doubled_symbols", "wide_share",
    "worst_symbol_share", "worst_upper_share",
]


def text_features(texts: pa.Array, parts: int = 8) -> np.ndarray:
    """One row of ``FEATURES`` per text, from its bytes. An empty text has zeros.

    The ``worst_`` features are those of the worst of eight equal parts of the text, so junk
    that fills only part of a document shows.
    """
    data, offsets = byte_view(texts)
    begins, sizes = offsets[:-1], np.diff(offsets)
    code = np.arange(256)
    letter = ((code | 32) >= 97) & ((code | 32) <= 122)
    upper, digit, wide = letter & (code < 97), (code >= 48) & (code <= 57), code >= 128
    space = (code == 32) | ((code >= 9) & (code <= 13))
    prose = np.isin(code, list(b".,;:'\"-()"))
    symbol = ~(letter | digit | wide | space | prose)

    def running(flags: np.ndarray) -> np.ndarray:
        return np.concatenate([[0], np.cumsum(flags, dtype=np.int64)])

    def count(total: np.ndarray, a: np.ndarray = offsets[:-1], b: np.ndarray = offsets[1:]) -> np.ndarray:
        return total[b] - total[a]

    def share(part: np.ndarray, whole: np.ndarray) -> np.ndarray:
        return part / np.maximum(whole, 1)

    blank = space[data]
    letters, uppers, symbols, blanks = running(letter[data]), running(upper[data]), running(symbol[data]), running(blank)
    word_begins = ~blank
    word_begins[1:] &= blank[:-1]
    n_words = count(running(word_begins))
    visible = sizes - count(blanks)
    doubled = np.zeros(len(data), bool)
    doubled[1:] = (data[1:] == data[:-1]) & symbol[data[1:]]
    worst = np.zeros((2, len(sizes)))
    for i in range(parts):
        a, b = begins + sizes * i // parts, begins + sizes * (i + 1) // parts
        worst[0] = np.maximum(worst[0], share(count(symbols, a, b), b - a))
        worst[1] = np.maximum(worst[1], share(count(uppers, a, b), count(letters, a, b)))

    def one(char: str) -> np.ndarray:
        return count(running(data == ord(char)))

    return np.stack(
        [
            np.log1p(sizes),
            share(count(uppers), count(letters)),
            share(count(symbols), visible),
            share(count(running(digit[data])), visible),
            share(one("|"), n_words),
            share(one("!"), n_words),
            share(one("."), n_words),
            share(one(","), n_words),
            share(one("\n"), n_words),
            share(visible, n_words),
            share(count(running(doubled)), visible),
            share(count(running(wide[data])), visible),
            worst[0],
            worst[1],
        ],
        axis=1,
    )


@dataclass
class AdditiveModel:
    """Lookup tables over binned features; ``score`` adds them up to a probability."""

    max_bins: int = 64
    pair_bins: int = 12
    n_pairs: int = 8
    rounds: int = 150
    pair_rounds: int = 60
    rate: float = 0.15
    edges: list[np.ndarray] = field(default_factory=list)
    pair_edges: list[np.ndarray] = field(default_factory=list)
    tables: list[np.ndarray] = field(default_factory=list)
    pairs: list[tuple[int, int]] = field(default_factory=list)
    pair_tables: list[np.ndarray] = field(default_factory=list)
    base: float = 0.0

    @staticmethod
    def _bins(x: np.ndarray, edges: list[np.ndarray]) -> np.ndarray:
        return np.stack([np.searchsorted(e, x[:, j], side="right") for j, e in enumerate(edges)], axis=1)

    @staticmethod
    def _tree(grad: np.ndarray, hess: np.ndarray, leaves: int = 3) -> np.ndarray:
        """Values of a shallow tree over ordered bins, from sums of gradient and hessian per bin."""

        def gains(g: np.ndarray, h: np.ndarray) -> np.ndarray:
            return g * g / (h + 1.0)

        spans = [(0, len(grad))]
        while len(spans) < leaves:
            best = (1e-9, None, None)
            for a, b in spans:
                g, h = np.cumsum(grad[a:b]), np.cumsum(hess[a:b])
                gain = gains(g[:-1], h[:-1]) + gains(g[-1] - g[:-1], h[-1] - h[:-1]) - gains(g[-1], h[-1])
                if len(gain) and gain.max() > best[0]:
                    best = (gain.max(), (a, b), a + int(gain.argmax()) + 1)
            if best[1] is None:
                break
            a, b = best[1]
            spans.remove((a, b))
            spans += [(a, best[2]), (best[2], b)]
        values = np.zeros(len(grad))
        for a, b in spans:
            values[a:b] = grad[a:b].sum() / (hess[a:b].sum() + 1.0)
        return values

    @staticmethod
    def _quadrants(grad: np.ndarray, hess: np.ndarray) -> tuple[np.ndarray, float]:
        """Values of the best tree with one cut on each of two features, and its gain."""
        g, h = (np.pad(x.cumsum(0).cumsum(1), ((1, 0), (1, 0))) for x in (grad, hess))
        inner = (slice(1, -1), slice(1, -1))
        parts = []
        for s in (g, h):
            low, top, left, whole = s[inner], s[1:-1, -1:], s[-1:, 1:-1], s[-1, -1]
            parts.append(np.stack([low, top - low, left - low, whole - top - left + low]))
        gain = (parts[0] ** 2 / (parts[1] + 1.0)).sum(0)
        i, j = np.unravel_index(int(gain.argmax()), gain.shape)
        value = parts[0][:, i, j] / (parts[1][:, i, j] + 1.0)
        table = np.empty_like(grad)
        table[: i + 1, : j + 1], table[: i + 1, j + 1 :] = value[0], value[1]
        table[i + 1 :, : j + 1], table[i + 1 :, j + 1 :] = value[2], value[3]
        return table, float(gain[i, j] - g[-1, -1] ** 2 / (h[-1, -1] + 1.0))

    def fit(self, x: np.ndarray, y: np.ndarray) -> AdditiveModel:
        """Fit to rows of features and labels 0 or 1. Without both labels every score is the label's share."""

        def cut(n: int) -> list[np.ndarray]:
            return [np.unique(np.quantile(c, np.arange(1, n) / n)) if len(c) else np.zeros(0) for c in x.T]

        self.edges, self.pair_edges = cut(self.max_bins), cut(self.pair_bins)
        self.tables = [np.zeros(len(e) + 1) for e in self.edges]
        share = (y.sum() + 1.0) / (len(y) + 2.0)
        self.base = float(np.log(share / (1 - share)))
        if len(np.unique(y)) < 2:
            return self
        bins, coarse = self._bins(x, self.edges), self._bins(x, self.pair_edges)
        total = np.full(len(y), self.base)

        def slopes() -> tuple[np.ndarray, np.ndarray]:
            p = 1 / (1 + np.exp(-total))
            return y - p, p * (1 - p)

        for _ in range(self.rounds):
            for j, table in enumerate(self.tables):
                grad, hess = (np.bincount(bins[:, j], v, len(table)) for v in slopes())
                step = self.rate * self._tree(grad, hess)
                table += step
                total += step[bins[:, j]]

        def pair_sums(i: int, j: int) -> tuple[np.ndarray, np.ndarray]:
            shape = (len(self.pair_edges[i]) + 1, len(self.pair_edges[j]) + 1)
            flat = coarse[:, i] * shape[1] + coarse[:, j]
            return tuple(np.bincount(flat, v, shape[0] * shape[1]).reshape(shape) for v in slopes())

        usable = [j for j, e in enumerate(self.pair_edges) if len(e)]
        gains = {(i, j): self._quadrants(*pair_sums(i, j))[1] for i, j in itertools.combinations(usable, 2)}
        self.pairs = sorted(gains, key=gains.get, reverse=True)[: self.n_pairs]
        self.pair_tables = [np.zeros((len(self.pair_edges[i]) + 1, len(self.pair_edges[j]) + 1)) for i, j in self.pairs]
        for _ in range(self.pair_rounds):
            for (i, j), table in zip(self.pairs, self.pair_tables, strict=True):
                step = self.rate * self._quadrants(*pair_sums(i, j))[0]
                table += step
                total += step[coarse[:, i], coarse[:, j]]
        return self

    def score(self, x: np.ndarray) -> np.ndarray:
        """Probability of label 1 for each row of features."""
        bins, total = self._bins(x, self.edges), np.full(len(x), self.base)
        for j, table in enumerate(self.tables):
            total += table[bins[:, j]]
        if self.pairs:
            coarse = self._bins(x, self.pair_edges)
            for (i, j), table in zip(self.pairs, self.pair_tables, strict=True):
                total += table[coarse[:, i], coarse[:, j]]
        return 1 / (1 + np.exp(-total))


def feature_table(docs: DataFrame) -> DataFrame:
    """``doc_id`` and the text's features, one row per row of ``docs``; null texts count as empty."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches):
            rows = text_features(part["text"])
            features = pa.ListArray.from_arrays(
                pa.array(np.arange(len(rows) + 1) * len(FEATURES), pa.int32()), pa.array(rows.ravel())
            )
            yield pa.RecordBatch.from_arrays([part["doc_id"], features], names=["doc_id", "features"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, features array<double>")


def score_quality(docs: DataFrame, labels: DataFrame, training_rows: int = TRAINING_ROWS) -> DataFrame:
    """The probability that each document is of good quality: ``doc_id, score``.

    ``labels`` holds ``doc_id`` and ``quality`` (0 or 1; null labels teach nothing). The model
    is fitted on at most ``training_rows`` labelled documents, chosen by a hash of their ids.
    Features are computed once for every whole text and stored; training and scoring read them.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    features = feature_table(docs).checkpoint()
    known = labels.where("quality IS NOT NULL").select("doc_id", "quality")
    chosen = known.orderBy(F.xxhash64("doc_id"), "doc_id", "quality").limit(training_rows)
    sample = features.join(chosen, "doc_id").orderBy("doc_id", "features").toArrow()
    x = np.array(sample["features"].to_pylist(), float).reshape(-1, len(FEATURES))
    model = AdditiveModel().fit(x, sample["quality"].to_numpy().astype(float))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = batch["features"].flatten().to_numpy(zero_copy_only=False).reshape(-1, len(FEATURES))
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(model.score(rows))], names=["doc_id", "score"])

    return features.mapInArrow(run, "doc_id long, score double")

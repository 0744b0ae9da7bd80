"""Toxicity by two Kneser-Ney language models, one of toxic and one of ordinary documents.

Both are word bigram models with absolute discounts. What the discounts free goes to a word
distribution that both classes share, so an expression too rare to tell the classes apart gets
nearly the same probability from both. A word seen in few contexts stands for its stem. A document is judged by its worst passage: the window
of a few words with the highest length-normalised difference of the two log-likelihoods.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.llm.joins import short, stored
from orderlens.llm.text_batches import text_slices, words

DOCUMENTS_PER_CLASS = 6_000
HELD_BIGRAMS = 3_000_000  # the most frequent ones, which every task holds; texts fetch the others by a join
DISCOUNT = 3.0
WINDOW_WORDS = 8
STEM_LETTERS = 4
MIN_CONTEXTS = 10
COUNTED_BYTES = 16 << 20  # pairs of words are counted over so much text before they are shuffled

#: ASCII letters in lower case, other ASCII characters as spaces, other bytes as they are.
LETTERS = np.array([c | 32 if 65 <= c <= 90 else c if 97 <= c <= 122 or c >= 128 else 32 for c in range(256)], np.uint8)


def stems(distinct: pa.Array) -> pa.Array:
    """What stands for a rare word: its first letters and a star."""
    star, nothing = (pa.scalar(text, pa.large_string()) for text in ("*", ""))
    return pc.binary_join_element_wise(pc.utf8_slice_codeunits(distinct, 0, STEM_LETTERS), star, nothing)


def bigram_counts(docs: DataFrame) -> DataFrame:
    """How often each word, and each stem, follows each word in toxic and ordinary documents.

    ``docs`` holds ``text`` and ``toxic``; the word before a text's first is the empty word.
    Only words are shuffled. Words of one stem that follow the same word meet in one task, which adds their stem.
    """

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, max_bytes=COUNTED_BYTES):
            codes, distinct, bounds = words(part["text"], LETTERS)
            leads = pa.concat_arrays([distinct, pa.array([""], distinct.type)])
            before = np.concatenate([[0], codes[:-1]])[: len(codes)]
            before[bounds[:-1][bounds[:-1] < bounds[1:]]] = len(distinct)
            toxic = np.repeat(part["toxic"].to_numpy(zero_copy_only=False), np.diff(bounds))
            size = max(1, len(distinct))
            keys, n = np.unique((before * size + codes) * 2 + toxic, return_counts=True)
            pairs, new = np.unique(keys // 2, return_index=True)
            both = np.add.reduceat(n, new) if len(n) else n
            bad = np.add.reduceat(n * (keys % 2), new) if len(n) else n
            columns = [leads.take(pa.array(pairs // size)), distinct.take(pa.array(pairs % size))]
            yield pa.RecordBatch.from_arrays(
                [*(c.cast(pa.string()) for c in columns), pa.array(bad, pa.int64()), pa.array(both - bad, pa.int64())],
                names=["before", "word", "toxic", "ordinary"],
            )

    sums = [F.sum(c).alias(c) for c in ("toxic", "ordinary")]
    stem = F.substring("word", 1, STEM_LETTERS)
    counted = docs.select("text", "toxic").mapInArrow(run, "before string, word string, toxic long, ordinary long")
    counted = counted.repartition("before", stem).select("*", stem.alias("stem"))
    each = counted.groupBy("before", "stem", "word").agg(*sums)
    of_stem = F.struct(F.concat("stem", F.lit("*")).alias("word"), *sums)
    rows = F.concat(F.collect_list(F.struct("word", "toxic", "ordinary")), F.array(of_stem))
    return each.groupBy("before", "stem").agg(rows.alias("rows")).select("before", F.inline("rows"))


def _found(keys: np.ndarray, known: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which keys are among the sorted ``known`` ones, and where those are."""
    if not len(known):
        return np.zeros(len(keys), bool), np.zeros(0, np.int64)
    at = np.minimum(np.searchsorted(known, keys), len(known) - 1)
    held = known[at] == keys
    return held, at[held]


@dataclass
class PlacedWords:
    """The words of some texts by their places in a vocabulary, -1 for unknown ones."""

    codes: np.ndarray
    bounds: np.ndarray
    word: np.ndarray
    pair: np.ndarray  # key of each word with the word before it, -1 if either is unknown
    before: np.ndarray


@dataclass
class ClassModels:
    """Both models over one vocabulary; index 0 is the toxic class, 1 the ordinary one."""

    vocabulary: pa.Array
    discount: float
    unigrams: np.ndarray  # classes x words: probability of a word whatever stands before it
    backoff: np.ndarray  # words: share of a history's mass left to the unigrams, in both classes
    history: np.ndarray  # classes x words: how many words follow a word
    freed: np.ndarray  # classes x words: what the discounts free of them
    bigram_keys: np.ndarray
    bigrams: np.ndarray  # classes x bigrams: counts of the bigrams held

    @classmethod
    def fit(cls, counts: DataFrame, discount: float = DISCOUNT) -> tuple[ClassModels, DataFrame | None]:
        """From ``bigram_counts``: the models, and the bigrams that they don't hold (None if there are none).

        Every word seen in enough contexts has an entry of its own, and so has every bigram of such words
        that is seen more often than the discount. There are far fewer such words than texts, but bigrams grow
        with the corpus, so only the most frequent ones are held: ``pair, toxic, ordinary`` of the others are
        left in a table.
        """
        classes = ["toxic", "ordinary"]

        def sums(by: str, c: str) -> list:
            return [
                F.sum(F.signum(c)).alias(f"{c}_{by}_kinds"),
                F.sum(c).alias(f"{c}_{by}_count"),
                F.sum(F.least(F.col(c), F.lit(discount))).alias(f"{c}_{by}_freed"),
            ]

        follow = counts.groupBy("word").agg(*(x for c in classes for x in sums("word", c)))
        lead = counts.groupBy(F.col("before").alias("word")).agg(*(x for c in classes for x in sums("lead", c)))
        known = follow.where(F.col("toxic_word_kinds") + F.col("ordinary_word_kinds") >= MIN_CONTEXTS)
        needed = [f"{c}_{name}" for c in classes for name in ("word_kinds", "lead_count", "lead_freed")]
        table = known.join(lead, "word", "left").fillna(0).select("word", *needed).orderBy("word").toArrow()

        def column(name: str) -> np.ndarray:
            return np.stack([table[f"{c}_{name}"].to_numpy().astype(float) for c in classes])

        kinds = column("word_kinds")
        total = np.maximum(kinds.sum(1, keepdims=True), 1.0)
        shared = (kinds.sum(0) + 0.5) / (kinds.sum() + 0.5 * len(table) + 1.0)
        freed = np.minimum(kinds, discount).sum(1, keepdims=True) + 1.0
        unigrams = (np.maximum(kinds - discount, 0) + freed * shared) / (total + 1.0)
        history, lead_freed = column("lead_count"), column("lead_freed")
        backoff = (lead_freed.sum(0) + 1.0) / (history.sum(0) + 1.0)
        vocabulary = table["word"].combine_chunks()
        vocabulary = pa.concat_arrays(vocabulary.chunks) if isinstance(vocabulary, pa.ChunkedArray) else vocabulary
        nothing = np.zeros(0, np.int64), np.zeros((2, 0), np.int64)
        models = cls(vocabulary.cast(pa.large_string()), discount, unigrams, backoff, history, lead_freed, *nothing)
        if not len(table):
            return models, None
        places = pa.table({"word": vocabulary.cast(pa.string()), "place": np.arange(len(table))})
        places = counts.sparkSession.createDataFrame(places)
        seen = counts.where(F.greatest(*classes) > discount).join(places.withColumnRenamed("place", "second"), "word")
        seen = seen.join(places.toDF("before", "first"), "before")
        seen = stored(seen.select((F.col("first") * len(table) + F.col("second")).alias("pair"), *classes))
        often = F.col("toxic") + F.col("ordinary")
        sizes = np.array(sorted(seen.groupBy(often).count().collect(), reverse=True), np.int64).reshape(-1, 2)
        n_held = int((np.cumsum(sizes[:, 1]) <= HELD_BIGRAMS).sum())
        least = int(sizes[n_held - 1, 0]) if n_held else np.iinfo(np.int64).max
        pairs = seen.where(often >= least).toArrow()
        keys = pairs["pair"].to_numpy()
        order = np.argsort(keys)
        models.bigram_keys = keys[order]
        n = np.stack([pairs[c].to_numpy()[order] for c in classes])
        models.bigrams = n.astype(np.min_scalar_type(n.max(initial=0)))
        return models, seen.where(often < least) if n_held < len(sizes) else None

    def weigh(self, keys: np.ndarray, n: np.ndarray) -> np.ndarray:
        """Probabilities in both classes of bigrams counted ``n`` (classes x bigrams) times, without the unigrams' share."""
        n = n.astype(float)
        before = keys // max(1, len(self.vocabulary))
        pooled = n.sum(0) / np.maximum(self.history[:, before].sum(0), 1)
        left = np.maximum(n - self.discount, 0) + (self.freed[:, before] + 1.0) * pooled
        return (1 - self.backoff[before]) * left / (self.history[:, before] + 1.0)

    def place(self, texts: pa.Array) -> PlacedWords:
        """The texts' words; one without an entry of its own stands for its stem."""
        codes, distinct, bounds = words(texts, LETTERS)
        own = pc.index_in(distinct, self.vocabulary)
        own = pc.fill_null(pc.coalesce(own, pc.index_in(stems(distinct), self.vocabulary)), -1)
        word = own.to_numpy(zero_copy_only=False).astype(np.int64)[codes]
        before = np.concatenate([[-1], word[:-1]])[: len(word)]
        before[bounds[:-1][np.diff(bounds) > 0]] = -1
        pair = np.where((before >= 0) & (word >= 0), before * len(self.vocabulary) + word, -1)
        return PlacedWords(codes, bounds, word, pair, before)

    def pairs_not_held(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Each text's distinct bigrams of known words that the models don't hold: text number and key."""
        placed = self.place(texts)
        text = np.repeat(np.arange(len(texts)), np.diff(placed.bounds))
        asked = (placed.pair >= 0) & ~_found(placed.pair, self.bigram_keys)[0]
        text, pair = text[asked], placed.pair[asked]
        order = np.lexsort([pair, text])
        text, pair = text[order], pair[order]
        new = np.ones(len(pair), bool)
        new[1:] = (np.diff(pair) != 0) | (np.diff(text) != 0)
        return text[new], pair[new]

    def worst_passages(
        self, texts: pa.Array, fetched: tuple[np.ndarray, np.ndarray] | None = None, width: int = WINDOW_WORDS
    ) -> tuple[np.ndarray, np.ndarray]:
        """Per text, the highest mean log-likelihood ratio of any window of words, and its word count.

        ``fetched`` holds sorted keys and the counts of the texts' bigrams that the models don't hold.
        """
        placed = self.place(texts)
        codes, bounds, word, before = placed.codes, placed.bounds, placed.word, placed.before
        n_words = np.diff(bounds)
        if not len(codes) or not len(self.vocabulary):
            return np.zeros(len(n_words)), n_words
        p = np.where(before >= 0, self.backoff[before], 1.0) * self.unigrams[:, word]
        for keys, n in [(self.bigram_keys, self.bigrams), *([fetched] if fetched else [])]:
            held, at = _found(placed.pair, keys)
            p[:, held] += self.weigh(keys[at], n[:, at])
        again = np.concatenate([[False], codes[1:] == codes[:-1]])  # a word said twice in a row counts once
        ratio = np.where((word >= 0) & ~again, np.log(p[0] / p[1]), 0.0)
        total = np.concatenate([[0.0], np.cumsum(ratio)])
        ends = np.minimum(np.arange(len(codes)) + width, np.repeat(bounds[1:], n_words))
        means = (total[ends] - total[:-1]) / width
        worst = np.zeros(len(n_words))
        worst[n_words > 0] = np.maximum.reduceat(means, bounds[:-1][n_words > 0])
        return worst, n_words


def worst_passages(texts: DataFrame, models: ClassModels, others: DataFrame | None) -> DataFrame:
    """``doc_id, worst, size`` of every text: its worst passage and the logarithm of its length.

    ``others`` holds the counts of the bigrams that ``models`` doesn't. Each text's are joined to it first.
    """
    shared = texts.sparkSession.sparkContext.broadcast(models)

    def ask(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches):
            text, pair = shared.value.pairs_not_held(part["text"])
            yield pa.RecordBatch.from_arrays([part["doc_id"].take(pa.array(text)), pa.array(pair)], names=["doc_id", "pair"])

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches):
            fetched = None
            if "pairs" in part.schema.names:
                pair, *n = (x.to_numpy(zero_copy_only=False) for x in part["pairs"].flatten().flatten())
                keys, first = np.unique(pair, return_index=True)
                fetched = keys, np.stack(n)[:, first]
            worst, n_words = shared.value.worst_passages(part["text"], fetched)
            columns = [part["doc_id"], pa.array(worst), pa.array(np.log1p(n_words))]
            yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "worst", "size"])

    if others is not None:
        asked = texts.mapInArrow(ask, "doc_id long, pair long").join(others, "pair")
        answers = asked.groupBy(F.col("doc_id").alias("asked_by")).agg(
            F.collect_list(F.struct("pair", "toxic", "ordinary")).alias("pairs")
        )
        texts = texts.join(answers, F.col("doc_id").eqNullSafe(F.col("asked_by")), "left").drop("asked_by")
    return texts.mapInArrow(run, "doc_id long, worst double, size double")


def _logistic(x: np.ndarray, y: np.ndarray, steps: int = 30) -> np.ndarray:
    """Weights of a logistic regression by Newton's method, lightly regularised."""
    x = np.column_stack([np.ones(len(x)), x])
    weights = np.zeros(x.shape[1])
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        slope = x.T @ (y - p) - 0.01 * weights
        weights += np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 0.01 * np.eye(len(weights)), slope)
    return weights


def score_toxicity(docs: DataFrame, labels: DataFrame, per_class: int = DOCUMENTS_PER_CLASS) -> DataFrame:
    """The probability that each document is toxic: ``doc_id, score``.

    ``labels`` holds ``doc_id`` and ``toxic`` (0 or 1; null labels teach nothing). A quarter of
    the labelled documents, chosen by a hash of their ids, is left out of the counts; the models
    learn from all others. At most ``per_class`` of that quarter in each class set the scale of
    the scores, which has three weights only. Every text is scored whole. A null or empty text
    has no toxic passage.
    """
    known = labels.where("toxic IS NOT NULL").select("doc_id", (F.col("toxic") == 1).alias("toxic"))
    held = F.pmod(F.xxhash64(F.lit(1), "doc_id"), F.lit(4)) == 0
    texts = docs.select("doc_id", "text")
    counts = stored(bigram_counts(texts.join(short(known.where(~held)), "doc_id")))
    passages = stored(worst_passages(texts, *ClassModels.fit(counts)))
    order = [F.xxhash64("doc_id"), F.col("doc_id")]
    left_out = known.where(held)
    chosen = left_out.where("toxic").orderBy(*order).limit(per_class)
    chosen = chosen.union(left_out.where("NOT toxic").orderBy(*order).limit(per_class))
    sample = passages.join(F.broadcast(chosen.select("doc_id")), "doc_id")
    graded = sample.join(F.broadcast(chosen), "doc_id").toPandas()
    weights = _logistic(graded[["worst", "size"]].to_numpy(), graded["toxic"].to_numpy().astype(float))
    logit = weights[0] + weights[1] * F.col("worst") + weights[2] * F.col("size")
    return passages.select("doc_id", (1 / (1 + F.exp(-logit))).alias("score"))

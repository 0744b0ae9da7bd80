"""Exact Jaccard join of documents on their word n-grams, split by the size of the sets.

Light sets enumerate subsets of fixed size: two small sets that are similar enough share one
of the subsets that remain when a few elements are left out. Their number explodes with size,
so heavy sets use inverted lists. The space of hashes is cut into parts, one more than two
similar sets can have differing elements, so at least one part holds the same elements in
both; scanning the lists of equal parts finds every pair. Passages that many documents share
fill whole parts of two otherwise different documents very rarely, so the lists stay short.
The boundary is the largest size for which subsets cost less than parts and their checks.

Groups of similar sets are not expanded into all pairs. The most typical member of a list is
compared with the others first. Only lists that this leaves in several groups are scanned again,
now by single elements: sets list their rarest ones, among which similar sets share at least
one, so neither a common passage nor the common part of loosely similar texts makes pairs.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlens.llm.joins import only_ids, short, stored, without_ids
from orderlens.llm.text_batches import text_slices, words
from orderlens.operators.graph import min_label_components
from orderlens.sources.storage import ensure_checkpoint_dir

LOWER = np.array([c | 32 if 65 <= c <= 90 else c for c in range(256)], np.uint8)
LEAST_CLASS_RATIO = 1.2
CELLS = 256
CHECK_COST = 20  # a check of two sets against the cost of one key


def mixed(x: np.ndarray, seed: int = 0) -> np.ndarray:
    """Well-spread 64-bit hashes of 64-bit numbers."""
    x = (x ^ np.uint64(seed * 0x9E3779B97F4A7C15 % 2**64)) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(29))


def shingle_sets(texts: pa.Array, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct 64-bit hashes of each text's word n-grams in rising order, and where texts begin.

    A text of fewer than ``n`` words is one shingle; one without words has none.
    """
    codes, distinct, bounds = words(texts, LOWER)
    hashes = pd.util.hash_array(distinct.to_numpy(zero_copy_only=False), categorize=False) if len(distinct) else np.zeros(0)
    sequence = np.concatenate([hashes.astype(np.uint64)[codes], np.zeros(n, np.uint64)])
    text_of = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    left = (np.repeat(bounds[1:], np.diff(bounds)) - np.arange(len(codes))).astype(np.int64)
    rolled = np.zeros(len(codes), np.uint64)
    for i in range(n):
        rolled = mixed(rolled + np.where(left > i, sequence[i : i + len(codes)], np.uint64(i)), 1)
    begins = (left >= n) | (np.arange(len(codes)) == bounds[text_of])
    text_of, rolled = text_of[begins], rolled[begins]
    order = np.lexsort((rolled, text_of))
    text_of, rolled = text_of[order], rolled[order]
    new = np.ones(len(rolled), bool)
    new[1:] = (rolled[1:] != rolled[:-1]) | (text_of[1:] != text_of[:-1])
    return rolled[new], np.searchsorted(text_of[new], np.arange(len(bounds)))


@dataclass(frozen=True)
class JoinKeys:
    """Keys such that any two sets with a Jaccard similarity of ``percent`` / 100 share one."""

    percent: int

    def differing(self, largest: int) -> int:
        """The most elements that two similar sets of up to ``largest`` elements don't share."""
        return 2 * largest * (100 - self.percent) // (100 + self.percent)

    def least_shared(self, larger: int) -> int:
        return -(-self.percent * larger // 100)

    def parts(self, largest: int) -> tuple[int, int]:
        """Parts for sets of one class, and how many may be empty in both without harm."""
        differing = self.differing(largest)
        spare = 3 + differing // 32
        return differing + 1 + spare, spare

    @property
    def boundary(self) -> int:
        """The largest light size: subsets of a set cost less than its parts and their checks."""
        size = 1
        while math.comb(size + 1, self.least_shared(size + 1)) <= self.parts(size + 1)[0] + CHECK_COST:
            size += 1
        return size

    def light(self, hashes: np.ndarray) -> list[int]:
        """Hashes of the subsets that a small set may share with one at most a little larger."""
        top = self.boundary * 100 // self.percent
        sizes = {self.least_shared(b) for b in range(len(hashes), min(len(hashes) * 100 // self.percent, top) + 1)}
        own = [int(h) for h in mixed(hashes, 2)]
        total, found = sum(own), []
        for size in sorted(s for s in sizes if s <= len(own)):
            left_out = itertools.combinations(own, len(own) - size)
            found += [(total - sum(some) + size * 0x9E3779B97F4A7C15) % 2**64 for some in left_out]
        return found

    def classes(self, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Class of each heavy size, and the largest size of each class.

        Classes are so wide that two similar sets are in the same or in neighbouring ones.
        """
        ratio = max(LEAST_CLASS_RATIO, 100 / self.percent)
        limits, top = [], self.boundary
        while not limits or limits[-1] < sizes.max(initial=1):
            top = int(top * ratio) + 1
            limits.append(top)
        return np.searchsorted(limits, sizes), np.array(limits + [int(top * ratio) + 1])

    def heavy(self, hashes: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Set and key of every part of the large sets, from all sets' hashes end to end.

        A pair meets in the class of its larger set, so a set near the top of its class also
        has the parts of the next.
        """
        sizes = np.diff(bounds)
        own, limits = self.classes(sizes)
        found: list[tuple[np.ndarray, np.ndarray]] = []
        for ahead in (0, 1):
            level = own + ahead
            reach = sizes * 100 >= self.percent * (limits[own] + 1) if ahead else np.ones(len(sizes), bool)
            chosen = np.flatnonzero((sizes > self.boundary) & reach)
            n_parts, spare = np.array([self.parts(int(top)) for top in limits]).T
            set_of = np.repeat(np.arange(len(sizes)), sizes)
            held = np.isin(set_of, chosen)
            set_of, own_hashes = set_of[held], hashes[held]
            if not len(set_of):
                continue
            count = n_parts[level].astype(np.uint64)
            part = ((own_hashes >> np.uint64(32)) * count[set_of] >> np.uint64(32)).astype(np.int64)
            starts = np.flatnonzero(np.concatenate([[True], (np.diff(part) != 0) | (np.diff(set_of) != 0)]))
            content = np.add.reduceat(mixed(own_hashes, 3), starts)
            sets, place = set_of[starts], part[starts]
            found.append((sets, mixed(content + mixed((level[sets] * 2**32 + place).astype(np.uint64), 4), 5)))
            filled = np.bincount(sets, minlength=len(sizes))
            for i in chosen[n_parts[level[chosen]] - filled[chosen] > spare[level[chosen]]]:
                empty = np.setdiff1d(np.arange(n_parts[level[i]]), place[sets == i])
                found.append((np.full(len(empty), i), mixed((level[i] * 2**32 + empty).astype(np.uint64), 6)))
        if not found:
            return np.zeros(0, np.int64), np.zeros(0, np.uint64)
        return tuple(np.concatenate(x) for x in zip(*found, strict=True))


def set_names(hashes: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """A hash of each whole set, the same for equal sets."""
    total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mixed(hashes, 7), dtype=np.uint64)])
    return mixed(total[bounds[1:]] - total[bounds[:-1]] + np.diff(bounds).astype(np.uint64), 8).view(np.int64)


def _named_sets(docs: DataFrame, n: int, with_hashes: bool) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``set_id`` of every document, and on request the set's ``hashes``.

    With them come ``cells``, the number of hashes in each of ``CELLS`` equal shares.
    """

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches):
            hashes, bounds = shingle_sets(part["text"], n)
            columns = [part["doc_id"], pa.array(np.diff(bounds), pa.int64()), pa.array(set_names(hashes, bounds))]
            if with_hashes:
                columns.append(pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)), pa.array(hashes.view(np.int64))))
                places = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds)) * CELLS + (hashes % np.uint64(CELLS)).astype(int)
                counts = np.minimum(np.bincount(places, minlength=(len(bounds) - 1) * CELLS), 2**15 - 1)
                rows = pa.array((np.arange(len(bounds)) * CELLS).astype(np.int32))
                columns.append(pa.ListArray.from_arrays(rows, pa.array(counts.astype(np.int16))))
            yield pa.RecordBatch.from_arrays(columns, names=names[: len(columns)])

    names = ["doc_id", "n_shingles", "set_id", "hashes", "cells"]
    schema = "doc_id long, n_shingles long, set_id long" + ", hashes array<long>, cells array<short>" * with_hashes
    return docs.select("doc_id", "text").mapInArrow(run, schema)


def _keyed(docs: DataFrame, n: int, keys: JoinKeys) -> DataFrame:
    """``set_id`` and the join keys of every document's set.

    Copies have the same keys, so each task lists those of the first copy only.
    """

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        met: set[int] = set()
        for part in text_slices(batches):
            hashes, bounds = shingle_sets(part["text"], n)
            sizes = np.diff(bounds)
            set_ids = set_names(hashes, bounds)
            sets, found = keys.heavy(hashes, bounds)
            small = np.flatnonzero((sizes > 0) & (sizes <= keys.boundary * 100 // keys.percent))
            light = [keys.light(hashes[bounds[i] : bounds[i + 1]]) for i in small]
            sets = np.concatenate([sets, np.repeat(small, [len(x) for x in light]).astype(np.int64)])
            found = np.concatenate([found, np.array([k for x in light for k in x], np.uint64)])
            new = np.zeros(len(sizes), bool)
            for i, set_id in enumerate(set_ids.tolist()):
                new[i] = set_id not in met
                met.add(set_id)
            sets, found = sets[new[sets]], found[new[sets]]
            yield pa.RecordBatch.from_arrays(
                [pa.array(set_ids[sets]), pa.array(found.view(np.int64))], names=["set_id", "key"]
            )

    return docs.select("doc_id", "text").mapInArrow(run, "set_id long, key long")


def _shared_lists(keyed: DataFrame) -> DataFrame:
    """The inverted lists with two sets or more: ``list, set_id, n_keys``.

    Similar sets meet under many keys. Keys whose lists are the same become one list, named by
    a hash of its members, and ``n_keys`` tells how many they were.
    """
    listed = keyed.repartition("key").distinct()
    of_key = Window.partitionBy("key")
    member = F.xxhash64("set_id")
    sums = [F.sum(half).over(of_key) for half in (F.shiftrightunsigned(member, 33), member.bitwiseAND(2**31 - 1))]
    named = listed.select(
        "set_id", F.count(F.lit(1)).over(of_key).alias("size"), F.xxhash64(*sums).alias("list")
    )
    return named.where("size > 1").groupBy("list", "set_id").agg(F.count(F.lit(1)).alias("n_keys"))


def _linked(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs ``a, b`` of sets whose similarity reaches the threshold, by counting shared hashes.

    Whole sets are compared only for pairs that two smaller outlines don't rule out: the counts of
    ``cells``, then the hashes' first 16 bits.
    """

    def with_sets(pairs: DataFrame, value: Column) -> DataFrame:
        """Both sets' ``value``, as ``x`` and ``y``, beside each pair; a short list of pairs is sent to the sets first."""
        first = sets.select(F.col("set_id").alias("b"), value.alias("y")).join(short(pairs), "b")
        second = only_ids(sets.select("set_id", value.alias("x")), "set_id", pairs.select("a"))
        return first.join(second.withColumnRenamed("set_id", "a"), "a")

    def reaches(shared: Column) -> Column:
        return 100 * shared >= percent * (F.size("x") + F.size("y") - shared)

    # Cells whose counts differ show how many elements are not shared at least.
    unshared = F.expr("aggregate(zip_with(x, y, (i, j) -> abs(int(i) - int(j))), 0, (s, i) -> s + i)")
    total = F.expr("aggregate(x, 0, (s, i) -> s + i) + aggregate(y, 0, (s, i) -> s + i)")
    near = with_sets(pairs, F.col("cells")).where((100 + percent) * unshared <= (100 - percent) * total)
    near = stored(near.select("a", "b"))
    # Shared elements have equal beginnings; those of one set that begin alike count once, so they are added.
    shared = F.size(F.array_intersect("x", "y"))
    alike = F.size("x") - F.size(F.array_distinct("x"))
    beginnings = F.transform("hashes", lambda h: F.shiftright(h, 48).cast("short"))
    near = stored(with_sets(near, beginnings).where(reaches(shared + alike)).select("a", "b"))
    return stored(with_sets(near, F.col("hashes")).where(reaches(shared)).select("a", "b"))


def _rare_element_pairs(sets: DataFrame, labels: DataFrame, percent: int) -> DataFrame:
    """Pairs ``a, b`` of sets with different labels that may be similar, from ``set_id, hashes`` and ``set_id, label``.

    With elements in one order, rare ones first, the first common element of two similar sets
    stands near the beginning of both: nearer in the smaller one, which shares relatively more.
    Its places also bound how many more elements can be common.
    """
    elements = sets.select("set_id", F.explode("hashes").alias("hash")).repartition("hash").distinct()
    # A set holds an element once, so no element has more than a small share of these rows.
    shared = elements.withColumn("n", F.count(F.lit(1)).over(Window.partitionBy("hash"))).where("n > 1")
    of_set = Window.partitionBy("set_id")
    heads = shared.select(
        "set_id",
        "hash",
        F.row_number().over(of_set.orderBy("n", "hash")).alias("place"),
        F.count(F.lit(1)).over(of_set).alias("n_shared"),
    )
    # Labels and sizes are joined to the elements left, so that no whole set is shuffled for them.
    sizes = sets.select("set_id", F.size("hashes").alias("size")).distinct()
    heads = heads.join(sizes.join(labels, "set_id"), "set_id")
    # Elements that no other set holds come first in the order.
    heads = heads.withColumn("place", F.expr("place + size - n_shared")).drop("n_shared")
    heads = stored(heads.where(f"place <= {100 - percent} * size div 100 + 1"))
    smaller = heads.where(f"place <= {100 - percent} * size div {100 + percent} + 1")
    pairs = smaller.alias("s").join(heads.alias("l"), "hash").where(
        f"""s.label <> l.label AND struct(s.size, s.set_id) < struct(l.size, l.set_id)
        AND 100 * s.size >= {percent} * l.size
        AND {100 + percent} * (1 + least(s.size - s.place, l.size - l.place)) >= {percent} * (s.size + l.size)"""
    )
    return pairs.select(F.col("s.set_id").alias("a"), F.col("l.set_id").alias("b")).distinct()


def similar_documents(docs: DataFrame, n: int = 5, percent: int = 80) -> DataFrame:
    """Groups of documents linked by a Jaccard similarity of ``percent`` / 100 or more.

    One row per row of ``docs``: ``doc_id``, ``n_shingles`` (distinct word n-grams) and
    ``component_id``, the smallest ``doc_id`` that links lead to, its own included. Words are
    separated by ASCII white space, with A-Z in lower case. A text of fewer than ``n`` words is
    one shingle; a null text or one without words is linked with nothing. Shingles are compared
    by 64-bit hashes.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    keys = JoinKeys(percent)
    named = stored(_named_sets(docs, n, with_hashes=False))
    lists = stored(_shared_lists(_keyed(docs, n, keys)))

    # The most typical set of each list: the one with the most company in all its lists.
    sizes = lists.groupBy("list").agg(F.count(F.lit(1)).alias("size"))
    weighed = lists.join(sizes, "list")
    weights = weighed.groupBy("set_id").agg(F.sum(F.col("size") * F.col("n_keys")).alias("weight"))
    heads = lists.join(weights, "set_id").groupBy("list").agg(F.max_by("set_id", F.struct("weight", "set_id")).alias("head"))
    first_pairs = lists.join(heads, "list").where("set_id <> head")
    first_pairs = first_pairs.select(F.col("head").alias("a"), F.col("set_id").alias("b")).distinct()

    involved = lists.select("set_id").distinct()
    holders = named.groupBy("set_id").agg(F.min("doc_id").alias("doc_id")).join(involved, "set_id")
    texts = only_ids(docs.select("doc_id", "text"), "doc_id", holders.select("doc_id"))
    sets = stored(_named_sets(texts, n, with_hashes=True).select("set_id", "hashes", "cells"))
    first_pairs = stored(first_pairs)
    links = _linked(first_pairs, sets, percent)
    nodes = involved.select(F.col("set_id").alias("id"), F.col("set_id").alias("label"))
    labels = min_label_components(nodes, links.toDF("src", "dst"))

    # What the heads left apart: members of one list in different groups. Two members alone were compared.
    grouped = lists.join(labels.toDF("set_id", "label"), "set_id")
    ends = F.min("label").alias("low"), F.max("label").alias("high"), F.count(F.lit(1)).alias("size")
    apart = grouped.groupBy("list").agg(*ends).where("low <> high AND size > 2")
    rest = only_ids(grouped.select("list", "set_id", "label"), "list", apart.select("list")).select("set_id", "label").distinct()
    unsettled = only_ids(sets.select("set_id", "hashes"), "set_id", rest.select("set_id"))
    more = _linked(stored(_rare_element_pairs(unsettled, rest, percent)), sets, percent)
    labels = min_label_components(labels, links.union(more).toDF("src", "dst"))

    members = named.join(labels.toDF("set_id", "label"), "set_id", "left")
    members = members.withColumn("label", F.coalesce("label", "set_id"))
    lowest = members.where("n_shingles > 0").groupBy("label").agg(F.min("doc_id").alias("lowest"))
    component = F.when(F.col("n_shingles") > 0, F.col("lowest")).otherwise(F.col("doc_id"))
    return members.join(lowest, "label", "left").select("doc_id", "n_shingles", component.alias("component_id"))


def drop_near_duplicates(docs: DataFrame, n: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` with one document, that of the smallest ``doc_id``, of each linked group."""
    dropped = similar_documents(docs, n, percent).where("doc_id <> component_id").select("doc_id")
    return without_ids(docs, "doc_id", dropped).select(*docs.columns)

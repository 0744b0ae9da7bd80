"""Near-duplicate lines by an exact set-similarity join with prefix, position and length filters.

A line is the set of its words. All sets are ordered by one rule, rare words first. Two sets
that are similar enough then share a word among their first few, so only those prefixes are
joined. Where the shared word stands and how long the sets are bound the overlap they can
still reach, which settles most pairs before their words are compared.

Many variants of one line would make many pairs. So each line is first compared with the
earliest line that shares most of its rare words; only lines that this does not settle are
joined with all earlier ones.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlens.llm.joins import only_ids
from orderlens.sources.storage import ensure_checkpoint_dir

WORD_GROUPS = 1 << 16
SPACE = r"[\x20\x09-\x0D]+"


def _lines(docs: DataFrame) -> DataFrame:
    """Every line with a word, in lower case: ``doc_id, line_no, line`` and its hash ``line_id``."""
    lines = docs.select("doc_id", F.posexplode(F.split(F.lower("text"), "\n")).alias("line_no", "line"))
    return lines.where(F.col("line").rlike(r"[^\x20\x09-\x0D]")).withColumn("line_id", F.xxhash64("line"))


def _words(line: Column) -> Column:
    return F.array_remove(F.split(line, SPACE), "")


def _rarity_codes(docs: DataFrame, words: Column) -> Column:
    """Distinct words as numbers, those that are rare in ``docs`` first.

    Rarity is counted by groups of word hashes, so the order needs a table of fixed size only.
    A number holds the rank of the word's group and the rest of its hash.
    """
    word = docs.select(F.explode(F.split(F.lower("text"), SPACE)).alias("word"))
    group = F.xxhash64("word").bitwiseAND(WORD_GROUPS - 1).cast("int").alias("group")
    counts = {row["group"]: row["count"] for row in word.groupBy(group).count().collect()}
    ranks = [0] * WORD_GROUPS
    for rank, i in enumerate(sorted(range(WORD_GROUPS), key=lambda i: (counts.get(i, 0), i))):
        ranks[i] = rank
    table = F.split(F.lit(",".join(map(str, ranks))), ",").cast("array<long>")

    def code(x: Column) -> Column:
        rank = F.coalesce(F.get(table, x.bitwiseAND(WORD_GROUPS - 1).cast("int")), F.lit(0))
        return F.shiftleft(rank, 47).bitwiseOR(F.shiftrightunsigned(x, 17))

    return F.sort_array(F.array_distinct(F.transform(F.transform(words, lambda w: F.xxhash64(w)), code)))


def _parities(codes: str) -> list[Column]:
    """Two numbers whose bits tell whether a line has an odd number of words in each of 128 groups.

    Every bit that differs between two lines stands for a word that only one of them has.
    """
    return [
        F.expr(
            f"""aggregate({codes}, 0L, (bits, x) ->
            if((x & 64) = {half}, bits ^ shiftleft(1L, cast(x & 63 AS int)), bits)) AS parity_{i}"""
        )
        for i, half in enumerate((0, 64))
    ]


def _may_be_similar(percent: int) -> Column:
    """Whether lines ``a`` and ``b`` can reach the threshold if they share this word as their rarest.

    It then stands near the beginning of both, and nearer in the smaller one, which shares
    relatively more of its words.
    """
    total = F.col("a.size") + F.col("b.size")
    shared = F.least(F.col("a.size") - F.col("a.position"), F.col("b.size") - F.col("b.position"))
    place = F.when(F.col("a.size") <= F.col("b.size"), F.col("a.position")).otherwise(F.col("b.position"))
    unshared = sum(F.bit_count(F.col(f"a.{x}").bitwiseXOR(F.col(f"b.{x}"))) for x in ("parity_0", "parity_1"))
    return (
        (100 * F.least("a.size", "b.size") >= percent * F.greatest("a.size", "b.size"))
        & ((100 + percent) * place <= (100 - percent) * F.least("a.size", "b.size"))
        & ((100 + percent) * shared >= percent * total)
        & ((100 + percent) * unshared <= (100 - percent) * total)
    )


def _similar(pairs: DataFrame, lines: DataFrame, percent: int) -> DataFrame:
    """``line_id`` of each ``b`` whose words are similar enough to those of its ``a``."""
    pairs = pairs.checkpoint()
    texts = only_ids(lines.select("line_id", "line"), "line_id", pairs.select("a").union(pairs.select("b")))
    texts = texts.dropDuplicates(["line_id"])
    both = pairs.join(texts.toDF("a", "line_a"), "a").join(texts.toDF("b", "line_b"), "b")
    both = both.select("b", F.array_distinct(_words(F.col("line_a"))).alias("x"), F.array_distinct(_words(F.col("line_b"))).alias("y"))
    shared = F.size(F.array_intersect("x", "y"))
    similar = both.where(100 * shared >= percent * (F.size("x") + F.size("y") - shared))
    return similar.select(F.col("b").alias("line_id")).distinct().checkpoint()


def repeated_lines(docs: DataFrame, percent: int = 80) -> DataFrame:
    """Lines that repeat an earlier one: ``doc_id, line_no``.

    A line is repeated when the word sets of it and of a line before it, by ``doc_id`` and then
    line number, have a Jaccard similarity of ``percent`` / 100 or more. Words are compared in
    lower case. Lines without words, null texts and empty texts repeat nothing.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    lines, place = _lines(docs), F.struct("doc_id", "line_no")
    codes = lines.select("line_id", place.alias("place"), _rarity_codes(docs, _words(F.col("line"))).alias("codes"))
    size = F.size("codes")
    prefix = F.slice("codes", F.lit(1), (size - F.ceil(size * percent / 100) + 1).cast("int"))
    distinct = (
        codes.select("line_id", "place", size.alias("size"), prefix.alias("prefix"), *_parities("codes"))
        .groupBy("line_id")
        .agg(F.min("place").alias("place"), *(F.first(x).alias(x) for x in ("size", "prefix", "parity_0", "parity_1")))
        .checkpoint()
    )

    about = ["line_id", "place", "size", "parity_0", "parity_1"]
    listed = distinct.select(*about, F.posexplode("prefix").alias("position", "word"))
    shared = listed.groupBy("word").count().where("count > 1").select("word")
    listed = listed.join(shared, "word").checkpoint()

    earliest = listed.groupBy("word").agg(F.min(F.struct("place", "position", *about[:1], *about[2:])).alias("e"))
    met = earliest.select("word", "e.*").alias("a").join(listed.alias("b"), "word")
    met = met.where((F.col("a.line_id") != F.col("b.line_id")) & _may_be_similar(percent))
    met = met.groupBy(F.col("a.line_id").alias("a"), F.col("b.line_id").alias("b")).count()
    closest = met.groupBy("b").agg(F.max_by("a", F.struct("count", "a")).alias("a")).select("a", "b")
    settled = _similar(closest, lines, percent)

    unsettled = listed.join(settled, "line_id", "left_anti")
    pairs = listed.alias("a").join(unsettled.alias("b"), "word")
    pairs = pairs.where((F.col("a.place") < F.col("b.place")) & _may_be_similar(percent))
    pairs = pairs.select(F.col("a.line_id").alias("a"), F.col("b.line_id").alias("b")).distinct()
    late = settled.union(_similar(pairs, lines, percent)).withColumn("late", F.lit(True))

    known = distinct.select("line_id", F.col("place").alias("first")).join(late, "line_id", "left")
    placed = lines.select("doc_id", "line_no", "line_id").join(known, "line_id")
    return placed.where(F.coalesce("late", F.lit(False)) | (place > F.col("first"))).select("doc_id", "line_no")


def drop_repeated_lines(docs: DataFrame, percent: int = 80) -> DataFrame:
    """Every document without its repeated lines: ``doc_id, n_lines, n_dropped, text``.

    Null texts stay null. With a repeated ``doc_id``, the same line numbers go from all its rows.
    """
    dropped = repeated_lines(docs, percent).groupBy("doc_id").agg(F.collect_set("line_no").alias("dropped"))
    lines = F.split("text", "\n")
    kept = F.filter(lines, lambda _, i: ~F.array_contains(F.coalesce("dropped", F.array().cast("array<int>")), i))
    return (
        docs.select("doc_id", "text")
        .join(dropped, "doc_id", "left")
        .select(
            "doc_id",
            F.coalesce(F.size(lines), F.lit(0)).alias("n_lines"),
            F.coalesce(F.size("dropped"), F.lit(0)).alias("n_dropped"),
            F.array_join(kept, "\n").alias("text"),
        )
    )

"""Quality rules: a table of thresholds compiled into one projection of counts and ratios.

Every measure is a built-in Spark expression over the whole text; there is no user function. A
rule bounds ``part`` as a percentage of ``whole``, so a text without words breaks no ratio.
"""

from __future__ import annotations

from collections.abc import Collection, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPACE = r"[\x20\x09-\x0D]+"
SYMBOLS = "#*$%&|<>"

# Frequent function words of English, French, German and Spanish.
STOP_WORDS = frozenset(
    "the be to of and that have with is in for on as by it "
    "le la les de des du et un une en que qui dans pour par "
    "der die das und den von zu mit ein eine ist nicht dem im "
    "el los las del y una es por con para no se su".split()
)


class Rule(NamedTuple):
    """``part`` must be from ``least`` to ``most`` percent of ``whole``; None leaves a side open."""

    name: str
    part: str
    whole: str | None
    least: int | None
    most: int | None


LENGTH_AND_REPETITION = (
    Rule("few words", "n_words", None, 50, None),
    Rule("repeated words", "n_repeat_words", "n_words", None, 50),
)
THRESHOLDS = (
    *LENGTH_AND_REPETITION,
    Rule("word length", "word_chars", "n_words", 300, 1000),
    Rule("symbols", "n_symbols", "n_words", None, 10),
    Rule("stop words", "n_stop_words", "n_words", 2, None),
    Rule("words with a letter", "n_letter_words", "n_words", 80, None),
    Rule("repeated lines", "n_dup_lines", "n_lines", None, 30),
    Rule("unfinished lines", "n_ellipsis_lines", "n_lines", None, 30),
)


def _bound(value: Column, use) -> Column:
    """``use(value)`` with the value computed once, although ``use`` names it many times."""
    return F.transform(F.array(value), use)[0]


def _words_in_repeated_windows(words: Column, width: int = 3) -> Column:
    """Words that lie in a window of ``width`` words found twice or more in the text.

    Windows are compared by 64-bit hashes. Only texts that repeat a window sort theirs; the
    sorted neighbours then tell which places to count.
    """

    def count(windows: Column) -> Column:
        places = F.transform(windows, lambda x, i: F.struct(x.alias("x"), i.alias("i")))
        repeated = _bound(
            F.sort_array(places),
            lambda s: F.transform(
                F.filter(s, lambda p, k: (F.get(s, k - 1)["x"] == p["x"]) | (F.get(s, k + 1)["x"] == p["x"])),
                lambda p: p["i"],
            ),
        )
        start = F.struct(F.lit(0).alias("n"), F.lit(-width).alias("last"))
        covered = F.aggregate(
            F.sort_array(repeated),
            start,
            lambda done, i: F.struct((done["n"] + F.least(F.lit(width), i - done["last"])).alias("n"), i.alias("last")),
            lambda done: done["n"],
        )
        return F.when(F.size(F.array_distinct(windows)) == F.size(windows), 0).otherwise(covered)

    def windows(hashes: Column) -> Column:
        firsts = F.slice(hashes, 1, F.greatest(F.size(hashes) - (width - 1), F.lit(0)))
        return F.transform(firsts, lambda x, i: F.xxhash64(x, *(F.get(hashes, i + k) for k in range(1, width))))

    return _bound(_bound(F.transform(words, lambda w: F.xxhash64(w)), windows), count)


def _with_words_and_lines(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``text``, with its words and its lines that hold a word; a null text counts as empty."""
    text = F.coalesce("text", F.lit(""))
    return docs.select(
        "doc_id",
        text.alias("text"),
        F.filter(F.split(text, SPACE), lambda w: w != "").alias("words"),
        F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]")).alias("lines"),
    )


def _measures(stop_words: Collection[str]) -> dict[str, Column]:
    """Counts by name, from the text, its words and its lines."""
    text, words, lines = F.col("text"), F.col("words"), F.col("lines")
    found = {
        "n_words": F.size(words),
        "word_chars": F.length(F.array_join(words, "")),
        "n_symbols": F.regexp_count(text, F.lit(f"[{SYMBOLS}]")),
        "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
        "n_repeat_words": _words_in_repeated_windows(words),
        "n_stop_words": F.size(F.filter(words, lambda w: F.lower(w).isin(sorted(stop_words)))),
        "n_letter_words": F.size(F.filter(words, lambda w: w.rlike(r"\p{L}"))),
        "n_lines": F.size(lines),
        "n_ellipsis_lines": F.size(F.filter(lines, lambda line: line.endswith("...") | line.endswith("…"))),
    }
    return {name: count.cast("long") for name, count in found.items()}


def broken(rule: Rule) -> Column:
    """Whether a measured text breaks a rule."""
    part = F.col(rule.part) * (100 if rule.whole else 1)
    whole = F.col(rule.whole) if rule.whole else F.lit(1)
    low = part < whole * rule.least if rule.least is not None else F.lit(False)
    high = part > whole * rule.most if rule.most is not None else F.lit(False)
    return low | high


def apply_rules(
    docs: DataFrame, rules: Sequence[Rule] = THRESHOLDS, stop_words: Collection[str] = STOP_WORDS
) -> DataFrame:
    """Measure every document and name the rules that it breaks.

    One row per row of ``docs``: ``doc_id``, its counts and ``failed``, an array
    of rule names, empty for a document that passes. Null and empty texts have only zeros and
    fail every rule with a least count. Repeated rows are measured each by itself.
    """
    counted = _with_words_and_lines(docs).select(
        "doc_id", *(count.alias(name) for name, count in _measures(stop_words).items())
    )
    failed = F.array_compact(F.array(*(F.when(broken(rule), rule.name) for rule in rules)))
    return counted.withColumn("failed", failed if rules else F.array().cast("array<string>"))

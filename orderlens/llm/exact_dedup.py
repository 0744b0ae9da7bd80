"""Exact duplicate texts by progressive refinement: length, prefix hash, then full hash."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlens.sources.storage import ensure_checkpoint_dir

PREFIX_CHARS = 256

#: One row per document with its group of equal texts; `documents` holds doc_id and text.
EXACT_DUPLICATES_SQL = r"""
WITH normalized AS (
  SELECT doc_id, regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g') AS body FROM documents
)
SELECT doc_id,
       min(doc_id) OVER (PARTITION BY body) AS keep_id,
       count(*) OVER (PARTITION BY body) AS group_size,
       doc_id = min(doc_id) OVER (PARTITION BY body) AS kept,
       sha256(body) AS text_sha256
FROM normalized
"""


def normalized_text(text: Column) -> Column:
    """Each run of ASCII white space as one space; null as the empty text."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", " ")


def mark_duplicates(docs: DataFrame) -> DataFrame:
    """Which row of each group of equal texts stays: the one with the smallest ``doc_id``.

    One row per row of ``docs``: ``doc_id``, ``keep_id`` (of the row that stays),
    ``group_size``, ``kept`` and ``text_sha256``. Texts are equal when identical after
    ``normalized_text``. Null texts count as empty, and empty texts are equal to each other.

    Text is read once and never shuffled. Only short keys move: groups of one length and one
    prefix hash that hold a single row are settled first, and the full hash is compared within
    the remaining groups only. Counts combine before the shuffle, so a text shared by a third
    of all rows is no hot spot.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    body = docs.select("doc_id", normalized_text(F.col("text")).alias("body"))
    keys = body.select(
        "doc_id",
        F.length("body").alias("length"),
        F.xxhash64(F.substring("body", 1, PREFIX_CHARS)).alias("prefix_hash"),
        F.sha2("body", 256).alias("text_sha256"),
    ).checkpoint()
    coarse = ["length", "prefix_hash"]
    suspects = keys.groupBy(*coarse).count().where("count > 1").select(*coarse)
    groups = (
        keys.join(suspects, coarse, "left_semi")
        .groupBy("text_sha256")
        .agg(F.min("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
        .where("group_size > 1")
    )
    keep_id = F.coalesce("keep_id", "doc_id")
    return keys.join(groups, "text_sha256", "left").select(
        "doc_id",
        keep_id.alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).alias("group_size"),
        (F.col("doc_id") == keep_id).alias("kept"),
        "text_sha256",
    )


def drop_duplicates(docs: DataFrame) -> DataFrame:
    """``docs`` without the rows whose text equals that of a row with a smaller ``doc_id``."""
    dropped = mark_duplicates(docs).where("NOT kept").select("doc_id")
    return docs.join(dropped, "doc_id", "left_anti").select(*docs.columns)

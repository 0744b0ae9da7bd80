"""Corpus jobs over a folder with ``documents``, ``labels`` and ``embeddings`` Parquet tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.llm import (
    byte_bpe,
    exact_dedup,
    licenses,
    line_dedup,
    ngram_join,
    packing,
    pii,
    quality,
    quality_rules,
    token_alignment,
    topk_search,
    toxicity,
)


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _fold(n: int) -> Column:
    """A document's fold for held-out tests, from a checksum of its id."""
    return F.crc32(F.col("doc_id").cast("string")) % n


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document; labels of fold 2 of 4 are held out."""
    labels = _table(spark, folder, "labels").where(_fold(4) != 2)
    scored = quality.score_quality(_table(spark, folder, "documents"), labels)
    predicted = (F.col("score") >= 0.7).cast("int").alias("predicted")
    return scored.select("doc_id", (_fold(4) == 2).alias("held_out"), "score", predicted)


def byte_bpe_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of every document's byte-level BPE ids and of the text decoded from them."""
    return byte_bpe.token_digests(_table(spark, folder, "documents"), byte_bpe.default_ranks_path())


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five best matches of every fiftieth embedding among all others."""
    vectors = _table(spark, folder, "embeddings").select(
        "vec_id", topk_search.whole_weights(F.col("embedding")).alias("weights")
    )
    return topk_search.top_k(vectors, F.col("vec_id") % 50 == 0, k=5)


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """For every document, the document that stands for all texts equal to its own."""
    return exact_dedup.mark_duplicates(_table(spark, folder, "documents"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """All documents as pieces of training sequences of 4096 tokens."""
    return packing.pack_documents(_table(spark, folder, "documents"), packing.default_tokenizer_path())


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity score of every document; labels of fold 0 of 5 are held out."""
    labels = _table(spark, folder, "labels").where(_fold(5) != 0)
    scored = toxicity.score_toxicity(_table(spark, folder, "documents"), labels)
    predicted = (F.col("score") >= 0.5).cast("int").alias("predicted")
    return scored.select("doc_id", (_fold(5) == 0).alias("held_out"), "score", predicted)


def license_notices(spark: SparkSession, folder: str) -> DataFrame:
    """Every license notice in the documents, with its place and differences in wording."""
    return licenses.find_licenses(_table(spark, folder, "documents"))


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Places of personal data in every document."""
    return pii.find_personal_data(_table(spark, folder, "documents"))


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share at least 85% of their four-word shingles."""
    return ngram_join.similar_documents(_table(spark, folder, "documents"), n=4, percent=85)


def documents_without_repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the lines that nearly repeat an earlier line of the corpus."""
    return line_dedup.drop_repeated_lines(_table(spark, folder, "documents"))


def rule_based_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Counts of every document, and whether it passes the length and repetition rules and all others."""
    base = F.array(*(F.lit(rule.name) for rule in quality_rules.LENGTH_AND_REPETITION))
    return quality_rules.apply_rules(_table(spark, folder, "documents")).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        F.arrays_overlap("failed", base).alias("base_failed"),
        (F.size("failed") == 0).alias("kept"),
        "failed",
    )


def aligned_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """How a byte-level and a piece tokenizer line up in every document."""
    paths = token_alignment.default_tokenizer_paths()
    return token_alignment.align_documents(_table(spark, folder, "documents"), *paths)[0]

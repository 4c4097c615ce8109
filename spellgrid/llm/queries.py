"""Queries that run each corpus operator on a data directory's full tables with production settings."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spellgrid.llm.byte_network import ByteNetwork
from spellgrid.llm.decontamination import benchmark_overlap
from spellgrid.llm.embedding_dedup import embedding_duplicates
from spellgrid.llm.frames import materialize
from spellgrid.llm.language_model import score_documents
from spellgrid.llm.line_dedup import remove_repeated_lines
from spellgrid.llm.mixing import sample_mixture, keyword_topic, rake, token_count
from spellgrid.llm.near_duplicates import near_duplicate_classes
from spellgrid.llm.quality import fit_quality_classifier, score_quality
from spellgrid.llm.sharding import assign_shards
from spellgrid.llm.substring_dedup import remove_repeated_substrings
from spellgrid.llm.texts import select_id_and_text
from spellgrid.llm.token_files import read_token_files, write_token_files
from spellgrid.scratch import new_path
from spellgrid.sources.inputs import read_table

SHARDS = 40
TOKENIZER = "byte_bpe_50k.json"

# The documents have no topic column, so topics are assigned by keyword matching.
TOPIC_KEYWORDS = {
    "legal": ("Licens", "licens", "Copyright", "rights reserved"),
    "technical": ("http://", "https://", "_key", "_KEY", "token", "password"),
    "contact": ("@",),
}
# Smoothing exponents: a value's sample share is proportional to its corpus share to this power.
MIXTURE_TARGETS = {"topic": 0.9, "lang": 0.7, "source": 0.7}
MIXTURE_FRACTION = 0.5


def packed_token_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus as bit-packed token ids and read back per-document metadata."""
    return store_tokens(read_table(spark, data_dir, "documents"))


def store_tokens(
    documents: DataFrame,
    output_dir: str | None = None,
    tokenizer_file: str | None = None,
) -> DataFrame:
    """Write token files and return each stored document's position, length and checksum.

    By default, writes to the shared scratch directory and loads the tokenizer from
    ``TOKENIZER_DIR``.
    """
    spark = documents.sparkSession
    output_dir = output_dir or new_path(spark, "tokens")
    tokenizer_file = tokenizer_file or default_tokenizer_uri()
    write_token_files(documents, output_dir, tokenizer_file)
    return read_token_files(spark, output_dir, with_ids=False)


def default_tokenizer_uri() -> str:
    return f"file:{Path(os.environ['TOKENIZER_DIR'], TOKENIZER).absolute()}"


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words in each document that are covered by 13-grams from the benchmark."""
    documents, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return benchmark_overlap(documents, benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a trigram model trained on six of seven folds."""
    scores = score_documents(read_table(spark, data_dir, "documents"), ~is_held_out(7))
    held_out = (~F.col("trained")).alias("held_out")
    return scores.select(
        "doc_id", held_out, "n_tokens", "n_known", "train_tokens", "base_score", "score"
    )


def repeated_substrings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate 100-byte substrings, keeping first occurrences, and return per-document stats."""
    return remove_repeated_substrings(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_bytes",
        "n_removed",
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def shuffled_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shuffle the documents into 40 shards whose row counts differ by at most one."""
    doc_metadata = select_id_and_text(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        (F.octet_length("text").cast("long") + 16).alias("size"),
        F.crc32("text").alias("text_crc32"),
        F.lit("rows").alias("law"),
    )
    return assign_shards(doc_metadata, SHARDS).select(
        *doc_metadata.columns,
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
        "row_number",
    )


def embedding_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link embeddings with cosine similarity >= 0.9 and keep one per connected component."""
    return embedding_duplicates(read_table(spark, data_dir, "embeddings"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document's quality with a model trained with a quarter of the labels held out."""
    documents = read_table(spark, data_dir, "documents")
    scored = score_quality(documents, quality_network(spark, data_dir))
    return scored.select(
        "doc_id", is_held_out(4).alias("held_out"), "score", "predicted"
    )


def quality_network(spark: SparkSession, data_dir: str) -> ByteNetwork:
    """Fit the quality classifier to the labels that are not held out."""
    documents, labels = (
        read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    return fit_quality_classifier(documents, labels.filter(~is_held_out(4)))


def text_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents whose word edit similarity is at least 0.8."""
    return near_duplicate_classes(read_table(spark, data_dir, "documents"))


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's inclusion probability and selection flag for a balanced sample."""
    docs_with_topic = _with_topic(read_table(spark, data_dir, "documents"))
    token_count_col = token_count("text").alias("n_tokens")
    # Raking and sampling need only these columns, so materialize them to scan the text only once.
    doc_metadata = materialize(
        docs_with_topic.select("doc_id", "source", "lang", "topic", token_count_col)
    )
    return _sample_balanced_mixture(doc_metadata, "n_tokens")


def balanced_sample(documents: DataFrame) -> DataFrame:
    """Add ``topic`` and sample half of the tokens, smoothing the topic, language and source mix."""
    return _sample_balanced_mixture(_with_topic(documents), token_count("text"))


def _with_topic(documents: DataFrame) -> DataFrame:
    return documents.withColumn(
        "topic", keyword_topic("text", TOPIC_KEYWORDS, "general")
    )


def _sample_balanced_mixture(
    documents: DataFrame, token_count_col: Column | str
) -> DataFrame:
    return sample_mixture(
        documents, rake(documents, MIXTURE_TARGETS, token_count_col, MIXTURE_FRACTION)
    )


def repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate lines and runs of lines, keeping first occurrences, and return the cleaned text."""
    documents = read_table(spark, data_dir, "documents")
    cleaned = remove_repeated_lines(
        documents, min_run=2, gram_lines=1, single_lines=True
    )
    n_removed = F.size("removed_lines").alias("n_removed")
    return cleaned.select("doc_id", "n_lines", n_removed, "removed_lines", "text")


def is_held_out(n_folds: int) -> Column:
    """Return whether a row is in the holdout fold when ids are hashed into ``n_folds`` folds."""
    return (
        F.crc32(F.col("doc_id").cast("string").cast("binary")) % n_folds
    ).eqNullSafe(2)

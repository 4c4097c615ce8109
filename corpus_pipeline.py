"""Build a tokenised training set from raw documents: filter, deduplicate, decontaminate, mix, pack.

Every stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the data directory, and processes
the full output of the previous stage. See the operator docstrings for how nulls, empty texts and
duplicate rows are handled. All stages except the last preserve their input columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spellgrid.llm import queries
from spellgrid.llm.decontamination import decontaminate
from spellgrid.llm.near_duplicates import drop_near_duplicates
from spellgrid.llm.quality import drop_low_quality_documents
from spellgrid.scratch import stage, staging_scope
from spellgrid.sources.inputs import read_table


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the quality classifier trained on the data in ``sf_dir``."""
    return drop_low_quality_documents(docs, queries.quality_network(spark, sf_dir))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one document per group of exact and near duplicates."""
    return drop_near_duplicates(docs)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which at least 5% of the text overlaps the benchmark."""
    return decontaminate(docs, read_table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample documents to match the target proportions of sources, languages and topics."""
    nested_df = docs.select(
        "doc_id", "text", "source", "lang", F.struct("*").alias("document")
    )
    return queries.balanced_sample(nested_df).filter("sampled").select("document.*")


def pack_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write bit-packed token files and return per-document metadata derived from them."""
    return queries.store_tokens(docs)


STAGES = [
    ("quality", filter_by_quality),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_contaminated),
    ("mixing", mix_sources),
    ("token_ids", pack_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the pipeline on ``documents``, writing each stage's output to the shared directory."""
    docs = read_table(spark, sf_dir, "documents")
    *filter_stages, (_, final_stage) = STAGES
    with staging_scope(spark):
        for _, transform in filter_stages:
            docs = stage(transform(spark, docs, sf_dir))
        result_df = final_stage(spark, docs, sf_dir)
    return stage(result_df)

"""Train a quality classifier on labelled documents and use it to score a corpus.

The ``byte_network`` model is trained on a bounded sample. Its few thousand weights are serialized
with the tasks, which score each text in full without a shuffle. Text is the only input feature.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spellgrid.llm.byte_network import (
    CHUNK_BYTES,
    ByteNetwork,
    count_chunks,
    extract_chunks,
)
from spellgrid.llm.texts import TextBuffer, select_id_and_text, release_memory
from spellgrid.llm.vectors import offsets_of, segment_ids, concat_ranges

THRESHOLD = 0.7


def fit_quality_classifier(
    documents: DataFrame,
    labels: DataFrame,
    sample_rows: int = 8000,
    sample_chunks: int = 8,
    steps: int = 800,
    seed: int = 0,
) -> ByteNetwork:
    """Train the classifier on ``labels``, which has ``doc_id`` and ``quality`` (0 or 1) columns.

    Samples up to ``sample_rows`` labelled documents by id hash, and up to ``sample_chunks`` evenly
    spaced chunks from each. Null labels and labels with no matching document are ignored, and
    multiple labels for the same id are averaged. With no labels, the model scores every text 0.5.
    """
    sample = _sample_labelled_documents(
        documents, labels, sample_rows, sample_chunks, seed
    )
    network = ByteNetwork.fit(*_to_training_arrays(sample.toArrow()), steps, seed)
    release_memory()
    return network


def score_quality(
    documents: DataFrame, network: ByteNetwork, threshold: float = THRESHOLD
) -> DataFrame:
    """Add ``score`` (0 to 1) and ``predicted``, replacing any existing columns with those names.

    ``predicted`` is 1 when ``score >= threshold``. Null text is scored as an empty string. Each row
    is scored independently, using only its text. Empty input produces an empty result.
    """
    scored = documents.withColumn("score", _quality_score(network))
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def drop_low_quality_documents(
    documents: DataFrame, network: ByteNetwork, threshold: float = THRESHOLD
) -> DataFrame:
    """Keep the rows whose quality score is at least ``threshold``, preserving all columns."""
    return documents.filter(_quality_score(network) >= threshold)


def _sample_labelled_documents(
    documents: DataFrame,
    labels: DataFrame,
    sample_rows: int,
    sample_chunks: int,
    seed: int,
) -> DataFrame:
    texts = select_id_and_text(documents)
    sample_key = F.xxhash64("doc_id", F.lit(seed))
    valid_labels = labels.select(
        F.col("doc_id").cast("long"), F.col("quality").cast("double")
    ).dropna()
    mean_labels = valid_labels.groupBy("doc_id").agg(F.avg("quality").alias("label"))
    sampled_labels = (
        mean_labels.join(texts, "doc_id", "semi").orderBy(sample_key).limit(sample_rows)
    )

    @F.arrow_udf("ARRAY<SHORT>")
    def sample_text_chunks(text_array: pa.Array) -> pa.Array:
        buffer = TextBuffer.of(text_array)
        chunk_counts = count_chunks(buffer)
        sample_counts = np.minimum(chunk_counts, sample_chunks)
        rows = segment_ids(sample_counts)
        ranks = concat_ranges(np.zeros_like(sample_counts), sample_counts)
        chunks = extract_chunks(
            buffer,
            rows,
            (2 * ranks + 1) * chunk_counts[rows] // (2 * sample_counts[rows]),
        )
        return pa.ListArray.from_arrays(
            offsets_of(sample_counts) * CHUNK_BYTES, chunks.ravel()
        )

    labelled_texts = texts.join(F.broadcast(sampled_labels), "doc_id")
    examples = labelled_texts.select(
        sample_key.alias("draw"), "label", sample_text_chunks("text").alias("chunks")
    )
    return examples.orderBy("draw", "chunks").limit(sample_rows)


def _to_training_arrays(sample: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    chunk_lists = sample["chunks"].combine_chunks()
    chunks = chunk_lists.flatten().to_numpy().reshape(-1, CHUNK_BYTES)
    chunk_counts = chunk_lists.value_lengths().to_numpy() // CHUNK_BYTES
    return chunks, chunk_counts, sample["label"].to_numpy()


def _quality_score(network: ByteNetwork) -> Column:
    @F.arrow_udf("DOUBLE")
    def predict_probability(texts: pa.Array) -> pa.Array:
        return pa.array(network.probabilities(TextBuffer.of(texts)))

    return predict_probability(F.col("text").cast("string"))

import numpy as np
import pyarrow as pa
import pytest

from spellgrid.llm import queries
from spellgrid.llm.byte_network import (
    CHUNK_BYTES,
    ByteNetwork,
    count_chunks,
    extract_chunks,
)
from spellgrid.llm.quality import (
    fit_quality_classifier,
    drop_low_quality_documents,
    score_quality,
)
from spellgrid.llm.texts import TextBuffer
from tests.llm.support import make_documents, edge_case_rows, random_text
from tests.support import make_dataframe, read_parquet_rows, collect_sorted

# Synthetic documents; those with even ids are deliberately corrupted.
ROWS = [
    (n, random_text(n, 50).replace(" ", " " if n % 2 else "### ")) for n in range(80)
]


def labels(spark, rows):
    return make_dataframe(spark, rows, "doc_id LONG, quality INT")


@pytest.fixture(scope="module")
def network(spark):
    edge_case_labels = [
        (900, 0),
        (904, 1),
        (904, 1),
        (905, None),
        (None, 1),
        (12345, 0),
    ]
    train_labels = labels(spark, [*[(n, n % 2) for n in range(60)], *edge_case_labels])
    return fit_quality_classifier(
        make_documents(spark, ROWS + edge_case_rows()), train_labels, steps=120
    )


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    model = ByteNetwork(
        *[w + rng.normal(0, 0.1, w.shape) for w in ByteNetwork.untrained(rng)]
    )
    texts = TextBuffer.of(pa.array([random_text(1, 9), random_text(2, 3)]))
    targets = np.array([1, 0])
    chunks = extract_chunks(texts, np.arange(2), np.zeros(2, int))
    for weights, gradient in zip(model, model.gradients(chunks[:, None], targets)):
        perturbation = rng.normal(0, 1e-7, weights.shape)
        losses = []
        for _ in range(2):
            losses.append(
                -np.log(np.abs(1 - targets - model.probabilities(texts))).mean()
            )
            weights += perturbation
        assert losses[1] - losses[0] == pytest.approx(
            (gradient * perturbation).sum(), rel=1e-3
        )


@pytest.mark.parametrize("length", [0, 1, CHUNK_BYTES, CHUNK_BYTES + 1, 241, 256])
def test_chunks_cover_every_byte(length):
    texts = TextBuffer.of(pa.array([b"before", bytes(range(length))]))
    num_chunks = count_chunks(texts)[1]
    symbols = extract_chunks(texts, np.ones(num_chunks, int), np.arange(num_chunks))
    assert set(symbols.ravel()) - {256} == set(range(length))


def test_only_later_occurrences_of_a_string_are_marked_as_repeats():
    (symbols,) = extract_chunks(
        TextBuffer.of(pa.array([b"word " * 5])), np.zeros(1, int), np.zeros(1, int)
    )
    assert symbols.tolist() == [
        *b"word word wo",
        *[257] * 13,
        *[256] * (CHUNK_BYTES - 25),
    ]


def test_filters_unseen_documents_and_preserves_columns(spark, network):
    unseen = make_documents(spark, ROWS[60:])
    filtered = drop_low_quality_documents(unseen, network)
    assert filtered.columns == unseen.columns
    assert collect_sorted(filtered, "doc_id", "text") == ROWS[61::2]


def test_corrupted_suffix_lowers_score_of_long_text(network):
    clean_text = random_text(1, 3000)
    clean_score, corrupted_score = network.probabilities(
        TextBuffer.of(pa.array([clean_text, clean_text + ROWS[0][1] * 400]))
    )
    assert corrupted_score < 0.5 < clean_score


def test_scores_edge_case_rows(spark, network):
    scores = collect_sorted(
        score_quality(make_documents(spark, edge_case_rows()), network),
        "doc_id",
        "score",
    )
    assert len(scores) == len(edge_case_rows()) and all(
        0 <= score <= 1 for _, score in scores
    )
    assert dict(scores)[900] == pytest.approx(dict(scores)[901], rel=1e-4)
    assert score_quality(make_documents(spark, []), network).collect() == []


def test_without_labels_every_score_is_one_half(spark):
    untrained = fit_quality_classifier(make_documents(spark, []), labels(spark, []))
    assert (
        collect_sorted(
            score_quality(make_documents(spark, ROWS[:2]), untrained), "score"
        )
        == [(0.5,)] * 2
    )


def test_per_class_recall_on_held_out_documents(spark, data_dir):
    held_out = queries.quality_scores(spark, data_dir).filter("held_out")
    predictions = dict(collect_sorted(held_out, "doc_id", "predicted"))
    label_rows = [
        row
        for row in read_parquet_rows(data_dir, "labels")
        if row["doc_id"] in predictions
    ]
    for label, min_recall in [(0, 0.8), (1, 0.97)]:
        class_predictions = [
            predictions[row["doc_id"]] for row in label_rows if row["quality"] == label
        ]
        assert class_predictions.count(label) >= min_recall * len(class_predictions) > 0

import math
import random
from collections import Counter
from unittest.mock import Mock

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from spellgrid.llm import queries
from spellgrid.llm.language_model import BackoffAutomaton, Ngrams, score_documents
from tests.llm.support import (
    make_documents,
    sort_rows,
    edge_case_rows,
    random_text,
    extract_words,
)

START, END = " start", " end"


def positions(text, order):
    """Return a ``(history, token)`` pair for each word and for the end marker."""
    tokens = [START, *extract_words(text), END]
    return [
        (tuple(tokens[max(i - order + 1, 0) : i]), tokens[i])
        for i in range(1, len(tokens))
    ]


def brute_force_scores(rows, is_training_doc, order, smoothing=8.0):
    ngram_counts = Counter()
    history_counts = Counter()
    for text in (text for doc_id, text in rows if is_training_doc(doc_id)):
        for history, token in positions(text, order):
            for start in range(len(history) + 1):
                ngram_counts[history[start:], token] += 1
                history_counts[history[start:]] += 1
    vocab_size = sum(history == () for history, _ in ngram_counts)

    def probability(history, token):
        if not history:
            return (ngram_counts[(), token] + 1) / (history_counts[()] + vocab_size + 1)
        prior = smoothing * max(history_counts[history], 1) ** 0.75
        smoothed = ngram_counts[history, token] + prior * probability(
            history[1:], token
        )
        return smoothed / (history_counts[history] + prior)

    for doc_id, text in rows:
        ngrams = positions(text, order)
        num_known = sum(ngram_counts[(), token] > 0 for _, token in ngrams)
        unigram_score = sum(math.log10(probability((), token)) for _, token in ngrams)
        score = sum(math.log10(probability(*ngram)) for ngram in ngrams)
        yield doc_id, is_training_doc(doc_id), len(ngrams), num_known, history_counts[
            ()
        ], unigram_score, score


@pytest.mark.parametrize("order", [1, 3, 4])
def test_scores_across_multiple_blocks_match_brute_force(spark, order):
    rng = random.Random(order)
    texts = [
        " ".join([*rng.choices("aAbcde", k=n % 40), random_text(n, n % 5)])
        for n in range(90)
    ]
    rows = [*enumerate(texts), *edge_case_rows()]
    train_filter = F.col("doc_id") % 4 > 0
    scores = score_documents(
        make_documents(spark, rows), train_filter, order, block_bytes=900
    )
    expected = brute_force_scores(
        rows, lambda n: n is not None and n > 0 and n % 4 > 0, order
    )
    for actual_row, expected_row in zip(
        sort_rows(scores.collect()), sort_rows(expected), strict=True
    ):
        assert actual_row[:5] == expected_row[:5]
        assert actual_row[5:] == pytest.approx(expected_row[5:])


def test_probabilities_sum_to_one_for_each_state():
    block = pa.record_batch(
        {"text": ["a b a c", "b a b", "", "a"], "trained": [True] * 4}
    )
    ngrams = Ngrams.of(block, 3)
    automaton = BackoffAutomaton.of(ngrams, ngrams.labels, smoothing=1.0)
    for state in range(len(automaton.failure_weights)):
        if (
            state > ngrams.labels
            and ngrams.edges[state] % ngrams.labels == ngrams.labels - 1
        ):
            continue
        _, weights = automaton.step(
            np.full(ngrams.labels, state), np.arange(ngrams.labels)
        )
        oov_probability = 1 / (ngrams.counts[0] + ngrams.labels + 1)
        backoff_state = state
        while backoff_state:
            oov_probability *= 10 ** automaton.failure_weights[backoff_state]
            backoff_state = automaton.failure_targets[backoff_state]
        assert (10**weights).sum() + oov_probability == pytest.approx(1)


def test_scoring_avoids_argsort_and_limits_arc_searches(monkeypatch):
    # The texts are synthetic.
    block = pa.record_batch(
        {"text": [random_text(n, 500) for n in range(8)], "trained": [True] * 8}
    )
    ngrams = Ngrams.of(block, 3)
    automaton = BackoffAutomaton.of(ngrams, ngrams.labels, smoothing=8.0)
    searchsorted_spy = Mock(wraps=np.searchsorted)
    argsort_spy = Mock(wraps=np.argsort)
    monkeypatch.setattr(np, "searchsorted", searchsorted_spy)
    monkeypatch.setattr(np, "argsort", argsort_spy)
    total = automaton.traverse(ngrams.tokens).sum()
    expected = brute_force_scores(
        list(enumerate(block["text"].to_pylist())), lambda _: True, 3
    )
    assert total == pytest.approx(sum(score for *_, score in expected))
    assert (
        sum(len(call.args[1]) for call in searchsorted_spy.call_args_list)
        < len(ngrams.tokens) / 3
    )
    assert not argsort_spy.called


def test_handles_empty_input_and_empty_training_set(spark):
    assert score_documents(make_documents(spark, []), F.lit(True)).collect() == []
    untrained = score_documents(
        make_documents(spark, [(1, "a b"), (2, None)]), F.lit(False)
    )
    assert sort_rows(untrained.collect()) == [
        (1, False, 3, 0, 0, 0, 0),
        (2, False, 1, 0, 0, 0, 0),
    ]


def test_model_outperforms_unigram_baseline_on_held_out_documents(spark, data_dir):
    held_out = queries.language_model_scores(spark, data_dir).filter("held_out")
    score, unigram_score = held_out.agg(F.sum("score"), F.sum("base_score")).first()
    assert unigram_score < score < 0

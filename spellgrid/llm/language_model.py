"""Score texts with an n-gram model represented as a weighted backoff automaton.

A state is a context seen in training. Its arcs carry the smoothed probabilities of the words that
follow it, and its failure arc leads to the context without its oldest word, weighted by the
probability mass left for all other words. The model is unpruned, so it is as large as the corpus
and is never held on one machine. Each block of documents receives the corpus-wide counts of its
own n-grams, builds the reachable part of the automaton, and traverses it from left to right.

Words are matched across blocks by 63-bit hashes, and longer n-grams by 56-bit hashes.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spellgrid.llm.block_totals import (
    materialize_blocks,
    aggregate_by_key,
    map_blocks_with_totals,
)
from spellgrid.llm.frames import tidy
from spellgrid.llm.texts import WHITE_SPACE, TokenizedTexts, select_id_and_text
from spellgrid.llm.vectors import (
    combine_hashes,
    offsets_of,
    is_run_start,
    sort_with_indices,
)

_ROOT = 0
_END_HASH = np.uint64(1)
_NGRAM_MASK = ~np.uint64(0xFF)
# Vocabulary size grows roughly as the token count raised to this exponent (Heaps' law).
_NOVELTY_POWER = 0.75
# Shorter lanes mean more lookups per vectorized step, which improves their memory locality.
_LANE_TOKENS = 16
_SCORES_SCHEMA = (
    "doc_id LONG, trained BOOLEAN, n_tokens LONG, n_known LONG, train_tokens LONG, "
    "base_score DOUBLE, score DOUBLE"
)


@tidy
def score_documents(
    documents: DataFrame,
    train: Column,
    order: int = 3,
    smoothing: float = 8.0,
    block_bytes: int = 6 << 20,
) -> DataFrame:
    """Train on the rows where ``train`` is true, and score every row.

    Text is split on ASCII whitespace, A to Z are lowercased, and one end token is appended.
    With ``N`` training tokens, ``V`` of them distinct, a token seen ``c`` times has the unigram
    probability ``(c + 1) / (N + V + 1)``. Given a context ``h``, its probability is
    ``(c(h w) + m * p) / (c(h) + m)``, where ``p`` is its probability given the shorter context and
    ``m = smoothing * c(h) ** 0.75`` is the weight of that prior.

    Returns ``doc_id, trained, n_tokens, n_known, train_tokens`` and the text's log10 probability
    under the unigram model (``base_score``) and the full model (``score``). A null or empty text
    is one end token, and a null ``train`` is false. Rows with null or duplicate ids are still
    counted and scored. Other columns are ignored. Without training rows, all scores are 0.
    """
    if order < 1 or smoothing <= 0:
        raise ValueError("order and smoothing must be positive")
    is_train = F.coalesce(train, F.lit(False)).alias("trained")
    blocks = materialize_blocks(select_id_and_text(documents, is_train), block_bytes)

    def count_ngrams(
        _: int, block: pa.RecordBatch
    ) -> tuple[np.ndarray, list[np.ndarray]]:
        ngrams = Ngrams.of(block, order)
        hashes, hash_order = sort_with_indices(ngrams.hashes)
        return hashes, [ngrams.counts[hash_order]]

    def is_vocab_word(hashes: np.ndarray, totals: np.ndarray) -> np.ndarray:
        return (hashes & 1 == 1) & (totals[0] > 0)

    totals_df = aggregate_by_key(blocks, count_ngrams, [np.add], is_vocab_word)
    vocab_size = totals_df.agg(F.sum("counted")).first()[0] or 0

    def score_block(_: int, block: pa.RecordBatch, totals: np.ndarray) -> pa.Table:
        ngrams = Ngrams.of(block, order)
        _, hash_order = sort_with_indices(ngrams.hashes)
        ngrams.counts[hash_order] = totals[0]
        automaton = BackoffAutomaton.of(ngrams, vocab_size, smoothing)
        tokens = ngrams.tokens
        starts = offsets_of(ngrams.lengths)[:-1]
        return pa.table(
            {
                "doc_id": block["doc_id"],
                "trained": block["trained"],
                "n_tokens": ngrams.lengths,
                "n_known": np.add.reduceat(
                    ngrams.counts[1 + tokens] > 0, starts, dtype=np.int64
                ),
                "train_tokens": np.full(len(block), ngrams.counts[_ROOT]),
                "base_score": np.add.reduceat(automaton.arc_weights[tokens], starts),
                "score": np.add.reduceat(automaton.traverse(tokens), starts),
            }
        )

    return map_blocks_with_totals(blocks, totals_df, 1, score_block, _SCORES_SCHEMA)


@dataclass(frozen=True)
class Ngrams:
    """A block's tokens and n-gram trie, with counts from the block's training rows.

    Node 0 is the empty n-gram, followed by the unigrams in vocabulary order with the end token
    last. ``levels`` holds the start offset of each order's nodes. A node's edge is ``parent *
    labels + last token``; edges are ascending. As a context, the end token marks a text's start.
    """

    tokens: np.ndarray
    lengths: np.ndarray
    labels: int
    levels: np.ndarray
    edges: np.ndarray
    suffixes: np.ndarray
    hashes: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(cls, block: pa.RecordBatch, order: int) -> Ngrams:
        words = TokenizedTexts.of(block["text"], WHITE_SPACE)
        eos_id = len(words.vocabulary)
        num_labels = len(words.vocabulary) + 1
        tokens = np.insert(words.ids, np.cumsum(words.counts), eos_id)
        is_train = np.repeat(
            block["trained"].to_numpy(zero_copy_only=False), words.counts + 1
        )
        word_hashes = np.append(words.vocabulary_hashes() | 1, _END_HASH)

        edges = [np.array([-1]), np.arange(num_labels)]
        suffixes = [np.zeros(1 + num_labels, np.int32)]
        hashes = [np.zeros(1, np.uint64), word_hashes]
        counts = [
            np.array([is_train.sum()]),
            np.bincount(tokens[is_train], minlength=num_labels),
        ]
        node_by_pos, level_start = tokens + 1, 1
        for length in range(2, order + 1):
            parents = np.roll(
                node_by_pos if length == 2 else node_by_pos * (tokens != eos_id), 1
            )
            positions = np.flatnonzero(parents)
            keys, key_order = sort_with_indices(
                (parents.astype(np.int64) * num_labels + tokens)[positions]
            )
            positions = positions[key_order]
            is_new_node = is_run_start(keys)
            run_starts = np.flatnonzero(is_new_node)
            node_ids = np.cumsum(is_new_node, dtype=np.int32) - 1
            level_edges = keys[run_starts]
            parent, label = np.divmod(level_edges, num_labels)
            hashes.append(
                combine_hashes(hashes[-1][parent - level_start], word_hashes[label])
                & _NGRAM_MASK
            )
            counts.append(
                np.bincount(node_ids[is_train[positions]], minlength=len(level_edges))
            )
            level_start += len(edges[-1])
            edges.append(level_edges)
            suffixes.append(node_by_pos[positions[run_starts]])
            if length < order:
                node_by_pos = np.zeros(len(tokens), np.int32)
                node_by_pos[positions] = level_start + node_ids
        levels = offsets_of([len(level_edges) for level_edges in edges])
        tables = map(np.concatenate, (edges, suffixes, hashes, counts))
        return cls(tokens, words.counts + 1, num_labels, levels, *tables)


@dataclass(frozen=True)
class BackoffAutomaton:
    """An automaton with arcs sorted by ``state * labels + token`` and one failure arc per state.

    Weights are log10 probabilities. The root has an arc for every token, so backoff terminates.
    ``first_arcs`` holds the start offset of each state's arcs, followed by the final end offset.
    """

    labels: int
    memory: int
    arcs: np.ndarray
    first_arcs: np.ndarray
    arc_weights: np.ndarray
    arc_targets: np.ndarray
    failure_weights: np.ndarray
    failure_targets: np.ndarray

    @classmethod
    def of(cls, ngrams: Ngrams, vocab_size: int, smoothing: float) -> BackoffAutomaton:
        counts = ngrams.counts
        num_labels = ngrams.labels
        levels = ngrams.levels
        num_states = levels[-2]
        prior = smoothing * np.maximum(counts[:num_states], 1) ** _NOVELTY_POWER
        mass = counts[:num_states] + prior
        probs = (counts + 1) / (counts[_ROOT] + vocab_size + 1)
        for start, stop in pairwise(levels[2:]):
            parent = ngrams.edges[start:stop] // num_labels
            backoff = ngrams.suffixes[start:stop]
            probs[start:stop] = counts[start:stop] + prior[parent] * probs[backoff]
            probs[start:stop] /= mass[parent]

        is_arc = counts > 0
        is_arc[_ROOT], is_arc[1 : 1 + num_labels] = False, True
        nodes = np.flatnonzero(is_arc)
        arcs = ngrams.edges[nodes]
        sources = arcs // num_labels
        first_arcs = offsets_of(np.bincount(sources, minlength=num_states)).astype(
            np.int32
        )
        targets = np.where(
            nodes < num_states, nodes.astype(np.int32), ngrams.suffixes[nodes]
        )
        start_state = targets[num_labels - 1]
        targets[arcs - sources * num_labels == num_labels - 1] = start_state
        weights = np.log10(probs[nodes])
        failure_weights = np.log10(prior / mass)
        context_len = len(levels) - 3
        return cls(
            num_labels,
            context_len,
            arcs,
            first_arcs,
            weights,
            targets,
            failure_weights,
            ngrams.suffixes,
        )

    def find(
        self, states: np.ndarray, tokens: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the arc index for each (state, token) pair, and whether that arc exists.

        The root's arcs are indexed by token, and most other states have a single arc, so only the
        remaining states need a binary search.
        """
        queries = states * self.labels + tokens
        arc = np.where(states == _ROOT, tokens, self.first_arcs[states])
        num_arcs = self.first_arcs[states + 1] - arc
        arc_keys = self.arcs.take(arc, mode="clip")
        pending = np.flatnonzero((num_arcs > 1) & (arc_keys < queries))
        # Search in ascending order to keep the arcs in the CPU cache.
        sorted_queries, order = sort_with_indices(queries[pending])
        pending = pending[order]
        indices = np.searchsorted(self.arcs, sorted_queries)
        arc[pending], arc_keys[pending] = indices, self.arcs.take(indices, mode="clip")
        return arc, arc_keys == queries

    def step(
        self, states: np.ndarray, tokens: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Consume one token per state; return the next states and the accumulated weights."""
        states, weights = states.astype(np.int64), np.zeros(len(states))
        pending = np.arange(len(states))
        while len(pending):
            arc, found = self.find(states[pending], tokens[pending])
            matched = pending[found]
            arc = arc[found]
            pending = pending[~found]
            weights[matched] += self.arc_weights[arc]
            states[matched] = self.arc_targets[arc]
            weights[pending] += self.failure_weights[states[pending]]
            states[pending] = self.failure_targets[states[pending]]
        return states, weights

    def traverse(self, tokens: np.ndarray) -> np.ndarray:
        """Return the log10 probability of each token in the concatenated texts.

        Tokens are split into lanes that advance in lockstep. A state depends on only the last few
        tokens, so each lane recovers its initial state by first consuming the tokens before it.
        """
        lane_starts = np.arange(0, len(tokens), _LANE_TOKENS)
        states = np.full(len(lane_starts), _ROOT)
        weights = np.empty((_LANE_TOKENS, len(lane_starts)))
        for offset in range(-self.memory, _LANE_TOKENS):
            states, step_weights = self.step(
                states, tokens.take(lane_starts + offset, mode="wrap")
            )
            weights[max(offset, 0)] = step_weights
        return weights.T.ravel()[: len(tokens)]

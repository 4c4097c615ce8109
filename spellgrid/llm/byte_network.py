"""A small byte-level convolutional network for text classification.

Each text is split into overlapping chunks, whose bytes are embedded, convolved and max-pooled.
A hidden layer maps the pooled features to a logit per chunk, and the sigmoid of the mean logit
is the text's probability.

The filters are too narrow to detect repeated words. To expose repetition, the last byte of any
8-byte sequence seen earlier in the chunk is replaced by a special symbol, much like a
back-reference in a compressor.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from spellgrid.llm.texts import TextBuffer
from spellgrid.llm.vectors import offsets_of, segment_ids, mix64, concat_ranges

CHUNK_BYTES = 128
CHUNK_STRIDE = 112

_BEYOND_TEXT, _REPEATED, _SYMBOLS = 256, 257, 258
_EMBEDDING = 8
_FILTER_BYTES = 5
_FILTERS = 32
_HIDDEN = 32
_CHUNKS_PER_BATCH = 64
_TEXTS_PER_STEP, _CHUNKS_PER_TEXT = 32, 2
_LEARNING_RATE, _WEIGHT_DECAY = 0.01, 0.01


def count_chunks(texts: TextBuffer) -> np.ndarray:
    """Return the number of chunks per text; an empty text has one."""
    return 1 + -(-np.maximum(texts.lengths - CHUNK_BYTES, 0) // CHUNK_STRIDE)


def extract_chunks(
    texts: TextBuffer, rows: np.ndarray, chunk_indices: np.ndarray
) -> np.ndarray:
    """Return the given chunks' symbols. Last chunks are end-aligned; short texts are padded."""
    text_starts = texts.offsets[rows]
    text_ends = texts.offsets[rows + 1]
    starts = np.maximum(
        np.minimum(text_starts + chunk_indices * CHUNK_STRIDE, text_ends - CHUNK_BYTES),
        text_starts,
    )
    positions = starts[:, None] + np.arange(CHUNK_BYTES)
    in_bounds = positions < text_ends[:, None]
    symbols = np.full(positions.shape, _BEYOND_TEXT, np.int16)
    symbols[in_bounds] = texts.data[positions[in_bounds]]
    return _mark_repeats(symbols)


def _mark_repeats(chunks: np.ndarray) -> np.ndarray:
    ends = np.arange(7, CHUNK_BYTES, dtype=np.uint64)
    shape = len(chunks), len(ends)
    ngrams = np.ndarray(shape, "<u8", chunks.astype(np.uint8), strides=(CHUNK_BYTES, 1))
    keys = np.sort(mix64(ngrams) << 8 | ends)
    rows, cols = ((keys[:, 1:] ^ keys[:, :-1]) < 256).nonzero()
    positions = keys[rows, cols + 1] & 255
    chunks[rows, positions] = np.where(
        chunks[rows, positions] == _BEYOND_TEXT, _BEYOND_TEXT, _REPEATED
    )
    return chunks


class ByteNetwork(NamedTuple):
    embedding: np.ndarray
    filters: np.ndarray
    hidden: np.ndarray
    hidden_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    @classmethod
    def untrained(cls, rng: np.random.Generator) -> ByteNetwork:
        """Initialise random weights and a zero output layer, so that every text scores 0.5."""
        fan_in = _FILTER_BYTES * _EMBEDDING
        weights = (
            rng.normal(0, 0.5, (_SYMBOLS, _EMBEDDING)),
            rng.normal(0, fan_in**-0.5, (fan_in, _FILTERS)),
            rng.normal(0, _FILTERS**-0.5, (_FILTERS, _HIDDEN)),
            *map(np.zeros, (_HIDDEN, _HIDDEN, 1)),
        )
        return cls(*(array.astype(np.float32) for array in weights))

    @classmethod
    def fit(
        cls,
        chunks: np.ndarray,
        counts: np.ndarray,
        labels: np.ndarray,
        steps: int,
        seed: int,
    ) -> ByteNetwork:
        """Minimise cross-entropy with Adam. Text ``i`` has ``counts[i]`` consecutive chunks."""
        rng = np.random.default_rng(seed)
        network = cls.untrained(rng)
        offsets = offsets_of(counts)
        first_moments, second_moments = (
            [np.zeros_like(weights) for weights in network] for _ in range(2)
        )
        for step in range(1, steps + 1 if len(labels) else 0):
            rows = rng.integers(len(labels), size=(_TEXTS_PER_STEP, 1))
            chunk_indices = offsets[rows] + rng.integers(
                counts[rows], size=(len(rows), _CHUNKS_PER_TEXT)
            )
            gradients = network.gradients(chunks[chunk_indices], labels[rows[:, 0]])
            learning_rate = _LEARNING_RATE * min(1, 2 * (1 - step / steps))
            for weights, gradient, m, v in zip(
                network, gradients, first_moments, second_moments
            ):
                m += 0.1 * (gradient - m)
                v += 0.01 * (gradient**2 - v)
                update = m / (1 - 0.9**step) / (np.sqrt(v / (1 - 0.99**step)) + 1e-8)
                weights -= learning_rate * (update + _WEIGHT_DECAY * weights)
        return network

    def probabilities(self, texts: TextBuffer) -> np.ndarray:
        """Predict one probability per text from the mean logit of its chunks."""
        counts = count_chunks(texts)
        rows = segment_ids(counts)
        chunk_indices = concat_ranges(np.zeros_like(counts), counts)
        logits = np.empty(len(rows))
        for start in range(0, len(rows), _CHUNKS_PER_BATCH):
            batch = slice(start, start + _CHUNKS_PER_BATCH)
            pooled = self._responses(
                extract_chunks(texts, rows[batch], chunk_indices[batch])
            ).max(axis=0)
            logits[batch] = self._activations(pooled) @ self.output + self.output_bias
        return _sigmoid(np.bincount(rows, logits, len(counts)) / counts)

    def gradients(self, chunks: np.ndarray, labels: np.ndarray) -> ByteNetwork:
        """Compute the gradient of the mean loss for chunks of shape (text, chunk, byte)."""
        flat_chunks = chunks.reshape(-1, CHUNK_BYTES)
        feature_maps = self._responses(flat_chunks)
        pooled = feature_maps.max(axis=0)
        activations = self._activations(pooled)
        logits = (activations @ self.output + self.output_bias).reshape(
            chunks.shape[:2]
        )

        errors = (_sigmoid(logits.mean(axis=1)) - labels).astype(pooled.dtype) / len(
            flat_chunks
        )
        grad_logits = errors.repeat(chunks.shape[1])
        grad_hidden = np.outer(grad_logits, self.output) * (activations > 0)
        grad_pooled = grad_hidden @ self.hidden.T
        # Max pooling backpropagates only through each filter's argmax window.
        max_positions = feature_maps.argmax(axis=0)[:, :, None] + np.arange(
            _FILTER_BYTES
        )
        symbols = flat_chunks[np.arange(len(flat_chunks))[:, None, None], max_positions]
        windows = self.embedding.take(symbols, axis=0).reshape(*pooled.shape, -1)
        grad_windows = (grad_pooled[:, :, None] * self.filters.T).reshape(
            -1, _EMBEDDING
        )
        grad_embedding = [
            np.bincount(symbols.ravel(), d, len(self.embedding)) for d in grad_windows.T
        ]
        return ByteNetwork(
            np.stack(grad_embedding, axis=1),
            np.einsum("cfw,cf->wf", windows, grad_pooled),
            pooled.T @ grad_hidden,
            grad_hidden.sum(axis=0),
            grad_logits @ activations,
            grad_logits.sum(keepdims=True),
        )

    def _responses(self, chunks: np.ndarray) -> np.ndarray:
        """Embed and convolve the chunks into feature maps of shape (position, chunk, filter)."""
        symbols = np.lib.stride_tricks.sliding_window_view(
            chunks.T, _FILTER_BYTES, axis=0
        )
        windows = self.embedding.take(symbols, axis=0).reshape(-1, len(self.filters))
        return (windows @ self.filters).reshape(len(symbols), len(chunks), _FILTERS)

    def _activations(self, pooled: np.ndarray) -> np.ndarray:
        return np.maximum(pooled @ self.hidden + self.hidden_bias, 0)


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))

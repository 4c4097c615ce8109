"""Encode blocks of text as token ids using a Hugging Face ``tokenizers`` definition."""

from __future__ import annotations

import json
import string
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from spellgrid.llm.texts import TextBuffer
from spellgrid.llm.vectors import offsets_of, slice_by_weight

_CACHE_BYTES = 20 << 20
_BYTES_PER_CALL = 1 << 12

_LETTERS = string.ascii_letters.encode()
_OTHER_ASCII = bytes(code for code in range(128) if code not in _LETTERS)
# UTF-8 lead bytes of all characters that could count as whitespace.
_WHITESPACE_LEAD_BYTES = bytes([*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3, 0xEF])


class BlockEncoder:
    """Caching encoder whose output matches tokenizing each full text without special tokens.

    A plain byte-level tokenizer never merges across the space before a word, or from a letter
    into a non-letter ASCII character. Texts are split at these boundaries, and each distinct piece
    is encoded once. Splitting is skipped for other tokenizers and texts containing an added token.
    """

    def __init__(self, definition: str) -> None:
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self.largest_id = max(self._tokenizer.get_vocab().values())
        config = json.loads(definition)
        self._added_tokens = [token["content"] for token in config["added_tokens"]]
        pre_tokenizer = config["pre_tokenizer"] or {}
        self._cuts_safely = (
            config["normalizer"] is None
            and pre_tokenizer.get("type") == "ByteLevel"
            and pre_tokenizer.get("use_regex", True)
            and not pre_tokenizer["add_prefix_space"]
            and all(token[0] in string.punctuation for token in self._added_tokens)
            and _has_one_char_per_byte(config["model"])
        )
        vocabulary = config["model"]["vocab"] if self._cuts_safely else {}
        self._token_bytes = np.zeros(max(vocabulary.values(), default=0) + 1, np.int64)
        self._token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))
        self._forget()

    def encode(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts, and each text's offset into them."""
        texts = TextBuffer.of(column)
        boundaries = self._cuts(column, texts)
        pieces = TextBuffer(texts.data, boundaries).to_arrow().dictionary_encode()
        cache_indices = self._entries(pieces.dictionary)
        itemsize = self._ids.itemsize
        # Copy each piece's ids as one byte string, from a table small enough for the CPU cache.
        cached_ids = TextBuffer(
            self._ids.view(np.uint8), offsets_of(self._lengths) * itemsize
        ).to_arrow()
        ids = TextBuffer.of(cached_ids.take(cache_indices).take(pieces.indices))
        return (
            ids.data.view(np.uint32),
            ids.offsets[np.searchsorted(boundaries, texts.offsets)] // itemsize,
        )

    def _cuts(self, column: pa.Array, texts: TextBuffer) -> np.ndarray:
        is_boundary = np.zeros(len(texts.data) + 1, bool)
        if self._cuts_safely:
            raw = texts.data.tobytes()
            is_boundary[1:-1] = (
                _byte_membership_mask(raw, _LETTERS)[:-1]
                & _byte_membership_mask(raw, _OTHER_ASCII)[1:]
            )
            is_boundary[:-2] |= (texts.data[:-1] == ord(" ")) & ~_byte_membership_mask(
                raw, _WHITESPACE_LEAD_BYTES
            )[1:]
            for token in self._added_tokens:
                if token.encode() in raw:
                    contains_token = pc.match_substring(column, token).to_numpy(
                        zero_copy_only=False
                    )
                    is_boundary[:-1] &= ~np.repeat(contains_token, texts.lengths)
        is_boundary[texts.offsets] = True
        return np.flatnonzero(is_boundary)

    def _entries(self, pieces: pa.Array) -> np.ndarray:
        """Return the cache index of each distinct piece, encoding and caching any misses."""
        if self._pieces.nbytes > _CACHE_BYTES:
            self._forget()
        cache_indices = np.full(len(pieces), -1)
        hits = pc.index_in(self._pieces, value_set=pieces)
        cache_indices[hits.drop_null().to_numpy()] = pc.indices_nonzero(
            hits.is_valid()
        ).to_numpy()

        misses = np.flatnonzero(cache_indices < 0)
        words = pc.match_substring_regex(
            pieces.take(misses).view(pa.large_string()), r"^ \pL+$"
        )
        is_word = words.to_numpy(zero_copy_only=False) & self._cuts_safely
        words = pieces.take(misses[is_word])
        non_words = pieces.take(misses[~is_word])
        cache_indices[np.append(misses[is_word], misses[~is_word])] = len(
            self._pieces
        ) + np.arange(len(misses))
        encoded = [
            (self._ids, self._lengths),
            *self._encode_words(words),
            *self._encode_each(non_words),
        ]
        self._ids, self._lengths = map(np.concatenate, zip(*encoded))
        self._pieces = pa.concat_arrays([self._pieces, words, non_words])
        return cache_indices

    def _encode_words(self, words: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Encode space-prefixed words as one text, then assign ids to words by byte offset."""
        for chunk in slice_by_weight(TextBuffer.of(words).lengths, _BYTES_PER_CALL):
            joined = TextBuffer.of(words[chunk])
            ids = np.array(self._ids_of(joined.data.tobytes()), np.uint32)
            yield ids, np.diff(
                np.searchsorted(offsets_of(self._token_bytes[ids]), joined.offsets)
            )

    def _encode_each(self, pieces: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        for chunk in slice_by_weight(TextBuffer.of(pieces).lengths, _BYTES_PER_CALL):
            ids = list(map(self._ids_of, pieces[chunk].to_pylist()))
            yield np.fromiter(chain(*ids), np.uint32), np.fromiter(
                map(len, ids), np.int64
            )

    def _ids_of(self, raw: bytes) -> list[int]:
        # A single-text batch runs on the calling thread and skips computing character offsets.
        text = raw.decode(errors="replace")
        return self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[
            0
        ].ids

    def _forget(self) -> None:
        self._pieces = pa.array([], pa.large_binary())
        self._ids, self._lengths = np.empty(0, np.uint32), np.empty(0, np.int64)


def _has_one_char_per_byte(model: dict) -> bool:
    """Return whether a text's concatenated tokens have exactly one character per input byte."""
    has_affix_or_dropout = any(
        map(model.get, ("continuing_subword_prefix", "end_of_word_suffix", "dropout"))
    )
    is_plain_bpe = model["type"] == "BPE" and not has_affix_or_dropout
    return is_plain_bpe and model["vocab"].keys() >= set(ByteLevel.alphabet())


def _byte_membership_mask(raw: bytes, members: bytes) -> np.ndarray:
    return np.frombuffer(
        raw.translate(bytes(code in members for code in range(256))), bool
    )

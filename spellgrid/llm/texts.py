"""Texts inside a task: blocks of bounded size, their bytes and their words."""

from __future__ import annotations

import string
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spellgrid.llm.vectors import offsets_of

WHITE_SPACE = string.whitespace.encode()
NOT_ALPHANUMERIC = bytes(code for code in range(128) if not chr(code).isalnum())


def select_id_and_text(documents: DataFrame, *others: Column) -> DataFrame:
    """Only ``doc_id`` and the UTF-8 bytes of ``text``, a null text being empty."""
    text = F.coalesce(F.col("text").cast("string"), F.lit("")).cast("binary")
    doc_id = F.col("doc_id").cast("long")
    return documents.select(doc_id.alias("doc_id"), text.alias("text"), *others)


def release_memory() -> None:
    """Return what earlier work has freed. Workers are reused, and each allocator keeps its peak."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def iter_text_blocks(
    batches: Iterable[pa.RecordBatch], block_bytes: int, row_bytes: int = 64
) -> Iterator[pa.RecordBatch]:
    """Regroup rows into blocks that exceed ``block_bytes`` by less than one ``text``.

    A row weighs ``row_bytes`` besides its text, so that a block of empty texts is bounded too.
    """
    release_memory()
    held, room = [], block_bytes
    for batch in batches:
        sizes = pc.binary_length(batch["text"]).fill_null(0).to_numpy()
        offsets = offsets_of(sizes.astype(np.int64) + row_bytes)
        start = 0
        while start < len(batch):
            stop = min(int(np.searchsorted(offsets, offsets[start] + room)), len(batch))
            held.append(batch.slice(start, stop - start))
            room -= offsets[stop] - offsets[start]
            start = stop
            if room <= 0:
                yield pa.concat_batches(held)
                held, room = [], block_bytes
    if held:
        yield pa.concat_batches(held)


@dataclass(frozen=True)
class TextBuffer:
    """Byte strings laid end to end."""

    data: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, column: pa.Array) -> TextBuffer:
        column = column.cast(pa.large_binary()).fill_null(b"")
        _, offset_buffer, data_buffer = column.buffers()
        offsets = np.frombuffer(
            offset_buffer, np.int64, len(column) + 1, 8 * column.offset
        )
        data = np.frombuffer(data_buffer or b"", np.uint8)
        return cls(data[offsets[0] : offsets[-1]], offsets - offsets[0])

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)

    def to_arrow(self) -> pa.Array:
        buffers = [None, pa.py_buffer(self.offsets), pa.py_buffer(self.data)]
        return pa.Array.from_buffers(pa.large_binary(), len(self.offsets) - 1, buffers)


@dataclass(frozen=True)
class TokenizedTexts:
    """The words of several texts, as positions in a vocabulary of their own."""

    ids: np.ndarray
    counts: np.ndarray
    vocabulary: pa.Array

    @classmethod
    def of(cls, column: pa.Array, separators: bytes) -> TokenizedTexts:
        """Lower-case A to Z and split at the ``separators``."""
        texts = TextBuffer.of(column)
        raw = texts.data.tobytes()
        in_word = np.frombuffer(
            raw.translate(bytes(c not in separators for c in range(256))), bool
        )
        joined = np.zeros(len(raw) + 1, bool)
        joined[1:-1] = in_word[1:] & in_word[:-1]
        joined[texts.offsets] = False
        starts = np.flatnonzero(in_word & ~joined[:-1])
        lengths = np.flatnonzero(in_word & ~joined[1:]) + 1 - starts
        letters = np.frombuffer(
            raw.translate(bytes(range(256)).lower(), separators), np.uint8
        )
        encoded = (
            TextBuffer(letters, offsets_of(lengths)).to_arrow().dictionary_encode()
        )
        counts = np.diff(np.searchsorted(starts, texts.offsets))
        return cls(encoded.indices.to_numpy(), counts, encoded.dictionary)

    def vocabulary_hashes(self) -> np.ndarray:
        """A 64-bit hash of each distinct word, the same in every task."""
        words = self.vocabulary.to_numpy(zero_copy_only=False)
        return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))

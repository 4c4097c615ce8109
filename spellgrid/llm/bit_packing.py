"""A bit-packed file format for token ids, using only the bit width that the vocabulary needs.

All numbers are little-endian, and all except the token ids are 64-bit integers::

    blocks          token ids, lowest bit first; each block is padded to a multiple of eight ids
    block offsets   the byte offset of each block, followed by the end offset of the last
    block starts    the token offset of each block, followed by the total token count
    text starts     the token offset of each document, followed by the total token count
    document ids    ascending; documents with a null id come first and have no entry
    footer          bits per id; the numbers of blocks, documents and document ids; MAGIC
"""

from __future__ import annotations

import struct

import numpy as np
import pyarrow as pa

from spellgrid.llm.vectors import offsets_of, find_segments

MAGIC = b"SGTOKEN1"
BLOCK_IDS = 1 << 18

_FOOTER_FORMAT = "<4q8s"
_FOOTER_BYTES = struct.calcsize(_FOOTER_FORMAT)
# A group of eight ids is byte-aligned at any bit width.
_IDS_PER_GROUP = 8


def pack(ids: np.ndarray, bits: int) -> bytes:
    """Pack each id into ``bits`` bits, where ``bits`` is between 1 and 32."""
    if not 1 <= bits <= 32 or int(ids.max(initial=0)) >> bits:
        raise ValueError(f"the ids cannot be stored in {bits} bits")
    groups = np.pad(ids, (0, -len(ids) % _IDS_PER_GROUP)).reshape(-1, _IDS_PER_GROUP)
    packed = np.zeros((bits, len(groups)), np.uint8)
    for lane in range(_IDS_PER_GROUP):
        first_byte, shift = divmod(lane * bits, 8)
        shifted = groups[:, lane].astype(np.uint64) << np.uint64(shift)
        for byte in range((shift + bits + 7) // 8):
            packed[first_byte + byte] |= (shifted >> np.uint64(8 * byte)).astype(
                np.uint8
            )
    return packed.T.tobytes()


def unpack(packed: bytes, bits: int) -> np.ndarray:
    """Unpack complete groups of eight ids, including any padding."""
    num_groups = len(packed) // bits
    padded = packed + bytes(bits + 8)
    ids = np.empty((num_groups, _IDS_PER_GROUP), np.uint32)
    for lane in range(_IDS_PER_GROUP):
        first_byte, shift = divmod(lane * bits, 8)
        words = np.ndarray(num_groups, "<u8", padded, first_byte, (bits,))
        ids[:, lane] = (words >> np.uint64(shift)) & np.uint64((1 << bits) - 1)
    return ids.ravel()


class PackedWriter:
    """Appends documents to an open file. Documents must arrive in ascending id order."""

    def __init__(self, sink: pa.NativeFile, bits: int) -> None:
        self._sink, self._bits = sink, bits
        self._block_bytes: list[int] = []
        self._block_ids: list[int] = []
        self._lengths = [np.empty(0, np.int64)]
        self._doc_ids = [np.empty(0, np.int64)]

    def append(
        self, doc_ids: pa.Array, token_ids: np.ndarray, lengths: np.ndarray
    ) -> None:
        self._doc_ids.append(doc_ids.drop_null().to_numpy().copy())
        self._lengths.append(lengths)
        for start in range(0, len(token_ids), BLOCK_IDS):
            block = token_ids[start : start + BLOCK_IDS]
            self._block_bytes.append(self._sink.write(pack(block, self._bits)))
            self._block_ids.append(len(block))

    def finish(self) -> None:
        lengths = np.concatenate(self._lengths)
        doc_ids = np.concatenate(self._doc_ids)
        for table in (
            *map(offsets_of, (self._block_bytes, self._block_ids, lengths)),
            doc_ids,
        ):
            self._sink.write(table.astype("<i8").tobytes())
        counts = len(self._block_ids), len(lengths), len(doc_ids)
        self._sink.write(struct.pack(_FOOTER_FORMAT, self._bits, *counts, MAGIC))


class PackedReader:
    """Random-access reader that loads only a file's index tables and the requested bytes."""

    def __init__(self, source: pa.NativeFile) -> None:
        self._source = source
        footer_offset = source.size() - _FOOTER_BYTES
        footer = (
            source.read_at(_FOOTER_BYTES, footer_offset) if footer_offset >= 0 else b""
        )
        if not footer.endswith(MAGIC):
            raise ValueError("not a complete file of packed token ids")
        self.bits, num_blocks, num_docs, num_doc_ids, _ = struct.unpack(
            _FOOTER_FORMAT, footer
        )
        ends = np.cumsum([num_blocks + 1, num_blocks + 1, num_docs + 1, num_doc_ids])
        tables = np.frombuffer(
            source.read_at(8 * ends[-1], footer_offset - 8 * ends[-1]), "<i8"
        )
        self._offsets, self._block_starts, self.starts, self._named = np.split(
            tables, ends[:-1]
        )
        self._unnamed = num_docs - num_doc_ids

    @property
    def doc_ids(self) -> pa.Array:
        return pa.concat_arrays(
            [pa.nulls(self._unnamed, pa.int64()), pa.array(self._named)]
        )

    def ids(self, start: int, stop: int) -> np.ndarray:
        """Read the token ids at positions ``[start, stop)`` of this file."""
        if not 0 <= start <= stop <= self.starts[-1]:
            raise IndexError(f"ids {start} to {stop} are not in the file")
        parts = [np.empty(0, np.uint32)]
        while start < stop:
            block = find_segments(self._block_starts, start)
            count = min(stop, self._block_starts[block + 1]) - start
            group, group_offset = divmod(
                start - self._block_starts[block], _IDS_PER_GROUP
            )
            num_bytes = -(-(group_offset + count) // _IDS_PER_GROUP) * self.bits
            packed = self._source.read_at(
                num_bytes, self._offsets[block] + group * self.bits
            )
            parts.append(unpack(packed, self.bits)[group_offset : group_offset + count])
            start += count
        return np.concatenate(parts)

    def document(self, doc_id: int) -> np.ndarray:
        """Read the token ids of the first document with the given ``doc_id``."""
        index = np.searchsorted(self._named, doc_id)
        if index == len(self._named) or self._named[index] != doc_id:
            raise KeyError(doc_id)
        row = index + self._unnamed
        return self.ids(self.starts[row], self.starts[row + 1])

import os
import zlib
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from spellgrid.llm.bit_packing import (
    BLOCK_IDS,
    PackedReader,
    PackedWriter,
    pack,
    unpack,
)
from spellgrid.llm.token_files import read_token_files, write_token_files
from spellgrid.llm.tokenizing import BlockEncoder
from tests.llm.support import make_documents, sort_rows, edge_case_rows, random_text

BYTE_TOKENIZER_PATH = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
WORD_TOKENIZER_PATH = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
FRAGMENTS = [
    *" \n\t\r\x1c\x85\xa0 　﻿'.,1é東🙂",
    "  ",
    "s",
    "ll",
    "The",
    "<|endoftext|>",
]


@pytest.fixture(
    scope="module",
    params=[BYTE_TOKENIZER_PATH, WORD_TOKENIZER_PATH],
    ids=["bytes", "words"],
)
def encoders(request):
    return BlockEncoder(Path(request.param).read_text()), Tokenizer.from_file(
        request.param
    )


@settings(max_examples=300, deadline=None)
@given(
    st.lists(st.lists(st.sampled_from(FRAGMENTS), max_size=14).map("".join), min_size=1)
)
def test_block_encoder_matches_reference_tokenizer(encoders, texts):
    block_encoder, tokenizer = encoders
    ids, offsets = block_encoder.encode(pa.array([text.encode() for text in texts]))
    expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    assert [part.tolist() for part in np.split(ids, offsets[1:-1])] == expected


@pytest.mark.parametrize("bits", range(1, 33))
def test_ids_are_packed_lsb_first_for_all_bit_widths(bits):
    ids = np.append(np.random.default_rng(bits).integers(2**bits, size=20), 2**bits - 1)
    packed = pack(ids, bits)
    assert packed == sum(int(n) << bits * i for i, n in enumerate(ids)).to_bytes(
        3 * bits, "little"
    )
    assert unpack(packed, bits)[: len(ids)].tolist() == ids.tolist()
    with pytest.raises(ValueError):
        pack(ids + 1, bits)


def test_packed_reader_supports_random_access_by_range_and_document():
    ids = np.random.default_rng(0).integers(2**11, size=BLOCK_IDS + 99)
    sink = pa.BufferOutputStream()
    writer = PackedWriter(sink, 11)
    writer.append(pa.array([None, 3]), ids[:13], np.array([4, 9]))
    writer.append(pa.array([8]), ids[13:], np.array([len(ids) - 13]))
    writer.finish()
    content = sink.getvalue()
    reader = PackedReader(pa.BufferReader(content))
    for start, stop in [(0, 0), (5, 6), (11, 30), (BLOCK_IDS, len(ids))]:
        assert reader.ids(start, stop).tolist() == ids[start:stop].tolist()
    assert reader.document(3).tolist() == ids[4:13].tolist()
    with pytest.raises(KeyError):
        reader.document(4)
    with pytest.raises(ValueError):
        PackedReader(pa.BufferReader(content[:-1]))


def test_token_files_round_trip_in_doc_id_order(spark, tmp_path):
    rows = [*edge_case_rows(), *[(n * 7 % 200, random_text(n, n)) for n in range(200)]]
    output_dir = str(tmp_path / "tokens")
    write_token_files(
        make_documents(spark, rows), output_dir, BYTE_TOKENIZER_PATH, file_bytes=20_000
    )

    tokenizer = Tokenizer.from_file(BYTE_TOKENIZER_PATH)
    expected = []
    offset = 0
    for doc_id, text in sort_rows((doc_id, text or "") for doc_id, text in rows):
        ids = [*tokenizer.encode(text, add_special_tokens=False).ids, 0]
        expected.append(
            (doc_id, offset, len(ids), zlib.crc32(np.array(ids, "<u4")), ids)
        )
        offset += len(ids)
    assert sort_rows(read_token_files(spark, output_dir).collect()) == expected
    file_sizes = [path.stat().st_size for path in Path(output_dir).glob("*.bin")]
    assert len(file_sizes) > 2 and sum(file_sizes) < 2.05 * offset
    with pytest.raises(FileExistsError):
        write_token_files(make_documents(spark, rows), output_dir, BYTE_TOKENIZER_PATH)


def test_empty_corpus_round_trips(spark, tmp_path):
    write_token_files(
        make_documents(spark, []), str(tmp_path / "none"), BYTE_TOKENIZER_PATH
    )
    assert read_token_files(spark, str(tmp_path / "none")).collect() == []

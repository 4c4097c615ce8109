"""Write a corpus as bit-packed token ids, and read it back.

A folder contains files in the ``bit_packing`` format and a Parquet ``manifest`` that records each
file's document range and token offset in the corpus. Tasks write to a hidden temporary file and
rename it when done, and retries are idempotent, so the write tolerates executor loss.
The folder is complete once the manifest exists.
"""

from __future__ import annotations

import uuid
import zlib
from collections.abc import Iterator
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spellgrid import files
from spellgrid.llm.bit_packing import PackedReader, PackedWriter
from spellgrid.llm.frames import materialize
from spellgrid.llm.id_ranges import repartition_by_id_range
from spellgrid.llm.texts import select_id_and_text, iter_text_blocks
from spellgrid.llm.tokenizing import BlockEncoder
from spellgrid.llm.vectors import slice_by_weight
from spellgrid.operators.running import with_running_totals
from spellgrid.scratch import staging_scope

_BLOCK_BYTES = 2 << 20
_IDS_PER_BATCH = 1 << 20
_TASKS_PER_SUBTOTAL = 1024
_WRITTEN_FILES_SCHEMA = (
    "task LONG, file STRING, first_doc_id LONG, last_doc_id LONG, n_tokens LONG"
)


def write_token_files(
    documents: DataFrame,
    folder: str,
    tokenizer_file: str,
    end_id: int = 0,
    file_bytes: int = 256 << 20,
) -> None:
    """Tokenize each ``text``, append ``end_id``, and write the ids in ascending ``doc_id`` order.

    ``folder`` must not exist yet. Files roll over at about ``file_bytes``. Null or empty text is
    stored as just ``end_id``. Null ids sort first; rows with duplicate ids are all written, ordered
    by text. Other columns are ignored. Empty input produces an empty manifest.
    """
    spark = documents.sparkSession
    folder = files.qualify_path(spark, folder)
    if files.exists(spark, folder):
        raise FileExistsError(folder)
    definition = files.read_bytes(spark, tokenizer_file).decode()
    # Workers reuse broadcast values across tasks, which preserves the encoder and its cache.
    worker_state = spark.sparkContext.broadcast({"definition": definition})

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if "encoder" not in worker_state.value:
            worker_state.value["encoder"] = BlockEncoder(
                worker_state.value["definition"]
            )
        partition_id = TaskContext.get().partitionId()
        encoder = worker_state.value["encoder"]
        bit_width = max(encoder.largest_id, end_id, 1).bit_length()
        filesystem, root = files.locate_in_task(folder)
        blocks = iter_text_blocks(batches, min(_BLOCK_BYTES, file_bytes))
        for file_index, first_block in enumerate(blocks):
            name = f"part-{partition_id:07d}-{file_index:05d}.bin"
            temp_path = f"{root}/.{uuid.uuid4().hex}"
            filesystem.create_dir(root)
            n_tokens = n_documents = 0
            with filesystem.open_output_stream(temp_path) as sink:
                writer = PackedWriter(sink, bit_width)
                for block in chain([first_block], blocks):
                    ids, offsets = encoder.encode(block["text"])
                    ids = np.insert(ids, offsets[1:], end_id)
                    writer.append(block["doc_id"], ids, np.diff(offsets) + 1)
                    n_tokens, n_documents = n_tokens + len(ids), n_documents + len(
                        block
                    )
                    if sink.tell() + 16 * n_documents >= file_bytes:
                        break
                writer.finish()
            filesystem.move(temp_path, f"{root}/{name}")
            yield pa.record_batch(
                {
                    "task": [partition_id],
                    "file": [name],
                    "first_doc_id": first_block["doc_id"][:1],
                    "last_doc_id": block["doc_id"][-1:],
                    "n_tokens": [n_tokens],
                }
            )

    partitioned = repartition_by_id_range(select_id_and_text(documents), "doc_id")
    with staging_scope(spark):
        written = materialize(
            partitioned.sortWithinPartitions("doc_id", "text").mapInArrow(
                write_partition, _WRITTEN_FILES_SCHEMA
            )
        )
        task_bucket = F.floor(F.col("task") / _TASKS_PER_SUBTOTAL)
        with_offsets = with_running_totals(
            written, [], task_bucket, ["file"], ["n_tokens"]
        )
        manifest = with_offsets.withColumnRenamed("n_tokens_before", "start")
        manifest.drop("task", "n_tokens_total").write.parquet(f"{folder}/manifest")


def read_token_files(
    spark: SparkSession, folder: str, with_ids: bool = True
) -> DataFrame:
    """Return one row per document: ``doc_id, start, n_tokens, ids_crc32`` and ``token_ids``.

    ``start`` is the document's token offset in the corpus. The checksum covers its ids as
    little-endian 32-bit integers. If ``with_ids`` is false, the ids are unpacked but not returned.
    """
    folder = files.qualify_path(spark, folder)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, root = files.locate_in_task(folder)
        for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
            with filesystem.open_input_file(f"{root}/{entry['file']}") as source:
                for documents in _read_document_batches(
                    PackedReader(source), entry["start"]
                ):
                    yield documents if with_ids else documents.drop_columns("token_ids")

    manifest = spark.read.parquet(f"{folder}/manifest").select("file", "start")
    schema = "doc_id LONG, start LONG, n_tokens LONG, ids_crc32 LONG"
    return manifest.repartition(max(manifest.count(), 1)).mapInArrow(
        read_partition, f"{schema}, token_ids ARRAY<LONG>" if with_ids else schema
    )


def _read_document_batches(
    reader: PackedReader, file_start: int
) -> Iterator[pa.RecordBatch]:
    doc_ids = reader.doc_ids
    lengths = np.diff(reader.starts)
    for rows in slice_by_weight(lengths, _IDS_PER_BATCH):
        starts = reader.starts[rows.start : rows.stop + 1]
        ids, offsets = (
            reader.ids(starts[0], starts[-1]).astype("<u4"),
            starts - starts[0],
        )
        yield pa.record_batch(
            {
                "doc_id": doc_ids[rows],
                "start": starts[:-1] + file_start,
                "n_tokens": lengths[rows],
                "ids_crc32": [
                    zlib.crc32(ids[start:stop]) for start, stop in pairwise(offsets)
                ],
                "token_ids": pa.ListArray.from_arrays(offsets, ids.astype(np.int64)),
            }
        )

"""Ingest wide CSV files exactly once as they arrive."""

from __future__ import annotations

import json
from urllib.parse import unquote

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from spellgrid import files
from spellgrid.sources.csv_files import REJECTED_LINES, WideCsv
from spellgrid.sources.layout import BATCH, Layout
from spellgrid.sources.results import CELL_COLUMNS
from spellgrid.sources.upsert import append_batch
from spellgrid.sources.warehouse import Warehouse, create_small_dataframe
from spellgrid.streaming.job import StreamJob

LINE_MEANS = Layout(
    "The good lines of wide CSV files",
    {
        **CELL_COLUMNS,
        "datetime": ("TIMESTAMP_NTZ", "The line's time"),
        "mean": ("DOUBLE", "Mean over the line's models"),
    },
)
LEDGER = Layout(
    "One row for each file that was loaded",
    {
        "file_name": ("STRING", "Name of the file"),
        "good_lines": ("BIGINT", "Lines that were loaded"),
        "bad_lines": ("BIGINT", "Lines that were set aside"),
        "first_time": ("TIMESTAMP_NTZ", "Earliest time of a good line"),
        "last_time": ("TIMESTAMP_NTZ", "Latest time of a good line"),
        "max_mean": ("DOUBLE", "Highest mean of a good line"),
    },
)

_FILE_LISTING = "path STRING, modificationTime TIMESTAMP, length BIGINT, content BINARY"


class CsvIngest(StreamJob):
    """Write the means of valid lines, the rejected lines, and a ledger of ingested files.

    Each micro-batch has its own partition, which is overwritten on replay. A file must be fully
    written before it appears under its final name.
    """

    name = "csv_ingest"

    def __init__(self, warehouse: Warehouse) -> None:
        super().__init__(warehouse)
        self.means = warehouse.table("csv_means", LINE_MEANS.partitioned_by_batch())
        self.rejected = warehouse.table(
            "csv_rejected_lines", REJECTED_LINES.partitioned_by_batch()
        )
        self.ledger = warehouse.table("csv_ledger", LEDGER.partitioned_by_batch())

    def source(self, reader: DataStreamReader, input_dir: str) -> DataFrame:
        return (
            reader.format("binaryFile")
            .schema(_FILE_LISTING)
            .load(input_dir)
            .select("path")
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        spark = self.warehouse.spark
        paths = self._files_of(batch_id)
        if not paths:
            return
        wide_csv = WideCsv(spark, *paths)
        file_names = create_small_dataframe(
            spark, [{"file_name": path.rpartition("/")[2]} for path in paths]
        )
        entries = file_names.distinct().join(wide_csv.ledger(), "file_name", "left")
        append_batch(self.means, wide_csv.means(), batch_id)
        append_batch(self.rejected, wide_csv.rejected(), batch_id)
        append_batch(
            self.ledger, entries.fillna(0, ["good_lines", "bad_lines"]), batch_id
        )

    def result(self) -> DataFrame:
        return self.ledger.read().drop(BATCH)

    def _files_of(self, batch_id: int) -> list[str]:
        """List a batch's files from the checkpoint, since empty files yield no rows in a batch."""
        spark, log_paths = self.warehouse.spark, []
        first_offset = self._log_offset(batch_id - 1) + 1
        last_offset = self._log_offset(batch_id)
        for offset in range(first_offset, last_offset + 1):
            log_path = f"{self.checkpoint}/sources/0/{offset}"
            log_paths.append(
                log_path if files.exists(spark, log_path) else f"{log_path}.compact"
            )
        entries = spark.read.json(log_paths, schema="path STRING, batchId BIGINT")
        batch_entries = entries.filter(
            F.col("batchId").between(first_offset, last_offset)
        ).collect()
        return sorted({unquote(entry.path) for entry in batch_entries})

    def _log_offset(self, batch_id: int) -> int:
        if batch_id < 0:
            return -1
        offsets = files.read_bytes(
            self.warehouse.spark, f"{self.checkpoint}/offsets/{batch_id}"
        )
        return json.loads(offsets.splitlines()[-1])["logOffset"]

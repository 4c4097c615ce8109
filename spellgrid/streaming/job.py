"""Base class for streaming jobs, with shared source, checkpoint and trigger handling."""

from __future__ import annotations

from abc import ABC, abstractmethod
from typing import ClassVar

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamReader, StreamingQuery

from spellgrid.scratch import staging_scope
from spellgrid.sources.inputs import SCHEMAS
from spellgrid.sources.warehouse import Warehouse

DEFAULT_GRAIN = "month"
FILES_PER_BATCH = 1000


class StreamJob(ABC):
    """A resumable streaming job that stores its tables and checkpoint in one warehouse."""

    name: ClassVar[str]
    schema: ClassVar[str] = SCHEMAS["observation_feed"]

    def __init__(self, warehouse: Warehouse) -> None:
        self.warehouse = warehouse

    @abstractmethod
    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Apply one micro-batch to the job's tables. Implementations must be idempotent."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the current contents of the job's main output table."""

    def source(self, reader: DataStreamReader, input_dir: str) -> DataFrame:
        """Return the streaming DataFrame whose micro-batches are passed to :meth:`apply`."""
        return reader.schema(self.schema).parquet(input_dir)

    def start(
        self,
        input_dir: str,
        files_per_batch: int = FILES_PER_BATCH,
        every: str | None = None,
    ) -> StreamingQuery:
        """Start the query with trigger interval ``every``, or with ``availableNow`` if omitted.

        Any backlog is processed in full, ``files_per_batch`` files at a time.
        """
        reader = self.warehouse.spark.readStream.option(
            "maxFilesPerTrigger", files_per_batch
        )
        writer = (
            self.source(reader, input_dir)
            .writeStream.option("checkpointLocation", self.checkpoint)
            .foreachBatch(self._process)
        )
        return writer.trigger(
            processingTime=every, availableNow=None if every else True
        ).start()

    def catch_up(
        self, input_dir: str, files_per_batch: int = FILES_PER_BATCH
    ) -> DataFrame:
        """Process the files that have arrived since the last run, and return the result."""
        self.start(input_dir, files_per_batch).awaitTermination()
        return self.result()

    @property
    def checkpoint(self) -> str:
        return self.warehouse.path(f"_checkpoints/{self.name}")

    def _process(self, batch_df: DataFrame, batch_id: int) -> None:
        with staging_scope(self.warehouse.spark):
            self.apply(batch_df, batch_id)

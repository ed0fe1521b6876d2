"""Base class for exactly-once streaming jobs from a landing folder to a table store."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Mapping
from typing import ClassVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from offerscope.session import temporary_settings
from offerscope.sinks.store import Transaction, Table, TableStore
from offerscope.sources.files import Location


class StreamJob(ABC):
    """Incrementally updates the tables under ``root`` from Parquet files in a landing folder.

    Spark's checkpoint records the files in each micro-batch, and the store commits a batch's writes
    atomically with its id. On restart, a batch is therefore either fully reprocessed or skipped.
    Late data is always accepted, so there is no watermark; per-offer state is kept in the store
    rather than in executor memory.
    """

    schema: ClassVar[str]
    tables: ClassVar[Mapping[str, Table]]
    # Session settings that apply only to this job's streaming query.
    settings: ClassVar[Mapping[str, str]] = {}

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.store = TableStore(spark, root, self.tables)

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        """Apply the streaming transformations that run before ``foreachBatch``."""
        return stream_df

    @abstractmethod
    def apply(self, batch_df: DataFrame, txn: Transaction) -> None:
        """Merge one micro-batch of the prepared stream into the tables."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the job's main table as of the last committed batch."""

    def start(
        self,
        landing_dir: str,
        interval: str | None = None,
        max_files_per_batch: int | None = None,
    ) -> StreamingQuery:
        """Start the streaming query, resuming from its checkpoint.

        ``interval`` is the trigger interval, such as ``"5 minutes"``. If it is omitted, the query
        processes the files already available and then stops.
        """
        checkpoint = Location(self.store.spark, f"{self.store.root}/checkpoint")
        if self.store.manifest().batch_id >= 0 and not checkpoint.exists():
            # Batch ids would restart from 0, so new batches would be skipped as already applied.
            raise FileNotFoundError(
                f"The store has lost its checkpoint, {checkpoint.path}"
            )

        reader = self.store.spark.readStream.schema(self.schema).option(
            "recursiveFileLookup", True
        )
        if max_files_per_batch:
            reader = reader.option("maxFilesPerTrigger", max_files_per_batch)
        # By default, a file more than a week older than the newest one would be ignored.
        stream_df = reader.option("maxFileAge", "36500d").parquet(landing_dir)
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        writer = (
            self.prepare(stream_df)
            .writeStream.outputMode("update")
            .option("checkpointLocation", checkpoint.path)
            .foreachBatch(self._commit)
            .trigger(**trigger)
        )
        # A query copies the session settings when it starts.
        with temporary_settings(self.store.spark, self.settings):
            return writer.start()

    def catch_up(
        self, landing_dir: str, max_files_per_batch: int | None = None
    ) -> None:
        """Process all available files, then stop."""
        self.start(
            landing_dir, max_files_per_batch=max_files_per_batch
        ).awaitTermination()

    def _commit(self, batch_df: DataFrame, batch_id: int) -> None:
        if batch_id <= self.store.manifest().batch_id:
            # This batch is already committed, but it must still run to advance Spark's own state.
            batch_df.write.format("noop").mode("overwrite").save()
            return
        with self.store.change(batch_id) as txn:
            self.apply(batch_df, txn)

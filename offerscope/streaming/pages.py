"""Streaming jobs over result pages."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, when, window

from offerscope.sinks.store import Transaction, Table
from offerscope.sources import pages, schemas
from offerscope.streaming.job import StreamJob

RECORDS = "records"
QUARANTINE = "quarantine"
HOURS = "hourly_health"

# Alert when the hourly rate of failed or malformed pages exceeds one in this many.
PAGES_PER_ALLOWED_ERROR = 10


class PageIngest(StreamJob):
    """Appends every offer record to a raw store and quarantines failed and malformed pages."""

    schema = schemas.RESULT_PAGES_SCHEMA
    tables = {RECORDS: Table(), QUARANTINE: Table()}

    def apply(self, batch_df: DataFrame, txn: Transaction) -> None:
        # Only bad pages still need the raw body. Null it elsewhere to avoid caching text twice.
        parsed = pages.parse_pages(batch_df).withColumn(
            "body", when(pages.is_bad_page(), col("body"))
        )
        parsed.persist()
        try:
            txn.write(
                RECORDS,
                pages.decode_records(pages.explode_records(parsed, "fetched_at")),
            )
            txn.write(QUARANTINE, pages.bad_pages(parsed))
        finally:
            parsed.unpersist()

    def result(self) -> DataFrame:
        return self.store.read(RECORDS)


class CollectorHealth(StreamJob):
    """Counts page outcomes per hour and flags hours that exceed the error rate threshold."""

    schema = schemas.RESULT_PAGES_SCHEMA
    tables = {HOURS: Table(key=("hour_start",))}
    # Use few shuffle partitions: each keeps its own state files, and state is one row per hour.
    settings = {"spark.sql.shuffle.partitions": "4"}

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        outcome_counts = [
            count_if(col("outcome") == outcome).alias(f"{outcome}_pages")
            for outcome in (pages.FAILED, pages.MALFORMED, pages.EMPTY)
        ]
        error_count = col("failed_pages") + col("malformed_pages")
        return (
            pages.parse_pages(stream_df)
            .groupBy(window("fetched_at", "1 hour")["start"].alias("hour_start"))
            .agg(
                count("*").alias("nb_pages"),
                *outcome_counts,
                F.sum("records").alias("records"),
            )
            .withColumn(
                "alert", error_count * PAGES_PER_ALLOWED_ERROR > col("nb_pages")
            )
        )

    def apply(self, batch_df: DataFrame, txn: Transaction) -> None:
        txn.write(HOURS, batch_df)

    def result(self) -> DataFrame:
        return self.store.read(HOURS)

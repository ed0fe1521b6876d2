"""Reports on the result pages in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import to_json

from offerscope.collection import archive, audit, fields
from offerscope.sources import pages
from offerscope.sources.tables import read_table
from offerscope.workspace import new_work_folder


def scan_result_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every collected offer record with its page and position, including duplicates."""
    records = pages.extract_page_records(read_table(spark, data_dir, "result_pages"))
    return records.select(*pages.RECORD_ORDER, *pages.flat_fields())


def audit_result_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit each response and quarantine invalid ones, with their bodies, for inspection."""
    responses = read_table(spark, data_dir, "result_pages")
    return audit.audit_pages(responses, new_work_folder(spark, "page-quarantine"))


def plan_search_restarts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify incomplete searches and the offset to resume each from."""
    return audit.compute_resume_offsets(_read_parsed_pages(spark, data_dir))


def search_keyword_yield(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each search keyword's contribution to the batch, to weigh against its request cost."""
    return audit.compute_keyword_yield(_read_parsed_pages(spark, data_dir))


def audit_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the records remaining in the batch after deduplicating by id."""
    return audit.summarize_duplicates(_read_parsed_pages(spark, data_dir))


def discover_raw_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the observed schema: every field, its JSON types and its frequency."""
    return fields.profile_fields(_read_parsed_pages(spark, data_dir))


def infer_raw_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all records with one column per declared field and the remaining fields as JSON."""
    records = fields.with_all_fields(
        pages.explode_records(_read_parsed_pages(spark, data_dir))
    )
    return records.withColumn("other_fields", to_json("other_fields"))


def union_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the raw archive with the latest batch, preserving duplicates and arrival order."""
    archived = read_table(spark, data_dir, "offers_raw")
    batch = archive.build_archive_rows(
        archived, read_table(spark, data_dir, "result_pages")
    )
    return archived.unionByName(batch).select(
        "seq", "collected_at", *pages.flat_fields()
    )


def _read_parsed_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return pages.parse_pages(read_table(spark, data_dir, "result_pages"))

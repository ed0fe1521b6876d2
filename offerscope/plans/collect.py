"""The collect job, which builds the nested raw snapshot from stored result pages."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import col, parse_json

from offerscope.collection.audit import build_page_aggregates
from offerscope.operators.ranking import first_per_key
from offerscope.session import temporary_settings
from offerscope.sources import pages
from offerscope.sources.tables import EmptyInputError, read_snapshot

log = logging.getLogger(__name__)


def deduplicate_records(parsed_pages: DataFrame) -> DataFrame:
    """Keep and decode the first record per id. Records without an id are treated as one offer.

    Only the id is extracted before the shuffle, so duplicates are never decoded.
    """
    raw_records = pages.explode_records(parsed_pages).withColumn(
        "_id", pages.extract_record_id()
    )
    return pages.decode_records(
        first_per_key(raw_records, ["_id"], pages.RECORD_ORDER).drop("_id")
    )


def collect(responses: DataFrame, snapshot_path: str) -> dict[str, int]:
    """Overwrite the raw snapshot with one record per id and return page and offer counts.

    The snapshot stores the declared fields as nested columns, and the full typed, nested object in
    the variant column ``record``, so that no field sent by the service is lost. Page metrics are
    observed during the write and may overcount if Spark retries part of the scan.

    Raises:
        EmptyInputError: no page contains a record. The previous snapshot is left unchanged.
    """
    parsed_pages = pages.parse_pages(responses)
    if parsed_pages.filter(col("records") > 0).isEmpty():
        raise EmptyInputError("No result page holds an offer record.")

    observation = Observation()
    observed_pages = parsed_pages.observe(observation, *build_page_aggregates())
    with temporary_settings(responses.sparkSession, pages.VARIANT_SETTINGS):
        records = deduplicate_records(observed_pages).withColumn(
            "record", parse_json("record")
        )
        records.write.parquet(snapshot_path, mode="overwrite")
    report = {
        **observation.get,
        "offers": read_snapshot(responses.sparkSession, snapshot_path).count(),
    }
    log.info("Collected into %s: %s", snapshot_path, report)
    return report

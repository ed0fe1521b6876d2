"""Jobs that build the clean snapshot from raw offers and quarantine invalid offers."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import explode

from offerscope.cleaning import quality
from offerscope.cleaning.offers import clean_offers, clean_rows
from offerscope.cleaning.rules import ORIGINAL_RULES, CleaningRules
from offerscope.sources.tables import EmptyInputError, read_raw_offers, read_snapshot

log = logging.getLogger(__name__)


def clean(
    spark: SparkSession,
    raw_path: str,
    snapshot_path: str,
    rules: CleaningRules = ORIGINAL_RULES,
    unique_ids: bool = False,
) -> dict[str, int]:
    """Overwrite the clean snapshot with one enriched row per offer id and return summary counts.

    Set ``unique_ids`` only if ids are already unique, as in the collect job's snapshot. It skips
    deduplication, which is the job's only shuffle.

    Raises:
        FileNotFoundError, EmptyInputError: there are no raw offers. Nothing is written.
    """
    raw_df, stored_columns = read_raw_offers(spark, raw_path)
    raw_count = raw_df.count()
    if not raw_count:
        raise EmptyInputError(f"No raw offers at {raw_path}")

    offers = clean_rows(raw_df, rules) if unique_ids else clean_offers(raw_df, rules)
    observation = Observation()
    offers.observe(observation, *quality.build_offer_aggregates()).write.parquet(
        snapshot_path, mode="overwrite"
    )

    report = {
        "raw_rows": raw_count,
        "raw_columns": len(stored_columns),
        **observation.get,
    }
    log.info("Cleaned into %s: %s", snapshot_path, report)
    return report


def quarantine_invalid_offers(
    raw_df: DataFrame,
    departments: DataFrame,
    quarantine_path: str,
    rules: CleaningRules = ORIGINAL_RULES,
) -> dict[str, int]:
    """Write invalid offers' raw rows to a new quarantine table and count the failures per check."""
    quality.find_invalid_offers(raw_df, departments, rules).write.parquet(
        quarantine_path
    )
    failures = read_snapshot(raw_df.sparkSession, quarantine_path).select(
        explode("faults")
    )
    report = dict(sorted(failures.groupBy("col").count().collect()))
    log.info("Quarantined into %s: %s", quarantine_path, report)
    return report

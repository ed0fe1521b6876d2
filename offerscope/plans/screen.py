"""The screen job: release a sweep for loading, or quarantine it if data drift is detected."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame

from offerscope.cleaning.offers import clean_offers, clean_rows
from offerscope.cleaning.rules import ORIGINAL_RULES, CleaningRules
from offerscope.collection.screening import DRIFT_THRESHOLD, compute_feature_drift
from offerscope.plans.collect import deduplicate_records
from offerscope.sources.files import Location
from offerscope.sources.pages import parse_pages
from offerscope.sources.tables import read_snapshot

log = logging.getLogger(__name__)

REPORT = "report"
PENDING = "pending"
RELEASED = "released"
QUARANTINE = "quarantine"


def screen(
    archive: DataFrame,
    responses: DataFrame,
    output_dir: str,
    rules: CleaningRules = ORIGINAL_RULES,
    max_shift: float = DRIFT_THRESHOLD,
) -> DataFrame:
    """Compare result pages with the raw archive and return the drift report.

    ``output_dir`` must be a new folder. The sweep is cleaned once and staged there, then moved to
    ``released`` or ``quarantine`` only after ``report`` has been written.
    """
    spark = responses.sparkSession
    root = Location(spark, output_dir)
    clean_rows(deduplicate_records(parse_pages(responses)), rules).write.parquet(
        (root / PENDING).path
    )
    sweep = read_snapshot(spark, (root / PENDING).path)
    drift = compute_feature_drift(
        clean_offers(archive, rules), sweep, max_shift, rules.skills
    )
    drift.write.parquet((root / REPORT).path)

    report = read_snapshot(spark, (root / REPORT).path)
    drifted_features = [row.feature for row in report.filter("alert").collect()]
    if drifted_features:
        log.warning(
            "The sweep is held back; these features have shifted: %s",
            sorted(drifted_features),
        )
    (root / PENDING).move_to(root / (QUARANTINE if drifted_features else RELEASED))
    return report

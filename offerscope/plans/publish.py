"""The publish job: write the catalog tables and dashboard CSV exports from the clean snapshot."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import SparkSession

from offerscope.concurrency import map_concurrently
from offerscope.plans.layout import WarehouseLayout
from offerscope.plans.outputs import OUTPUTS, CatalogTable, Output
from offerscope.plans.progress import ProgressTracker
from offerscope.sources.files import Location
from offerscope.sources.tables import read_snapshot

log = logging.getLogger(__name__)


class PublishResult(NamedTuple):
    """A published output, and whether this run wrote it or skipped it as already complete."""

    kind: str
    output_name: str
    rewritten: bool


def publish(
    spark: SparkSession,
    layout: WarehouseLayout,
    outputs: Sequence[Output] = OUTPUTS,
    resume: bool = False,
) -> list[PublishResult]:
    """Rebuild all outputs from the same clean snapshot; ``resume`` skips completed ones.

    Raises:
        FileNotFoundError: The clean snapshot does not exist. Nothing is written.
    """
    offers = read_snapshot(spark, layout.clean_snapshot)
    snapshot_fingerprint = Location(spark, layout.clean_snapshot).fingerprint()
    progress = ProgressTracker(spark, layout.progress, resume)

    def write_output(output: Output) -> None:
        row_count = output.write(offers, layout)
        if isinstance(output, CatalogTable):
            _log_row_count(output, row_count)

    def publish_output(output: Output) -> PublishResult:
        rewritten = progress.ensure(
            f"{output.kind}-{output.name}",
            output.path(layout),
            made_from=snapshot_fingerprint,
            write=lambda: write_output(output),
        )
        if isinstance(output, CatalogTable) and not rewritten:
            # Reading a skipped table also re-registers it if it is missing from the catalog.
            _log_row_count(output, output.read(spark, layout).count())
        return PublishResult(output.kind, output.name, rewritten)

    return map_concurrently(spark, publish_output, outputs)


def _log_row_count(table: CatalogTable, row_count: int) -> None:
    log.info("Table %s has %d rows", table.name, row_count)

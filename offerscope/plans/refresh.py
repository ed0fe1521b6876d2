"""The full refresh: collect, clean and publish, with each stage reading the previous one's output."""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame

from offerscope.cleaning.rules import ORIGINAL_RULES, CleaningRules
from offerscope.plans.clean import clean
from offerscope.plans.collect import collect
from offerscope.plans.layout import WarehouseLayout
from offerscope.plans.outputs import OUTPUTS, Output
from offerscope.plans.progress import ProgressTracker
from offerscope.plans.publish import PublishResult, publish
from offerscope.sources.files import Location


def refresh(
    responses: DataFrame,
    layout: WarehouseLayout,
    rules: CleaningRules = ORIGINAL_RULES,
    outputs: Sequence[Output] = OUTPUTS,
    resume: bool = False,
) -> list[PublishResult]:
    """Rebuild the warehouse from result pages, stopping at the first stage that fails.

    With ``resume``, continue the most recently started run and skip its completed outputs. Outputs
    from earlier runs, or built with different cleaning rules, are never reused.
    """
    spark = responses.sparkSession
    run_id_file = Location(spark, f"{layout.progress}/run-id")
    if not (resume and run_id_file.exists()):
        run_id_file.write_text(uuid.uuid4().hex)

    progress = ProgressTracker(spark, layout.progress, resume)
    raw_path = layout.raw_snapshot
    clean_path = layout.clean_snapshot
    raw_rewritten = progress.ensure(
        "snapshot-raw",
        raw_path,
        made_from=run_id_file.read_text(),
        write=lambda: collect(responses, raw_path),
    )
    clean_rewritten = progress.ensure(
        "snapshot-clean",
        clean_path,
        made_from=f"{Location(spark, raw_path).fingerprint()}, by {rules}",
        write=lambda: clean(spark, raw_path, clean_path, rules, unique_ids=True),
    )
    return [
        PublishResult("snapshot", "raw", raw_rewritten),
        PublishResult("snapshot", "clean", clean_rewritten),
        *publish(spark, layout, outputs, resume),
    ]

"""Persistent tracking of completed outputs, so an interrupted refresh can be resumed."""

from __future__ import annotations

import json
import logging
from collections.abc import Callable

from pyspark.sql import SparkSession

from offerscope.sources.files import Location

log = logging.getLogger(__name__)


class ProgressTracker:
    """Track progress with one marker file per output, written only after the output is complete.

    Each marker stores fingerprints of the output and its source, so an output that is partial,
    corrupted or stale (its source has since been replaced) is never treated as complete.
    """

    def __init__(self, spark: SparkSession, folder: str, resume: bool) -> None:
        self._spark = spark
        self._folder = folder
        self._resume = resume

    def ensure(
        self, step: str, path: str, made_from: str, write: Callable[[], object]
    ) -> bool:
        """Call ``write`` unless resuming and ``path`` is up to date; return whether it was called."""
        output = Location(self._spark, path)
        marker = Location(self._spark, f"{self._folder}/{step}.json")

        def serialize_state() -> str:
            return json.dumps({"made_from": made_from, "output": output.fingerprint()})

        if self._resume and marker.exists() and marker.read_text() == serialize_state():
            log.info("Keeping the finished %s", path)
            return False
        write()
        marker.write_text(serialize_state())
        return True

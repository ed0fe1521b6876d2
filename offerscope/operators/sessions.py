"""Sessionization: split each key's events wherever inactivity exceeds a given gap.

Time is bucketed into slots as long as the gap, so a key's events in one slot always share a session.
Only one row per key and slot needs sorting, which is bounded by the time range even for hot keys.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    floor,
    lag,
    lit,
    unix_micros,
    unix_seconds,
    when,
)


def time_slot(timestamp_col: str, gap: timedelta) -> Column:
    """Return the index of the time slot of length ``gap`` that contains the timestamp."""
    return floor(unix_seconds(timestamp_col) / (gap // timedelta(seconds=1)))


def with_session(slots: DataFrame, key: str, gap: timedelta) -> DataFrame:
    """Add a ``session`` column that identifies each session by its first slot.

    ``slots`` must have one row per ``key`` and ``slot``, with ``first_at`` and ``last_at`` timestamps.
    """
    window = Window.partitionBy(key).orderBy("slot")
    idle_micros = unix_micros("first_at") - unix_micros(lag("last_at").over(window))
    is_session_start = coalesce(
        idle_micros > gap // timedelta(microseconds=1), lit(True)
    )
    flagged = slots.withColumn("session", when(is_session_start, col("slot")))
    return flagged.withColumn("session", F.max("session").over(window))

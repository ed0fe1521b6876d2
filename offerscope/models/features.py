"""Shared helpers for supervised models: time-based train/test split and field-prefixed tokens."""

from __future__ import annotations

from datetime import date
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql.functions import concat, lit, transform, when

from offerscope.functions.dates import to_utc_date

TRAIN, TEST, MISSING = "train", "test", "missing"


class Evaluation(NamedTuple):
    """Test set error of a model and of a constant-prediction baseline."""

    test_offers: int
    error: float | None
    baseline_error: float | None


def split_by_time(has_label: Column, test_from: date) -> Column:
    """Assign splits, holding out labelled offers from ``test_from`` on to simulate future data."""
    is_recent = to_utc_date("date_creation") >= test_from
    labelled_split = when(is_recent, TEST).otherwise(TRAIN)
    return when(has_label, labelled_split).otherwise(MISSING).alias("split")


def prefix_tokens(prefix: str, tokens: Column) -> Column:
    """Prefix each token with the name of its source field."""
    return transform(tokens, lambda token: concat(lit(f"{prefix}:"), token))

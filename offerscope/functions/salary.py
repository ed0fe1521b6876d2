"""Parse amounts from free-text salary labels."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    translate,
    when,
)

from offerscope.functions.text import contains_any, normalize_whitespace

# Numbers at or below this threshold are treated as months or hours, not euros.
MIN_AMOUNT_EXCLUSIVE = 100
# A label is treated as monthly if it contains a keyword or its first amount is below the threshold.
MONTHLY_KEYWORDS = ("mensuel", "mois")
MONTHLY_SALARY_THRESHOLD = 15_000


def extract_amounts(label: Column | str) -> Column:
    """Extract a label's amounts in order, treating commas as decimal separators."""
    numbers = regexp_extract_all(
        translate(label, ",€", "."), lit(r"[0-9]+(?:\.[0-9]+)?"), 0
    )
    return F.filter(
        numbers.cast("array<double>"), lambda number: number > MIN_AMOUNT_EXCLUSIVE
    )


def infer_periods_per_year(
    label: Column | str, first_amount: Column, annual_keywords: Iterable[str]
) -> Column:
    """Return 12 for a monthly salary, otherwise 1. ``annual_keywords`` take precedence."""
    text = lower(label)
    is_monthly = contains_any(text, MONTHLY_KEYWORDS) | (
        first_amount < MONTHLY_SALARY_THRESHOLD
    )
    return when(is_monthly & ~contains_any(text, annual_keywords), 12).otherwise(1)


def to_label_template(label: Column | str) -> Column:
    """Lowercase a label and replace numbers with ``#`` so labels of the same format match."""
    return normalize_whitespace(
        regexp_replace(lower(label), r"[0-9]+(?:[.,][0-9]+)?", "#")
    )

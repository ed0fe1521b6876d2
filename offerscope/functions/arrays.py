"""Helpers for array columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import get, struct, transform


def zip_with_previous(
    array_column: str, current_field: str, previous_field: str
) -> Column:
    """Pair each array element with the previous one (null for the first) in a struct."""
    return transform(
        array_column,
        lambda item, index: struct(
            item.alias(current_field),
            get(array_column, index - 1).alias(previous_field),
        ),
    )

"""Prevent Spark from re-evaluating expensive expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import spark_partition_id, when


def evaluate_once(expr: Column) -> Column:
    """Wrap ``expr`` so it is evaluated once per row, however often it is referenced downstream.

    Predicate pushdown inlines a projected expression at every reference, so ``size(skills) > 0``
    would search each description again. Catalyst does not push filters through non-deterministic
    projections, so this acts as ``asNondeterministic`` for built-in functions. The value is
    unchanged, and the column is still pruned when unused.
    """
    return when(spark_partition_id() >= 0, expr)

"""Exact quantiles per group, without collecting all of a group's values in one task.

Rows are pre-aggregated into counts per group and distinct value, which distributes skewed groups
across the cluster. Spark's ``percentile`` then buffers one entry per distinct value. That is still
unbounded, so for large inputs, values that cannot be adjacent to a requested quantile are first
bucketed into fixed-width bands.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, exists, floor, lit, percentile, struct, when

from offerscope.operators.joins import lookup_join
from offerscope.operators.sizes import is_estimated_small
from offerscope.workspace import materialize

# An aggregate function that can merge its partial results (sum, min or max), and its input column.
AggregateSpec = tuple[Callable[[Column | str], Column], Column | str]


def group_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    quantiles: Mapping[str, float],
    *,
    band_width: float,
    weight: Column | None = None,
    tallies: Mapping[str, AggregateSpec] | None = None,
) -> DataFrame:
    """Compute the named ``tallies`` aggregates and ``quantiles`` of ``value_col`` for each group.

    Quantiles ignore nulls and interpolate linearly. Each row counts ``weight`` times (default 1).
    A task buffers at most one entry per band, plus the distinct values of two bands per quantile;
    ``band_width`` trades off the two and does not affect the result.
    """
    tallies = tallies or {}
    probabilities = lit(list(quantiles.values()))
    histogram = df.groupBy(*keys, value_col).agg(
        F.sum(lit(1) if weight is None else weight).alias("_weight"),
        *(agg_fn(column).alias(name) for name, (agg_fn, column) in tallies.items()),
    )
    if not is_estimated_small(histogram):
        histogram = _collapse_non_quantile_bands(
            materialize(histogram), keys, value_col, probabilities, band_width
        )
    quantile_values = percentile(value_col, probabilities, col("_weight"))
    return histogram.groupBy(*keys).agg(
        *(agg_fn(name).alias(name) for name, (agg_fn, _) in tallies.items()),
        *(quantile_values[i].alias(name) for i, name in enumerate(quantiles)),
    )


def _collapse_non_quantile_bands(
    histogram: DataFrame,
    keys: Sequence[str],
    value_col: str,
    probabilities: Column,
    band_width: float,
) -> DataFrame:
    """Round values down to their band's lower bound, except in bands needed for a quantile.

    Ranks are preserved, so the quantiles do not change.
    """
    banded = histogram.withColumns(
        {"_group": struct(lit(0), *keys), "_band": floor(col(value_col) / band_width)}
    )
    window = Window.partitionBy("_group")
    bands = (
        banded.filter(col(value_col).isNotNull())
        .groupBy("_group", "_band")
        .agg(F.sum("_weight").alias("size"))
        .withColumns(
            {
                "end": F.sum("size").over(window.orderBy("_band")),
                "total": F.sum("size").over(window),
            }
        )
    )
    end_rank = col("end")
    last_rank = col("total") - 1
    quantile_bands = bands.filter(
        exists(
            probabilities,
            lambda p: (p * last_rank).between(end_rank - col("size") - 1, end_rank),
        )
    ).select("_group", "_band", lit(True).alias("_wanted"))
    flagged = lookup_join(
        banded, quantile_bands, ["_group", "_band"], spread_by=value_col, how="left"
    )
    lower_bound = col("_band") * float(band_width)
    return flagged.withColumn(
        value_col, when(col("_wanted"), col(value_col)).otherwise(lower_bound)
    )

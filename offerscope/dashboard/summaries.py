"""Aggregations shared by most dashboard metrics: salary and skill demand per group."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    col,
    collect_list,
    explode,
    lit,
    map_from_entries,
    struct,
    when,
)

from offerscope.operators.quantiles import AggregateSpec, group_quantiles

MEDIAN = {"median_salary": 0.5}
# In euros. Plausible salaries span about 3,000 buckets, each with at most 20,000 distinct midpoints.
SALARY_BUCKET_WIDTH = 100


def summarize_salaries(
    offers: DataFrame,
    keys: Sequence[str] = (),
    *,
    quantiles: Mapping[str, float] = MEDIAN,
    weight: str | None = None,
    tallies: Mapping[str, AggregateSpec] | None = None,
) -> DataFrame:
    """Compute ``nb_offres``, ``offers_with_salary`` and exact, unrounded salary quantiles per group.

    For pre-aggregated input, ``weight`` names the column that holds each row's offer count.
    """
    row_weight = col(weight) if weight else lit(1)
    counts = {
        "nb_offres": (F.sum, row_weight),
        "offers_with_salary": count_where(col("salary_median").isNotNull(), row_weight),
    }
    summary = group_quantiles(
        offers,
        keys,
        "salary_median",
        quantiles,
        band_width=SALARY_BUCKET_WIDTH,
        weight=row_weight,
        tallies={**counts, **(tallies or {})},
    )
    return summary.fillna(0, list(counts))


def count_where(condition: Column, weight: Column | int = 1) -> AggregateSpec:
    """Build an aggregate spec for the weighted count of rows matching ``condition``."""
    return F.sum, when(condition, weight).otherwise(0)


def count_skills_by_group(
    offers: DataFrame, keys: Sequence[str] = (), in_total: Column | None = None
) -> DataFrame:
    """Compute each group's ``group_offers`` total and ``per_skill`` map of skill to offer count.

    Each offer is also counted under a null sentinel skill, avoiding a second pass for the total.
    If ``in_total`` is given, the total includes only offers matching that condition.
    """
    skills_with_sentinel = array_append("skills", None)
    if in_total is not None:
        skills_with_sentinel = when(in_total, skills_with_sentinel).otherwise(
            col("skills")
        )
    exploded = offers.select(*keys, explode(skills_with_sentinel).alias("skill"))
    counts = exploded.groupBy(*keys, "skill").count()
    is_total = col("skill").isNull()
    entries = collect_list(when(~is_total, struct("skill", "count")))
    return counts.groupBy(*keys).agg(
        F.max(when(is_total, col("count"))).alias("group_offers"),
        map_from_entries(entries).alias("per_skill"),
    )


def skill_demand(
    offers: DataFrame, keys: Sequence[str] = (), in_total: Column | None = None
) -> DataFrame:
    """Return ``nb_offres`` per group and ``skill``, with the group total as ``group_offers``."""
    return count_skills_by_group(offers, keys, in_total).select(
        *keys, explode("per_skill").alias("skill", "nb_offres"), "group_offers"
    )

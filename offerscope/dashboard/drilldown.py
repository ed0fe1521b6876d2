"""Headline KPIs for the whole market, every filter combination and each geographic level."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, explode, grouping, lit, when

from offerscope.dashboard.summaries import count_where, summarize_salaries
from offerscope.functions.figures import percent, to_whole_euros
from offerscope.functions.text import is_non_empty
from offerscope.operators.joins import lookup_join
from offerscope.operators.quantiles import AggregateSpec

FILTER_COLUMNS = ("department", "contract_type", "is_remote")

_FACET_COLUMNS = ("salary_median", "company_name", "city")


def cards(offers: DataFrame) -> DataFrame:
    """Return one row: offer count, median salary, remote share, distinct companies and cities."""
    aggregates = {"remote": (F.sum, "remote"), **_build_distinct_counts()}
    summary = summarize_salaries(
        _count_by_facet(offers, ()), weight="offers", tallies=aggregates
    )
    return summary.fillna(0, list(aggregates)).select(
        col("nb_offres").alias("total_offers"),
        to_whole_euros("median_salary"),
        percent("remote", "nb_offres").alias("pct_remote"),
        "unique_companies",
        "unique_cities",
    )


def cube(offers: DataFrame, filters: Sequence[str] = FILTER_COLUMNS) -> DataFrame:
    """Compute headline KPIs for each subset of ``filters``; a null filter column means all values.

    Medians and distinct counts are non-additive, so each grouping set is aggregated from per-value
    counts rather than from another set. The input filter columns must not contain nulls.
    """
    grouping_sets = [
        [*subset, *_FACET_COLUMNS]
        for size in range(len(filters) + 1)
        for subset in combinations(filters, size)
    ]
    rolled_up = (
        _count_by_facet(offers, filters)
        .groupingSets(grouping_sets, *filters, *_FACET_COLUMNS)
        .agg(F.sum("offers").alias("offers"))
    )
    aggregates = _build_distinct_counts()
    return summarize_salaries(
        rolled_up, filters, weight="offers", tallies=aggregates
    ).select(*filters, "nb_offres", "offers_with_salary", "median_salary", *aggregates)


def regional_rollup(offers: DataFrame, departments: DataFrame) -> DataFrame:
    """Roll up offers, median salary and offers per 100,000 workers by department, region and country.

    Every area in ``departments`` gets a row. Offers in any other department are excluded.
    """
    areas = departments.select(
        col("department_code").alias("department"), "region_name", "workforce"
    )
    counts = offers.groupBy("department", "salary_median").agg(
        count("*").alias("offers")
    )
    counts = lookup_join(
        counts, areas.drop("workforce"), ["department"], "salary_median"
    )
    # Add a separate row per department so that its workforce is counted exactly once.
    combined = counts.unionByName(
        areas.withColumn("offers", lit(0)), allowMissingColumns=True
    )

    level = col("level")
    by_level = combined.withColumn(
        "level", explode(lit(["department", "region", "country"]))
    )
    by_level = by_level.withColumns(
        {
            "region_name": when(level != "country", col("region_name")),
            "department": when(level == "department", col("department")),
        }
    )
    keys = ["level", "region_name", "department"]
    workforce = col("workforce")
    density = when(workforce > 0, 100_000.0 * col("nb_offres") / workforce)
    summary = summarize_salaries(
        by_level, keys, weight="offers", tallies={"workforce": (F.sum, workforce)}
    )
    return summary.select(
        *keys, "nb_offres", "median_salary", workforce, density.alias("offers_per_100k")
    )


def _count_by_facet(offers: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return one row per distinct salary, company and city in each group, in a single pass.

    The ``offers`` and ``remote`` counts are zero except on salary rows, to avoid triple counting.
    """
    is_salary_row = grouping("salary_median") == 0
    return (
        offers.withColumn("_remote", col("is_remote"))
        .groupingSets(
            [[*keys, facet] for facet in _FACET_COLUMNS], *keys, *_FACET_COLUMNS
        )
        .agg(
            when(is_salary_row, count("*")).otherwise(0).alias("offers"),
            when(is_salary_row, count_if("_remote")).otherwise(0).alias("remote"),
        )
    )


def _build_distinct_counts() -> dict[str, AggregateSpec]:
    return {
        "unique_companies": count_where(is_non_empty("company_name")),
        "unique_cities": count_where(is_non_empty("city")),
    }

"""The six KPI tables exported for the dashboard. Each expects one input row per offer."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, col, count, desc, try_divide

from offerscope.dashboard.summaries import count_where, summarize_salaries, skill_demand
from offerscope.functions.figures import percent, to_whole_euros
from offerscope.functions.text import is_non_empty


def order_by_offer_count(*tie_breakers: str) -> list[Column]:
    """Return sort expressions: offer count descending, then ``tie_breakers`` ascending."""
    return [desc("nb_offres"), *map(asc, tie_breakers)]


def top_skills(offers: DataFrame, k: int = 20) -> DataFrame:
    """Return the ``k`` most requested skills, each as a share of offers with a non-null id."""
    return (
        skill_demand(offers, in_total=col("id").isNotNull())
        .select(
            "skill",
            "nb_offres",
            percent("nb_offres", "group_offers").alias("pct_offres"),
        )
        .orderBy(*order_by_offer_count("skill"))
        .limit(k)
    )


def salary_overview(offers: DataFrame) -> DataFrame:
    """Return one row: offer count, count with a salary, median and mean salary, and remote share."""
    aggregates = {
        "remote": count_where(col("is_remote")),
        "payroll": (F.sum, "salary_median"),
    }
    return summarize_salaries(offers, tallies=aggregates).select(
        col("nb_offres").alias("total_offers"),
        "offers_with_salary",
        to_whole_euros("median_salary"),
        F.round(try_divide("payroll", "offers_with_salary")).alias("avg_salary"),
        percent("remote", "nb_offres").alias("pct_remote"),
    )


def by_department(offers: DataFrame) -> DataFrame:
    """Return offer count, median salary and remote share for each non-empty department code."""
    with_department = offers.filter(is_non_empty("department"))
    aggregates = {"remote": count_where(col("is_remote"))}
    return summarize_salaries(
        with_department, ["department"], tallies=aggregates
    ).select(
        "department",
        "nb_offres",
        to_whole_euros("median_salary"),
        percent("remote", "nb_offres").alias("pct_remote"),
    )


def weekly_trend(offers: DataFrame, weight: str | None = None) -> DataFrame:
    """Return offer count and median salary per ISO creation week (null for undated offers)."""
    return summarize_salaries(offers, ["year", "week"], weight=weight).select(
        "year", "week", "nb_offres", to_whole_euros("median_salary")
    )


def contract_split(offers: DataFrame) -> DataFrame:
    """Return each contract type's share of offers. The denominator includes offers with no type."""
    counts = offers.groupBy("contract_type").agg(count("*").alias("nb_offres"))
    # The unpartitioned window holds only one row per type. A subquery would rescan the offers.
    total = F.sum("nb_offres").over(Window.partitionBy())
    shares = counts.withColumn("pct_offres", percent("nb_offres", total))
    return shares.filter(is_non_empty("contract_type"))


def top_cities(offers: DataFrame, k: int = 20) -> DataFrame:
    """Return the top ``k`` city names by offer count, with their median salary."""
    return (
        summarize_salaries(offers.filter(is_non_empty("city")), ["city"])
        .select("city", "nb_offres", to_whole_euros("median_salary"))
        .orderBy(*order_by_offer_count("city"))
        .limit(k)
    )

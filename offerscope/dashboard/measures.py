"""Dashboard insight measures and cross-filters. Each expects one input row per offer."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrays_overlap, col, count, count_if, lit, when

from offerscope.dashboard.kpis import order_by_offer_count
from offerscope.dashboard.summaries import summarize_salaries, skill_demand
from offerscope.functions.figures import MIN_SAMPLE_SIZE, percent, to_whole_euros
from offerscope.functions.places import in_capital_region
from offerscope.functions.text import is_non_empty


def salary_by_role(offers: DataFrame, role_column: str = "title") -> DataFrame:
    """Return the median salary for each value of ``role_column``, flagging small samples."""
    return summarize_salaries(offers, [role_column]).select(
        role_column,
        "nb_offres",
        "offers_with_salary",
        to_whole_euros("median_salary"),
        (col("offers_with_salary") < MIN_SAMPLE_SIZE).alias("low_sample"),
    )


def count_offers_by_coordinates(offers: DataFrame) -> DataFrame:
    """Count offers per non-null coordinate pair, without rounding or range validation."""
    return (
        offers.filter(_has_coordinates())
        .groupBy("latitude", "longitude")
        .agg(count("*").alias("nb_offres"))
    )


def remote_premium(offers: DataFrame) -> DataFrame:
    """Return one row with the remote and on-site median salaries and their percentage gap."""
    is_remote = col("is_remote")
    median = col("median_salary")
    medians = summarize_salaries(
        offers.dropna(subset="salary_median"), ["is_remote"]
    ).agg(
        F.max(when(is_remote, median)).alias("remote_median"),
        F.max(when(~is_remote, median)).alias("onsite_median"),
    )
    salary_gap = col("remote_median") - col("onsite_median")
    return medians.select(
        to_whole_euros("remote_median"),
        to_whole_euros("onsite_median"),
        percent(salary_gap, "onsite_median").alias("premium_pct"),
    )


def regional_markets(offers: DataFrame, k: int = 3) -> DataFrame:
    """Return the top ``k`` departments by offer count outside the capital region."""
    return (
        offers.filter(is_non_empty("department") & ~in_capital_region())
        .groupBy("department")
        .agg(count("*").alias("nb_offres"))
        .orderBy(*order_by_offer_count("department"))
        .limit(k)
    )


def capital_region_share(offers: DataFrame) -> DataFrame:
    """Return one row with the Île-de-France offer count and its share of all offers."""
    return offers.agg(
        count_if(in_capital_region()).alias("idf_offers"),
        count("*").alias("total_offers"),
    ).withColumn("pct_idf", percent("idf_offers", "total_offers"))


def peak_week(offers: DataFrame) -> DataFrame:
    """Return the ISO week with the most offers created, breaking ties by earliest week."""
    return (
        offers.dropna(subset="date_creation")
        .groupBy("year", "week")
        .agg(count("*").alias("nb_offres"))
        .orderBy(*order_by_offer_count("year", "week"))
        .limit(1)
    )


def coverage(offers: DataFrame) -> DataFrame:
    """Return one row with the percentages of offers that have a usable salary and coordinates."""
    total = count("*")
    return offers.agg(
        total.alias("total_offers"),
        percent(count("salary_median"), total).alias("pct_salary"),
        percent(count_if(_has_coordinates()), total).alias("pct_gps"),
    )


def filter_offers_by_skills(offers: DataFrame, selected_skills: list[str]) -> DataFrame:
    """Return the offers that list any of the selected skills.

    The offer fact table has its own skills array, so no join to the skill fact table is needed.
    Offers with a null id are excluded because they would match no skill row.
    """
    skills_array = lit(selected_skills).cast("array<string>")
    return offers.filter(col("id").isNotNull() & arrays_overlap("skills", skills_array))


def compute_filtered_skill_demand(offers: DataFrame, condition: Column) -> DataFrame:
    """Compute skill demand among offers that have a non-null id and match ``condition``."""
    return skill_demand(offers.filter(col("id").isNotNull() & condition)).select(
        "skill", "nb_offres", percent("nb_offres", "group_offers").alias("pct_offres")
    )


def _has_coordinates() -> Column:
    return col("latitude").isNotNull() & col("longitude").isNotNull()

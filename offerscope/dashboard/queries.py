"""Dashboard metrics computed directly from the raw archive in a data directory."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import asc, asc_nulls_last, desc, expr

from offerscope.cleaning.offers import read_offers, read_offers_with_salary
from offerscope.cleaning.rules import CORRECTED_RULES
from offerscope.dashboard import drilldown, kpis, measures
from offerscope.sources.tables import read_table


def kpi_top_skills(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 most requested skills and the share of offers that list each."""
    return kpis.top_skills(read_offers(spark, data_dir))


def kpi_salary_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the market-wide offer count, median and mean salary, and remote share."""
    return kpis.salary_overview(read_offers(spark, data_dir))


def kpi_geo(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return offer count, median salary and remote share per department, by descending count."""
    departments = kpis.by_department(read_offers(spark, data_dir))
    return _sort_summary(departments, desc("nb_offres"), asc("department"))


def kpi_weekly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return new offer count and median salary per week, with undated offers last."""
    weeks = kpis.weekly_trend(read_offers(spark, data_dir))
    return _sort_summary(weeks, asc_nulls_last("year"), asc("week"))


def kpi_contract_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distribution of offers by contract type, most frequent first."""
    contracts = kpis.contract_split(read_offers(spark, data_dir))
    return _sort_summary(contracts, desc("nb_offres"), asc("contract_type"))


def kpi_top_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 cities by offer count, with their median salary."""
    return kpis.top_cities(read_offers(spark, data_dir))


def kpi_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five headline KPIs shown at the top of the dashboard."""
    return drilldown.cards(read_offers(spark, data_dir))


def kpi_salary_by_role(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the median salary per job title, flagging small samples."""
    return measures.salary_by_role(read_offers(spark, data_dir))


def kpi_map_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the offer count per coordinate pair for the map."""
    return measures.count_offers_by_coordinates(read_offers(spark, data_dir))


def kpi_remote_premium(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the median salaries of remote and on-site offers."""
    return measures.remote_premium(read_offers_with_salary(spark, data_dir))


def kpi_regional_markets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three departments by offer count outside Île-de-France."""
    return measures.regional_markets(read_offers(spark, data_dir))


def kpi_idf_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return Île-de-France's share of all offers."""
    return measures.capital_region_share(read_offers(spark, data_dir))


def kpi_peak_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the week with the most new offers."""
    return measures.peak_week(read_offers(spark, data_dir))


def kpi_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the share of offers covered by the salary metrics and by the map."""
    return measures.coverage(read_offers(spark, data_dir))


def cross_filter_offers(
    spark: SparkSession,
    data_dir: str,
    skills: Sequence[str] = ("airflow", "dbt", "kafka"),
) -> DataFrame:
    """Return the offers that list any of the selected skills."""
    return measures.filter_offers_by_skills(
        read_offers(spark, data_dir), list(skills)
    ).select(
        "id",
        "title",
        "company_name",
        "department",
        "contract_type",
        "is_remote",
        "salary_median",
    )


def cross_filter_skills(
    spark: SparkSession,
    data_dir: str,
    condition: str = "contract_type = 'CDI' AND is_remote",
) -> DataFrame:
    """Return skill demand for offers matching a SQL condition (default: permanent and remote)."""
    return measures.compute_filtered_skill_demand(
        read_offers(spark, data_dir), expr(condition)
    )


def dashboard_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return headline KPIs for every combination of department, contract and remote filters."""
    return drilldown.cube(read_offers(spark, data_dir))


def regional_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up offers, median salary and offers per 100,000 workers by department, region and country."""
    offers = read_offers(spark, data_dir, CORRECTED_RULES)
    return drilldown.regional_rollup(offers, read_table(spark, data_dir, "departments"))


def _sort_summary(summary: DataFrame, *sort_columns: Column) -> DataFrame:
    """Sort a small dashboard summary in one partition, avoiding ``orderBy``'s sampling pass."""
    return summary.repartition(1).sortWithinPartitions(*sort_columns)

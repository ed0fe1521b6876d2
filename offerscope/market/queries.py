"""Entry points that run the market analyses on a data directory.

Analyses shown alongside the published KPIs use the original cleaning rules. Those that the flaws in
the original rules would invalidate, such as salary and skill statistics, use the corrected rules.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from offerscope.cleaning.offers import read_offers, read_offers_with_salary
from offerscope.cleaning.rules import CORRECTED_RULES
from offerscope.market import (
    dictionary,
    employers,
    geography,
    lifecycle,
    pay,
    remote_policy,
    search,
    skills,
    vacancies,
)
from offerscope.sources.tables import read_snapshot, read_table
from offerscope.workspace import new_work_folder

RECENT_SINCE = date(2026, 10, 5)


def weekly_trend_by_department(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return gap-filled weekly new offer counts per department, with smoothed and cumulative values."""
    return lifecycle.build_weekly_series(read_offers(spark, data_dir))


def offer_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each offer's versions and their validity periods to Parquet, then read the table back."""
    path = new_work_folder(spark, "offer-history")
    lifecycle.build_version_history(
        read_table(spark, data_dir, "offers_raw")
    ).write.parquet(path)
    return read_snapshot(spark, path)


def diff_collections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the changes between consecutive collections."""
    return lifecycle.compute_collection_changes(
        read_table(spark, data_dir, "offers_raw")
    )


def offer_survival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the probability that an offer is still listed after N weeks, by contract type."""
    return lifecycle.survival(read_table(spark, data_dir, "offers_raw"))


def open_offers_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count open offers per department and day."""
    return lifecycle.count_daily_open_offers(read_table(spark, data_dir, "offers_raw"))


def vacancy_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each offer to its underlying vacancy so that reposts can be deduplicated."""
    return vacancies.cluster_reposts(read_offers(spark, data_dir))


def skill_demand_by_vacancy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return deduplicated skill demand and how much reposts inflate the published figures."""
    return vacancies.skill_demand_per_vacancy(read_offers(spark, data_dir))


def tag_skills_by_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tag each offer with the tools it mentions, matching any spelling in the alias dictionary."""
    aliases = read_table(spark, data_dir, "skill_aliases")
    return dictionary.tag_by_dictionary(read_offers(spark, data_dir), aliases)


def search_offers(
    spark: SparkSession, data_dir: str, k: int = search.PAGE_SIZE
) -> DataFrame:
    """Return the top ``k`` archived offers for each of the collector's search queries."""
    searches = read_table(spark, data_dir, "result_pages")
    return search.rank_matches(read_offers(spark, data_dir), searches, k)


def skill_cooccurrence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return co-occurring skill pairs with their association metrics."""
    return skills.compute_cooccurrence(read_offers(spark, data_dir, CORRECTED_RULES))


def skill_monthly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each skill's monthly share and rank."""
    return skills.compute_monthly_trend(read_offers(spark, data_dir, CORRECTED_RULES))


def top_skills_by_department(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five skills per department, compared with their national share."""
    return skills.top_by_department(read_offers(spark, data_dir, CORRECTED_RULES))


def emerging_terms(
    spark: SparkSession, data_dir: str, since: date = RECENT_SINCE
) -> DataFrame:
    """Return the 50 fastest-growing terms as candidates for the skill vocabulary."""
    return skills.emerging_terms(read_offers(spark, data_dir), since)


def frequent_skill_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the skill sets that appear in at least 1% of offers."""
    return skills.mine_frequent_itemsets(read_offers(spark, data_dir, CORRECTED_RULES))


def skill_salary_premium(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the salaries of offers with and without each skill."""
    return pay.compute_skill_premium(
        read_offers_with_salary(spark, data_dir, CORRECTED_RULES)
    )


def role_salary_benchmarks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return salary percentiles by role and experience, deriving roles from title keywords."""
    keywords = read_table(spark, data_dir, "role_keywords")
    return pay.compute_role_benchmarks(
        read_offers(spark, data_dir, CORRECTED_RULES), keywords
    )


def posted_pay_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a monthly index of advertised pay, adjusted for changes in the role and region mix."""
    keywords = read_table(spark, data_dir, "role_keywords")
    return pay.compute_monthly_index(
        read_offers_with_salary(spark, data_dir, CORRECTED_RULES), keywords
    )


def salary_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return published salaries that are outliers within their peer group."""
    return pay.find_outliers(read_offers_with_salary(spark, data_dir))


def approx_salary_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate salary quantiles per skill, by department and nationally."""
    return pay.estimate_quantiles(
        read_offers_with_salary(spark, data_dir, CORRECTED_RULES)
    )


def employer_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one summary row per employer."""
    return employers.build_employer_profiles(
        read_offers(spark, data_dir, CORRECTED_RULES)
    )


def employer_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure employer concentration in each department."""
    return employers.compute_concentration(
        read_offers(spark, data_dir, CORRECTED_RULES)
    )


def employer_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group employer names that belong to the same company."""
    return employers.resolve_employer_groups(read_table(spark, data_dir, "offers_raw"))


def approx_active_employers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write weekly employer sketches and use them to estimate active employers per rolling quarter."""
    path = new_work_folder(spark, "employer-sketches")
    employers.build_weekly_sketches(read_offers(spark, data_dir)).write.parquet(path)
    return employers.estimate_active_employers(read_snapshot(spark, path))


def fill_missing_coordinates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill missing offer coordinates from the official commune table where possible."""
    offers = read_offers(spark, data_dir, CORRECTED_RULES, keep=["commune_code"])
    return geography.fill_coordinates(offers, read_table(spark, data_dir, "communes"))


def nearest_commune(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each offer's nearest commune, to detect coordinates in the wrong department."""
    offers = read_offers(spark, data_dir, CORRECTED_RULES)
    return geography.find_nearest_commune(
        offers, read_table(spark, data_dir, "communes")
    )


def offers_within_reach(
    spark: SparkSession, data_dir: str, radius_km: float = 30.0
) -> DataFrame:
    """Aggregate the offers within commuting distance (``radius_km``) of each commune."""
    offers = read_offers(spark, data_dir, CORRECTED_RULES)
    return geography.aggregate_within_radius(
        offers, read_table(spark, data_dir, "communes"), radius_km
    )


def map_grid_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate offers into map grid cells at four zoom levels."""
    return geography.aggregate_by_grid_cell(read_offers(spark, data_dir))


def hiring_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find contiguous areas of high offer density, regardless of administrative boundaries."""
    return geography.find_hotspots(read_offers(spark, data_dir))


def classify_remote_policy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each offer's remote work policy with the supporting sentence."""
    return remote_policy.classify(read_offers(spark, data_dir))


def pay_by_remote_policy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare pay by classified remote policy, so refusals and hybrid cars do not count as remote."""
    return remote_policy.pay_by_policy(read_offers(spark, data_dir, CORRECTED_RULES))

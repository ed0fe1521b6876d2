"""Queries for the individual cleaning steps, run on the deduplicated offers in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from offerscope.cleaning import quality
from offerscope.cleaning.offers import clean_offers, read_offers, deduplicate_with_stats
from offerscope.cleaning.rules import CORRECTED_RULES, ORIGINAL_RULES
from offerscope.functions.skills import format_skill_list
from offerscope.sources.tables import read_raw_offers, read_table, table_path


def dedup_offers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first record of each offer and its row count in the raw archive."""
    summary = deduplicate_with_stats(read_table(spark, data_dir, "offers_raw"))
    salary_label = col("salaire.libelle").alias("salary_label")
    return summary.select(
        "id", "seq", "collected_at", "intitule", salary_label, "raw_rows"
    )


def flatten_offers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the nested company, location and salary fields into top-level columns."""
    return read_offers(spark, data_dir).select(
        "id",
        "title",
        "description",
        "company_name",
        "company_description",
        "contract_type",
        "experience_required",
        "city_raw",
        "postal_code",
        "latitude",
        "longitude",
        "salary_label",
    )


def parse_creation_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each offer's creation timestamp and derive its ISO year, ISO week and calendar month."""
    return read_offers(spark, data_dir).select(
        "id", "date_creation", "year", "week", "month"
    )


def normalize_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalise the city in each location label and build its geocoding key."""
    return read_offers(spark, data_dir).select(
        "id", "department_city", "city", "city_geocode"
    )


def resolve_departments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each offer's resolved department and the one derived from its location codes."""
    return read_offers(spark, data_dir).select("id", "department_api", "department")


def parse_salaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each salary label into an annual salary range and its midpoint."""
    return read_offers(spark, data_dir).select(
        "id", "salary_min", "salary_max", "salary_median"
    )


def tag_skills(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract and count the skills mentioned in each description."""
    return read_offers(spark, data_dir).select(
        "id", format_skill_list().alias("skills"), "skills_count"
    )


def flag_remote(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag offers whose description mentions remote or hybrid work."""
    return read_offers(spark, data_dir).select("id", "is_remote")


def audit_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise a cleaning run: input rows, dropped duplicates, output rows and enriched offers."""
    raw, stored_columns = read_raw_offers(spark, table_path(data_dir, "offers_raw"))
    return quality.summarize_cleaning(raw, len(stored_columns), clean_offers(raw))


def rule_change_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how the published counts would change under the corrected rules."""
    raw = read_table(spark, data_dir, "offers_raw")
    return quality.rule_change_impact(raw, ORIGINAL_RULES, CORRECTED_RULES)


def salary_label_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the parsing results for each salary label pattern."""
    return quality.salary_label_patterns(read_offers(spark, data_dir))

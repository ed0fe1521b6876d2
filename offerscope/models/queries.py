"""Entry points that train each model on a data directory's raw archive and apply it to that data."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from offerscope.cleaning.offers import read_offers, read_offers_with_salary
from offerscope.cleaning.rules import CORRECTED_RULES
from offerscope.models import (
    comparables,
    forecast,
    occupations,
    profiles,
    roles,
    salary,
)

# Offers created on or after this Monday are held out from training and used for evaluation.
HELD_OUT_FROM = date(2026, 10, 5)


def comparable_offers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each offer without a salary to five similar nearby offers that have one."""
    return comparables.find_best_matches(read_offers(spark, data_dir, CORRECTED_RULES))


def impute_salaries(
    spark: SparkSession, data_dir: str, test_from: date = HELD_OUT_FROM
) -> DataFrame:
    """Predict the annual salary of every offer and log the test error."""
    return salary.impute(read_offers(spark, data_dir, CORRECTED_RULES), test_from)[0]


def salary_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate how remote work, the capital region, experience, contract and skills affect pay."""
    return salary.fit_salary_drivers(
        read_offers_with_salary(spark, data_dir, CORRECTED_RULES)
    )


def classify_occupations(
    spark: SparkSession, data_dir: str, test_from: date = HELD_OUT_FROM
) -> DataFrame:
    """Predict an occupation code for every offer, labelled or not, and log the test error."""
    return occupations.classify(
        read_offers(spark, data_dir, keep=["romecode"]), test_from
    )[0]


def cluster_skill_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each offer to one of eight skill clusters, with its squared distance to the centroid."""
    return profiles.cluster(read_offers(spark, data_dir, CORRECTED_RULES))


def forecast_skill_demand(
    spark: SparkSession, data_dir: str, cutoff: date = HELD_OUT_FROM
) -> DataFrame:
    """Forecast eight weeks of offer counts per skill, alongside the actual counts."""
    return forecast.skill_demand(read_offers(spark, data_dir, CORRECTED_RULES), cutoff)


def discover_roles(
    spark: SparkSession, data_dir: str, min_share: float = 0.0
) -> DataFrame:
    """Map each job title to a role inferred from the titles, with the role's median salary."""
    offers = read_offers(spark, data_dir, CORRECTED_RULES, keep=["romecode"])
    return roles.discover(offers, min_share=min_share)

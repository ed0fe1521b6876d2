"""The offer and skill fact tables, related one-to-many on the offer id."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import explode

# Offer fact table columns, in the order downstream consumers expect.
OFFER_FACT_COLUMNS = (
    "id",
    "title",
    "company_name",
    "contract_type",
    "city",
    "city_geocode",
    "latitude",
    "longitude",
    "postal_code",
    "department",
    "date_creation",
    "year",
    "month",
    "week",
    "is_remote",
    "salary_min",
    "salary_max",
    "salary_median",
    "skills",
    "skills_count",
)

# Denormalised onto every skill row, so that skills can be sliced without a join.
SKILL_FACT_ATTRIBUTES = (
    "id",
    "title",
    "company_name",
    "city",
    "city_geocode",
    "department",
)


def offer_fact(offers: DataFrame, *keep: str) -> DataFrame:
    """Return one row per offer, excluding the long text columns."""
    return offers.select(*OFFER_FACT_COLUMNS, *keep)


def skill_fact(offers: DataFrame) -> DataFrame:
    """Return one row per offer and skill. Offers without skills produce no rows."""
    return offers.select(*SKILL_FACT_ATTRIBUTES, explode("skills").alias("skill"))

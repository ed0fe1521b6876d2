"""Deduplicate, flatten and enrich raw nested records into one row per offer.

Every enrichment step is a projection, so cleaning needs a single shuffle, on the offer id.
Catalyst prunes the steps a query does not use, along with their source Parquet columns.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, min_by

from offerscope.cleaning import columns
from offerscope.cleaning.rules import ORIGINAL_RULES, CleaningRules
from offerscope.operators.ranking import first_per_key
from offerscope.sources.tables import read_table

# Clean snapshot columns, in the order downstream consumers expect.
CLEAN_COLUMNS = (
    "id",
    "title",
    "description",
    "date_creation",
    "company_name",
    "company_description",
    "contract_type",
    "experience_required",
    "city_raw",
    "postal_code",
    "department_api",
    "latitude",
    "longitude",
    "department_city",
    "city",
    "city_geocode",
    "department",
    "salary_label",
    "salary_min",
    "salary_max",
    "salary_median",
    "skills",
    "skills_count",
    "is_remote",
    "year",
    "week",
    "month",
)


def deduplicate_by_id(raw: DataFrame) -> DataFrame:
    """Keep the row with the lowest ``seq`` for each id. Rows with a null id count as one offer."""
    return first_per_key(raw, ["id"], ["seq"])


def deduplicate_with_stats(raw: DataFrame) -> DataFrame:
    """Keep the first record per id and add ``raw_rows``, ``first_seen`` and ``last_seen``."""
    # Rows that tie on seq are duplicates, so each column can be aggregated or pruned independently.
    return raw.groupBy("id").agg(
        *(min_by(name, "seq").alias(name) for name in raw.columns if name != "id"),
        count("*").alias("raw_rows"),
        F.min("collected_at").alias("first_seen"),
        F.max("collected_at").alias("last_seen"),
    )


def enrich(raw: DataFrame, rules: CleaningRules = ORIGINAL_RULES) -> DataFrame:
    """Add all clean columns to each raw row. Supports batch and streaming DataFrames."""
    for layer in columns.layers(rules):
        raw = raw.withColumns(layer)
    return raw.drop(*columns.TEMP_COLUMNS)


def clean_rows(
    raw: DataFrame, rules: CleaningRules = ORIGINAL_RULES, keep: Sequence[str] = ()
) -> DataFrame:
    """Return the clean columns for each raw row, followed by the columns in ``keep``."""
    return enrich(raw, rules).select(*CLEAN_COLUMNS, *keep)


def clean_offers(
    raw: DataFrame, rules: CleaningRules = ORIGINAL_RULES, keep: Sequence[str] = ()
) -> DataFrame:
    """Return one clean row per offer id, dropping duplicates first to avoid parsing their text."""
    return clean_rows(deduplicate_by_id(raw), rules, keep)


def read_offers(
    spark: SparkSession,
    data_dir: str,
    rules: CleaningRules = ORIGINAL_RULES,
    keep: Sequence[str] = (),
    where: Column | str = "true",
) -> DataFrame:
    """Read the raw archive in ``data_dir`` and return clean offers.

    ``where`` filters on raw columns before any text is parsed, and a predicate on ``id`` is pushed
    down to the scan. A filter on the result is applied only after cleaning.
    """
    deduplicated = deduplicate_by_id(read_table(spark, data_dir, "offers_raw"))
    return clean_rows(deduplicated.filter(where), rules, keep)


def read_offers_with_salary(
    spark: SparkSession, data_dir: str, rules: CleaningRules = ORIGINAL_RULES
) -> DataFrame:
    """Read clean offers with a salary. Most offers have no label and are dropped before parsing."""
    has_salary_label = col("salaire.libelle").isNotNull()
    return read_offers(spark, data_dir, rules, where=has_salary_label).dropna(
        subset="salary_median"
    )

"""Data quality checks for cleaning: row counts, reconciliation, validation and rule comparison."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_union,
    coalesce,
    col,
    concat,
    count,
    count_if,
    floor,
    inline,
    lit,
    size,
    struct,
    transform,
    when,
    zeroifnull,
)

from offerscope.cleaning.offers import enrich, deduplicate_by_id
from offerscope.cleaning.rules import ORIGINAL_RULES, CleaningRules
from offerscope.functions import salary
from offerscope.functions.geo import has_valid_coordinates
from offerscope.functions.text import is_non_empty, null_to_empty
from offerscope.operators.joins import lookup_join

SALARY_BUCKET_WIDTH = 10_000


def build_offer_aggregates() -> list[Column]:
    """Build aggregate expressions for the row count and enrichment counts of clean offers."""
    return [
        count("*").alias("clean_rows"),
        count("salary_median").alias("offers_with_salary"),
        count_if(col("skills_count") > 0).alias("offers_with_skill"),
        count_if("is_remote").alias("remote_offers"),
        coalesce(F.sum("skills_count"), lit(0)).alias("skill_rows"),
    ]


def summarize_cleaning(
    raw: DataFrame, raw_column_count: int, offers: DataFrame
) -> DataFrame:
    """Return a one-row summary of the input, output and enrichment counts of a cleaning run."""
    totals = offers.agg(*build_offer_aggregates())
    return totals.withColumn("raw_rows", raw.agg(count("*")).scalar()).select(
        "raw_rows",
        lit(raw_column_count).cast("long").alias("raw_columns"),
        "clean_rows",
        (col("raw_rows") - col("clean_rows")).alias("dropped_rows"),
        *totals.drop("clean_rows").columns,
    )


def reconcile_fact_tables(offer_fact: DataFrame, skill_fact: DataFrame) -> DataFrame:
    """Return one row with both tables' row counts and inconsistent id counts (normally zero)."""
    counts_by_id = (
        offer_fact.select("id", "skills_count")
        .unionByName(skill_fact.select("id", "skill"), allowMissingColumns=True)
        .groupBy("id")
        .agg(
            count("skills_count").alias("offers"),
            F.sum("skills_count").alias("promised"),
            count("skill").alias("skills"),
        )
    )
    return counts_by_id.agg(
        zeroifnull(F.sum("offers")).alias("fact_offers_rows"),
        zeroifnull(F.sum("skills")).alias("fact_offer_skills_rows"),
        count_if(col("offers") > 1).alias("repeated_ids"),
        count_if(col("offers") == 0).alias("orphan_ids"),
        count_if(col("promised") != col("skills")).alias("miscounted_ids"),
    )


def find_invalid_offers(
    raw: DataFrame, departments: DataFrame, rules: CleaningRules = ORIGINAL_RULES
) -> DataFrame:
    """Return raw rows that pass cleaning but fail validation, with failed checks in ``faults``."""
    department_lookup = departments.select(
        col("department_code").alias("department"), lit(True).alias("_official")
    )
    offers = lookup_join(
        enrich(deduplicate_by_id(raw), rules),
        department_lookup,
        ["department"],
        "id",
        "left",
    )
    checks = {
        "missing_id": null_to_empty("id") == "",
        "no_date": col("date_creation").isNull(),
        "no_city": null_to_empty("city") == "",
        "unknown_department": col("_official").isNull(),
        "bad_coordinates": coalesce("latitude", "longitude").isNotNull()
        & ~has_valid_coordinates(),
        "unread_salary": col("salary_median").isNull()
        & col("salary_label").rlike("[0-9]"),
        "reversed_salary": col("salary_min") > col("salary_max"),
    }
    failed_checks = array_compact(
        array(*(when(condition, name) for name, condition in checks.items()))
    )
    return offers.select(*raw.columns, failed_checks.alias("faults")).filter(
        size("faults") > 0
    )


def rule_change_impact(
    raw: DataFrame, old_rules: CleaningRules, new_rules: CleaningRules
) -> DataFrame:
    """Count offers gained or lost per skill, department, city and salary band under new rules.

    Both rule sets are applied to the same row, which avoids joining the two results.
    """
    labelled = enrich(deduplicate_by_id(raw), old_rules).withColumn(
        "before", _build_dimension_labels()
    )
    labelled = enrich(labelled, new_rules).select(
        "before", _build_dimension_labels().alias("after")
    )
    flags = transform(
        array_union("before", "after"),
        lambda item: struct(
            item["dimension"].alias("dimension"),
            item["label"].alias("label"),
            array_contains("before", item).alias("had"),
            array_contains("after", item).alias("has"),
        ),
    )
    in_before, in_after = col("had"), col("has")
    return (
        labelled.select(inline(flags))
        .filter(is_non_empty("label"))
        .groupBy("dimension", "label")
        .agg(
            count_if(in_before).alias("offers_before"),
            count_if(in_after).alias("offers_after"),
            count_if(in_after & ~in_before).alias("gained"),
            count_if(in_before & ~in_after).alias("lost"),
        )
        .filter(col("gained") + col("lost") > 0)
    )


def salary_label_patterns(offers: DataFrame) -> DataFrame:
    """Group salary labels by pattern to show which formats parse to null or inflated values."""
    return (
        offers.groupBy(salary.to_label_template("salary_label").alias("pattern"))
        .agg(
            count("*").alias("nb_offres"),
            count("salary_median").alias("parsed"),
            F.min("salary_median").alias("lowest_salary"),
            F.max("salary_median").alias("highest_salary"),
        )
        .filter(is_non_empty("pattern"))
    )


def _build_dimension_labels() -> Column:
    """Build the array of (dimension, label) structs that a clean offer is counted under."""

    def build_label(dimension: str, value: Column) -> Column:
        return struct(lit(dimension).alias("dimension"), value.alias("label"))

    salary_band = (
        floor(col("salary_median") / SALARY_BUCKET_WIDTH) * SALARY_BUCKET_WIDTH
    )
    return concat(
        transform("skills", lambda skill: build_label("skill", skill)),
        array(
            build_label("department", col("department")),
            build_label("city", col("city")),
            build_label("salary_band", salary_band.cast("string")),
        ),
    )

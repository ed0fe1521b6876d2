"""Classify job titles into roles using an ordered list of keyword rules."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    collect_list,
    concat,
    explode,
    get,
    lit,
    lower,
    min_by,
    regexp_extract_all,
    sort_array,
    struct,
    substring,
)

from offerscope.functions.evaluation import evaluate_once
from offerscope.operators.joins import lookup_join
from offerscope.operators.sizes import fits_broadcast

OTHER_ROLE = "Autre"

_ANCHOR_LENGTH = 3


def with_role(offers: DataFrame, role_keywords: DataFrame) -> DataFrame:
    """Add ``role_name`` from the lowest-numbered rule whose keyword appears in the title."""
    rules = role_keywords.select(
        "rule_no", lower("keyword").alias("keyword"), "role_name"
    )
    titled = offers.withColumn("_title", evaluate_once(lower("title")))
    match_roles = _match_in_order if fits_broadcast(rules) else _match_by_join
    return match_roles(titled, rules).fillna(OTHER_ROLE, "role_name").drop("_title")


def _match_in_order(titled: DataFrame, rules: DataFrame) -> DataFrame:
    """Match every title against a small rule set without shuffling the offers."""
    sorted_rules = rules.agg(sort_array(collect_list(struct("*")))).scalar()
    matching_rules = F.filter(
        "_rules", lambda rule: col("_title").contains(rule["keyword"])
    )
    return (
        titled.withColumn("_rules", sorted_rules)
        .withColumn("role_name", get(matching_rules, 0)["role_name"])
        .drop("_rules")
    )


def _match_by_join(titled: DataFrame, rules: DataFrame) -> DataFrame:
    """Match distinct titles to candidate rules by joining title n-grams to keyword prefixes."""
    ngrams = [
        regexp_extract_all("_title", lit(f"(?s)(?=(.{{{length}}}))"))
        for length in range(_ANCHOR_LENGTH + 1)
    ]
    titles = titled.select("_title").distinct()
    title_ngrams = titles.withColumn("anchor", explode(array_distinct(concat(*ngrams))))
    rules_by_prefix = rules.withColumn(
        "anchor", substring("keyword", 1, _ANCHOR_LENGTH)
    )
    roles = (
        lookup_join(title_ngrams, rules_by_prefix, ["anchor"], spread_by="_title")
        .filter(col("_title").contains(col("keyword")))
        .groupBy("_title")
        .agg(min_by("role_name", "rule_no").alias("role_name"))
    )
    return lookup_join(titled, roles, ["_title"], spread_by="id", how="left")

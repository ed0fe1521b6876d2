"""Expressions that derive the clean columns from the raw fields.

Each derivation is a list of projection layers. A layer maps column names to expressions and may
reference columns from earlier layers, so expensive intermediate values are computed only once.
"""

from __future__ import annotations

from collections import ChainMap
from functools import lru_cache
from itertools import zip_longest

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    get,
    lit,
    lower,
    nanvl,
    size,
    upper,
    when,
)

from offerscope.cleaning.rules import CleaningRules
from offerscope.functions import dates, places, salary, skills
from offerscope.functions.evaluation import evaluate_once
from offerscope.functions.text import contains_any, null_to_empty, strip

ColumnExprs = dict[str, Column]

# Intermediate columns, to be dropped after the last layer.
TEMP_COLUMNS = ("_amounts", "_periods", "_text")


@lru_cache
def layers(rules: CleaningRules) -> list[ColumnExprs]:
    """Merge all derivations layer by layer. Cached because building them takes many JVM calls."""
    derivations = (
        _build_creation_date_columns(),
        _place(rules),
        _build_salary_columns(rules),
        _build_tag_columns(rules),
    )
    merged = (
        dict(ChainMap(*layer_group))
        for layer_group in zip_longest(*derivations, fillvalue={})
    )
    return [_flatten_fields(), *merged]


def _flatten_fields() -> ColumnExprs:
    """Flatten nested fields into columns with English names and normalise the contract code."""
    return {
        "title": col("intitule"),
        "company_name": null_to_empty("entreprise.nom"),
        "company_description": null_to_empty("entreprise.description"),
        "contract_type": upper(strip(null_to_empty("typecontrat"))),
        "experience_required": col("experienceexige"),
        "city_raw": null_to_empty("lieutravail.libelle"),
        "postal_code": null_to_empty("lieutravail.codepostal"),
        "commune_code": col("lieutravail.commune"),
        "latitude": nanvl("lieutravail.latitude", lit(None)),
        "longitude": nanvl("lieutravail.longitude", lit(None)),
        "salary_label": null_to_empty("salaire.libelle"),
    }


def _build_creation_date_columns() -> list[ColumnExprs]:
    """Derive ``date_creation`` and its ``year``, ``week`` and ``month``; null if parsing fails."""
    return [
        {"date_creation": evaluate_once(dates.parse_iso_timestamp("datecreation"))},
        dates.extract_date_parts("date_creation"),
    ]


def _place(rules: CleaningRules) -> list[ColumnExprs]:
    """Derive city and department from the location label, falling back to the location codes."""
    label_department, city = places.split_location_label("city_raw")
    code_department = places.department_from_codes("postal_code", "commune_code")
    if rules.no_postal_code is not None:
        missing_postal_code = (
            col("lieutravail").isNotNull() & col("lieutravail.codepostal").isNull()
        )
        code_department = when(missing_postal_code, rules.no_postal_code).otherwise(
            code_department
        )
    return [
        {
            "department_city": evaluate_once(label_department),
            "department_api": code_department,
            "city": evaluate_once(places.normalize_city(city, rules.ordinal_endings)),
        },
        {
            "city_geocode": places.build_geocode_key("city", "department_city"),
            "department": coalesce("department_city", "department_api"),
        },
    ]


def _build_salary_columns(rules: CleaningRules) -> list[ColumnExprs]:
    """Derive the annual salary bounds, in label order, and their midpoint ``salary_median``.

    All three are null if the label has no amount or the midpoint is outside ``rules.salary_range``.
    """
    first_amount = get("_amounts", 0)
    low = first_amount * col("_periods")
    high = coalesce(get("_amounts", 1), first_amount) * col("_periods")
    salary_exprs = {
        "salary_min": low,
        "salary_max": high,
        "salary_median": (low + high) / 2,
    }
    is_in_range = salary_exprs["salary_median"].between(*rules.salary_range)
    return [
        {"_amounts": evaluate_once(salary.extract_amounts("salary_label"))},
        {
            "_periods": evaluate_once(
                salary.infer_periods_per_year(
                    "salary_label", first_amount, rules.annual_words
                )
            )
        },
        {name: when(is_in_range, amount) for name, amount in salary_exprs.items()},
    ]


def _build_tag_columns(rules: CleaningRules) -> list[ColumnExprs]:
    """Derive ``skills``, ``skills_count`` and ``is_remote`` from the description."""
    text = col("_text")
    return [
        {"_text": evaluate_once(lower("description"))},
        {
            "skills": evaluate_once(
                skills.extract_skills(text, rules.skills, rules.whole_word_skills)
            ),
            "is_remote": evaluate_once(contains_any(text, rules.remote_phrases)),
        },
        {"skills_count": size("skills").cast("long")},
    ]

"""Parse and normalize French location labels and codes."""

from __future__ import annotations

import re
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    concat,
    get,
    length,
    lit,
    regexp_replace,
    split,
    substring,
    when,
)

from offerscope.functions.text import strip, title_case

# The departments of the capital region, Île-de-France.
CAPITAL_REGION_DEPARTMENTS = ("75", "77", "78", "91", "92", "93", "94", "95")

# The separator between department and city in a location label, and patterns for the CEDEX
# (business mail) and district suffixes of a city name.
LABEL_SEPARATOR = " - "
CEDEX_SUFFIX = r"cedex\s*\d*"
DISTRICT_SUFFIX = r"\b\d+(?:{ordinal})?\s+arrondissement\b"


def in_capital_region(department_column: str = "department") -> Column:
    """Check whether the department exactly matches one of the capital region's codes."""
    return col(department_column).isin(*CAPITAL_REGION_DEPARTMENTS)


def split_location_label(label: Column | str) -> tuple[Column, Column]:
    """Split ``<department> - <city>`` into its parts; both are null if the separator is missing."""
    parts = split(label, LABEL_SEPARATOR, 2)
    city = get(parts, 1)
    return when(city.isNotNull(), get(parts, 0)), city


def normalize_city(city: Column, ordinal_suffixes: Iterable[str]) -> Column:
    """Remove CEDEX and district suffixes from a city name and convert it to title case.

    ``ordinal_suffixes`` are the letters that may follow a district number, as in ``15e``.
    """
    ordinal_pattern = "|".join(map(re.escape, ordinal_suffixes))
    for suffix in (CEDEX_SUFFIX, DISTRICT_SUFFIX.format(ordinal=ordinal_pattern)):
        city = regexp_replace(city, f"(?iU){suffix}", "")
    return title_case(strip(city))


def build_geocode_key(city: Column | str, department: Column | str) -> Column:
    """Build the geocoding query for a city; return null if either input is null."""
    return concat(city, lit(", "), department, lit(", France"))


def department_from_codes(
    postal_code: Column | str, commune_code: Column | str
) -> Column:
    """Return the postal code prefix, falling back to a numeric commune code prefix, then ``''``."""
    postal_prefix, commune_prefix = (
        substring(strip(code), 1, 2) for code in (postal_code, commune_code)
    )
    return (
        when(length(postal_prefix) == 2, postal_prefix)
        .when(commune_prefix.rlike("[0-9]{2}"), commune_prefix)
        .otherwise("")
    )

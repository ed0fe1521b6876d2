"""Extract skills from text and format skill lists."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import array, array_join, array_remove, contains, lit, when

from offerscope.functions.text import contains_whole


def extract_skills(
    text: Column, terms: Iterable[str], whole_words: bool = False
) -> Column:
    """Return the sorted, distinct terms found in the text, or an empty array for null text."""
    match_fn = contains_whole if whole_words else contains
    matches = (
        when(match_fn(text, lit(term)), term).otherwise("")
        for term in sorted(set(terms))
    )
    # Unlike a higher-order filter, this supports codegen, and each term's regex is compiled once.
    return array_remove(array(lit(""), *matches), "")


def format_skill_list(skills: Column | str = "skills") -> Column:
    """Format a skill array as a comma-separated string."""
    return array_join(skills, ",")

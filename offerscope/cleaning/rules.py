"""Configurable rule sets for cleaning offers."""

from __future__ import annotations

from dataclasses import dataclass

# The skills that offers are tagged with, in lower case.
SKILLS = (
    "airflow",
    "aws",
    "azure",
    "databricks",
    "dbt",
    "deep learning",
    "docker",
    "gcp",
    "genai",
    "git",
    "kafka",
    "kubernetes",
    "llm",
    "looker",
    "machine learning",
    "mysql",
    "nlp",
    "numpy",
    "pandas",
    "postgresql",
    "power bi",
    "python",
    "pytorch",
    "scikit-learn",
    "snowflake",
    "spark",
    "sql",
    "tableau",
    "tensorflow",
    "terraform",
)

# The phrases that mark an offer as remote or hybrid, in lower case.
REMOTE_PHRASES = (
    "télétravail",
    "teletravail",
    "remote",
    "full remote",
    "hybride",
    "travail à distance",
)


@dataclass(frozen=True)
class CleaningRules:
    """Settings for parsing raw text. The defaults reproduce the figures published so far.

    Attributes:
        skills: terms to match in the lower-cased description.
        whole_word_skills: whether to match whole words only, so "git" does not match "digital".
        remote_phrases: phrases to match in the lower-cased description.
        annual_words: keywords that mark a salary label as annual even if it also mentions months.
        salary_range: the minimum and maximum valid annual salary.
        ordinal_endings: ordinal suffixes of the district numbers to strip from city names.
        no_postal_code: the default department for a location without a postal code, or None to
            fall back to the commune code.
    """

    skills: tuple[str, ...] = SKILLS
    whole_word_skills: bool = False
    remote_phrases: tuple[str, ...] = REMOTE_PHRASES
    annual_words: tuple[str, ...] = ()
    salary_range: tuple[float, float] = (15_000.0, 300_000.0)
    ordinal_endings: tuple[str, ...] = ("e",)
    no_postal_code: str | None = "No"


ORIGINAL_RULES = CleaningRules()

# Fixes four known bugs in the original rules: skills matched as substrings, annual salaries "over
# 12 months" multiplied by 12, first districts not merged into their city, and the department "No".
CORRECTED_RULES = CleaningRules(
    whole_word_skills=True,
    annual_words=("annuel",),
    ordinal_endings=("e", "er"),
    no_postal_code=None,
)

RULE_SETS = {"original": ORIGINAL_RULES, "corrected": CORRECTED_RULES}

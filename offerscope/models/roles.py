"""Unsupervised role discovery from job titles, without a keyword list.

A title is often just the role name, and otherwise the name qualified by seniority, tools or a team.
Phrases that frequently appear as a complete title are therefore treated as role names, and other
titles are mapped to the role name they contain. Synonyms share no words but are posted under the
same occupation code, which is used to group roles into families.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    col,
    desc,
    explode,
    first,
    greatest,
    lit,
    max_by,
    posexplode,
    regexp_replace,
    size,
    split,
    struct,
    transform,
    when,
)

from offerscope.dashboard.measures import salary_by_role
from offerscope.functions.text import (
    fold_case_and_accents,
    is_non_empty,
    null_to_empty,
    normalize_whitespace,
    words,
)
from offerscope.market.roles import OTHER_ROLE
from offerscope.operators.joins import lookup_join
from offerscope.operators.ranking import first_per_key
from offerscope.workspace import materialize

# Minimum frequency of a longer name ("consultant bi"), relative to the shorter name it contains
# ("consultant"), to count as a separate role. Simple variants ("consultant junior") are far rarer.
SPECIALTY_SHARE = 0.5

# Matches parenthesized text, and single letters separated by a slash as in "H/F".
_TITLE_NOISE_PATTERN = r"(?U)\([^()]*\)|[-–,]?\s*\b\w\s?/\s?\w\b"


def discover(
    offers: DataFrame, min_offers: int = 2, min_share: float = 0.0
) -> DataFrame:
    """Return each distinct ``title`` with its role, family, and role-level offer counts and salary.

    A role name must be the complete title of at least ``min_offers`` offers, regardless of table
    size, and of at least ``min_share`` of all offers if set. Titles that contain no role name get
    a catch-all role. ``offers`` must include the raw ``romecode`` column.
    """
    phrase = _normalize_title().alias("phrase")
    postings = materialize(
        offers.select("id", "title", "salary_median", "romecode", phrase)
    )
    titles = materialize(
        postings.groupBy("title", "phrase").agg(F.count("*").alias("nb_offres"))
    )
    min_count = titles.agg(
        greatest(F.sum("nb_offres") * min_share, lit(min_offers))
    ).scalar()
    role_lookup = materialize(_map_phrases_to_roles(titles, min_count))

    def with_role(df: DataFrame, spread_by: str) -> DataFrame:
        joined = lookup_join(df, role_lookup, ["phrase"], spread_by, "left")
        return joined.fillna(OTHER_ROLE, "role_name")

    postings = with_role(postings, "id")
    salary_stats = salary_by_role(postings, "role_name").withColumnsRenamed(
        {
            "nb_offres": "role_offers",
            "offers_with_salary": "role_offers_with_salary",
            "median_salary": "role_median_salary",
        }
    )
    summary = _assign_role_families(postings).join(salary_stats, "role_name")
    return lookup_join(
        with_role(titles, "title"), summary, ["role_name"], "title"
    ).select("title", "nb_offres", *summary.columns)


def _assign_role_families(postings: DataFrame) -> DataFrame:
    """Set ``role_family`` to the most frequent role with the same majority occupation code."""
    code, count = col("romecode"), col("count")
    coded_count = when(is_non_empty("romecode"), count)
    majority_code = when(
        2 * F.max(coded_count) > F.sum(coded_count), max_by(code, coded_count)
    )
    roles = (
        postings.groupBy("role_name", code)
        .count()
        .groupBy("role_name")
        .agg(F.sum(count).alias("count"), majority_code.alias("romecode"))
    )
    top_role = first("role_name").over(
        Window.partitionBy(code).orderBy(count.desc(), "role_name")
    )
    return (
        roles.withColumn("romecode", when(col("role_name") != OTHER_ROLE, code))
        .withColumn(
            "role_family", when(code.isNull(), col("role_name")).otherwise(top_role)
        )
        .select("role_name", "role_family")
    )


def _clean_title() -> Column:
    return normalize_whitespace(
        regexp_replace(null_to_empty("title"), _TITLE_NOISE_PATTERN, " ")
    )


def _normalize_title() -> Column:
    """Return the cleaned title with case and accents folded and punctuation removed."""
    return array_join(words(fold_case_and_accents(_clean_title())), " ")


def _map_phrases_to_roles(titles: DataFrame, min_count: Column) -> DataFrame:
    """Map each matching ``phrase`` to a ``role_name``, spelled as in the role's most common title."""
    phrases = materialize(
        titles.filter(col("phrase") != "")
        .groupBy("phrase")
        .agg(
            F.sum("nb_offres").alias("uses"),
            F.max(struct("nb_offres", _clean_title().alias("text")))["text"].alias(
                "role_name"
            ),
        )
        .withColumn("words", split("phrase", " "))
    )
    role_names = phrases.filter(col("uses") >= min_count).select(
        col("words").alias("name"), "uses", "role_name"
    )
    # Any number of role names can share an anchor (their first two words, or their only word). So
    # join on the anchor to get just the distinct name lengths, then look up one n-gram per length.
    name_lengths = role_names.select(
        F.slice("name", 1, 2).alias("anchor"), size("name").alias("length")
    ).distinct()
    anchor_ngrams = transform(
        "words", lambda word, i: array(array(word), F.slice("words", i + 1, 2))
    )
    anchors = phrases.select(
        "phrase", posexplode(anchor_ngrams).alias("place", "runs")
    ).select("phrase", "place", explode(array_distinct("runs")).alias("anchor"))
    ngram = F.slice(split("phrase", " "), col("place") + 1, col("length"))
    candidates = (
        lookup_join(anchors, name_lengths, ["anchor"], spread_by="phrase")
        .select("phrase", ngram.alias("name"))
        .distinct()
    )
    matches = lookup_join(
        candidates, role_names, ["name"], spread_by="phrase"
    ).withColumn("most_uses", F.max("uses").over(Window.partitionBy("phrase")))
    frequent_matches = matches.filter(col("uses") >= SPECIALTY_SHARE * col("most_uses"))
    longest_first = [size("name").desc(), desc("uses"), "role_name"]
    return first_per_key(frequent_matches, ["phrase"], longest_first).select(
        "phrase", "role_name"
    )

"""Rule-based classification of an offer's remote work policy.

The ``is_remote`` flag matches any mention, including "pas de télétravail" and "véhicule hybride".
This module classifies each relevant sentence after lowercasing it and stripping accents. Negation
is scoped to its clause, and day counts are used only if they refer to remote or office work.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    coalesce,
    col,
    lit,
    lower,
    map_from_arrays,
    max_by,
    nullif,
    posexplode_outer,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    struct,
    translate,
    try_element_at,
    when,
)

from offerscope.dashboard.summaries import count_where, summarize_salaries
from offerscope.functions.text import (
    contains_any,
    fold_case_and_accents,
    normalize_whitespace,
)

FULL_REMOTE = "full_remote"
HYBRID = "hybrid"
NEGOTIABLE = "negotiable"
REFUSED = "refused"
ON_SITE = "on_site"
NOT_MENTIONED = "not_mentioned"

WORKING_DAYS = 5

# Resolves conflicts between sentences. Ordered from lowest to highest precedence.
_POLICY_PRECEDENCE = (REFUSED, ON_SITE, NEGOTIABLE, FULL_REMOTE, HYBRID)

# Sentences with none of these keywords are not about work location and are skipped.
_PREFILTER_KEYWORDS = (
    "étravail",
    "etravail",
    "\u0301travail",
    "-travail",
    "remote",
    "hybrid",
    "distan",
    "sentiel",
    "site",
    "locaux",
    "bureau",
    "home",
)
# A period between two digits does not end a sentence.
_SENTENCE = r"[^.!?;\n•]++(?:(?<=\d)\.(?=\d)[^.!?;\n•]++)*+"
_MARKUP = r"</?\w[^<>]*>|&nbsp;?"

_REMOTE = (
    r"(?:tele-?travail\w*|(?:travail\w*|poste) a distance|distanciel|home[ -]?office"
    r"|work from home|\bremote\b(?! (?:desktop|access|sensing|control|server|support)))"
)
_HYBRID = (
    r"(?:travail|mode|rythme|organisation|poste|format|formule) (?:en |: )?hybride"
    r"|hybrid work|^\W*hybride?\W*$"
)
_OFFICE = r"(?:sur site|on-?site|au bureau|dans nos (?:locaux|bureaux)|(?:en |de )?presentiel)"
_FULLY = (
    r"(?:100 ?%|full|fully|totale?(?:ment)?|complet|integral|entierement|uniquement)"
)
_FULLY_REMOTE = (
    rf"\b{_FULLY}[ -]?(?:en )?(?:{_REMOTE}|a distance)|{_REMOTE} (?:a )?{_FULLY}"
)
_FULLY_ON_SITE = rf"\b{_FULLY} {_OFFICE}|{_OFFICE} (?:a )?{_FULLY}"

# Clause boundaries are replaced with "|" so that patterns can be limited to one clause.
_CLAUSE_BREAK = (
    r"\s*(?:,(?!\d)|[()]| [-–] |\b(?:mais|et|puis|car|avec|sauf|grace|cependant|toutefois|donc"
    r"|alors que|tandis que|meme si|but|and)\b)\s*"
)
_WITHIN_CLAUSE = r"[^|]{0,80}?"
_NEGATION = r"\b(?:pas|plus|jamais|aucune?|nullement|ni)\b"
_NE = r"\bn(?:e |')"

# A negated obligation or ban is not a refusal of remote work.
_RESTRICTION = (
    r"(?:obligatoire|oblig|impos|exclu|interdi|refus|exig|oppos|contre|limit|hesit|probleme|souci"
    r"|frein|obstacle|contrainte|restriction)\w*"
)
_DOUBLE_NEGATIVE = (
    rf"(?:{_NEGATION}|\b(?:non|sans)\b) (?:\w+ment |du tout )?(?:une? |de |d')?{_RESTRICTION}"
    rf"|{_NE}{_RESTRICTION} {_NEGATION}"
)
_ACCESS = (
    r"(?:possib|eligib|ouvert|compatible|accessible|option|droit|acces|recours|jour|journee|mode"
    r"|accord|politique|question|poste|travail|mission)\w*"
)
# "Pas de" and "sans" negate the following noun, which may be remote work or access to it.
_REFUSAL = (
    r"\b(?:pas|sans|aucune?|ni|non?|not|jamais|zero|absence)\b(?: de| du| en| d')? ?"
    rf"(?:{_ACCESS}\b{_WITHIN_CLAUSE})?"
    rf"|{_NE}{_WITHIN_CLAUSE}{_NEGATION}{_WITHIN_CLAUSE}"
    rf"|\b(?:impossib|interdi|refus|exclu(?!si))\w*{_WITHIN_CLAUSE}"
)
_REFUSAL_SUFFIX = (
    rf"{_WITHIN_CLAUSE}(?:{_NE}{_WITHIN_CLAUSE}{_NEGATION}"
    r"|\b(?:impossible|exclue?|interdite?|refusee?|proscrit|supprime|indisponible)\b"
    r"|\b(?:pas|non|not) (?:\w+ )?(?:possib|autoris|propos|prevu|envisag|permis|disponib|accept"
    r"|pratiqu|allowed|available))"
    r"|(?: :)? (?:non|aucun)\W*(?:$|\|)"
)

_NUMBER_WORDS = {"un": 1, "une": 1, "deux": 2, "trois": 3, "quatre": 4, "cinq": 5}
_NUMBER = rf"(?<![\w.,])(?:[0-4][.,]\d|[0-5]|{'|'.join(_NUMBER_WORDS)})"
_DAYS = rf"({_NUMBER}) ?(?:jours?|journees?|j|days?)\b"
_WEEKLY = r"(?: ?(?:par |/ ?|a |per )(?:semaine|sem|week)\b| hebdo\w*| sur (?:5|cinq))"
_QUALIFIER = rf"(?:{_WEEKLY}| (?:max\w*|min\w*|possibles?|fixes?|flottants?))*"
_NOT_MONTHLY = r"(?![^|]{0,25}(?:par |/ ?)(?:mois|an|trimestre)\b)"
_AT_HOME = rf"(?:{_REMOTE}|a distance|a domicile|chez (?:soi|vous))"
_OFFICE_DAYS = rf"{_DAYS}{_NOT_MONTHLY}{_QUALIFIER} (?:de presence )?{_OFFICE}"
# Match "deux jours de télétravail", or "télétravail possible deux jours" if no other noun follows.
_DAYS_THEN_REMOTE = rf"{_DAYS}{_NOT_MONTHLY}{_QUALIFIER} (?:de |en |of )?{_AT_HOME}"
_REMOTE_THEN_DAYS = (
    rf"(?:{_REMOTE}|hybride?).{{0,60}}?(?<!apres |des |sous |bout de |pendant |semaine de )"
    rf"{_DAYS}{_NOT_MONTHLY}(?!{_QUALIFIER} (?:de |d'|of |en |au siege|chez ))"
)


def classify(offers: DataFrame, keep: Sequence[str] = ("is_remote",)) -> DataFrame:
    """Return each offer's ``remote_policy``, ``remote_days`` per week and supporting sentence.

    The policy is ``full_remote``; ``hybrid``; ``negotiable`` (offered without terms); ``refused``
    (ruled out); ``on_site`` (presence expected, remote work not mentioned); or ``not_mentioned``.
    A refusal takes precedence unless a later sentence offers remote work. The input columns listed
    in ``keep`` are appended to the output.
    """
    sentences = regexp_extract_all(lower("description"), lit(_SENTENCE), 0)
    relevant = F.filter(
        sentences, lambda sentence: contains_any(sentence, _PREFILTER_KEYWORDS)
    )
    sentence_policies = _with_sentence_policy(
        offers.select(
            "id", *keep, posexplode_outer(relevant).alias("place", "sentence")
        )
    )

    policy = col("policy")
    policy_cols = ["place", "policy", "remote_days", "evidence"]
    precedence = array_position(lit(list(_POLICY_PRECEDENCE)), policy)
    candidates = sentence_policies.groupBy("id", *keep).agg(
        F.max(when(policy != ON_SITE, struct(*policy_cols))).alias("last_word"),
        max_by(
            struct(*policy_cols), when(precedence > 0, struct(precedence, "place"))
        ).alias("most_telling"),
    )
    is_refused = col("last_word.policy") == REFUSED
    resolved_policy = when(is_refused, col("last_word")).otherwise(col("most_telling"))
    return candidates.withColumn("decisive", resolved_policy).select(
        "id",
        coalesce("decisive.policy", lit(NOT_MENTIONED)).alias("remote_policy"),
        "decisive.remote_days",
        "decisive.evidence",
        *keep,
    )


def pay_by_policy(offers: DataFrame) -> DataFrame:
    """Return the offer count, median salary and number of ``is_remote`` offers per policy."""
    policies = classify(offers, keep=["is_remote", "salary_median"])
    count_aggs = {"flagged_remote": count_where(col("is_remote"))}
    return summarize_salaries(policies, ["remote_policy"], tallies=count_aggs)


def _with_sentence_policy(sentences: DataFrame) -> DataFrame:
    """Add ``policy`` (null if no rule matches) and ``remote_days`` for each ``sentence``."""
    text = col("text")
    days = col("days")
    office_days = col("office_days")
    mentions_remote = col("about_remote")
    refusal_pattern = (
        f"(?:{_REFUSAL}){_REMOTE}|{_REMOTE}(?:{_REFUSAL_SUFFIX})|{_FULLY_ON_SITE}"
    )
    policy = (
        when(coalesce(days == 0, text.rlike(refusal_pattern)), REFUSED)
        .when(
            text.rlike(_FULLY_REMOTE) | (mentions_remote & (days == WORKING_DAYS)),
            FULL_REMOTE,
        )
        .when(
            mentions_remote & (days.isNotNull() | text.rlike("hybrid|partiel")), HYBRID
        )
        .when(mentions_remote, NEGOTIABLE)
        .when(text.rlike(rf"\b(?:presence|basee?|poste|travail\w*) {_OFFICE}"), ON_SITE)
    )
    remote_days = (
        when(col("policy") == FULL_REMOTE, WORKING_DAYS)
        .when(col("policy") == HYBRID, days)
        .when(col("policy").isin(REFUSED, ON_SITE), 0)
    )
    derived_cols = {
        "evidence": normalize_whitespace(
            fold_case_and_accents(regexp_replace("sentence", _MARKUP, " "))
        ),
        "clauses": regexp_replace(
            translate("evidence", "|", ","), _CLAUSE_BREAK, " | "
        ),
        # Strip refusals of fully remote work, since they do not rule out hybrid work.
        "text": regexp_replace(
            regexp_replace("clauses", _DOUBLE_NEGATIVE, "permis"),
            f"(?:{_REFUSAL})(?:{_FULLY_REMOTE})|(?:{_FULLY_REMOTE})(?:{_REFUSAL_SUFFIX})",
            "",
        ),
        "office_days": _extract_days(_OFFICE_DAYS),
        "days": coalesce(
            _extract_days(_DAYS_THEN_REMOTE),
            WORKING_DAYS - office_days,
            _extract_days(_REMOTE_THEN_DAYS),
        ),
        "about_remote": office_days.isNotNull() | text.rlike(f"{_REMOTE}|{_HYBRID}"),
        "policy": policy,
        "remote_days": remote_days.cast("double"),
    }
    for name, expr in derived_cols.items():
        sentences = sentences.withColumn(name, expr)
    return sentences


def _extract_days(pattern: str) -> Column:
    """Extract a day count (digits or French words) from ``text``, or null if there is no match."""
    matched = regexp_extract("text", pattern, 1)
    word_to_number = map_from_arrays(
        lit(list(_NUMBER_WORDS)), lit(list(_NUMBER_WORDS.values()))
    )
    numeric_value = translate(nullif(matched, lit("")), ",", ".").try_cast("double")
    return coalesce(try_element_at(word_to_number, matched), numeric_value)

"""Licence detection by ordered signature rules.

Each document's tokens are checked once against a keyword index, and only rules with a matching
keyword are evaluated. Overlapping detections are then resolved by priority and containment, so that
"GNU Lesser General Public License" does not also count as the plain GPL. Detection runs as a single
scan in the JVM, without a shuffle.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Sequence
from operator import add
from string import ascii_letters, digits

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_intersect,
    array_join,
    array_max,
    coalesce,
    concat,
    flatten,
    get,
    lit,
    lower,
    regexp_extract_all,
    regexp_like,
    replace,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    zip_with,
)

from offerscope.llm import spans
from offerscope.llm.columns import (
    ascii_lower,
    bind,
    nested_literal,
    is_ascii,
    prefix_scan,
    text_or_empty,
    expand_struct,
    words,
)
from offerscope.llm.license_signatures import SIGNATURES, Priority, LicenseSignature

# Letters, digits and any non-ASCII character. Java checks explicitly listed characters with one
# table lookup, whereas it tests ranges one by one, and negated ranges are much slower still.
WORD_PATTERN = f"[{ascii_letters}{digits}\x80-\U0010ffff]+"

# Confidence that a text declares its licence, by detection priority.
CONFIDENCE_BY_PRIORITY = {
    Priority.MENTION: 0.5,
    Priority.NAME: 0.8,
    Priority.TEXT: 0.95,
    Priority.TAG: 1.0,
}

_RULE_SCHEMA = "struct<rule int, label string, priority int, regex string>"


def scan_licenses(
    docs: DataFrame, signatures: Sequence[LicenseSignature] = SIGNATURES
) -> DataFrame:
    """Detect licences in ``text``, adding ``n_words``, ``detections``, ``licenses`` and ``score``.

    ``detections`` lists every match in text order, with word offsets ``start`` and ``end``
    (zero-based, end exclusive), ``rule`` (its index in ``signatures``), ``label``, ``priority`` and
    a ``suppressed`` flag. A match is suppressed if it overlaps one of higher priority or is
    contained in one of equal priority; for identical spans, the earlier rule wins. ``licenses``
    holds the sorted, distinct labels of unsuppressed matches, and ``score`` their highest confidence.

    Null or empty text has no detections and scores 0. Texts are never truncated. Rows are processed
    independently, so duplicates are preserved. Other columns pass through unchanged, including
    nulls, unless an output column overwrites them. Empty input returns an empty DataFrame.
    """
    scan_result = bind(
        _tokenize_lowercase(text_or_empty()),
        lambda tokens: struct(
            size(tokens).cast("long").alias("n_words"),
            bind(_find_matches(tokens, signatures), _resolve_overlaps).alias(
                "detections"
            ),
        ),
    )
    valid_hits = F.filter(
        "detections", lambda hit: ~hit["suppressed"] & hit["label"].isNotNull()
    )
    confidence = lit(
        [CONFIDENCE_BY_PRIORITY.get(priority, 0.0) for priority in Priority]
    )
    return expand_struct(docs, scan_result).withColumns(
        {
            "licenses": sort_array(array_distinct(valid_hits["label"])),
            "score": coalesce(
                get(confidence, array_max(valid_hits["priority"])), lit(0.0)
            ),
        }
    )


def _tokenize_lowercase(text: Column) -> Column:
    """Split text into lower-case tokens.

    Non-ASCII text is lower-cased token by token, so its ASCII tokens still take the fast path.
    """
    return when(is_ascii(text), words(lower(text), WORD_PATTERN)).otherwise(
        transform(words(text, WORD_PATTERN), ascii_lower)
    )


def _find_matches(tokens: Column, signatures: Sequence[LicenseSignature]) -> Column:
    """Prefilter rules by keyword and return their matches, sorted by start, then longest first."""
    rules_by_keyword = defaultdict(list)
    for rule_index, rule in enumerate(signatures):
        entry = {
            "rule": rule_index,
            "label": rule.label,
            "priority": rule.priority,
            "regex": rule.regex,
        }
        for keyword in rule.keywords:
            rules_by_keyword[keyword].append(entry)
    rule_lookup = nested_literal(
        rules_by_keyword, f"map<string, array<{_RULE_SCHEMA}>>"
    )
    matched_keywords = array_intersect(
        tokens, nested_literal(list(rules_by_keyword), "array<string>")
    )
    candidate_rules = array_distinct(
        flatten(transform(matched_keywords, lambda word: rule_lookup[word]))
    )

    def apply_rules(text: Column) -> Column:
        matched_rules = F.filter(
            candidate_rules, lambda rule: regexp_like(text, rule["regex"])
        )
        return sort_array(
            flatten(transform(matched_rules, lambda rule: _find_rule_spans(text, rule)))
        )

    return bind(concat(lit(" "), array_join(tokens, " "), lit(" ")), apply_rules)


def _find_rule_spans(text: Column, rule: Column) -> Column:
    """Return the word spans matched by one rule.

    A space precedes each word, so word offsets are computed by counting spaces.
    """

    def count_words(segments: Column) -> Column:
        return transform(
            segments,
            lambda segment: F.length(segment) - F.length(replace(segment, lit(" "))),
        )

    def build_spans(lengths: Column) -> Column:
        gaps = F.slice(count_words(split(text, rule["regex"])), 1, size(lengths))
        ends = prefix_scan(
            zip_with(gaps, lengths, lambda gap, length: gap + length), add
        )
        return zip_with(
            ends,
            lengths,
            lambda end, length: struct(
                (end - length).alias("start"),
                (-length).alias("longest_first"),
                end.alias("end"),
                *(rule[field].alias(field) for field in ("rule", "label", "priority")),
            ),
        )

    return bind(count_words(regexp_extract_all(text, rule["regex"], 0)), build_spans)


def _resolve_overlaps(hits: Column) -> Column:
    """Flag each match as ``suppressed`` if an overlapping match takes precedence."""

    def compute_bounds(priority: Column) -> Column:
        return struct(
            spans.end_before(hits, lambda hit: hit["priority"] == priority).alias(
                "peer_end"
            ),
            spans.end_before(hits, lambda hit: hit["priority"] > priority).alias(
                "higher_end"
            ),
            spans.start_after(hits, lambda hit: hit["priority"] > priority).alias(
                "higher_start"
            ),
        )

    def flag_suppressed(hit: Column, index: Column, bounds: Column) -> Column:
        is_suppressed = (
            (bounds["peer_end"][index] >= hit["end"])
            | (bounds["higher_end"][index] > hit["start"])
            | (bounds["higher_start"][index] < hit["end"])
        )
        return hit.dropFields("longest_first").withField("suppressed", is_suppressed)

    priorities = lit([int(priority) for priority in Priority])
    return bind(
        when(size(hits) > 0, transform(priorities, compute_bounds)),
        lambda bounds_by_priority: transform(
            hits,
            lambda hit, i: flag_suppressed(hit, i, bounds_by_priority[hit["priority"]]),
        ),
    )

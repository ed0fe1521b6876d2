"""Detect credentials, including those only recognizable when their components occur together.

A username, host or random-looking token is harmless on its own. It is reported when a match with
a complementary role occurs in the same scope: a paragraph, configuration section or code block.
This is an interval join, but scopes never span documents, so it runs per row without a shuffle.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_compact,
    array_join,
    array_max,
    arrays_zip,
    arrow_udf,
    col,
    greatest,
    least,
    lit,
    map_from_arrays,
    size,
    struct,
    transform,
    when,
    zeroifnull,
    zip_with,
)
from pyspark.sql.pandas.types import from_arrow_type

from offerscope.llm import spans
from offerscope.llm.batches import limit_arrow_batch_size
from offerscope.llm.columns import bind, nested_literal, text_or_empty, expand_struct

IDENTIFIER, SECRET, ENDPOINT = ROLES = ("identifier", "secret", "endpoint")

# An identifier and an endpoint do not form a credential without a secret.
COMPLEMENTARY_ROLES = {
    IDENTIFIER: [SECRET],
    SECRET: [IDENTIFIER, ENDPOINT],
    ENDPOINT: [SECRET],
}

MASK = "[REDACTED]"


@dataclass(frozen=True)
class SecretRule:
    """Detection rule for a credential component. ``strong`` matches are reported even if unlinked.

    The pattern must be valid in both RE2 and Python. Its ``span`` group is reported if it has one,
    otherwise the whole match. A match is dropped unless its last group matches all of ``checks``.
    """

    name: str
    role: str
    strong: bool
    pattern: str
    checks: Sequence[str] = ()

    def find(self, text: str) -> Iterator[tuple[int, int]]:
        for match in re.finditer(self.pattern, text, re.ASCII):
            if all(
                re.search(check, match[match.lastindex or 0]) for check in self.checks
            ):
                yield match.span("span" if "span" in match.re.groupindex else 0)


_ASSIGNMENT_PATTERN = r"""["']?\x20*[:=]\x20*["']?"""
_VALUE_PATTERN = r"""(?P<span>[^\s"',;]+)"""
_URL_SCHEME_PATTERN = r"\b(?:https?|s?ftp|ssh|postgres(?:ql)?|mysql|mongodb(?:\+srv)?|rediss?|amqps?|smtps?)://"

SECRET_RULES = (
    SecretRule(
        "assign",
        SECRET,
        True,
        rf"(?i)(password|passwd|secret|token|api_?key){_ASSIGNMENT_PATTERN}([A-Za-z0-9+/_.=-]+)",
        checks=[".{6}"],
    ),
    SecretRule("access", IDENTIFIER, True, r"AKIA[A-Z0-9]{16,}"),
    SecretRule("hex", SECRET, True, r"[0-9a-f]{24,}"),
    SecretRule(
        "vendor_token",
        SECRET,
        True,
        r"\b(?:gh[pousr]_|xox[abprs]-|[sr]k_live_|AIza)[\w-]{20,}",
    ),
    SecretRule("web_token", SECRET, True, r"\beyJ[\w-]{8,}\.eyJ[\w-]{8,}\.[\w-]{8,}"),
    SecretRule(
        "private_key",
        SECRET,
        True,
        r"-----BEGIN [A-Z ]*PRIVATE KEY-----[A-Za-z0-9+/=\r\n]*(?:-----END [A-Z ]*-----)?",
    ),
    SecretRule("url_password", SECRET, True, r"://[^\s:/@]*:(?P<span>[^\s/@]+)@"),
    SecretRule(
        "passphrase",
        SECRET,
        False,
        rf"(?i)(?:\b|_)(?:pass(?:word|wd|phrase|code)?|pwd|pin|key){_ASSIGNMENT_PATTERN}{_VALUE_PATTERN}",
    ),
    SecretRule(
        "opaque",
        SECRET,
        False,
        r"""(?:^|[\s"',])(?P<span>[A-Za-z0-9+/]{20,}={0,2})""",
        checks=["[a-z]", "[A-Z]", "[0-9]"],
    ),
    SecretRule(
        "account",
        IDENTIFIER,
        False,
        rf"(?i)(?:\b|_)(?:user(?:_?name)?|login|uid|(?:client|account|app|key)_?id){_ASSIGNMENT_PATTERN}{_VALUE_PATTERN}",
    ),
    SecretRule("session_access", IDENTIFIER, False, r"\bASIA[A-Z0-9]{16}\b"),
    SecretRule(
        "uuid", IDENTIFIER, False, r"\b[0-9a-f]{8}(?:-[0-9a-f]{4}){3}-[0-9a-f]{12}\b"
    ),
    SecretRule("url", ENDPOINT, False, rf"""{_URL_SCHEME_PATTERN}[^\s"'<>]+"""),
    SecretRule(
        "host",
        ENDPOINT,
        False,
        rf"(?i)(?:\b|_)(?:host(?:name)?|server|endpoint){_ASSIGNMENT_PATTERN}{_VALUE_PATTERN}",
    ),
)

# Scope boundaries: blank lines, section headers, horizontal rules and code fences.
_SCOPE_BOUNDARY_PATTERN = r"(?m)^[ \t]*(?:\[[^\]\n]*\][ \t]*|---+|```[^\n]*)?\r?$"

_CANDIDATES_TYPE = pa.list_(
    pa.struct(
        [("kind", pa.string()), ("role", pa.string()), ("strong", pa.bool_())]
        + [(name, pa.int32()) for name in ("start", "end", "scope_start", "scope_end")]
    )
)


def scan_secrets(
    docs_df: DataFrame,
    rules: Sequence[SecretRule] = SECRET_RULES,
    reach: int | None = None,
) -> DataFrame:
    """Scan ``text`` and add a ``secrets`` column of all strong matches and linked weak matches.

    Each match has a ``kind``, a ``role``, a ``start`` and exclusive ``end`` (0-based code point
    offsets), and ``linked``, the complementary roles found in its scope. Matches may overlap. They
    are sorted by start, with ties broken by the order of ``rules``. ``reach`` is the maximum number
    of characters between linked matches; by default there is no limit.

    Null or empty text has no matches, and text of any length is scanned in full. Rows are processed
    independently, so duplicates are preserved. Other columns pass through, and an existing
    ``secrets`` column is replaced. Empty input returns an empty DataFrame.
    """
    return expand_struct(
        docs_df, struct(_detect_secrets(docs_df, rules, reach).alias("secrets"))
    )


def redact_secrets(
    docs_df: DataFrame, mask: str = MASK, length: str | None = None
) -> DataFrame:
    """Replace each span of ``text`` that :func:`scan_secrets` reports with ``mask``.

    No rows are dropped, and text that is null or has no secrets is unchanged. If ``length`` names
    an existing column, it is adjusted by the change in character count. Other columns pass through.
    """

    def redact(secrets: Column) -> Column:
        gap_starts = array_append(
            spans.end_before(secrets, lambda _: lit(True)), array_max(secrets["end"])
        )
        gaps = zip_with(
            gap_starts,
            array_append(secrets["start"], F.length("text")),
            lambda start, end: when(
                start <= end,
                struct(greatest(start, lit(0)).alias("start"), end.alias("end")),
            ),
        )
        redacted = array_join(
            spans.extract_span_texts(col("text"), array_compact(gaps)), mask
        )
        return when(size(secrets) > 0, redacted).otherwise(col("text"))

    def build_updates(redacted: Column) -> Column:
        if length not in docs_df.columns:
            return struct(redacted.alias("text"))
        adjusted_length = col(length) + zeroifnull(
            F.length(redacted) - F.length("text")
        )
        return struct(redacted.alias("text"), adjusted_length.alias(length))

    return expand_struct(
        docs_df,
        bind(bind(_detect_secrets(docs_df, SECRET_RULES), redact), build_updates),
    )


def _detect_secrets(
    docs_df: DataFrame, rules: Sequence[SecretRule], reach: int | None = None
) -> Column:
    limit_arrow_batch_size(docs_df.sparkSession)
    return bind(
        _find_candidates(text_or_empty(), rules),
        lambda candidates: _link_candidates(candidates, reach),
    )


def _find_candidates(text: Column, rules: Sequence[SecretRule]) -> Column:
    """Find all candidate matches and their scopes. An RE2 prefilter skips texts with no match."""

    def scan_document(doc_text: str, rule_mask: Sequence[bool]) -> list[tuple]:
        matches = sorted(
            (start, rule_index, end)
            for rule_index in np.flatnonzero(rule_mask)
            for start, end in rules[rule_index].find(doc_text)
        )
        boundaries = [
            0,
            *(line.start() for line in re.finditer(_SCOPE_BOUNDARY_PATTERN, doc_text)),
            len(doc_text),
        ]
        candidates = []
        for start, rule_index, end in matches:
            rule = rules[rule_index]
            boundary_index = bisect_right(boundaries, start)
            scope = boundaries[boundary_index - 1], boundaries[boundary_index]
            candidates.append((rule.name, rule.role, rule.strong, start, end, *scope))
        return candidates

    @arrow_udf(from_arrow_type(_CANDIDATES_TYPE))
    def scan_batch(texts: pa.Array) -> pa.Array:
        combined_pattern = "|".join(f"(?:{rule.pattern})" for rule in rules)
        row_indices = np.flatnonzero(pc.match_substring_regex(texts, combined_pattern))
        matched_texts = texts.take(row_indices)
        rule_masks = np.transpose(
            [pc.match_substring_regex(matched_texts, rule.pattern) for rule in rules]
        )
        candidates_by_row = [()] * len(texts)
        for row_index, doc_text, rule_mask in zip(
            row_indices, matched_texts, rule_masks
        ):
            candidates_by_row[row_index] = scan_document(doc_text.as_py(), rule_mask)
        return pa.array(candidates_by_row, _CANDIDATES_TYPE)

    return scan_batch(text)


def _link_candidates(candidates: Column, reach: int | None) -> Column:
    """Link candidates to complementary roles and drop unlinked weak candidates.

    Only the nearest candidate of each role on either side is checked.
    """

    def find_nearest(role: Column) -> Column:
        return arrays_zip(
            spans.end_before(candidates, lambda c: c["role"] == role).alias("before"),
            spans.start_after(candidates, lambda c: c["role"] == role).alias("after"),
        )

    def add_linked_roles(
        candidate: Column, index: Column, nearest_by_role: Column
    ) -> Column:
        lower_bound, upper_bound = (
            candidate["scope_start"] + 1,
            candidate["scope_end"] - 1,
        )
        if reach is not None:
            lower_bound = greatest(candidate["start"] - reach, lower_bound)
            upper_bound = least(candidate["end"] + reach, upper_bound)

        def is_in_range(role: Column) -> Column:
            nearest = nearest_by_role[role][index]
            return (nearest["before"] >= lower_bound) | (
                nearest["after"] <= upper_bound
            )

        complementary_roles = nested_literal(
            COMPLEMENTARY_ROLES, "map<string, array<string>>"
        )[candidate["role"]]
        return candidate.withField("linked", F.filter(complementary_roles, is_in_range))

    def build_findings(nearest_by_role: Column) -> Column:
        annotated = transform(
            candidates, lambda c, i: add_linked_roles(c, i, nearest_by_role)
        )
        findings = F.filter(annotated, lambda c: c["strong"] | (size(c["linked"]) > 0))
        return transform(
            findings, lambda c: c.dropFields("strong", "scope_start", "scope_end")
        )

    roles = lit(list(ROLES))
    nearest_by_role = when(
        size(candidates) > 0, map_from_arrays(roles, transform(roles, find_nearest))
    )
    return bind(nearest_by_role, build_findings)

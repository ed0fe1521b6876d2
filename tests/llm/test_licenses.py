"""License detection tests. All notices are synthetic."""

import random
import re

import pytest

from offerscope.llm.license_signatures import SIGNATURES, Priority, LicenseSignature
from offerscope.llm.licenses import WORD_PATTERN, scan_licenses
from offerscope.llm.queries import license_report
from offerscope.sqltext import statement
from tests.compare import assert_tables_equal
from tests.llm import corpus

LICENSE_NOTICE_CASES = {
    "Released under the MIT License.": ["mit"],
    "Licensed under the Apache License, Version 2.0.": ["apache-2.0"],
    "See the GNU Lesser General Public License for details.": ["lgpl"],
    "GNU Lesser General Public License, version 3": ["lgpl-3.0"],
    "GNU Affero General Public License v3": ["agpl-3.0"],
    "GNU General Public License as published by the Free Software Foundation; either version 2 of"
    " the License, or (at your option) any later version.": ["gpl-2.0-or-later"],
    "// SPDX-License-Identifier: BSD-3-Clause": ["bsd-3-clause"],
    "# SPDX-License-Identifier: MIT-0": ["mit-0"],
    "Licensed under CC BY-NC-SA 4.0.": ["cc-by-nc-sa"],
    "Creative Commons Attribution-NonCommercial-NoDerivatives 4.0": ["cc-by-nc-nd"],
    "https://creativecommons.org/licenses/by-sa/4.0/": ["cc-by-sa"],
    "Copyright (c) 2021 X. Tous droits réservés.": [
        "all-rights-reserved",
        "copyright-notice",
    ],
    "This file is not licensed under the MIT License but under GPLv3.": ["gpl-3.0"],
    "Please submit license forms; mit dem Apache fliegen.": [],
}


def brute_force_matches(text, signatures):
    """Match every rule without the keyword prefilter, then resolve suppression pairwise."""
    normalized = (
        f" {' '.join(corpus.extract_words(corpus.ascii_lower(text), WORD_PATTERN))} "
    )
    hits = [
        (
            normalized.count(" ", 0, match.start()),
            normalized.count(" ", 0, match.end()),
            index,
            rule.priority,
        )
        for index, rule in enumerate(signatures)
        for match in re.finditer(rule.regex, normalized)
    ]

    def suppresses(other, hit):
        if other[3] != hit[3]:
            return other[3] > hit[3] and other[0] < hit[1] and hit[0] < other[1]
        is_contained = other[0] <= hit[0] and hit[1] <= other[1]
        return is_contained and (other[:2] != hit[:2] or other[2] < hit[2])

    return {(*hit[:3], any(suppresses(other, hit) for other in hits)) for hit in hits}


def detections(row):
    return {(hit.start, hit.end, hit.rule, hit.suppressed) for hit in row.detections}


def test_signatures_include_over_250_unique_valid_regexes():
    assert len({re.compile(rule.regex) for rule in SIGNATURES}) == len(SIGNATURES) > 250


def test_signature_requires_keyword():
    with pytest.raises(ValueError, match="keyword"):
        LicenseSignature("x", Priority.NAME, "some license")


def test_detects_most_specific_license(spark):
    texts = [*LICENSE_NOTICE_CASES, " ".join(LICENSE_NOTICE_CASES)]
    rows = corpus.by_id(scan_licenses(corpus.documents(spark, texts)))
    assert [row.licenses for row in rows[:-1]] == list(LICENSE_NOTICE_CASES.values())
    assert [rows[index].score for index in (2, 0, 5, 6, 13)] == [
        0.5,
        0.8,
        0.95,
        1.0,
        0.0,
    ]
    assert [detections(row) for row in rows] == [
        brute_force_matches(text, SIGNATURES) for text in texts
    ]


def test_suppression_matches_brute_force(spark):
    rng = random.Random(1)
    patterns = ["<{}> {}( {})?".format(*rng.choices("abc", k=3)) for _ in range(12)]
    rules = [
        LicenseSignature(f"l{n}", Priority(n % 3), pattern)
        for n, pattern in enumerate(patterns)
    ]
    texts = [" ".join(rng.choices("abcd", k=length)) for length in range(60)]
    rows = corpus.by_id(scan_licenses(corpus.documents(spark, texts), rules))
    assert [detections(row) for row in rows] == [
        brute_force_matches(text, rules) for text in texts
    ]


def test_splits_only_on_ascii_non_alphanumerics_without_negated_class(spark, tmp_path):
    chars = list(
        map(chr, [*range(0x180), 0x2028, 0x212A, 0xFEFF, 0xFFFF, 0x1F600, 0x10FFFF])
    )
    texts = [f"{char}MIT{char}license{char}" for char in chars]
    corpus.documents(spark, texts).write.parquet(str(tmp_path / "docs"))
    scanned_df = scan_licenses(spark.read.parquet(str(tmp_path / "docs")))
    assert [(row.n_words, row.licenses) for row in corpus.by_id(scanned_df)] == [
        (2, ["mit"]) if char.isascii() and not char.isalnum() else (1, [])
        for char in chars
    ]
    assert WORD_PATTERN in corpus.get_physical_plan(
        scanned_df
    ) and not WORD_PATTERN.startswith("[^")


def test_lowercases_only_ascii_and_skips_translate_for_ascii_words(spark, tmp_path):
    texts = [
        "TOUS DROITS RÉSERVÉS, MIT LICENSE",
        "ATRIBUCIóN NO COMERCIAL",
        "ATRIBUCIÓN NO COMERCIAL",
        "BLUE OA\N{KELVIN SIGN} MODEL LICENSE, MİT LICENSE",
    ]
    # Synthetic inputs containing invalid UTF-8 bytes.
    corrupted = [b"\xc3 MIT License \x80A \xf0\x9f", b"\xff MIT License \xc3"]
    encoded = [*map(str.encode, texts), *corrupted]
    docs_df = corpus.table(spark, list(enumerate(encoded)), "doc_id long, text binary")
    docs_df.write.parquet(str(tmp_path / "docs"))
    scanned_df = scan_licenses(spark.read.parquet(str(tmp_path / "docs")))
    assert [(row.n_words, row.licenses) for row in corpus.by_id(scanned_df)] == [
        (5, ["all-rights-reserved", "mit"]),
        (3, ["cc-by-nc"]),
        (3, []),
        (6, []),
        (5, ["mit"]),
        (4, ["mit"]),
    ]
    plan = corpus.get_physical_plan(scanned_df)
    assert plan.count("translate(") == plan.count("ELSE translate(lambda") == 1


def test_handles_edge_cases_and_empty_input(spark):
    input_rows = [*corpus.edge_case_rows(), (9, "MIT license, " * 5000, "web")]
    scanned_df = scan_licenses(
        corpus.with_conflicting_columns(
            corpus.table(spark, input_rows, corpus.DOCUMENT_SCHEMA)
        )
    )
    rows = corpus.by_id(scanned_df)
    assert [row.doc_id for row in rows] == [-8, 1, 2, 3, 5, 6, 6, 7, 9, None]
    assert [row.n_words for row in rows] == [2, 0, 0, 0, 60_000, 30, 30, 30, 10_000, 40]
    assert [row.score for row in rows] == [0.0] * 8 + [0.5, 0.0]
    assert [hit.start for hit in rows[8].detections] == list(range(0, 10_000, 2))
    assert {row["with.dot"] for row in rows} == {"extra"}
    assert scan_licenses(corpus.documents(spark, [])).count() == 0


def test_report_matches_sql_without_python_udfs_or_shuffle(spark, data_dir):
    report_df = license_report(spark, data_dir)
    expected = corpus.run_corpus_sql(statement("llm/family_mentions"), data_dir)
    assert_tables_equal(report_df.select(*expected.column_names), expected)
    corpus.assert_native_plan(report_df)
    assert "Exchange" not in corpus.get_physical_plan(report_df)

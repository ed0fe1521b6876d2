"""Tests for secret scanning and redaction. All credentials here are fake and grant no access."""

import hashlib
import random
import re

from pyspark.sql.functions import length

from offerscope.llm.credentials import redact_secrets, scan_secrets
from offerscope.llm.queries import secret_report
from tests.llm import corpus

FAKE_ACCESS_KEY = "AKIA" + "MADEUP00" * 2
FAKE_SECRET = "madeUp4Tests/" * 3
FILLER_TEXT = " lorem" * 50

CREDENTIAL_PAIR_CASES = {
    f"take {FAKE_SECRET} home": [],
    "user: anna, host: db.example": [],
    "pwd=abc": [],
    f"{FAKE_ACCESS_KEY}\n{FAKE_SECRET}": [
        ("access", ["secret"]),
        ("opaque", ["identifier"]),
    ],
    f"{FAKE_ACCESS_KEY}{FILLER_TEXT} {FAKE_SECRET}": [
        ("access", ["secret"]),
        ("opaque", ["identifier"]),
    ],
    f"{FAKE_ACCESS_KEY}\n\n{FAKE_SECRET}": [("access", [])],
    "[one]\nuser=anna\n[two]\npwd=abc": [],
    "[db]\npwd=abc\nDB_USER=anna\nhost=db.example": [
        ("passphrase", ["identifier", "endpoint"]),
        ("account", ["secret"]),
        ("host", ["secret"]),
    ],
    "postgres://anna:abc@db.example/x": [
        ("url", ["secret"]),
        ("url_password", ["endpoint"]),
    ],
    "see https://example.org/a4Bcdefghijklmnopqrstuvwxyz": [],
    "passenger: anna, login: anna": [],
}


def base_spans(text):
    """Compute reference match counts and a span digest for the three base secret kinds."""
    key_names = "password|passwd|secret|token|api_?key"
    assign_pattern = rf"""({key_names})["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    matches_by_kind = [
        (
            "assign",
            [
                m
                for m in re.finditer(assign_pattern, text, re.I | re.A)
                if len(m[2]) >= 6
            ],
        ),
        ("access", [m for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20]),
        ("hex", [m for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24]),
    ]
    spans = [
        (m.start(), f"{kind}:{m.start()}:{m.end()}")
        for kind, matches in matches_by_kind
        for m in matches
    ]
    serialized = ",".join(span for _, span in sorted(spans, key=lambda item: item[0]))
    return (
        *(len(matches) for _, matches in matches_by_kind),
        hashlib.sha256(serialized.encode()).hexdigest(),
    )


def test_weak_matches_require_complementary_part_in_scope(spark):
    rows = corpus.by_id(
        scan_secrets(corpus.documents(spark, list(CREDENTIAL_PAIR_CASES)))
    )
    assert [[(p.kind, p.linked) for p in row.secrets] for row in rows] == list(
        CREDENTIAL_PAIR_CASES.values()
    )


def test_links_and_redacts_credential_parts_across_entire_scope(spark):
    # Synthetic config files with 12,000 characters between the parts of a credential.
    filler = "retries = 3\n" * 1000
    redaction_cases = {
        f"[db]\nuser=anna\n{filler}pwd=abc": f"[db]\nuser=#\n{filler}pwd=#",
        f"[db]\npwd=abc\n{filler}host=db.example": f"[db]\npwd=#\n{filler}host=#",
        f"```\n{FAKE_ACCESS_KEY}\n{filler}{FAKE_SECRET}\n```": f"```\n#\n{filler}#\n```",
    }
    separate_scopes = f"[one]\nuser=anna\n{filler}[two]\npwd=abc"
    docs = corpus.documents(spark, [*redaction_cases, separate_scopes])
    assert [len(row.secrets) for row in corpus.by_id(scan_secrets(docs))] == [
        2,
        2,
        2,
        0,
    ]
    texts = [row.text for row in corpus.by_id(redact_secrets(docs, "#"))]
    assert texts == [*redaction_cases.values(), separate_scopes]


def test_reach_limits_gap_between_credential_parts(spark):
    texts = [f"{FAKE_ACCESS_KEY}{' ' * gap}{FAKE_SECRET}" for gap in (10, 11)]
    texts += [f"{FAKE_SECRET}{' ' * gap}{FAKE_ACCESS_KEY}" for gap in (10, 11)]
    rows = corpus.by_id(scan_secrets(corpus.documents(spark, texts), reach=10))
    assert [len(row.secrets) for row in rows] == [2, 1, 2, 1]


def test_base_secret_kinds_match_reference_implementation(spark, tmp_path):
    rng = random.Random(4)
    fragments = ["token", "SECRET", "ſecret", "api_key", ":", "= ", '"', "AKIA"]
    fragments += ["0123456789ab", "ABCD1234", "\U0001f600", " ", "\n"]
    texts = ["".join(rng.choices(fragments, k=40)) for _ in range(400)]
    corpus.documents(spark, texts).write.parquet(f"{tmp_path}/documents.parquet")
    report = secret_report(spark, str(tmp_path))
    assert [tuple(row)[1:5] for row in corpus.by_id(report)] == list(
        map(base_spans, texts)
    )
    assert "Exchange" not in corpus.get_physical_plan(report)


def test_overlapping_matches_are_redacted_once(spark):
    texts = [
        f'é token = "{"ab" * 20}" and {FAKE_ACCESS_KEY}',
        "password=abcdef",
        "nothing here",
        None,
    ]
    docs = corpus.documents(spark, texts).withColumn(
        "n_chars", length("text").cast("long")
    )
    redacted = redact_secrets(docs, "#", length="n_chars")
    assert redacted.dtypes == docs.dtypes
    assert [(row.text, row.n_chars) for row in corpus.by_id(redacted)] == [
        ('é #" and #', 10),
        ("#", 1),
        ("nothing here", 12),
        (None, None),
    ]


def test_handles_edge_cases_and_empty_input(spark):
    rows = [*corpus.edge_case_rows(), (9, "user=anna pwd=abc " * 5000, "web")]
    docs = corpus.with_conflicting_columns(
        corpus.table(spark, rows, corpus.DOCUMENT_SCHEMA)
    )
    assert [len(row.secrets) for row in corpus.by_id(scan_secrets(docs))] == [0] * 8 + [
        10_000,
        0,
    ]
    original, redacted = corpus.by_id(docs), corpus.by_id(redact_secrets(docs, "#"))
    assert redacted.pop(8).text == "user=# pwd=# " * 5000
    assert redacted == original[:8] + original[9:]
    assert (
        scan_secrets(docs.limit(0)).count()
        == redact_secrets(docs.limit(0)).count()
        == 0
    )

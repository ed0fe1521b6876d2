"""Tests for quality rules and the n-gram likelihood ratio. Low-quality texts are synthetic."""

import math
import random
import re
from collections import Counter
from dataclasses import replace

import pytest
from pyspark.sql.functions import avg, col

from offerscope.llm.columns import WORD_PATTERN
from offerscope.llm.quality import SMOOTHING, fit_quality_model, score_quality
from offerscope.llm.queries import quality_verdicts
from offerscope.llm.tables import held_out, read_corpus_table
from offerscope.workspace import materialize
from tests.llm import corpus

METRIC_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)
BUCKETS = 4096

CLEAN_TEXTS = [corpus.generate_text(seed, 120) for seed in range(200)]
LOW_QUALITY_TEXTS = [
    corpus.generate_text(seed, 120).upper().replace(" ", "!! ") for seed in range(40)
]


@pytest.fixture(scope="module")
def model(spark):
    raw_df = corpus.documents(spark, CLEAN_TEXTS + LOW_QUALITY_TEXTS)
    trusted_df = corpus.documents(spark, CLEAN_TEXTS[:100])
    return fit_quality_model(raw_df, trusted_df, BUCKETS)


def measures(text):
    text, words = text or "", corpus.extract_words(text)
    lines = [line for line in text.split("\n") if corpus.extract_words(line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    repeated_indices = {
        start + i
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for i in range(8)
    }
    return (
        len(words),
        len("".join(words)),
        len(re.findall("[#*$%&|<>]", text)),
        len(lines) - len(set(lines)),
        len(repeated_indices),
        len(words) < 20 or 100 * len(repeated_indices) > 30 * len(words),
    )


def test_metrics_match_reference(spark, model):
    rng = random.Random(11)
    fragments = ["a ", "a ", "a ", "b#\t", "\n", "\r\n", "\U0001f600\xa0 "]
    texts = ["".join(rng.choices(fragments, k=length)) for length in range(150)]
    repeated_phrase = " ".join("abcdefghi" * 2)
    texts += [
        f"{repeated_phrase} {' '.join(map(str, range(n_filler)))}"
        for n_filler in (41, 42)
    ]
    rows = corpus.by_id(score_quality(corpus.documents(spark, texts), model))
    assert [tuple(row[name] for name in METRIC_COLUMNS) for row in rows] == list(
        map(measures, texts)
    )
    assert [row.base_failed for row in rows[-2:]] == [True, False]


def test_score_is_mean_log_ratio_of_unigrams_and_bigrams(spark):
    raw_df = corpus.documents(spark, ["a b"] * 30 + ["c"] * 30)
    trusted_texts = ["a b"] * 20
    fitted_model = fit_quality_model(
        raw_df, corpus.documents(spark, trusted_texts), BUCKETS
    )
    seen_log_ratio, unseen_log_ratio = (
        math.log((count + SMOOTHING) / (15 + SMOOTHING)) for count in (20, 0)
    )
    row = score_quality(corpus.documents(spark, ["a b c"]), fitted_model).first()
    assert row.log_ratio == pytest.approx((3 * seen_log_ratio + unseen_log_ratio) / 5)
    assert fitted_model.threshold == -math.inf


def test_splits_words_only_on_ascii_whitespace(spark):
    separators = [" ", "  ", "\t", "\n", "\v", "\f", "\r", " \r\n\t"]
    multi_word_texts = [sep.join(["", "a", "b", "c", ""]) for sep in separators]
    single_word_texts = [f"a{char}b" for char in "\x00\x08\x0e\x1c\x85\xa0\u2028\u3000"]
    docs_df = corpus.documents(
        spark, multi_word_texts + single_word_texts + separators + ["", None]
    )
    normalized_df = corpus.documents(
        spark, ["a b c"] * len(separators) + single_word_texts
    )
    fitted_model = fit_quality_model(docs_df, normalized_df, BUCKETS)
    assert (
        fitted_model.table.first()
        == fit_quality_model(normalized_df, normalized_df, BUCKETS).table.first()
    )
    rows = corpus.by_id(score_quality(docs_df, fitted_model))
    assert [tuple(r[name] for name in METRIC_COLUMNS) for r in rows] == [
        measures(r.text) for r in rows
    ]


def test_counting_avoids_lambdas_and_tokenization_avoids_regex_extraction(
    spark, monkeypatch
):
    plans = []

    def spy_materialize(df):
        plans.append(corpus.get_physical_plan(df))
        return materialize(df)

    monkeypatch.setattr("offerscope.llm.quality.materialize", spy_materialize)
    docs_df = materialize(corpus.documents(spark, CLEAN_TEXTS[:10]))
    scored_df = score_quality(docs_df, fit_quality_model(docs_df, docs_df, BUCKETS))
    assert "partial_count" in plans[0] and "lambdafunction" not in plans[0]
    assert f"{WORD_PATTERN}, 0)" not in plans[0] + corpus.get_physical_plan(scored_df)


def test_rejects_low_quality_text_and_keeps_score_at_threshold(spark, model):
    docs_df = corpus.documents(spark, CLEAN_TEXTS[100:] + LOW_QUALITY_TEXTS)
    rows = corpus.by_id(score_quality(docs_df, model))
    assert [row.kept for row in rows] == [True] * 100 + [False] * 40
    max_score = max(row.log_ratio for row in rows)
    assert (
        score_quality(docs_df, replace(model, threshold=max_score))
        .filter("kept")
        .count()
        == 1
    )


def test_handles_edge_cases_and_empty_input(spark):
    docs_df = corpus.with_conflicting_columns(
        corpus.table(spark, corpus.edge_case_rows(), corpus.DOCUMENT_SCHEMA)
    )
    untrained_model = fit_quality_model(docs_df, docs_df.limit(0), BUCKETS)
    rows = corpus.by_id(score_quality(docs_df, untrained_model))
    assert [tuple(r[name] for name in METRIC_COLUMNS) for r in rows] == [
        measures(r.text) for r in rows
    ]
    assert [(row.kept, row.log_ratio) for row in rows] == [(False, 0)] * 4 + [
        (True, 0)
    ] * 5
    empty_df = docs_df.limit(0)
    assert (
        score_quality(empty_df, fit_quality_model(empty_df, empty_df, BUCKETS)).count()
        == 0
    )


def test_query_keeps_high_quality_held_out_documents(spark, data_dir):
    scored_df = quality_verdicts(spark, data_dir)
    labels_df = read_corpus_table(spark, data_dir, "labels").filter(held_out())
    labelled_df = scored_df.filter(~col("base_failed")).join(labels_df, "doc_id")
    retention_rates = dict(
        labelled_df.groupBy("quality").agg(avg(col("kept").cast("int"))).collect()
    )
    assert retention_rates[1] > 0.97 and retention_rates[0] < 0.3
    corpus.assert_native_plan(scored_df)
    # The expression reads the log ratios from a scalar subquery rather than a per-row column.
    assert "array(Subquery" in corpus.get_physical_plan(scored_df)

"""Tests for maximal-segment toxicity scoring. The toxic terms are synthetic nonsense words."""

import random

import numpy as np
import pytest
from pyspark.sql.functions import col, when

from offerscope.llm import toxicity
from offerscope.llm.queries import toxicity_scores
from offerscope.llm.segments import (
    GumbelModel,
    max_segment_score,
    find_maximal_segments,
)
from offerscope.llm.tables import held_out, read_corpus_table
from offerscope.llm.toxicity import THRESHOLD, drop_toxic, fit_toxicity, score_toxicity
from tests.llm import corpus

LABEL_SCHEMA = "doc_id long, toxic int"
TOXIC_WORDS = ("grobnak", "grobnel", "grobnir", "zwarf")


def generate_toxic_text(seed, n_words=80):
    words = corpus.generate_text(seed, n_words).split()
    rng = random.Random(seed)
    for _ in range(3):
        words.insert(rng.randrange(n_words), rng.choice(TOXIC_WORDS))
    return " ".join(words)


@pytest.fixture(scope="module")
def model(spark):
    clean = [corpus.generate_text(seed, 80) for seed in range(300)]
    toxic = [generate_toxic_text(seed) for seed in range(1000, 1040)]
    # Add near duplicates of one toxic text, ending in a harmless word that appears nowhere else.
    toxic += [f"{generate_toxic_text(7, 300)} {i} teapot" for i in range(150)]
    labels = [
        (doc_id, int(doc_id >= len(clean))) for doc_id in range(len(clean) + len(toxic))
    ]
    return fit_toxicity(
        corpus.documents(spark, clean + toxic),
        corpus.table(spark, labels, LABEL_SCHEMA),
    )


def reference_maximal_segments(scores, start, end):
    """Find the highest-scoring segment (shortest on ties), then recurse on both sides."""
    spans = [(i, j) for i in range(start, end) for j in range(i + 1, end + 1)]
    score, _, i, j = max(
        ((sum(scores[i:j]), i - j, i, j) for i, j in spans), default=(0, 0, 0, 0)
    )
    if score <= 0:
        return []
    return [
        *reference_maximal_segments(scores, start, i),
        (i, j, score),
        *reference_maximal_segments(scores, j, end),
    ]


def test_linear_scan_finds_all_maximal_segments():
    rng = np.random.default_rng(7)
    for length in list(range(25)) * 12:
        scores = rng.integers(-5, 5, length).astype(float)
        expected = reference_maximal_segments(scores.tolist(), 0, length)
        assert find_maximal_segments(scores) == expected
        assert max_segment_score(scores) == max(
            (score for _, _, score in expected), default=0
        )


def test_fit_recovers_gumbel_parameters():
    rng = np.random.default_rng(8)
    lengths = rng.integers(50, 5000, 50_000)
    fitted_model = GumbelModel.fit(
        (np.log(0.02 * lengths) + rng.gumbel(size=50_000)) / 1.5, lengths
    )
    assert fitted_model.decay == pytest.approx(1.5, rel=0.05)
    assert fitted_model.log_rate == pytest.approx(np.log(0.02), abs=0.4)


def test_detects_toxic_passages_anywhere_in_long_text(spark, model):
    filler = corpus.generate_text("filler", 20_000)
    text = f"é {filler} Zwarf, grobnak! {filler} grobnel baba zwarf"
    row = score_toxicity(corpus.documents(spark, [text]), model).first()
    passages = [text[passage.start : passage.end] for passage in row.passages]
    assert passages == ["Zwarf, grobnak!", "grobnel baba zwarf"]
    assert row.score >= THRESHOLD


def test_generalizes_from_stems_without_overfitting_near_duplicates(spark, model):
    texts = [
        f"{corpus.generate_text(1, 30)} {word} baba {word}"
        for word in ("grobnuz", "teapot", "unseen")
    ]
    non_toxic_df = drop_toxic(corpus.documents(spark, texts), model)
    assert sorted(row.doc_id for row in non_toxic_df.collect()) == [1, 2]


def test_caps_training_sample_size(spark):
    docs_df = corpus.documents(spark, [f"text number {i}" for i in range(500)])
    labels_df = docs_df.select("doc_id", (col("doc_id") % 2).alias("toxic"))
    assert (
        toxicity._sample_training_examples(docs_df, labels_df, max_labelled=40).count()
        == 40
    )


def test_handles_edge_cases_and_empty_input(spark, model):
    docs_df = corpus.with_conflicting_columns(
        corpus.table(spark, corpus.edge_case_rows(), corpus.DOCUMENT_SCHEMA)
    )
    rows = corpus.by_id(score_toxicity(docs_df, model))
    assert [(0 <= row.score < 0.5, row.passages) for row in rows] == [(True, [])] * 9
    assert rows[5].score == rows[6].score == rows[7].score
    assert corpus.by_id(drop_toxic(docs_df, model)) == corpus.by_id(docs_df)
    assert score_toxicity(docs_df.limit(0), model).count() == 0


@pytest.mark.parametrize(
    "labels", [[], [(5, 1), (6, None), (None, 0)], [(1, 1), (6, 0)]]
)
def test_scores_are_neutral_when_a_training_class_is_missing(spark, labels):
    docs_df = corpus.with_conflicting_columns(
        corpus.table(spark, corpus.edge_case_rows(), corpus.DOCUMENT_SCHEMA)
    )
    neutral_model = fit_toxicity(docs_df, corpus.table(spark, labels, LABEL_SCHEMA))
    assert {row.score for row in score_toxicity(docs_df, neutral_model).collect()} == {
        0.5
    }


def test_held_out_predictions_are_accurate_without_label_leakage(
    spark, data_dir, tmp_path
):
    labels_df = read_corpus_table(spark, data_dir, "labels")
    scored_df = toxicity_scores(spark, data_dir)
    positive_rates_df = (
        scored_df.filter("held_out")
        .join(labels_df, "doc_id")
        .groupBy("toxic")
        .avg("predicted")
    )
    positive_rates = dict(positive_rates_df.collect())
    assert positive_rates[1] > 0.8 and positive_rates[0] < 0.02

    flipped_label = when(held_out(), 1 - col("toxic")).otherwise(col("toxic"))
    labels_df.withColumn("toxic", flipped_label).write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    docs_df = read_corpus_table(spark, data_dir, "documents")
    docs_df.repartition(3).write.parquet(f"{tmp_path}/documents.parquet")
    assert corpus.by_id(toxicity_scores(spark, str(tmp_path))) == corpus.by_id(
        scored_df
    )

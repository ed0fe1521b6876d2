"""Integration tests for the corpus pipeline stages."""

from collections import Counter

import pytest
from pyspark.sql.functions import size

import corpus_pipeline
from offerscope.llm.credentials import scan_secrets
from offerscope.llm.tables import read_corpus_table
from offerscope.workspace import store
from tests.llm import corpus


def test_each_stage_transforms_previous_stage_output(spark, data_dir):
    stage_dfs = [read_corpus_table(spark, data_dir, "documents")]
    for name, stage in corpus_pipeline.STAGES:
        stage_dfs.append(store(stage(spark, stage_dfs[-1], data_dir), name))
    assert all(df.dtypes == stage_dfs[0].dtypes for df in stage_dfs[:-1])
    raw, non_toxic, deduplicated, masked, mixed, packed = map(corpus.by_id, stage_dfs)

    labels = read_corpus_table(spark, data_dir, "labels").collect()
    retained_ids = {row.doc_id for row in non_toxic}
    outcomes = Counter((label.toxic, label.doc_id in retained_ids) for label in labels)
    assert (
        outcomes[1, False] > 4 * outcomes[1, True]
        and outcomes[0, True] > 50 * outcomes[0, False]
    )

    assert set(deduplicated) < set(non_toxic) < set(raw)
    assert (
        len(deduplicated)
        == len({row.text for row in deduplicated})
        < len({row.text for row in non_toxic})
    )

    assert [row.doc_id for row in masked] == [row.doc_id for row in deduplicated]
    assert 0 < len(set(masked) - set(deduplicated)) < len(deduplicated) / 10
    assert all(row.n_chars == len(row.text) for row in masked)
    assert scan_secrets(stage_dfs[3]).filter(size("secrets") > 0).isEmpty()

    copy_counts = Counter(row.doc_id for row in mixed)
    assert set(mixed) < set(masked) and 1 < max(copy_counts.values()) <= 3
    words_before, words_after = (
        sum(len(corpus.extract_words(r.text)) for r in rows) for rows in (masked, mixed)
    )
    assert words_after == pytest.approx(words_before, abs=20)

    assert Counter(piece.doc_id for piece in packed if piece.start == 0) == copy_counts
    assert all(len(piece.ids) == 4 * piece.length for piece in packed)


@pytest.mark.parametrize(
    ("rows", "packed"),
    [(corpus.edge_case_rows(), {-8: 3, 5: 1, 6: 3, None: 3}), ([], {})],
)
def test_handles_edge_cases_and_empty_input(spark, tmp_path, rows, packed):
    docs_df = corpus.with_conflicting_columns(
        corpus.table(spark, rows, corpus.DOCUMENT_SCHEMA)
    )
    docs_df.write.parquet(f"{tmp_path}/documents.parquet")
    labels_df = corpus.table(
        spark, [(1, None), (5, 0), (None, 1)], "doc_id long, toxic int"
    )
    labels_df.write.parquet(f"{tmp_path}/labels.parquet")
    pieces = corpus_pipeline.run(spark, str(tmp_path)).filter("start = 0").collect()
    assert Counter(piece.doc_id for piece in pieces) == packed

"""Tests for min-max hashing and near-duplicate clustering."""

import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from offerscope.llm import near_duplicates as dedup
from offerscope.llm.minmax import MinMaxHasher
from offerscope.llm.queries import near_duplicate_groups
from offerscope.llm.tables import read_corpus_table
from tests.llm import corpus


def shingles(text, width):
    words = corpus.extract_words(corpus.ascii_lower(text))
    starts = range(max(len(words) - width + 1, bool(words)))
    return {tuple(words[start : start + width]) for start in starts}


def brute_force_clusters(texts, width):
    """Compare all pairs and map each ID to its shingle count and its component's minimum ID."""
    shingle_sets = {doc_id: shingles(text, width) for doc_id, text in texts.items()}
    component_ids = {doc_id: doc_id for doc_id in shingle_sets}
    for left_id, right_id in combinations(
        [doc_id for doc_id in shingle_sets if shingle_sets[doc_id]], 2
    ):
        small, large = sorted([shingle_sets[left_id], shingle_sets[right_id]], key=len)
        if 5 * len(small) >= 4 * len(large) and 5 * len(small & large) >= 4 * len(
            small | large
        ):
            low, high = sorted([component_ids[left_id], component_ids[right_id]])
            component_ids = {
                key: low if value == high else value
                for key, value in component_ids.items()
            }
    return {
        doc_id: (len(shingle_sets[doc_id]), component_ids[doc_id])
        for doc_id in shingle_sets
    }


def found(result_df):
    return {
        row.doc_id: (row.n_shingles, row.component_id) for row in result_df.collect()
    }


@pytest.mark.parametrize("width", [1, 2, 5])
def test_shingle_sets_match_reference(width):
    texts = ["", " \n", "One", "one", "a b", "A\x0bB ", "b a", "É x", "é x", "a\xa0b"]
    texts += ["a a a a a a a", *(corpus.generate_text(seed, 50) for seed in range(5))]
    shingle_sets = MinMaxHasher(width).shingle_sets(pa.array(texts))
    for i, j in combinations(range(len(texts)), 2):
        expected = shingles(texts[i], width), shingles(texts[j], width)
        assert len(shingle_sets[i]) == len(expected[0])
        assert len(np.intersect1d(shingle_sets[i], shingle_sets[j])) == len(
            expected[0] & expected[1]
        )


def test_min_and_max_hashes_are_unbiased_jaccard_estimators():
    hasher = MinMaxHasher()
    items = np.random.default_rng(6).integers(2**63, size=(4000, 4))
    items = items.astype(np.uint64)
    matches = hasher.signatures(list(items[:, :3])) == hasher.signatures(
        list(items[:, 1:])
    )
    assert [half.mean() for half in np.hsplit(matches, 2)] == pytest.approx(
        [0.5, 0.5], abs=0.005
    )
    assert matches.mean(axis=1).var() < 0.5 * 0.5 / matches.shape[1]
    assert (1 - 0.8**hasher.band_size) ** hasher.bands < 1e-6


def test_near_threshold_clusters_match_brute_force_with_small_blocks(spark):
    rng, texts = random.Random(6), []
    base_words = [f"w{i}" for i in range(60)]
    for variant in range(120):
        changed_indices = set(rng.sample(range(60), rng.randrange(1, 6)))
        texts.append(
            [
                f"x{variant}" if i in changed_indices else word
                for i, word in enumerate(base_words)
            ]
        )
    # Add a chain where only adjacent texts are similar, exact duplicates, and a pair at the threshold.
    texts += [[f"c{i}" for i in range(start, start + 50)] for start in range(0, 100, 4)]
    texts += [["same", "old", "words"]] * 60 + [
        list("abcde"),
        list("abcdef"),
        list("abcdgh"),
    ]
    rng.shuffle(texts)
    texts = [" ".join(words) for words in texts]
    result_df = dedup.near_duplicates(
        corpus.documents(spark, texts), MinMaxHasher(2), 40_000
    )
    assert found(result_df) == brute_force_clusters(dict(enumerate(texts)), 2)


@pytest.mark.parametrize(("first_words", "kept_ids"), [(200, [0]), (155, [0, 1])])
def test_large_cluster_work_is_linear_for_any_representative(
    spark, monkeypatch, first_words, kept_ids
):
    words = [f"w{i}" for i in range(200)]
    duplicates = [f"{' '.join(words)} copy{i}" for i in range(600)]
    # The shorter first text shares buckets with all near duplicates but falls just below the
    # similarity threshold, so each of them needs a second block assignment to be compared with it.
    docs_df = corpus.documents(spark, [" ".join(words[:first_words]), *duplicates])
    block_counts = []
    original_confirm = dedup._confirm

    def spy_confirm(assignments_df, *args):
        block_counts.extend(
            assignments_df.distinct().groupBy("block").count().collect()
        )
        return original_confirm(assignments_df, *args)

    monkeypatch.setattr(dedup, "_confirm", spy_confirm)
    deduplicated_df = dedup.drop_near_duplicates(docs_df, block_bytes=150_000)
    assert [row.doc_id for row in corpus.by_id(deduplicated_df)] == kept_ids
    assert max(count for _, count in block_counts) < 60
    assert sum(count for _, count in block_counts) < 700 * len(kept_ids)


def test_handles_edge_cases(spark):
    docs_df = corpus.with_conflicting_columns(
        corpus.table(spark, corpus.edge_case_rows(), corpus.DOCUMENT_SCHEMA)
    )
    rows = corpus.by_id(dedup.near_duplicates(docs_df))
    assert [row.component_id for row in rows] == [-8, 1, 2, 3, 5, 6, 6, 6, None]
    assert [row.doc_id for row in rows if not row.kept] == [7]
    expected_counts = [len(shingles(row.text, 5)) for row in corpus.by_id(docs_df)]
    assert [row.n_shingles for row in rows] == expected_counts
    deduplicated_df = dedup.drop_near_duplicates(docs_df)
    assert deduplicated_df.dtypes == docs_df.dtypes
    assert [row.doc_id for row in corpus.by_id(deduplicated_df)] == [
        -8,
        1,
        2,
        3,
        5,
        6,
        None,
    ]


def test_handles_empty_input(spark):
    assert dedup.near_duplicates(corpus.documents(spark, [])).count() == 0


def test_query_matches_brute_force(spark, data_dir):
    texts = dict(
        read_corpus_table(spark, data_dir, "documents")
        .select("doc_id", "text")
        .collect()
    )
    assert found(near_duplicate_groups(spark, data_dir)) == brute_force_clusters(
        texts, 2
    )

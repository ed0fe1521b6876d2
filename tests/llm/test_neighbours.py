"""Tests comparing hash-prefix forest nearest-neighbour search with brute force."""

import math

import numpy as np
import pytest
from pyspark.sql.functions import col

from offerscope.llm.neighbours import ForestConfig, find_nearest_neighbours
from offerscope.llm.prefix_forest import PrefixForest
from offerscope.llm.queries import nearest_embeddings
from offerscope.llm.tables import read_corpus_table
from tests.llm import corpus

VECTOR_SCHEMA = "vec_id long, embedding array<double>"


def recall(neighbours_df, vectors, k, query_stride):
    """Validate ranks and scores, and return recall@k against brute-force search."""
    rows = sorted(neighbours_df.collect())
    ground_truth = set()
    for query_id in range(0, len(vectors), query_stride):
        scores = vectors @ vectors[query_id]
        scores[query_id] = -math.inf
        ground_truth |= {
            (query_id, vec_id) for vec_id in np.argsort(-scores)[:k].tolist()
        }
        query_rows = [row for row in rows if row.query_id == query_id]
        assert [row.rank for row in query_rows] == list(range(1, k + 1))
        assert query_rows == sorted(
            query_rows, key=lambda row: (-row.score, row.vec_id)
        )
        assert all(
            row.score == pytest.approx(scores[row.vec_id], rel=1e-12)
            for row in query_rows
        )
    return len(ground_truth & {(row.query_id, row.vec_id) for row in rows}) / len(
        ground_truth
    )


def test_forest_finds_cluster_while_pruning_most_vectors():
    rng = np.random.default_rng(9)
    vectors = np.repeat(rng.normal(size=(400, 32)), 10, axis=0) + rng.normal(
        0, 0.2, (4000, 32)
    )
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    candidates = list(
        PrefixForest(vectors, 16, [0]).candidates(vectors[::10], per_tree=12)
    )
    assert (
        np.mean(
            [
                (indices // 10 == cluster).sum()
                for cluster, indices in enumerate(candidates)
            ]
        )
        > 9.5
    )
    assert np.mean([len(indices) for indices in candidates]) < 300


def test_expands_index_until_target_recall_is_reached(spark):
    rng = np.random.default_rng(10)
    vectors = rng.normal(size=(3000, 16)) * rng.lognormal(0, 0.3, (3000, 1))
    vectors_df = corpus.table(spark, list(enumerate(vectors.tolist())), VECTOR_SCHEMA)
    config = ForestConfig(
        cell_vectors=400, trees_per_cell=12, candidates_per_tree=12, probes=60
    )
    result = find_nearest_neighbours(vectors_df, col("vec_id") % 15 == 0, 10, config)
    assert result.recall >= 0.95
    assert recall(result.neighbours, vectors, 10, 15) >= 0.9

    undersized_config = ForestConfig(cell_vectors=50, first_groves=1, max_groves=1)
    with pytest.raises(RuntimeError, match="recall"):
        find_nearest_neighbours(
            vectors_df, col("vec_id") % 15 == 0, 10, undersized_config
        )


@pytest.mark.parametrize("spread", [1e-5, 0.03], ids=["one string", "several strings"])
def test_full_recall_for_near_duplicates_spanning_many_cells(
    spark, either_size, spread
):
    rng = np.random.default_rng(11)
    near_duplicates = rng.normal(size=64) + rng.normal(0, spread, (1200, 64))
    vectors = np.concatenate([near_duplicates, rng.normal(size=(800, 64))])
    vectors_df = corpus.table(spark, list(enumerate(vectors.tolist())), VECTOR_SCHEMA)
    # The near duplicates span twelve cells, with three query blocks per cell.
    is_query = (col("vec_id") < len(near_duplicates)) & (col("vec_id") % 4 == 0)
    result = find_nearest_neighbours(
        vectors_df, is_query, 10, ForestConfig(cell_vectors=100, max_groves=3)
    )
    assert recall(result.neighbours, near_duplicates, 10, 4) == 1


def test_handles_edge_cases_and_empty_input(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
    ]
    rows = [(100 + i, vector) for i, vector in enumerate(invalid_vectors)] + [
        (None, [9.0, 9.0])
    ]
    rows += [(vec_id, [1.0, 0.0]) for vec_id in range(10, 60)]
    rows += [(1, [1.0, 5.0]), (1, [1.0, 5.0]), (70, [2.0, -1.0])]
    rows += [(80, [1.0, 1.0, 1.0]), (81, [-1.0, 0.0, 0.0]), (90, [3.0])]
    vectors_df = corpus.with_conflicting_columns(
        corpus.table(spark, rows, VECTOR_SCHEMA)
    )
    is_query = col("vec_id").isin(1, 10, 59, 80, 90) | (col("vec_id") >= 100)
    assert sorted(
        map(
            tuple, find_nearest_neighbours(vectors_df, is_query, 3).neighbours.collect()
        )
    ) == [
        (1, 1, 10, 1.0),
        (1, 2, 11, 1.0),
        (1, 3, 12, 1.0),
        (10, 1, 70, 2.0),
        (10, 2, 1, 1.0),
        (10, 3, 11, 1.0),
        (59, 1, 70, 2.0),
        (59, 2, 1, 1.0),
        (59, 3, 10, 1.0),
        (80, 1, 81, -1.0),
    ]
    assert (
        find_nearest_neighbours(vectors_df.limit(0), is_query, 3).neighbours.count()
        == 0
    )


def test_query_meets_recall_target(spark, data_dir):
    rows = sorted(read_corpus_table(spark, data_dir, "embeddings").collect())
    vectors = np.array([row.embedding for row in rows])
    assert recall(nearest_embeddings(spark, data_dir), vectors, 20, 20) >= 0.9

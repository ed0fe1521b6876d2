"""Tests for source mixing with subset-sum budget fitting."""

from collections import Counter
from itertools import product

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list

from offerscope.llm.mixing import (
    assign_cyclic_weights,
    fit_budget,
    mix_documents,
    plan_mix,
)
from offerscope.llm.queries import source_mix
from offerscope.sqltext import statement
from tests.compare import assert_tables_equal
from tests.llm import corpus

WEIGHT_SCHEMA = "source string, weight double"


def test_fit_budget_matches_brute_force_optimum():
    rng = np.random.default_rng(5)
    for _ in range(200):
        sizes, counts = rng.choice(60, 4, replace=False), rng.integers(1, 5, 4)
        budget = int(rng.integers(sizes @ counts + 1))
        selected_counts = fit_budget(sizes, counts, budget)
        all_selections = np.array(
            list(product(*(range(count + 1) for count in counts)))
        )
        assert ((0 <= selected_counts) & (selected_counts <= counts)).all()
        assert (
            abs(sizes @ selected_counts - budget)
            == np.abs(all_selections @ sizes - budget).min()
        )


def test_fits_large_budget_exactly_and_proportionally():
    sizes = np.arange(3000)
    counts = 10**10 // (sizes + 10) ** 2
    budget = int(sizes @ counts * 0.37)
    selected_counts = fit_budget(sizes, counts, budget)
    assert sizes @ selected_counts == budget
    assert selected_counts[1:] / counts[1:] == pytest.approx(0.37, abs=0.01)


def test_assigns_weights_in_code_point_order_with_nulls_last(spark):
    sources = ["b", None, "\U0001f600", "B", "～", "b"]
    docs_df = corpus.table(spark, [(source,) for source in sources], "source string")
    weights = dict(assign_cyclic_weights(docs_df, (5, 2, 1)).collect())
    assert weights == {"B": 5, "b": 2, "～": 1, "\U0001f600": 5, None: 2}


def test_redistributes_capped_source_budget_and_samples_by_seed(spark, either_size):
    sources = ["tiny"] * 2 + ["small"] * 10 + ["large"] * 88
    rows = [(doc_id, source, 10) for doc_id, source in enumerate(sources)]
    docs_df = corpus.table(spark, rows, "doc_id long, source string, tokens long")
    weights_df = corpus.table(
        spark, [("tiny", 6.0), ("small", 2.0), ("large", 2.0)], WEIGHT_SCHEMA
    )
    baseline, repartitioned, reseeded = (
        corpus.by_id(plan_mix(input_df, weights_df, col("tokens"), seed=seed))
        for input_df, seed in [(docs_df, 0), (docs_df.repartition(3), 0), (docs_df, 1)]
    )
    assert {row.source: row.target for row in baseline} == {
        "tiny": 60,
        "small": 300,
        "large": 640,
    }
    assert Counter(row.copies for row in baseline) == {3: 12, 1: 64, 0: 24}
    assert baseline == repartitioned != reseeded


def test_handles_edge_cases_and_empty_input(spark):
    docs_df = corpus.with_conflicting_columns(
        corpus.table(spark, corpus.edge_case_rows(), corpus.DOCUMENT_SCHEMA)
    )
    weights_df = corpus.table(
        spark, [("web", 1.0), (None, 1.0), ("absent", 9.0)], WEIGHT_SCHEMA
    )
    rows = corpus.by_id(plan_mix(docs_df, weights_df))
    assert [(row.size, row.copies) for row in rows] == [
        (3, 3),
        (0, 0),
        (0, 0),
        (0, 0),
        (60_000, 0),
        (30, 3),
        (30, 3),
        (30, 3),
        (40, 3),
    ]
    mixed_df = mix_documents(docs_df, weights_df)
    assert mixed_df.dtypes == docs_df.dtypes
    assert Counter(row.doc_id for row in mixed_df.collect()) == {
        -8: 3,
        6: 6,
        7: 3,
        None: 3,
    }
    assert (
        mix_documents(
            docs_df.limit(0), assign_cyclic_weights(docs_df.limit(0), [1])
        ).count()
        == 0
    )


def test_query_matches_sql_targets_and_minimizes_budget_error(spark, data_dir):
    mix_df = source_mix(spark, data_dir)
    expected = corpus.run_corpus_sql(statement("llm/source_targets"), data_dir)
    assert_tables_equal(mix_df.select(*expected.column_names), expected)
    sources_df = mix_df.groupBy("source", "target").agg(
        F.sum("taken"), collect_list("size")
    )
    for _, target, selected_size, sizes in sources_df.collect():
        subset_sums = {round(target) // sum(sizes) * sum(sizes)}
        for size in sizes:
            subset_sums |= {total + size for total in subset_sums}
        assert abs(selected_size - round(target)) == min(
            abs(total - round(target)) for total in subset_sums
        )

"""Tests for sharding with minimax contiguous partitioning."""

import random
import zlib
from bisect import bisect_left
from collections import Counter, defaultdict

import pytest

from offerscope.llm import sharding
from offerscope.llm.queries import shard_manifest
from offerscope.llm.tables import read_corpus_table
from offerscope.session import temporary_settings
from tests.llm import corpus


def reference_min_capacity(sizes, max_shards):
    """Binary search for the minimum shard capacity, with all group sizes in memory."""

    def is_feasible(capacity):
        n_shards, shard_size = 1, 0
        for size in sizes:
            n_shards, shard_size = (
                (n_shards + 1, size)
                if shard_size + size > capacity
                else (n_shards, shard_size + size)
            )
        return n_shards <= max_shards

    return bisect_left(range(sum(sizes) + 1), True, lo=max(sizes), key=is_feasible)


def assert_contiguous_slots(rows):
    slots_by_shard = defaultdict(list)
    for row in rows:
        slots_by_shard[row.shard].append(row.slot)
    assert sorted(slots_by_shard) == list(range(len(slots_by_shard)))
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )


@pytest.mark.parametrize(
    ("key_bits", "rows", "shards", "hot_size"),
    [
        (63, 60_000, 7, 0),
        (63, 5000, 40, 400_000),
        (12, 5000, 9, 20_000),
        (3, 200, 40, 0),
    ],
)
def test_minimizes_largest_shard_size(
    spark, monkeypatch, key_bits, rows, shards, hot_size
):
    rng = random.Random(rows + shards)
    keys = [rng.randrange(-(2**key_bits), 2**key_bits) for _ in range(rows)]
    input_rows = [(key, int(20 * rng.paretovariate(1.5))) for key in keys] + [
        (keys[0], hot_size)
    ]
    group_sizes = Counter()
    for key, size in sorted(input_rows):
        group_sizes[key] += size

    collected_totals = []
    original_totals = sharding._totals

    def spy_totals(*args):
        collected_totals.append(original_totals(*args))
        return collected_totals[-1]

    monkeypatch.setattr(sharding, "_totals", spy_totals)
    plan = sharding.plan_shards(
        corpus.table(spark, input_rows, "key long, size long"), shards
    )

    assert len(plan) == min(shards, len(group_sizes))
    assert max(shard.size for shard in plan) == reference_min_capacity(
        list(group_sizes.values()), shards
    )
    for shard in plan:
        assert shard.size == sum(
            s for key, s in group_sizes.items() if shard.first <= key <= shard.last
        )
    assert sum(shard.rows for shard in plan) == len(input_rows)
    assert sum(map(len, collected_totals)) < 1024 + 600 * shards


def test_handles_edge_cases_and_empty_input(spark):
    docs_df = corpus.with_conflicting_columns(
        corpus.table(spark, corpus.edge_case_rows(), corpus.DOCUMENT_SCHEMA)
    )
    sharded_df = sharding.shard_documents(docs_df, 3)
    rows = corpus.by_id(sharded_df)
    assert [row.doc_id for row in rows] == [-8, 1, 2, 3, 5, 6, 6, 7, None]
    assert [row.size for row in rows] == [
        len((row.text or "").encode()) + 16 for row in rows
    ]
    assert (
        len({row.shard for row in rows[5:8]})
        == len({row.shard for row in rows[1:3]})
        == 1
    )
    assert [row.doc_id for row in rows if row.shard == rows[4].shard] == [5]
    assert {(row.key, row["with.dot"]) for row in rows} == {("extra", "extra")}
    assert_contiguous_slots(rows)
    corpus.assert_native_plan(sharded_df)
    assert sharding.shard_documents(docs_df.limit(0), 3).count() == 0


def test_splits_hot_key_across_partitions_without_changing_slots(spark):
    docs_df = corpus.documents(
        spark, ["same text"] * 600 + [f"text {n}" for n in range(1200)]
    )
    baseline_rows = corpus.by_id(sharding.shard_documents(docs_df, 4))
    with temporary_settings(spark, {"spark.sql.files.maxPartitionBytes": "2k"}):
        sharded_df = sharding.shard_documents(docs_df, 4)
        partitioned_rows = corpus.by_id(
            sharded_df.selectExpr("*", "spark_partition_id() AS task")
        )
    assert [row[:-1] for row in partitioned_rows] == list(map(tuple, baseline_rows))
    assert max(Counter(row.task for row in partitioned_rows[:600]).values()) < 120
    assert_contiguous_slots(baseline_rows)


def test_manifest_matches_file_contents(spark, data_dir):
    texts = dict(
        read_corpus_table(spark, data_dir, "documents")
        .select("doc_id", "text")
        .collect()
    )
    rows = shard_manifest(spark, data_dir).collect()
    assert {row.doc_id: row.text_crc32 for row in rows} == {
        doc_id: zlib.crc32(text.encode()) for doc_id, text in texts.items()
    }
    assert len({(texts[row.doc_id], row.shard) for row in rows}) == len(
        set(texts.values())
    )
    assert_contiguous_slots(rows)
    shard_sizes = [
        sum(row.size for row in rows if row.shard == shard) for shard in range(40)
    ]
    assert max(shard_sizes) < 1.5 * min(shard_sizes)

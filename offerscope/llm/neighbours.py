"""Approximate nearest-neighbour search by inner product, using an LSH forest.

The index is built in tree groups (``groves`` in the config). Each group has a partitioning tree
(``trunk``): all vectors sorted by one hash. Spark sorts it and splits it into equal-sized cells, so
dense regions cannot overload a task. Each cell is searched with its own local trees. A query is
routed to the few cells per group most likely to contain its neighbours, since shuffling queries is
far cheaper than another copy of the index. Tree groups are added until recall on a sample of
queries, measured against brute force, reaches the target.

Near-duplicate vectors share a hash, which may span many cells. A query routed to one of those cells
is routed to all of them. A cell with many queries splits them into blocks, searched separately.
"""

from __future__ import annotations

import math
from collections.abc import Iterable
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    array_max,
    array_min,
    array_union,
    call_function,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    dense_rank,
    explode,
    first,
    flatten,
    get,
    greatest,
    least,
    lit,
    pmod,
    posexplode,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from offerscope.llm.batches import Batches, lengths_to_offsets, concat_ranges
from offerscope.llm.prefix_forest import (
    HASH_BITS,
    PrefixForest,
    generate_multiprobe_hashes,
    compute_hyperplane_margins,
    packed,
)
from offerscope.operators.joins import lookup_join, salted_join, shuffle_join
from offerscope.operators.ranking import top_per_key
from offerscope.operators.sequences import with_exclusive_prefix_sum
from offerscope.workspace import materialize, store

Searches = Iterable[tuple[np.ndarray, np.ndarray]]

# ``farness`` is the negated score, so hits sort nearest first, with ties broken by the smaller id.
_HIT_TYPE = pa.struct([("farness", pa.float64()), ("vec_id", pa.int64())])
_HITS_SCHEMA = pa.schema([("point", pa.int64()), ("hits", pa.list_(_HIT_TYPE))])
_INDEX_ENTRY_SCHEMA = pa.schema(
    dict.fromkeys(["point", "trunk", "string", "member"], pa.int64())
)
_RESULT_SCHEMA = "query_id long, rank int, vec_id long, score double"


@dataclass(frozen=True)
class ForestConfig:
    """Settings for building the index and evaluating its recall.

    ``probes`` is the maximum number of queries sampled to measure recall. It only affects the
    number of tree groups; every group indexes every vector. In each partitioning tree, a query
    tries both values of its ``doubtful_bits`` lowest-margin bits, chosen once from the hash prefix
    and once from the full hash.
    """

    cell_vectors: int = 8192
    trees_per_cell: int = 32
    candidates_per_tree: int = 32
    doubtful_bits: int = 3
    target_recall: float = 0.95
    probes: int = 256
    first_groves: int = 3
    max_groves: int = 1024
    seed: int = 0


class SearchResult(NamedTuple):
    """The neighbours, and the lowest recall measured for any vector dimension."""

    neighbours: DataFrame
    recall: float


DEFAULT_FOREST_CONFIG = ForestConfig()


def find_nearest_neighbours(
    vectors: DataFrame,
    is_query: Column,
    k: int,
    config: ForestConfig = DEFAULT_FOREST_CONFIG,
) -> SearchResult:
    """Find the top ``k`` other rows by inner product for each row matching ``is_query``.

    ``vectors`` has ``vec_id`` and ``embedding``; other columns are used only by ``is_query``. The
    result has ``query_id``, a 1-based ``rank``, ``vec_id`` and the exact ``score`` in double
    precision. Ties go to the smaller id, and a query with fewer than ``k`` candidates gets them all.

    A row is skipped if its id is null, or its vector is null, empty, zero or contains a null or
    non-finite value. Duplicate rows count once. Only vectors of the same dimension are compared,
    and empty input returns an empty result. Raises ``RuntimeError`` if the target recall is not
    reached with ``max_groves`` tree groups.
    """
    vector = col("embedding")
    # Spark orders NaN above all numbers, and searching for NaN yields null if an element is null.
    max_abs = greatest(array_max(vector), -array_min(vector))
    is_valid = (max_abs > 0) & (max_abs < math.inf) & ~array_contains(vector, math.nan)
    valid_rows = vectors.where(col("vec_id").isNotNull() & is_valid).select(
        col("vec_id").cast("long"),
        vector.alias("vector"),
        # A 128-bit digest, which is far cheaper to group and join on than the vector.
        struct(xxhash64(vector), xxhash64(lit(0), vector)).alias("digest"),
        coalesce(is_query, lit(False)).alias("asked"),
    )
    valid_rows = store(valid_rows, "vectors")
    points = _deduplicate_vectors(valid_rows, k)

    results, min_recall = [], 1.0
    dimension_stats = points.groupBy("length").agg(
        count("*"), F.max("asked").alias("asked")
    )
    for dimension, num_points, _ in dimension_stats.where("asked").collect():
        hits, recall = _search_index(
            points.where(col("length") == dimension), num_points, k, config
        )
        results.append(hits)
        min_recall = min(min_recall, recall)
    if not results:
        return SearchResult(
            vectors.sparkSession.createDataFrame([], _RESULT_SCHEMA), min_recall
        )

    query_points = points.where("asked").select("point", "digest")
    hits_by_vector = shuffle_join(
        query_points, reduce(DataFrame.union, results), ["point"]
    )
    non_self_hits = F.filter("hits", lambda hit: hit["vec_id"] != col("vec_id"))
    queries = valid_rows.where("asked").select("vec_id", "digest").distinct()
    neighbours = (
        salted_join(queries, hits_by_vector, ["digest"], "vec_id")
        .select(
            col("vec_id").alias("query_id"), posexplode(F.slice(non_self_hits, 1, k))
        )
        .select(
            "query_id",
            (col("pos") + 1).alias("rank"),
            "col.vec_id",
            (0.0 - col("col.farness")).alias("score"),
        )
    )
    return SearchResult(neighbours, min_recall)


def _deduplicate_vectors(vectors: DataFrame, k: int) -> DataFrame:
    """Deduplicate vectors, keeping the ``k + 1`` smallest ids of each, as only those can win ties."""
    ids = F.slice(sort_array(collect_set("vec_id")), 1, k + 1)
    # Spark also applies this limit before the shuffle, so heavily duplicated vectors cause no skew.
    duplicate_rank = dense_rank().over(
        Window.partitionBy("digest", "asked").orderBy("vec_id")
    )
    points = (
        vectors.withColumn("copy", duplicate_rank)
        .where(col("copy") <= k + 1)
        .groupBy("digest")
        .agg(
            ids.alias("ids"),
            F.max("asked").alias("asked"),
            first("vector").alias("vector"),
        )
        .withColumns({"point": xxhash64("ids", "digest"), "length": size("vector")})
    )
    return store(points, "points")


def _search_index(
    points: DataFrame, num_points: int, k: int, config: ForestConfig
) -> tuple[DataFrame, float]:
    """Return each query point's top ``k + 1`` hits, self-match included, and the measured recall."""
    sample = points.where("asked").orderBy("point").limit(config.probes).toArrow()
    query_ids = dict(
        zip(sample["point"].to_pylist(), (ids[0] for ids in sample["ids"].to_pylist()))
    )

    def collect_sample_pairs(hits: DataFrame) -> set[tuple[int, int]]:
        sample_hits = hits.where(col("point").isin(*query_ids)).select(
            "point", "hits.vec_id"
        )
        return {
            (point, vec_id)
            for point, ids in sample_hits.collect()
            for vec_id in [hit_id for hit_id in ids if hit_id != query_ids[point]][:k]
        }

    ground_truth = collect_sample_pairs(_brute_force_search(points, sample, k))
    results = []
    tree_groups = range(config.first_groves)
    while tree_groups:
        results.append(_search_tree_groups(points, num_points, tree_groups, k, config))
        results = [materialize(_merge_top_hits(reduce(DataFrame.union, results), k))]
        recall = (
            len(ground_truth & collect_sample_pairs(results[0])) / len(ground_truth)
            if ground_truth
            else 1.0
        )
        if recall >= config.target_recall:
            return results[0], recall
        # Tree groups miss independently, though the remaining neighbours are harder to find.
        growth_factor = math.log1p(-min(config.target_recall, 0.999)) / math.log1p(
            -max(recall, 0.05)
        )
        required_groups = math.ceil(tree_groups.stop * 1.2 * max(growth_factor, 1))
        tree_groups = range(tree_groups.stop, min(required_groups, config.max_groves))
    raise RuntimeError(
        f"{config.max_groves} groves reach a recall of only {recall:.3f}."
    )


def _search_tree_groups(
    points: DataFrame, num_points: int, tree_groups: range, k: int, config: ForestConfig
) -> DataFrame:
    def search_cell(key: tuple[pa.Scalar, ...], cell: pa.Table) -> pa.Table:
        index_rows, query_rows = (
            cell.filter(cell[role]) for role in ("member", "visitor")
        )
        if not len(query_rows):
            return _HITS_SCHEMA.empty_table()
        vectors, queries = (
            _to_matrix(rows["vector"].combine_chunks())
            for rows in (index_rows, query_rows)
        )
        forest = PrefixForest(
            vectors, config.trees_per_cell, [config.seed, key[0].as_py(), 1]
        )
        candidates = forest.candidates(queries, max(config.candidates_per_tree, k + 1))
        hits = _select_top_hits(
            vectors, index_rows["ids"].combine_chunks(), zip(queries, candidates), k
        )
        return pa.table([query_rows["point"], hits], schema=_HITS_SCHEMA)

    index_cells = col("homes")
    query_cells = col("visits")
    cell = col("cell")
    assignments = materialize(_assign_cells(points, num_points, tree_groups, k, config))
    cell_rows = (
        shuffle_join(points, assignments, ["point"])
        .withColumn("cell", explode(array_union(index_cells, query_cells)))
        .withColumns(
            {
                "member": array_contains(index_cells, cell),
                "visitor": array_contains(query_cells, cell),
            }
        )
        .select("cell", "member", "visitor", "point", "ids", "vector")
    )
    return (
        _split_cells_into_blocks(cell_rows, assignments, config.cell_vectors)
        .groupBy("cell", "block")
        .applyInArrow(search_cell, from_arrow_schema(_HITS_SCHEMA))
    )


def _split_cells_into_blocks(
    cell_rows: DataFrame, assignments: DataFrame, block_size: int
) -> DataFrame:
    """Split cells into blocks of about ``block_size`` queries, replicating index rows to each."""
    hot_cells = (
        assignments.select(explode("visits").alias("cell"))
        .groupBy("cell")
        .agg(ceil(count("*") / block_size).alias("blocks"))
        .where(col("blocks") > 1)
    )
    num_blocks = coalesce("blocks", lit(1))
    query_block = pmod("point", num_blocks)
    block_ids = when(col("member"), sequence(lit(0), num_blocks - 1)).otherwise(
        array(query_block)
    )
    return (
        lookup_join(cell_rows, hot_cells, ["cell"], "point", "left")
        .withColumn("block", explode(block_ids))
        .withColumn("visitor", col("visitor") & (col("block") == query_block))
        .drop("blocks")
    )


def _assign_cells(
    points: DataFrame, num_points: int, tree_groups: range, k: int, config: ForestConfig
) -> DataFrame:
    """Assign each point index cells (``homes``, one per tree group) and query cells (``visits``)."""
    num_cells = math.ceil(num_points / max(config.cell_vectors, 2 * (k + 1)))
    # Roughly this many bits determine the cell, except in dense regions, where any bit can.
    prefix_bits = num_cells.bit_length() + 1

    def build_entries(
        point_ids: np.ndarray, tree_index: int, hashes: np.ndarray, member: int
    ) -> pa.RecordBatch:
        columns = np.broadcast_arrays(point_ids[:, None], tree_index, hashes, member)
        return pa.record_batch(
            [column.ravel() for column in columns], schema=_INDEX_ENTRY_SCHEMA
        )

    def hash_points(batches: Batches) -> Batches:
        for batch in batches:
            point_ids = batch["point"].to_numpy()
            query_rows = np.flatnonzero(batch["asked"])
            vectors = _to_matrix(batch["vector"])
            for tree_index, tree_group in enumerate(tree_groups):
                margins = compute_hyperplane_margins(
                    vectors, 1, [config.seed, tree_group]
                )
                yield build_entries(
                    point_ids, tree_index, packed(margins > 0), member=1
                )
                for num_bits in (prefix_bits, HASH_BITS):
                    probe_hashes = generate_multiprobe_hashes(
                        margins[query_rows], num_bits, config.doubtful_bits
                    )
                    yield build_entries(
                        point_ids[query_rows], tree_index, probe_hashes[:, 0], member=0
                    )

    entries = points.mapInArrow(hash_points, from_arrow_schema(_INDEX_ENTRY_SCHEMA))
    order_by = ["trunk", "string", "point", "member"]
    ranked_entries = with_exclusive_prefix_sum(
        store(entries, "trunks"), order_by, "member", "before"
    )
    # Every partitioning tree contains all points, so a cell never spans two trees.
    rank = least("before", (col("trunk") + 1) * num_points - 1).cast("decimal(20)")
    cell = (
        call_function("div", rank * num_cells, lit(num_points))
        + tree_groups.start * num_cells
    )
    ranked_entries = ranked_entries.withColumn("cell", cell)
    spanned_cells = transform(
        "spans", lambda span: sequence(span["first"], span["last"])
    )
    return (
        lookup_join(
            ranked_entries,
            _compute_cell_spans(ranked_entries),
            ["cell"],
            spread_by="point",
        )
        .groupBy("point")
        .agg(
            collect_set(when(col("member") == 1, col("cell"))).alias("homes"),
            collect_set(when(col("member") == 0, col("span"))).alias("spans"),
        )
        .select(
            "point", "homes", array_distinct(flatten(spanned_cells)).alias("visits")
        )
    )


def _compute_cell_spans(entries: DataFrame) -> DataFrame:
    """Compute each cell's ``span``: the ``first`` and ``last`` cell with which it shares a hash."""
    hash_window = Window.partitionBy("trunk", "string")
    # Only a cell's minimum and maximum hashes can also appear in other cells.
    return (
        entries.groupBy("trunk", "cell")
        .agg(array(F.min("string"), F.max("string")).alias("ends"))
        .withColumn("string", explode("ends"))
        .withColumns(
            {
                "first": F.min("cell").over(hash_window),
                "last": F.max("cell").over(hash_window),
            }
        )
        .groupBy("cell")
        .agg(
            struct(F.min("first").alias("first"), F.max("last").alias("last")).alias(
                "span"
            )
        )
    )


def _brute_force_search(points: DataFrame, sample: pa.Table, k: int) -> DataFrame:
    """Compute the exact hits for a small sample of queries in a single scan of all points."""
    queries = _to_matrix(sample["vector"].combine_chunks())
    point_ids = sample["point"].to_numpy()

    def scan_partition(batches: Batches) -> Batches:
        for batch in batches:
            vectors = _to_matrix(batch["vector"])
            all_rows = np.arange(len(vectors))
            hits = _select_top_hits(
                vectors, batch["ids"], ((query, all_rows) for query in queries), k
            )
            yield pa.record_batch([point_ids, hits], schema=_HITS_SCHEMA)

    batch_hits = points.select("ids", "vector").mapInArrow(
        scan_partition, from_arrow_schema(_HITS_SCHEMA)
    )
    # Every batch returns hits for every query, so prune them before aggregating.
    hits = batch_hits.select("point", explode("hits").alias("hit"))
    top_hits = top_per_key(hits, ["point"], ["hit"], k + 1, "place")
    return _merge_top_hits(top_hits.select("point", array("hit").alias("hits")), k)


def _merge_top_hits(results: DataFrame, k: int) -> DataFrame:
    """Return each point's top ``k + 1`` distinct hits. Sorting makes duplicates adjacent."""
    sorted_hits = sort_array(flatten(collect_list("hits")))
    distinct_hits = F.filter("hits", lambda hit, i: ~hit.eqNullSafe(get("hits", i - 1)))
    merged = results.groupBy("point").agg(sorted_hits.alias("hits"))
    return merged.withColumn("hits", F.slice(distinct_hits, 1, k + 1))


def _select_top_hits(
    vectors: np.ndarray, ids: pa.ListArray, searches: Searches, k: int
) -> pa.ListArray:
    """Select the top ``k + 1`` ids by exact score from each query's candidate rows."""
    id_counts = ids.value_lengths().to_numpy()
    all_ids = ids.flatten().to_numpy()
    id_offsets = lengths_to_offsets(id_counts)[:-1]
    min_ids = all_ids[id_offsets]
    top_rows, top_neg_scores = [], []
    for query, rows in searches:
        candidates = vectors.take(rows, axis=0) if len(rows) < len(vectors) else vectors
        # Unlike a matrix product, einsum rounds the same at any row position, preserving ties.
        neg_scores = np.einsum("ij,j->i", candidates, -query)
        kth = min(k, len(rows) - 1)
        selected = np.flatnonzero(~(neg_scores > np.partition(neg_scores, kth)[kth]))
        if len(selected) > k + 1:
            selected = selected[
                np.lexsort([min_ids[rows[selected]], neg_scores[selected]])[: k + 1]
            ]
        top_rows.append(rows[selected])
        top_neg_scores.append(neg_scores[selected])

    rows = np.concatenate(top_rows)
    query_idx = (
        np.arange(len(top_rows))
        .repeat([len(matches) for matches in top_rows])
        .repeat(id_counts[rows])
    )
    neg_scores = np.concatenate(top_neg_scores).repeat(id_counts[rows])
    vec_ids = all_ids[concat_ranges(id_offsets[rows], id_counts[rows])]
    hit_counts = np.bincount(query_idx)
    limits = np.minimum(hit_counts, k + 1)
    top_idx = np.lexsort([vec_ids, neg_scores, query_idx])[
        concat_ranges(lengths_to_offsets(hit_counts)[:-1], limits)
    ]
    hits = pa.StructArray.from_arrays(
        [neg_scores[top_idx] + 0.0, vec_ids[top_idx]], type=_HIT_TYPE
    )
    return pa.ListArray.from_arrays(lengths_to_offsets(limits), hits)


def _to_matrix(vectors: pa.ListArray) -> np.ndarray:
    return vectors.flatten().to_numpy().astype(np.float64).reshape(len(vectors), -1)

"""Exact nearest-neighbour search for comparable offers with a published salary.

Offers are deduplicated into query profiles (department and skills), so each is searched once.
Within a department, query profiles and reference offers (those with a salary) are hash-partitioned
into blocks. Each pair of blocks forms a tile, where an inverted index counts shared skills. The
global top k is a subset of the per-tile top k results. Total work grows with the product of the two
sides, but tile size does not grow with the department.
"""

from __future__ import annotations

from collections import defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_intersect,
    array_union,
    ceil,
    col,
    count_if,
    desc,
    explode,
    lit,
    pmod,
    sequence,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)

from offerscope.functions.text import is_non_empty
from offerscope.operators.joins import lookup_join
from offerscope.operators.ranking import top_per_key
from offerscope.workspace import materialize

# Approximate number of rows per side of a tile. Does not affect results.
BLOCK_ROWS = 8192

_PROFILE_COLUMNS = ("department", "skills")
_TILE_KEYS = ("department", "seeker_block", "paid_block")
_MATCH_COLUMN_RENAMES = {"id": "match_id", "salary_median": "match_salary"}


def find_best_matches(offers: DataFrame, k: int = 5) -> DataFrame:
    """For each offer without a salary, return the ``k`` most similar with one in its department.

    ``similarity`` is the exact Jaccard index of the two skill lists. An offer gets ``k`` matches
    whenever at least ``k`` reference offers share a skill with it. Ties are broken by smallest id.
    """
    is_valid = col("id").isNotNull() & is_non_empty("department") & (size("skills") > 0)
    skills = sort_array(array_distinct("skills")).alias("skills")
    valid = materialize(
        offers.filter(is_valid).select("id", "department", "salary_median", skills)
    )
    queries = valid.filter(col("salary_median").isNull())

    pairs = candidates(
        queries.select(*_PROFILE_COLUMNS).distinct(),
        valid.dropna(subset="salary_median"),
        k,
    )
    intersection_size = size(array_intersect("skills", "match_skills"))
    similarity = intersection_size / size(array_union("skills", "match_skills"))
    scored = pairs.withColumn("similarity", similarity)
    top_k = top_per_key(
        scored, _PROFILE_COLUMNS, [desc("similarity"), "match_id"], k, "match_rank"
    )
    match_cols = ["match_rank", "match_id", "similarity", "match_salary"]
    matched = lookup_join(
        queries,
        top_k.select(*_PROFILE_COLUMNS, *match_cols),
        _PROFILE_COLUMNS,
        spread_by="id",
    )
    return matched.select("id", *match_cols)


def candidates(queries: DataFrame, references: DataFrame, k: int) -> DataFrame:
    """Return each query profile's top ``k`` reference offers from every block of its department."""
    match = struct(
        *(col(name).alias(alias) for name, alias in _MATCH_COLUMN_RENAMES.items())
    )
    # Offers with the same profile have the same similarity, so at most k per profile are needed.
    pruned = top_per_key(references, _PROFILE_COLUMNS, ["id"], k, "_n").select(
        *_PROFILE_COLUMNS, match.alias("match")
    )
    rows = materialize(
        pruned.unionByName(queries.select(*_PROFILE_COLUMNS), allowMissingColumns=True)
    )
    output_schema = rows.withColumn("match_skills", col("skills")).schema

    def search_tile(tile: pa.Table) -> pa.Table:
        return _top_k_in_tile(tile, k)

    # Tiles are small but CPU-heavy, so set the partition count to stop AQE coalescing them by size.
    n_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    matches = (
        _replicate_to_tiles(rows)
        .repartition(n_partitions, *_TILE_KEYS)
        .groupBy(*_TILE_KEYS)
        .applyInArrow(search_tile, output_schema)
    )
    return matches.select(*_PROFILE_COLUMNS, "match.*", "match_skills")


def _replicate_to_tiles(rows: DataFrame) -> DataFrame:
    """Hash each row to one block on its own side and replicate it to every block on the other."""
    side_filters = {
        "seeker_block": col("match").isNull(),
        "paid_block": col("match").isNotNull(),
    }
    block_counts = rows.groupBy("department").agg(
        *(
            ceil(count_if(condition) / BLOCK_ROWS).alias(f"{name}s")
            for name, condition in side_filters.items()
        )
    )

    def assign_blocks(name: str) -> Column:
        n_blocks = col(f"{name}s")
        hashed_block = array(pmod(xxhash64("skills", "match"), n_blocks))
        return explode(
            when(side_filters[name], hashed_block).otherwise(
                sequence(lit(0), n_blocks - 1)
            )
        )

    matchable_departments = block_counts.filter("seeker_blocks > 0 AND paid_blocks > 0")
    return (
        lookup_join(rows, matchable_departments, ["department"], spread_by="skills")
        .withColumn("seeker_block", assign_blocks("seeker_block"))
        .withColumn("paid_block", assign_blocks("paid_block"))
        .select(*_TILE_KEYS, "skills", "match")
    )


def _top_k_in_tile(tile: pa.Table, k: int) -> pa.Table:
    """Return the ``k`` most similar reference rows per query (null ``match``), ties by smallest id."""
    queries = tile.filter(tile["match"].is_null())
    references = tile.filter(tile["match"].is_valid()).sort_by("match")
    inverted_index = defaultdict(lambda: np.zeros(len(references), bool))
    reference_sizes = np.zeros(len(references), np.int32)
    for row_idx, skills in enumerate(references["skills"].to_pylist()):
        reference_sizes[row_idx] = len(skills)
        for skill in skills:
            inverted_index[skill][row_idx] = True

    query_indices, match_indices = [], []
    for row_idx, skills in enumerate(queries["skills"].to_pylist()):
        intersection_sizes = np.zeros_like(reference_sizes)
        for skill in inverted_index.keys() & skills:
            intersection_sizes += inverted_index[skill]
        similarity = intersection_sizes / (
            reference_sizes + len(skills) - intersection_sizes
        )
        threshold = np.partition(similarity, -k)[-k] if len(references) > k else 0
        candidate_indices = np.flatnonzero(
            (similarity >= threshold) & (intersection_sizes > 0)
        )
        top_indices = candidate_indices[
            np.argsort(-similarity[candidate_indices], kind="stable")[:k]
        ].tolist()
        query_indices += [row_idx] * len(top_indices)
        match_indices += top_indices

    matches = references.take(pa.array(match_indices, pa.int64()))
    return (
        queries.select(_PROFILE_COLUMNS)
        .take(pa.array(query_indices, pa.int64()))
        .append_column("match", matches["match"])
        .append_column("match_skills", matches["skills"])
    )

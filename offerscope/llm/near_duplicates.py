"""Near-duplicate document clustering using LSH banding of min-max hash signatures.

Documents that share a bucket are candidate pairs, and a pair becomes an edge only after it is
verified on the full shingle sets. Buckets are not capped, but their pairs are never materialized:

1. Identical shingle sets are deduplicated by digest.
2. Each document is compared with its leader, the smallest id in any of its buckets, and with the
   leader's other followers in a block of bounded size. Blocks overlap slightly, so a group of
   near-duplicates is resolved in linear work, regardless of its size or leader.
3. Buckets that still contain several groups are compared exhaustively, across groups only, in
   tiles of two bounded blocks.

A task emits only the edges that merge two groups, so it never emits more edges than documents.
"""

from __future__ import annotations

import hashlib
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_sort,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    floor,
    struct,
)

from offerscope.llm.batches import (
    Batches,
    lengths_to_offsets,
    limit_arrow_batch_size,
    concat_ranges,
    iter_slices,
)
from offerscope.llm.columns import text_or_empty
from offerscope.llm.minmax import MinMaxHasher
from offerscope.operators.components import connected_components
from offerscope.operators.joins import broadcast_if_small, salted_join, shuffle_join
from offerscope.operators.ranking import first_per_key
from offerscope.operators.sequences import with_exclusive_prefix_sum
from offerscope.workspace import materialize, store

DEFAULT_HASHER = MinMaxHasher()

BLOCK_BYTES = 4 << 20
# Overhead added to each text's size, which also bounds the number of documents in a block.
_BYTES_PER_DOCUMENT = 2048
_BLOCK_OVERLAP = 1 / 16


def near_duplicates(
    docs: DataFrame,
    hasher: MinMaxHasher = DEFAULT_HASHER,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return ``n_shingles``, ``component_id`` and ``kept`` for each (``doc_id``, ``text``) row.

    Documents share an edge if the Jaccard similarity of their shingle sets meets the hasher's
    threshold. ``component_id`` is the smallest id in the connected component, and that document is
    kept.

    Texts that are null or contain no words have no edges. Neither do rows with a null id, whose
    component is null; both kinds of row are kept. Long texts are not truncated. Rows with the same
    id are treated as one document and get the same result. Other columns are ignored, and empty
    input returns an empty result.
    """
    texts = _select_texts(docs)
    sketches = store(sketch(texts, hasher), "sketches")
    components = _find_duplicate_components(texts, sketches, hasher, block_bytes)
    component_id = coalesce("component_id", "doc_id")
    return shuffle_join(
        sketches.select("doc_id", "n_shingles"), components, ["doc_id"], "left"
    ).select(
        "doc_id",
        "n_shingles",
        component_id.alias("component_id"),
        component_id.eqNullSafe(col("doc_id")).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    hasher: MinMaxHasher = DEFAULT_HASHER,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return the rows that :func:`near_duplicates` keeps, with all their columns.

    Rows with the same id are deduplicated by keeping the one whose text sorts first.
    """
    texts = _select_texts(docs)
    sketches = store(sketch(texts, hasher), "sketches")
    components = _find_duplicate_components(texts, sketches, hasher, block_bytes)
    ids_to_drop = materialize(
        components.filter(col("doc_id") != col("component_id")).select("doc_id")
    )
    deduped = docs.join(broadcast_if_small(ids_to_drop), "doc_id", "left_anti")

    repeated_ids = materialize(
        sketches.groupBy("doc_id").count().filter(col("count") > 1)
    )
    if not repeated_ids.isEmpty():
        repeated_ids = broadcast_if_small(repeated_ids)
        versions = deduped.join(repeated_ids, "doc_id", "left_semi").select(
            struct("*").alias("row")
        )
        first_versions = first_per_key(
            versions, ["row.doc_id"], [col("row.text").asc_nulls_last()]
        )
        deduped = deduped.join(repeated_ids, "doc_id", "left_anti").union(
            first_versions.select("row.*")
        )
    return deduped.to(docs.schema.toNullable())


def _select_texts(docs: DataFrame) -> DataFrame:
    return docs.select(col("doc_id").cast("long"), text_or_empty().alias("text"))


def sketch(texts: DataFrame, hasher: MinMaxHasher) -> DataFrame:
    """Replace ``text`` with ``bytes``, ``n_shingles``, a shingle-set ``digest`` and ``buckets``."""
    limit_arrow_batch_size(texts.sparkSession)
    sketch_fields = {
        "bytes": "long",
        "n_shingles": "long",
        "digest": "binary",
        "buckets": "array<long>",
    }

    def sketch_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        shingle_sets = hasher.shingle_sets(batch["text"])
        sizes = np.array([len(shingles) for shingles in shingle_sets], np.int64)
        buckets = hasher.buckets(
            [shingles for shingles in shingle_sets if len(shingles)]
        )
        columns = [
            pc.binary_length(batch["text"]).cast(pa.int64()),
            pa.array(sizes),
            pa.array(
                [
                    hashlib.blake2b(shingles, digest_size=16).digest()
                    for shingles in shingle_sets
                ]
            ),
            pa.ListArray.from_arrays(
                lengths_to_offsets(hasher.bands * (sizes > 0)), buckets.ravel()
            ),
        ]
        passthrough = batch.drop_columns("text")
        return pa.record_batch(
            [*passthrough.columns, *columns],
            [*passthrough.schema.names, *sketch_fields],
        )

    def sketch_partition(batches: Batches) -> Batches:
        return (
            sketch_batch(batch[chunk])
            for batch in batches
            for chunk in iter_slices(batch["text"])
        )

    fields = [*texts.drop("text").dtypes, *sketch_fields.items()]
    return texts.mapInArrow(
        sketch_partition, ", ".join(f"{name} {dtype}" for name, dtype in fields)
    )


def _find_duplicate_components(
    texts: DataFrame, sketches: DataFrame, hasher: MinMaxHasher, block_bytes: int
) -> DataFrame:
    """Return ``doc_id`` and ``component_id`` for every document with at least one edge."""
    sketches = sketches.filter((col("n_shingles") > 0) & col("doc_id").isNotNull())
    canonical_docs = materialize(
        sketches.groupBy("digest").agg(
            F.min("doc_id").alias("doc_id"),
            count("*").alias("copies"),
            (F.max("bytes") + _BYTES_PER_DOCUMENT).alias("weight"),
        )
    )
    duplicated = canonical_docs.filter(col("copies") > 1).select(
        "digest", col("doc_id").alias("other")
    )
    exact_edges = salted_join(
        sketches.select("digest", "doc_id"), duplicated, ["digest"], "doc_id"
    )

    deduped = shuffle_join(sketches, canonical_docs, ["digest", "doc_id"], "left_semi")
    members = _drop_singleton_buckets(
        deduped.select(explode("buckets").alias("bucket"), "doc_id")
    )
    candidates = materialize(
        shuffle_join(
            canonical_docs, members.select("doc_id").distinct(), ["doc_id"], "left_semi"
        )
        .groupBy("doc_id")
        .agg(F.sum("weight").alias("weight"))
    )
    texts = store(
        texts.join(broadcast_if_small(candidates), "doc_id", "left_semi"), "candidates"
    )

    leader_edges = _confirm(
        _assign_leader_blocks(members, candidates, block_bytes), texts, hasher
    )
    initial_groups = materialize(
        connected_components(leader_edges).toDF("doc_id", "group")
    )
    tile_edges = _confirm(
        _assign_cross_group_tiles(members, candidates, initial_groups, block_bytes),
        texts,
        hasher,
    )

    edges = (
        exact_edges.drop("digest").union(initial_groups).union(materialize(tile_edges))
    )
    groups = materialize(connected_components(edges).toDF("doc_id", "group"))
    component_ids = groups.groupBy("group").agg(F.min("doc_id").alias("component_id"))
    return salted_join(groups, component_ids, ["group"], "doc_id").drop("group")


def _drop_singleton_buckets(members: DataFrame) -> DataFrame:
    """Drop single-row buckets, which account for most rows, in one evenly partitioned shuffle."""

    def drop_singletons(batches: Batches) -> Batches:
        for batch in batches:
            buckets = batch["bucket"].to_numpy()
            # Keep the first and last rows, because their buckets may span a batch boundary.
            same_bucket = np.concatenate([[True], buckets[1:] == buckets[:-1], [True]])
            yield batch.filter(same_bucket[1:] | same_bucket[:-1])

    sorted_members = members.repartitionByRange(
        "bucket", "doc_id"
    ).sortWithinPartitions("bucket")
    return store(sorted_members.mapInArrow(drop_singletons, members.schema), "buckets")


def _assign_leader_blocks(
    members: DataFrame, weights: DataFrame, block_bytes: int
) -> DataFrame:
    """Assign each leader's followers to consecutive blocks, and replicate the leader to each."""
    leaders = members.groupBy("bucket").agg(F.min("doc_id").alias("leader"))
    followers = (
        salted_join(members, leaders, ["bucket"], "doc_id")
        .filter(col("leader") < col("doc_id"))
        .groupBy("doc_id")
        .agg(F.min("leader").alias("leader"))
    )
    block_ids = array(floor("start"), floor(col("end") + _BLOCK_OVERLAP))
    return (
        _with_block_offsets(followers, ["leader", "doc_id"], weights, block_bytes)
        .withColumn("block", explode(array_distinct(block_ids)))
        .select("block", explode(array("doc_id", "leader")).alias("doc_id"))
        .withColumn("group", col("doc_id"))
    )


def _assign_cross_group_tiles(
    members: DataFrame, weights: DataFrame, groups: DataFrame, block_bytes: int
) -> DataFrame:
    """Assign each document to one tile per block holding a candidate match from another group."""
    labelled = store(
        shuffle_join(members, groups, ["doc_id"], "left").withColumn(
            "group", coalesce("group", "doc_id")
        ),
        "labelled-buckets",
    )
    group_bounds = F.min("group").alias("low"), F.max("group").alias("high")
    mixed_buckets = (
        labelled.groupBy("bucket").agg(*group_bounds).filter(col("low") < col("high"))
    )
    unresolved = store(
        salted_join(labelled, mixed_buckets, ["bucket"], "doc_id"), "unsettled-buckets"
    )

    # This sort order keeps each group contiguous, directly followed by its unmerged candidates.
    sort_keys = unresolved.groupBy("doc_id", "group").agg(F.min("low").alias("nearest"))
    blocks = _with_block_offsets(
        sort_keys, ["nearest", "group", "doc_id"], weights, block_bytes
    ).select("doc_id", "group", floor("start").alias("block"))
    assignments = shuffle_join(
        unresolved.select("bucket", "doc_id"), blocks, ["doc_id"]
    )
    assignments = store(assignments, "placed-buckets")
    bucket_blocks = assignments.groupBy(
        "bucket", col("block").alias("other_block")
    ).agg(*group_bounds)
    tile = array_sort(array("block", "other_block"))
    return (
        salted_join(assignments, bucket_blocks, ["bucket"], "doc_id")
        .filter((col("low") != col("group")) | (col("high") != col("group")))
        .select(tile.alias("block"), "doc_id", "group")
    )


def _with_block_offsets(
    rows: DataFrame, order_by: list[str], weights: DataFrame, size: int
) -> DataFrame:
    """Add each document's cumulative ``start`` and ``end`` offsets, in units of blocks."""
    weighted = materialize(shuffle_join(rows, weights, ["doc_id"]))
    byte_offset = col("before")
    return with_exclusive_prefix_sum(
        weighted, order_by, "weight", "before"
    ).withColumns(
        {"start": byte_offset / size, "end": (byte_offset + col("weight")) / size}
    )


def _confirm(seats: DataFrame, texts: DataFrame, hasher: MinMaxHasher) -> DataFrame:
    """Verify the candidates in each ``block`` of ``seats``, and return edges as pairs of groups."""

    def find_block_edges(block: pa.Table) -> pa.Table:
        block_texts = block["text"].combine_chunks()
        shingle_sets = [
            s
            for chunk in iter_slices(block_texts)
            for s in hasher.shingle_sets(block_texts[chunk])
        ]
        non_empty_rows = np.flatnonzero([len(s) for s in shingle_sets])
        old_groups = block["group"].to_numpy()[non_empty_rows]
        new_groups = merge_similar_groups(
            [shingle_sets[row] for row in non_empty_rows], old_groups, hasher
        )
        edges = np.unique([old_groups, new_groups], axis=1)
        return pa.table(list(edges[:, edges[0] != edges[1]]), ["group", "other"])

    blocks_by_doc = seats.groupBy("doc_id", "group").agg(
        collect_set("block").alias("blocks")
    )
    return (
        shuffle_join(texts, blocks_by_doc, ["doc_id"])
        .select(explode("blocks").alias("block"), "group", "text")
        .groupBy("block")
        .applyInArrow(find_block_edges, "group long, other long")
    )


def merge_similar_groups(
    shingle_sets: list[np.ndarray], groups: np.ndarray, hasher: MinMaxHasher
) -> np.ndarray:
    """Merge the groups of any two sets that share a bucket and meet the Jaccard threshold."""
    groups = groups.copy()
    buckets = hasher.buckets(shingle_sets)
    sizes = np.array([len(shingles) for shingles in shingle_sets], np.int64)
    offsets = lengths_to_offsets(sizes)
    vocabulary, codes = np.unique(np.concatenate(shingle_sets), return_inverse=True)
    in_current_set = np.zeros(len(vocabulary), np.int32)
    threshold = Fraction(str(hasher.threshold))

    def meets_threshold(intersection: np.ndarray, union: np.ndarray) -> np.ndarray:
        return intersection * threshold.denominator >= union * threshold.numerator

    def filter_similar(row: int, candidates: np.ndarray) -> np.ndarray:
        hits = in_current_set[
            codes[concat_ranges(offsets[candidates], sizes[candidates])]
        ]
        intersection = np.add.reduceat(hits, lengths_to_offsets(sizes[candidates])[:-1])
        return candidates[
            meets_threshold(intersection, sizes[row] + sizes[candidates] - intersection)
        ]

    for row, size in enumerate(sizes):
        passes_size_filter = meets_threshold(
            np.minimum(sizes[:row], size), np.maximum(sizes[:row], size)
        )
        candidates = np.flatnonzero(passes_size_filter & (groups[:row] != groups[row]))
        shared_bands = (buckets[candidates] == buckets[row]).sum(axis=1)
        candidates = candidates[
            np.argsort(-shared_bands, kind="stable")[: np.count_nonzero(shared_bands)]
        ]
        current_codes = codes[offsets[row] : offsets[row + 1]]
        in_current_set[current_codes] = 1
        # Check the likeliest candidates first: one match prunes all others from the same group.
        batch_size = 1
        while len(candidates):
            if len(matches := filter_similar(row, candidates[:batch_size])):
                matched_groups = groups[[row, *matches]]
                groups[np.isin(groups, matched_groups)] = matched_groups.min()
            candidates = candidates[batch_size:]
            candidates, batch_size = (
                candidates[groups[candidates] != groups[row]],
                batch_size * 8,
            )
        in_current_set[current_codes] = 0
    return groups

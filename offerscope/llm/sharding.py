"""Size-balanced sharding that keeps groups intact, using minimax contiguous partitioning.

Groups are sorted by key. Binary search finds the minimum capacity at which a greedy pass fits all
groups into the shards, and that capacity determines the shard boundaries.

The search uses key range aggregates instead of collecting every group, and Spark refines only the
ranges near candidate boundaries. Treating every multi-group range as splittable at any point gives
a lower bound; a partition along range boundaries that achieves this bound is exactly optimal.
The input rows are read twice and shuffled once.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from itertools import accumulate, pairwise
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    count,
    expr,
    get,
    lit,
    octet_length,
    row_number,
    shiftright,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from offerscope.llm.columns import nested_literal, text_or_empty
from offerscope.operators.joins import broadcast_if_small
from offerscope.operators.sizes import partition_bytes
from offerscope.workspace import materialize

ROW_OVERHEAD_BYTES = 16

# Keys in a range share a high-bit prefix; each split extends the prefix by six bits.
_INITIAL_SHIFT_BITS = 54
_BITS_PER_SPLIT = 6
# Approximate limit on the new ranges collected per pass on each side of a shard boundary.
_RANGES_PER_SIDE = 48
_SALT_BITS = 31


class KeyRange(NamedTuple):
    """Total size and row count of the groups with keys from ``first`` to ``last``, inclusive."""

    first: int
    last: int
    size: int
    rows: int

    @property
    def divisible(self) -> bool:
        return self.first < self.last


def shard_documents(docs: DataFrame, num_shards: int) -> DataFrame:
    """Shard by the UTF-8 size of ``text`` plus a fixed overhead, co-locating identical texts.

    Null text is treated as empty. See :func:`assign_shards` for the output columns.
    """
    size = octet_length(text_or_empty()) + ROW_OVERHEAD_BYTES
    return assign_shards(
        docs, num_shards, xxhash64(text_or_empty()), size, col("doc_id")
    )


def assign_shards(
    rows: DataFrame, num_shards: int, group_key: Column, size: Column, row_id: Column
) -> DataFrame:
    """Add ``size``, ``shard`` and ``slot`` (the zero-based row index within the shard).

    Rows with the same integer ``group_key`` share a shard, and shards cover contiguous key ranges
    in order. The largest shard is minimized under these constraints. A group that exceeds the
    capacity, such as one very long text, gets its own shard. Shards are empty only if there are
    fewer groups than shards.

    Slots are ordered by a hash of ``row_id``, which randomizes row order within a shard and spreads
    a hot key across tasks. Duplicate rows get consecutive slots. A null group key or size is
    treated as 0. Other columns are preserved unless an output column has the same name. Empty
    input returns an empty result.
    """
    if num_shards < 1:
        raise ValueError("There must be at least one shard.")
    keyed = rows.select(
        struct("*").alias("row"),
        zeroifnull(group_key).cast("long").alias("key"),
        zeroifnull(size).cast("long").alias("size"),
        xxhash64(row_id).alias("draw"),
    )
    sizes = materialize(keyed.drop("row"))
    plan = plan_shards(sizes, num_shards) or [KeyRange(first=0, last=0, size=0, rows=0)]

    # Split each shard into task-sized partitions for row numbering and the later write.
    target_bytes = partition_bytes(rows.sparkSession)
    partition_counts = [1 + shard.size // target_bytes for shard in plan]
    preceding_window = (
        Window.partitionBy("shard")
        .orderBy("part")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    slot_offsets = materialize(
        _with_shard_and_part(sizes, plan, partition_counts)
        .groupBy("shard", "part")
        .count()
        .select(
            "part",
            zeroifnull(F.sum("count").over(preceding_window)).alias("first_slot"),
        )
    )
    partition_window = Window.partitionBy("shard", "part").orderBy("draw", "key")
    sharded_df = (
        _with_shard_and_part(keyed, plan, partition_counts)
        .repartitionById(sum(partition_counts), "part")
        .join(broadcast_if_small(slot_offsets), "part")
        .withColumn("slot", col("first_slot") + row_number().over(partition_window) - 1)
    )
    added_cols = ("size", "shard", "slot")
    passthrough_cols = (
        col("row")[name].alias(name) for name in rows.drop(*added_cols).columns
    )
    return sharded_df.select(*passthrough_cols, *added_cols)


def write_shards(sharded_df: DataFrame, path: str) -> DataFrame:
    """Write Parquet partitioned by ``shard`` to a new ``path``, and return the data read back."""
    sharded_df.write.partitionBy("shard").parquet(path, compression="zstd")
    return sharded_df.sparkSession.read.schema(sharded_df.schema).parquet(path)


def plan_shards(sizes: DataFrame, num_shards: int) -> list[KeyRange]:
    """Compute the key range of each non-empty shard from the ``key`` and ``size`` columns."""
    ranges = sorted(_totals(sizes, lit(_INITIAL_SHIFT_BITS)))
    while ranges:
        offsets = [0, *accumulate(r.size for r in ranges)]
        splittable = [r.divisible for r in ranges]
        capacity = _find_min_capacity(offsets, splittable, num_shards)
        # A range at or above capacity may contain an oversized group that needs its own shard.
        ranges_to_split = {r for r in ranges if r.divisible and r.size >= capacity}
        if not ranges_to_split and _is_feasible_capacity(
            offsets, [False] * len(ranges), capacity, num_shards
        ):
            return _partition_ranges(ranges, capacity, num_shards)
        for boundary in _iter_greedy_boundaries(
            offsets, splittable, capacity, num_shards
        ):
            ranges_to_split.update(
                _find_adjacent_splittable_ranges(ranges, bisect_left(offsets, boundary))
            )
        ranges = sorted(
            [*set(ranges) - ranges_to_split, *_split_ranges(sizes, ranges_to_split)]
        )
    return []


def _find_min_capacity(
    offsets: Sequence[int], splittable: Sequence[bool], num_shards: int
) -> int:
    candidates = range(1, offsets[-1] + 2)
    return candidates[
        bisect_left(
            candidates,
            True,
            key=lambda size: _is_feasible_capacity(
                offsets, splittable, size, num_shards
            ),
        )
    ]


def _is_feasible_capacity(
    offsets: Sequence[int], splittable: Sequence[bool], capacity: int, num_shards: int
) -> bool:
    return offsets[-1] in _iter_greedy_boundaries(
        offsets, splittable, capacity, num_shards
    )


def _iter_greedy_boundaries(
    offsets: Sequence[int], splittable: Sequence[bool], capacity: int, num_shards: int
) -> Iterator[int]:
    """Yield the cumulative size at the end of each shard when shards are filled greedily."""
    boundary = 0
    for _ in range(num_shards):
        limit = min(boundary + capacity, offsets[-1])
        index = bisect_right(offsets, limit) - 1
        if offsets[index] == limit or splittable[index]:
            boundary = limit
        else:
            boundary = (
                offsets[index] if offsets[index] > boundary else offsets[index + 1]
            )
        yield boundary


def _find_adjacent_splittable_ranges(
    ranges: Sequence[KeyRange], place: int
) -> Iterator[KeyRange]:
    """Yield splittable ranges on both sides of a boundary, since splitting them will shift it."""
    for indices in (range(place - 1, -1, -1), range(place, len(ranges))):
        budget = _RANGES_PER_SIDE
        for key_range in (ranges[index] for index in indices):
            if budget <= 0:
                break
            if key_range.divisible:
                budget -= key_range.rows
                yield key_range


def _partition_ranges(
    ranges: Sequence[KeyRange], capacity: int, num_shards: int
) -> list[KeyRange]:
    """Partition ranges at a feasible capacity, spreading the slack a greedy pass leaves at the end."""
    offsets = [0, *accumulate(min(r.size, capacity) for r in ranges)]
    num_shards = min(num_shards, len(ranges))
    # min_starts[n] is the lowest range index at which the last n shards can start.
    min_starts = [len(ranges)]
    for _ in range(num_shards):
        min_starts.append(bisect_left(offsets, offsets[min_starts[-1]] - capacity))

    boundaries = [0]
    for remaining_shards in reversed(range(num_shards)):
        assigned_size = offsets[boundaries[-1]]
        max_end = min(
            bisect_right(offsets, assigned_size + capacity) - 1,
            len(ranges) - remaining_shards,
        )
        target_offset = assigned_size + (offsets[-1] - assigned_size) / (
            remaining_shards + 1
        )
        candidates = range(
            max(boundaries[-1] + 1, min_starts[remaining_shards]), max_end + 1
        )
        boundaries.append(
            min((abs(offsets[i] - target_offset), i) for i in candidates)[1]
        )
    shards = (ranges[start:end] for start, end in pairwise(boundaries))
    return [
        KeyRange(
            shard[0].first,
            shard[-1].last,
            sum(r.size for r in shard),
            sum(r.rows for r in shard),
        )
        for shard in shards
    ]


def _split_ranges(sizes: DataFrame, ranges: Iterable[KeyRange]) -> list[KeyRange]:
    prefixes_by_shift = defaultdict(list)
    for key_range in ranges:
        suffix_bits = (key_range.first ^ key_range.last).bit_length()
        shift = -(-suffix_bits // _BITS_PER_SPLIT) * _BITS_PER_SPLIT
        prefixes_by_shift[shift].append(f"{key_range.first >> shift}L")
    shift_exprs = (
        when(
            expr(f"shiftright(key, {shift}) IN ({','.join(prefixes)})"),
            shift - _BITS_PER_SPLIT,
        )
        for shift, prefixes in prefixes_by_shift.items()
    )
    return _totals(sizes, coalesce(*shift_exprs))


def _totals(sizes: DataFrame, free_bits: Column) -> list[KeyRange]:
    totals = (
        sizes.withColumn("free", free_bits)
        .filter(col("free").isNotNull())
        .groupBy("free", expr("shiftright(key, free)"))
        .agg(
            struct(F.min("key"), F.max("key"), F.sum("size"), count("*")).alias("range")
        )
    )
    return [KeyRange(*row["range"]) for row in totals.select("range").collect()]


def _with_shard_and_part(
    keyed: DataFrame, plan: Sequence[KeyRange], partition_counts: list[int]
) -> DataFrame:
    """Add ``shard`` by binary search on ``key``, and ``part`` by equal-width bucketing of ``draw``."""
    first_keys = nested_literal([shard.first for shard in plan], "array<long>")
    strides = lit([1 << bit for bit in reversed(range(len(plan).bit_length()))])

    def advance(shard: Column, stride: Column) -> Column:
        can_advance = get(first_keys, shard + stride) <= col("key")
        return when(can_advance, shard + stride).otherwise(shard)

    first_partition = get(
        nested_literal([0, *accumulate(partition_counts)], "array<int>"), col("shard")
    )
    num_partitions = get(nested_literal(partition_counts, "array<int>"), col("shard"))
    salt = shiftright("draw", 64 - _SALT_BITS) + (1 << _SALT_BITS - 1)
    return keyed.withColumn("shard", aggregate(strides, lit(0), advance)).withColumn(
        "part",
        first_partition + shiftright(salt * num_partitions, _SALT_BITS).cast("int"),
    )

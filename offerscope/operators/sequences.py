"""Skew-resistant row numbers, running sums and per-key lag/lead.

A window partitioned by key alone would send a hot key to a single task. Instead, the table is
range-partitioned into evenly sized chunks, windows are evaluated within each chunk, and results
are corrected across chunk boundaries using each chunk's first and last rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    broadcast,
    coalesce,
    col,
    explode,
    lag,
    lead,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
    zeroifnull,
)

from offerscope.workspace import materialize

CHUNK_COLUMN = "_chunk"

# monotonically_increasing_id() stores the row index within a partition in its lower 33 bits.
_ROW_IDS_PER_PARTITION = 1 << 33


def split_into_range_chunks(
    df: DataFrame, key: str, order_by: Sequence[str]
) -> DataFrame:
    """Range-partition by (``key``, ``order_by``) and add a chunk id for :func:`with_neighbours`."""
    return df.repartitionByRange(key, *order_by).withColumn(
        CHUNK_COLUMN, spark_partition_id()
    )


def with_neighbours(
    chunked_df: DataFrame, key: str, order_by: Sequence[str], value_cols: Sequence[str]
) -> DataFrame:
    """Add each row's 1-based ``position`` in its key and its ``previous`` and ``following`` rows.

    The neighbours are structs of ``value_cols``, or null where the key has no such row. The key
    must not be null, and ``order_by`` must be unique within it. ``chunked_df`` must come from
    :func:`split_into_range_chunks`, and may have been filtered since.
    """
    row_struct = struct(*value_cols)
    chunk_window = Window.partitionBy(CHUNK_COLUMN, key).orderBy(*order_by)
    partial_df = materialize(
        chunked_df.withColumns(
            {
                "position": F.row_number().over(chunk_window).cast("long"),
                "previous": lag(row_struct).over(chunk_window),
                "following": lead(row_struct).over(chunk_window),
            }
        )
    )
    # Safe to broadcast: at most two rows per chunk, regardless of data size.
    boundaries = broadcast(
        _get_chunk_boundaries(partial_df.withColumn("row", row_struct), key)
    )
    return (
        partial_df.join(boundaries, [CHUNK_COLUMN, key], "left")
        .withColumns(
            {
                "position": col("position") + zeroifnull("_rows_before"),
                "previous": coalesce("previous", "_row_before"),
                "following": coalesce("following", "_row_after"),
            }
        )
        .drop("_rows_before", "_row_before", "_row_after")
    )


def with_row_number(
    df: DataFrame, order_by: Sequence[str], output_col: str
) -> DataFrame:
    """Add a global 1-based row number as ``output_col``. ``order_by`` must be unique."""
    chunked_df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    row_number = monotonically_increasing_id() % _ROW_IDS_PER_PARTITION + 1
    partial_df = materialize(
        chunked_df.withColumns(
            {CHUNK_COLUMN: spark_partition_id(), output_col: row_number}
        )
    )
    return _add_chunk_offsets(partial_df, lit(1), output_col)


def with_exclusive_prefix_sum(
    df: DataFrame, order_by: Sequence[str], value_col: str, output_col: str
) -> DataFrame:
    """Sum ``value_col`` over all preceding rows into ``output_col``. ``order_by`` must be unique."""
    chunked_df = df.repartitionByRange(*order_by).withColumn(
        CHUNK_COLUMN, spark_partition_id()
    )
    preceding_rows = (
        Window.partitionBy(CHUNK_COLUMN)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    partial_df = materialize(
        chunked_df.withColumn(
            output_col, zeroifnull(F.sum(value_col).over(preceding_rows))
        )
    )
    return _add_chunk_offsets(partial_df, col(value_col), output_col)


def _add_chunk_offsets(
    partial_df: DataFrame, amount: Column, output_col: str
) -> DataFrame:
    """Convert per-chunk running sums into a global running sum."""
    preceding_chunks = Window.orderBy(CHUNK_COLUMN).rowsBetween(
        Window.unboundedPreceding, -1
    )
    # One row per chunk, regardless of data size.
    offsets = (
        partial_df.groupBy(CHUNK_COLUMN)
        .agg(F.sum(amount).alias("_amount"))
        .select(
            CHUNK_COLUMN,
            zeroifnull(F.sum("_amount").over(preceding_chunks)).alias("_offset"),
        )
    )
    joined = partial_df.join(broadcast(offsets), CHUNK_COLUMN)
    return joined.withColumn(output_col, col(output_col) + col("_offset")).drop(
        CHUNK_COLUMN, "_offset"
    )


def _get_chunk_boundaries(partial_df: DataFrame, key: str) -> DataFrame:
    """Return the row offset and cross-chunk neighbours for each chunk's first and last key.

    Only these keys can span multiple chunks.
    """
    sortable_row = struct(key, "position", "row")
    boundary_keys = (
        partial_df.groupBy(CHUNK_COLUMN)
        .agg(F.min(sortable_row).alias("head"), F.max(sortable_row).alias("tail"))
        .withColumn(key, explode(array_distinct(array(f"head.{key}", f"tail.{key}"))))
    )
    key_window = Window.partitionBy(key).orderBy(CHUNK_COLUMN)
    preceding_chunks = key_window.rowsBetween(Window.unboundedPreceding, -1)
    return boundary_keys.select(
        CHUNK_COLUMN,
        key,
        F.sum("tail.position").over(preceding_chunks).alias("_rows_before"),
        lag("tail.row").over(key_window).alias("_row_before"),
        lead("head.row").over(key_window).alias("_row_after"),
    )

"""Skew-resistant joins: broadcast when a size check allows it, salted otherwise."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, lit, pmod, xxhash64

from offerscope.operators.sizes import fits_broadcast
from offerscope.workspace import materialize

NUM_SALT_BUCKETS = 1024


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint if the measured size allows it, otherwise a sort-merge join hint."""
    return broadcast(df) if fits_broadcast(df) else df.hint("merge")


def shuffle_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Force a sort-merge join so that neither side is broadcast.

    Spark's size estimates ignore ``explode``, so without the hint it may broadcast a side that is
    a thousand times larger than estimated.
    """
    return left.join(right.hint("merge"), list(keys), how)


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Join on ``keys`` with null-safe equality, keeping only the left side's key columns."""
    aliases = {key: f"_right_{key}" for key in keys}
    condition = reduce(
        and_, (col(key).eqNullSafe(col(alias)) for key, alias in aliases.items())
    )
    return left.join(right.withColumnsRenamed(aliases), condition, how).drop(
        *aliases.values()
    )


def lookup_join(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    spread_by: str,
    how: str = "inner",
) -> DataFrame:
    """Join ``df``, whose join keys may be skewed, to a lookup table with few rows per key.

    Broadcasts the lookup if its measured size allows it, and falls back to :func:`salted_join`.
    """
    lookup = materialize(lookup)
    if fits_broadcast(lookup):
        return df.join(broadcast(lookup), list(keys), how)
    return salted_join(df, lookup, keys, spread_by, how)


def salted_join(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    spread_by: str,
    how: str = "inner",
) -> DataFrame:
    """Join ``df``, whose join keys may be skewed, to a lookup table that grows with it.

    Each key is salted into up to ``NUM_SALT_BUCKETS`` buckets by the hash of ``spread_by``. Lookup
    rows are replicated only for the salts that their key actually uses, so rare keys add no
    overhead. This requires a second scan of the keys of ``df``.
    """
    salted_df = df.withColumn("_salt", pmod(xxhash64(spread_by), lit(NUM_SALT_BUCKETS)))
    salted_lookup = shuffle_join(
        salted_df.select(*keys, "_salt").distinct(), lookup, keys
    )
    return shuffle_join(salted_df, salted_lookup, [*keys, "_salt"], how).drop("_salt")

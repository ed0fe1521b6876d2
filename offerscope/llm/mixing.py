"""Mix sources by weight, matching each token budget as closely as document lengths allow.

Each source is repeated for as many full epochs as its target allows. Filling the remaining budget
is a subset-sum problem over its documents. Only their lengths matter, so it is solved on the length
histogram, which stays small regardless of the document count. A seeded hash then determines which
documents of each length are sampled.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    coalesce,
    col,
    concat,
    count,
    get,
    inline,
    isnull,
    least,
    lit,
    regexp_count,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from offerscope.llm.columns import WORD_PATTERN, text_or_empty
from offerscope.operators.joins import lookup_join, shuffle_join
from offerscope.operators.sequences import with_row_number
from offerscope.workspace import materialize

MAX_REPEATS = 3

# Initial and maximum number of budget tokens reserved for the knapsack solver.
_INITIAL_RESERVE = 1 << 14
_MAX_RESERVE = 1 << 22

_STRATUM_KEYS = ["origin", "size"]


def word_count() -> Column:
    """Return the number of words in ``text``, or 0 if it is null."""
    return regexp_count(text_or_empty(), lit(WORD_PATTERN))


def assign_cyclic_weights(docs: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Assign each ``source`` a ``weight`` round-robin, in code point order with nulls last."""
    sources = materialize(
        docs.select(isnull("source").alias("missing"), "source").distinct()
    )
    weight_index = ((col("place") - 1) % len(cycle)).cast("int")
    return with_row_number(sources, ["missing", "source"], "place").select(
        "source",
        get(lit([float(weight) for weight in cycle]), weight_index).alias("weight"),
    )


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    size: Column | None = None,
    share: float = 1.0,
    max_repeats: int = MAX_REPEATS,
    seed: int = 0,
) -> DataFrame:
    """Add ``size``, ``source_size``, the source's ``target`` and each row's number of ``copies``.

    ``docs`` must have ``doc_id`` and ``source``; ``size`` is a row's token count, by default its
    word count. ``weights`` must have ``source`` and ``weight``. The total budget is ``share`` of
    all tokens, allocated to sources by weight. Each target is capped at ``max_repeats`` times the
    source size, and the excess is redistributed to the other sources.

    A null source is treated as its own source, and a source without a weight gets no budget. Null
    or empty text has size 0 and is never sampled. Texts are never truncated, so a source with few
    or very long documents may not meet its target exactly. Duplicate rows are all counted but share
    a sampling hash, so they are included or excluded together. Other columns pass through unless an
    output column overwrites them. Empty input returns an empty DataFrame.
    """
    plan_cols = ("size", "source_size", "target", "copies")
    plan = _build_mix_plan(docs, weights, size, share, max_repeats, seed)
    passthrough_cols = (
        col("row")[name].alias(name) for name in docs.drop(*plan_cols).columns
    )
    return plan.select(*passthrough_cols, *plan_cols)


def mix_documents(
    docs: DataFrame,
    weights: DataFrame,
    size: Column | None = None,
    share: float = 1.0,
    max_repeats: int = MAX_REPEATS,
    seed: int = 0,
) -> DataFrame:
    """Return each input row unchanged, repeated ``copies`` times as set by :func:`plan_mix`."""
    plan = _build_mix_plan(docs, weights, size, share, max_repeats, seed)
    return plan.select(inline(array_repeat("row", col("copies"))))


def _build_mix_plan(
    docs: DataFrame,
    weights: DataFrame,
    size: Column | None,
    share: float,
    max_repeats: int,
    seed: int,
) -> DataFrame:
    # Fall back to hashing the row's content when doc_id is null.
    sampling_key = coalesce(col("doc_id").cast("string"), struct("*").cast("string"))
    keyed_docs = docs.select(
        struct("*").alias("row"),
        _null_safe_source_key(),
        zeroifnull(word_count() if size is None else size).cast("long").alias("size"),
        xxhash64(sampling_key, lit(seed)).alias("draw"),
    )
    ranked = with_row_number(
        materialize(keyed_docs.drop("row")), [*_STRATUM_KEYS, "draw"], "place"
    )
    histogram = materialize(
        ranked.groupBy(*_STRATUM_KEYS).agg(
            count("*").alias("count"), F.min("place").alias("first")
        )
    )
    targets = _allocate_token_budgets(histogram, weights, share, max_repeats)
    quotas = (
        shuffle_join(histogram, targets, ["origin"])
        .groupBy("origin")
        .applyInPandas(
            lambda source_histogram: _plan_source_sampling(source_histogram, seed),
            "origin string, size long, source_size long, target double, epochs int, place long",
        )
    )
    # Use the last sampled document's hash as the stratum's cutoff, to avoid sorting the text.
    hashes_by_rank = ranked.select("place", col("draw").alias("last_draw"))
    cutoffs = shuffle_join(quotas, hashes_by_rank, ["place"], "left").drop("place")
    extra_copy = zeroifnull((col("draw") <= col("last_draw")).cast("int"))
    return lookup_join(
        keyed_docs, cutoffs, _STRATUM_KEYS, spread_by="draw", how="left"
    ).withColumn("copies", col("epochs") + extra_copy)


def _null_safe_source_key() -> Column:
    """Encode ``source`` as a non-null join key."""
    return coalesce(concat(lit("="), col("source")), lit("")).alias("origin")


def _allocate_token_budgets(
    histogram: DataFrame, weights: DataFrame, share: float, max_repeats: int
) -> DataFrame:
    """Allocate each source's token ``target`` by water-filling.

    The tokens per unit of weight increase until uncapped sources absorb the remaining budget.
    """
    source_sizes = histogram.groupBy("origin").agg(
        F.sum(col("size") * col("count")).alias("source_size")
    )
    source_weights = weights.groupBy(_null_safe_source_key()).agg(
        F.sum("weight").cast("double").alias("weight")
    )
    sources = materialize(
        shuffle_join(source_sizes, source_weights, ["origin"], "left").fillna(
            {"weight": 0.0}
        )
    )
    cap = col("source_size") * float(max_repeats)
    weight = col("weight")

    tokens_per_weight = 0.0
    while True:
        is_capped = cap <= weight * tokens_per_weight
        total_tokens, capped_tokens, uncapped_weight = sources.agg(
            F.sum("source_size"),
            F.sum(when(is_capped, cap)),
            F.sum(when(~is_capped, weight)),
        ).first()
        next_tokens_per_weight = (
            (share * total_tokens - (capped_tokens or 0)) / uncapped_weight
            if uncapped_weight
            else tokens_per_weight
        )
        if next_tokens_per_weight <= tokens_per_weight:
            return sources.withColumn(
                "target", least(cap, weight * tokens_per_weight)
            ).drop("weight")
        tokens_per_weight = next_tokens_per_weight


def _plan_source_sampling(histogram: pd.DataFrame, seed: int) -> pd.DataFrame:
    """Compute one source's full epochs and the cutoff rank for extra copies at each length."""
    histogram = histogram.sort_values("size")
    sizes = histogram["size"].to_numpy()
    counts = histogram["count"].to_numpy()
    epochs, budget = divmod(
        round(histogram["target"].iloc[0]), max(1, int(sizes @ counts))
    )
    extra_counts = fit_budget(sizes, counts, budget, seed)
    # Negative ranks match no document and keep the join keys distinct, which avoids skew.
    cutoff_ranks = np.where(
        extra_counts > 0, histogram["first"] + extra_counts - 1, -histogram["first"]
    )
    return histogram.assign(epochs=epochs * (sizes > 0), place=cutoff_ranks).drop(
        columns=["count", "first"]
    )


def fit_budget(
    sizes: np.ndarray, counts: np.ndarray, budget: int, seed: int = 0
) -> np.ndarray:
    """Return sample counts per document size, with a token total as near ``budget`` as possible.

    Apart from a reserve, the budget is filled in proportion to ``counts`` to preserve the source's
    length distribution. A knapsack solver fills the reserve, retrying with a larger one if the fit
    is not exact.
    """
    order = np.random.default_rng(seed).permutation(np.flatnonzero(sizes))
    total_tokens = int(sizes @ counts)
    reserve = _INITIAL_RESERVE
    while True:
        sample_counts = np.zeros_like(counts)
        fraction = max(0, budget - reserve) / max(1, total_tokens)
        token_deficit = 0.0
        for i in order:
            token_deficit += fraction * sizes[i] * counts[i]
            sample_counts[i] = min(
                token_deficit // sizes[i], np.ceil(fraction * counts[i])
            )
            token_deficit -= sample_counts[i] * sizes[i]
        remaining_budget = budget - int(sizes @ sample_counts)
        sample_counts[order] += _solve_bounded_knapsack(
            sizes[order], (counts - sample_counts)[order], remaining_budget
        )
        if sizes @ sample_counts == budget or reserve >= min(budget, _MAX_RESERVE):
            return sample_counts
        reserve *= 4


def _solve_bounded_knapsack(
    sizes: np.ndarray, counts: np.ndarray, budget: int
) -> np.ndarray:
    """Return the counts per size whose token total is closest to ``budget``.

    Uses binary splitting: each count becomes bundles of 1, 2, 4, ... treated as 0/1 knapsack items.
    """
    reachable = np.zeros(budget + min(budget, sizes.max(initial=0)) + 1, bool)
    reachable[0] = True
    backpointers = np.zeros(len(reachable), np.int32)
    bundles: list[tuple[int, int]] = []
    remaining_counts, bundle_size = counts.copy(), 1
    while remaining_counts.any() and not reachable[budget]:
        for i in np.flatnonzero(remaining_counts):
            n_docs = min(bundle_size, remaining_counts[i])
            remaining_counts[i] -= n_docs
            n_tokens = n_docs * sizes[i]
            if n_tokens < len(reachable) and not reachable[budget]:
                new_sums = n_tokens + np.flatnonzero(
                    reachable[:-n_tokens] > reachable[n_tokens:]
                )
                reachable[new_sums], backpointers[new_sums] = True, len(bundles)
                bundles.append((i, n_docs))
        bundle_size *= 2

    reachable_sums = np.flatnonzero(reachable)
    remaining_tokens = reachable_sums[np.abs(reachable_sums - budget).argmin()]
    sample_counts = np.zeros_like(counts)
    while remaining_tokens:
        i, n_docs = bundles[backpointers[remaining_tokens]]
        sample_counts[i] += n_docs
        remaining_tokens -= n_docs * sizes[i]
    return sample_counts

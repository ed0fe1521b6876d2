"""Quality filtering using repetition heuristics and a trusted-versus-raw likelihood ratio.

Unigrams and bigrams are hashed into a fixed number of buckets, and each corpus is modelled as a
multinomial over them (as in Xie, Santurkar, Ma and Liang, 2023). A document's score is the mean
log-likelihood ratio of its n-grams, and it is kept if the score meets a threshold. Filtering is
deterministic and runs entirely in the JVM.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_join,
    array_remove,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    explode,
    get,
    greatest,
    inline,
    least,
    lit,
    log,
    percentile,
    pmod,
    regexp_count,
    replace,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from offerscope.llm.columns import WORD_PATTERN, bind, text_or_empty, expand_struct
from offerscope.workspace import materialize

BUCKETS = 1 << 18
# Additive smoothing: pseudo-counts that shrink the ratio of a sparse bucket towards 1.
SMOOTHING = 10.0
# The threshold is this quantile of the held-out trusted scores, minus a margin in nats per n-gram.
TRUSTED_QUANTILE = 0.01
THRESHOLD_MARGIN = 0.06

MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
SYMBOL_PATTERN = "[#*$%&|<>]"

# One in N trusted texts is held out from the n-gram counts to calibrate the threshold.
_CALIBRATION_SHARE = 5
_WINDOW_WORDS = 8
_SCORE_DECIMALS = 4
# Word delimiters other than space and newline.
_RARE_WHITESPACE = "\t\v\f\r"


@dataclass(frozen=True)
class QualityModel:
    """A single-row table with the per-bucket ``log_ratios`` array, and the score threshold."""

    table: DataFrame
    buckets: int
    threshold: float


def fit_quality_model(
    raw_df: DataFrame, trusted_df: DataFrame, num_buckets: int = BUCKETS
) -> QualityModel:
    """Fit n-gram log ratios on the ``text`` column of both corpora and calibrate the threshold.

    Texts are neither sampled nor truncated. If there are too few trusted texts to calibrate a
    threshold, the model accepts every score.
    """
    # Split on the text hash so that duplicates land in the same split.
    is_calibration = pmod(xxhash64(text_or_empty()), lit(_CALIBRATION_SHARE)) == 0

    def count_ngrams(docs: DataFrame, count_col: str) -> DataFrame:
        return (
            _explode_ngram_buckets(docs, num_buckets)
            .groupBy("id")
            .agg(F.count("*").alias(count_col))
        )

    counts = materialize(
        raw_df.sparkSession.range(num_buckets)
        .join(count_ngrams(raw_df, "raw"), "id", "left")
        .join(count_ngrams(trusted_df.filter(~is_calibration), "trusted"), "id", "left")
        .fillna(0)
    )
    raw_total, trusted_total = counts.agg(F.sum("raw"), F.sum("trusted")).first()
    expected_count = col("raw") * (trusted_total / max(raw_total, 1))
    log_ratio = log((col("trusted") + SMOOTHING) / (expected_count + SMOOTHING))
    sorted_buckets = sort_array(collect_list(struct("id", log_ratio.alias("ratio"))))
    table = materialize(counts.agg(sorted_buckets["ratio"].alias("log_ratios")))

    model = QualityModel(table, num_buckets, -math.inf)
    calibration_df = score_quality(
        trusted_df.filter(is_calibration).select("text"), model
    )
    # Round to limit the number of distinct values the exact percentile keeps in memory.
    quantile_expr = percentile(F.round("log_ratio", _SCORE_DECIMALS), TRUSTED_QUANTILE)
    (quantile,) = calibration_df.filter(~col("base_failed")).agg(quantile_expr).first()
    return (
        model
        if quantile is None
        else QualityModel(table, num_buckets, quantile - THRESHOLD_MARGIN)
    )


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Add quality metrics, a ``log_ratio`` score and a ``kept`` flag for each row's ``text``.

    The metrics are ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines`` (non-blank lines
    that duplicate an earlier line) and ``n_repeat_words`` (words covered by a repeated eight-word
    window). ``base_failed`` flags texts that are too short or too repetitive, regardless of score.
    The score threshold is inclusive.

    Null or empty texts get 0 for every metric and fail as too short. Long texts are not truncated.
    Rows are scored independently, so duplicates get the same result. Other columns are preserved
    unless an output column has the same name. Empty input returns an empty result.
    """
    text = text_or_empty()
    lines = F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))

    def compute_metrics(
        tokens: Column, hashes: Column, bigrams: Column, log_ratios: Column
    ) -> Column:
        def add_ratio(acc: Column, ngram_hash: Column) -> Column:
            return acc + log_ratios[_hash_to_bucket(ngram_hash, model.buckets)]

        total = aggregate(bigrams, aggregate(hashes, lit(0.0), add_ratio), add_ratio)
        counts = {
            "n_words": size(tokens),
            "word_chars": F.length(array_join(tokens, "")),
            "n_symbols": regexp_count(text, lit(SYMBOL_PATTERN)),
            "n_dup_lines": bind(lines, _count_duplicates),
        }
        return struct(
            *(count.cast("long").alias(name) for name, count in counts.items()),
            _hash_windows(bigrams).alias("n_repeat_words"),
            (total / greatest(2 * size(hashes) - 1, lit(1))).alias("log_ratio"),
        )

    def score_text(log_ratios: Column) -> Column:
        def score_tokens(tokens: Column, hashes: Column) -> Column:
            return bind(
                _hash_bigrams(hashes),
                lambda bigrams: compute_metrics(tokens, hashes, bigrams, log_ratios),
            )

        return bind(
            _tokenize(text),
            lambda t: bind(_hash_tokens(t), lambda h: score_tokens(t, h)),
        )

    # Subqueries are not allowed inside lambdas. Catalyst collapses these two projections, so the
    # ratios are sent once per task and never copied into a row.
    scored_df = docs.withColumn("log_ratio", model.table.scalar())
    scored_df = scored_df.withColumn("log_ratio", bind(col("log_ratio"), score_text))
    metrics_df = _count_repeated_words(
        expand_struct(scored_df, col("log_ratio")), "n_repeat_words"
    )
    n_words = col("n_words")
    base_failed = (n_words < MIN_WORDS) | (
        100 * col("n_repeat_words") > MAX_REPEAT_PERCENT * n_words
    )
    meets_threshold = col("log_ratio") >= model.threshold
    return metrics_df.withColumns(
        {"base_failed": base_failed, "kept": ~base_failed & meets_threshold}
    )


def _tokenize(text: Column) -> Column:
    """Return the matches of ``WORD_PATTERN``, splitting on a single character to avoid a regex."""

    def replace_with_spaces(chars: str) -> Column:
        return reduce(lambda acc, char: replace(acc, lit(char), lit(" ")), chars, text)

    has_rare_whitespace = reduce(or_, map(text.contains, _RARE_WHITESPACE))
    normalized = when(
        has_rare_whitespace, replace_with_spaces(_RARE_WHITESPACE + "\n")
    ).otherwise(replace_with_spaces("\n"))
    return array_remove(split(normalized, " "), "")


def _explode_ngram_buckets(docs: DataFrame, num_buckets: int) -> DataFrame:
    """Return one row per unigram and bigram, containing its bucket ``id``.

    Avoids higher-order array functions, which Spark interprets, so that whole-stage codegen can
    fuse the scan, hashing and counting into one loop.
    """
    tokens = col("tokens")
    bigrams = arrays_zip(tokens, F.slice(tokens, 2, size(tokens)))
    tokens_df = docs.select(_tokenize(text_or_empty()).alias("tokens"))
    bigrams_df = tokens_df.select(inline(bigrams).alias("word", "next"))
    hashed_df = bigrams_df.withColumn("word", xxhash64("word"))
    bigram_hash = when(col("next").isNotNull(), xxhash64("word", xxhash64("next")))
    ngrams_df = hashed_df.select(
        explode(array("word", bigram_hash)).alias("hash")
    ).dropna()
    return ngrams_df.select(_hash_to_bucket(col("hash"), num_buckets).alias("id"))


def _hash_to_bucket(ngram_hash: Column, num_buckets: int) -> Column:
    return pmod(ngram_hash, lit(num_buckets))


def _hash_tokens(tokens: Column) -> Column:
    return transform(tokens, lambda token: xxhash64(token))


def _hash_bigrams(token_hashes: Column) -> Column:
    """Combine adjacent token hashes into bigram hashes."""
    next_hashes = F.slice(token_hashes, 2, size(token_hashes))
    return transform(
        next_hashes, lambda next_hash, i: xxhash64(token_hashes[i], next_hash)
    )


def _hash_windows(bigrams: Column) -> Column:
    """Combine bigram hashes into one hash per eight-word sliding window."""
    last_bigrams = F.slice(bigrams, _WINDOW_WORDS - 1, size(bigrams))
    return transform(
        last_bigrams,
        lambda last, i: xxhash64(bigrams[i], bigrams[i + 2], bigrams[i + 4], last),
    )


def _count_duplicates(items: Column) -> Column:
    return size(items) - size(array_distinct(items))


def _count_repeated_words(df: DataFrame, col_name: str) -> DataFrame:
    """Replace the window hashes in ``col_name`` with the number of words in repeated windows.

    Sorting makes duplicate windows adjacent. Most texts have no duplicates and skip the sort. The
    duplicate check and the sort stay outside any lambda so that Spark can use codegen for them.
    """

    def count_covered_words(starts: Column) -> Column:
        lengths = transform(
            starts,
            lambda start, i: least(get(starts, i + 1) - start, lit(_WINDOW_WORDS)),
        )
        return aggregate(lengths, lit(0), lambda acc, length: acc + length)

    def is_duplicate(window: Column, i: Column) -> Column:
        prev_hash, next_hash = (get(windows, i + offset)["hash"] for offset in (-1, 1))
        return (window["hash"] == prev_hash) | (window["hash"] == next_hash)

    windows = col(col_name)
    indexed_windows = transform(
        windows, lambda w, i: struct(w.alias("hash"), i.alias("start"))
    )
    windows_df = df.withColumn(
        col_name, when(_count_duplicates(windows) > 0, sort_array(indexed_windows))
    )
    starts = sort_array(F.filter(windows, is_duplicate)["start"])
    count = coalesce(bind(starts, count_covered_words), lit(0))
    return expand_struct(windows_df, struct(count.cast("long").alias(col_name)))

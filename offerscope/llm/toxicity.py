"""Toxicity scoring with maximum-scoring segments, so that long texts do not dilute toxic passages.

Each word is scored by its log-odds of appearing in a toxic document, with Dirichlet priors that
keep rare words neutral. A linear scan finds the passages with the highest total scores. A Gumbel
distribution fitted on clean documents determines which passages are significant for the text's
length, and their combined surprise is calibrated to a probability.
"""

from __future__ import annotations

import math
import re
import string
import zlib
from collections.abc import Iterator
from dataclasses import dataclass, replace
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    col,
    exp,
    explode,
    lit,
    struct,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_type

from offerscope.llm.batches import (
    Batches,
    TokenizedTexts,
    hash_strings,
    limit_arrow_batch_size,
    iter_slices,
    split_words,
)
from offerscope.llm.columns import WORD_PATTERN, bind, text_or_empty, expand_struct
from offerscope.llm.minmax import MinMaxHasher
from offerscope.llm.near_duplicates import sketch
from offerscope.llm.segments import (
    GumbelModel,
    max_segment_score,
    find_maximal_segments,
)
from offerscope.workspace import materialize, store

THRESHOLD = 0.7
MAX_LABELLED = 200_000

# The prior on a word's clean and toxic proportions is a mixture of two Dirichlet distributions.
# Nearly all words are neutral, near the corpus proportions; a few are toxic, with these pseudo-counts.
NEUTRAL_PRIOR_STRENGTH = 100.0
TOXIC_WORD_PRIOR = (0.25, 4.0)
TOXIC_WORD_PROBABILITY = 2e-4
# A word is also likely to be toxic if other words with the same prefix are.
STEM_LENGTHS = (4, 5, 6)
# Subtracted from every word's score, so that neutral text ends a passage.
WORD_PENALTY = 0.02
# A passage is significant if its E-value (expected count in a clean text) is at most this.
SIGNIFICANCE_LEVEL = 0.01

# Counts are stored in a two-row count-min sketch, whose size is independent of the vocabulary.
_SKETCH_WIDTH = 1 << 21
# Above this total only the class ratio matters, so larger counts are scaled down to it.
_DECISIVE_COUNT = 1024
_NOT_IN_TRAINING = -1
_PUNCTUATION = string.punctuation + "«»‘’“”„…¡¿"
_NEAR_DUPLICATE_HASHER = MinMaxHasher(shingle_words=3, band_size=4, miss_chance=0.02)

_PASSAGE_TYPE = pa.struct(
    [("start", pa.int32()), ("end", pa.int32()), ("surprise", pa.float64())]
)
_ANALYSIS_TYPE = pa.struct(
    [
        ("n_words", pa.int64()),
        ("best", pa.float64()),
        ("evidence", pa.float64()),
        ("passages", pa.list_(_PASSAGE_TYPE)),
    ]
)


@dataclass(frozen=True)
class ToxicityModel:
    """Per-class sketch counts, the clean-text score distribution and Platt scaling parameters."""

    counts: Broadcast
    toxic_share: float
    law: GumbelModel = GumbelModel()
    slope: float = 0.0
    intercept: float = 0.0

    def sketch(self) -> np.ndarray:
        """Return the sparse counts, which are broadcast compressed and unpacked once per worker."""
        payload = self.counts.value
        if "table" not in payload:
            payload["table"] = np.frombuffer(
                zlib.decompress(payload["packed"]), np.int32
            ).reshape(-1, 2)
        return payload["table"]


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, max_labelled: int = MAX_LABELLED
) -> ToxicityModel:
    """Fit a model on the documents that have a ``doc_id`` and ``toxic`` (0 or 1) in ``labels``.

    At most ``max_labelled`` documents are sampled, by a hash of the id. Near duplicates are removed
    so that ordinary words in a heavily duplicated toxic text do not appear toxic. Calibration uses
    leave-one-out scores. Null labels are skipped, and conflicting labels resolve to toxic.
    Without examples of both classes, the model gives every text a score of 0.5.
    """
    examples = _sample_training_examples(docs, labels, max_labelled)
    counts = np.zeros((2 * _SKETCH_WIDTH, 2), np.int32)
    cells = (
        examples.mapInArrow(_build_partial_sketch, "cell int, count int")
        .groupBy("cell")
        .agg(F.sum("count").cast("int").alias("count"))
        .toArrow()
    )
    counts.flat[cells["cell"].to_numpy()] = cells["count"].to_numpy()
    clean_total, toxic_total = counts.sum(axis=0).tolist()
    broadcast_counts = docs.sparkSession.sparkContext.broadcast(
        {"packed": zlib.compress(counts, 1)}
    )
    model = ToxicityModel(
        broadcast_counts, (toxic_total + 1) / (clean_total + toxic_total + 2)
    )
    if not clean_total or not toxic_total:
        return model

    def collect_leave_one_out(*fields: str) -> list[np.ndarray]:
        analyses = expand_struct(
            examples, _analyze_text(model, col("text"), col("toxic"))
        )
        table = (
            analyses.select(*fields)
            .toArrow()
            .sort_by([(name, "ascending") for name in fields])
        )
        return [column.to_numpy() for column in table.columns]

    is_toxic, max_scores, lengths = collect_leave_one_out("toxic", "best", "n_words")
    model = replace(
        model, law=GumbelModel.fit(max_scores[is_toxic == 0], lengths[is_toxic == 0])
    )
    slope, intercept = _fit_platt_scaling(*collect_leave_one_out("evidence", "toxic"))
    return replace(model, slope=slope, intercept=intercept)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add ``score`` (0 to 1) and ``passages`` columns computed from the ``text`` column.

    Each passage has zero-based code point offsets ``start`` and ``end`` (exclusive), and a
    ``surprise``. Null or empty texts have no passages and score as clean; long texts are not
    truncated. Rows are scored independently, on their text only. Other columns are preserved unless
    an output column has the same name. Empty input returns an empty result.
    """
    limit_arrow_batch_size(docs.sparkSession)
    prediction = bind(
        _analyze_text(model, text_or_empty(), lit(_NOT_IN_TRAINING)),
        lambda analysis: struct(
            _toxicity_probability(model, analysis).alias("score"),
            analysis["passages"].alias("passages"),
        ),
    )
    return expand_struct(docs, prediction)


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the rows whose toxicity score is below ``threshold``, unchanged."""
    limit_arrow_batch_size(docs.sparkSession)
    analysis = _analyze_text(model, text_or_empty(), lit(_NOT_IN_TRAINING))
    return docs.where(_toxicity_probability(model, analysis) < threshold)


def _toxicity_probability(model: ToxicityModel, analysis: Column) -> Column:
    return 1 / (1 + exp(-model.slope * analysis["evidence"] - model.intercept))


def _sample_training_examples(
    docs: DataFrame, labels: DataFrame, max_labelled: int
) -> DataFrame:
    """Sample deduplicated (``text``, ``toxic``) rows. ``max_labelled`` bounds both broadcasts."""
    resolved_labels = (
        labels.where(col("toxic").isNotNull())
        .groupBy("doc_id")
        .agg(F.max(col("toxic").cast("boolean")).cast("int").alias("toxic"))
    )
    # Prefilter so that the task applying the final limit reads only about twice the rows it keeps.
    sample_key = xxhash64("doc_id") / 2.0**64 + 0.5
    candidates = resolved_labels.where(
        sample_key * resolved_labels.count() <= 2 * max_labelled
    )
    sampled_labels = candidates.orderBy(sample_key, "doc_id").limit(max_labelled)
    texts = docs.select("doc_id", text_or_empty().alias("text"))
    sample = store(texts.join(broadcast(sampled_labels), "doc_id"), "toxicity-sample")
    deduplicated_ids = (
        sketch(sample, _NEAR_DUPLICATE_HASHER)
        .select("doc_id", "toxic", explode("buckets").alias("bucket"))
        .groupBy("toxic", "bucket")
        .agg(F.min("doc_id").alias("doc_id"))
        .groupBy("doc_id")
        .count()
        .where(col("count") >= _NEAR_DUPLICATE_HASHER.bands)
    )
    return sample.join(
        broadcast(materialize(deduplicated_ids)), "doc_id", "left_semi"
    ).drop("doc_id")


def _hash_word_features(words: TokenizedTexts) -> list[np.ndarray]:
    """Hash each distinct word's prefixes, shortest first, followed by the full word."""
    normalized = pc.utf8_trim(pc.utf8_lower(words.vocabulary), _PUNCTUATION)
    forms = [
        *(pc.utf8_slice_codeunits(normalized, 0, length) for length in STEM_LENGTHS),
        normalized,
    ]
    level_step = np.uint64((1 << 32) + 1)
    return [
        hash_strings(form) + np.uint64(level) * level_step
        for level, form in enumerate(forms)
    ]


def _sketch_indices(hashes: np.ndarray) -> np.ndarray:
    buckets = np.stack([hashes, hashes >> np.uint64(32)]) % np.uint64(_SKETCH_WIDTH)
    return buckets.astype(np.int64) + [[0], [_SKETCH_WIDTH]]


def _distinct_words_per_text(
    words: TokenizedTexts,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the text index and word code of each distinct pair, and each token's pair index."""
    vocab_size = max(1, len(words.vocabulary))
    pairs, inverse = np.unique(
        words.owners() * vocab_size + words.codes, return_inverse=True
    )
    return *np.divmod(pairs, vocab_size), inverse


def _build_partial_sketch(batches: Batches) -> Batches:
    """Build the count-min sketch for one partition, counting each word once per text."""
    counts = np.zeros(4 * _SKETCH_WIDTH, np.int32)
    for batch in batches:
        for row_slice in iter_slices(batch["text"]):
            words = split_words(batch["text"][row_slice])
            text_indices, codes, _ = _distinct_words_per_text(words)
            labels = batch["toxic"][row_slice].to_numpy()[text_indices]
            for hashes in _hash_word_features(words):
                np.add.at(
                    counts,
                    (2 * _sketch_indices(hashes[codes]) + labels).ravel(),
                    np.int32(1),
                )
    nonzero_cells = np.flatnonzero(counts)
    yield pa.record_batch(
        {"cell": nonzero_cells.astype(np.int32), "count": counts[nonzero_cells]}
    )


def _score_words(
    model: ToxicityModel, words: TokenizedTexts, training_labels: np.ndarray
) -> np.ndarray:
    """Return each word's log-odds minus the penalty, excluding a training text's own counts."""
    features = _hash_word_features(words)
    level_counts = [
        model.sketch()[_sketch_indices(hashes)].min(axis=0) for hashes in features
    ]
    score_indices = words.codes
    if (training_labels != _NOT_IN_TRAINING).any():
        text_indices, codes, score_indices = _distinct_words_per_text(words)
        class_mask = training_labels[text_indices, None] == [0, 1]
        for level, hashes in enumerate(features):
            _, inverse, own_counts = np.unique(
                hashes[codes] + text_indices.astype(np.uint64),
                return_inverse=True,
                return_counts=True,
            )
            level_counts[level] = (
                level_counts[level][codes] - own_counts[inverse, None] * class_mask
            )

    base_rate = model.toxic_share
    neutral_prior = (
        NEUTRAL_PRIOR_STRENGTH * (1 - base_rate),
        NEUTRAL_PRIOR_STRENGTH * base_rate,
    )
    posterior = 0.0
    for counts, next_level_counts in pairwise([*level_counts, 0]):
        observed = np.maximum(counts - next_level_counts, 0).T
        observed = (
            observed / np.maximum(1, observed.sum(axis=0) / _DECISIVE_COUNT)
        ).astype(np.int64)
        log_bayes_factor = _log_likelihood(
            observed, TOXIC_WORD_PRIOR
        ) - _log_likelihood(observed, neutral_prior)
        posterior = _sigmoid(
            _logit(posterior + (1 - posterior) * TOXIC_WORD_PROBABILITY)
            + log_bayes_factor
        )
    rate_if_toxic = (observed[1] + TOXIC_WORD_PRIOR[1]) / (
        observed.sum(axis=0) + sum(TOXIC_WORD_PRIOR)
    )
    expected_rate = posterior * rate_if_toxic + (1 - posterior) * base_rate
    return (_logit(expected_rate) - _logit(base_rate) - WORD_PENALTY)[score_indices]


def _log_likelihood(observed: np.ndarray, prior: tuple[float, float]) -> np.ndarray:
    """Return the Dirichlet-multinomial log-likelihood of counts, up to a prior-independent term."""

    def log_rising_factorial(base: float, counts: np.ndarray) -> np.ndarray:
        return np.cumsum(np.log([1, *(base + np.arange(_DECISIVE_COUNT))]))[counts]

    return sum(map(log_rising_factorial, prior, observed)) - log_rising_factorial(
        sum(prior), observed.sum(axis=0)
    )


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(log_odds / 2)) / 2


def _logit(probability: np.ndarray | float) -> np.ndarray:
    probability = np.clip(probability, 1e-9, 1 - 1e-9)
    return np.log(probability / (1 - probability))


def _analyze_text(model: ToxicityModel, text: Column, training_label: Column) -> Column:
    """Return a struct of word count, top segment score, total evidence and significant passages."""
    min_surprise = -math.log(SIGNIFICANCE_LEVEL)

    def analyze_document(document: pa.StringScalar, scores: np.ndarray) -> tuple:
        max_score = max_segment_score(scores)
        passages = []
        surprise = model.law.surprise(max_score, len(scores))
        if surprise >= min_surprise:
            word_spans = [
                word.span() for word in re.finditer(WORD_PATTERN, document.as_py())
            ]
            for start, end, score in find_maximal_segments(scores):
                if (
                    segment_surprise := model.law.surprise(score, len(scores))
                ) >= min_surprise:
                    passages.append(
                        (word_spans[start][0], word_spans[end - 1][1], segment_surprise)
                    )
            surprise = sum(passage[-1] for passage in passages)
        # The asinh transform keeps a few outliers from flattening the logistic curve.
        return len(scores), max_score, math.asinh(surprise), passages

    def analyze_batch(texts: pa.Array, labels: np.ndarray) -> Iterator[tuple]:
        for row_slice in iter_slices(texts):
            words = split_words(texts[row_slice])
            scores = np.split(
                _score_words(model, words, labels[row_slice]), words.bounds[1:-1]
            )
            yield from map(analyze_document, texts[row_slice], scores)

    @arrow_udf(from_arrow_type(_ANALYSIS_TYPE))
    def analyze_udf(texts: pa.Array, labels: pa.Array) -> pa.Array:
        return pa.array(list(analyze_batch(texts, labels.to_numpy())), _ANALYSIS_TYPE)

    return analyze_udf(text, training_label)


def _fit_platt_scaling(evidence: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Fit slope and intercept by Newton's method. Platt's smoothed targets keep them finite."""
    positives = labels.sum()
    negatives = (1 - labels).sum()
    targets = np.where(labels, (positives + 1) / (positives + 2), 1 / (negatives + 2))
    inputs = np.column_stack([evidence, np.ones(len(evidence))])
    weights, ridge = np.zeros(2), 1e-6
    for _ in range(50):
        fitted = _sigmoid(inputs @ weights)
        hessian = (inputs.T * fitted * (1 - fitted)) @ inputs + ridge * np.eye(2)
        weights += np.linalg.solve(
            hessian, inputs.T @ (targets - fitted) - ridge * weights
        )
    if weights[0] <= 0:
        return 0.0, float(_logit(targets.mean()))
    return float(weights[0]), float(weights[1])

"""Occupation code classifier trained on the text of recruiter-labelled offers."""

from __future__ import annotations

import logging
import math
from datetime import date

from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_distinct,
    array_max,
    array_position,
    array_repeat,
    avg,
    col,
    concat,
    count,
    flatten,
    get,
    greatest,
    lit,
    lower,
    min_by,
    struct,
)

from offerscope.functions.text import is_non_empty, null_to_empty, words
from offerscope.models.features import (
    TEST,
    TRAIN,
    Evaluation,
    prefix_tokens,
    split_by_time,
)
from offerscope.operators.sequences import with_row_number
from offerscope.workspace import materialize

log = logging.getLogger(__name__)

HASHED_FEATURES = 2**14
SMOOTHING = 0.1
# A model stores one row of feature weights per code, so train on blocks of codes to bound its size.
CODES_PER_MODEL = 512
# Upweight titles, which predict the occupation better than boilerplate-heavy descriptions.
TITLE_WEIGHT = 8


def classify(offers: DataFrame, test_from: date) -> tuple[DataFrame, Evaluation]:
    """Assign each offer a ``predicted_code`` from its title and description using naive Bayes.

    Every code in the training set is a class. ``offers`` must include the raw ``romecode``. Also
    returns the test set error rates of the model and of a majority-class baseline.
    """
    split = split_by_time(is_non_empty("romecode"), test_from)
    hashing_tf = HashingTF(
        inputCol="tokens", outputCol="features", numFeatures=HASHED_FEATURES
    )
    tokenized = offers.select("id", split, "romecode", _text_tokens().alias("tokens"))
    examples = materialize(hashing_tf.transform(tokenized).drop("tokens"))

    train = examples.filter(col("split") == TRAIN)
    counts = materialize(train.groupBy("romecode").agg((-count("*")).alias("rarity")))
    codes = with_row_number(counts, ["rarity", "romecode"], "place")
    n_codes, majority_code = codes.agg(count("*"), min_by("romecode", "place")).first()

    scored = examples.withColumn(
        "best", lit(None).cast("struct<score double, code string>")
    )
    for offset in range(0, n_codes, CODES_PER_MODEL):
        code_block = codes.filter(
            col("place").between(offset + 1, offset + CODES_PER_MODEL)
        )
        scored = _update_best_prediction(
            materialize(scored) if offset else scored, train, code_block
        )
    predictions = scored.select(
        "id", "split", "romecode", col("best.code").alias("predicted_code")
    )

    errors = (
        col("romecode") != predicted
        for predicted in (col("predicted_code"), lit(majority_code))
    )
    metrics = predictions.filter(col("split") == TEST).agg(
        count("*"), *(avg(is_error.cast("int")) for is_error in errors)
    )
    evaluation = Evaluation(*metrics.first())
    log.info("Occupation coding, error rate: %s", evaluation)
    return predictions, evaluation


def _update_best_prediction(
    scored: DataFrame, train: DataFrame, code_block: DataFrame
) -> DataFrame:
    """Fit a model on one block of codes and update ``best`` where its prediction scores higher."""
    ranked_codes = sorted(code_block.select("place", "romecode", "rarity").collect())
    codes_by_index = lit([row.romecode for row in ranked_codes])
    label = array_position(codes_by_index, col("romecode")) - 1
    model = NaiveBayes(smoothing=SMOOTHING).fit(
        train.withColumn("label", label).filter(label >= 0)
    )
    # Class priors are normalized per block. Undo this so that scores are comparable across blocks.
    log_normalizer = math.log(sum(SMOOTHING - row.rarity for row in ranked_codes))
    candidate = struct(
        (array_max(vector_to_array(col("rawPrediction"))) + log_normalizer).alias(
            "score"
        ),
        get(codes_by_index, col("prediction").cast("int")).alias("code"),
    )
    updated = model.transform(scored).withColumn("best", greatest("best", candidate))
    return updated.select(*scored.columns)


def _text_tokens() -> Column:
    title, description = (
        array_distinct(words(lower(null_to_empty(name)), min_length=2))
        for name in ("title", "description")
    )
    return concat(
        flatten(array_repeat(prefix_tokens("title", title), TITLE_WEIGHT)), description
    )

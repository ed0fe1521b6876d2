"""Log-salary regression models for imputing salaries and estimating salary drivers."""

from __future__ import annotations

import logging
import math
from collections.abc import Sequence
from datetime import date

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import HashingTF
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_distinct,
    col,
    concat,
    concat_ws,
    count,
    exp,
    explode,
    greatest,
    least,
    lit,
    percentile_approx,
    stddev_pop,
    when,
)

from offerscope.cleaning.rules import ORIGINAL_RULES, SKILLS
from offerscope.functions.places import in_capital_region
from offerscope.functions.text import fold_case_and_accents, null_to_empty, words
from offerscope.models.features import (
    TEST,
    TRAIN,
    Evaluation,
    prefix_tokens,
    split_by_time,
)
from offerscope.workspace import materialize

log = logging.getLogger(__name__)

# Size of the hashed feature space. All tokens are hashed, with no minimum frequency.
HASHED_FEATURES = 2**16
# The ridge penalty does not scale with the row count, so in practice it only shrinks rare features.
IMPUTATION_PENALTY = 1.0
# Offers whose log-salary residual exceeds this in the first fit are downweighted in the second.
HUBER_DELTA = 0.15


def impute(
    offers: DataFrame,
    test_from: date,
    salary_range: tuple[float, float] = ORIGINAL_RULES.salary_range,
) -> tuple[DataFrame, Evaluation]:
    """Predict every offer's salary from its title, skills, location, contract and experience.

    Returns ``id``, ``split``, ``salary_median`` and ``predicted_salary``, plus the test-set median
    absolute error of the model and of a baseline that always predicts the training median.
    """
    split = split_by_time(col("salary_median").isNotNull(), test_from)
    hashing_tf = HashingTF(
        inputCol="tokens",
        outputCol="features",
        numFeatures=HASHED_FEATURES,
        binary=True,
    )
    tokenized = offers.select(
        "id", split, "salary_median", _feature_tokens().alias("tokens")
    )
    features_df = materialize(hashing_tf.transform(tokenized).drop("tokens"))
    train_df = features_df.filter(col("split") == TRAIN)
    salary = col("salary_median")
    train_stats = train_df.agg(
        count("*"), percentile_approx(salary, 0.5), stddev_pop(F.log(salary))
    )
    train_count, train_median, label_stddev = train_stats.first()

    min_salary, max_salary = salary_range
    if train_count:
        # Spark averages the loss over rows and divides the penalty by the label standard deviation.
        scored = _predict_log_pay(
            train_df, IMPUTATION_PENALTY * label_stddev / train_count, features_df
        )
    else:
        scored = features_df.withColumn(
            "prediction", lit(math.log(min_salary * max_salary) / 2)
        )
    estimate = greatest(
        lit(min_salary), least(lit(max_salary), F.round(exp("prediction")))
    )
    result = scored.select(
        "id", "split", "salary_median", estimate.alias("predicted_salary")
    )

    predictions = (col("predicted_salary"), train_median)
    errors = (F.abs(col("salary_median") - prediction) for prediction in predictions)
    metrics = result.filter(col("split") == TEST).agg(
        count("*"), *(percentile_approx(error, 0.5) for error in errors)
    )
    evaluation = Evaluation(*metrics.first())
    log.info("Salary imputation, median absolute error in euros: %s", evaluation)
    return result, evaluation


def fit_salary_drivers(
    offers: DataFrame, vocabulary: Sequence[str] = SKILLS, penalty: float = 1.0
) -> DataFrame:
    """Estimate each feature's multiplicative effect on salary, holding the others constant.

    Uses closed-form ridge regression. Spark aggregates the normal equations, which have one entry
    per feature pair regardless of the number of offers, and NumPy solves that small system.
    """
    features = _explanatory_features(vocabulary)
    active_indices = array(*(when(flag, i) for i, flag in enumerate(features.values())))
    feature_groups = (
        offers.dropna(subset="salary_median")
        .groupBy(array_compact(active_indices).alias("present"))
        .agg(count("*").alias("offers"), F.sum(F.log("salary_median")).alias("log_pay"))
    )
    pair_sums = (
        feature_groups.withColumn("row", explode("present"))
        .withColumn("column", explode("present"))
        .groupBy("row", "column")
        .sum("offers", "log_pay")
    )
    gram, log_pay = np.zeros((2, len(features), len(features)))
    for row, column, *totals in pair_sums.collect():
        gram[row, column], log_pay[row, column] = totals

    ridge = np.diag([0.0 if name == "intercept" else penalty for name in features])
    coefficients = np.linalg.lstsq(gram + ridge, log_pay.diagonal(), rcond=0)[0]
    result = {
        "feature": list(features),
        "nb_offres": gram.diagonal().astype("int64"),
        "pay_factor": np.exp(coefficients),
    }
    return offers.sparkSession.createDataFrame(pa.table(result))


def _explanatory_features(vocabulary: Sequence[str]) -> dict[str, Column]:
    """Return indicator features by name. The baseline is a permanent, on-site, entry-level job
    outside the capital region."""
    contract = col("contract_type")
    experience = col("experience_required")
    return {
        "intercept": lit(True),
        "remote": col("is_remote"),
        "idf": in_capital_region(),
        **{f"contract:{code}": contract == code for code in ("CDD", "MIS", "LIB")},
        **{f"experience:{code}": experience == code for code in ("E", "S")},
        **{f"skill:{term}": array_contains("skills", term) for term in vocabulary},
    }


def _feature_tokens() -> Column:
    categoricals = {
        "department": col("department"),
        "capital": in_capital_region(),
        "contract": col("contract_type"),
        "experience": col("experience_required"),
        "remote": col("is_remote"),
    }
    return concat(
        array(
            *(concat_ws(":", lit(name), value) for name, value in categoricals.items())
        ),
        prefix_tokens("skill", col("skills")),
        prefix_tokens(
            "title",
            array_distinct(
                words(fold_case_and_accents(null_to_empty("title")), min_length=2)
            ),
        ),
    )


def _predict_log_pay(
    train_df: DataFrame, penalty: float, features_df: DataFrame
) -> DataFrame:
    """Fit a ridge model, refit it with Huber weights, and score ``features_df``.

    The refit limits the influence of outliers, since some labels are off by a multiplicative factor.
    """
    ridge = LinearRegression(
        solver="l-bfgs",
        maxIter=30,
        tol=1e-4,
        standardization=False,
        regParam=penalty,
        weightCol="weight",
    )
    labelled = train_df.select("features", F.log("salary_median").alias("label"))
    initial_predictions = ridge.fit(labelled.withColumn("weight", lit(1.0))).transform(
        labelled
    )
    residual = greatest(F.abs(col("label") - col("prediction")), lit(HUBER_DELTA))
    weighted = initial_predictions.withColumn("weight", HUBER_DELTA / residual).drop(
        "prediction"
    )
    return ridge.fit(weighted).transform(features_df)

"""Detect source data drift by comparing a new batch with the archive before loading it."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    coalesce,
    col,
    count_if,
    floor,
    get,
    lit,
    posexplode,
    try_divide,
    zeroifnull,
)

from offerscope.cleaning.rules import SKILLS
from offerscope.workspace import materialize

DRIFT_THRESHOLD = 0.2
SALARY_BUCKET_WIDTH = 10_000


def compute_feature_drift(
    archive: DataFrame,
    batch: DataFrame,
    threshold: float = DRIFT_THRESHOLD,
    vocabulary: Sequence[str] = SKILLS,
) -> DataFrame:
    """Measure the distribution drift of each feature between two tables of cleaned offers.

    ``shift`` is the total variation distance, from 0 to 1, or null if either input is empty.
    ``alert`` is true when it exceeds ``threshold``, and for every feature if the batch is empty.
    """
    features = _build_drift_features(vocabulary)
    values = array(*(value.cast("string") for value in features.values()))
    unpivoted_dfs = (
        offers.select(
            lit(is_batch).alias("is_sweep"), posexplode(values).alias("id", "value")
        )
        for is_batch, offers in ((False, archive), (True, batch))
    )
    counts = materialize(
        DataFrame.union(*unpivoted_dfs)
        .groupBy("id", "value")
        .agg(count_if(~col("is_sweep")).alias("old"), count_if("is_sweep").alias("new"))
    )
    old_count, new_count = col("old"), col("new")
    totals = counts.filter(col("id") == 0).agg(
        *(zeroifnull(F.sum(count)) for count in (old_count, new_count))
    )
    archive_total, batch_total = (lit(total).cast("long") for total in totals.first())

    share_diff = F.abs(
        try_divide(old_count, archive_total) - try_divide(new_count, batch_total)
    )
    has_drifted = coalesce(col("shift") > threshold, lit(False))
    return (
        # Emit a row for every feature, even if both inputs are empty.
        counts.unionByName(
            counts.sparkSession.range(len(features)), allowMissingColumns=True
        )
        .groupBy(get(lit(list(features)), col("id").cast("int")).alias("feature"))
        .agg(
            archive_total.alias("archive_offers"),
            batch_total.alias("sweep_offers"),
            count_if(old_count == 0).alias("new_values"),
            count_if(new_count == 0).alias("lost_values"),
            (F.sum(share_diff) / 2).alias("shift"),
        )
        .withColumn("alert", (col("sweep_offers") == 0) | has_drifted)
    )


def _build_drift_features(vocabulary: Sequence[str]) -> dict[str, Column]:
    categorical_columns = (
        "department",
        "contract_type",
        "experience_required",
        "is_remote",
    )
    return {
        **{name: col(name) for name in categorical_columns},
        "salary_band": floor(col("salary_median") / SALARY_BUCKET_WIDTH),
        "dated": col("date_creation").isNotNull(),
        "gps": col("latitude").isNotNull() & col("longitude").isNotNull(),
        **{f"skill:{term}": array_contains("skills", term) for term in vocabulary},
    }

"""K-means clustering of offers into typical skill profiles."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_contains,
    array_position,
    broadcast,
    col,
    collect_list,
    lit,
    size,
    sort_array,
    transform,
    zip_with,
)

from offerscope.cleaning.rules import SKILLS
from offerscope.functions.skills import format_skill_list
from offerscope.operators.joins import lookup_join
from offerscope.workspace import materialize


def cluster(
    offers: DataFrame, k: int = 8, vocabulary: Sequence[str] = SKILLS, seed: int = 0
) -> DataFrame:
    """Assign each offer with skills a ``cluster_no`` and its squared ``distance`` to the centroid.

    Offers are multi-hot encoded over the vocabulary. K-means runs on the distinct skill lists,
    weighted by offer count, which gives the same centroids from far fewer rows.
    """
    offers_with_skills = materialize(
        offers.filter(size("skills") > 0).select("id", "skills")
    )
    skill_flags = transform(
        lit(list(vocabulary)),
        lambda term: array_contains("skills", term).cast("double"),
    )
    skill_lists = materialize(
        offers_with_skills.groupBy("skills").count().withColumn("flags", skill_flags)
    )
    if skill_lists.count() <= k:
        sorted_lists = skill_lists.agg(sort_array(collect_list("skills"))).scalar()
        cluster_index = array_position(sorted_lists, col("skills")) - 1
        assignments = skill_lists.withColumn("cluster_no", cluster_index.cast("int"))
    else:
        features_df = skill_lists.withColumn("features", array_to_vector(col("flags")))
        kmeans = KMeans(
            k=k, seed=seed, weightCol="count", predictionCol="cluster_no", maxIter=50
        )
        assignments = kmeans.fit(features_df).transform(features_df)

    # Recompute the centroids, since the model's are one iteration behind its assignments.
    weighted_sums = (
        F.sum(col("flags")[i] * col("count")) for i in range(len(vocabulary))
    )
    centroid = array(*(total / F.sum("count") for total in weighted_sums))
    centroids = assignments.groupBy("cluster_no").agg(centroid.alias("centre"))
    squared_diffs = zip_with(
        "flags", "centre", lambda flag, mean: F.pow(flag - mean, 2)
    )
    squared_distance = aggregate(squared_diffs, lit(0.0), lambda acc, x: acc + x)
    # Safe to broadcast: there are at most k centroids.
    distances = assignments.join(broadcast(centroids), "cluster_no").select(
        "skills", "cluster_no", squared_distance.alias("distance")
    )
    return lookup_join(
        offers_with_skills, distances, ["skills"], spread_by="id"
    ).select("id", format_skill_list().alias("skills"), "cluster_no", "distance")

"""Deduplicate offers into vacancies by clustering reposts and agency copies of the same job."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    count,
    count_distinct,
    explode,
    length,
    lit,
    sha2,
    struct,
    to_json,
    unhex,
    when,
)

from offerscope.functions.text import is_non_empty
from offerscope.operators.components import connected_components
from offerscope.operators.joins import lookup_join, shuffle_join
from offerscope.operators.sessions import time_slot, with_session
from offerscope.workspace import materialize

REPOST_WINDOW = timedelta(days=45)
# Shorter descriptions could match by coincidence.
MIN_DESCRIPTION_LENGTH = 200


def cluster_reposts(offers: DataFrame, window: timedelta = REPOST_WINDOW) -> DataFrame:
    """Return each dated offer's ``vacancy_id`` (its cluster's earliest offer) and ``postings`` count.

    Offers are linked if they are in the same city, at most ``window`` apart, and share either
    employer and title or a long description. Links are transitive. To avoid enumerating all pairs,
    offers are sessionized by signature and each is linked only to the smallest id in its session.
    """
    return _cluster_postings(_prepare_postings(offers), window)


def skill_demand_per_vacancy(
    offers: DataFrame, window: timedelta = REPOST_WINDOW
) -> DataFrame:
    """Count postings and distinct vacancies per skill; ``inflation`` is their ratio.

    A vacancy's skills are the union of its postings' skills. An offer without a date or an id
    cannot be linked and is treated as a separate vacancy.
    """
    postings = _prepare_postings(offers, "skills")
    vacancy_key = struct(coalesce("vacancy_id", "id"))
    return (
        shuffle_join(
            postings, _cluster_postings(postings.drop("skills"), window), ["id"], "left"
        )
        .withColumn("skill", explode("skills"))
        .groupBy("skill")
        .agg(
            count("*").alias("nb_offres"),
            count_distinct(vacancy_key).alias("vacancies"),
        )
        .withColumn("inflation", col("nb_offres") / col("vacancies"))
    )


def _prepare_postings(offers: DataFrame, *extra_cols: str) -> DataFrame:
    signatures = _match_signatures().alias("signatures")
    return materialize(offers.select("id", "date_creation", signatures, *extra_cols))


def _cluster_postings(postings: DataFrame, window: timedelta) -> DataFrame:
    postings = postings.dropna(subset=["id", "date_creation"])
    posting_signatures = postings.select(
        "id",
        "date_creation",
        time_slot("date_creation", window).alias("slot"),
        explode("signatures").alias("signature"),
    )
    slots = posting_signatures.groupBy("signature", "slot").agg(
        F.min("date_creation").alias("first_at"),
        F.max("date_creation").alias("last_at"),
        F.min("id").alias("leader"),
        count("*").alias("members"),
    )
    session_window = Window.partitionBy("signature", "session")
    session_leaders = (
        with_session(slots, "signature", window)
        .withColumn("leader", F.min("leader").over(session_window))
        .withColumn("members", F.sum("members").over(session_window))
        .filter(col("members") > 1)
        .select("signature", "slot", "leader")
    )
    edges = lookup_join(
        posting_signatures, session_leaders, ["signature", "slot"], spread_by="id"
    )

    components = connected_components(edges.select("id", "leader")).withColumnRenamed(
        "node", "id"
    )
    labelled = materialize(postings.drop("signatures").join(components, "id", "left"))
    earliest = F.min(struct("date_creation", "id"))
    vacancies = (
        labelled.dropna(subset="component")
        .groupBy("component")
        .agg(earliest["id"].alias("first_id"), count("*").alias("size"))
    )
    return lookup_join(
        labelled, vacancies, ["component"], spread_by="id", how="left"
    ).select(
        "id",
        coalesce("first_id", "id").alias("vacancy_id"),
        coalesce("size", lit(1)).alias("postings"),
    )


def _match_signatures() -> Column:
    """Build the match keys used to link offers, hashed to reduce shuffle size."""

    def hash_columns(*cols: str) -> Column:
        return unhex(sha2(to_json(struct("city_geocode", *cols)), 256))

    signatures = array(
        when(
            is_non_empty("company_name") & is_non_empty("title"),
            hash_columns("company_name", "title"),
        ),
        when(
            length("description") >= MIN_DESCRIPTION_LENGTH, hash_columns("description")
        ),
    )
    return when(col("city_geocode").isNotNull(), array_compact(signatures))

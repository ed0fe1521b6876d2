"""Sessionize each employer's listings into hiring campaigns, separated by an inactivity gap.

Spark's session windows would send all of an agency's rows to one task, and cannot count distinct
ids. Instead, each offer keeps a list of the time slots in which it was observed. A visit pairs one
of those slots with the offer's previous slot. A campaign's distinct offer count is the number of
visits whose previous slot is null or precedes the campaign. Visit counts are additive, so a batch
only writes deltas for the visits it changes, even if it merges two campaigns.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    coalesce,
    col,
    collect_list,
    inline,
    lit,
    size,
    sort_array,
    when,
)

from offerscope.functions.arrays import zip_with_previous
from offerscope.functions.text import is_non_empty
from offerscope.operators.sessions import time_slot, with_session
from offerscope.sinks.store import Transaction, Table
from offerscope.sources import schemas
from offerscope.streaming.job import StreamJob
from offerscope.workspace import materialize

LISTINGS = "listings"
VISITS = "visits"
CAMPAIGNS = "campaigns"

SESSION_GAP = timedelta(days=15)


class HiringCampaigns(StreamJob):
    """Maintains each employer's campaigns, with their time range and distinct offer count."""

    schema = schemas.RAW_OFFERS_SCHEMA
    tables = {
        LISTINGS: Table(key=("company_name", "id"), lookup=("company_name", "id")),
        VISITS: Table(lookup=("company_name",)),
        CAMPAIGNS: Table(key=("company_name",)),
    }

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return stream_df.select(
            col("entreprise.nom").alias("company_name"),
            "id",
            "collected_at",
            time_slot("collected_at", SESSION_GAP).alias("slot"),
        ).filter(col("id").isNotNull() & is_non_empty("company_name"))

    def apply(self, batch_df: DataFrame, txn: Transaction) -> None:
        offer_slots = materialize(
            batch_df.groupBy("company_name", "id", "slot").agg(
                F.min("collected_at").alias("first_at"),
                F.max("collected_at").alias("last_at"),
            )
        )
        visit_deltas = (
            _update_visits(offer_slots, txn)
            .unionByName(offer_slots.drop("id"), allowMissingColumns=True)
            .groupBy("company_name", "slot", "slot_before")
            .agg(F.sum("visits").alias("visits"), *_time_range_aggregates())
        )
        affected_employers = txn.write(VISITS, visit_deltas).select("company_name")
        txn.write(
            CAMPAIGNS,
            _sessionize_campaigns(txn.read(VISITS, matching=affected_employers)),
        )

    def result(self) -> DataFrame:
        return self.store.read(CAMPAIGNS)


def _update_visits(offer_slots: DataFrame, txn: Transaction) -> DataFrame:
    """Upsert the offers' slot lists and return deltas: +1 per new visit and -1 per old visit."""
    listings = offer_slots.groupBy("company_name", "id").agg(
        collect_list("slot").alias("slots")
    )
    stored_slots = coalesce("held.slots", array())
    merged_df = txn.with_held(LISTINGS, listings, ["slots"]).select(
        "company_name",
        "id",
        sort_array(array_union(stored_slots, "slots")).alias("slots"),
        stored_slots.alias("earlier_slots"),
    )
    updated_df = txn.write(
        LISTINGS, merged_df.filter(size("slots") > size("earlier_slots"))
    )
    return _explode_visit_deltas(updated_df, "slots", +1).union(
        _explode_visit_deltas(updated_df, "earlier_slots", -1)
    )


def _explode_visit_deltas(listings: DataFrame, slots_col: str, sign: int) -> DataFrame:
    return listings.select(
        "company_name",
        inline(zip_with_previous(slots_col, "slot", "slot_before")),
        lit(sign).alias("visits"),
    )


def _sessionize_campaigns(visit_deltas: DataFrame) -> DataFrame:
    slots = visit_deltas.groupBy("company_name", "slot").agg(*_time_range_aggregates())
    sessions = with_session(slots, "company_name", SESSION_GAP).drop(
        "first_at", "last_at"
    )
    is_first_in_session = coalesce(col("slot_before") < col("session"), lit(True))
    return (
        visit_deltas.join(sessions, ["company_name", "slot"])
        .groupBy("company_name", "session")
        .agg(
            F.min("first_at").alias("started_at"),
            F.max("last_at").alias("last_seen_at"),
            F.sum(when(is_first_in_session, col("visits"))).alias("nb_offres"),
        )
        .drop("session")
    )


def _time_range_aggregates() -> list[Column]:
    return [F.min("first_at").alias("first_at"), F.max("last_at").alias("last_at")]

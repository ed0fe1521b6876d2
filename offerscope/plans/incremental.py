"""Incremental loads that add a sweep to the stored tables without a full rebuild.

Each load compares ids first and cleans only the rows that will be written. Loads are idempotent and
commit all their tables atomically, so an interrupted load can simply be rerun.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    desc_nulls_last,
    lit,
    sort_array,
    struct,
    unix_millis,
)

from offerscope.cleaning.facts import offer_fact, skill_fact
from offerscope.cleaning.offers import clean_rows, enrich
from offerscope.cleaning.rules import ORIGINAL_RULES, CleaningRules
from offerscope.dashboard.summaries import count_where, summarize_salaries
from offerscope.functions.dates import parse_iso_timestamp
from offerscope.functions.figures import to_whole_euros
from offerscope.functions.skills import format_skill_list
from offerscope.functions.text import null_to_empty
from offerscope.operators.joins import null_safe_join
from offerscope.operators.ranking import first_per_key
from offerscope.sinks.store import Transaction, Table, TableStore
from offerscope.sources.pages import extract_page_records

LoadFunction = Callable[[DataFrame, str], TableStore]

ARCHIVE, PAGES = "archive", "pages"

OFFERS = "offers"
SKILLS = "offer_skills"
TREND = "weekly_trend"
WEEK_COLUMNS = ("year", "week")
ID = ("id",)

INSERT_ONLY_FACTS = {OFFERS: Table(lookup=ID), SKILLS: Table()}
REPLACEABLE_FACTS = {OFFERS: Table(key=ID, lookup=ID), SKILLS: Table(key=ID)}
WEEKLY_TABLES = {
    OFFERS: Table(lookup=ID, partition_by=WEEK_COLUMNS),
    TREND: Table(key=WEEK_COLUMNS),
}


def from_archive(raw: DataFrame) -> DataFrame:
    """Prepare raw archive rows for loading by adding ``origin`` and the ``arrival`` sort key."""
    return _with_arrival_order(raw.withColumn("pos", lit(0)), ARCHIVE, "seq")


def from_pages(responses: DataFrame, sweep: int = 0) -> DataFrame:
    """Extract the records from result pages and prepare them for loading.

    They sort after all archive rows, by ``sweep`` and then ``page_id``. The collector's log numbers
    its pages across all sweeps, so it does not need a ``sweep``.
    """
    return _with_arrival_order(
        extract_page_records(responses).drop("record"), PAGES, "page_id", sweep
    )


def from_page_files(responses: DataFrame) -> DataFrame:
    """Like :func:`from_pages`, but for a folder of files whose page numbers start at 1.

    The newest file's timestamp is used as the sweep number, which is stable across reruns.
    """
    (latest_fetch_ms,) = responses.agg(F.max(unix_millis("fetched_at"))).first()
    return from_pages(responses, sweep=latest_fetch_ms or 0)


def merge_new(
    sightings: DataFrame, root: str, rules: CleaningRules = ORIGINAL_RULES
) -> TableStore:
    """Insert new offers into the fact tables at ``root``; existing offers keep their first version."""
    store = TableStore(sightings.sparkSession, root, INSERT_ONLY_FACTS)
    with store.change() as txn:
        offers = enrich(unseen(sightings, txn), rules)
        inserted = txn.write(OFFERS, offer_fact(offers, "origin"))
        txn.write(SKILLS, skill_fact(inserted))
    return store


def upsert_latest(
    sightings: DataFrame, root: str, rules: CleaningRules = ORIGINAL_RULES
) -> TableStore:
    """Upsert the most recently updated version of each offer into the store at ``root``.

    Null ids are dropped. An unparseable update time counts as the oldest; ties go to the later arrival.
    """
    store = TableStore(sightings.sparkSession, root, REPLACEABLE_FACTS)
    timestamped = sightings.withColumn(
        "updated_at", parse_iso_timestamp("dateactualisation")
    )
    version_cols = ["updated_at", "arrival"]
    latest = first_per_key(
        timestamped.dropna(subset="id"), ["id"], [*map(desc_nulls_last, version_cols)]
    )
    # Within a struct, null compares as the smallest value.
    is_newer = col("held").isNull() | (struct(*version_cols) > col("held"))
    with store.change() as txn:
        latest = txn.with_held(OFFERS, latest, version_cols).filter(is_newer)
        replace_offers(txn, offer_fact(enrich(latest, rules), "origin", *version_cols))
    return store


def backfill_weeks(
    sightings: DataFrame, root: str, rules: CleaningRules = ORIGINAL_RULES
) -> TableStore:
    """Insert new offers of any age into their ISO week partitions and recompute those weeks' trend.

    The trend's ``added_offers`` counts the offers that came from pages rather than the archive.
    """
    store = TableStore(sightings.sparkSession, root, WEEKLY_TABLES)
    with store.change() as txn:
        inserted = txn.write(
            OFFERS, clean_rows(unseen(sightings, txn), rules, keep=["origin"])
        )
        affected_partitions = txn.read_partitions(OFFERS, like=inserted)
        extra_counts = {"added_offers": count_where(col("origin") == PAGES)}
        trend = summarize_salaries(
            affected_partitions, WEEK_COLUMNS, tallies=extra_counts
        ).select(
            *WEEK_COLUMNS, "nb_offres", "added_offers", to_whole_euros("median_salary")
        )
        txn.write(TREND, trend)
    return store


def replace_offers(txn: Transaction, offers: DataFrame) -> None:
    """Upsert offer fact rows by id and replace all skill rows for those ids."""
    upserted = txn.write(OFFERS, offers)
    txn.write(SKILLS, skill_fact(upserted), clearing=upserted)


def read_facts(store: TableStore) -> DataFrame:
    """Read the stored offers, with ``skills`` aggregated from the skill fact table into a string."""
    offers, skills = store.read_together(OFFERS, SKILLS)
    skill_lists = skills.groupBy("id").agg(
        format_skill_list(sort_array(collect_list("skill"))).alias("skills")
    )
    joined = null_safe_join(
        offers.drop("skills"), skill_lists.hint("merge"), ["id"], "left"
    )
    return joined.withColumn("skills", null_to_empty("skills"))


def unseen(sightings: DataFrame, txn: Transaction) -> DataFrame:
    """Deduplicate by id, keeping the first arrival, and drop ids that are already stored."""
    return txn.absent(OFFERS, first_per_key(sightings, ["id"], ["arrival"]))


def _with_arrival_order(
    rows: DataFrame, origin: str, sequence_col: str, sweep: int = -1
) -> DataFrame:
    sweep_number = lit(sweep).cast("long").alias("sweep")
    arrival = struct(sweep_number, col(sequence_col).alias("number"), "pos")
    return rows.withColumns({"origin": lit(origin), "arrival": arrival})

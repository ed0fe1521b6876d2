"""Streaming jobs over raw offers. Results are independent of micro-batch boundaries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_union,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    lit,
    pmod,
    size,
    struct,
    timestamp_seconds,
    unix_seconds,
    when,
    zeroifnull,
)

from offerscope.cleaning.facts import offer_fact
from offerscope.cleaning.offers import enrich, deduplicate_by_id
from offerscope.cleaning.rules import CORRECTED_RULES, ORIGINAL_RULES, CleaningRules
from offerscope.dashboard import kpis
from offerscope.market.lifecycle import OBSERVATION_ORDER
from offerscope.operators.joins import lookup_join
from offerscope.operators.sequences import split_into_range_chunks, with_neighbours
from offerscope.plans import incremental
from offerscope.plans.incremental import ID, OFFERS, TREND, WEEK_COLUMNS
from offerscope.sinks.store import Transaction, Table
from offerscope.sources import schemas
from offerscope.streaming.job import StreamJob
from offerscope.workspace import materialize

PAY_COUNTS = "pay_counts"
LISTED, DEMAND = "listed_skills", "skill_demand"
SIGHTINGS = "paid_sightings"
CHANGES = "salary_changes"


class OfferJob(StreamJob):
    """Base job that cleans raw offers with ``rules``, which must not change across restarts."""

    schema = schemas.RAW_OFFERS_SCHEMA
    default_rules = ORIGINAL_RULES

    def __init__(
        self, spark: SparkSession, root: str, rules: CleaningRules | None = None
    ) -> None:
        super().__init__(spark, root)
        self.rules = rules or self.default_rules


class FactTables(OfferJob):
    """Maintains both fact tables, deduplicated by id to the lowest ``seq`` seen so far."""

    tables = incremental.REPLACEABLE_FACTS

    def apply(self, batch_df: DataFrame, txn: Transaction) -> None:
        first_arrivals = _get_new_first_arrivals(batch_df, txn)
        incremental.replace_offers(
            txn, offer_fact(enrich(first_arrivals, self.rules), "seq")
        )

    def result(self) -> DataFrame:
        return incremental.read_facts(self.store)


class WeeklyTrend(OfferJob):
    """Maintains the offer count and exact median salary per creation week.

    Offers are counted by week and salary. A late row with a lower ``seq`` retracts the count of the
    row it supersedes, and only the affected weeks are recomputed.
    """

    tables = {
        OFFERS: Table(key=ID, lookup=ID),
        PAY_COUNTS: Table(lookup=WEEK_COLUMNS),
        TREND: Table(key=WEEK_COLUMNS),
    }
    tallied = (*WEEK_COLUMNS, "salary_median")

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return enrich(stream_df, self.rules).select("id", "seq", *self.tallied)

    def apply(self, batch_df: DataFrame, txn: Transaction) -> None:
        upserted = txn.write(
            OFFERS, _get_new_first_arrivals(batch_df, txn, *self.tallied)
        )
        superseded = upserted.dropna(subset="held").select("held.*")
        deltas = upserted.select(*self.tallied, lit(1).alias("offers")).union(
            superseded.select(*self.tallied, lit(-1))
        )
        net_deltas = deltas.groupBy(*self.tallied).agg(F.sum("offers").alias("offers"))
        affected_weeks = (
            txn.write(PAY_COUNTS, net_deltas).select(*WEEK_COLUMNS).distinct()
        )
        trend = kpis.weekly_trend(
            txn.read(PAY_COUNTS, matching=affected_weeks), weight="offers"
        )
        txn.write(TREND, trend.filter(col("nb_offres") > 0), clearing=affected_weeks)

    def result(self) -> DataFrame:
        return self.store.read(TREND)


class SkillDemand(OfferJob):
    """Counts distinct listed offers per skill in sliding four-week windows starting on Mondays.

    The skills already counted are stored per window and offer, so a batch increments the counts
    only for new skills. Windows with no rows in the batch are not read.
    """

    listing, tally = ("window_no", "id"), ("window_start", "skill")
    tables = {
        LISTED: Table(key=listing, lookup=listing, partition_by=("window_no",)),
        DEMAND: Table(key=tally, lookup=tally),
    }

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        # Windows align to 1970-01-01, a Thursday, by default. Offset them to start on Monday.
        window = F.window("collected_at", "28 days", "7 days", startTime="4 days")
        return (
            enrich(stream_df.dropna(subset="id"), self.rules)
            .select("id", "collected_at", explode("skills").alias("skill"))
            .select(unix_seconds(window["start"]).alias("window_no"), "id", "skill")
        )

    def apply(self, batch_df: DataFrame, txn: Transaction) -> None:
        batch_skills = batch_df.groupBy(*self.listing).agg(
            collect_set("skill").alias("skills")
        )
        stored_skills = coalesce("held.skills", array())
        merged_skills = txn.with_held(LISTED, batch_skills, ["skills"]).select(
            *self.listing,
            array_union(stored_skills, "skills").alias("skills"),
            array_except("skills", stored_skills).alias("added"),
        )
        increments = (
            txn.write(LISTED, merged_skills.filter(size("added") > 0))
            .withColumn("window_start", timestamp_seconds("window_no"))
            .withColumn("skill", explode("added"))
            .groupBy(*self.tally)
            .agg(count("*").alias("nb_offres"))
        )
        total = col("nb_offres") + zeroifnull("held.nb_offres")
        increments = txn.with_held(DEMAND, increments, ["nb_offres"])
        txn.write(DEMAND, increments.withColumn("nb_offres", total).drop("held"))

    def result(self) -> DataFrame:
        return self.store.read(DEMAND)


class SalaryChanges(OfferJob):
    """Detects salary changes between consecutive observations of an offer.

    A late row can fall between two stored ones, so each id is reprocessed from its earliest new
    observation onward, and changes that are no longer valid are retracted.
    """

    tables = {
        SIGHTINGS: Table(lookup=("id", "salt")),
        CHANGES: Table(key=("seq",), lookup=("seq",)),
    }
    default_rules = CORRECTED_RULES
    min_change = 1.0
    # Each id's observations are salted across up to this many buckets to limit hot-key skew.
    salts = 16

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        with_salary = enrich(stream_df.dropna(subset="id"), self.rules).dropna(
            subset="salary_median"
        )
        salt = pmod(F.hash("seq"), lit(self.salts)).alias("salt")
        return with_salary.select("id", *OBSERVATION_ORDER, "salary_median", salt)

    def apply(self, batch_df: DataFrame, txn: Transaction) -> None:
        new_rows = txn.write(SIGHTINGS, batch_df)
        all_salts = explode(lit(list(range(self.salts)))).alias("salt")
        lookup_keys = new_rows.select("id").distinct().select("id", all_salts)
        history = materialize(txn.read(SIGHTINGS, matching=lookup_keys))
        candidates = txn.with_held(
            CHANGES, _get_salary_history_since(history, new_rows), ["old_salary"]
        )
        is_change = F.abs(col("new_salary") - col("old_salary")) >= self.min_change
        is_stored = col("held.old_salary").eqNullSafe(col("old_salary"))
        txn.write(
            CHANGES,
            candidates.filter(is_change & ~is_stored).drop("held"),
            clearing=candidates.filter(~is_change & col("held").isNotNull()),
        )

    def result(self) -> DataFrame:
        return self.store.read(CHANGES)


def _get_salary_history_since(
    observations: DataFrame, new_rows: DataFrame
) -> DataFrame:
    """Return old and new salary per observation, starting at each id's earliest in ``new_rows``."""
    start_times = new_rows.groupBy("id").agg(F.min("collected_at").alias("since"))
    is_affected = col("collected_at") >= col("since")
    # Deduplicate, and keep only the latest of each id's observations before its start time.
    history = (
        lookup_join(observations, start_times, ["id"], spread_by="seq")
        .groupBy("id", "since", when(is_affected, col("seq")))
        .agg(F.max(struct(*OBSERVATION_ORDER, "salary_median")).alias("sighting"))
        .select("id", "since", "sighting.*")
    )
    chunks = split_into_range_chunks(history, "id", OBSERVATION_ORDER)
    return (
        with_neighbours(chunks, "id", OBSERVATION_ORDER, ["salary_median"])
        .filter(is_affected)
        .select(
            "seq",
            "id",
            col("collected_at").alias("changed_at"),
            col("previous.salary_median").alias("old_salary"),
            col("salary_median").alias("new_salary"),
        )
    )


def _get_new_first_arrivals(
    batch_df: DataFrame, txn: Transaction, *stored_columns: str
) -> DataFrame:
    """Return rows with a new lowest ``seq`` for their id, with any superseded row in ``held``."""
    candidates = txn.with_held(
        OFFERS, deduplicate_by_id(batch_df), ["seq", *stored_columns]
    )
    return candidates.filter(col("held").isNull() | (col("seq") < col("held.seq")))

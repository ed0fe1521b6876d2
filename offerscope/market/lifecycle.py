"""Offer lifecycle analytics: version history, churn, survival and open offer counts.

Windows either run over days, weeks or collection dates, so the date range bounds their size, or use
:mod:`offerscope.operators.sequences`. No window partition grows with the number of offers per key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    avg,
    coalesce,
    col,
    collect_set,
    count_if,
    create_map,
    date_sub,
    datediff,
    desc,
    explode,
    expr,
    floor,
    inline,
    lag,
    lead,
    lit,
    posexplode,
    product,
    sequence,
    sort_array,
    struct,
    when,
)

from offerscope.cleaning.offers import enrich, deduplicate_with_stats
from offerscope.cleaning.rules import ORIGINAL_RULES, CleaningRules
from offerscope.functions.arrays import zip_with_previous
from offerscope.functions.dates import to_utc_date, week_start
from offerscope.functions.text import is_non_empty
from offerscope.operators.sequences import (
    CHUNK_COLUMN,
    split_into_range_chunks,
    with_neighbours,
)
from offerscope.workspace import materialize

OBSERVATION_ORDER = ("collected_at", "seq")
TRACKED_COLUMNS = ("title", "contract_type", "city", "salary_median", "is_remote")


def build_version_history(
    raw: DataFrame, rules: CleaningRules = ORIGINAL_RULES
) -> DataFrame:
    """Collapse an offer's consecutive observations with equal tracked columns into one version.

    This is a type 2 slowly changing dimension (SCD2): a version is valid from its first observation
    until that of the next version. Reverting to earlier values starts a new version.
    """
    state = struct(*TRACKED_COLUMNS).alias("state")
    observations = enrich(raw.dropna(subset="id"), rules).select(
        "id", *OBSERVATION_ORDER, state
    )
    # Range chunking samples its input first, so materialize to avoid parsing every text twice.
    observations = materialize(observations)
    # Deduplicate within the shuffle that the windows already require.
    chunks = (
        split_into_range_chunks(observations, "id", OBSERVATION_ORDER)
        .repartition(CHUNK_COLUMN, "id")
        .distinct()
    )
    rows = with_neighbours(chunks, "id", OBSERVATION_ORDER, ["state", "collected_at"])

    # Emit a boundary before each id's first observation and after each run of identical states.
    # Two consecutive boundaries delimit a version.
    position = col("position")
    start_boundary = struct(
        (position - 1).alias("after"), col("collected_at").alias("at")
    )
    end_boundary = struct(
        position.alias("after"), col("following.collected_at").alias("at")
    )
    is_run_end = ~col("state").eqNullSafe(col("following.state"))
    boundaries = array_compact(
        array(when(position == 1, start_boundary), when(is_run_end, end_boundary))
    )
    boundaries = rows.select(CHUNK_COLUMN, "id", "state", inline(boundaries))
    return (
        with_neighbours(boundaries, "id", ["after"], ["after", "at"])
        .filter(position > 1)
        .select(
            "id",
            (position - 1).alias("version_no"),
            "state.*",
            col("previous.at").alias("valid_from"),
            col("at").alias("valid_to"),
            (col("after") - col("previous.after")).alias("sightings"),
        )
    )


def compute_collection_changes(raw: DataFrame) -> DataFrame:
    """Count new, retained, returned and withdrawn offers for each collection date."""
    transitions = (
        raw.dropna(subset="id")
        .groupBy("id")
        .agg(sort_array(collect_set(to_utc_date("collected_at"))).alias("days"))
        .select(inline(zip_with_previous("days", "collection_date", "seen_before")))
        .groupBy("collection_date", "seen_before")
        .count()
    )
    new_count = when(col("seen_before").isNull(), col("count")).otherwise(0)
    collections = transitions.groupBy("collection_date").agg(
        F.sum("count").alias("listed"),
        F.sum(new_count).alias("new_offers"),
        F.max(struct("seen_before", "count")).alias("latest"),
    )
    date_window = Window.orderBy("collection_date")
    is_consecutive = col("latest.seen_before") == lag("collection_date").over(
        date_window
    )
    retained_count = when(is_consecutive, col("latest.count")).otherwise(0)
    return collections.select(
        "collection_date",
        "listed",
        "new_offers",
        retained_count.alias("kept"),
        (col("listed") - col("new_offers") - retained_count).alias("returned"),
        (lag("listed", default=0).over(date_window) - retained_count).alias(
            "withdrawn"
        ),
    )


def survival(raw: DataFrame) -> DataFrame:
    """Compute the Kaplan-Meier survival curve of listing duration in weeks, per contract type.

    Offers seen on the last collection date are right-censored: they count as at risk, not closed.
    """
    last_seen_date = to_utc_date("last_seen")
    weeks_listed = floor(datediff(last_seen_date, to_utc_date("first_seen")) / 7) + 1
    is_open = last_seen_date == raw.agg(to_utc_date(F.max("collected_at"))).scalar()
    counts = (
        enrich(deduplicate_with_stats(raw.dropna(subset="id")))
        .withColumn("is_open", is_open)
        .groupBy("contract_type", weeks_listed.alias("weeks_listed"))
        .agg(
            count_if(~col("is_open")).alias("closed"),
            count_if("is_open").alias("still_open"),
        )
    )
    contract_window = Window.partitionBy("contract_type")
    closed = col("closed")
    at_risk = F.sum(closed + col("still_open")).over(
        contract_window.orderBy(desc("weeks_listed"))
    )
    curve = product(1 - closed / col("at_risk")).over(
        contract_window.orderBy("weeks_listed")
    )
    return counts.withColumn("at_risk", at_risk).select(
        "contract_type",
        "weeks_listed",
        "at_risk",
        "closed",
        "still_open",
        curve.alias("survival"),
    )


def count_daily_open_offers(
    raw: DataFrame, rules: CleaningRules = ORIGINAL_RULES
) -> DataFrame:
    """Count open offers per department and day, and how many open or close on that day.

    An offer is open from its creation through its last observation. Each offer emits two events
    rather than a row per day; days without events are filled in only after aggregation.
    """
    start_date = to_utc_date("date_creation")
    end_date = to_utc_date("last_seen")
    events = create_map(lit(True), start_date, lit(False), end_date)
    daily_counts = (
        enrich(deduplicate_with_stats(raw.dropna(subset="id")), rules)
        .filter(is_non_empty("department") & (start_date <= end_date))
        .select("department", explode(events).alias("opening", "day"))
        .groupBy("department", "day")
        .agg(
            count_if("opening").alias("inflow"),
            count_if(~col("opening")).alias("outflow"),
        )
    )
    department_window = Window.partitionBy("department").orderBy("day")
    day = col("day")
    open_at_day_end = col("overnight")
    daily_counts = daily_counts.withColumns(
        {
            "overnight": F.sum(col("inflow") - col("outflow")).over(department_window),
            "next_day": lead(day).over(department_window),
        }
    )
    fill_end_date = when(open_at_day_end > 0, date_sub("next_day", 1)).otherwise(day)
    opened_count = when(col("open_date") == day, col("inflow")).otherwise(0)
    closed_count = when(col("open_date") == day, col("outflow")).otherwise(0)
    return daily_counts.withColumn(
        "open_date", explode(sequence(day, fill_end_date))
    ).select(
        "department",
        "open_date",
        (open_at_day_end + closed_count).alias("open_offers"),
        opened_count.alias("first_day"),
        closed_count.alias("last_day"),
    )


def build_weekly_series(offers: DataFrame, smoothing_weeks: int = 4) -> DataFrame:
    """Count new offers per department and week, filling gaps with zero and adding trend columns."""
    counts = (
        offers.filter(is_non_empty("department"))
        .dropna(subset="date_creation")
        .groupBy("department", week_start("date_creation").alias("week_start"))
        .count()
    )
    department_window = Window.partitionBy("department").orderBy("week_start")
    fill_end_date = coalesce(
        date_sub(lead("week_start").over(department_window), 1), "week_start"
    )
    weeks = sequence("week_start", "until", expr("INTERVAL 7 DAYS"))
    count = col("nb_offres")
    return (
        counts.withColumn("until", fill_end_date)
        .select(
            "department", "count", posexplode(weeks).alias("weeks_later", "week_start")
        )
        .withColumn(
            "nb_offres", when(col("weeks_later") == 0, col("count")).otherwise(0)
        )
        .select(
            "department",
            "week_start",
            count,
            avg(count)
            .over(department_window.rowsBetween(1 - smoothing_weeks, 0))
            .alias("moving_avg"),
            (count - lag(count).over(department_window)).alias("weekly_change"),
            F.sum(count).over(department_window).alias("running_total"),
        )
    )

"""Forecast weekly demand per skill."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    date_add,
    datediff,
    explode,
    floor,
    lit,
    map_from_entries,
    sequence,
    struct,
    try_divide,
    try_element_at,
    when,
    zeroifnull,
)

from offerscope.dashboard.summaries import count_skills_by_group
from offerscope.functions.dates import to_utc_date
from offerscope.workspace import materialize

# Total offer volume is seasonal, while the skill mix drifts slowly.
VOLUME_WEEKS = 8
SHARE_HALF_LIFE_WEEKS = 8
# AR(1) coefficient: the fraction of the deviation from mean volume that remains after one week.
PERSISTENCE = 0.6


def skill_demand(offers: DataFrame, cutoff: date, horizon: int = 8) -> DataFrame:
    """Return ``forecast`` and ``actual`` new offer counts per skill and week, starting at ``cutoff``.

    Weekly counts per skill are noisy, so the forecast is top-down: total volume, which reverts
    from its latest value to its recent mean, multiplied by the skill's exponentially smoothed
    share. The forecast uses only offers created before the cutoff.
    """
    week = col("week_no")
    volume = col("group_offers")
    weeks_from_cutoff = floor(datediff(to_utc_date("date_creation"), lit(cutoff)) / 7)
    dated = offers.dropna(subset="date_creation").withColumn(
        "week_no", weeks_from_cutoff
    )
    weekly_counts = materialize(count_skills_by_group(dated, ["week_no"]))

    def trailing_mean(n_weeks: int) -> Column:
        return F.sum(when(week.between(-n_weeks, -1), volume).otherwise(0)) / n_weeks

    def exp_weighted_sum(value: Column) -> Column:
        return F.sum(when(week < 0, value * F.pow(2, week / SHARE_HALF_LIFE_WEEKS)))

    market_stats = weekly_counts.agg(
        struct(
            trailing_mean(VOLUME_WEEKS).alias("usual"),
            trailing_mean(1).alias("latest"),
            exp_weighted_sum(volume).alias("smoothed"),
        )
    ).scalar()
    actuals = collect_list(when(week.between(0, horizon - 1), struct(week, "count")))
    skill_stats = (
        weekly_counts.select(week, explode("per_skill").alias("skill", "count"))
        .groupBy("skill")
        .agg(
            exp_weighted_sum(col("count")).alias("smoothed"),
            map_from_entries(actuals).alias("seen"),
        )
        .dropna(subset="smoothed")
        .withColumn("market", market_stats)
    )

    baseline = col("market.usual")
    latest = col("market.latest")
    share = zeroifnull(try_divide("smoothed", "market.smoothed"))
    return skill_stats.withColumn(
        "week_no", explode(sequence(lit(0), lit(horizon - 1)))
    ).select(
        "skill",
        date_add(lit(cutoff), 7 * week).alias("week_start"),
        zeroifnull(try_element_at("seen", week)).alias("actual"),
        (share * (baseline + (latest - baseline) * F.pow(PERSISTENCE, week + 1))).alias(
            "forecast"
        ),
    )

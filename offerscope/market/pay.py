"""Salary analytics by skill, role and location. All functions expect one row per offer."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    create_map,
    exp,
    explode,
    least,
    lit,
    log,
    percentile_approx,
    struct,
    try_divide,
    try_element_at,
    when,
    zeroifnull,
)

from offerscope.cleaning.rules import SKILLS
from offerscope.dashboard.summaries import (
    SALARY_BUCKET_WIDTH,
    summarize_salaries,
    count_skills_by_group,
)
from offerscope.functions.dates import month_start
from offerscope.functions.figures import MIN_SAMPLE_SIZE
from offerscope.functions.places import in_capital_region
from offerscope.functions.text import is_non_empty
from offerscope.market.roles import with_role
from offerscope.operators.joins import lookup_join
from offerscope.operators.quantiles import group_quantiles
from offerscope.workspace import materialize

BENCHMARK_QUANTILES = {"p10": 0.1, "p25": 0.25, "p50": 0.5, "p75": 0.75, "p90": 0.9}
SKETCH_QUANTILES = {"p10": 0.1, "p50": 0.5, "p90": 0.9}


def compute_skill_premium(
    offers: DataFrame, vocabulary: Sequence[str] = SKILLS
) -> DataFrame:
    """Compute the exact median salaries of offers with and without each skill, and their ratio.

    Offers are pre-aggregated by salary; counts without a skill are derived by subtraction.
    """
    salaries = count_skills_by_group(
        offers.dropna(subset="salary_median"), ["salary_median"]
    )
    skill_count = zeroifnull(try_element_at("per_skill", "skill"))
    counts_by_presence = create_map(
        lit(True), skill_count, lit(False), col("group_offers") - skill_count
    )
    counts = salaries.withColumn("skill", explode(lit(list(vocabulary)))).select(
        "skill",
        "salary_median",
        explode(counts_by_presence).alias("has_skill", "offers"),
    )
    has_skill = col("has_skill")
    offer_count = col("nb_offres")
    median = col("median_salary")
    return (
        summarize_salaries(counts, ["skill", "has_skill"], weight="offers")
        .groupBy("skill")
        .agg(
            F.max(when(has_skill, offer_count)).alias("offers_with"),
            F.max(when(~has_skill, offer_count)).alias("offers_without"),
            F.max(when(has_skill, median)).alias("median_with"),
            F.max(when(~has_skill, median)).alias("median_without"),
        )
        .filter(col("offers_with") > 0)
        .withColumns(
            {
                "pay_ratio": try_divide("median_with", "median_without"),
                "low_sample": least("offers_with", "offers_without") < MIN_SAMPLE_SIZE,
            }
        )
    )


def compute_role_benchmarks(offers: DataFrame, role_keywords: DataFrame) -> DataFrame:
    """Compute exact salary percentiles for each role and experience level."""
    keys = ["role_name", "experience_required"]
    summary = summarize_salaries(
        with_role(offers, role_keywords), keys, quantiles=BENCHMARK_QUANTILES
    )
    return summary.withColumn("low_sample", col("offers_with_salary") < MIN_SAMPLE_SIZE)


def compute_monthly_index(offers: DataFrame, role_keywords: DataFrame) -> DataFrame:
    """Decompose monthly advertised salaries into like-for-like changes and job mix effects.

    Peer groups are defined by role, experience and whether the offer is in the capital region.
    ``raw_index`` compares a month's geometric mean salary with that of all months, ``pay_index``
    compares each offer with its peer group, and ``mix_index`` is the residual. All three are derived
    from sums per month and peer group.
    """
    offers_with_salary = with_role(
        offers.dropna(subset=["salary_median", "date_creation"]), role_keywords
    )
    in_capital = coalesce(in_capital_region(), lit(False))
    peer_month_totals = offers_with_salary.groupBy(
        struct("role_name", "experience_required", in_capital).alias("peers"),
        month_start("date_creation").alias("month_start"),
    ).agg(count("*").alias("offers"), F.sum(log("salary_median")).alias("log_pay"))

    def mean_log_pay_over(*keys: str) -> Column:
        """Average log salary by ``keys``. The number of months bounds each window partition."""
        window = Window.partitionBy(*keys)
        return F.sum("log_pay").over(window) / F.sum("offers").over(window)

    offer_count = col("offers")
    log_pay = col("log_pay")
    monthly_totals = (
        peer_month_totals.withColumn(
            "expected", offer_count * mean_log_pay_over("peers")
        )
        .groupBy("month_start")
        .agg(*(F.sum(name).alias(name) for name in ("offers", "log_pay", "expected")))
    )
    raw_index = 100 * exp(log_pay / offer_count - mean_log_pay_over())
    pay_index = 100 * exp((log_pay - col("expected")) / offer_count)
    return monthly_totals.select(
        "month_start",
        offer_count.alias("offers_with_salary"),
        raw_index.alias("raw_index"),
        pay_index.alias("pay_index"),
        (100 * raw_index / pay_index).alias("mix_index"),
        (offer_count < MIN_SAMPLE_SIZE).alias("low_sample"),
    )


def find_outliers(offers: DataFrame, max_deviations: float = 5.0) -> DataFrame:
    """Find salary outliers among offers with the same contract type and experience level.

    Distance from the group median is measured in median absolute deviations (``peer_mad``), which
    are robust to the outliers themselves. Groups below the minimum sample size are skipped.
    """
    peer_group = struct("contract_type", "experience_required").alias("peers")
    offers_with_salary = materialize(
        offers.dropna(subset="salary_median").select(
            "id", "salary_label", "salary_median", peer_group
        )
    )
    peer_medians = (
        summarize_salaries(offers_with_salary, ["peers"])
        .filter(col("nb_offres") >= MIN_SAMPLE_SIZE)
        .select("peers", col("median_salary").alias("peer_median"))
    )
    deviation = F.abs(col("salary_median") - col("peer_median"))
    peer_stats = group_quantiles(
        lookup_join(
            offers_with_salary, peer_medians, ["peers"], spread_by="id"
        ).withColumn("deviation", deviation),
        ["peers", "peer_median"],
        "deviation",
        {"peer_mad": 0.5},
        band_width=SALARY_BUCKET_WIDTH,
    )
    return (
        lookup_join(offers_with_salary, peer_stats, ["peers"], spread_by="id")
        .filter(deviation > max_deviations * col("peer_mad"))
        .drop("peers")
    )


def estimate_quantiles(offers: DataFrame, accuracy: int = 500) -> DataFrame:
    """Estimate salary quantiles per skill, by department and nationally (null department).

    Estimates use fixed-size sketches, with a relative rank error of at most ``1 / accuracy``.
    """
    skill_salaries = offers.filter(
        col("salary_median").isNotNull() & is_non_empty("department")
    ).select(explode("skills").alias("skill"), "department", "salary_median")
    quantiles = percentile_approx(
        "salary_median", list(SKETCH_QUANTILES.values()), accuracy
    )
    return skill_salaries.groupingSets(
        [["skill", "department"], ["skill"]], "skill", "department"
    ).agg(
        count("*").alias("offers_with_salary"),
        *(quantiles[index].alias(name) for index, name in enumerate(SKETCH_QUANTILES)),
    )

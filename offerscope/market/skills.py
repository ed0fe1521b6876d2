"""Skill co-occurrence, trends and demand by department. Inputs must have one row per offer."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from fractions import Fraction
from math import ceil

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array_append,
    array_distinct,
    array_prepend,
    array_remove,
    col,
    collect_list,
    collect_set,
    count_if,
    desc,
    explode,
    lag,
    lit,
    lower,
    map_from_entries,
    posexplode,
    rank,
    size,
    sort_array,
    struct,
    transform,
    try_element_at,
    when,
    zeroifnull,
)

from offerscope.cleaning.rules import SKILLS
from offerscope.dashboard.kpis import order_by_offer_count
from offerscope.dashboard.summaries import count_skills_by_group
from offerscope.functions import dates
from offerscope.functions.skills import format_skill_list
from offerscope.functions.text import is_non_empty, null_to_empty, words
from offerscope.operators.ranking import top_per_key
from offerscope.workspace import materialize

# Sentinel item added to every offer, so that its count equals the total number of offers.
_ALL_OFFERS_KEY = ""


def compute_cooccurrence(offers: DataFrame) -> DataFrame:
    """Return co-occurring skill pairs with their ``lift`` and Jaccard index.

    Pairs are generated once per distinct skill list, and the vocabulary size bounds their number.
    """
    skill_lists = offers.groupBy(
        array_prepend("skills", _ALL_OFFERS_KEY).alias("skills")
    ).count()
    counts = materialize(
        skill_lists.select("*", posexplode("skills").alias("place", "skill_a"))
        .withColumn(
            "skill_b", explode(F.slice("skills", col("place") + 1, size("skills")))
        )
        .groupBy("skill_a", "skill_b")
        .agg(F.sum("count").alias("nb_offres"))
    )
    skill_a = col("skill_a")
    skill_b = col("skill_b")
    pair_count = col("nb_offres")
    marginal_counts = _as_map(
        counts.filter(skill_a == _ALL_OFFERS_KEY), "skill_b", "nb_offres"
    )
    count_a, count_b, total = (
        col("alone")[key] for key in (skill_a, skill_b, _ALL_OFFERS_KEY)
    )
    return (
        counts.filter((skill_a != _ALL_OFFERS_KEY) & (skill_a != skill_b))
        .withColumn("alone", marginal_counts)
        .select(
            skill_a,
            skill_b,
            pair_count,
            count_a.alias("offers_a"),
            count_b.alias("offers_b"),
            (
                pair_count.cast("double") * total / (count_a.cast("double") * count_b)
            ).alias("lift"),
            (pair_count / (count_a + count_b - pair_count)).alias("jaccard"),
        )
    )


def compute_monthly_trend(offers: DataFrame) -> DataFrame:
    """Return each skill's share, rank and previous-month share for every calendar month with offers."""
    dated = offers.withColumn("month_start", dates.month_start("date_creation"))
    monthly_counts = materialize(
        count_skills_by_group(dated.dropna(subset="month_start"), ["month_start"])
    )
    all_skills = (
        monthly_counts.select(explode("per_skill")).agg(collect_set("key")).scalar()
    )
    shares = (
        monthly_counts.withColumn("skills", all_skills)
        .withColumn("skill", explode("skills"))
        .withColumn("nb_offres", zeroifnull(try_element_at("per_skill", "skill")))
        .withColumn("offer_share", col("nb_offres") / col("group_offers"))
        .select("month_start", "skill", "nb_offres", "offer_share")
    )
    rank_window = Window.partitionBy("month_start").orderBy(desc("nb_offres"))
    skill_window = Window.partitionBy("skill").orderBy("month_start")
    is_consecutive = lag("month_start").over(skill_window) == add_months(
        "month_start", -1
    )
    return shares.withColumns(
        {
            "skill_rank": rank().over(rank_window).cast("long"),
            "previous_share": when(
                is_consecutive, lag("offer_share").over(skill_window)
            ),
        }
    )


def top_by_department(offers: DataFrame, k: int = 5) -> DataFrame:
    """Return the top ``k`` skills per department; ``specialisation`` is local / national share."""
    departments = materialize(
        count_skills_by_group(offers.filter(is_non_empty("department")), ["department"])
    )
    local_counts = departments.select(
        "department", explode("per_skill").alias("skill", "nb_offres"), "group_offers"
    )
    national_counts = _as_map(
        local_counts.groupBy("skill").agg(F.sum("nb_offres").alias("n")), "skill", "n"
    )
    national_share = (
        national_counts[col("skill")] / departments.agg(F.sum("group_offers")).scalar()
    )
    local_share = col("nb_offres") / col("group_offers")
    return top_per_key(
        local_counts, ["department"], order_by_offer_count("skill"), k, "skill_rank"
    ).select(
        "department",
        col("skill_rank").cast("long"),
        "skill",
        "nb_offres",
        local_share.alias("local_share"),
        (local_share / national_share).alias("specialisation"),
    )


def emerging_terms(
    offers: DataFrame,
    since: date,
    k: int = 50,
    min_recent_offers: int = 5,
    known_terms: Sequence[str] = SKILLS,
) -> DataFrame:
    """Return the ``k`` terms not in ``known_terms`` whose offer share grew most from ``since`` on.

    Add-one smoothing keeps ``growth`` finite for previously unseen terms.
    """
    terms = array_distinct(words(lower(null_to_empty("description")), min_length=3))
    term = col("term")
    recent_count = col("recent_offers")
    earlier_count = col("earlier_offers")
    is_total = term == _ALL_OFFERS_KEY
    counts = materialize(
        offers.dropna(subset="date_creation")
        .withColumn("is_recent", dates.to_utc_date("date_creation") >= since)
        .select(
            "is_recent", explode(array_append(terms, _ALL_OFFERS_KEY)).alias("term")
        )
        .groupBy("term")
        .agg(
            count_if("is_recent").alias("recent_offers"),
            count_if(~col("is_recent")).alias("earlier_offers"),
        )
        .filter(is_total | (recent_count >= min_recent_offers))
    )
    # Rank on a single division of two integers so that equal ratios tie exactly in floating point.
    odds = (recent_count + 1) / (earlier_count + 1)
    return (
        counts.filter(~is_total & ~term.isin(*known_terms) & term.rlike(r"\P{Nd}"))
        .orderBy(odds.desc(), term)
        .limit(k)
        .withColumn("growth", odds / counts.filter(is_total).select(odds).scalar())
    )


def mine_frequent_itemsets(
    offers: DataFrame, min_share: Fraction = Fraction(1, 100), min_offers: int = 3
) -> DataFrame:
    """Mine frequent itemsets of two or more skills with FP-growth.

    ``is_closed`` is true if no proper superset has the same support.
    """
    transactions = materialize(offers.select("skills"))
    total = transactions.count()
    min_count = max(min_offers, ceil(total * min_share))
    # FP-growth takes a fraction and rounds the count up; subtracting 0.5 guards against float error.
    min_support = (min_count - 0.5) / max(total, min_count)
    model = FPGrowth(itemsCol="skills", minSupport=min_support).fit(transactions)
    itemsets = materialize(
        model.freqItemsets.filter(
            (size("items") > 1) & (col("freq") >= min_count)
        ).select(sort_array("items").alias("items"), col("freq").alias("nb_offres"))
    )
    leave_one_out = transform("items", lambda item: array_remove("items", item))
    subsets = itemsets.select(
        explode(leave_one_out).alias("items"), "nb_offres"
    ).distinct()
    non_closed_keys = subsets.withColumn("absorbed", lit(True))
    return itemsets.join(non_closed_keys, ["items", "nb_offres"], "left").select(
        format_skill_list("items").alias("skills"),
        size("items").alias("set_size"),
        "nb_offres",
        col("absorbed").isNull().alias("is_closed"),
    )


def _as_map(df: DataFrame, key_col: str, value_col: str) -> Column:
    """Aggregate a DataFrame with one row per vocabulary term into a map-valued scalar subquery."""
    return df.agg(map_from_entries(collect_list(struct(key_col, value_col)))).scalar()

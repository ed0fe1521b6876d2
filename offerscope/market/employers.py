"""Employer analytics: profiles, market concentration, corporate groups and active counts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    ceil,
    col,
    collect_list,
    concat,
    count,
    count_distinct,
    date_add,
    explode,
    greatest,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    least,
    lit,
    lower,
    max_by,
    nullif,
    sequence,
    sort_array,
    struct,
    substr,
    zeroifnull,
)

from offerscope.dashboard.summaries import count_where, summarize_salaries
from offerscope.functions.dates import week_start
from offerscope.functions.skills import format_skill_list
from offerscope.functions.text import is_non_empty, null_to_empty, normalize_whitespace
from offerscope.operators.components import connected_components
from offerscope.operators.joins import lookup_join
from offerscope.workspace import materialize

# Sketches have 2 ** 14 registers: at most 16 KB each, for a standard error of 0.8%.
SKETCH_PRECISION = 14

# Node types in the employer graph. Each node id is prefixed with its type.
_NAME, _SPELLING, _WEB_SITE = "n", "s", "w"


def build_employer_profiles(offers: DataFrame, top_skills: int = 3) -> DataFrame:
    """Summarize each named employer's offers, departments, dates, pay, remote share and skills."""
    employer_offers = materialize(
        offers.filter(is_non_empty("company_name")).select(
            "company_name",
            "department",
            "date_creation",
            "salary_median",
            "is_remote",
            "skills",
        )
    )
    aggregations = {
        "first_created": (F.min, "date_creation"),
        "last_created": (F.max, "date_creation"),
        "remote": count_where(col("is_remote")),
    }
    department_counts = employer_offers.groupBy("company_name").agg(
        count_distinct(nullif("department", lit(""))).alias("nb_departments")
    )
    ranked_skills = sort_array(collect_list(struct(-col("count"), "skill")))["skill"]
    top_skills_by_employer = (
        employer_offers.select("company_name", explode("skills").alias("skill"))
        .groupBy("company_name", "skill")
        .count()
        .groupBy("company_name")
        .agg(
            format_skill_list(F.slice(ranked_skills, 1, top_skills)).alias("top_skills")
        )
    )
    return (
        summarize_salaries(employer_offers, ["company_name"], tallies=aggregations)
        .join(department_counts, "company_name")
        .join(top_skills_by_employer, "company_name", "left")
        .select(
            "company_name",
            "nb_offres",
            "nb_departments",
            "first_created",
            "last_created",
            "median_salary",
            (col("remote") / col("nb_offres")).alias("remote_share"),
            null_to_empty("top_skills").alias("top_skills"),
        )
    )


def compute_concentration(offers: DataFrame) -> DataFrame:
    """Compute employer concentration per department.

    Returns the Herfindahl index, the top employer and the number of employers needed to cover half
    the offers. Employers with the same offer count are ranked as one tier. A department with ``n``
    offers has fewer than ``sqrt(2n)`` tiers, so even the largest sorts only a few rows.
    """
    tiers = (
        offers.filter(is_non_empty("department") & is_non_empty("company_name"))
        .groupBy("department", "company_name")
        .agg(count("*").alias("size"))
        .groupBy("department", "size")
        .agg(count("*").alias("members"), F.min("company_name").alias("first_name"))
    )
    offer_count = col("size")
    employer_count = col("members")
    total_offers = col("nb_offres")
    department_window = Window.partitionBy("department")
    larger_tiers_window = department_window.orderBy(offer_count.desc()).rowsBetween(
        Window.unboundedPreceding, -1
    )
    tiers = tiers.withColumns(
        {
            "nb_offres": F.sum(offer_count * employer_count).over(department_window),
            "held_by_larger": zeroifnull(
                F.sum(offer_count * employer_count).over(larger_tiers_window)
            ),
        }
    )
    remaining_to_half = greatest(total_offers / 2 - col("held_by_larger"), lit(0))
    return tiers.groupBy("department", "nb_offres").agg(
        F.sum(employer_count).alias("employers"),
        F.sum(employer_count * F.pow(offer_count / total_offers, 2)).alias("hhi"),
        max_by("first_name", offer_count).alias("top_employer"),
        F.sum(least(employer_count, ceil(remaining_to_half / offer_count))).alias(
            "employers_for_half"
        ),
    )


def resolve_employer_groups(raw: DataFrame) -> DataFrame:
    """Map each raw employer name to a group, linking names by normalized spelling and website.

    Names are linked through a node for the shared spelling or website rather than pairwise, so a
    website shared by a million names adds only a million edges.
    """

    def make_node_id(node_type: str, value: Column) -> Column:
        return concat(lit(node_type), nullif(value, lit("")))

    name = col("nom")
    link_nodes = array(
        make_node_id(_SPELLING, col("spelling")), make_node_id(_WEB_SITE, col("url"))
    )
    edges = (
        raw.select("entreprise.nom", "entreprise.url")
        .distinct()
        .withColumn("spelling", normalize_whitespace(lower(name)))
        .filter(name.rlike(r"(?U)\S"))
        .select(make_node_id(_NAME, name), explode(array_compact(link_nodes)))
    )
    names = (
        connected_components(edges)
        .filter(col("node").startswith(_NAME))
        .withColumn("company_name", substr("node", lit(2)))
    )
    groups = names.groupBy("component").agg(
        F.min("company_name").alias("group_name"), count("*").alias("group_size")
    )
    return lookup_join(names, groups, ["component"], spread_by="company_name").select(
        "company_name", "group_name", "group_size"
    )


def build_weekly_sketches(offers: DataFrame) -> DataFrame:
    """Build a HyperLogLog ``sketch`` of employer names per department and creation week."""
    return (
        offers.filter(is_non_empty("department") & is_non_empty("company_name"))
        .dropna(subset="date_creation")
        .groupBy("department", week_start("date_creation").alias("week_start"))
        .agg(hll_sketch_agg("company_name", SKETCH_PRECISION).alias("sketch"))
    )


def estimate_active_employers(sketches: DataFrame, weeks: int = 13) -> DataFrame:
    """Estimate distinct employers over the trailing ``weeks`` weeks by merging weekly sketches.

    Returns one row per input sketch, plus a national row (null department) for each week.
    """
    national_sketches = sketches.groupBy("week_start").agg(
        hll_union_agg("sketch").alias("sketch")
    )
    return (
        sketches.unionByName(national_sketches, allowMissingColumns=True)
        .withColumn("age", explode(sequence(lit(0), lit(weeks - 1))))
        .groupBy(
            "department", date_add("week_start", 7 * col("age")).alias("week_start")
        )
        .agg(
            hll_sketch_estimate(hll_union_agg("sketch")).alias("employers"),
            F.min("age").alias("youngest"),
        )
        .filter(col("youngest") == 0)
        .drop("youngest")
    )

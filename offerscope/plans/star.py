"""The star schema: two fact tables with employer, place, contract, skill and date dimensions.

Loads are append-only. New surrogate keys continue from the current maximum, so existing keys never
change. All tables are committed atomically, so a fact never references a missing dimension member.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    coalesce,
    col,
    collect_list,
    concat_ws,
    date_from_unix_date,
    explode,
    extract,
    lit,
    month,
    sequence,
    sort_array,
    struct,
    unix_date,
    weekofyear,
    year,
    zeroifnull,
)

from offerscope.cleaning.offers import enrich
from offerscope.cleaning.rules import ORIGINAL_RULES, CleaningRules
from offerscope.concurrency import map_concurrently
from offerscope.functions.dates import to_utc_date
from offerscope.functions.skills import format_skill_list
from offerscope.functions.text import null_to_empty
from offerscope.operators.joins import lookup_join, null_safe_join
from offerscope.operators.sequences import with_row_number
from offerscope.plans.incremental import ID, OFFERS, SKILLS, unseen
from offerscope.plans.layout import WarehouseLayout
from offerscope.sinks.catalog import replace_table
from offerscope.sinks.store import Transaction, Table, TableStore
from offerscope.workspace import materialize

CALENDAR, DATE_KEY = "dim_calendar", "date_key"
UNKNOWN_DATE_KEY = 0


@dataclass(frozen=True)
class Dimension:
    """A dimension with one member per natural key (``columns``). Null and empty string are distinct."""

    name: str
    columns: tuple[str, ...]

    @property
    def table(self) -> str:
        return f"dim_{self.name}"

    @property
    def key(self) -> str:
        return f"{self.name}_key"

    def keyed(self, df: DataFrame, members: DataFrame) -> DataFrame:
        """Replace the natural key columns in ``df`` with the surrogate key from ``members``."""
        natural_key = struct(*self.columns).alias("_value")
        key_lookup = members.select(natural_key, self.key)
        joined = lookup_join(
            df.select("*", natural_key), key_lookup, ["_value"], spread_by="id"
        )
        return joined.drop("_value", *self.columns)


EMPLOYER = Dimension("employer", ("company_name",))
PLACE = Dimension("place", ("department", "city"))
CONTRACT = Dimension("contract", ("contract_type",))
SKILL = Dimension("skill", ("skill",))
OFFER_DIMENSIONS = (EMPLOYER, PLACE, CONTRACT)
DIMENSIONS = (*OFFER_DIMENSIONS, SKILL)

STAR_TABLES = {
    OFFERS: Table(lookup=ID),
    SKILLS: Table(),
    CALENDAR: Table(lookup=(DATE_KEY,)),
    **{dimension.table: Table(lookup=dimension.columns) for dimension in DIMENSIONS},
}

_OFFER_MEASURES = ("id", "origin", "title", "is_remote", "salary_median")


class ReferentialIntegrityError(RuntimeError):
    """A foreign key in a fact table does not match exactly one dimension member."""


def load_star(
    records: DataFrame,
    departments: DataFrame,
    root: str,
    rules: CleaningRules = ORIGINAL_RULES,
) -> TableStore:
    """Insert new offers into the star schema at ``root``. The load is idempotent.

    Raises:
        ReferentialIntegrityError: The new facts do not match the dimensions. Nothing is committed.
    """
    store = TableStore(records.sparkSession, root, STAR_TABLES)
    regions = departments.select(
        col("department_code").alias("department"), "region_name"
    )
    dimension_cols = [
        column for dimension in OFFER_DIMENSIONS for column in dimension.columns
    ]
    with store.change() as txn:
        day = to_utc_date("date_creation").alias("day")
        cleaned = enrich(unseen(records, txn), rules)
        offers = materialize(
            cleaned.select(*_OFFER_MEASURES, *dimension_cols, day, "skills")
        )
        offer_skills = offers.select("id", explode("skills").alias("skill"))

        places = offers.select(*PLACE.columns).distinct()
        _insert_dimension_members(
            txn, PLACE, lookup_join(places, regions, ["department"], "city", "left")
        )
        for dimension, df in (
            (EMPLOYER, offers),
            (CONTRACT, offers),
            (SKILL, offer_skills),
        ):
            _insert_dimension_members(
                txn, dimension, df.select(*dimension.columns).distinct()
            )
        _extend_date_dimension(txn, offers.select("day"))

        offer_facts = offers.withColumn(DATE_KEY, _date_key()).drop("day", "skills")
        for dimension in OFFER_DIMENSIONS:
            offer_facts = dimension.keyed(offer_facts, txn.read(dimension.table))
        offer_facts = txn.write(OFFERS, offer_facts)
        skill_facts = txn.write(
            SKILLS, SKILL.keyed(offer_skills, txn.read(SKILL.table))
        )

        references = [
            (offer_facts, dimension.table, dimension.key)
            for dimension in OFFER_DIMENSIONS
        ]
        references += [
            (offer_facts, CALENDAR, DATE_KEY),
            (skill_facts, SKILL.table, SKILL.key),
        ]
        check_referential_integrity(
            [(facts, txn.read(table), key) for facts, table, key in references]
        )
    return store


def publish_dimensions(store: TableStore, layout: WarehouseLayout) -> None:
    """Overwrite the catalog tables for all five dimensions."""
    table_names = [CALENDAR, *(dimension.table for dimension in DIMENSIONS)]
    tables = dict(zip(table_names, store.read_together(*table_names)))

    def publish_table(name: str) -> None:
        replace_table(tables[name], layout.table_name(name), layout.table_folder(name))

    map_concurrently(store.spark, publish_table, table_names)


def read_star(store: TableStore) -> DataFrame:
    """Join the fact tables to all their dimensions and return one row per offer."""
    tables = dict(zip(STAR_TABLES, store.read_together(*STAR_TABLES)))
    skill_lists = (
        lookup_join(tables[SKILLS], tables[SKILL.table], [SKILL.key], "id")
        .groupBy("id")
        .agg(format_skill_list(sort_array(collect_list("skill"))).alias("skills"))
    )
    offers = lookup_join(tables[OFFERS], tables[CALENDAR], [DATE_KEY], "id")
    for dimension in OFFER_DIMENSIONS:
        offers = lookup_join(offers, tables[dimension.table], [dimension.key], "id")
    joined = null_safe_join(offers, skill_lists.hint("merge"), ["id"], "left")
    return joined.withColumn("skills", null_to_empty("skills"))


def check_referential_integrity(
    references: list[tuple[DataFrame, DataFrame, str]],
) -> None:
    """Raise unless every foreign key matches exactly one member, for each ``(facts, members, key)``."""

    def find_invalid_keys(facts: DataFrame, members: DataFrame, key: str) -> DataFrame:
        match_counts = (
            facts.select(key).distinct().join(members.groupBy(key).count(), key, "left")
        )
        return match_counts.filter(~col("count").eqNullSafe(1)).select(
            concat_ws(" ", lit(key), key)
        )

    if violation := reduce(
        DataFrame.union, (find_invalid_keys(*ref) for ref in references)
    ).first():
        raise ReferentialIntegrityError(
            f"The {violation[0]} does not find exactly one member."
        )


def _insert_dimension_members(
    txn: Transaction, dimension: Dimension, candidates: DataFrame
) -> None:
    max_key = lit(0)
    if dimension.table in txn:
        max_key = (
            txn.read(dimension.table).agg(zeroifnull(F.max(dimension.key))).scalar()
        )
    new_members = materialize(txn.absent(dimension.table, candidates))
    members = with_row_number(new_members, dimension.columns, dimension.key)
    members = members.withColumn(dimension.key, col(dimension.key) + max_key)
    txn.write(dimension.table, members)


def _extend_date_dimension(txn: Transaction, days: DataFrame) -> None:
    """Insert the unknown-date member and any missing days between the earliest and latest dates seen."""
    if CALENDAR in txn:
        days = days.union(txn.read(CALENDAR).select("day"))
    epoch_day = unix_date("day")
    day_range = coalesce(sequence(F.min(epoch_day), F.max(epoch_day)), array())
    calendar = (
        days.agg(array_append(day_range, lit(None).cast("int")).alias("span"))
        .select(explode("span").alias("number"))
        .select(date_from_unix_date("number").alias("day"))
        .select(
            _date_key().alias(DATE_KEY),
            "day",
            extract(lit("YEAROFWEEK"), "day").cast("long").alias("year"),
            weekofyear("day").cast("long").alias("week"),
        )
    )
    txn.write(CALENDAR, txn.absent(CALENDAR, calendar))


def _date_key() -> Column:
    return coalesce(
        year("day") * 10_000 + month("day") * 100 + F.day("day"), lit(UNKNOWN_DATE_KEY)
    )

"""Warehouse output definitions: two snapshots, three catalog tables and eight CSV exports."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from typing import ClassVar

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import asc_nulls_last, count, desc_nulls_last

from offerscope.cleaning.facts import offer_fact, skill_fact
from offerscope.dashboard import kpis
from offerscope.plans.layout import WarehouseLayout
from offerscope.sinks import catalog, csv
from offerscope.sources.tables import read_snapshot


@dataclass(frozen=True)
class Snapshot:
    """A Parquet snapshot written by the collect or clean job."""

    name: str
    path: Callable[[WarehouseLayout], str]
    kind: ClassVar[str] = "snapshot"

    def read(self, spark: SparkSession, layout: WarehouseLayout) -> DataFrame:
        return read_snapshot(spark, self.path(layout))


@dataclass(frozen=True)
class CatalogTable:
    """A catalog table built by applying the ``rows`` transform to the clean offers."""

    name: str
    rows: Callable[[DataFrame], DataFrame]
    kind: ClassVar[str] = "table"

    def path(self, layout: WarehouseLayout) -> str:
        return layout.table_folder(self.name)

    def write(self, offers: DataFrame, layout: WarehouseLayout) -> int:
        """Overwrite the table and return the number of rows written."""
        observation = Observation()
        df = self.rows(offers).observe(observation, count("*").alias("rows"))
        catalog.replace_table(df, layout.table_name(self.name), self.path(layout))
        return observation.get["rows"]

    def read(self, spark: SparkSession, layout: WarehouseLayout) -> DataFrame:
        return catalog.read_catalog_table(
            spark, layout.table_name(self.name), self.path(layout)
        )


@dataclass(frozen=True)
class Export:
    """A CSV export built by applying the ``rows`` transform to the clean offers.

    Rows are sorted by the ``descending`` columns, then the ``ascending`` ones, with nulls last.
    Summaries are written as a single file; fact tables grow with the data and are written as a folder.
    """

    name: str
    rows: Callable[[DataFrame], DataFrame]
    descending: tuple[str, ...] = ()
    ascending: tuple[str, ...] = ()
    single_file: bool = True
    kind: ClassVar[str] = "csv"

    def path(self, layout: WarehouseLayout) -> str:
        return f"{layout.exports}/{self.name}{'.csv' if self.single_file else ''}"

    def order(self) -> list[Column]:
        return [
            *map(desc_nulls_last, self.descending),
            *map(asc_nulls_last, self.ascending),
        ]

    def write(self, offers: DataFrame, layout: WarehouseLayout) -> None:
        write_csv = (
            csv.write_single_file if self.single_file else csv.write_sorted_folder
        )
        write_csv(self.rows(offers), self.order(), self.path(layout))

    def read(self, spark: SparkSession, layout: WarehouseLayout) -> DataFrame:
        return csv.read_export(spark, self.path(layout))


Output = CatalogTable | Export

SNAPSHOTS = (
    Snapshot("raw", lambda layout: layout.raw_snapshot),
    Snapshot("clean", lambda layout: layout.clean_snapshot),
)

CLEAN_TABLE = CatalogTable("offers_clean", lambda offers: offers)
OFFER_TABLE = CatalogTable("fact_offers", offer_fact)
SKILL_TABLE = CatalogTable("fact_offer_skills", skill_fact)
TABLES = (CLEAN_TABLE, OFFER_TABLE, SKILL_TABLE)

# The id tiebreaker also avoids skew: rows with a frequent or null date can span multiple files.
OFFER_EXPORT = Export(
    "fact_offers",
    lambda offers: offer_fact(offers).drop("skills"),
    descending=("date_creation",),
    ascending=("id",),
    single_file=False,
)
SKILL_EXPORT = Export(
    "fact_offer_skills", skill_fact, ascending=("skill", "id"), single_file=False
)

KPI_EXPORTS = (
    Export("kpi_top_skills", kpis.top_skills, ("nb_offres",), ("skill",)),
    Export("kpi_salary_overview", kpis.salary_overview, ("total_offers",)),
    Export("kpi_geo", kpis.by_department, ("nb_offres",), ("department",)),
    Export("kpi_weekly_trend", kpis.weekly_trend, ascending=("year", "week")),
    Export(
        "kpi_contract_type", kpis.contract_split, ("nb_offres",), ("contract_type",)
    ),
    Export("kpi_top_cities", kpis.top_cities, ("nb_offres",), ("city",)),
)

EXPORTS = (OFFER_EXPORT, SKILL_EXPORT, *KPI_EXPORTS)
OUTPUTS = (*TABLES, *EXPORTS)

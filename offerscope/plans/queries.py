"""Queries that run the batch jobs end to end on a data folder and read back their output.

Each call uses a new folder in the shared workspace and overwrites any catalog tables it builds.
"""

from __future__ import annotations

from collections.abc import Sequence
from contextlib import suppress

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import concat_ws, explode, lit

from offerscope.cleaning.quality import reconcile_fact_tables
from offerscope.cleaning.rules import CORRECTED_RULES, ORIGINAL_RULES, CleaningRules
from offerscope.collection.fields import extract_undeclared_values
from offerscope.collection.screening import DRIFT_THRESHOLD
from offerscope.functions.skills import format_skill_list
from offerscope.plans import incremental, outputs, star
from offerscope.plans.clean import clean, quarantine_invalid_offers
from offerscope.plans.collect import collect
from offerscope.plans.layout import WarehouseLayout
from offerscope.plans.publish import publish
from offerscope.plans.readback import summarize_outputs, union_kpi_exports
from offerscope.plans.refresh import refresh
from offerscope.plans.screen import screen
from offerscope.sinks import csv
from offerscope.sinks.store import TableStore
from offerscope.sources import pages
from offerscope.sources.tables import read_snapshot, read_table, table_path
from offerscope.workspace import new_work_folder


def collect_raw_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collect the result pages into a raw snapshot, keeping the first record for each offer."""
    layout = _new_layout(spark)
    collect(read_table(spark, data_dir, "result_pages"), layout.raw_snapshot)
    offer_id, *fields = pages.flat_fields()
    return read_snapshot(spark, layout.raw_snapshot).select(
        offer_id, *pages.RECORD_ORDER, *fields
    )


def extract_undeclared_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collect a raw snapshot and return the typed values of fields outside the declared schema."""
    layout = _new_layout(spark)
    collect(read_table(spark, data_dir, "result_pages"), layout.raw_snapshot)
    return extract_undeclared_values(read_snapshot(spark, layout.raw_snapshot))


def screen_new_sweep(
    spark: SparkSession, data_dir: str, drift_threshold: float = DRIFT_THRESHOLD
) -> DataFrame:
    """Release or quarantine the latest sweep based on its data drift from the archive."""
    archive = read_table(spark, data_dir, "offers_raw")
    responses = read_table(spark, data_dir, "result_pages")
    return screen(
        archive,
        responses,
        new_work_folder(spark, "screening"),
        max_shift=drift_threshold,
    )


def clean_offers(
    spark: SparkSession, data_dir: str, rules: CleaningRules = ORIGINAL_RULES
) -> DataFrame:
    """Clean the raw archive and return the 27-column snapshot with comma-separated skills."""
    snapshot = read_snapshot(spark, _run_clean(spark, data_dir, rules).clean_snapshot)
    return snapshot.withColumn("skills", format_skill_list())


def clean_offers_corrected(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the raw archive with the corrected rules and return the affected columns."""
    return clean_offers(spark, data_dir, CORRECTED_RULES).select(
        "id",
        "city",
        "city_geocode",
        "department_api",
        "department",
        "salary_min",
        "salary_max",
        "salary_median",
        "skills",
        "skills_count",
    )


def validate_offers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine offers with validation errors that cleaning ignores; return one row per error."""
    quarantine_path = new_work_folder(spark, "offer-quarantine")
    raw, departments = (
        read_table(spark, data_dir, name) for name in ("offers_raw", "departments")
    )
    quarantine_invalid_offers(raw, departments, quarantine_path)
    return read_snapshot(spark, quarantine_path).select(
        "seq", "id", explode("faults").alias("fault")
    )


def build_fact_offers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the ``offers_clean`` and ``fact_offers`` tables and return ``fact_offers``."""
    layout = _run_publish(spark, data_dir, [outputs.CLEAN_TABLE, outputs.OFFER_TABLE])
    return outputs.OFFER_TABLE.read(spark, layout).withColumn(
        "skills", format_skill_list()
    )


def build_fact_offer_skills(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the ``fact_offer_skills`` table, with one row per offer and skill."""
    return outputs.SKILL_TABLE.read(
        spark, _run_publish(spark, data_dir, [outputs.SKILL_TABLE])
    )


def audit_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild both fact tables, count their rows and reconcile them per offer."""
    fact_tables = [outputs.OFFER_TABLE, outputs.SKILL_TABLE]
    layout = _run_publish(spark, data_dir, fact_tables)
    return reconcile_fact_tables(*(table.read(spark, layout) for table in fact_tables))


def export_fact_offers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the offer facts to CSV, newest first, and return the rows numbered in file order."""
    return _export_and_read_fact(spark, data_dir, outputs.OFFER_EXPORT)


def export_fact_offer_skills(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the skill facts to CSV, sorted by skill and id, and return the rows numbered in file order."""
    return _export_and_read_fact(spark, data_dir, outputs.SKILL_EXPORT)


def export_kpi_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the dashboard's six KPI files and return the raw text of each record."""
    layout = _run_publish(spark, data_dir, outputs.KPI_EXPORTS)
    return csv.read_lines(
        spark, [export.path(layout) for export in outputs.KPI_EXPORTS]
    )


def publish_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish all tables and exports and return the column names and row count of each."""
    return summarize_outputs(spark, _run_publish(spark, data_dir, outputs.OUTPUTS))


def full_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full pipeline from the result pages and return the union of the six KPI exports."""
    layout = _new_layout(spark)
    refresh(read_table(spark, data_dir, "result_pages"), layout)
    return union_kpi_exports(spark, layout)


def resume_full_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interrupt a refresh during its exports, resume it and report which outputs were rewritten."""
    layout = _new_layout(spark)
    responses = read_table(spark, data_dir, "result_pages")
    failing_exports = [_InterruptedExport(**vars(export)) for export in outputs.EXPORTS]
    with suppress(InterruptedError):
        refresh(responses, layout, outputs=[*outputs.TABLES, *failing_exports])
    results = refresh(responses, layout, resume=True)
    rewritten_outputs = [
        f"{result.kind}/{result.output_name}" for result in results if result.rewritten
    ]
    is_rewritten = concat_ws("/", "kind", "output_name").isin(rewritten_outputs)
    summary = summarize_outputs(spark, layout, [*outputs.SNAPSHOTS, *outputs.OUTPUTS])
    return summary.drop("column_names").withColumn("rewritten", is_rewritten)


def merge_new_offers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the archive into the fact tables, then insert the new offers from the latest sweep."""
    return incremental.read_facts(
        _run_incremental_load(spark, data_dir, incremental.merge_new)
    ).select(
        "id",
        "origin",
        "title",
        "company_name",
        "department",
        "date_creation",
        "salary_median",
        "skills",
    )


def upsert_latest_offers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the latest version of each archived offer, then upsert newer versions from the sweep."""
    return incremental.read_facts(
        _run_incremental_load(spark, data_dir, incremental.upsert_latest)
    ).select(
        "id",
        "origin",
        "updated_at",
        "title",
        "contract_type",
        "department",
        "salary_median",
        "skills",
    )


def backfill_weekly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the archive by week, then backfill the sweep's late-arriving offers and refresh their weeks."""
    return _run_incremental_load(spark, data_dir, incremental.backfill_weeks).read(
        incremental.TREND
    )


def build_star_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the archive and then the sweep into the star schema and return a denormalized view."""
    departments = read_table(spark, data_dir, "departments")
    store = _run_incremental_load(
        spark, data_dir, lambda df, root: star.load_star(df, departments, root)
    )
    star.publish_dimensions(store, _new_layout(spark))
    return star.read_star(store).select(
        "id",
        "origin",
        "employer_key",
        "company_name",
        "place_key",
        "department",
        "city",
        "region_name",
        "contract_key",
        "contract_type",
        "date_key",
        "year",
        "week",
        "salary_median",
        "skills",
    )


class _InterruptedExport(outputs.Export):
    """An export that writes a file with no rows and then raises, to exercise failure recovery."""

    def write(self, offers: DataFrame, layout: WarehouseLayout) -> None:
        super().write(offers.filter(lit(False)), layout)
        raise InterruptedError(f"Stopped while writing {self.name}")


def _new_layout(spark: SparkSession) -> WarehouseLayout:
    return WarehouseLayout(new_work_folder(spark, "warehouse"))


def _run_clean(
    spark: SparkSession, data_dir: str, rules: CleaningRules = ORIGINAL_RULES
) -> WarehouseLayout:
    layout = _new_layout(spark)
    clean(spark, table_path(data_dir, "offers_raw"), layout.clean_snapshot, rules)
    return layout


def _run_publish(
    spark: SparkSession, data_dir: str, targets: Sequence[outputs.Output]
) -> WarehouseLayout:
    layout = _run_clean(spark, data_dir)
    publish(spark, layout, targets)
    return layout


def _export_and_read_fact(
    spark: SparkSession, data_dir: str, export: outputs.Export
) -> DataFrame:
    layout = _run_publish(spark, data_dir, [export])
    schema = export.rows(read_snapshot(spark, layout.clean_snapshot)).schema
    return csv.read_with_row_numbers(spark, export.path(layout), schema)


def _run_incremental_load(
    spark: SparkSession, data_dir: str, load: incremental.LoadFunction
) -> TableStore:
    root = new_work_folder(spark, "store")
    load(incremental.from_archive(read_table(spark, data_dir, "offers_raw")), root)
    return load(
        incremental.from_pages(read_table(spark, data_dir, "result_pages")), root
    )

"""Queries that replay a full input table through a streaming job and return its final result."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from offerscope.sources.tables import read_table
from offerscope.streaming.campaigns import HiringCampaigns
from offerscope.streaming.job import StreamJob
from offerscope.streaming.offers import (
    FactTables,
    SalaryChanges,
    SkillDemand,
    WeeklyTrend,
)
from offerscope.streaming.pages import CollectorHealth, PageIngest
from offerscope.streaming.replay import replay
from offerscope.workspace import new_work_folder


def stream_ingest_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest all result pages and return the raw store, with every record exactly once."""
    return _run_replay(spark, data_dir, "result_pages", PageIngest).select(
        "page_id",
        "pos",
        "fetched_at",
        "id",
        "intitule",
        col("entreprise.nom").alias("company_name"),
        col("salaire.libelle").alias("salary_label"),
    )


def stream_collector_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the collector's hourly response counts by outcome, with alerts."""
    return _run_replay(spark, data_dir, "result_pages", CollectorHealth)


def stream_fact_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the final offer fact table, with each offer's skills from the skill fact table."""
    return _run_replay(spark, data_dir, "offers_raw", FactTables).select(
        "id",
        "seq",
        "title",
        "company_name",
        "contract_type",
        "city",
        "department",
        "date_creation",
        "salary_median",
        "is_remote",
        "skills",
    )


def stream_weekly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the weekly hiring trend, computed incrementally per micro-batch."""
    return _run_replay(spark, data_dir, "offers_raw", WeeklyTrend)


def stream_skill_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of listed offers per skill over sliding four-week windows."""
    return _run_replay(spark, data_dir, "offers_raw", SkillDemand)


def stream_hiring_campaigns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each employer's hiring campaigns."""
    return _run_replay(spark, data_dir, "offers_raw", HiringCampaigns)


def stream_salary_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every salary increase or decrease for listed offers."""
    return _run_replay(spark, data_dir, "offers_raw", SalaryChanges)


def _run_replay(
    spark: SparkSession, data_dir: str, table_name: str, job_cls: type[StreamJob]
) -> DataFrame:
    work_dir = new_work_folder(spark, "stream")
    job = job_cls(spark, f"{work_dir}/store")
    df = read_table(spark, data_dir, table_name)
    replay(job, df, key=df.columns[0], landing=f"{work_dir}/landing")
    return job.result()

"""Verify a published warehouse by reading its outputs back from storage."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, concat, count, lit, lpad

from offerscope.concurrency import map_concurrently
from offerscope.plans.layout import WarehouseLayout
from offerscope.plans.outputs import KPI_EXPORTS, OUTPUTS, Export, Output, Snapshot


def summarize_outputs(
    spark: SparkSession,
    layout: WarehouseLayout,
    outputs: Sequence[Output | Snapshot] = OUTPUTS,
) -> DataFrame:
    """Return the ``column_names`` and ``row_count`` of each output."""

    def summarize_output(output: Output | Snapshot) -> DataFrame:
        df = output.read(spark, layout)
        return df.select(
            lit(output.kind).alias("kind"),
            lit(output.name).alias("output_name"),
            lit(",".join(df.columns)).alias("column_names"),
            count("*").alias("row_count"),
        )

    return reduce(DataFrame.union, map_concurrently(spark, summarize_output, outputs))


def union_kpi_exports(spark: SparkSession, layout: WarehouseLayout) -> DataFrame:
    """Union all KPI exports into a common schema, filling missing metrics with null."""

    def read_normalized(export: Export) -> DataFrame:
        df = export.read(spark, layout)

        def find_column(*candidates: str) -> Column:
            return next(
                (col(name) for name in candidates if name in df.columns), lit(None)
            )

        if "week" in df.columns:
            group_key = concat("year", lit("-W"), lpad("week", 2, "0"))
            default_key = "undated"
        else:
            group_key = find_column("skill", "department", "contract_type", "city")
            default_key = "all"
        return df.select(
            lit(export.name).alias("kpi"),
            coalesce(group_key, lit(default_key)).alias("group_key"),
            find_column("nb_offres", "total_offers").cast("long").alias("nb_offres"),
            find_column("median_salary").cast("double").alias("median_salary"),
            find_column("pct_offres", "pct_remote").cast("double").alias("pct"),
        )

    return reduce(
        DataFrame.union, map_concurrently(spark, read_normalized, KPI_EXPORTS)
    )

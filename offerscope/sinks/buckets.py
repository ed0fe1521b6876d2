"""Parquet folders bucketed by one column, which Spark can join without a shuffle.

Spark supports bucketing only for catalog tables, so each read and write temporarily registers its
folders as an external table. Dropping an external table does not delete its files.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from offerscope.session import temporary_settings
from offerscope.sources.files import Location

# Discover partitions from folder names instead of looking them up in the catalog.
_PARTITION_DISCOVERY_SETTINGS = {"spark.sql.hive.manageFilesourcePartitions": "false"}


def write_bucketed(
    df: DataFrame,
    path: str,
    bucket_col: str,
    num_buckets: int,
    partition_by: Sequence[str] = (),
) -> None:
    """Write a new folder with one file per bucket and partition."""
    spark = df.sparkSession
    with _temporary_table(spark) as name:
        writer = df.repartition(num_buckets, bucket_col).write.option(
            "path", Location(spark, path).path
        )
        writer.bucketBy(num_buckets, bucket_col).saveAsTable(
            name, "parquet", partitionBy=partition_by
        )


def read_bucketed(
    spark: SparkSession,
    base_path: str,
    folders: Sequence[str],
    schema: StructType,
    bucket_col: str,
    num_buckets: int,
    partition_by: Sequence[str],
) -> DataFrame:
    """Read folders under ``base_path`` as one table. ``partition_by`` must list every partition level."""
    base_path = Location(spark, base_path).path
    with _temporary_table(spark) as name:
        spark.sql(f"""CREATE TABLE {name} ({schema.toNullable().toDDL()}) USING parquet
            OPTIONS (basePath {_quote_sql_string(base_path)})
            PARTITIONED BY ({", ".join(partition_by)})
            CLUSTERED BY ({bucket_col}) INTO {num_buckets} BUCKETS
            LOCATION {_quote_sql_string(base_path + "/{" + ",".join(folders) + "}")}""")
        return spark.table(name)


@contextmanager
def _temporary_table(spark: SparkSession) -> Iterator[str]:
    name = f"offerscope_{uuid.uuid4().hex}"
    with temporary_settings(spark, _PARTITION_DISCOVERY_SETTINGS):
        try:
            yield name
        finally:
            spark.sql(f"DROP TABLE IF EXISTS {name}")


def _quote_sql_string(text: str) -> str:
    return "'{}'".format(text.replace("\\", "\\\\").replace("'", "\\'"))

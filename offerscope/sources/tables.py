"""Read Parquet inputs with explicit schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import struct

from offerscope.sources import schemas
from offerscope.sources.files import Location


class EmptyInputError(ValueError):
    """Raised when a job's input is empty. Existing outputs are left unchanged."""


def table_path(data_dir: str, name: str) -> str:
    """Return the path of the named input table under ``data_dir``."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table listed in :data:`offerscope.sources.schemas.TABLE_SCHEMAS`."""
    return spark.read.schema(schemas.TABLE_SCHEMAS[name]).parquet(
        table_path(data_dir, name)
    )


def read_snapshot(spark: SparkSession, path: str) -> DataFrame:
    """Read the completed Parquet output of an upstream job, with all its stored columns."""
    folder = Location(spark, path)
    # Spark stages output files in this subfolder until the write is committed.
    if not folder.exists() or (folder / "_temporary").exists():
        raise FileNotFoundError(f"No finished snapshot at {path}")
    return spark.read.parquet(path)


def read_raw_offers(spark: SparkSession, path: str) -> tuple[DataFrame, list[str]]:
    """Read raw offers from any Parquet source and return them with the source's column names.

    If the source has no ``seq``, arrival order is derived from the file path and row index.
    """
    stored_columns = read_snapshot(spark, path).columns
    raw_df = spark.read.schema(schemas.RAW_OFFERS_SCHEMA).parquet(path)
    if "seq" not in stored_columns:
        raw_df = raw_df.withColumn(
            "seq", struct("_metadata.file_path", "_metadata.row_index")
        )
    return raw_df, stored_columns

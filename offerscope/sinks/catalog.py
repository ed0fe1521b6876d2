"""Read and write tables in the session catalog. Names may be qualified with an existing database."""

from __future__ import annotations

from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession

from offerscope.sources.files import Location


class TableNameConflictError(ValueError):
    """The table name is already used by another warehouse. Each warehouse needs its own database."""


def replace_table(df: DataFrame, name: str, path: str) -> None:
    """Create or replace the table ``name``, with its Parquet files at ``path``."""
    location = Location(df.sparkSession, path)
    df.write.saveAsTable(name, format="parquet", mode="overwrite", path=location.path)


def register_table(spark: SparkSession, name: str, path: str) -> None:
    """Register files from an earlier session as a table, if the catalog entry did not persist.

    Raises:
        TableNameConflictError: The name is already registered with a different location.
    """
    expected_path = Location(spark, path).path
    if not spark.catalog.tableExists(name):
        spark.catalog.createTable(name, expected_path, "parquet")
    metadata = {
        row.col_name: row.data_type
        for row in spark.sql(f"DESC EXTENDED {name}").collect()
    }
    location = metadata.get("Location")
    if not location or expected_path not in (
        Location(spark, uri).path for uri in (location, unquote(location))
    ):
        raise TableNameConflictError(
            f"The table {name} lies at {location}, not at {expected_path}."
        )


def read_catalog_table(spark: SparkSession, name: str, path: str) -> DataFrame:
    """Read the table by name, falling back to ``path`` if another warehouse now uses that name."""
    try:
        register_table(spark, name, path)
    except TableNameConflictError:
        return spark.read.parquet(path)
    return spark.table(name)

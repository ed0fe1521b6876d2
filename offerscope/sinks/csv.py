"""CSV exports in the dashboard's format: UTF-8 with a BOM, a header and quotes escaped by doubling.

Nulls and empty strings are both written as empty fields. All other values survive a round trip.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    initcap,
    lit,
    monotonically_increasing_id,
    posexplode,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
)
from pyspark.sql.types import BooleanType, StructType

from offerscope.sources.files import Location
from offerscope.workspace import materialize

BYTE_ORDER_MARK = "\ufeff"

_DIALECT = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSSxxx",
}
# The writer quotes a row that starts with the comment character ('#' by default). Use the quote
# character instead, since a row that starts with one is quoted anyway.
_WRITE_OPTIONS = {**_DIALECT, "emptyValue": "", "comment": '"', "maxRecordsPerFile": 0}
# By default, the reader treats NUL as a second escape character and drops it.
_READ_OPTIONS = {**_DIALECT, "multiLine": True, "charToEscapeQuoteEscaping": '"'}

# A record ends at the first unquoted newline.
_RECORD_PATTERN = r'((?:[^"\n]++|"[^"]*+")*+)\n'


def write_sorted_folder(rows: DataFrame, order: Sequence[Column], path: str) -> None:
    """Overwrite ``path`` with CSV files written in parallel, globally sorted in file name order.

    The files are staged before they replace the previous export, so a failed write changes
    nothing. The previous export moves to the hidden sibling folder ``_replaced`` for later cleanup.
    """
    target = Location(rows.sparkSession, path)
    with target.staging() as staging_dir:
        export_dir = staging_dir / "export"
        _write(rows.orderBy(*order), export_dir.path)
        for name, padded_name in zero_pad_file_names(export_dir.names()).items():
            (export_dir / name).move_to(export_dir / padded_name)
        if target.exists():
            target.move_to(target.beside("_replaced/"))
        export_dir.move_to(target)


def zero_pad_file_names(names: Sequence[str]) -> dict[str, str]:
    """Map file names with short part numbers to padded names; Spark only pads to five digits."""
    part_numbers = {name: name.split("-")[1] for name in names}
    width = max(map(len, part_numbers.values()), default=0)
    return {
        name: name.replace(part_number, part_number.zfill(width), 1)
        for name, part_number in part_numbers.items()
        if len(part_number) < width
    }


def write_single_file(rows: DataFrame, order: Sequence[Column], path: str) -> None:
    """Atomically overwrite the file ``path``. Uses a single task, so it is meant for summaries."""
    target = Location(rows.sparkSession, path)
    with target.staging() as staging_dir:
        _write(rows.repartition(1).sortWithinPartitions(*order), staging_dir.path)
        (part_file,) = staging_dir.names()
        (staging_dir / part_file).move_to(target, overwrite=True)


def read_export(
    spark: SparkSession, path: str, schema: StructType | None = None
) -> DataFrame:
    """Read an exported file or folder. Without a schema, the header defines string columns."""
    return spark.read.options(**_READ_OPTIONS).csv(path, schema=schema)


def read_with_row_numbers(
    spark: SparkSession, path: str, schema: StructType
) -> DataFrame:
    """Read an exported folder and add ``row_no``, each row's 1-based position in the export."""
    # In multiline mode one task reads each file in order, so its rows get consecutive ids.
    export_df = materialize(
        read_export(spark, path, schema).select(
            "*",
            regexp_extract("_metadata.file_name", r"\d+", 0).cast("int").alias("_file"),
            monotonically_increasing_id().alias("_id"),
        )
    )
    stats = export_df.groupBy("_file").agg(
        count("*").alias("rows"), F.max("_id").alias("last_id")
    )
    last_row_no = F.sum("rows").over(Window.orderBy("_file"))
    offsets = stats.select("_file", (last_row_no - col("last_id")).alias("_shift"))
    # Safe to broadcast: two numbers per file is smaller than the file listing Spark already holds.
    return export_df.join(broadcast(offsets), "_file").select(
        (col("_id") + col("_shift")).alias("row_no"), *schema.names
    )


def read_lines(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Read single-file exports as unparsed records: ``export_name``, ``line_no`` and ``line``."""
    text = regexp_replace("value", f"^{BYTE_ORDER_MARK}", "")
    return (
        spark.read.text(list(paths), wholetext=True)
        .select(
            regexp_replace("_metadata.file_name", r"\.csv$", "").alias("export_name"),
            posexplode(regexp_extract_all(text, lit(_RECORD_PATTERN))).alias(
                "line_no", "line"
            ),
        )
        .withColumn("line_no", col("line_no").cast("long"))
    )


def _write(rows: DataFrame, path: str) -> None:
    bool_cols = [field.name for field in rows.schema if field.dataType == BooleanType()]
    first_col = rows.columns[0]
    (
        rows.withColumns(
            {name: initcap(col(name).cast("string")) for name in bool_cols}
        )
        # Spark has no BOM option, so prepend it to the first column name, which starts every file.
        .withColumnRenamed(first_col, BYTE_ORDER_MARK + first_col)
        .write.options(**_WRITE_OPTIONS)
        .csv(path)
    )

"""Size checks that operators use to choose between a simple plan and a scalable one."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import octet_length, struct

# Session config keys and their defaults, in bytes.
BROADCAST_LIMIT_SETTING = "spark.offerscope.broadcastBytes"
SMALL_INPUT_LIMIT_SETTING = "spark.offerscope.smallInputBytes"
_DEFAULTS = {
    BROADCAST_LIMIT_SETTING: 32 * 1024**2,
    SMALL_INPUT_LIMIT_SETTING: 64 * 1024**2,
}

_OVERHEAD_PER_FIELD = 16


def fits_broadcast(df: DataFrame, copies: int = 1) -> bool:
    """Check whether the size of ``df`` times ``copies`` fits the broadcast limit. Runs one job."""
    row_bytes = octet_length(struct("*").cast("string")) + _OVERHEAD_PER_FIELD * len(
        df.columns
    )
    return (df.agg(F.sum(row_bytes)).first()[0] or 0) * copies <= _get_size_limit(
        df, BROADCAST_LIMIT_SETTING
    )


def is_estimated_small(df: DataFrame) -> bool:
    """Check whether the optimizer's size estimate is within the small-input limit.

    The estimate is derived from file sizes and does not trigger a job.
    """
    estimated_bytes = df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    return int(estimated_bytes) <= _get_size_limit(df, SMALL_INPUT_LIMIT_SETTING)


def partition_bytes(spark: SparkSession) -> int:
    """Return the session's maximum partition size for file scans, in bytes."""
    size_string = spark.conf.get("spark.sql.files.maxPartitionBytes")
    return spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes(
        size_string
    )


def _get_size_limit(df: DataFrame, config_key: str) -> int:
    return int(df.sparkSession.conf.get(config_key, str(_DEFAULTS[config_key])))

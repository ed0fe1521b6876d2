"""Backfill a streaming job's tables by replaying an archived table through it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, pmod, xxhash64

from offerscope.sources.files import Location
from offerscope.streaming.job import StreamJob


def replay(
    job: StreamJob, df: DataFrame, key: str, landing: str, num_batches: int = 3
) -> None:
    """Write ``df`` unchanged to ``landing`` in roughly equal batches, running the job after each.

    Rows are hash-partitioned by ``key`` to avoid a sort; no job depends on row order.
    The job stops between batches and resumes from its checkpoint, as it would when scheduled.
    """
    landing_dir = Location(df.sparkSession, landing)
    with landing_dir.staging() as staging_dir:
        batch_id = pmod(xxhash64(key), lit(num_batches))
        df.withColumn("delivery", batch_id).write.parquet(
            staging_dir.path, partitionBy="delivery"
        )
        if not staging_dir.names():
            df.write.parquet((staging_dir / "empty").path)
        for name in staging_dir.names():
            (staging_dir / name).move_to(
                landing_dir / f"replay-{len(landing_dir.names()):06}"
            )
            job.catch_up(landing)

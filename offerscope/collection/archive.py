"""Convert a batch of result pages into rows to append to the raw archive."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_size, col, zeroifnull

from offerscope.operators.joins import broadcast_if_small
from offerscope.operators.sequences import with_exclusive_prefix_sum
from offerscope.sources import pages
from offerscope.workspace import materialize


def build_archive_rows(archive: DataFrame, responses: DataFrame) -> DataFrame:
    """Convert each page record to an archive row, continuing from the archive's maximum ``seq``.

    Each page reserves one sequence number per array element, so only the pages need to be sorted.
    """
    parsed_pages = pages.parse_pages(responses)
    page_size = zeroifnull(array_size("results")).alias("places")
    page_sizes = materialize(parsed_pages.select("page_id", page_size))
    offsets = with_exclusive_prefix_sum(
        page_sizes, ["page_id"], "places", "offset"
    ).drop("places")
    pages_with_offsets = parsed_pages.drop("body").join(
        broadcast_if_small(offsets), "page_id"
    )
    records = pages.decode_records(
        pages.explode_records(pages_with_offsets, "offset", "fetched_at")
    )
    last_seq = archive.agg(zeroifnull(F.max("seq"))).scalar()
    return records.withColumns(
        {
            "seq": last_seq + 1 + col("offset") + col("pos"),
            "collected_at": col("fetched_at"),
        }
    ).select(*archive.columns)

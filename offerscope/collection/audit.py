"""Per-page and per-search audit metrics for a collection run."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_compact,
    array_contains,
    array_except,
    array_min,
    bool_or,
    col,
    collect_list,
    count,
    count_if,
    explode,
    lit,
    min_by,
    struct,
    transform,
    when,
    zeroifnull,
)

from offerscope.sources.pages import (
    EMPTY,
    FAILED,
    MALFORMED,
    OK,
    bad_pages,
    is_bad_page,
    parse_pages,
    extract_record_id,
    explode_records,
)
from offerscope.workspace import materialize

# API pagination limits: offers per page and pages per search.
PAGE_SIZE = 150
MAX_PAGES = 20


def build_page_aggregates() -> list[Column]:
    """Build aggregate expressions counting pages (total, failed and malformed) and records."""
    return [
        count("*").alias("pages"),
        count_if(col("outcome") == FAILED).alias("failed_pages"),
        count_if(col("outcome") == MALFORMED).alias("malformed_pages"),
        F.sum("records").alias("records"),
    ]


def summarize_duplicates(parsed_pages: DataFrame) -> DataFrame:
    """Return one row counting records before and after deduplication, and duplicated ids."""
    counts_by_id = explode_records(parsed_pages).groupBy(extract_record_id()).count()
    return counts_by_id.agg(
        zeroifnull(F.sum("count")).alias("rows_before"),
        count("*").alias("rows_after"),
        count_if(col("count") > 1).alias("repeated_ids"),
    )


def audit_pages(pages: DataFrame, quarantine_path: str) -> DataFrame:
    """Return each page's outcome, record count and number of first-seen ids (``new_ids``).

    Failed and malformed pages are written to ``quarantine_path``, which must not already exist.
    Bodies are parsed once, and those of valid pages are reduced to their record ids.
    """
    page_summaries = materialize(
        parse_pages(pages).withColumns(
            {
                "body": when(is_bad_page(), col("body")),
                "results": transform(
                    array_compact("results"), lambda record: extract_record_id(record)
                ),
            }
        )
    )
    bad_pages(page_summaries).write.parquet(quarantine_path)

    new_id_counts = (
        page_summaries.select("page_id", explode("results").alias("id"))
        .groupBy("id")
        .agg(F.min("page_id").alias("page_id"))
        .groupBy("page_id")
        .count()
    )
    return page_summaries.join(new_id_counts, "page_id", "left").select(
        "page_id",
        "search_id",
        "outcome",
        "records",
        zeroifnull("count").alias("new_ids"),
    )


def compute_keyword_yield(parsed_pages: DataFrame) -> DataFrame:
    """Count each search term's requests, records, distinct offers and offers unique to that term.

    Terms with few ``exclusive_offers`` can be dropped to save requests; terms with no results are
    kept with zero counts. Records without an id cannot be deduplicated and only add to ``records``.
    """
    ids = transform(array_compact("results"), lambda record: extract_record_id(record))
    responses = materialize(
        parsed_pages.select("keywords", "records", ids.alias("ids"))
    )
    keyword_offers = responses.select(
        "keywords", explode(array_compact("ids")).alias("id")
    ).distinct()
    exclusive_offers = (
        keyword_offers.groupBy("id")
        .agg(count("*").alias("finders"), F.min("keywords").alias("keywords"))
        .filter(col("finders") == 1)
        .drop("id")
    )
    return (
        responses.unionByName(keyword_offers, allowMissingColumns=True)
        .unionByName(exclusive_offers, allowMissingColumns=True)
        .groupBy("keywords")
        .agg(
            count("records").alias("requests"),
            F.sum("records").alias("records"),
            count("id").alias("nb_offres"),
            count("finders").alias("exclusive_offers"),
        )
    )


def compute_resume_offsets(
    parsed_pages: DataFrame, page_size: int = PAGE_SIZE, max_pages: int = MAX_PAGES
) -> DataFrame:
    """Return each search's pagination state and the offset to resume from (``next_start``).

    The state is ``capped`` if the search hit the page limit and needs narrower keywords,
    ``complete`` if the first offset without an OK page returned an empty page, and ``resume``
    otherwise. ``records`` sums the contiguous OK pages before that offset, one page per offset.
    """
    is_ok = col("outcome") == OK
    offset_stats = parsed_pages.groupBy("search_id", "range_start").agg(
        min_by("records", when(is_ok, col("page_id"))).alias("records"),
        bool_or(col("outcome") == EMPTY).alias("ran_dry"),
        count_if(is_bad_page()).alias("bad_pages"),
    )
    expected_offsets = lit(list(range(0, max_pages * page_size, page_size)))
    is_expected = array_contains(expected_offsets, col("range_start"))
    ok_page = when(
        is_expected & col("records").isNotNull(), struct("range_start", "records")
    )
    search_stats = offset_stats.groupBy("search_id").agg(
        collect_list(ok_page).alias("filled"),
        collect_list(when(is_expected & col("ran_dry"), col("range_start"))).alias(
            "dry"
        ),
        F.sum("bad_pages").alias("bad_pages"),
    )

    next_start = col("next_start")
    state = (
        when(next_start.isNull(), "capped")
        .when(array_contains("dry", next_start), "complete")
        .otherwise("resume")
    )
    contiguous_pages = F.filter(
        "filled", lambda page: next_start.isNull() | (page.range_start < next_start)
    )
    record_count = aggregate(
        contiguous_pages, lit(0).cast("long"), lambda acc, page: acc + page.records
    )
    return search_stats.withColumn(
        "next_start", array_min(array_except(expected_offsets, "filled.range_start"))
    ).select(
        "search_id",
        state.alias("state"),
        next_start,
        record_count.alias("records"),
        "bad_pages",
    )

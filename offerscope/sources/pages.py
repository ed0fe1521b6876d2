"""Read and parse result pages (the search service's JSON responses) and their offer records."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_compact,
    array_size,
    coalesce,
    col,
    concat,
    from_json,
    get,
    lit,
    ltrim,
    posexplode,
    regexp_replace,
    schema_of_variant,
    transform,
    when,
    xxhash64,
    zeroifnull,
    zip_with,
)

from offerscope.functions.evaluation import evaluate_once
from offerscope.functions.text import null_to_empty, strip
from offerscope.operators.joins import broadcast_if_small
from offerscope.operators.sequences import with_row_number
from offerscope.sources import schemas

OK = "ok"
EMPTY = "empty"
MALFORMED = "malformed"
FAILED = "failed"
MIN_ERROR_STATUS = 400

# Columns that sort records in arrival order.
RECORD_ORDER = ("page_id", "pos")

# Maps column names in flat reports to the paths of a record's main fields.
FLAT_FIELDS = {
    "id": "id",
    "intitule": "intitule",
    "description": "description",
    "date_text": "datecreation",
    "company_name": "entreprise.nom",
    "company_description": "entreprise.description",
    "contract_text": "typecontrat",
    "experience_required": "experienceexige",
    "place_label": "lieutravail.libelle",
    "postal_code": "lieutravail.codepostal",
    "commune_code": "lieutravail.commune",
    "latitude": "lieutravail.latitude",
    "longitude": "lieutravail.longitude",
    "salary_label": "salaire.libelle",
}

# Settings for storing records as variants. A duplicate key keeps its last value, as in record
# decoding, and shredding is disabled so that Parquet stores each variant whole, whatever its keys.
VARIANT_SETTINGS = {
    "spark.sql.variant.allowDuplicateKeys": "true",
    "spark.sql.variant.inferShreddingSchema": "false",
}

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "broken",
}
_ENVELOPE_SCHEMA = "items array<struct<resultats array<string>>>, broken string"


def read_page_files(
    spark: SparkSession, folder: str, pattern: str = "*.json"
) -> DataFrame:
    """Read a folder of JSON files, one response per file, as result pages with their ``path``.

    Pages are numbered from 1 in path order, which must match arrival order. A zero-byte file
    becomes an empty page with a null ``fetched_at``.
    """
    files = spark.read.load(
        folder, "binaryFile", pathGlobFilter=pattern, recursiveFileLookup=True
    )
    # The scan skips zero-byte files, so number the pages from Spark's existing file listing.
    listing = spark.createDataFrame(
        pa.table({"path": pa.array(files.inputFiles(), pa.string())})
    )
    page_ids = with_row_number(
        listing.select(_normalize_path("path")), ["path"], "page_id"
    )
    files = files.withColumn("path", _normalize_path("_metadata.file_path"))
    empty_files = page_ids.join(files.select("path"), "path", "left_anti")
    non_empty_files = files.join(broadcast_if_small(page_ids), "path")
    return non_empty_files.unionByName(empty_files, allowMissingColumns=True).select(
        "page_id",
        "path",
        lit(None).cast("long").alias("search_id"),
        col("modificationTime").alias("fetched_at"),
        lit(200).alias("http_status"),
        ltrim(col("content").cast("string"), lit("\ufeff")).alias("body"),
    )


def is_bad_page() -> Column:
    """Return a predicate matching parsed pages that failed or are malformed."""
    return col("outcome").isin(FAILED, MALFORMED)


def parse_pages(pages: DataFrame) -> DataFrame:
    """Add each page's ``outcome``, record count (``records``) and raw JSON records (``results``).

    ``results`` preserves the original array positions, with null for non-object elements.
    """
    http_ok = coalesce(col("http_status") < MIN_ERROR_STATUS, lit(False))
    parsed = pages.withColumn(
        "_envelope", evaluate_once(when(http_ok, _parse_with_checksum()))
    )

    items = col("_envelope.items")
    page = get(items, 0)
    is_single_object = (
        col("_envelope.broken").isNull()
        & page.isNotNull()
        & get(items, 1)["resultats"].eqNullSafe(array(_body_checksum()))
    )
    outcome = (
        when(~http_ok, FAILED)
        .when(strip(null_to_empty("body")) == "", EMPTY)
        .when(~is_single_object, MALFORMED)
        .when(array_size(page["resultats"]) > 0, OK)
        .otherwise(EMPTY)
    )
    results = when(
        col("outcome") == OK, _nullify_non_objects(page["resultats"], col("body"))
    )
    return (
        parsed.withColumn("outcome", outcome)
        .withColumn("results", evaluate_once(results))
        .withColumn(
            "records", zeroifnull(array_size(array_compact("results"))).cast("long")
        )
        .drop("_envelope")
    )


def bad_pages(parsed_pages: DataFrame) -> DataFrame:
    """Return failed and malformed pages with their original columns and ``outcome``."""
    return parsed_pages.filter(is_bad_page()).drop("results", "records")


def explode_records(parsed_pages: DataFrame, *page_columns: str) -> DataFrame:
    """Explode pages into rows of ``page_id``, ``pos`` and JSON ``record``, keeping duplicates."""
    return parsed_pages.select(
        "page_id", *page_columns, posexplode("results").alias("pos", "record")
    ).filter(col("record").isNotNull())


def extract_record_id(record: Column | str = "record") -> Column:
    """Extract the id from a JSON record, which is much cheaper than decoding every field."""
    return from_json(record, "id string")["id"]


def decode_records(df: DataFrame) -> DataFrame:
    """Parse ``record`` into the declared offer fields, nested and named as in the raw archive.

    A field of the wrong JSON type becomes null. ``record`` is kept to preserve undeclared fields.
    """
    offer = from_json("record", schemas.OFFER_RECORD_SCHEMA).cast(
        f"struct<{schemas.OFFER_FIELDS}>"
    )
    return df.withColumn("_offer", evaluate_once(offer)).select(*df.columns, "_offer.*")


def extract_page_records(pages: DataFrame) -> DataFrame:
    """Extract all offer records from valid pages, skipping failed and malformed ones."""
    return decode_records(explode_records(parse_pages(pages)))


def flat_fields() -> list[Column]:
    """Return the main fields of a decoded record as top-level columns, with values unchanged."""
    return [col(field).alias(name) for name, field in FLAT_FIELDS.items()]


def _normalize_path(path_col: str) -> Column:
    """Normalize URIs such as ``file:///a`` to ``file:/a``."""
    return regexp_replace(path_col, r"^(\w+):///", "$1:/").alias("path")


def _body_checksum() -> Column:
    return xxhash64("body").cast("string")


def _parse_with_checksum() -> Column:
    """Parse the body as the first of two array elements, the second holding its checksum.

    Spark's parser stops after the first JSON value and ignores trailing content. The checksum is
    parsed as the second element only if the body is exactly one complete value.
    """
    envelope = concat(
        lit('{"items":['),
        "body",
        lit(',{"resultats":["'),
        _body_checksum(),
        lit('"]}]}'),
    )
    return from_json(envelope, _ENVELOPE_SCHEMA, _STRICT_JSON_OPTIONS)


def _nullify_non_objects(elements: Column, body: Column) -> Column:
    """Null out the elements that are not JSON objects."""
    prefix_checked = transform(elements, lambda text: when(text.startswith("{"), text))
    # As text, an object is indistinguishable from a string that starts with a brace. Reparse the
    # rare pages that may contain such a string to check their element types.
    variants = from_json(body, "resultats array<variant>")["resultats"]
    type_checked = zip_with(
        prefix_checked,
        variants,
        lambda text, variant: when(
            ~schema_of_variant(variant).eqNullSafe("STRING"), text
        ),
    )
    return when(body.contains('"{') | body.contains('"\\u007'), type_checked).otherwise(
        prefix_checked
    )

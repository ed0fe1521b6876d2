"""Builders for small test inputs. All offers, employers and locations in the tests are synthetic."""

from __future__ import annotations

import json
from datetime import datetime, timedelta, timezone

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from offerscope.cleaning.offers import clean_offers
from offerscope.cleaning.rules import ORIGINAL_RULES, CleaningRules
from offerscope.sources import schemas

# A Monday.
START = datetime(2026, 1, 5, tzinfo=timezone.utc)


def day(offset: float) -> datetime:
    """Return ``START`` plus ``offset`` days as a naive UTC datetime, to compare with results."""
    return (START + timedelta(days=offset)).replace(tzinfo=None)


def table(
    spark: SparkSession, schema: str, rows: list[dict] | list[tuple]
) -> DataFrame:
    """Create a DataFrame from tuples or dicts. Missing fields are null."""
    struct = StructType.fromDDL(schema)
    records = [
        row if isinstance(row, dict) else dict(zip(struct.names, row)) for row in rows
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def offer(
    offer_id: str | None,
    *,
    title: str | None = None,
    text: str | None = None,
    created: str | float | None = None,
    seen: float = 0,
    company: str | None = None,
    url: str | None = None,
    contract: str | None = None,
    place: str | dict | None = None,
    pay: str | float | None = None,
    **raw_fields,
) -> dict:
    """Build a raw offer row. Numeric times are days after ``START``; numeric ``pay`` is annual."""
    salary_label = pay if isinstance(pay, str | None) else f"Annuel de {pay} Euros"
    return {
        "id": offer_id,
        "collected_at": START + timedelta(days=seen),
        "intitule": title,
        "description": text,
        "datecreation": (
            created if isinstance(created, str | None) else day(created).isoformat()
        ),
        "entreprise": None if company is None else {"nom": company, "url": url},
        "typecontrat": contract,
        "lieutravail": {"libelle": place} if isinstance(place, str) else place,
        "salaire": None if salary_label is None else {"libelle": salary_label},
        **raw_fields,
    }


def raw_offers(spark: SparkSession, rows: list[dict]) -> DataFrame:
    """Create a raw offers DataFrame. ``seq`` defaults to each row's 1-based position."""
    return table(
        spark,
        schemas.RAW_OFFERS_SCHEMA,
        [{"seq": n, **row} for n, row in enumerate(rows, 1)],
    )


def build_cleaned_offers(
    spark: SparkSession, rows: list[dict], rules: CleaningRules = ORIGINAL_RULES
) -> DataFrame:
    return clean_offers(
        raw_offers(spark, rows), rules, keep=["commune_code", "romecode"]
    )


def make_response(
    body: str | list | None, status: int | None = 200, hour: float = 0, **fields
) -> dict:
    """Build a logged response. A list ``body`` is serialized as a valid page of those records."""
    return {
        "search_id": 1,
        "range_start": 0,
        "fetched_at": START + timedelta(hours=hour),
        "http_status": status,
        "body": json.dumps({"resultats": body}) if isinstance(body, list) else body,
        **fields,
    }


def result_pages(spark: SparkSession, rows: list[dict]) -> DataFrame:
    """Create a result pages DataFrame. ``page_id`` defaults to each row's 1-based position."""
    numbered_rows = [{"page_id": n, **row} for n, row in enumerate(rows, 1)]
    return table(spark, schemas.RESULT_PAGES_SCHEMA, numbered_rows)

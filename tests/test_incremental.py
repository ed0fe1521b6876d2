"""Tests for incremental loads, which are rerun to verify idempotency."""

import json
import os

import pytest

from offerscope.plans import incremental, star
from offerscope.plans.incremental import from_archive, from_pages, read_facts
from offerscope.plans.layout import WarehouseLayout
from offerscope.plans.queries import build_star_schema
from offerscope.sources import schemas
from offerscope.sources.pages import read_page_files
from offerscope.sqltext import statement
from tests.builders import offer, make_response, raw_offers, result_pages, table
from tests.compare import assert_tables_equal, sorted_rows, run_sql


def test_merge_inserts_only_new_offers_after_interruption(spark, tmp_path, monkeypatch):
    archive = raw_offers(spark, [offer("a", text="sql"), offer(None, text="git")])
    records = [
        {"id": "a", "description": "aws"},
        {},
        {"id": "b", "description": "dbt, aws"},
    ]
    page_batch = from_pages(
        result_pages(spark, [make_response(records), make_response([{"id": "b"}])])
    )
    store = incremental.merge_new(from_archive(archive), str(tmp_path))

    def raise_interrupted(offers):
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(incremental, "skill_fact", raise_interrupted)
        incremental.merge_new(page_batch, store.root)
    for _ in range(2):
        incremental.merge_new(page_batch, store.root)

    assert sorted_rows(read_facts(store).select("id", "origin", "skills")) == [
        ("a", "archive", "sql"),
        ("b", "pages", "aws,dbt"),
        (None, "archive", "git"),
    ]


def test_upsert_keeps_only_latest_version_and_its_skills(spark, tmp_path):
    update_times = {
        "newer": ("2026-01-01", "2026-01-02"),
        "older": ("2026-01-02", "2026-01-02T01:00:00+02:00"),
        "tie": ("2026-01-01", "2026-01-01T00:00:00Z"),
        "undated": ("2026-01-01", "hier"),
        "undated twice": (None, None),
        None: ("2026-01-01", "2026-01-02"),
    }
    archive = [
        offer(key, text="sql", dateactualisation=stored_ts)
        for key, (stored_ts, _) in update_times.items()
    ]
    records = [
        {"id": key, "dateActualisation": incoming_ts}
        for key, (_, incoming_ts) in update_times.items()
    ]
    records += [
        {"id": "unseen", "description": "git"},
        {"id": "unseen", "description": "aws"},
    ]

    store = incremental.upsert_latest(
        from_archive(raw_offers(spark, archive)), str(tmp_path)
    )
    for _ in range(2):
        incremental.upsert_latest(
            from_pages(result_pages(spark, [make_response(records)])), store.root
        )

    assert sorted_rows(read_facts(store).select("id", "origin", "skills")) == [
        ("newer", "pages", ""),
        ("older", "archive", "sql"),
        ("tie", "pages", ""),
        ("undated", "archive", "sql"),
        ("undated twice", "pages", ""),
        ("unseen", "pages", "aws"),
    ]


def test_backfill_rewrites_only_partitions_with_new_offers(spark, tmp_path):
    archive = [
        offer("a", created=0, pay=30_000),
        offer("b", created=7, pay=50_000),
        offer("undated"),
    ]
    records = [
        {"id": "late", "dateCreation": "2026-01-06", "salaire": {"libelle": "40001"}},
        {"id": "b", "dateCreation": "2026-01-12"},
        {"id": "also undated"},
    ]
    store = incremental.backfill_weeks(
        from_archive(raw_offers(spark, archive)), str(tmp_path)
    )
    (unchanged_file,) = tmp_path.glob("offers/*/year=2026/week=3/*.parquet")
    original_mtime = unchanged_file.stat().st_mtime_ns
    for _ in range(2):
        incremental.backfill_weeks(
            from_pages(result_pages(spark, [make_response(records)])), store.root
        )

    assert sorted_rows(store.read(incremental.TREND)) == [
        (2026, 2, 2, 1, 35_001),
        (2026, 3, 1, 0, 50_000),
        (None, None, 2, 1, None),
    ]
    assert list(tmp_path.glob("offers/*/year=2026/week=3/*.parquet")) == [
        unchanged_file
    ]
    assert unchanged_file.stat().st_mtime_ns == original_mtime


def test_upsert_breaks_ties_by_file_mtime_before_page_number(spark, tmp_path):
    def make_batch(dir_name, titles, mtime):
        (tmp_path / dir_name).mkdir()
        for page_number, title in enumerate(titles):
            page_file = tmp_path / dir_name / f"{page_number}.json"
            page_file.write_text(
                json.dumps({"resultats": [{"id": "a", "intitule": title}]})
            )
            os.utime(page_file, (mtime, mtime))
        return incremental.from_page_files(
            read_page_files(spark, str(tmp_path / dir_name))
        )

    older_batch = make_batch("monday", ["first", "second"], 1000)
    newer_batch = make_batch("tuesday", ["third"], 2000)
    for batch in (older_batch, newer_batch, older_batch):
        store = incremental.upsert_latest(batch, str(tmp_path / "store"))
    assert sorted_rows(read_facts(store).select("title")) == [("third",)]


def test_surrogate_keys_are_stable_across_loads(spark, tmp_path):
    departments = table(
        spark, schemas.DEPARTMENTS_SCHEMA, [("75", "Paris", "Nord", None)]
    )
    archive = [
        offer("a", company="Zed", place="75 - Paris", created="2026-01-01", text="sql"),
        offer(None, place="75 - "),
    ]
    records = [
        {"id": "a", "entreprise": {"nom": "Never stored"}},
        {"id": "b", "entreprise": {"nom": "Acme"}, "dateCreation": "2025-12-28"},
        {
            "id": "c",
            "entreprise": {"nom": "Zed"},
            "lieuTravail": {"codePostal": "75001"},
        },
    ]
    records[1]["description"] = "git"
    page_batch = from_pages(result_pages(spark, [make_response(records)]))
    for batch in (from_archive(raw_offers(spark, archive)), page_batch, page_batch):
        store = star.load_star(batch, departments, str(tmp_path / "store"))

    columns = [
        "id",
        "employer_key",
        "place_key",
        "city",
        "region_name",
        "date_key",
        "week",
        "skills",
    ]
    assert sorted_rows(star.read_star(store).select(columns)) == [
        ("a", 2, 2, "Paris", "Nord", 20260101, 1, "sql"),
        ("b", 3, 3, None, None, 20251228, 52, "git"),
        ("c", 2, 4, None, "Nord", 0, None, ""),
        (None, 1, 1, "", "Nord", 0, None, ""),
    ]
    star.publish_dimensions(store, WarehouseLayout(str(tmp_path / "warehouse")))
    assert sorted_rows(spark.table("dim_skill")) == [("git", 2), ("sql", 1)]
    assert [row[0] for row in sorted_rows(spark.table("dim_calendar"))] == [
        0,
        20251228,
        20251229,
        20251230,
        20251231,
        20260101,
    ]


def test_joined_star_schema_matches_merged_offers(spark, awkward_dir):
    actual = build_star_schema(spark, awkward_dir).toArrow()
    expected = run_sql(statement("plans/star_offers"), awkward_dir)
    assert_tables_equal(actual.select(expected.column_names), expected)
    for dimension in star.OFFER_DIMENSIONS:
        members = set(sorted_rows(actual.select([dimension.key, *dimension.columns])))
        assert (
            len(members)
            == len({row[0] for row in members})
            == len({row[1:] for row in members})
        )


@pytest.mark.parametrize("members", [[1], [1, 2, 2]])
def test_foreign_key_must_match_exactly_one_dimension_row(spark, members):
    facts, dimension = (
        table(spark, "k long", [(k,) for k in keys]) for keys in ([1, 2], members)
    )
    with pytest.raises(star.ReferentialIntegrityError, match="k 2"):
        star.check_referential_integrity([(facts, dimension, "k")])

"""Tests for the batch jobs: input validation, reports, failure recovery and reruns."""

import json
import logging
from dataclasses import replace
from pathlib import Path

import pytest

from offerscope.cleaning.offers import clean_rows
from offerscope.cleaning.rules import CORRECTED_RULES
from offerscope.plans import outputs
from offerscope.plans.clean import clean
from offerscope.plans.collect import collect
from offerscope.plans.layout import WarehouseLayout
from offerscope.plans.publish import publish
from offerscope.plans.readback import summarize_outputs
from offerscope.plans.refresh import refresh
from offerscope.plans.screen import screen
from offerscope.sinks.catalog import TableNameConflictError, register_table
from offerscope.sources.tables import EmptyInputError
from tests.builders import offer, make_response, raw_offers, result_pages, table
from tests.compare import sorted_rows

FIRST_OFFER = {
    "id": "a",
    "description": "SQL, Git",
    "salaire": {"libelle": "40000", "note": [1]},
}
RESPONSES = [
    make_response([FIRST_OFFER, {"id": "b", "description": "remote"}]),
    make_response("<html>"),
    make_response(None, 500),
    make_response([{"id": "a", "description": "a later version"}, {}, {"id": None}]),
]
SKILLS_KPI = outputs.KPI_EXPORTS[0]
# Synthetic offers: a duplicate ID, a null ID, and rows missing location, date, contract or salary.
EDGE_CASE_OFFERS = [
    *[
        offer(
            "a",
            text="SQL, Git",
            place="69 - Lyon",
            created=0,
            contract="CDI",
            pay=40_000,
        )
    ]
    * 2,
    offer("b", text="remote", place="69 - Bron", created=1, contract="CDD", pay=45_001),
    offer("c", text="remote", place="75 - Paris", created=9, contract="CDI"),
    offer(None, text="Kafka", pay=61_000),
    offer("d"),
]


@pytest.fixture
def layout(tmp_path):
    return WarehouseLayout(str(tmp_path / "warehouse"))


def rewritten(report):
    return {(entry.kind, entry.output_name) for entry in report if entry.rewritten}


def test_collect_reports_counts_and_preserves_all_fields(spark, layout):
    report = collect(result_pages(spark, RESPONSES), layout.raw_snapshot)
    assert report == dict(
        pages=4, failed_pages=1, malformed_pages=1, records=5, offers=3
    )

    with pytest.raises(EmptyInputError):
        collect(
            result_pages(spark, [make_response([]), make_response("<html>")]),
            layout.raw_snapshot,
        )

    snapshot = spark.read.parquet(layout.raw_snapshot)
    assert ("record", "variant") in snapshot.dtypes
    snapshot_rows = sorted_rows(
        snapshot.selectExpr("id", "page_id", "pos", "to_json(record)")
    )
    assert [row[:3] for row in snapshot_rows] == [
        ("a", 1, 0),
        ("b", 1, 1),
        (None, 4, 1),
    ]
    assert json.loads(snapshot_rows[0][3]) == FIRST_OFFER


def test_jobs_without_input_write_nothing(spark, layout, tmp_path):
    empty_path = str(tmp_path / "empty")
    raw_offers(spark, []).write.parquet(empty_path)
    with pytest.raises(FileNotFoundError):
        clean(spark, layout.raw_snapshot, layout.clean_snapshot)
    with pytest.raises(EmptyInputError):
        clean(spark, empty_path, layout.clean_snapshot)
    with pytest.raises(FileNotFoundError):
        publish(spark, layout)
    assert not Path(layout.root).exists()


def test_clean_rejects_partially_written_snapshot(spark, layout):
    raw_offers(spark, [offer("a")]).write.parquet(layout.raw_snapshot)
    Path(layout.raw_snapshot, "_temporary").mkdir()
    with pytest.raises(FileNotFoundError):
        clean(spark, layout.raw_snapshot, layout.clean_snapshot)


def test_clean_deduplicates_external_file_in_row_order(spark, layout, tmp_path):
    external_path = str(tmp_path / "foreign")
    rows = [
        ("a", "cdi", {"codePostal": "06000"}),
        ("a", "cdd", None),
        ("b", None, None),
    ]
    schema = "id string, typeContrat string, lieuTravail struct<codePostal string>"
    table(spark, schema, rows).coalesce(1).write.parquet(external_path)

    report = clean(spark, external_path, layout.clean_snapshot)
    assert report == {
        "raw_rows": 3,
        "raw_columns": 3,
        "clean_rows": 2,
        "offers_with_salary": 0,
        "offers_with_skill": 0,
        "remote_offers": 0,
        "skill_rows": 0,
    }
    snapshot = spark.read.parquet(layout.clean_snapshot)
    assert sorted_rows(
        snapshot.select("id", "contract_type", "department", "skills")
    ) == [
        ("a", "CDI", "06", []),
        ("b", "", "", []),
    ]


@pytest.mark.parametrize(
    ("given", "counts"),
    [(EDGE_CASE_OFFERS, (6, 6, 5)), ([offer("a")], (1, 1, 0)), ([], (0, 0, 0))],
)
def test_publish_counts_rows_during_write(
    spark, layout, caplog, monkeypatch, given, counts
):
    clean_rows(raw_offers(spark, given)).write.parquet(layout.clean_snapshot)
    expected = {
        f"Table {output.name} has {count} rows"
        for output, count in zip(outputs.TABLES, counts)
    }
    caplog.set_level(logging.INFO, "offerscope.plans.publish")

    with monkeypatch.context() as patch:
        patch.setattr(
            outputs.CatalogTable,
            "read",
            lambda *_: pytest.fail("A table was read back."),
        )
        publish(spark, layout, outputs.TABLES)
    assert expected <= set(caplog.messages)

    caplog.clear()
    assert not rewritten(publish(spark, layout, outputs.TABLES, resume=True))
    assert expected <= set(caplog.messages)


def test_resumed_refresh_rewrites_partial_and_corrupt_outputs(spark, layout):
    responses = result_pages(spark, RESPONSES)
    targets = [outputs.OFFER_TABLE, SKILLS_KPI, outputs.SKILL_EXPORT]

    def fail_after_partial_write(offers):
        export_dir = Path(outputs.SKILL_EXPORT.path(layout))
        export_dir.mkdir(parents=True)
        (export_dir / "part-00000.csv").write_text("id,title\nhalf a row")
        raise InterruptedError

    with pytest.raises(InterruptedError):
        refresh(
            responses,
            layout,
            outputs=[*targets[:2], replace(targets[2], rows=fail_after_partial_write)],
        )
    # Corrupt the completed KPI file, and drop the table from the catalog to simulate a new session.
    Path(SKILLS_KPI.path(layout)).write_text("skill")
    spark.sql("DROP TABLE fact_offers")

    report = refresh(responses, layout, outputs=targets, resume=True)
    assert rewritten(report) == {
        ("csv", "kpi_top_skills"),
        ("csv", "fact_offer_skills"),
    }
    assert spark.sql("SELECT count(*) FROM fact_offers").first()[0] == 3
    assert sorted_rows(
        summarize_outputs(spark, layout, targets).select("output_name", "row_count")
    ) == [
        ("fact_offer_skills", 2),
        ("fact_offers", 3),
        ("kpi_top_skills", 2),
    ]


def test_resumed_refresh_does_not_reuse_stale_outputs(spark, layout):
    def run_refresh(responses, **options):
        return refresh(
            result_pages(spark, responses), layout, outputs=[SKILLS_KPI], **options
        )

    run_refresh(RESPONSES)
    kpi_file = Path(SKILLS_KPI.path(layout))
    published_bytes = kpi_file.read_bytes()
    with pytest.raises(EmptyInputError):
        run_refresh([make_response(None, 500)])
    assert kpi_file.read_bytes() == published_bytes

    new_responses = [make_response([{"id": "z", "description": "digital kafka"}])]
    assert len(rewritten(run_refresh(new_responses, resume=True))) == 3
    assert kpi_file.read_text("utf-8").splitlines()[1:] == [
        "git,1,100.0",
        "kafka,1,100.0",
    ]

    report = run_refresh(new_responses, resume=True, rules=CORRECTED_RULES)
    assert rewritten(report) == {("snapshot", "clean"), ("csv", "kpi_top_skills")}
    assert kpi_file.read_text("utf-8").splitlines()[1:] == ["kafka,1,100.0"]


def test_tables_are_isolated_between_warehouses(spark, tmp_path):
    layout_a = WarehouseLayout(str(tmp_path / "é first"))
    layout_b = WarehouseLayout(str(tmp_path / "é second"))
    for layout, offer_id in ((layout_a, "a"), (layout_b, "b")):
        responses = result_pages(spark, [make_response([{"id": offer_id}])])
        refresh(responses, layout, outputs=[outputs.OFFER_TABLE])
    assert outputs.OFFER_TABLE.read(spark, layout_a).first().id == "a"
    assert outputs.OFFER_TABLE.read(spark, layout_b).first().id == "b"
    register_table(spark, "fact_offers", outputs.OFFER_TABLE.path(layout_b))
    with pytest.raises(TableNameConflictError):
        register_table(spark, "fact_offers", outputs.OFFER_TABLE.path(layout_a))


@pytest.mark.parametrize(
    ("contracts", "expected", "alerts", "outcome"),
    [
        (["CDI", "CDI", "CDI", "MIS"], (2, 4, 1, 1, 0.5, True), 1, "quarantine"),
        (["CDI", "CDI", "CDI", "CDD"], (2, 4, 0, 0, 0.25, False), 0, "released"),
        ([], (2, 0, 0, 2, None, True), 37, "quarantine"),
    ],
)
def test_quarantines_batch_on_distribution_drift(
    spark, tmp_path, contracts, expected, alerts, outcome
):
    archive = raw_offers(
        spark, [offer("0", contract="CDI"), offer("1", contract="CDD")]
    )
    records = [{"id": str(i), "typeContrat": code} for i, code in enumerate(contracts)]
    report = screen(
        archive,
        result_pages(spark, [make_response(records)]),
        str(tmp_path),
        max_shift=0.25,
    )
    actual = {row[0]: row[1:] for row in sorted_rows(report)}
    assert (len(actual), sum(row[-1] for row in actual.values())) == (37, alerts)
    assert actual["contract_type"] == expected
    assert {entry.name for entry in tmp_path.iterdir()} == {"report", outcome}
    assert spark.read.parquet(str(tmp_path / outcome)).count() == len(contracts)

"""End-to-end tests for the command-line interface."""

import pytest

from offerscope import cli
from offerscope.plans import incremental
from offerscope.sinks.store import TableStore
from offerscope.streaming.offers import WeeklyTrend
from tests.builders import offer, make_response, raw_offers
from tests.compare import sorted_rows


@pytest.fixture
def run(spark):
    return lambda *args: cli.main([str(arg) for arg in args])


@pytest.fixture
def pages(tmp_path):
    """Return CLI options for a directory with one valid page and one synthetic malformed page."""
    pages_dir = tmp_path / "pages"
    pages_dir.mkdir()
    records = [
        {"id": "a", "description": "SQL, digital"},
        {"id": "b", "description": "Git"},
    ]
    (pages_dir / "001.json").write_text(make_response(records)["body"])
    (pages_dir / "002.json").write_text("<html>")
    return "--pages", pages_dir, "--json"


@pytest.fixture
def archive(spark, tmp_path):
    raw_offers(spark, [offer("a", created=0)]).write.parquet(str(tmp_path / "archive"))
    return tmp_path / "archive"


def test_each_stage_runs_as_separate_command(spark, run, pages, tmp_path):
    warehouse_args = "--warehouse", tmp_path / "warehouse"
    assert run("transform", *warehouse_args) == 1
    assert run("collect", *pages, *warehouse_args) == 0
    assert run("clean", "--rules", "corrected", *warehouse_args) == 0
    assert run("transform", *warehouse_args) == 0
    assert len(list((tmp_path / "warehouse" / "exports").iterdir())) == 8

    spark.sql("DROP TABLE fact_offer_skills")
    output_dir = tmp_path / "out"
    assert (
        run(
            "sql",
            "SELECT id, skill FROM fact_offer_skills",
            *warehouse_args,
            "--out",
            output_dir,
        )
        == 0
    )
    assert sorted_rows(spark.read.parquet(str(output_dir))) == [
        ("a", "sql"),
        ("b", "git"),
    ]


def test_quarantines_malformed_pages_and_invalid_offers(
    spark, run, pages, archive, tmp_path, data_dir
):
    bad_pages_dir = tmp_path / "bad"
    invalid_offers_dir = tmp_path / "faulty"
    department_args = "--departments", f"{data_dir}/departments.parquet"
    assert run("audit-pages", *pages, "--quarantine", bad_pages_dir) == 0
    assert (
        run(
            "validate",
            "--raw",
            archive,
            *department_args,
            "--quarantine",
            invalid_offers_dir,
        )
        == 0
    )
    assert sorted_rows(spark.read.parquet(str(bad_pages_dir)).select("body")) == [
        ("<html>",)
    ]
    assert spark.read.parquet(str(invalid_offers_dir)).first().faults == [
        "no_city",
        "unknown_department",
    ]


def test_merges_archive_and_pages(spark, run, pages, archive, tmp_path):
    store = TableStore(spark, str(tmp_path / "store"), incremental.INSERT_ONLY_FACTS)
    assert run("load", "merge", "--raw", archive, "--store", store.root) == 0
    assert run("load", "merge", *pages, "--store", store.root) == 0
    assert sorted_rows(
        incremental.read_facts(store).select("id", "origin", "skills")
    ) == [
        ("a", "archive", ""),
        ("b", "pages", "git"),
    ]


def test_stream_reads_archived_pages(spark, run, pages, archive, tmp_path):
    job = WeeklyTrend(spark, str(tmp_path / "store"))
    assert run("archive", *pages, "--raw", archive, "--out", archive / "sweep") == 0
    assert (
        run("stream", "weekly-trend", "--landing", archive, "--store", job.store.root)
        == 0
    )
    assert sorted_rows(job.result()) == [(2026, 2, 1, None), (None, None, 1, None)]


def test_pages_pass_drift_check_and_load_into_star_schema(
    spark, run, pages, archive, tmp_path, data_dir
):
    screened_dir = tmp_path / "screened"
    assert (
        run(
            "screen", *pages, "--raw", archive, "--into", screened_dir, "--max-shift", 1
        )
        == 0
    )
    assert (screened_dir / "released").exists()

    output_args = "--store", tmp_path / "store", "--warehouse", tmp_path / "warehouse"
    assert (
        run(
            "star",
            *pages,
            *output_args,
            "--departments",
            f"{data_dir}/departments.parquet",
        )
        == 0
    )
    assert sorted_rows(spark.table("dim_skill")) == [("git", 1), ("sql", 2)]


def test_query_prints_results(run, data_dir, capsys):
    assert run("query", "kpi_peak_week", "--data", data_dir) == 0
    assert "|year|week|nb_offres|" in capsys.readouterr().out

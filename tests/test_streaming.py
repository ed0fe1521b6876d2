"""Tests for streaming jobs with late data, cross-batch duplicates, failures and restarts."""

from contextlib import contextmanager
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from offerscope.sinks.store import TableStore
from offerscope.streaming.campaigns import HiringCampaigns
from offerscope.streaming.offers import (
    FactTables,
    SalaryChanges,
    SkillDemand,
    WeeklyTrend,
)
from offerscope.streaming.pages import QUARANTINE, CollectorHealth, PageIngest
from offerscope.streaming.replay import replay
from tests.builders import day, offer, make_response, raw_offers, result_pages
from tests.compare import sorted_rows


@pytest.fixture
def start(spark, tmp_path):
    return lambda job_class: job_class(spark, str(tmp_path / "store"))


def get_landing_path(job):
    return str(Path(job.store.root).with_name("landing"))


def land_and_process(job, rows, build_df=raw_offers):
    """Append rows to the landing path, process all pending input, and return the sorted result."""
    build_df(job.store.spark, rows).write.parquet(get_landing_path(job), mode="append")
    job.catch_up(get_landing_path(job))
    return sorted_rows(job.result())


def test_late_row_with_lower_seq_replaces_offer_and_skills(start, monkeypatch):
    monkeypatch.setattr("offerscope.sinks.store.MAX_FOLDERS", 1)
    job = start(FactTables)
    land_and_process(
        job, [offer("a", text="sql git", seq=5), offer(None, text="aws", seq=6)]
    )
    land_and_process(
        job,
        [
            offer("a", seq=2),
            offer(None, text="dbt", seq=3),
            offer("b", text="sql", seq=7),
        ],
    )
    land_and_process(
        job, [offer("a", text="aws", seq=4), offer("b", text="sql", seq=7)]
    )
    assert sorted_rows(job.result().select("id", "seq", "skills")) == [
        ("a", 2, ""),
        ("b", 7, "sql"),
        (None, 3, "dbt"),
    ]


def test_weekly_trend_drops_week_with_no_remaining_offers(start):
    job = start(WeeklyTrend)
    first_batch = [
        offer("a", created=7, pay=90_000, seq=5),
        offer("b", created=0, pay=30_000, seq=6),
    ]
    assert land_and_process(job, first_batch) == [
        (2026, 2, 1, 30_000),
        (2026, 3, 1, 90_000),
    ]
    late_batch = [
        offer("a", created=1, pay=40_000, seq=1),
        first_batch[1],
        offer(None, seq=9),
    ]
    assert land_and_process(job, late_batch) == [
        (2026, 2, 2, 35_000),
        (None, None, 1, None),
    ]


def test_offer_is_counted_once_per_window_and_skill(start):
    job = start(SkillDemand)
    land_and_process(job, [offer("a", text="sql", seen=7), offer(None, text="sql")])
    result = land_and_process(
        job, [offer("a", text="sql, git", seen=6.9), offer("b", text="sql", seen=7)]
    )
    expected_counts = {"git": [1, 1, 1, 1, 0], "sql": [1, 2, 2, 2, 2]}
    assert result == [
        (day(7 * (week - 3)), skill, weekly_counts[week])
        for week in range(5)
        for skill, weekly_counts in expected_counts.items()
        if weekly_counts[week]
    ]


def test_late_row_merges_two_campaigns(start):
    job = start(HiringCampaigns)
    observations = [
        ("a", 0),
        ("b", 15),
        ("a", 30.001),
        ("c", 31),
        ("a", 90),
        (None, 75),
    ]
    assert land_and_process(
        job, [offer(key, company="Acme", seen=seen) for key, seen in observations]
    ) == [
        ("Acme", day(0), day(15), 2),
        ("Acme", day(30.001), day(31), 2),
        ("Acme", day(90), day(90), 1),
    ]
    assert land_and_process(
        job, [offer("a", company="Acme", seen=20), offer("z", company="")]
    ) == [
        ("Acme", day(0), day(31), 3),
        ("Acme", day(90), day(90), 1),
    ]


def test_late_row_retracts_salary_change(start):
    job = start(SalaryChanges)
    first_batch = [
        offer("a", pay=30_000, seen=0, seq=1),
        offer("a", pay=None, seen=7, seq=2),
        offer("a", pay=35_000, seen=21, seq=3),
    ]
    assert land_and_process(job, first_batch) == [(3, "a", day(21), 30_000, 35_000)]
    late_batch = [offer("a", pay=34_999.5, seen=14, seq=4), first_batch[0]]
    assert land_and_process(job, late_batch) == [(4, "a", day(14), 30_000, 34_999.5)]


def test_batch_failing_before_commit_is_reprocessed_exactly_once(start, monkeypatch):
    job = start(PageIngest)
    land_and_process(job, [make_response([{"id": "a"}], page_id=1)], result_pages)

    def write_then_fail(batch, txn):
        PageIngest.apply(job, batch, txn)
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(job, "apply", write_then_fail)
        land_and_process(
            job,
            [
                make_response([{"id": "a"}, {}], page_id=2),
                make_response("<html>", page_id=3),
            ],
            result_pages,
        )
    assert job.result().count() == 1

    start(PageIngest).catch_up(get_landing_path(job))
    assert sorted_rows(job.result().select("page_id", "pos", "id")) == [
        (1, 0, "a"),
        (2, 0, "a"),
        (2, 1, None),
    ]
    quarantined = job.store.read(QUARANTINE).select("page_id", "outcome", "body")
    assert sorted_rows(quarantined) == [(3, "malformed", "<html>")]


def test_batch_failing_after_commit_is_not_double_counted(start, monkeypatch):
    job = start(CollectorHealth)

    @contextmanager
    def commit_then_fail(batch_id):
        with TableStore.change(job.store, batch_id) as txn:
            yield txn
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(job.store, "change", commit_then_fail)
        land_and_process(
            job, [make_response(None, 500), make_response([], hour=30)], result_pages
        )
    assert sorted_rows(job.result())[0] == (day(0), 1, 1, 0, 0, 0, True)

    assert land_and_process(
        job, [make_response([{}, {}], hour=0.9)] * 9, result_pages
    ) == [
        (day(0), 10, 1, 0, 0, 18, False),
        (day(1.25), 1, 0, 0, 1, 0, False),
    ]


def test_resuming_store_without_checkpoint_raises(start):
    job = start(PageIngest)
    with job.store.change(batch_id=0):
        pass
    with pytest.raises(FileNotFoundError, match="checkpoint"):
        land_and_process(job, [make_response([{"id": "a"}])], result_pages)


def test_replay_of_empty_table_yields_empty_result(spark, start):
    job = start(HiringCampaigns)
    replay(job, raw_offers(spark, []), "seq", get_landing_path(job))
    assert sorted_rows(job.result()) == []

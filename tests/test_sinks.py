"""Tests for CSV exports and the table store."""

import csv as python_csv
import re
from datetime import datetime, timezone

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import assert_true, col

from offerscope.sinks import csv
from offerscope.sinks.store import Table, TableStore
from tests.builders import table
from tests.compare import sorted_rows

# Synthetic values that CSV writers and readers are likely to mishandle.
EDGE_CASE_TEXTS = [
    "06",
    "a,b",
    '"',
    '""',
    'dit "oui"',
    "\\",
    'x\\"',
    "a\nb",
    "a\r\nb",
    "\r",
    " a ",
    "\t",
    "#1",
    "é🚀",
    "null",
    'a\0,"b\0',
    "\u2028",
]

TABLES = {
    "log": Table(),
    "keyed": Table(key=("key",), lookup=("key",)),
    "windowed": Table(lookup=("key",), partition_by=("key",)),
    "parted": Table(partition_by=("key",)),
}


def test_sorted_export_round_trip(spark, tmp_path, as_if_large):
    timestamp = datetime(2026, 5, 4, 8, 15, 0, 123456, timezone.utc)
    values = [*EDGE_CASE_TEXTS, "", None]
    df = table(
        spark,
        "text string, n long, flag boolean, amount double, at timestamp",
        [(text, n, n % 2 == 0, n / 70_000, timestamp) for n, text in enumerate(values)],
    )
    folder = tmp_path / "export"
    csv.write_sorted_folder(df.union(df), [col("n")], str(folder))
    csv.write_sorted_folder(df, [col("n")], str(folder))

    assert sorted_rows(csv.read_with_row_numbers(spark, str(folder), df.schema)) == [
        (n + 1, text or None, n, n % 2 == 0, n / 70_000, timestamp.replace(tzinfo=None))
        for n, text in enumerate(values)
    ]

    files = sorted(folder.glob("*.csv"))
    assert len(files) > 1
    records = []
    for file in files:
        assert file.read_bytes().startswith(b"\xef\xbb\xbftext,n,")
        with file.open(encoding="utf-8-sig", newline="") as lines:
            records += python_csv.DictReader(lines)
    assert [record["text"] for record in records] == [text or "" for text in values]
    assert (records[0]["flag"], records[0]["at"]) == (
        "True",
        "2026-05-04 08:15:00.123456+00:00",
    )


def test_failed_export_preserves_previous_export(spark, tmp_path):
    path = str(tmp_path / "export")
    df = spark.range(3)
    csv.write_sorted_folder(df, [col("id")], path)
    failing_df = df.withColumn(
        "late", assert_true(col("id") < 2, "stop").cast("string")
    )
    with pytest.raises(PySparkException, match="stop"):
        csv.write_sorted_folder(failing_df, [col("id")], path)
    assert sorted_rows(csv.read_export(spark, path)) == [("0",), ("1",), ("2",)]
    assert [entry.name for entry in tmp_path.iterdir()] == ["export"]


def test_part_file_names_sort_correctly_beyond_five_digits():
    assert csv.zero_pad_file_names(["part-00000-x.csv", "part-99999-x.csv"]) == {}
    assert csv.zero_pad_file_names(["part-100000-x.csv", "part-99999-99999.csv"]) == {
        "part-99999-99999.csv": "part-099999-99999.csv"
    }


def test_write_single_file_overwrites_and_uses_minimal_quoting(spark, tmp_path):
    path = str(tmp_path / "report.csv")
    df = table(
        spark, "text string, n int", [("#a", 1), (" b\\", 2), ('c\n"d"', 3), (None, 4)]
    )
    csv.write_single_file(df.limit(0), [col("n")], path)
    assert sorted_rows(csv.read_lines(spark, [path])) == [("report", 0, "text,n")]

    csv.write_single_file(df, [col("n")], path)
    lines = [line for _, _, line in sorted_rows(csv.read_lines(spark, [path]))]
    assert lines == ["text,n", "#a,1", " b\\,2", '"c\n""d""",3', ",4"]
    assert [entry.name for entry in tmp_path.iterdir()] == ["report.csv"]


@pytest.fixture
def store(spark, tmp_path):
    return TableStore(spark, str(tmp_path), TABLES)


@pytest.fixture
def pairs(spark):
    return lambda *rows: table(spark, "key long, value string", list(rows))


def test_upsert_replaces_all_rows_for_affected_keys(store, pairs, monkeypatch):
    with store.change() as txn:
        txn.write("keyed", pairs((1, "a"), (1, "b"), (2, "c"), (3, "d"), (None, "e")))
        txn.write("log", pairs((1, "a")))
    snapshot_df = store.read("keyed")
    with store.change() as txn:
        txn.write(
            "keyed", pairs((1, "x"), (None, "y")), clearing=pairs((1, ""), (2, ""))
        )
        txn.write("log", pairs((1, "a")))

    expected = [(1, "x"), (3, "d"), (None, "y")]
    assert sorted_rows(store.read("keyed")) == expected
    assert sorted_rows(store.read("log")) == [(1, "a"), (1, "a")]

    monkeypatch.setattr("offerscope.sinks.store.MAX_FOLDERS", 1)
    with store.change():
        pass
    assert len(store.unused_folders()) == 4
    assert [len(folders) for folders in store.manifest().folders.values()] == [1, 1]
    assert sorted_rows(store.read("keyed")) == expected
    assert snapshot_df.count() == 5


def test_failed_transaction_is_not_visible_to_readers(store, pairs):
    with store.change(batch_id=0) as txn:
        txn.write("log", pairs((1, "a")))
    with pytest.raises(InterruptedError), store.change(batch_id=1) as txn:
        txn.write("log", pairs((2, "b")))
        txn.write("keyed", pairs((2, "b")))
        raise InterruptedError

    assert store.manifest().batch_id == 0
    assert len(store.unused_folders()) == 2
    assert sorted_rows(store.read("log")) == [(1, "a")]
    with pytest.raises(FileNotFoundError):
        store.read("keyed")


def test_lookup_returns_latest_stored_row_per_key(store, pairs, either_size):
    with store.change() as txn:
        txn.write(
            "keyed", pairs((1, "old"), (2, "cleared"), (None, "kept"), (5, "unasked"))
        )
    with store.change() as txn:
        txn.write("keyed", pairs((1, "new")), clearing=pairs((2, "")))
        keys_df = pairs((1, ""), (2, ""), (3, ""), (None, ""))
        result = txn.with_held("keyed", keys_df, ["value"]).select("key", "held.value")
        assert sorted_rows(result) == [(1, "new"), (2, None), (3, None), (None, "kept")]


def test_conflicting_concurrent_commit_is_rejected(store, pairs):
    with pytest.raises(FileExistsError), store.change() as slow_txn:
        slow_txn.write("log", pairs((1, "slower")))
        with store.change() as fast_txn:
            fast_txn.write("log", pairs((1, "faster")))
    assert sorted_rows(store.read("log")) == [(1, "faster")]


def test_read_partitions_prunes_unrelated_partitions(store, pairs, tmp_path):
    with store.change() as txn:
        txn.write("parted", pairs((1, "a"), (2, "b"), (None, "c")))
    for file in tmp_path.glob("parted/*/key=2/*.parquet"):
        file.write_text("deliberately unreadable")
    with store.change() as txn:
        added_df = txn.write("parted", pairs((1, "d"), (None, "e")))
        affected_df = txn.read_partitions("parted", like=added_df)
        assert sorted_rows(affected_df) == [
            (1, "a"),
            (1, "d"),
            (None, "c"),
            (None, "e"),
        ]


def test_bucketed_lookup_does_not_shuffle_stored_rows(spark, store, pairs, as_if_large):
    for _ in range(2):
        with store.change() as txn:
            txn.write(
                "keyed", spark.range(5000).selectExpr("id AS key", "'stored' AS value")
            )
    with store.change() as txn:
        result = txn.with_held("keyed", pairs((1, ""), (-1, "")), ["value"])
        assert sorted(result.collect()) == [(-1, "", None), (1, "", ("stored",))]

    plan = (
        result._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )
    nodes = [
        (len(indent), name) for indent, name in re.findall(r"(?m)^([ :+-]*)(.*)$", plan)
    ]
    (scan_index,) = (
        index for index, (_, name) in enumerate(nodes) if "FileScan" in name
    )
    assert "Bucketed: true" in nodes[scan_index][1]
    depth = nodes[scan_index][0]
    for indent, name in reversed(nodes[:scan_index]):
        if indent < depth:
            assert "Exchange" not in name
            depth = indent


def test_lookup_prunes_unrelated_partitions(store, pairs, tmp_path, as_if_large):
    with store.change() as txn:
        txn.write("windowed", pairs((1, "a"), (2, "b"), (9, "c"), (None, "d")))
    for file in tmp_path.glob("windowed/*/key=2/*.parquet"):
        file.write_text("deliberately unreadable")
    with store.change() as txn:
        result = txn.with_held(
            "windowed", pairs((1, ""), (9, ""), (None, "")), ["value"]
        )
        assert sorted_rows(result.select("key", "held.value")) == [
            (1, "a"),
            (9, "c"),
            (None, "d"),
        ]


def test_compaction_skips_large_old_folder(spark, store, pairs, monkeypatch):
    monkeypatch.setattr("offerscope.sinks.store.MAX_FOLDERS", 2)
    with store.change() as txn:
        txn.write(
            "keyed", spark.range(20_000).selectExpr("id AS key", "'old' AS value")
        )
    (large_folder,) = store.manifest().folders["keyed"]
    for key in range(3):
        with store.change() as txn:
            txn.write("keyed", pairs((9, str(key))), clearing=pairs((key, "")))
    folders = store.manifest().folders["keyed"]
    assert (len(folders), folders[0]) == (2, large_folder)
    assert sorted_rows(store.read("keyed").filter("key IN (0, 1, 2, 3, 9)")) == [
        (3, "old"),
        (9, "2"),
    ]

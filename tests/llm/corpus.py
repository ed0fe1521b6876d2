"""Synthetic test documents, including the edge cases that every operator must handle."""

from __future__ import annotations

import random
import re
import string

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from offerscope.llm.columns import WORD_PATTERN
from offerscope.sources.tables import table_path

DOCUMENT_SCHEMA = "doc_id long, text string, source string"

_SYLLABLES = ("ba", "do", "fi", "ku", "le", "mo", "na", "pe", "ri", "su", "ta", "vo")
VOCABULARY = [first + second for first in _SYLLABLES for second in _SYLLABLES]

# Names that the operators use for their output and temporary columns.
CONFLICTING_COLUMNS = (
    "score",
    "size",
    "shard",
    "slot",
    "part",
    "key",
    "row",
    "draw",
    "place",
    "count",
    "origin",
    "n_words",
    "kept",
    "secrets",
    "detections",
    "log_ratio",
    "copies",
    "weight",
    "group",
    "bucket",
    "start",
    "length",
    "offset",
    "ids",
    "vector",
    "turns",
    "layout",
    "toxic",
    "_salt",
    "_chunk",
    "with.dot",
)


def generate_text(seed: object, n_words: int) -> str:
    """Generate text by sampling words from the vocabulary with a Zipf distribution."""
    weights = [1 / rank for rank in range(1, len(VOCABULARY) + 1)]
    return " ".join(random.Random(str(seed)).choices(VOCABULARY, weights, k=n_words))


def extract_words(text: str | None, pattern: str = WORD_PATTERN) -> list[str]:
    return re.findall(pattern, text or "")


def ascii_lower(text: str | None) -> str:
    return (text or "").translate(
        str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
    )


def table(spark: SparkSession, rows: list[tuple], schema: str) -> DataFrame:
    """Create a DataFrame through Arrow to avoid starting Python workers."""
    struct = spark.createDataFrame([], schema).schema
    columns = zip(*rows) if rows else [[] for _ in struct]
    arrow_table = pa.table(
        [pa.array(list(column)) for column in columns], names=struct.names
    )
    return spark.createDataFrame(arrow_table, struct)


def documents(spark: SparkSession, texts: list[str | None]) -> DataFrame:
    """Create a documents DataFrame with a single source and ids starting at 0."""
    return table(
        spark,
        [(doc_id, text, "web") for doc_id, text in enumerate(texts)],
        DOCUMENT_SCHEMA,
    )


def edge_case_rows(long_words: int = 60_000) -> list[tuple]:
    """Return nulls in each column, empty, blank, long and duplicate texts, and a duplicate row."""
    return [
        (1, None, "web"),
        (2, "", "web"),
        (3, " \t\n", None),
        (None, generate_text("no id", 40), "web"),
        (5, generate_text("long", long_words), "books"),
        (6, generate_text("twice", 30), "web"),
        (6, generate_text("twice", 30), "web"),
        (7, generate_text("twice", 30), None),
        (-8, "\ufeffİ \x00 \U0001f600 K", "web"),
    ]


def with_conflicting_columns(rows: DataFrame) -> DataFrame:
    """Add a string column for every name in ``CONFLICTING_COLUMNS``."""
    return rows.withColumns(dict.fromkeys(CONFLICTING_COLUMNS, lit("extra")))


def by_id(rows: DataFrame) -> list:
    """Collect the rows sorted by ``doc_id``, nulls last."""
    return sorted(rows.collect(), key=lambda row: (row.doc_id is None, row.doc_id))


def run_corpus_sql(query: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query against the corpus tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for name in ("documents", "conversations"):
            connection.read_parquet(table_path(data_dir, name)).create_view(name)
        return connection.sql(query).to_arrow_table()


def get_physical_plan(rows: DataFrame) -> str:
    return rows._jdf.queryExecution().executedPlan().toString()


def assert_native_plan(rows: DataFrame) -> None:
    assert not re.search(
        "EvalPython|InPandas|InArrow|Cartesian|NestedLoop", get_physical_plan(rows)
    )

"""Readers for the corpus tables in a data directory.

- ``documents``: ``doc_id``, ``text``, ``source`` and any additional columns.
- ``labels``: ``doc_id`` and 0/1 ``quality`` and ``toxic`` labels, for a subset of the documents.
- ``conversations``: ``conv_id``, ``turn``, ``role`` and ``text``.
- ``embeddings``: ``vec_id`` and ``embedding``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32

from offerscope.sources.tables import table_path


def read_corpus_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a corpus table from Parquet with its full stored schema."""
    return spark.read.parquet(table_path(data_dir, table_name))


def held_out() -> Column:
    """Return a predicate for the third of documents whose labels are held out for evaluation."""
    return crc32(col("doc_id").cast("string")) % 3 == 1


def read_training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the labels table, excluding the held-out documents."""
    return read_corpus_table(spark, data_dir, "labels").filter(~held_out())

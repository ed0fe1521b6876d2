"""Predefined queries over a data directory, using the production parameters.

The directory contains ``documents``, ``labels`` (for a subset of the documents), ``conversations``
and ``embeddings``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    col,
    concat,
    concat_ws,
    crc32,
    lit,
    sha2,
    size,
    sort_array,
    transform,
)

from offerscope.llm import (
    credentials,
    licenses,
    mixing,
    neighbours,
    packing,
    quality,
    sharding,
    toxicity,
)
from offerscope.llm.columns import text_or_empty
from offerscope.llm.license_signatures import FAMILY_SIGNATURES
from offerscope.llm.minmax import MinMaxHasher
from offerscope.llm.near_duplicates import near_duplicates
from offerscope.llm.tables import held_out, read_corpus_table, read_training_labels
from offerscope.llm.tokens import tokenizer_path
from offerscope.operators.joins import broadcast_if_small
from offerscope.workspace import materialize, new_work_folder

NUM_SHARDS = 40
SOURCE_WEIGHT_CYCLE = (5, 2, 1)
BASE_SECRET_KINDS = ("assign", "access", "hex")
BIGRAM_HASHER = MinMaxHasher(shingle_words=2, threshold=0.8)
QUERY_STRIDE = 20
NUM_NEIGHBOURS = 20
TOKENIZER_FILE = "word_bpe_49k.json"
SEQUENCE_LENGTH = 2048
EOS_TOKEN_ID = 1


def license_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report each document's licenses and the positions of explicit MIT, Apache or GPL mentions."""
    scanned_df = licenses.scan_licenses(_read_texts(spark, sf_dir))
    family_matches = F.filter(
        "detections", lambda detection: detection["rule"] < len(FAMILY_SIGNATURES)
    )
    return scanned_df.select(
        "doc_id",
        "n_words",
        size(family_matches).cast("long").alias("n_base"),
        array_min(family_matches["start"]).cast("long").alias("first_word"),
        array_max(family_matches["start"]).cast("long").alias("last_word"),
        _format_labels(family_matches["label"]).alias("base_labels"),
        _format_labels(concat(family_matches["label"], "licenses")).alias("labels"),
        "score",
        _format_labels(col("licenses")).alias("resolved_labels"),
    )


def shard_manifest(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write documents to shards balanced by byte size and return a manifest of the written rows."""
    sharded_df = sharding.shard_documents(_read_texts(spark, sf_dir), NUM_SHARDS)
    return sharding.write_shards(sharded_df, new_work_folder(spark, "shards")).select(
        "doc_id",
        "size",
        crc32(text_or_empty()).alias("text_crc32"),
        lit("bytes").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def secret_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report each document's secret spans, with counts and a digest for ``BASE_SECRET_KINDS``."""

    def format_spans(spans: Column) -> Column:
        formatted = transform(
            spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(formatted, ",")

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda secret: secret["kind"].isin(*kinds))

    return credentials.scan_secrets(_read_texts(spark, sf_dir)).select(
        "doc_id",
        *(
            size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in BASE_SECRET_KINDS
        ),
        sha2(format_spans(filter_by_kind(*BASE_SECRET_KINDS)), 256).alias(
            "base_sha256"
        ),
        format_spans(col("secrets")).alias("spans"),
    )


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the number of words sampled per document, with source weights cycling 5, 2, 1."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    doc_sizes = materialize(
        docs.select("doc_id", "source", mixing.word_count().alias("size"))
    )
    weights = mixing.assign_cyclic_weights(doc_sizes, SOURCE_WEIGHT_CYCLE)
    return mixing.plan_mix(doc_sizes, weights, col("size")).select(
        "doc_id",
        "size",
        "source_size",
        "target",
        (col("copies") * col("size")).alias("taken"),
        "source",
        "copies",
    )


def near_duplicate_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Group near-duplicate documents by a bigram similarity of at least 0.8."""
    return near_duplicates(_read_texts(spark, sf_dir), BIGRAM_HASHER)


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score each document's toxicity with a model trained without the held-out labels."""
    docs = _read_texts(spark, sf_dir)
    model = toxicity.fit_toxicity(docs, read_training_labels(spark, sf_dir))
    return toxicity.score_toxicity(docs, model).select(
        "doc_id",
        held_out().alias("held_out"),
        "score",
        (col("score") >= toxicity.THRESHOLD).cast("int").alias("predicted"),
        size("passages").alias("n_passages"),
    )


def nearest_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the top 20 neighbours by inner product for every 20th vector, with measured recall."""
    vectors = read_corpus_table(spark, sf_dir, "embeddings")
    result = neighbours.find_nearest_neighbours(
        vectors, col("vec_id") % QUERY_STRIDE == 0, NUM_NEIGHBOURS
    )
    return result.neighbours.withColumn("sample_recall", lit(result.recall))


def quality_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's repetition metrics and quality filter result.

    Training documents labelled as high quality form the trusted corpus.
    """
    docs = _read_texts(spark, sf_dir)
    trusted_ids = (
        read_training_labels(spark, sf_dir).filter(col("quality") == 1).select("doc_id")
    )
    trusted_df = docs.join(broadcast_if_small(trusted_ids), "doc_id", "left_semi")
    return quality.score_quality(
        docs, quality.fit_quality_model(docs, trusted_df)
    ).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "log_ratio",
    )


def packed_pieces(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Pack documents into 2,048-token sequences and return each piece's position and checksum."""
    docs = _read_texts(spark, sf_dir)
    pieces = packing.tokenize_and_split(
        docs, tokenizer_path(TOKENIZER_FILE), SEQUENCE_LENGTH, EOS_TOKEN_ID
    )
    checksum = crc32("ids").alias("ids_crc32")
    return packing.pack_pieces(
        pieces.select("doc_id", "start", "length", checksum, "doc_tokens"),
        SEQUENCE_LENGTH,
    )


def _read_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    return read_corpus_table(spark, sf_dir, "documents").select("doc_id", "text")


def _format_labels(labels: Column) -> Column:
    return array_join(sort_array(array_distinct(labels)), ",")

"""Process raw documents into packed training sequences.

    spark-submit --conf spark.checkpoint.dir=SHARED corpus_pipeline.py DATA_FOLDER OUTPUT_FOLDER

Each stage writes its output to shared storage as Parquet and the next stage reads it back, so
losing an executor only recomputes part of one stage. See the operator docstrings for how nulls,
empty or very long texts and duplicate rows are handled. Empty input produces empty output, and
every stage except the last preserves its input columns.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession

from offerscope.llm import credentials, mixing, near_duplicates, packing, toxicity
from offerscope.llm.queries import (
    EOS_TOKEN_ID,
    SEQUENCE_LENGTH,
    SOURCE_WEIGHT_CYCLE,
    TOKENIZER_FILE,
)
from offerscope.llm.tables import read_corpus_table, read_training_labels
from offerscope.llm.tokens import tokenizer_path
from offerscope.session import build_session
from offerscope.workspace import store


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a classifier trained on the labelled documents in ``sf_dir``."""
    training_docs = read_corpus_table(spark, sf_dir, "documents")
    model = toxicity.fit_toxicity(training_docs, read_training_labels(spark, sf_dir))
    return toxicity.drop_toxic(docs, model)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest id in each near-duplicate cluster (five-word shingle similarity >= 0.8)."""
    return near_duplicates.drop_near_duplicates(docs)


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact credentials and update ``n_chars`` where the text changes. No rows are dropped."""
    return credentials.redact_secrets(docs, length="n_chars")


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample (up to 3x) documents to match each source's target share of words."""
    return mixing.mix_documents(
        docs, mixing.assign_cyclic_weights(docs, SOURCE_WEIGHT_CYCLE)
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its token ids and position in a packed sequence."""
    chunks = packing.tokenize_and_split(
        docs, tokenizer_path(TOKENIZER_FILE), SEQUENCE_LENGTH, EOS_TOKEN_ID
    )
    return packing.pack_pieces(chunks, SEQUENCE_LENGTH)


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("secrets", mask_secrets),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = store(stage(spark, docs, sf_dir), f"corpus-{name}")
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data", help="folder holding documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="new folder for the sequences")
    arguments = parser.parse_args()
    packed = run(build_session("corpus-pipeline"), arguments.data)
    packing.assemble_sequences(packed, SEQUENCE_LENGTH).write.parquet(arguments.output)

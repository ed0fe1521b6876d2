"""Pack documents into training sequences with little padding.

A document is split only if it exceeds the sequence capacity. Packing the resulting pieces is a
cutting-stock problem, solved on their length histogram. Each slot of each pattern is assigned a
contiguous range of the ranked pieces of its length, so a piece's sequence id can be computed
directly from its rank.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_count,
    broadcast,
    call_function,
    ceil,
    col,
    collect_list,
    concat,
    lit,
    monotonically_increasing_id,
    sort_array,
    struct,
    when,
    xxhash64,
)

from offerscope.llm.batches import (
    Batches,
    lengths_to_offsets,
    limit_arrow_batch_size,
    concat_ranges,
    iter_slices,
)
from offerscope.llm.columns import text_or_empty
from offerscope.llm.cutting_stock import plan_patterns
from offerscope.llm.tokens import TOKEN_DTYPE, Encoder
from offerscope.operators.joins import shuffle_join
from offerscope.operators.sequences import with_row_number
from offerscope.workspace import store

# Lengths are rounded up into this many classes to bound the size of the linear program. At a
# capacity of 2,048 that costs 1.5 tokens per piece.
LENGTH_CLASSES = 512

_PIECE_SCHEMA = "doc_id long, start long, length long, ids binary, doc_tokens long"
_RUN_COLUMNS = ["class", "first_place", "end_place", "first_sequence", "uses"]


def tokenize_and_split(
    docs: DataFrame, tokenizer_file: str, capacity: int, end_id: int
) -> DataFrame:
    """Tokenize each ``text``, append ``end_id``, and split after every ``capacity`` tokens.

    Each piece has a ``doc_id``, its ``start`` and ``length`` within the document's ``doc_tokens``
    tokens, and its ``ids`` as little-endian unsigned 32-bit integers. The tokenizer file is read on
    the driver. A null or empty text yields only ``end_id``, and no text is truncated. Duplicate
    rows and rows with null ids are processed like any other. Other columns are ignored.
    """
    limit_arrow_batch_size(docs.sparkSession)
    definition = Path(tokenizer_file).read_text("utf-8")
    # Workers cache broadcast values across tasks, so the encoder and its word cache are reused.
    broadcast_state = docs.sparkSession.sparkContext.broadcast(
        {"definition": definition}
    )

    def tokenize_batch(batch: pa.RecordBatch, encoder: Encoder) -> pa.RecordBatch:
        ids, offsets = encoder.encode(batch["text"])
        ids, doc_lengths = (
            np.insert(ids, offsets[1:], end_id).astype(TOKEN_DTYPE),
            np.diff(offsets) + 1,
        )
        piece_counts = -(-doc_lengths // capacity)
        doc_rows = np.repeat(np.arange(len(batch)), piece_counts)
        starts = concat_ranges(np.zeros_like(piece_counts), piece_counts) * capacity
        lengths = np.minimum(doc_lengths[doc_rows] - starts, capacity)
        piece_bytes = pa.array(
            [
                piece.tobytes()
                for piece in np.split(ids, lengths_to_offsets(lengths)[1:-1])
            ]
        )
        columns = [
            batch["doc_id"].take(doc_rows),
            starts,
            lengths,
            piece_bytes,
            doc_lengths[doc_rows],
        ]
        return pa.record_batch(
            columns, ["doc_id", "start", "length", "ids", "doc_tokens"]
        )

    def tokenize_partition(batches: Batches) -> Batches:
        encoder = broadcast_state.value.setdefault(
            "encoder", Encoder(broadcast_state.value["definition"])
        )
        return (
            tokenize_batch(batch[chunk], encoder)
            for batch in batches
            for chunk in iter_slices(batch["text"])
        )

    texts = docs.select(col("doc_id").cast("long"), text_or_empty().alias("text"))
    return texts.mapInArrow(tokenize_partition, _PIECE_SCHEMA)


def pack_pieces(
    pieces: DataFrame, capacity: int, classes: int = LENGTH_CLASSES
) -> DataFrame:
    """Add a gapless, 0-based ``sequence_id`` and ``offset`` to :func:`tokenize_and_split` output.

    Only ``doc_id``, ``start`` and ``length`` are required; other columns pass through, unless an
    output column overwrites them. Pieces of equal length are ranked by hash, so reruns are
    deterministic. Duplicate pieces are all packed, into different sequences if their pattern is
    used often enough. Empty input returns an empty result.
    """
    classes = min(classes, capacity)
    input_pieces = pieces.drop("sequence_id", "offset")
    keyed_pieces = store(
        input_pieces.select(
            monotonically_increasing_id().alias("piece"), struct("*").alias("row")
        ),
        "pieces",
    )
    piece_sizes = keyed_pieces.select(
        "piece",
        "row.length",
        ceil(col("row.length") * classes / capacity).alias("class"),
        xxhash64("row.doc_id", "row.start").alias("draw"),
    )

    demand = np.zeros(classes + 1, np.int64)
    for length_class, count in piece_sizes.groupBy("class").count().collect():
        if length_class not in range(1, classes + 1):
            raise ValueError(f"Every piece must have between 1 and {capacity} tokens.")
        demand[length_class] = count
    # The linear program bounds the number of patterns, and so of runs, regardless of input size.
    columns = (
        np.array(list(_iter_pattern_runs(demand)), np.int64)
        .reshape(-1, len(_RUN_COLUMNS))
        .T
    )
    runs = broadcast(
        pieces.sparkSession.createDataFrame(pa.table(list(columns), _RUN_COLUMNS))
    )

    rank_in_run = col("place") - col("first_place")
    sequence_window = Window.partitionBy("sequence_id").orderBy("draw", "piece")
    assignments = (
        with_row_number(piece_sizes, ["class", "draw", "piece"], "place")
        .join(runs, "class")
        .filter((rank_in_run >= 0) & (col("place") < col("end_place")))
        .withColumn("sequence_id", col("first_sequence") + rank_in_run % col("uses"))
        .withColumn("offset", F.sum("length").over(sequence_window) - col("length"))
    )
    return shuffle_join(keyed_pieces, assignments, ["piece"]).select(
        "row.*", "sequence_id", "offset"
    )


def assemble_sequences(packed: DataFrame, capacity: int, pad_id: int = 0) -> DataFrame:
    """Build one row per sequence with its ``ids``, unpadded ``tokens`` count and piece offsets.

    A sequence is padded to ``capacity``, unless its length is already a power of two.
    """
    pieces = sort_array(collect_list(struct("offset", "doc_id", "ids")))
    concatenated = aggregate("pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids))
    length = when(bit_count("tokens") == 1, col("tokens")).otherwise(capacity)
    padding = lit(np.array(pad_id, TOKEN_DTYPE).tobytes())
    padded = call_function(
        "rpad", concatenated, (length * TOKEN_DTYPE.itemsize).cast("int"), padding
    )
    return (
        packed.groupBy("sequence_id")
        .agg(pieces.alias("pieces"), F.sum("length").alias("tokens"))
        .select(
            "sequence_id",
            padded.alias("ids"),
            "tokens",
            col("pieces.doc_id").alias("doc_ids"),
            col("pieces.offset").alias("offsets"),
        )
    )


def _iter_pattern_runs(demand: np.ndarray) -> Iterator[tuple[int, ...]]:
    """Yield the piece rank range and target sequences for each length class of each pattern."""
    next_rank = (lengths_to_offsets(demand) + 1).tolist()
    sequence_id = 0
    for pattern, num_sequences in sorted(plan_patterns(demand).items(), reverse=True):
        for length_class, num_slots in Counter(pattern).items():
            first_rank = next_rank[length_class]
            next_rank[length_class] += num_sequences * num_slots
            yield length_class, first_rank, next_rank[
                length_class
            ], sequence_id, num_sequences
        sequence_id += num_sequences

"""Tests for tokenization, cutting-stock planning and sequence packing."""

import random
import zlib
from collections import Counter, defaultdict
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from offerscope.llm.cutting_stock import (
    first_fit_decreasing,
    plan_patterns,
    solve_relaxation,
)
from offerscope.llm.packing import assemble_sequences, tokenize_and_split, pack_pieces
from offerscope.llm.queries import TOKENIZER_FILE, packed_pieces
from offerscope.llm.tables import read_corpus_table
from offerscope.llm.tokens import Encoder, tokenizer_path
from tests.llm import corpus


def reference_token_ids(texts, filename=TOKENIZER_FILE):
    tokenizer = Tokenizer.from_file(tokenizer_path(filename))
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]


def histogram(capacity, counts):
    demand = np.zeros(capacity + 1, np.int64)
    demand[list(counts)] = list(counts.values())
    return demand


def assert_plan_matches_demand(plan, demand):
    planned_counts = Counter()
    for pattern, repeats in plan.items():
        assert repeats > 0 and 0 < sum(pattern) < len(demand)
        planned_counts.update(
            {length: count * repeats for length, count in Counter(pattern).items()}
        )
    assert (histogram(len(demand) - 1, planned_counts) == demand).all()


def assert_contiguous_sequences(pieces, capacity):
    """Assert that sequences are contiguous and within capacity, and return their count."""
    sequences = defaultdict(list)
    for piece in pieces:
        sequences[piece.sequence_id].append((piece.offset, piece.length))
    for spans in sequences.values():
        offsets, lengths = zip(*sorted(spans))
        assert (
            list(offsets) == [0, *accumulate(lengths[:-1])] and sum(lengths) <= capacity
        )
    assert sorted(sequences) == list(range(len(sequences)))
    return len(sequences)


@pytest.mark.parametrize("name", [TOKENIZER_FILE, "byte_bpe_50k.json"])
def test_encoder_matches_reference_tokenizer(name):
    rng = random.Random(12)
    fragments = [
        *"aBÉßÿ×'s.,!#7 \t\n\x0b\x1c\x85\xa0\u0301\u030cJΣİ東\U0001f600\x00",
        "<|endoftext|>",
    ]
    texts = ["".join(rng.choices(fragments, k=length % 40)) for length in range(3000)]
    encoder = Encoder(Path(tokenizer_path(name)).read_text("utf-8"))
    ids, offsets = encoder.encode(pa.array(texts))
    assert [
        token_ids.tolist() for token_ids in np.split(ids, offsets[1:-1])
    ] == reference_token_ids(texts, name)
    assert encoder._works_by_word == (name == TOKENIZER_FILE)


def test_column_generation_outperforms_first_fit_decreasing():
    demand = histogram(100, {51: 6000, 27: 6000, 26: 6000, 23: 12_000})
    plan = plan_patterns(demand)
    assert_plan_matches_demand(plan, demand)
    assert first_fit_decreasing(demand).total() == 11_000
    assert plan.total() <= 9005


def test_lp_relaxation_reaches_known_optimum():
    demand = histogram(100, {45: 97, 36: 610, 31: 395, 14: 211})
    assert sum(solve_relaxation(100 * demand, 1e-6).values()) == pytest.approx(
        45_225, abs=0.1
    )
    assert plan_patterns(demand).total() == 453


@pytest.mark.parametrize("scale", [1, 1000, 10**10])
def test_plans_match_demand_and_pack_efficiently_at_any_scale(scale):
    rng = np.random.default_rng(scale)
    for capacity in (1, 2, 17, 64, 128):
        demand = rng.integers(0, 3 * scale, capacity + 1) * rng.integers(
            0, 2, capacity + 1
        )
        demand[0] = 0
        plan = plan_patterns(demand)
        assert_plan_matches_demand(plan, demand)
        assert plan.total() <= first_fit_decreasing(demand).total() * 1.001 + 2


def test_edge_case_rows_round_trip_through_packing(spark):
    input_rows = corpus.edge_case_rows(long_words=20_000)
    docs_df = corpus.with_conflicting_columns(
        corpus.table(spark, input_rows, corpus.DOCUMENT_SCHEMA)
    )
    pieces_df = tokenize_and_split(
        docs_df, tokenizer_path(TOKENIZER_FILE), 100, end_id=1
    )
    packed_df = pack_pieces(pieces_df, 100, classes=30)
    pieces = packed_df.collect()
    assert_contiguous_sequences(pieces, 100)

    sequences = {
        row.sequence_id: row for row in assemble_sequences(packed_df, 100, 7).collect()
    }
    restored = Counter()
    for piece in pieces:
        sequence = sequences[piece.sequence_id]
        ids = np.frombuffer(sequence.ids, "<u4").tolist()
        padding = 0 if sequence.tokens.bit_count() == 1 else 100 - sequence.tokens
        assert ids[sequence.tokens :] == [7] * padding
        restored[(piece.doc_id, piece.start, *ids[piece.offset :][: piece.length])] += 1
    assert restored == Counter(
        (doc_id, start, *[*ids, 1][start : start + 100])
        for (doc_id, _, _), ids in zip(
            input_rows, reference_token_ids(text for _, text, _ in input_rows)
        )
        for start in range(0, len(ids) + 1, 100)
    )


def test_handles_empty_input_and_rejects_oversized_piece(spark):
    empty_df = tokenize_and_split(
        corpus.documents(spark, []), tokenizer_path(TOKENIZER_FILE), 8, end_id=1
    )
    assert assemble_sequences(pack_pieces(empty_df, 8), 8).count() == 0
    with pytest.raises(ValueError, match="between 1 and 8"):
        pack_pieces(
            corpus.table(spark, [(1, 0, 9)], "doc_id long, start long, length long"), 8
        )


def test_query_packs_all_tokens_with_low_padding_overhead(spark, data_dir):
    texts = dict(
        read_corpus_table(spark, data_dir, "documents")
        .select("doc_id", "text")
        .collect()
    )
    ids_by_doc = {
        doc_id: np.array([*ids, 1], "<u4")
        for doc_id, ids in zip(texts, reference_token_ids(texts.values()))
    }
    pieces = packed_pieces(spark, data_dir).collect()
    assert sorted(piece[:5] for piece in pieces) == [
        (doc_id, start, len(piece), zlib.crc32(piece), len(ids_by_doc[doc_id]))
        for doc_id in sorted(ids_by_doc)
        for start in range(0, len(ids_by_doc[doc_id]), 2048)
        for piece in [ids_by_doc[doc_id][start : start + 2048]]
    ]
    assert assert_contiguous_sequences(pieces, 2048) * 2048 < 1.01 * sum(
        map(len, ids_by_doc.values())
    )

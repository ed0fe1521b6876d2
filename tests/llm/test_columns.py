"""Tests for the array and span expressions shared by the operators."""

from itertools import accumulate
from operator import add

from pyspark.sql.functions import col, struct

from offerscope.llm import spans
from offerscope.llm.columns import prefix_scan, expand_struct
from tests.llm.corpus import table

SPANS_SCHEMA = "spans array<struct<start int, end int>>"


def test_prefix_scan_computes_running_sums_for_varying_lengths(spark):
    arrays = [list(range(3, 3 + length)) for length in range(20)]
    df = table(spark, [(items,) for items in arrays], "items array<long>")
    actual = [sums for (sums,) in df.select(prefix_scan(col("items"), add)).collect()]
    assert actual == [list(accumulate(items)) for items in arrays]


def test_end_before_and_start_after_exclude_current_span(spark):
    input_spans = [
        {"start": start, "end": end}
        for start, end in [(0, 9), (2, 4), (5, 12), (20, 21)]
    ]
    previous_ends, next_starts = (
        scan_fn(col("spans"), lambda span: span["start"] != 5)
        for scan_fn in (spans.end_before, spans.start_after)
    )
    actual = (
        table(spark, [(input_spans,)], SPANS_SCHEMA)
        .select(previous_ends, next_starts)
        .first()
    )
    assert list(actual) == [[-1, 9, 9, 9], [2, 20, 20, 2**31 - 1]]


def test_extract_span_texts_uses_code_point_offsets_and_preserves_bom(spark):
    text = "\ufeffa\U0001f600\ufeffé\ufffe"
    bounds = [(0, 2), (2, 3), (3, 5), (4, 4), (5, 6)]
    input_spans = [{"start": start, "end": end} for start, end in bounds]
    df = table(spark, [(text, input_spans)], f"text string, {SPANS_SCHEMA}")
    (actual,) = df.select(spans.extract_span_texts(col("text"), col("spans"))).first()
    assert actual == [text[start:end] for start, end in bounds]


def test_expand_struct_replaces_columns_and_preserves_order(spark):
    df = table(spark, [(1, 2)], "a long, b long")
    result = expand_struct(df, struct((col("a") + 5).alias("a"), col("a").alias("c")))
    assert result.first().asDict() == {"a": 6, "b": 2, "c": 1}
    assert result.columns == ["a", "b", "c"]

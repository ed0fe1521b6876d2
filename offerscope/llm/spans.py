"""Column expressions for document spans: arrays of structs with ``start`` and an exclusive ``end``.

Spans must be sorted by ``start``, so that one scan in each direction finds overlapping or nearby
spans without pairwise comparison.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_prepend,
    concat,
    decode,
    encode,
    greatest,
    least,
    lit,
    reverse,
    size,
    substr,
    substring,
    transform,
    when,
)

from offerscope.llm.columns import bind, prefix_scan

_MIN_SENTINEL = -1
_MAX_SENTINEL = 2**31 - 1
_BYTES_PER_CODE_POINT = 4


def end_before(spans: Column, counts: Callable[[Column], Column]) -> Column:
    """For each span, return the maximum end of the preceding spans that satisfy ``counts``.

    The value is -1 if no preceding span matches the predicate.
    """
    ends = transform(
        spans, lambda span: when(counts(span), span["end"]).otherwise(_MIN_SENTINEL)
    )
    return F.slice(
        prefix_scan(array_prepend(ends, _MIN_SENTINEL), greatest), 1, size(spans)
    )


def start_after(spans: Column, counts: Callable[[Column], Column]) -> Column:
    """For each span, return the minimum start of the following spans that satisfy ``counts``.

    The value is a sentinel larger than any text offset if no following span matches the predicate.
    """
    starts = transform(
        reverse(spans),
        lambda span: when(counts(span), span["start"]).otherwise(_MAX_SENTINEL),
    )
    running_min = prefix_scan(array_prepend(starts, _MAX_SENTINEL), least)
    return reverse(F.slice(running_min, 1, size(spans)))


def extract_span_texts(text: Column, spans: Column) -> Column:
    """Extract the substring for each span, using zero-based code point offsets.

    ``substring`` rescans a string from the start on every call, so the text is sliced as fixed-width
    UTF-32. Each slice is prefixed with a space because decoding strips a leading byte-order mark.
    """

    def extract_span(utf32: Column, span: Column) -> Column:
        start = span["start"]
        length = span["end"] - span["start"]
        span_bytes = substring(
            utf32, start * _BYTES_PER_CODE_POINT + 1, length * _BYTES_PER_CODE_POINT
        )
        padded = concat(encode(lit(" "), "UTF-32"), span_bytes)
        return substr(decode(padded, "UTF-32"), lit(2))

    return bind(
        encode(text, "UTF-32"),
        lambda utf32: transform(spans, lambda s: extract_span(utf32, s)),
    )

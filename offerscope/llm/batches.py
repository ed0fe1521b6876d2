"""Tokenize Arrow batches of text without creating a Python string for every word."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise, starmap
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession

Batches = Iterator[pa.RecordBatch]

# Bytes of text a task processes at a time. Intermediate arrays are many times larger than the text.
SLICE_BYTES = 2 << 20
_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


class TokenizedTexts(NamedTuple):
    """Dictionary-encoded words. Text ``i`` is ``vocabulary[codes[bounds[i]:bounds[i + 1]]]``."""

    vocabulary: pa.Array
    codes: np.ndarray
    bounds: np.ndarray

    def owners(self) -> np.ndarray:
        """Return the index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.bounds) - 1), np.diff(self.bounds))


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap the Arrow batch size at a few slices, unless the session already sets a limit."""
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, str(4 * SLICE_BYTES))


def iter_slices(texts: pa.Array) -> Iterator[slice]:
    """Yield consecutive slices of about ``SLICE_BYTES`` each, without splitting any text.

    Python workers are reused across tasks, so unused Arrow memory is released after the last slice.
    """
    slice_ids = (
        np.cumsum(pc.binary_length(texts).to_numpy(), dtype=np.int64) // SLICE_BYTES
    )
    starts = np.flatnonzero(np.diff(slice_ids, prepend=-1)).tolist()
    yield from starmap(slice, pairwise([*starts, len(texts)]))
    pa.default_memory_pool().release_unused()


def split_words(texts: pa.Array) -> TokenizedTexts:
    """Split texts on ASCII whitespace. The input must not contain nulls."""
    trimmed = pc.ascii_trim_whitespace(texts)
    word_lists = pc.ascii_split_whitespace(
        pc.if_else(pc.equal(trimmed, ""), None, trimmed)
    )
    encoded = word_lists.flatten().dictionary_encode()
    lengths = pc.list_value_length(word_lists).fill_null(0).to_numpy()
    return TokenizedTexts(
        encoded.dictionary, encoded.indices.to_numpy(), lengths_to_offsets(lengths)
    )


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each string that is deterministic across machines."""
    return pd.util.hash_array(strings.to_numpy(zero_copy_only=False), categorize=False)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the end offset of the last segment."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the index ranges defined by ``starts`` and ``lengths``."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])

"""Batch tokenization with a word-level cache, several times faster than tokenizing each text.

Most words in a corpus are repeats. If a tokenizer handles whitespace-delimited words independently,
each distinct word only needs to be encoded once.
"""

from __future__ import annotations

import os
import string
from array import array
from collections.abc import Callable, Sequence
from functools import cached_property, partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from offerscope.llm.batches import lengths_to_offsets, concat_ranges, split_words

# The concatenated token ids of a batch of texts, and the offsets that delimit each text.
EncodedBatch = tuple[np.ndarray, np.ndarray]

TOKEN_DTYPE = np.dtype("<u4")

_MAX_CACHED_WORDS = 500_000
_MAX_CACHED_WORD_LENGTH = 32

# A plain word consists of Latin-1 letters with optional trailing punctuation, so it cannot contain
# combining characters or special tokens.
_LETTERS = string.ascii_letters + "".join(
    filter(str.isalpha, map(chr, range(0xC0, 0x100)))
)
_PUNCTUATION = '.,;:!?)"*#$%&'
_PLAIN_WORD_PATTERN = f"^[{_LETTERS}]+[{_PUNCTUATION}]*$"

# The fast path is used only if it produces the same ids as the tokenizer for this text.
_PROBE_TEXT = " ".join(
    [
        f"It's  2,048 tokens\tlong,\n\n(roughly){_PUNCTUATION} é 東京 {_LETTERS}{_PUNCTUATION}",
        *(f"{letter}ab{letter}{mark}" for letter in _LETTERS for mark in _PUNCTUATION),
    ]
)


def tokenizer_path(filename: str, directory: str | None = None) -> str:
    """Return the path to a tokenizer file in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    return f"{directory or os.environ['TOKENIZER_DIR']}/{filename}"


class Encoder:
    """A batch encoder that lazily loads its tokenizer from a JSON definition."""

    def __init__(self, definition: str) -> None:
        self._definition = definition

    def encode(self, texts: pa.Array) -> EncodedBatch:
        """Encode texts as token ids, without truncating or adding special tokens."""
        if self._works_by_word:
            return self._by_word(texts)
        return _concat_token_ids(
            [_encode_to_bytes(self._tokenizer, text) for text in texts.to_pylist()]
        )

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _works_by_word(self) -> bool:
        if self._tokenizer.normalizer is None or self._tokenizer.pre_tokenizer is None:
            return False
        ids, _ = self._by_word(pa.array([_PROBE_TEXT]))
        return ids.tobytes() == _encode_to_bytes(self._tokenizer, _PROBE_TEXT)

    def _by_word(self, texts: pa.Array) -> EncodedBatch:
        """Encode the letters and punctuation of plain words separately, and other words whole."""
        words = split_words(texts)
        vocabulary = words.vocabulary
        is_plain = pc.match_substring_regex(vocabulary, _PLAIN_WORD_PATTERN)
        prefixes = pc.if_else(
            is_plain, pc.ascii_lower(pc.ascii_rtrim(vocabulary, _PUNCTUATION)), ""
        )
        suffixes = pc.if_else(is_plain, pc.utf8_ltrim(vocabulary, _LETTERS), vocabulary)

        buffers, indices = [], []
        for pieces, cache in (
            (prefixes, self._letter_runs),
            (suffixes, self._other_words),
        ):
            pieces = pieces.dictionary_encode()
            indices.append(pieces.indices.to_numpy() + len(buffers))
            buffers.extend(
                map(cache.__getitem__, pieces.dictionary.to_numpy(zero_copy_only=False))
            )
        ids, offsets = _gather_token_ids(
            *_concat_token_ids(buffers), np.column_stack(indices).ravel()
        )
        ids, offsets = _gather_token_ids(ids, offsets[::2], words.codes)
        return ids, offsets[words.bounds]

    @cached_property
    def _other_words(self) -> _BoundedCache:
        return _BoundedCache(partial(_encode_to_bytes, self._tokenizer))

    @cached_property
    def _letter_runs(self) -> _BoundedCache:
        """Token id cache for letter-only strings.

        A per-letter translation table replaces the expensive normalization and pre-tokenization.
        """
        normalize = self._tokenizer.normalizer.normalize_str
        pre_tokenize = self._tokenizer.pre_tokenizer.pre_tokenize_str
        tokenize = self._tokenizer.model.tokenize
        translation_table = {
            ord(letter): "".join(piece for piece, _ in pre_tokenize(normalize(letter)))
            for letter in _LETTERS
        }

        def encode(word: str) -> bytes:
            tokens = (
                tokenize(word if word.isascii() else word.translate(translation_table))
                if word
                else ()
            )
            return array("I", [token.id for token in tokens]).tobytes()

        return _BoundedCache(encode)


class _BoundedCache(dict):
    """A memoization cache that evicts all entries when it reaches its size limit."""

    def __init__(self, encode_fn: Callable[[str], bytes]) -> None:
        self._function = encode_fn

    def __missing__(self, word: str) -> bytes:
        if len(self) >= _MAX_CACHED_WORDS:
            self.clear()
        encoded = self._function(word)
        if len(word) <= _MAX_CACHED_WORD_LENGTH:
            self[word] = encoded
        return encoded


def _encode_to_bytes(tokenizer: Tokenizer, text: str) -> bytes:
    return array("I", tokenizer.encode(text, add_special_tokens=False).ids).tobytes()


def _gather_token_ids(
    ids: np.ndarray, offsets: np.ndarray, indices: np.ndarray
) -> EncodedBatch:
    lengths = np.diff(offsets)[indices]
    return ids[concat_ranges(offsets[indices], lengths)], lengths_to_offsets(lengths)


def _concat_token_ids(buffers: Sequence[bytes]) -> EncodedBatch:
    byte_lengths = np.fromiter(map(len, buffers), np.int64, len(buffers))
    return np.frombuffer(b"".join(buffers), np.uint32), lengths_to_offsets(
        byte_lengths // TOKEN_DTYPE.itemsize
    )

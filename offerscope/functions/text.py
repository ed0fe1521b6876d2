"""Unicode-aware text helpers for cases where Spark's built-ins only handle the ASCII space."""

from __future__ import annotations

import sys
import unicodedata
from collections.abc import Iterable
from functools import cache, reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    btrim,
    coalesce,
    col,
    concat_ws,
    conv,
    decode,
    encode,
    floor,
    initcap,
    lit,
    lower,
    regexp_extract_all,
    regexp_like,
    regexp_replace,
    replace,
    split,
    transform,
    translate,
    trim,
    unhex,
    when,
)

# Characters with the Unicode White_Space property.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)
WORD_CHARACTER = r"[\p{L}\p{Nd}]"

# "@" is a placeholder for the term, which comes first so the regex engine can skip ahead to it.
# Lookbehind length is measured in UTF-16 code units, and some letters take two.
_WHOLE_WORD_TEMPLATE = f"@(?<!{WORD_CHARACTER}{{1,2}}@)(?!{WORD_CHARACTER})"

_ACCENTED = "àâäçéèêëîïôöùûüÿ’"
_UNACCENTED = "aaaceeeeiioouuuy'"
_COMBINING_ACCENTS = "\u0300\u0301\u0302\u0308\u0327"
_HANGUL = "[\uac00-\ud7a3]"


def is_non_empty(column_name: str) -> Column:
    """Return a filter condition matching values that are neither null nor empty."""
    return col(column_name) != ""


def null_to_empty(text: Column | str) -> Column:
    """Replace null with an empty string."""
    return coalesce(text, lit(""))


def strip(text: Column | str) -> Column:
    """Remove leading and trailing Unicode whitespace."""
    return btrim(text, lit(WHITE_SPACE))


def normalize_whitespace(text: Column | str) -> Column:
    """Collapse consecutive whitespace into a single space and trim the result."""
    return trim(regexp_replace(text, r"(?U)\s+", " "))


def fold_case_and_accents(text: Column | str) -> Column:
    """Lowercase French text and remove its accents, whether composed or decomposed."""
    return translate(lower(text), _ACCENTED + _COMBINING_ACCENTS, _UNACCENTED)


def strip_accents(text: Column | str) -> Column:
    """Apply canonical decomposition (NFD) and remove all combining marks, in any script."""
    accented_chars, base_chars = _build_accent_translation()
    unaccented = regexp_replace(
        translate(text, accented_chars, base_chars), r"\p{M}+", ""
    )
    # Only Hangul syllables decompose into multiple letters.
    jamo = array_join(transform(split(unaccented, ""), _decompose_hangul), "")
    return when(regexp_like(text, lit(_HANGUL)), jamo).otherwise(unaccented)


def title_case(text: Column | str) -> Column:
    """Capitalize each sequence of letters: ``l'isle-adam`` becomes ``L'Isle-Adam``."""
    # initcap only splits words on spaces, so insert a temporary space before each sequence.
    spaced = regexp_replace(text, r"\p{L}+", " $0")
    return regexp_replace(initcap(spaced), r" (?=\p{L})", "")


def words(text: Column | str, min_length: int = 1) -> Column:
    """Tokenize text into sequences of letters and digits, preserving order."""
    return regexp_extract_all(text, lit(f"{WORD_CHARACTER}{{{min_length},}}"), 0)


def contains_any(text: Column, phrases: Iterable[str]) -> Column:
    """Check whether the text contains any of the phrases; return false for null text."""
    has_match = reduce(or_, (text.contains(phrase) for phrase in phrases), lit(False))
    return coalesce(has_match, lit(False))


def contains_whole(text: Column, term: Column) -> Column:
    """Check for a literal whole-word match of ``term``, with no adjacent letter or digit."""
    escaped_term = regexp_replace(term, r"\p{Punct}", r"\\$0")
    return text.contains(term) & regexp_like(
        text, replace(lit(_WHOLE_WORD_TEMPLATE), lit("@"), escaped_term)
    )


@cache
def _build_accent_translation() -> tuple[str, str]:
    """Build ``translate`` arguments mapping decomposable characters to their single base character."""
    pairs = []
    for char in filter(unicodedata.decomposition, map(chr, range(sys.maxunicode + 1))):
        decomposed = unicodedata.normalize("NFD", char)
        base = "".join(
            part for part in decomposed if unicodedata.category(part)[0] != "M"
        )
        if len(base) == 1 and base != char:
            pairs.append((char, base))
    return tuple("".join(chars) for chars in zip(*pairs))


def _decompose_hangul(character: Column) -> Column:
    """Decompose a Hangul syllable into its jamo, leaving other characters unchanged."""
    syllable_index = (
        conv(F.hex(encode(character, "UTF-16BE")), 16, 10).cast("int") - 0xAC00
    )
    code_points = (
        0x1100 + floor(syllable_index / (21 * 28)),
        0x1161 + floor(syllable_index / 28) % 21,
        when(syllable_index % 28 > 0, 0x11A7 + syllable_index % 28),
    )
    jamo = decode(unhex(concat_ws("", *map(F.hex, code_points))), "UTF-16BE")
    return when(character.rlike(_HANGUL), jamo).otherwise(character)

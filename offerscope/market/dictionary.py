"""Dictionary tagging whose cost depends on the text rather than the dictionary size.

If a term matches on word boundaries, each of its tokens is also a token of the text. One token per
term, the anchor, serves as the join key, and only the few candidate terms are matched in full.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_distinct,
    array_max,
    broadcast,
    col,
    count,
    explode,
    length,
    lit,
    lower,
    regexp_extract_all,
    struct,
    transform,
    trim,
)

from offerscope.functions.evaluation import evaluate_once
from offerscope.functions.text import WORD_CHARACTER, contains_whole, is_non_empty
from offerscope.operators.joins import lookup_join
from offerscope.operators.sizes import fits_broadcast

# Match a word or any single non-space character, to support terms like "++" that contain no word.
_TOKEN_PATTERN = f"{WORD_CHARACTER}+|[^ ]"


def tag_by_dictionary(offers: DataFrame, aliases: DataFrame) -> DataFrame:
    """Return one row per offer and matched ``skill``, with the number of distinct aliases found.

    Case is ignored; accents, punctuation and inner spaces must match. Matches may overlap.
    """
    entries = _build_dictionary_entries(aliases)
    texts = offers.select("id", evaluate_once(lower("description")).alias("text"))
    tokens = array_distinct(regexp_extract_all("text", lit(_TOKEN_PATTERN), 0))
    if fits_broadcast(aliases):
        anchors = texts.withColumn("anchor", explode(tokens))
        candidates = anchors.join(broadcast(entries), "anchor")
    else:
        # Keep the text out of the per-token shuffle and join it back to the candidates only.
        texts = texts.withColumn("offer", struct("id"))
        anchors = texts.select("offer", explode(tokens).alias("anchor"))
        candidates = lookup_join(anchors, entries, ["anchor"], "offer").join(
            texts, "offer"
        )

    text, term = col("text"), col("term")
    return (
        candidates.filter((term == col("anchor")) | contains_whole(text, term))
        .groupBy("id", "skill")
        .agg(count("*").alias("terms_matched"))
    )


def _build_dictionary_entries(aliases: DataFrame) -> DataFrame:
    """Return distinct, non-empty (term, skill) pairs, with each term's longest token as anchor."""
    tokens = regexp_extract_all("term", lit(_TOKEN_PATTERN), 0)
    by_length = transform(
        tokens, lambda token: struct(length(token), token.alias("piece"))
    )
    return (
        aliases.select(*(trim(lower(name)).alias(name) for name in ("term", "skill")))
        .filter(is_non_empty("term") & is_non_empty("skill"))
        .distinct()
        .withColumn("anchor", array_max(by_length)["piece"])
    )

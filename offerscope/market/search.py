"""Keyword searches over the stored offers, ranked by BM25."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    asc_nulls_last,
    avg,
    col,
    collect_list,
    concat_ws,
    count,
    explode,
    lit,
    log1p,
    lower,
    map_from_entries,
    map_keys,
    size,
    sort_array,
    struct,
    try_element_at,
    zeroifnull,
)

from offerscope.functions.text import strip_accents, words
from offerscope.operators.joins import lookup_join, shuffle_join
from offerscope.operators.ranking import top_per_key
from offerscope.workspace import materialize, store

PAGE_SIZE = 150

# Term frequency saturation (k1) and document length normalization (b).
BM25_K1 = 1.2
BM25_B = 0.75

_SCORE_DECIMALS = 6


def rank_matches(
    offers: DataFrame, searches: DataFrame, k: int = PAGE_SIZE
) -> DataFrame:
    """Return the top ``k`` offers containing all terms of each distinct ``keywords`` query.

    Matching ignores case and accents. A query is scored only against offers containing its rarest
    term, so common terms add no candidates. ``matches`` is the query's total number of hits.
    """
    tokens = _tokenize(concat_ws(" ", "title", "description")).alias("words")
    documents = store(offers.select("id", "title", tokens), "offer-words")
    n_offers, mean_length = documents.agg(count("*"), avg(size("words"))).first()

    query_terms = materialize(
        searches.select("keywords")
        .distinct()
        .withColumn("word", explode(array_distinct(_tokenize(col("keywords")))))
    )
    offer = struct("id", "title", size("words").alias("length")).alias("offer")
    # Build the inverted index only for terms that appear in a query.
    postings = materialize(
        lookup_join(
            documents.select(offer, explode("words").alias("word")),
            query_terms.select("word").distinct(),
            ["word"],
            spread_by="offer",
        )
        .groupBy("offer", "word")
        .agg(count("*").alias("uses"))
    )

    doc_freq = zeroifnull("count")
    idf = log1p((n_offers - doc_freq + 0.5) / (doc_freq + 0.5)).alias("weight")
    queries_by_rarest_term = (
        shuffle_join(query_terms, postings.groupBy("word").count(), ["word"], "left")
        .groupBy("keywords")
        .agg(sort_array(collect_list(struct(idf, "word")), asc=False).alias("terms"))
        .withColumn("word", col("terms")[0]["word"])
    )
    offers_by_term = (
        postings.groupBy("offer")
        .agg(map_from_entries(collect_list(struct("word", "uses"))).alias("uses"))
        .withColumn("word", explode(map_keys("uses")))
    )

    def add_term_score(score: Column, term: Column) -> Column:
        """Add a term's BM25 contribution to the score, or return null if the offer lacks the term."""
        term_freq = try_element_at("uses", term["word"])
        length_norm = 1 - BM25_B + BM25_B * col("offer.length") / (mean_length or 1)
        return score + term["weight"] * (BM25_K1 + 1) * term_freq / (
            term_freq + BM25_K1 * length_norm
        )

    matches = materialize(
        lookup_join(offers_by_term, queries_by_rarest_term, ["word"], spread_by="offer")
        .withColumn("score", aggregate("terms", lit(0.0), add_term_score))
        .select("keywords", "offer.id", "offer.title", "score")
        .filter(col("score").isNotNull())
    )
    sort_order = [F.round("score", _SCORE_DECIMALS).desc(), asc_nulls_last("id")]
    top_matches = top_per_key(matches, ["keywords"], sort_order, k, "match_rank")
    match_counts = matches.groupBy("keywords").agg(count("*").alias("matches"))
    return shuffle_join(top_matches, match_counts, ["keywords"]).select(
        "keywords", "match_rank", "id", "title", "score", "matches"
    )


def _tokenize(text: Column) -> Column:
    return words(strip_accents(lower(text)))

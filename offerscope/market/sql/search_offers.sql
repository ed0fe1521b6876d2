WITH texts AS (
    SELECT seq, id, title, regexp_extract_all(
        strip_accents(lower(concat_ws(' ', title, description))), '[\pL\p{Nd}]+'
    ) AS words
    FROM ${cleaning/offers}
), postings AS (
    SELECT seq, id, title, length, word, count(*) AS uses, count(*) OVER (PARTITION BY word) AS holders
    FROM (SELECT seq, id, title, len(words) AS length, unnest(words) AS word FROM texts)
    GROUP BY seq, id, title, length, word
), searches AS (
    SELECT keywords, unnest(words) AS word, len(words) AS wanted
    FROM (
        SELECT keywords,
            list_distinct(regexp_extract_all(strip_accents(lower(keywords)), '[\pL\p{Nd}]+')) AS words
        FROM (SELECT DISTINCT keywords FROM result_pages)
    )
), scored AS (
    SELECT keywords, id, title, sum(
        ln(1 + (offers - holders + 0.5) / (holders + 0.5))
        * 2.2 * uses / (uses + 0.3 + 0.9 * length / mean_length)
    ) AS score
    FROM searches JOIN postings USING (word),
        (SELECT count(*) AS offers, avg(len(words)) AS mean_length FROM texts)
    GROUP BY keywords, wanted, seq, id, title HAVING count(*) = wanted
)
SELECT keywords,
    row_number() OVER (PARTITION BY keywords ORDER BY round(score, 6) DESC, id)::INT AS match_rank,
    id, title, score, count(*) OVER (PARTITION BY keywords) AS matches
FROM scored QUALIFY match_rank <= 150

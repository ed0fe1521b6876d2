WITH dated AS (
    SELECT lowered, terms, date_creation >= '2026-10-05' AS recent
    FROM ${cleaning/offers} WHERE date_creation IS NOT NULL
),
totals AS (SELECT count(*) FILTER (recent) AS r, count(*) FILTER (NOT recent) AS e FROM dated),
counts AS (
    SELECT term, count(*) FILTER (recent) AS recent_offers,
        count(*) FILTER (NOT recent) AS earlier_offers
    FROM (
        SELECT recent, terms,
            unnest(list_distinct(regexp_extract_all(lowered, '[\pL\p{Nd}]+'))) AS term
        FROM dated
    )
    WHERE length(term) >= 3 AND regexp_matches(term, '\pL') AND NOT list_contains(terms, term)
    GROUP BY term
)
SELECT counts.*, ((recent_offers + 1) / (r + 1)) / ((earlier_offers + 1) / (e + 1)) AS growth
FROM counts, totals WHERE recent_offers >= 5
ORDER BY (recent_offers + 1) / (earlier_offers + 1) DESC, term LIMIT 50

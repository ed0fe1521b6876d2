WITH RECURSIVE offers AS ${cleaning/corrected_offers},
tags AS (SELECT seq, unnest(skills) AS skill FROM offers),
subsets AS (
    SELECT seq, [skill] AS items FROM tags
    UNION ALL
    SELECT seq, list_append(items, skill) FROM subsets JOIN tags USING (seq) WHERE skill > items[-1]
),
frequent AS (
    SELECT items, count(*) AS n FROM subsets WHERE len(items) > 1 GROUP BY items
    HAVING n >= 3 AND 100 * n >= (SELECT count(*) FROM offers)
)
SELECT array_to_string(items, ',') AS skills, len(items)::INT AS set_size, n AS nb_offres,
    NOT EXISTS (
        FROM frequent AS larger
        WHERE larger.n = own.n AND larger.items <> own.items
            AND list_has_all(larger.items, own.items)
    ) AS is_closed
FROM frequent AS own

WITH finds AS (
    SELECT keywords, id, count(pos) AS n, count(id) OVER (PARTITION BY id) AS finders
    FROM result_pages LEFT JOIN ${collection/records} USING (page_id)
    GROUP BY keywords, id
)
SELECT keywords,
    (SELECT count(*) FROM result_pages WHERE keywords IS NOT DISTINCT FROM finds.keywords) AS requests,
    sum(n)::BIGINT AS records, count(id) AS nb_offres,
    count(*) FILTER (finders = 1) AS exclusive_offers
FROM finds GROUP BY keywords

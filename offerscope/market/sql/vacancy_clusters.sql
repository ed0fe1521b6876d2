WITH RECURSIVE kept AS (FROM ${cleaning/offers} WHERE id IS NOT NULL AND date_creation IS NOT NULL),
links AS (
    SELECT a.id, b.id AS other FROM kept AS a JOIN kept AS b USING (city_geocode)
    WHERE b.date_creation
            BETWEEN a.date_creation - INTERVAL 45 DAY AND a.date_creation + INTERVAL 45 DAY
        AND (a.company_name = nullif(b.company_name, '') AND a.title = nullif(b.title, '')
            OR a.description = b.description AND length(a.description) >= 200)
),
reach AS (
    SELECT id, id AS member FROM kept
    UNION
    SELECT reach.id, other FROM reach JOIN links ON links.id = member
)
SELECT reach.id, first(member ORDER BY date_creation, member) AS vacancy_id, count(*) AS postings
FROM reach JOIN kept ON kept.id = member GROUP BY reach.id

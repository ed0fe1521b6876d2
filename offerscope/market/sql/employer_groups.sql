WITH RECURSIVE names AS (
    SELECT DISTINCT entreprise.nom AS name, nullif(entreprise.url, '') AS url,
        trim(regexp_replace(lower(entreprise.nom), '[\s\v\x85\pZ]+', ' ', 'g')) AS spelling
    FROM offers_raw WHERE spelling <> ''
),
links AS (
    SELECT a.name, b.name AS other FROM names AS a JOIN names AS b USING (spelling)
    UNION
    SELECT a.name, b.name FROM names AS a JOIN names AS b USING (url)
),
reach AS (
    SELECT name AS company_name, name AS member FROM names
    UNION
    SELECT company_name, other FROM reach JOIN links ON name = member
)
SELECT company_name, min(member) AS group_name, count(*) AS group_size FROM reach GROUP BY ALL

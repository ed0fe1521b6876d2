WITH dictionary AS (
    SELECT DISTINCT trim(lower(term), ' ') AS term, trim(lower(skill), ' ') AS skill
    FROM skill_aliases
),
mentions AS MATERIALIZED (
    SELECT id, lowered, term, skill
    FROM ${cleaning/offers} JOIN dictionary ON contains(lowered, term)
    WHERE term <> '' AND skill <> ''
)
SELECT id, skill, count(*) AS terms_matched FROM mentions
WHERE regexp_matches(replace(lowered, term, chr(1)), '(^|[^\pL\p{Nd}\x01])\x01($|[^\pL\p{Nd}\x01])')
GROUP BY ALL

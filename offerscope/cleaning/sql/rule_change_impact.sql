WITH versions AS (FROM ${cleaning/offers} UNION ALL FROM ${cleaning/corrected_offers}),
labels AS (
    SELECT id, corrected, 'skill' AS dimension, unnest(skills) AS label FROM versions
    UNION ALL SELECT id, corrected, 'department', department FROM versions
    UNION ALL SELECT id, corrected, 'city', city FROM versions
    UNION ALL
    SELECT id, corrected, 'salary_band', (floor(salary_median / 10000) * 10000)::BIGINT::VARCHAR
    FROM versions
),
held AS (
    SELECT id, dimension, label, bool_or(NOT corrected) AS had, bool_or(corrected) AS has
    FROM labels WHERE label <> '' GROUP BY ALL
)
SELECT dimension, label,
    count(*) FILTER (had) AS offers_before,
    count(*) FILTER (has) AS offers_after,
    count(*) FILTER (has AND NOT had) AS gained,
    count(*) FILTER (had AND NOT has) AS lost
FROM held GROUP BY ALL HAVING gained + lost > 0

WITH source AS (SELECT *, false AS corrected FROM offers_raw WHERE id IS NOT NULL)
SELECT date_trunc('week', collected_at AT TIME ZONE 'UTC') - to_days(days) AS window_start, skill,
    count(DISTINCT id) AS nb_offres
FROM (SELECT id, collected_at, unnest(skills) AS skill FROM ${cleaning/enriched}),
    (VALUES (0), (7), (14), (21)) AS back(days)
GROUP BY ALL

WITH sightings AS (
    SELECT entreprise.nom AS company_name, id, collected_at AT TIME ZONE 'UTC' AS seen_at
    FROM offers_raw WHERE id IS NOT NULL AND entreprise.nom <> ''
),
pauses AS (
    SELECT *,
        seen_at > lag(seen_at) OVER (PARTITION BY company_name ORDER BY seen_at) + INTERVAL 15 DAY
            AS after_pause
    FROM sightings
),
numbered AS (
    SELECT *,
        count(*) FILTER (after_pause) OVER (PARTITION BY company_name ORDER BY seen_at) AS campaign
    FROM pauses
)
SELECT company_name, min(seen_at) AS started_at, max(seen_at) AS last_seen_at,
    count(DISTINCT id) AS nb_offres
FROM numbered GROUP BY company_name, campaign

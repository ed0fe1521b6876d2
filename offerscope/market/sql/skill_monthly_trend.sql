WITH dated AS (
    SELECT date_trunc('month', date_creation)::DATE AS month_start, skills
    FROM ${cleaning/corrected_offers} WHERE date_creation IS NOT NULL
),
shares AS (
    SELECT month_start, skill, count(*) FILTER (list_contains(skills, skill)) AS nb_offres,
        nb_offres / count(*) AS offer_share
    FROM dated, (SELECT DISTINCT unnest(skills) AS skill FROM dated) GROUP BY 1, 2
)
SELECT shares.*,
    rank() OVER (PARTITION BY shares.month_start ORDER BY shares.nb_offres DESC) AS skill_rank,
    earlier.offer_share AS previous_share
FROM shares LEFT JOIN shares AS earlier
    ON earlier.skill = shares.skill AND earlier.month_start + INTERVAL 1 MONTH = shares.month_start

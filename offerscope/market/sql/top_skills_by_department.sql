WITH tags AS (
    SELECT department, unnest(skills) AS skill, here, everywhere FROM (
        SELECT *, count(*) OVER (PARTITION BY department) AS here, count(*) OVER () AS everywhere
        FROM ${cleaning/corrected_offers} WHERE department <> ''
    )
),
counts AS (SELECT *, count(*) AS nb_offres FROM tags GROUP BY ALL)
SELECT department,
    row_number() OVER (PARTITION BY department ORDER BY nb_offres DESC, skill) AS skill_rank,
    skill, nb_offres, nb_offres / here AS local_share,
    local_share / (sum(nb_offres) OVER (PARTITION BY skill) / everywhere) AS specialisation
FROM counts QUALIFY skill_rank <= 5

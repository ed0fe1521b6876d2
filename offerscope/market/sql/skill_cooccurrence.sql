WITH offers AS ${cleaning/corrected_offers},
tags AS (
    SELECT *, count(*) OVER (PARTITION BY skill) AS n
    FROM (SELECT seq, unnest(skills) AS skill FROM offers)
)
SELECT a.skill AS skill_a, b.skill AS skill_b, count(*) AS nb_offres,
    a.n AS offers_a, b.n AS offers_b,
    nb_offres * (SELECT count(*) FROM offers) / (a.n * b.n) AS lift,
    nb_offres / (a.n + b.n - nb_offres) AS jaccard
FROM tags AS a JOIN tags AS b ON a.seq = b.seq AND a.skill < b.skill
GROUP BY a.skill, b.skill, a.n, b.n

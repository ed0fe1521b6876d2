-- Over "offers", which the including statement defines.
SELECT skill, count(*) AS nb_offres,
    round(1000 * count(*) / nullif((SELECT count(DISTINCT id) FROM offers), 0)) / 10 AS pct_offres
FROM (SELECT unnest(skills) AS skill FROM offers)
GROUP BY skill ORDER BY nb_offres DESC, skill LIMIT 20

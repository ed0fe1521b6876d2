-- Over "offers", which the including statement defines.
SELECT contract_type, count(*) AS nb_offres,
    round(1000 * count(*) / sum(count(*)) OVER ()) / 10 AS pct_offres
FROM offers GROUP BY contract_type QUALIFY contract_type <> ''

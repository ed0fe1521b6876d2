WITH selected AS (
    SELECT id FROM ${cleaning/offers} WHERE id IS NOT NULL AND contract_type = 'CDI' AND is_remote
)
SELECT skill, count(*) AS nb_offres,
    round(1000 * count(*) / (SELECT count(*) FROM selected)) / 10 AS pct_offres
FROM ${plans/build_fact_offer_skills} JOIN selected USING (id)
GROUP BY skill

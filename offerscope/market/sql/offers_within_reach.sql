SELECT commune_code, count(seq) AS nb_offres, count(*) FILTER (is_remote) AS remote_offers,
    avg(salary_median) AS avg_salary
FROM ${market/located_communes}
LEFT JOIN (FROM ${market/offer_distances} WHERE distance_km <= 30) USING (commune_code)
GROUP BY commune_code

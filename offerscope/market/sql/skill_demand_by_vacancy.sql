SELECT skill, count(*) AS nb_offres,
    count(DISTINCT vacancy_id) + count(*) FILTER (vacancy_id IS NULL) AS vacancies,
    nb_offres / vacancies AS inflation
FROM ${plans/build_fact_offer_skills} LEFT JOIN ${market/vacancy_clusters} USING (id)
GROUP BY skill

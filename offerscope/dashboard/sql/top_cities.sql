-- Over "offers", which the including statement defines.
SELECT city, count(*) AS nb_offres, round(quantile_cont(salary_median, 0.5)) AS median_salary
FROM offers WHERE city <> '' GROUP BY ALL ORDER BY nb_offres DESC, city LIMIT 20

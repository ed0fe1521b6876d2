-- Over "offers", which the including statement defines.
SELECT year, week, count(*) AS nb_offres, round(quantile_cont(salary_median, 0.5)) AS median_salary
FROM offers GROUP BY ALL

-- Over "offers", which the including statement defines.
SELECT department, count(*) AS nb_offres,
    round(quantile_cont(salary_median, 0.5)) AS median_salary,
    round(1000 * count(*) FILTER (is_remote) / nb_offres) / 10 AS pct_remote
FROM offers WHERE department <> '' GROUP BY department

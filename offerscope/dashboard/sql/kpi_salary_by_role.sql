SELECT title, count(*) AS nb_offres, count(salary_median) AS offers_with_salary,
    round(quantile_cont(salary_median, 0.5)) AS median_salary,
    offers_with_salary < 10 AS low_sample
FROM ${cleaning/offers} GROUP BY title

-- Over "offers", which the including statement defines.
SELECT count(*) AS total_offers, count(salary_median) AS offers_with_salary,
    round(quantile_cont(salary_median, 0.5)) AS median_salary,
    round(avg(salary_median)) AS avg_salary,
    round(1000 * count(*) FILTER (is_remote) / nullif(total_offers, 0)) / 10 AS pct_remote
FROM offers

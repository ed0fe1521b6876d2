SELECT count(*) AS total_offers,
    round(1000 * count(salary_median) / nullif(total_offers, 0)) / 10 AS pct_salary,
    round(1000 * count(latitude + longitude) / nullif(total_offers, 0)) / 10 AS pct_gps
FROM ${cleaning/offers}

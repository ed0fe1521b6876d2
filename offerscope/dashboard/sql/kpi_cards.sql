SELECT count(*) AS total_offers,
    round(quantile_cont(salary_median, 0.5)) AS median_salary,
    round(1000 * count(*) FILTER (is_remote) / nullif(total_offers, 0)) / 10 AS pct_remote,
    count(DISTINCT nullif(company_name, '')) AS unique_companies,
    count(DISTINCT nullif(city, '')) AS unique_cities
FROM ${cleaning/offers}

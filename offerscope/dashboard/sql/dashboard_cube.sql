SELECT department, contract_type, is_remote, count(*) AS nb_offres,
    count(salary_median) AS offers_with_salary, median(salary_median) AS median_salary,
    count(DISTINCT nullif(company_name, '')) AS unique_companies,
    count(DISTINCT nullif(city, '')) AS unique_cities
FROM ${cleaning/offers}
GROUP BY CUBE (department, contract_type, is_remote) HAVING nb_offres > 0

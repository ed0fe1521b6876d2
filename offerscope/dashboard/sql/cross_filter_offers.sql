SELECT id, title, company_name, department, contract_type, is_remote, salary_median
FROM ${cleaning/offers}
WHERE id IN (
    SELECT id FROM ${plans/build_fact_offer_skills} WHERE skill IN ('airflow', 'dbt', 'kafka')
)

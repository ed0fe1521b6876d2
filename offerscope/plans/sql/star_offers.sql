SELECT id, origin, company_name, department, city, region_name, contract_type,
    coalesce(strftime(date_creation, '%Y%m%d')::INT, 0) AS date_key, year, week, salary_median,
    skill_text AS skills
FROM ${plans/merged_offers} LEFT JOIN departments ON department = department_code

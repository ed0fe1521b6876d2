SELECT id, title, company_name, contract_type, city, city_geocode, latitude, longitude,
    postal_code, department, date_creation, year, month, week, is_remote, salary_min, salary_max,
    salary_median, skill_text AS skills, skills_count
FROM ${cleaning/offers}

SELECT id, title, description, date_creation, company_name, company_description, contract_type,
    experience_required, city_raw, postal_code, department_api, latitude, longitude,
    department_city, city, city_geocode, department, salary_label, salary_min, salary_max,
    salary_median, skill_text AS skills, skills_count, is_remote, year, week, month
FROM ${cleaning/offers}

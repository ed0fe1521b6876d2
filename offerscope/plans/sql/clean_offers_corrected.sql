SELECT id, city, city_geocode, department_api, department, salary_min, salary_max, salary_median,
    skill_text AS skills, skills_count
FROM ${cleaning/corrected_offers}

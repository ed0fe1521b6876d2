SELECT id, origin, title, company_name, department, date_creation, salary_median,
    skill_text AS skills
FROM ${plans/merged_offers}

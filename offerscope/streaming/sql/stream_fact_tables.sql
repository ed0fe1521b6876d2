SELECT id, seq, title, company_name, contract_type, city, department, date_creation,
    salary_median, is_remote, skill_text AS skills
FROM ${cleaning/offers}

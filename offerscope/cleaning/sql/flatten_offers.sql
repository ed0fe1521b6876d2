SELECT id, title, description, company_name, company_description, contract_type,
    experience_required, city_raw, postal_code, latitude, longitude, salary_label
FROM ${cleaning/offers}

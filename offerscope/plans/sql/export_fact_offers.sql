SELECT row_number() OVER (ORDER BY date_creation DESC NULLS LAST, fact.id NULLS LAST) AS row_no,
    * EXCLUDE (skills) REPLACE (
        nullif(id, '') AS id, nullif(title, '') AS title, nullif(company_name, '') AS company_name,
        nullif(contract_type, '') AS contract_type, nullif(city, '') AS city,
        nullif(postal_code, '') AS postal_code, nullif(department, '') AS department
    )
FROM ${plans/build_fact_offers} AS fact

SELECT * FROM (VALUES
    ('table', 'offers_clean',
        'id,title,description,date_creation,company_name,company_description,contract_type,'
        || 'experience_required,city_raw,postal_code,department_api,latitude,longitude,'
        || 'department_city,city,city_geocode,department,salary_label,salary_min,salary_max,'
        || 'salary_median,skills,skills_count,is_remote,year,week,month'),
    ('table', 'fact_offers',
        'id,title,company_name,contract_type,city,city_geocode,latitude,longitude,postal_code,'
        || 'department,date_creation,year,month,week,is_remote,salary_min,salary_max,'
        || 'salary_median,skills,skills_count'),
    ('table', 'fact_offer_skills', 'id,title,company_name,city,city_geocode,department,skill'),
    ('csv', 'fact_offers',
        'id,title,company_name,contract_type,city,city_geocode,latitude,longitude,postal_code,'
        || 'department,date_creation,year,month,week,is_remote,salary_min,salary_max,'
        || 'salary_median,skills_count'),
    ('csv', 'fact_offer_skills', 'id,title,company_name,city,city_geocode,department,skill'),
    ('csv', 'kpi_top_skills', 'skill,nb_offres,pct_offres'),
    ('csv', 'kpi_salary_overview',
        'total_offers,offers_with_salary,median_salary,avg_salary,pct_remote'),
    ('csv', 'kpi_geo', 'department,nb_offres,median_salary,pct_remote'),
    ('csv', 'kpi_weekly_trend', 'year,week,nb_offres,median_salary'),
    ('csv', 'kpi_contract_type', 'contract_type,nb_offres,pct_offres'),
    ('csv', 'kpi_top_cities', 'city,nb_offres,median_salary')
) AS outputs(kind, output_name, column_names)

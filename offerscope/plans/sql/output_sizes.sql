-- Over "offers", which the including statement defines.
SELECT *, CASE output_name
    WHEN 'fact_offer_skills' THEN (SELECT sum(skills_count)::BIGINT FROM offers)
    WHEN 'kpi_top_skills' THEN (SELECT count(*) FROM ${dashboard/top_skills})
    WHEN 'kpi_salary_overview' THEN 1
    WHEN 'kpi_geo' THEN (SELECT count(*) FROM ${dashboard/by_department})
    WHEN 'kpi_weekly_trend' THEN (SELECT count(*) FROM ${dashboard/weekly_trend})
    WHEN 'kpi_contract_type' THEN (SELECT count(*) FROM ${dashboard/contract_split})
    WHEN 'kpi_top_cities' THEN (SELECT count(*) FROM ${dashboard/top_cities})
    ELSE (SELECT count(*) FROM offers)
END AS row_count
FROM ${plans/output_columns}

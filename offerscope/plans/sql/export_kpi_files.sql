WITH offers AS ${cleaning/offers},
records AS (
    SELECT 'kpi_top_skills' AS export_name, to_json(t) AS record,
        row_number() OVER (ORDER BY -nb_offres, skill) AS line_no
    FROM ${dashboard/top_skills} AS t
    UNION ALL
    SELECT 'kpi_salary_overview', to_json(t), 1 FROM ${dashboard/salary_overview} AS t
    UNION ALL
    SELECT 'kpi_geo', to_json(t), row_number() OVER (ORDER BY -nb_offres, department)
    FROM ${dashboard/by_department} AS t
    UNION ALL
    SELECT 'kpi_weekly_trend', to_json(t), row_number() OVER (ORDER BY year NULLS LAST, week)
    FROM ${dashboard/weekly_trend} AS t
    UNION ALL
    SELECT 'kpi_contract_type', to_json(t), row_number() OVER (ORDER BY -nb_offres, contract_type)
    FROM ${dashboard/contract_split} AS t
    UNION ALL
    SELECT 'kpi_top_cities', to_json(t), row_number() OVER (ORDER BY -nb_offres, city)
    FROM ${dashboard/top_cities} AS t
)
SELECT export_name, line_no, array_to_string(
    [if(regexp_matches(f, '[",\r\n]'), '"' || replace(f, '"', '""') || '"', coalesce(f, ''))
     FOR f IN json_extract_string(record, '$.*')], ',') AS line
FROM records
UNION ALL
SELECT output_name, 0, column_names FROM ${plans/output_columns} WHERE output_name LIKE 'kpi%'

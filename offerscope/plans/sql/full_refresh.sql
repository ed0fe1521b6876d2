WITH offers AS ${plans/swept_offers}
SELECT 'kpi_geo' AS kpi, department AS group_key, nb_offres, median_salary, pct_remote AS pct
FROM ${dashboard/by_department}
UNION ALL
SELECT 'kpi_top_skills', skill, nb_offres, NULL, pct_offres FROM ${dashboard/top_skills}
UNION ALL
SELECT 'kpi_salary_overview', 'all', total_offers, median_salary, pct_remote
FROM ${dashboard/salary_overview}
UNION ALL
SELECT 'kpi_weekly_trend', coalesce(printf('%d-W%02d', year, week), 'undated'), nb_offres,
    median_salary, NULL
FROM ${dashboard/weekly_trend}
UNION ALL
SELECT 'kpi_contract_type', contract_type, nb_offres, NULL, pct_offres
FROM ${dashboard/contract_split}
UNION ALL
SELECT 'kpi_top_cities', city, nb_offres, median_salary, NULL FROM ${dashboard/top_cities}

SELECT year, week, nb_offres FROM ${dashboard/kpi_weekly_trend}
WHERE year IS NOT NULL ORDER BY nb_offres DESC, year, week LIMIT 1

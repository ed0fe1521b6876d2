SELECT year, week, count(*) AS nb_offres, count(*) FILTER (origin = 'pages') AS added_offers,
    round(quantile_cont(salary_median, 0.5)) AS median_salary
FROM ${plans/merged_offers} GROUP BY ALL

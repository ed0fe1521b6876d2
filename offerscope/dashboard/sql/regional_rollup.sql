WITH areas AS (
    SELECT 'department' AS level, region_name, department_code AS department, department_code,
        workforce
    FROM departments
    UNION ALL SELECT 'region', region_name, NULL, department_code, workforce FROM departments
    UNION ALL SELECT 'country', NULL, NULL, department_code, workforce FROM departments
),
salaries AS (
    SELECT department AS department_code, list(salary_median) AS pay
    FROM ${cleaning/corrected_offers} GROUP BY ALL
)
SELECT level, region_name, department, len(pay) AS nb_offres, list_median(pay) AS median_salary,
    workforce, if(workforce > 0, 100000 * len(pay) / workforce, NULL) AS offers_per_100k
FROM (
    SELECT level, region_name, department, flatten(list(coalesce(pay, []))) AS pay,
        sum(workforce)::BIGINT AS workforce
    FROM areas LEFT JOIN salaries USING (department_code) GROUP BY ALL
)

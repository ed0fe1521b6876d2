WITH source AS (SELECT DISTINCT ON (seq) *, true AS corrected FROM offers_raw WHERE id IS NOT NULL)
SELECT seq, id, collected_at AT TIME ZONE 'UTC' AS changed_at,
    lag(salary_median) OVER (PARTITION BY id ORDER BY collected_at, seq) AS old_salary,
    salary_median AS new_salary
FROM ${cleaning/enriched}
WHERE salary_median IS NOT NULL
QUALIFY abs(new_salary - old_salary) >= 1

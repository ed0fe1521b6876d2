WITH paid AS (FROM ${cleaning/corrected_offers} WHERE salary_median IS NOT NULL)
SELECT skill, count(*) FILTER (has) AS offers_with, count(*) FILTER (NOT has) AS offers_without,
    median(salary_median) FILTER (has) AS median_with,
    median(salary_median) FILTER (NOT has) AS median_without,
    median_with / median_without AS pay_ratio,
    offers_with < 10 OR offers_without < 10 AS low_sample
FROM (
    SELECT skill, salary_median, list_contains(skills, skill) AS has
    FROM paid, (SELECT DISTINCT unnest(skills) AS skill FROM paid)
)
GROUP BY skill

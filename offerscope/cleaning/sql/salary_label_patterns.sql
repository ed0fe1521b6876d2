SELECT
    trim(regexp_replace(
        regexp_replace(lower(salary_label), '\d+([.,]\d+)?', '#', 'g'),
        '[\s\v\x85\pZ]+', ' ', 'g')) AS pattern,
    count(*) AS nb_offres,
    count(salary_median) AS parsed,
    min(salary_median) AS lowest_salary,
    max(salary_median) AS highest_salary
FROM ${cleaning/offers}
WHERE pattern <> ''
GROUP BY pattern

SELECT
    (SELECT count(*) FROM offers_raw) AS raw_rows,
    (SELECT count(*) FROM (DESCRIBE offers_raw)) AS raw_columns,
    count(*) AS clean_rows,
    (SELECT count(*) FROM offers_raw) - count(*) AS dropped_rows,
    count(salary_median) AS offers_with_salary,
    count(*) FILTER (skills_count > 0) AS offers_with_skill,
    count(*) FILTER (is_remote) AS remote_offers,
    coalesce(sum(skills_count), 0)::BIGINT AS skill_rows
FROM ${cleaning/offers}

WITH named AS (FROM ${cleaning/corrected_offers} WHERE company_name <> ''),
favourites AS (
    SELECT company_name, array_to_string(list(skill ORDER BY n DESC, skill)[:3], ',') AS names
    FROM (
        SELECT company_name, skill, count(*) AS n
        FROM (SELECT company_name, unnest(skills) AS skill FROM named) GROUP BY ALL
    )
    GROUP BY ALL
)
SELECT company_name, count(*) AS nb_offres,
    count(DISTINCT nullif(department, '')) AS nb_departments,
    min(date_creation) AS first_created, max(date_creation) AS last_created,
    median(salary_median) AS median_salary, avg(is_remote::INT) AS remote_share,
    coalesce(any_value(names), '') AS top_skills
FROM named LEFT JOIN favourites USING (company_name) GROUP BY company_name

WITH roles AS (
    SELECT seq, experience_required, salary_median,
        coalesce(arg_min(role_name, rule_no), 'Autre') AS role_name
    FROM ${cleaning/corrected_offers}
    LEFT JOIN role_keywords ON contains(lower(title), lower(keyword))
    GROUP BY ALL
)
SELECT role_name, experience_required, count(*) AS nb_offres,
    count(salary_median) AS offers_with_salary,
    quantile_cont(salary_median, 0.1) AS p10, quantile_cont(salary_median, 0.25) AS p25,
    quantile_cont(salary_median, 0.5) AS p50, quantile_cont(salary_median, 0.75) AS p75,
    quantile_cont(salary_median, 0.9) AS p90, offers_with_salary < 10 AS low_sample
FROM roles GROUP BY 1, 2

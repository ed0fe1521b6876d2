WITH paid AS (
    SELECT seq, experience_required, ln(salary_median) AS log_pay,
        department IN ('75', '77', '78', '91', '92', '93', '94', '95') AS in_capital,
        date_trunc('month', date_creation)::DATE AS month_start,
        coalesce(arg_min(role_name, rule_no), 'Autre') AS role_name
    FROM ${cleaning/corrected_offers}
    LEFT JOIN role_keywords ON contains(lower(title), lower(keyword))
    WHERE salary_median IS NOT NULL AND date_creation IS NOT NULL
    GROUP BY ALL
), compared AS (
    SELECT month_start, log_pay - avg(log_pay) OVER () AS over_all,
        log_pay - avg(log_pay) OVER (PARTITION BY role_name, experience_required, in_capital)
            AS over_peers
    FROM paid
)
SELECT month_start, count(*) AS offers_with_salary, 100 * exp(avg(over_all)) AS raw_index,
    100 * exp(avg(over_peers)) AS pay_index, 100 * raw_index / pay_index AS mix_index,
    offers_with_salary < 10 AS low_sample
FROM compared GROUP BY month_start

SELECT id, salary_label, salary_median, peer_median,
    median(abs(salary_median - peer_median)) OVER (PARTITION BY contract_type, experience_required)
        AS peer_mad
FROM (
    SELECT *, median(salary_median) OVER peers AS peer_median
    FROM ${cleaning/offers} WHERE salary_median IS NOT NULL
    WINDOW peers AS (PARTITION BY contract_type, experience_required)
    QUALIFY count(*) OVER peers >= 10
)
QUALIFY abs(salary_median - peer_median) > 5 * peer_mad

SELECT round(remote) AS remote_median, round(onsite) AS onsite_median,
    round(1000 * (remote - onsite) / onsite) / 10 AS premium_pct
FROM (
    SELECT median(salary_median) FILTER (is_remote) AS remote,
        median(salary_median) FILTER (NOT is_remote) AS onsite
    FROM ${cleaning/offers}
)

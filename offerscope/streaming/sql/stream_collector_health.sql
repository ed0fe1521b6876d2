SELECT date_trunc('hour', fetched_at AT TIME ZONE 'UTC') AS hour_start,
    count(*) AS nb_pages,
    count(*) FILTER (outcome = 'failed') AS failed_pages,
    count(*) FILTER (outcome = 'malformed') AS malformed_pages,
    count(*) FILTER (outcome = 'empty') AS empty_pages,
    sum(records)::BIGINT AS records,
    10 * (failed_pages + malformed_pages) > nb_pages AS alert
FROM ${collection/outcomes} GROUP BY hour_start

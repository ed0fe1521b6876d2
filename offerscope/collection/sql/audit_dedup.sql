SELECT coalesce(sum(n), 0)::BIGINT AS rows_before, count(*) AS rows_after,
    count(*) FILTER (n > 1) AS repeated_ids
FROM (SELECT count(*) AS n FROM ${collection/records} GROUP BY id)

WITH page AS ${collection/outcomes},
good AS (
    SELECT search_id, range_start, arg_min(records, page_id) AS records FROM page
    WHERE outcome = 'ok' AND list_contains(range(0, 3000, 150), range_start) GROUP BY ALL
),
searches AS (
    SELECT search_id, count(*) FILTER (outcome IN ('failed', 'malformed')) AS bad_pages
    FROM page GROUP BY ALL
),
gaps AS (
    SELECT search_id, min(range_start)::INT AS next_start
    FROM (SELECT search_id, unnest(range(0, 3000, 150)) AS range_start FROM searches)
    ANTI JOIN good USING (search_id, range_start)
    GROUP BY ALL
)
SELECT s.search_id,
    CASE
        WHEN next_start IS NULL THEN 'capped'
        WHEN EXISTS (
            FROM page
            WHERE page.search_id = s.search_id AND range_start = next_start AND outcome = 'empty'
        ) THEN 'complete'
        ELSE 'resume'
    END AS state,
    next_start,
    (
        SELECT coalesce(sum(records), 0)::BIGINT FROM good
        WHERE good.search_id = s.search_id AND range_start < coalesce(next_start, 3000)
    ) AS records,
    bad_pages
FROM searches AS s LEFT JOIN gaps USING (search_id)

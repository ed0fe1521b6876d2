SELECT id, (min(collected_at) AT TIME ZONE 'UTC')::DATE AS first_seen,
    (max(collected_at) AT TIME ZONE 'UTC')::DATE AS last_seen
FROM offers_raw GROUP BY id

WITH listings AS (
    SELECT DISTINCT id, (collected_at AT TIME ZONE 'UTC')::DATE AS collection_date
    FROM offers_raw WHERE id IS NOT NULL
),
collections AS (
    SELECT collection_date, ids,
        coalesce(lag(ids) OVER calendar, []) AS previous,
        coalesce(
            flatten(list(ids) OVER (calendar ROWS UNBOUNDED PRECEDING EXCLUDE CURRENT ROW)), []
        ) AS earlier
    FROM (SELECT collection_date, list(id) AS ids FROM listings GROUP BY ALL)
    WINDOW calendar AS (ORDER BY collection_date)
)
SELECT collection_date, len(ids) AS listed,
    listed - len(list_intersect(ids, earlier)) AS new_offers,
    len(list_intersect(ids, previous)) AS kept,
    listed - new_offers - kept AS returned,
    len(previous) - kept AS withdrawn
FROM collections

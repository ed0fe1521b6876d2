SELECT department, open_date, count(*) AS open_offers,
    count(*) FILTER (open_date = created) AS first_day,
    count(*) FILTER (open_date = last_seen) AS last_day
FROM (
    SELECT department, date_creation::DATE AS created, last_seen,
        unnest(generate_series(created, last_seen, INTERVAL 1 DAY))::DATE AS open_date
    FROM ${cleaning/offers} JOIN ${market/sighting_spans} USING (id)
    WHERE department <> ''
)
GROUP BY ALL

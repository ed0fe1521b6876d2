WITH counts AS (
    SELECT department, date_trunc('week', date_creation) AS monday, count(*) AS n
    FROM ${cleaning/offers} WHERE department <> '' AND date_creation IS NOT NULL GROUP BY ALL
),
calendar AS (
    SELECT department, unnest(generate_series(min(monday), max(monday), INTERVAL 7 DAY)) AS monday
    FROM counts GROUP BY department
)
SELECT department, monday::DATE AS week_start, coalesce(n, 0) AS nb_offres,
    avg(nb_offres) OVER (series ROWS 3 PRECEDING) AS moving_avg,
    nb_offres - lag(nb_offres) OVER series AS weekly_change,
    (sum(nb_offres) OVER series)::BIGINT AS running_total
FROM calendar LEFT JOIN counts USING (department, monday)
WINDOW series AS (PARTITION BY department ORDER BY monday)

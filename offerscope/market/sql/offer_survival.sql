WITH spans AS (
    SELECT *, last_seen = max(last_seen) OVER () AS is_open FROM ${market/sighting_spans}
),
counts AS (
    SELECT contract_type, 1 + (last_seen - first_seen) // 7 AS weeks_listed,
        (sum(count(*)) OVER (PARTITION BY contract_type ORDER BY weeks_listed DESC))::BIGINT
            AS at_risk,
        count(*) FILTER (NOT is_open) AS closed,
        count(*) FILTER (is_open) AS still_open
    FROM spans JOIN ${cleaning/offers} USING (id) GROUP BY 1, 2
)
SELECT *,
    product(1 - closed / at_risk) OVER (PARTITION BY contract_type ORDER BY weeks_listed)
        AS survival
FROM counts

WITH source AS (SELECT *, false AS corrected FROM ${cleaning/first_arrivals})
SELECT * FROM ${cleaning/enriched}

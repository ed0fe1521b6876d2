WITH source AS (SELECT *, true AS corrected FROM ${cleaning/first_arrivals})
SELECT * FROM ${cleaning/enriched}

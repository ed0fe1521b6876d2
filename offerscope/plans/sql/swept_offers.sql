WITH source AS (
    SELECT *, false AS corrected FROM ${collection/records}
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY page_id, pos) = 1
)
SELECT * FROM ${cleaning/enriched}

WITH source AS (
    SELECT *, 'archive' AS origin, false AS corrected FROM offers_raw
    UNION ALL BY NAME
    SELECT *, 'pages' AS origin, false AS corrected FROM ${collection/records}
)
SELECT id, origin, updated_at, title, contract_type, department, salary_median,
    skill_text AS skills
FROM ${cleaning/enriched}
WHERE id IS NOT NULL
QUALIFY 1 = row_number() OVER (
    PARTITION BY id
    ORDER BY updated_at DESC NULLS LAST, origin DESC, seq DESC, page_id DESC, pos DESC
)

WITH source AS (
    SELECT DISTINCT ON (seq) *, false AS corrected FROM offers_raw WHERE id IS NOT NULL
),
states AS (
    SELECT id, seq, collected_at AT TIME ZONE 'UTC' AS seen_at,
        struct_pack(title, contract_type, city, salary_median, is_remote) AS state
    FROM ${cleaning/enriched}
),
edits AS (
    SELECT *,
        state IS DISTINCT FROM lag(state) OVER (PARTITION BY id ORDER BY seen_at, seq) AS edited
    FROM states
),
numbered AS (
    SELECT *, count(*) FILTER (edited) OVER (PARTITION BY id ORDER BY seen_at, seq) AS version_no
    FROM edits
),
versions AS (
    SELECT id, version_no, state, min(seen_at) AS valid_from, count(*) AS sightings
    FROM numbered GROUP BY ALL
)
SELECT id, version_no, state.*, valid_from,
    lead(valid_from) OVER (PARTITION BY id ORDER BY version_no) AS valid_to, sightings
FROM versions

WITH places AS (
    SELECT page_id, fetched_at,
        (sum(len(elements)) OVER (ORDER BY page_id) - len(elements))::BIGINT AS place
    FROM ${collection/outcomes}
)
SELECT (SELECT coalesce(max(seq), 0) FROM offers_raw) + 1 + place + pos AS seq,
    fetched_at AT TIME ZONE 'UTC' AS collected_at, record.* EXCLUDE (page_id, pos)
FROM ${collection/scan_result_pages} AS record JOIN places USING (page_id)
UNION ALL
SELECT seq, collected_at AT TIME ZONE 'UTC', id, intitule, description, datecreation,
    entreprise.nom, entreprise.description, typecontrat, experienceexige, lieutravail.*,
    salaire.libelle
FROM offers_raw

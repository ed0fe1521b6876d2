SELECT id, seq, collected_at AT TIME ZONE 'UTC' AS collected_at, intitule,
    salaire.libelle AS salary_label, count(*) OVER (PARTITION BY id) AS raw_rows
FROM offers_raw
QUALIFY row_number() OVER (PARTITION BY id ORDER BY seq) = 1

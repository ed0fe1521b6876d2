SELECT page_id, pos, fetched_at AT TIME ZONE 'UTC' AS fetched_at, id, intitule,
    entreprise.nom AS company_name, salaire.libelle AS salary_label
FROM ${collection/records}

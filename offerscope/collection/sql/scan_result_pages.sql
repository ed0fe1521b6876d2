SELECT page_id, pos, id, intitule, description, datecreation AS date_text,
    entreprise.nom AS company_name, entreprise.description AS company_description,
    typecontrat AS contract_text, experienceexige AS experience_required,
    lieutravail.libelle AS place_label, lieutravail.codepostal AS postal_code,
    lieutravail.commune AS commune_code, lieutravail.latitude AS latitude,
    lieutravail.longitude AS longitude, salaire.libelle AS salary_label
FROM ${collection/records}

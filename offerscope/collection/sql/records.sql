SELECT page_id, pos, fetched_at, record, unnest(from_json(record, '{
    "id": "VARCHAR", "intitule": "VARCHAR", "description": "VARCHAR",
    "dateCreation": "VARCHAR", "dateActualisation": "VARCHAR",
    "entreprise": {"nom": "VARCHAR", "description": "VARCHAR", "url": "VARCHAR"},
    "typeContrat": "VARCHAR", "experienceExige": "VARCHAR",
    "lieuTravail": {
        "libelle": "VARCHAR", "codePostal": "VARCHAR", "commune": "VARCHAR",
        "latitude": "DOUBLE", "longitude": "DOUBLE"
    },
    "salaire": {"libelle": "VARCHAR"}, "romeCode": "VARCHAR"
}'))
FROM (
    SELECT page_id, fetched_at, unnest(elements) AS record, unnest(range(len(elements)))::INT AS pos
    FROM ${collection/outcomes}
)
WHERE json_type(record) = 'OBJECT'

WITH RECURSIVE walk AS (
    SELECT id, page_id, pos, '' AS field_path, record AS node FROM ${collection/records}
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY page_id, pos) = 1
    UNION ALL
    SELECT walk.id, page_id, pos,
        field_path || '/' || replace(replace(child.key, '~', '~0'), '/', '~1'), child.value
    FROM walk, json_each(node) AS child
    WHERE json_type(node) IN ('ARRAY', 'OBJECT')
)
SELECT id, page_id, pos, field_path,
    CASE json_type(node) WHEN 'VARCHAR' THEN 'string' WHEN 'BOOLEAN' THEN 'boolean' ELSE 'number' END
        AS json_type,
    if(json_type = 'string', node ->> '$', NULL) AS text_value,
    if(json_type = 'number', node ->> '$', NULL)::DOUBLE AS number_value,
    if(json_type = 'boolean', node ->> '$', NULL)::BOOLEAN AS boolean_value
FROM walk
WHERE json_type(node) NOT IN ('ARRAY', 'OBJECT', 'NULL') AND field_path NOT IN (
    '/id', '/intitule', '/description', '/dateCreation', '/dateActualisation', '/entreprise/nom',
    '/entreprise/description', '/entreprise/url', '/typeContrat', '/experienceExige',
    '/lieuTravail/libelle', '/lieuTravail/codePostal', '/lieuTravail/commune',
    '/lieuTravail/latitude', '/lieuTravail/longitude', '/salaire/libelle', '/romeCode'
)

WITH RECURSIVE found AS ${collection/records},
walk AS (
    SELECT page_id, pos, '' AS path, record AS node FROM found
    UNION ALL
    SELECT page_id, pos,
        walk.path || if(json_type(node) = 'ARRAY', '[]', '.' || child.key),
        coalesce(child.value, 'null'::JSON)
    FROM walk, json_each(node) AS child
    WHERE json_type(node) IN ('ARRAY', 'OBJECT')
)
SELECT path[2:] AS field_path,
    CASE
        WHEN json_type(node) IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
        WHEN json_type(node) = 'VARCHAR' THEN 'string'
        ELSE lower(json_type(node))
    END AS json_type,
    count(DISTINCT (page_id, pos)) AS records,
    records / (SELECT count(*) FROM found) AS record_share
FROM walk WHERE path <> '' GROUP BY 1, 2
